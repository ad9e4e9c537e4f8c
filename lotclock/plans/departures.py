"""Predict the probability that each active listing leaves the market by the next snapshot."""

import logging
from dataclasses import replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from lotclock.fields import FEATURES
from lotclock.models.learners import Forest, train_on_cached
from lotclock.models.store import save_model
from lotclock.operators.bounded import (
    collect_distinct_dates,
    create_local_df,
    join_lookup,
)
from lotclock.operators.eligibility import COMPLETE_ACTIVE_LISTINGS
from lotclock.operators.ranking import running_totals
from lotclock.storage.folders import overwrite_folder
from lotclock.storage.scratch import checkpoint, make_scratch_folder
from lotclock.warehouse import Warehouse

logger = logging.getLogger(__name__)

# With a 0/1 label, variance and Gini impurity give the same splits and a leaf's mean is a
# probability. The regression forest therefore works as a classifier, saved and scored as usual.
DEPARTURE_FOREST = Forest(n_trees=20, max_depth=6, min_leaf=50)


def label_departures(
    listings: DataFrame, snapshots: DataFrame, dates: list[date]
) -> DataFrame:
    """Add ``gone``: whether the vehicle is absent from the next snapshot (null in the latest)."""
    date_pairs = create_local_df(
        listings.sparkSession, list(pairwise(dates)), "before date, after date"
    )
    # One row per pair of consecutive snapshots, so safe to broadcast.
    still_listed = (
        snapshots.join(broadcast(date_pairs), col("snapshot_date") == col("after"))
        .select(
            "vehicle_id", col("before").alias("snapshot_date"), lit(True).alias("stays")
        )
        .distinct()
    )
    label = when(col("snapshot_date").isin(dates[:-1]), isnull("stays")).alias("gone")
    joined = join_lookup(listings, still_listed, ["vehicle_id", "snapshot_date"])
    return joined.select(*listings.columns, label)


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute the ROC AUC of ``probability`` against the ``gone`` label.

    Tied pairs count as 0.5. Returns None unless both classes are present.
    """
    counts = scored.groupBy("probability").agg(
        count_if("gone").alias("n_gone"), count_if(~col("gone")).alias("n_stay")
    )
    n_concordant = expr("sum(n_gone * (n_stay_before + n_stay / 2))")
    auc = try_divide(n_concordant, expr("sum(double(n_gone) * n_stay_total)"))
    return running_totals(counts, [], ["probability"], ["n_stay"]).agg(auc).first()[0]


def sale_probability_job(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Train a departure classifier and score the listings in the latest two snapshots.

    The model is trained on all earlier snapshots and saved to ``model`` under ``path``, with its
    ROC AUC on the second-latest. Scores for the latest snapshot are written to ``probabilities``.
    If there is no training data, the probabilities are null.
    """
    path = path or make_scratch_folder(spark, "sale-probability")
    warehouse = Warehouse(spark, data_dir)
    snapshots = warehouse.table("active_listings")
    dates = collect_distinct_dates(snapshots, "snapshot_date")
    listings = warehouse.active_listings(COMPLETE_ACTIVE_LISTINGS)
    listings = listings.select("vehicle_id", "snapshot_date", *FEATURES)
    labelled = checkpoint(label_departures(listings, snapshots, dates))

    is_recent = col("snapshot_date").isin(dates[-2:])
    scored = labelled.filter(is_recent).withColumn(
        "probability", lit(None).cast("double")
    )
    train_df = labelled.filter(~is_recent)
    if not train_df.isEmpty():
        model = train_on_cached(train_df, DEPARTURE_FOREST, label="gone")
        scored = model.ensemble.score(labelled.filter(is_recent))
        scored = scored.withColumn("probability", least("prediction", lit(1.0)))
        metrics = {"test": {"auc": area_under_roc(scored)}}
        logger.info("test metrics: %s", metrics["test"])
        save_model(spark, replace(model, metrics=metrics), f"{path}/model")

    result = scored.select(
        "vehicle_id", "snapshot_date", "dma_code", "gone", "probability"
    )
    overwrite_folder(
        result.filter(isnull("gone")).drop("gone"), f"{path}/probabilities"
    )
    return result
