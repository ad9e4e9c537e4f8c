"""Feature drift between the active listings and the training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    ln,
    map_from_arrays,
    try_divide,
    when,
)

from lotclock.features.bins import bin_index
from lotclock.features.splits import explode_features
from lotclock.fields import DAILY_FEATURES, DAILY_MEASURES
from lotclock.operators.bounded import MAX_DATES, collect_bounded
from lotclock.operators.ranking import decile, rank_values
from lotclock.operators.reshape import union_all
from lotclock.storage.scratch import checkpoint
from lotclock.warehouse import Warehouse

DATE_COLUMN = "snapshot_date"
BIN_KEYS = ("feature_name", "category", "value")

# Lower bound on bin proportions. Keeps the PSI finite when a bin is empty in either dataset.
MIN_SHARE = 0.0001


def drift_by_snapshot(baseline: DataFrame, active: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per feature for each snapshot in ``active``.

    Categorical features get one bin per value. Numeric features use the baseline's exact deciles
    as bin edges.
    """
    values = baseline.select(explode_features(DAILY_FEATURES))
    value_counts = checkpoint(values.groupBy(*BIN_KEYS).agg(F.count("*").alias("n")))
    n_baseline, edges = _compute_count_and_deciles(value_counts)

    binned = active.withColumns(
        {name: bin_index(col(name), edges[name]) for name in edges}
    )
    observed = checkpoint(
        binned.select(DATE_COLUMN, explode_features(DAILY_FEATURES))
        .groupBy(DATE_COLUMN, *BIN_KEYS)
        .agg(F.count("*").alias("n_active"))
    )
    # Each listing falls in one bin per feature, so any feature gives the snapshot's row count.
    first_feature_bins = observed.filter(col("feature_name") == DAILY_FEATURES[0])
    row_counts = dict(
        collect_bounded(
            first_feature_bins.groupBy(DATE_COLUMN).sum("n_active"),
            MAX_DATES,
            "extracts",
        )
    )
    dates = lit(list(row_counts)).cast("array<date>")
    n_snapshot = map_from_arrays(dates, lit(list(row_counts.values())))[
        col(DATE_COLUMN)
    ]
    expected = _count_baseline_bins(value_counts, edges).withColumn(
        DATE_COLUMN, explode(dates)
    )

    p = greatest(try_divide(F.sum("n_baseline"), lit(n_baseline)), lit(MIN_SHARE))
    q = greatest(F.sum("n_active") / n_snapshot, lit(MIN_SHARE))
    return (
        union_all([expected, observed])
        .groupBy(DATE_COLUMN, *BIN_KEYS)
        .agg(((q - p) * ln(q / p)).alias("drift"))
        .groupBy(DATE_COLUMN, "feature_name")
        .agg(F.count("*").alias("n_bins"), F.sum("drift").alias("drift_index"))
    )


def _compute_count_and_deciles(
    value_counts: DataFrame,
) -> tuple[int, dict[str, list[float]]]:
    ranked = rank_values(value_counts.filter(isnotnull("value")), ["feature_name"])
    summary = ranked.groupBy("feature_name").agg(
        F.sum("n"), array(*map(decile, range(1, 10)))
    )
    rows = collect_bounded(summary, len(DAILY_MEASURES), "measures")
    edges = {name: [] for name in DAILY_MEASURES} | {
        name: deciles for name, _, deciles in rows
    }
    return max((count for _, count, _ in rows), default=0), edges


def _count_baseline_bins(
    value_counts: DataFrame, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    def bin_numeric_feature(name: str) -> Column:
        return when(col("feature_name") == name, bin_index(col("value"), edges[name]))

    binned = value_counts.withColumn(
        "value", coalesce(*map(bin_numeric_feature, edges))
    )
    return binned.groupBy(*BIN_KEYS).agg(F.sum("n").alias("n_baseline"))


def feature_drift_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-feature drift from the training data for each snapshot of active listings."""
    warehouse = Warehouse(spark, data_dir)
    return drift_by_snapshot(warehouse.train_sales(), warehouse.active_listings())
