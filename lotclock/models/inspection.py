"""Diagnostics for newly trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotclock.features.splits import explode_features
from lotclock.fields import FEATURES, MEASURES
from lotclock.functions.holdout import is_train_vehicle, side
from lotclock.models.learners import Boosting, Forest, Learner, train, train_on_cached
from lotclock.models.store import load_model, save_model
from lotclock.operators.bounded import collect_bounded, create_local_df
from lotclock.operators.eligibility import COMPLETE_SALES
from lotclock.storage.scratch import cached, make_scratch_folder
from lotclock.warehouse import Warehouse


def rank_by_importance(sales: DataFrame, learner: Learner) -> DataFrame:
    """Train a model and return each feature's importance, rank and cardinality.

    Importance is the feature's share of the error reduction, summed over its one-hot slots.
    """
    with cached(sales.select(*FEATURES, "days")) as train_df:
        model = train_on_cached(train_df, learner)
        distinct_counts = (
            train_df.select(explode_features(MEASURES))
            .distinct()
            .groupBy("feature_name")
            .count()
        )
        n_values = dict(collect_bounded(distinct_counts, len(MEASURES), "measures"))
    n_values |= {name: len(values) for name, values in model.vocabularies.items()}

    ranked = sorted(FEATURES, key=lambda name: (-model.importances[name], name))
    return create_local_df(
        sales.sparkSession,
        [
            (name, n_values[name], model.importances[name], rank)
            for rank, name in enumerate(ranked, 1)
        ],
        "feature_name string, n_values bigint, importance double, rank_no int",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the nine input features by importance in a 20-tree random forest."""
    learner = Forest(n_trees=20, max_depth=5)
    return rank_by_importance(Warehouse(spark, data_dir).train_sales(), learner)


def train_gbt_and_reload(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Train and save a deeper GBT, then score every sale with the original and reloaded models."""
    path = path or make_scratch_folder(spark, "model")
    sales = Warehouse(spark, data_dir).sales()
    learner = Boosting(n_trees=3, max_depth=5, step=0.001, min_leaf=3)
    model = train(sales.filter(is_train_vehicle()), learner)
    save_model(spark, model, path)

    reloaded = load_model(spark, path)
    scored = reloaded.ensemble.score(model.ensemble.score(sales), "reloaded_prediction")
    return scored.select(
        "line_id", side().alias("side"), "days", "prediction", "reloaded_prediction"
    )


def train_forest_with_tree_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return per-tree and mean predictions to indicate uncertainty."""
    sales = Warehouse(spark, data_dir).sales(COMPLETE_SALES)
    learner = Forest(n_trees=3, max_depth=5)
    model = train(sales.filter(is_train_vehicle()), learner)

    mean_vote = (
        sum(col("tree_votes")[i] for i in range(learner.n_trees)) / learner.n_trees
    )
    return model.ensemble.with_votes(sales).select(
        "line_id",
        side().alias("side"),
        "days",
        "tree_votes",
        mean_vote.alias("prediction"),
    )
