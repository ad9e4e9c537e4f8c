"""Score binary splits of the sales by variance reduction in days on sale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from lotclock.fields import FEATURES, MEASURES
from lotclock.operators.bounded import create_local_df
from lotclock.operators.ranking import running_totals
from lotclock.operators.reshape import explode_entries
from lotclock.storage.scratch import checkpoint
from lotclock.warehouse import Warehouse

# Relative tolerance for tied gains, since floating-point sums depend on summation order.
TIE_TOLERANCE = 1e-9


def explode_features(features: Sequence[str]) -> Column:
    """Unpivot to one row per feature: ``feature_name`` with a ``category`` or a ``value``."""
    return explode_entries(
        {
            "feature_name": name,
            "category": lit(None).cast("string") if name in MEASURES else col(name),
            "value": col(name) if name in MEASURES else lit(None).cast("double"),
        }
        for name in features
    )


def candidate_splits(
    sales: DataFrame, features: Sequence[str], min_leaf: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return all splits with at least ``min_leaf`` sales in each child, per ``by`` group.

    The left child holds sales that match ``category`` or have a numeric value <= ``threshold``.
    ``gain`` is the variance reduction. Labels are aggregated per feature value in a single pass,
    and all later steps use those aggregates.
    """
    value_stats = (
        sales.select(*by, "days", explode_features(features))
        .groupBy(*by, "feature_name", "category", "value")
        .agg(count("*").alias("n"), F.sum("days").alias("days"))
    )
    totals = running_totals(
        value_stats, [*by, "feature_name"], ["category", "value"], ["n", "days"]
    )

    def sum_left_child(column: str) -> Column:
        return col(column) + when(isnull("value"), 0).otherwise(col(f"{column}_before"))

    n, n_left = col("n_total"), sum_left_child("n")
    left_mean = sum_left_child("days") / n_left
    right_mean = try_divide(col("days_total") - sum_left_child("days"), n - n_left)
    has_split_value = isnotnull("value") | (col("category") != "")
    return totals.filter(
        has_split_value & (least(n_left, n - n_left) >= min_leaf)
    ).select(
        *by,
        "feature_name",
        "category",
        col("value").alias("threshold"),
        left_mean.alias("left_mean"),
        right_mean.alias("right_mean"),
        (n_left / n * ((n - n_left) / n) * (left_mean - right_mean) ** 2).alias("gain"),
    )


def best_split_per_feature(sales: DataFrame, min_leaf: int = 3) -> DataFrame:
    """Return the highest-gain split for each feature, or nulls if it has no valid split."""
    candidates = checkpoint(candidate_splits(sales, FEATURES, min_leaf))
    # One row per feature, so these are safe to broadcast.
    max_gains = broadcast(
        candidates.groupBy("feature_name").agg(F.max("gain").alias("top_gain"))
    )
    best_splits = (
        candidates.join(max_gains, "feature_name")
        .filter(col("gain") >= col("top_gain") * (1 - TIE_TOLERANCE))
        .groupBy("feature_name")
        .agg(
            F.min("category").alias("split_category"),
            F.min("threshold").alias("split_threshold"),
            F.max("gain").alias("gain"),
        )
    )
    feature_names = create_local_df(
        sales.sparkSession, [[name] for name in FEATURES], "feature_name string"
    )
    return feature_names.join(broadcast(best_splits), "feature_name", "left")


def rank_features_by_best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each of the nine input features by the variance reduction of its best split."""
    return best_split_per_feature(Warehouse(spark, data_dir).train_sales())
