"""Simple baselines for benchmarking trained models."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    grouping,
    lit,
    stddev_pop,
    struct,
    when,
)

from lotclock.errors import InputError
from lotclock.features.encoding import VectorEncoder
from lotclock.fields import FEATURES, MEASURES
from lotclock.functions.dates import clamp_days
from lotclock.functions.holdout import is_train_vehicle
from lotclock.operators.bounded import broadcast_if_small
from lotclock.storage.scratch import cached, checkpoint
from lotclock.warehouse import Warehouse

# Grouping keys for comparable sales, from most to least specific.
SEGMENT_LEVELS = {
    "market_model_year": ["dma_code", "make_model_id", "model_year"],
    "model_year": ["make_model_id", "model_year"],
    "make": ["make_id"],
}


def predict_segment_means(
    train: DataFrame, listings: DataFrame, min_support: int = 5
) -> DataFrame:
    """Predict the mean days of the most specific segment with at least ``min_support`` sales.

    Adds ``level_name``, ``n_support`` and ``prediction``. Falls back to the global ``train`` mean.
    """
    keys = list(
        dict.fromkeys(key for segment in SEGMENT_LEVELS.values() for key in segment)
    )
    level = lit("all")
    for name, segment in reversed(SEGMENT_LEVELS.items()):
        level = when(grouping(segment[0]) == 0, name).otherwise(level)
    estimate = struct(
        level.alias("level_name"),
        count("*").alias("n_support"),
        avg("days").alias("prediction"),
    )
    grouped = train.groupingSets([*SEGMENT_LEVELS.values(), []], *keys)
    means = checkpoint(grouped.agg(estimate.alias("estimate")))
    eligible_means = broadcast_if_small(
        means.filter(col("estimate.n_support") >= min_support)
    )

    joined = listings
    for name, segment in SEGMENT_LEVELS.items():
        level_means = eligible_means.filter(col("estimate.level_name") == name)
        estimates = level_means.select(*segment, col("estimate").alias(f"_{name}"))
        joined = joined.join(estimates, segment, "left")

    global_mean = means.select("estimate.*").filter("level_name = 'all'")
    global_row = global_mean.first() or ("all", 0, None)
    fallback = struct(*map(lit, global_row)).cast(means.schema["estimate"].dataType)
    best_estimate = coalesce(*(f"_{name}" for name in SEGMENT_LEVELS), fallback)
    return joined.withColumn("_chosen", best_estimate).select(
        *listings.columns, "_chosen.*"
    )


def predict_ridge(
    train: DataFrame, listings: DataFrame, penalty: float = 0.01
) -> DataFrame:
    """Add a ridge regression ``prediction`` from one-hot and standardized numeric features.

    The model minimizes the mean squared error plus ``penalty`` times the sum of squared weights.
    """
    with cached(train.select(*FEATURES, "days")) as train_df:
        moments = train_df.agg(
            *(
                array(avg(name), stddev_pop(name)).alias(name)
                for name in (*MEASURES, "days")
            )
        ).first()
        _, label_stddev = moments.days
        if label_stddev is None:
            raise InputError("there are no eligible sales to train on")

        standardized = {}
        for name in MEASURES:
            mean, stddev = moments[name]
            standardized[name] = (col(name) - mean) / stddev if stddev else lit(0.0)
        encoder = VectorEncoder.fit(train_df, FEATURES, drop_last=False)

        # MLlib divides the penalty by the label's standard deviation, so multiply to compensate.
        # It solves exactly in one pass, and iteratively only if the feature vector is too wide.
        model = LinearRegression(
            labelCol="days",
            regParam=penalty * label_stddev,
            standardization=False,
            maxIter=1_000,
            tol=1e-10,
        ).fit(encoder.transform(train_df.withColumns(standardized)))

    prepared = listings.withColumn("_listing", struct("*")).withColumns(standardized)
    scored = model.transform(encoder.transform(prepared))
    return scored.select(
        "_listing.*", clamp_days(col("prediction")).alias("prediction")
    )


def segment_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days on sale for the holdout set from the mean of comparable training sales."""
    sales = Warehouse(spark, data_dir).sales()
    predicted = predict_segment_means(
        sales.filter(is_train_vehicle()), sales.filter(~is_train_vehicle())
    )
    return predicted.select("line_id", "days", "level_name", "n_support", "prediction")


def ridge_days_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with ridge regression, an interpretable baseline for tree models."""
    sales = Warehouse(spark, data_dir).sales()
    predicted = predict_ridge(
        sales.filter(is_train_vehicle()), sales.filter(~is_train_vehicle())
    )
    return predicted.select("line_id", "days", "prediction")
