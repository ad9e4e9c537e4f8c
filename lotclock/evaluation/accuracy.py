"""Prediction error metrics for past runs, overall and by segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from lotclock.functions.dates import truncate_to_days
from lotclock.functions.metrics import error, error_summary, regression_metrics
from lotclock.operators.bounded import join_lookup
from lotclock.operators.ranking import median, add_row_numbers, rank_values
from lotclock.operators.reshape import explode_entries
from lotclock.sources.scores import RUN_KEY, holdout_scores, labelled_scores
from lotclock.storage.scratch import checkpoint
from lotclock.warehouse import Warehouse

SPLIT_KEYS = (*RUN_KEY, "split")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def metrics_by_split(score_log: DataFrame) -> DataFrame:
    """Compute MSE, RMSE, MAE and R2 of the untruncated predictions per run, model and split."""
    return labelled_scores(score_log).groupBy(*SPLIT_KEYS).agg(*regression_metrics())


def typical_miss(score_log: DataFrame) -> DataFrame:
    """Compute whole-day forecasts' exact median absolute error and shares within 7 and 14 days."""
    abs_errors = labelled_scores(score_log).withColumn(
        "value", F.abs(col("days") - truncate_to_days())
    )
    counts = abs_errors.groupBy(*SPLIT_KEYS, "value").agg(count("*").alias("n"))
    counts_within = {
        f"share_within_{days}": F.sum(when(col("value") <= days, col("n")).otherwise(0))
        for days in (7, 14)
    }
    return (
        rank_values(counts, SPLIT_KEYS)
        .groupBy(*SPLIT_KEYS)
        .agg(
            F.sum("n").alias("n_rows"),
            median().alias("median_miss"),
            *(
                (n_within / F.sum("n")).alias(name)
                for name, n_within in counts_within.items()
            ),
        )
    )


def segment_errors(score_log: DataFrame) -> DataFrame:
    """Compute each model's holdout error by market and by make, and its ratio to overall MAE."""
    segments = explode_entries(
        {"segment_kind": kind, "segment_value": coalesce(kind, lit(""))}
        for kind in ("dma_code", "make_id")
    )
    errors = checkpoint(
        holdout_scores(score_log)
        .select("model_name", "days", "prediction", segments)
        .groupBy("model_name", "segment_kind", "segment_value")
        .agg(count("*").alias("n_rows"), *error_summary(error()))
    )
    overall_mae = errors.groupBy("model_name").agg(
        (F.sum(col("mae") * col("n_rows")) / F.sum("n_rows")).alias("overall_mae")
    )
    mae_ratio = try_divide("mae", "overall_mae").alias("mae_ratio")
    return join_lookup(errors, overall_mae, ["model_name"]).select(
        *errors.columns, mae_ratio
    )


def calibration(score_log: DataFrame) -> DataFrame:
    """Compare predicted and actual days by ascending decile of each model's holdout predictions."""
    scores = holdout_scores(score_log).select(
        "model_name", "prediction", "score_id", "days"
    )
    return (
        add_row_numbers(scores, ["model_name"], ["prediction", "score_id"])
        .groupBy(
            "model_name", expr("int(10 * place div group_size + 1)").alias("decile")
        )
        .agg(
            count("*").alias("n_rows"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
            avg("prediction").alias("mean_prediction"),
            avg("days").alias("mean_days"),
            (count_if(col("days") <= 30) / count("*")).alias("share_sold_in_30"),
        )
    )


def error_quantiles(score_log: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the absolute error per model, split and market."""
    estimates = percentile_approx(
        F.abs(error()), list(QUANTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        labelled_scores(score_log)
        .fillna({"dma_code": ""})
        .groupBy("model_name", "split", "dma_code")
        .agg(
            count("*").alias("n_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def regression_metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report MSE, RMSE, MAE and R2 for each run and model on its training and test sets."""
    return metrics_by_split(Warehouse(spark, data_dir).score_log())


def median_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median absolute error of user-facing forecasts, which is robust to outliers."""
    return typical_miss(Warehouse(spark, data_dir).score_log())


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's error and bias by market and by make."""
    return segment_errors(Warehouse(spark, data_dir).score_log())


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predicted versus actual days on sale by prediction decile."""
    return calibration(Warehouse(spark, data_dir).score_log())


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's median and tail absolute error per market in a single pass."""
    return error_quantiles(Warehouse(spark, data_dir).score_log())
