"""Evaluation of published forecasts against subsequently reported sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    last,
    min_by,
    sqrt,
    when,
    zeroifnull,
)

from lotclock.fields import PLACEHOLDER_ID
from lotclock.operators.eligibility import days_in_range
from lotclock.operators.reshape import union_all
from lotclock.sources.scores import RUN_KEY, get_active_forecasts
from lotclock.warehouse import Warehouse


def filter_matchable_sales(history: DataFrame) -> DataFrame:
    """Return history records that can match a forecast: non-placeholder id and days in range."""
    return history.filter(days_in_range() & (col("vehicle_id") != PLACEHOLDER_ID))


def realized_errors(score_log: DataFrame, history: DataFrame) -> DataFrame:
    """Compute forecast error against each vehicle's next reported sale, per run and model.

    This is an as-of join. Sales are deduplicated by vehicle and date, and identical forecasts are
    aggregated to a count, which bounds the rows per vehicle even for hot keys. Both are then
    unioned and ordered by descending date, and each forecast takes the last sale in its window.
    """
    sales = (
        filter_matchable_sales(history)
        .groupBy("vehicle_id", "feed_date")
        .agg(min_by("days", "line_id").alias("days"))
    )
    forecasts = (
        get_active_forecasts(score_log)
        .groupBy("vehicle_id", *RUN_KEY, "predicted_days")
        .agg(count("*").alias("n"))
    )
    # Forecasts sort first on ties, so they don't match a sale reported on the run date.
    date_desc_window = (
        Window.partitionBy("vehicle_id")
        .orderBy(coalesce("run_date", "feed_date").desc(), isnull("run_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    actual_days = last("days", ignorenulls=True).over(date_desc_window)
    matched = union_all([forecasts, sales]).withColumn(
        "error", col("predicted_days") - actual_days
    )

    n, error = col("n"), col("error")
    n_matched = F.sum(when(error.isNotNull(), n))
    return (
        matched.filter(isnotnull("run_date"))
        .groupBy(*RUN_KEY)
        .agg(
            F.sum(n).alias("n_scores"),
            zeroifnull(n_matched).alias("n_matched"),
            (F.sum(n * error) / n_matched).alias("bias"),
            (F.sum(n * F.abs(error)) / n_matched).alias("mae"),
            sqrt(F.sum(n * error * error) / n_matched).alias("rmse"),
        )
    )


def realized_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's forecast error for active listings against sales reported after the run."""
    warehouse = Warehouse(spark, data_dir)
    return realized_errors(warehouse.score_log(), warehouse.history.records())
