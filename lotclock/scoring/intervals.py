"""Prediction intervals estimated from the model's residuals on historical sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from lotclock.functions.dates import clamp_days
from lotclock.functions.holdout import is_train_vehicle
from lotclock.operators.bounded import broadcast_if_small
from lotclock.operators.ranking import decile, rank_values
from lotclock.storage.scratch import checkpoint
from lotclock.warehouse import Warehouse


def compute_residual_quantiles(history: DataFrame) -> DataFrame:
    """Compute the exact p10 and p90 of the residuals, per market and overall (null market)."""
    residuals = history.select(
        "dma_code", (col("days") - col("prediction")).alias("value")
    )
    grouped = residuals.groupingSets(
        [["dma_code", "value"], ["value"]], "dma_code", "value"
    )
    return (
        rank_values(grouped.agg(count("*").alias("n")), ["dma_code"])
        .groupBy("dma_code")
        .agg(
            F.sum("n").alias("n_sales"), decile(1).alias("low"), decile(9).alias("high")
        )
    )


def add_prediction_intervals(
    scored: DataFrame, history: DataFrame, min_sales: int = 50
) -> DataFrame:
    """Add an 80% prediction interval based on each market's residuals in ``history``.

    Markets with fewer than ``min_sales`` sales fall back to the overall residual quantiles.
    """
    quantiles = checkpoint(compute_residual_quantiles(history))
    overall = quantiles.filter(isnull("dma_code")).first() or {
        "low": None,
        "high": None,
    }
    bounds = (
        clamp_days(col("prediction") + coalesce(bound, lit(overall[bound]))).alias(
            f"{bound}_days"
        )
        for bound in ("low", "high")
    )
    scope = when(isnull("n_sales"), "all").otherwise("market").alias("scope_name")
    market_quantiles = broadcast_if_small(quantiles.filter(col("n_sales") >= min_sales))
    return scored.join(market_quantiles, "dma_code", "left").select(
        *scored.columns, scope, *bounds
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holdout sale with the saved GBT model and add an 80% prediction interval."""
    warehouse = Warehouse(spark, data_dir)
    scored = warehouse.saved_model("gbt").score(warehouse.sales())
    intervals = add_prediction_intervals(
        scored.filter(~is_train_vehicle()), scored.filter(is_train_vehicle())
    )
    return intervals.select(
        "line_id", "scope_name", "days", "prediction", "low_days", "high_days"
    )
