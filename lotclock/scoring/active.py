"""Forecasts for the weekly snapshots of active listings."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, row_number

from lotclock.errors import ModelError
from lotclock.fields import DEFAULT_RUN_DATE
from lotclock.functions.dates import forecast_columns
from lotclock.functions.holdout import is_train_vehicle
from lotclock.models.ensemble import TreeEnsemble
from lotclock.models.learners import Forest, train
from lotclock.operators.eligibility import COMPLETE_ACTIVE_LISTINGS, COMPLETE_SALES
from lotclock.operators.reshape import explode_entries
from lotclock.warehouse import Warehouse


def score_with_models(
    listings: DataFrame, models: Mapping[str, TreeEnsemble]
) -> DataFrame:
    """Return one row per listing and model, with ``model_name`` and ``prediction``, in one scan."""
    if not models:
        raise ModelError("there is no model to score with")
    scored, predictions = listings, []
    for index, (name, model) in enumerate(models.items()):
        scored = model.score(scored, f"_prediction_{index}")
        predictions.append(
            {"model_name": name, "prediction": col(f"_prediction_{index}")}
        )
    return scored.select(*listings.columns, explode_entries(predictions))


def rank_fastest_selling(
    scored: DataFrame, run_date: date, top_n: int = 10
) -> DataFrame:
    """Return each market's ``top_n`` fastest-selling vehicles, by minimum predicted days.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most
    ``top_n`` rows per market, even for large markets.
    """
    window = Window.partitionBy("dma_code").orderBy(
        asc_nulls_last("predicted_days"), "vehicle_id"
    )
    return (
        scored.groupBy("dma_code", "vehicle_id")
        .agg(F.min("prediction").alias("prediction"))
        .withColumns(forecast_columns(run_date))
        .withColumn("rank_no", row_number().over(window))
        .filter(col("rank_no") <= top_n)
        .select("dma_code", "rank_no", "vehicle_id", "predicted_days", "predicted_date")
    )


def score_active_with_saved_trees(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Score every eligible active listing with each saved model."""
    warehouse = Warehouse(spark, data_dir)
    scored = score_with_models(warehouse.active_listings(), warehouse.saved_models())
    columns = ["model_name", "vehicle_id", "snapshot_date", "dma_code", "prediction"]
    return scored.select(*columns).withColumns(forecast_columns(run_date))


def forecast_active_listings(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Train a forest on past sales and forecast the sale date of every complete active listing."""
    warehouse = Warehouse(spark, data_dir)
    sales = warehouse.sales(COMPLETE_SALES).filter(is_train_vehicle())
    model = train(sales, Forest(n_trees=3, max_depth=3))
    scored = model.ensemble.score(warehouse.active_listings(COMPLETE_ACTIVE_LISTINGS))
    return scored.withColumns(forecast_columns(run_date)).select(
        "vehicle_id", "snapshot_date", "predicted_days", "predicted_date"
    )


def soonest_to_sell_by_market(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Score the latest snapshot with the saved forest; return each market's ten fastest sellers."""
    warehouse = Warehouse(spark, data_dir)
    is_latest = col("snapshot_date") == warehouse.latest(
        "active_listings", "snapshot_date"
    )
    listings = warehouse.active_listings(COMPLETE_ACTIVE_LISTINGS).filter(is_latest)
    return rank_fastest_selling(
        warehouse.saved_model("forest").score(listings), run_date
    )
