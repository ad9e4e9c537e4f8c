"""Serving table with the latest forecast per model and vehicle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lotclock.operators.incremental import merge_by_date
from lotclock.sources.scores import get_active_forecasts
from lotclock.storage.scratch import make_scratch_folder
from lotclock.storage.tables import KeyedTable
from lotclock.warehouse import Warehouse


class LatestPredictionsTable:
    """A persisted table with idempotent, order-independent upserts of scoring runs."""

    SCHEMA = """
        model_name string, vehicle_id string, score_id bigint, run_date date, first_run_date date,
        predicted_days int, predicted_date date
    """
    KEY = ("model_name", "vehicle_id")
    # Field order matters: run_date and then score_id determine the latest score.
    FORECAST = ("run_date", "score_id", "predicted_days", "predicted_date")

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SCHEMA, self._combine)

    def apply(self, score_log: DataFrame) -> None:
        """Upsert runs that are new or have late-arriving scores. Failed scores are ignored."""
        changes = get_active_forecasts(score_log).select(
            *self.KEY, *self.FORECAST, col("run_date").alias("first_run_date")
        )
        merge_by_date(self.table, changes, "run_date")

    def read(self) -> DataFrame:
        """Read the table as of its last completed merge."""
        return self.table.read()

    def _combine(self, df: DataFrame) -> DataFrame:
        latest_forecast = F.max(struct(*self.FORECAST))
        return df.groupBy(*self.KEY).agg(
            *(latest_forecast[name].alias(name) for name in self.FORECAST),
            F.min("first_run_date").alias("first_run_date"),
        )


def upsert_latest_predictions(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert each run's logged scores into the serving table at ``path`` and return the table."""
    table = LatestPredictionsTable(
        spark, path or make_scratch_folder(spark, "latest-predictions")
    )
    table.apply(Warehouse(spark, data_dir).score_log())
    return table.read()
