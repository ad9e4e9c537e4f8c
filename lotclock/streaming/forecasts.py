"""Streaming job that scores daily listings as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotclock.functions.dates import predicted_date, truncate_to_days
from lotclock.models.ensemble import TreeEnsemble
from lotclock.operators.eligibility import DAILY_LISTINGS
from lotclock.operators.reshape import keep_greatest
from lotclock.sources.codes import DEFAULT_CODES, AllowedCodes
from lotclock.sources.feeds import DAILY
from lotclock.storage.scratch import make_scratch_folder
from lotclock.storage.tables import KeyedTable
from lotclock.streaming.feeds import read_record_stream
from lotclock.streaming.job import StreamJob, merge_batch
from lotclock.warehouse import Warehouse


class ServingForecasts(StreamJob):
    """Maintains the forecast for each vehicle's latest record in the daily stream.

    Corrections overwrite the original record. Late-arriving records for earlier dates are ignored.
    """

    SCHEMA = "vehicle_id string, line_id bigint, feed_date date, pred_days int, predicted_date date"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: TreeEnsemble,
        codes: AllowedCodes = DEFAULT_CODES,
    ):
        super().__init__(spark, folder)
        self.model = model
        self.codes = codes
        keep_latest = partial(
            keep_greatest, keys=["vehicle_id"], order=["feed_date", "line_id"]
        )
        self.forecasts = KeyedTable(
            spark, f"{folder}/forecasts", self.SCHEMA, keep_latest
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        scored_df = self.model.score(DAILY_LISTINGS.prepare(stream_df, self.codes))
        forecasts = scored_df.select(
            "vehicle_id", "line_id", "feed_date", truncate_to_days().alias("pred_days")
        )
        return forecasts.withColumn(
            "predicted_date", predicted_date("feed_date", "pred_days")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(self.forecasts, batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.forecasts.read()


def stream_score_daily_feed(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    files_per_batch: int | None = None,
    header: str | None = None,
) -> DataFrame:
    """Update the serving table at ``path`` from the daily feed and return it."""
    warehouse = Warehouse(spark, data_dir)
    path = path or make_scratch_folder(spark, "serving-forecasts")
    job = ServingForecasts(spark, path, warehouse.saved_model("gbt"), warehouse.codes)
    return job.catch_up(
        read_record_stream(warehouse, DAILY, path, header, files_per_batch)
    )
