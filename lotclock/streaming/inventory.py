"""Streaming aggregation of daily inventory, price and listing age metrics per market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when, zeroifnull

from lotclock.functions.dates import days_late
from lotclock.operators.reshape import union_all
from lotclock.sources.feeds import DAILY
from lotclock.storage.scratch import cached, make_scratch_folder
from lotclock.storage.tables import AppendTable, KeyedTable
from lotclock.streaming.feeds import read_record_stream
from lotclock.streaming.job import StreamJob, merge_batch
from lotclock.warehouse import Warehouse


class MarketInventory(StreamJob):
    """Aggregates a stream of daily records by feed date and market.

    Records that arrive more than ``grace_days`` after their feed date count only toward
    ``n_too_late``. Lateness uses each record's ``landed_at``, so processing order doesn't matter.
    """

    DAY = ("feed_date", "dma_code")
    SIGHTING_SCHEMA = "feed_date date, dma_code string, vehicle_id string"
    TOTALS_SCHEMA = """
        feed_date date, dma_code string, n_records bigint, n_vehicles bigint, n_too_late bigint,
        price_sum double, n_prices bigint, days_sum double, n_days bigint
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 3):
        super().__init__(spark, folder)
        self.grace_days = grace_days
        self.seen = AppendTable(
            spark, f"{folder}/seen", self.SIGHTING_SCHEMA, "feed_date"
        )
        self.totals = KeyedTable(
            spark, f"{folder}/totals", self.TOTALS_SCHEMA, self._add_up
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_on_time = days_late(col("landed_at"), col("feed_date")) <= self.grace_days
        return stream_df.select(
            *self.DAY,
            "vehicle_id",
            is_on_time.alias("in_time"),
            when(is_on_time & (col("price") > 0), col("price")).alias("price"),
            when(is_on_time & (col("days") >= 0), col("days")).alias("days"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Count each vehicle only in its first batch, so exact distinct counts are additive.
            vehicle_keys = batch_df.filter("in_time").select(*self.DAY, "vehicle_id")
            self.seen.append_new(vehicle_keys, batch_id, ["dma_code", "vehicle_id"])
            new_vehicles = self.seen.read_batch(batch_id)
            vehicle_counts = new_vehicles.groupBy(*self.DAY).agg(
                count("*").alias("n_vehicles")
            )
            batch_totals = batch_df.groupBy(*self.DAY).agg(
                count_if("in_time").alias("n_records"),
                count_if(~col("in_time")).alias("n_too_late"),
                F.sum("price").alias("price_sum"),
                count("price").alias("n_prices"),
                F.sum("days").alias("days_sum"),
                count("days").alias("n_days"),
            )
            merge_batch(
                self.totals, union_all([batch_totals, vehicle_counts]), batch_id
            )

    def read(self) -> DataFrame:
        return self.totals.read().select(
            *self.DAY,
            "n_records",
            zeroifnull("n_vehicles").alias("n_vehicles"),
            try_divide("price_sum", "n_prices").alias("mean_price"),
            try_divide("days_sum", "n_days").alias("mean_days"),
            "n_too_late",
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        metric_columns = df.drop(*self.DAY).columns
        return df.groupBy(*self.DAY).agg(
            *(F.sum(name).alias(name) for name in metric_columns)
        )


def stream_market_inventory(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    files_per_batch: int | None = None,
    header: str | None = None,
) -> DataFrame:
    """Update the daily per-market metrics at ``path`` and return them."""
    path = path or make_scratch_folder(spark, "market-inventory")
    records = read_record_stream(
        Warehouse(spark, data_dir), DAILY, path, header, files_per_batch
    )
    return MarketInventory(spark, path).catch_up(records)
