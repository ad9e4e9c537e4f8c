"""Incremental ingestion of history files into the training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, unhex

from lotclock.fields import FEATURES
from lotclock.functions.holdout import side
from lotclock.operators.eligibility import SALES
from lotclock.sources.codes import DEFAULT_CODES, AllowedCodes
from lotclock.sources.feeds import HISTORY
from lotclock.storage.scratch import make_scratch_folder
from lotclock.storage.tables import AppendTable
from lotclock.streaming.feeds import read_record_stream
from lotclock.streaming.job import StreamJob
from lotclock.warehouse import Warehouse


class TrainingTable(StreamJob):
    """Stores the eligible sales from a stream of history records.

    Lines are deduplicated within each feed date, no matter how late a duplicate arrives. The
    deduplication key is the line's SHA-256 digest, because the raw text can be many kilobytes.
    """

    SCHEMA = """
        feed_date date, vehicle_id string, side string, dma_code string, make_id string,
        make_model_id string, model_year string, trim_id string, mileage double, price double,
        photo_count double, vdp_views double, days double, line_digest binary
    """
    COLUMNS = ("feed_date", "vehicle_id", "side", *FEATURES, "days")

    def __init__(
        self, spark: SparkSession, folder: str, codes: AllowedCodes = DEFAULT_CODES
    ):
        super().__init__(spark, folder)
        self.codes = codes
        self.sales = AppendTable(spark, f"{folder}/sales", self.SCHEMA, "feed_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        sales = SALES.prepare(stream, self.codes).withColumn("side", side())
        return sales.select(
            *self.COLUMNS, unhex(sha2("line", 256)).alias("line_digest")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.sales.append_new(batch, batch_id, ["line_digest"])

    def read(self) -> DataFrame:
        return self.sales.read().select(*self.COLUMNS)


def stream_training_table(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    files_per_batch: int | None = None,
    header: str | None = None,
) -> DataFrame:
    """Ingest new history records into the training table at ``path`` and return the table."""
    warehouse = Warehouse(spark, data_dir)
    path = path or make_scratch_folder(spark, "training-table")
    job = TrainingTable(spark, path, warehouse.codes)
    return job.catch_up(
        read_record_stream(warehouse, HISTORY, path, header, files_per_batch)
    )
