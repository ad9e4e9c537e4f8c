"""Drift monitors that indicate when a model needs retraining.

Their state grows with the number of dates and category values rather than listings, so they are
plain streaming aggregations: Spark manages the state and emits the full result for each batch.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, date_sub, explode, trunc

from lotclock.features.vocabulary import CATEGORY_KEYS, explode_categories, count_values
from lotclock.functions.metrics import error, error_summary
from lotclock.models.ensemble import TreeEnsemble
from lotclock.operators.eligibility import DAILY_LISTINGS, SALES
from lotclock.scoring.active import score_with_models
from lotclock.sources.codes import DEFAULT_CODES, AllowedCodes
from lotclock.sources.feeds import DAILY, HISTORY
from lotclock.storage.scratch import make_scratch_folder
from lotclock.storage.tables import SnapshotTable
from lotclock.streaming.feeds import read_record_stream
from lotclock.streaming.job import StreamJob
from lotclock.warehouse import Warehouse


class Monitor(StreamJob):
    """A streaming aggregation whose current result is published as a table."""

    output_mode = "complete"
    SCHEMA: str

    def __init__(self, spark: SparkSession, folder: str, codes: AllowedCodes):
        super().__init__(spark, folder)
        self.codes = codes
        self.summary = SnapshotTable(spark, f"{folder}/summary", self.SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Publish replayed batches too: Spark commits state only after a batch's rows are consumed.
        self.summary.publish(batch)

    def read(self) -> DataFrame:
        return self.summary.read()


class ErrorMonitor(Monitor):
    """Tracks each model's error on the history stream over sliding windows starting on Mondays."""

    SCHEMA = """
        model_name string, period_start date, n_records bigint, bias double, mae double, rmse double
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: Mapping[str, TreeEnsemble],
        codes: AllowedCodes = DEFAULT_CODES,
        period_weeks: int = 4,
    ):
        super().__init__(spark, folder, codes)
        self.models = models
        self.period_weeks = period_weeks

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Build windows from calendar dates, as a timestamp window would shift with the time zone.
        monday = trunc("feed_date", "week")
        period_starts = array(
            *(date_sub(monday, 7 * n) for n in range(self.period_weeks))
        )
        return (
            score_with_models(SALES.prepare(stream, self.codes), self.models)
            .withColumn("period_start", explode(period_starts))
            .groupBy("model_name", "period_start")
            .agg(count("*").alias("n_records"), *error_summary(error()))
        )


class UnseenCategoryMonitor(Monitor):
    """Tracks category values in the daily stream that are absent from the ``train`` sales."""

    SCHEMA = """
        category_name string, category_value string, n_records bigint,
        first_feed_date date, last_feed_date date
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        train: DataFrame,
        codes: AllowedCodes = DEFAULT_CODES,
    ):
        super().__init__(spark, folder, codes)
        self.train = train
        self.known = SnapshotTable(
            spark, f"{folder}/known", "category_name string, category_value string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Snapshot the known values on the first run so counts stay consistent across restarts.
        if self.known.newest() is None:
            self.known.publish(count_values(self.train).select(*CATEGORY_KEYS))
        return (
            explode_categories(
                DAILY_LISTINGS.prepare(stream, self.codes), keep=["feed_date"]
            )
            .groupBy(*CATEGORY_KEYS)
            .agg(
                count("*").alias("n_records"),
                F.min("feed_date").alias("first_feed_date"),
                F.max("feed_date").alias("last_feed_date"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Anti-join after aggregating: with one row per value, the join has no hot keys.
        super().apply(
            batch.join(self.known.read(), list(CATEGORY_KEYS), "left_anti"), batch_id
        )


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    files_per_batch: int | None = None,
    header: str | None = None,
) -> DataFrame:
    """Compute the saved models' error over sliding four-week windows as new sales arrive."""
    warehouse = Warehouse(spark, data_dir)
    path = path or make_scratch_folder(spark, "error-monitor")
    job = ErrorMonitor(spark, path, warehouse.saved_models(), warehouse.codes)
    return job.catch_up(
        read_record_stream(warehouse, HISTORY, path, header, files_per_batch)
    )


def stream_unseen_categories(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    files_per_batch: int | None = None,
    header: str | None = None,
) -> DataFrame:
    """Find markets, vehicle models, years and trims in the daily feed not seen in training."""
    warehouse = Warehouse(spark, data_dir)
    path = path or make_scratch_folder(spark, "unseen-categories")
    job = UnseenCategoryMonitor(spark, path, warehouse.train_sales(), warehouse.codes)
    return job.catch_up(
        read_record_stream(warehouse, DAILY, path, header, files_per_batch)
    )
