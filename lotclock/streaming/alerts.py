"""Alerts for listing changes that reduce the forecast days on sale."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from lotclock.fields import DAILY_MEASURES
from lotclock.functions.dates import truncate_to_days
from lotclock.models.ensemble import TreeEnsemble
from lotclock.operators.bounded import broadcast_if_small
from lotclock.operators.eligibility import EligibilityRules
from lotclock.operators.ranking import SlicedGroups
from lotclock.operators.reshape import keep_greatest, union_all
from lotclock.sources.codes import DEFAULT_CODES, AllowedCodes
from lotclock.sources.feeds import DAILY
from lotclock.storage.scratch import checkpoint, make_scratch_folder
from lotclock.storage.tables import AppendTable, KeyedTable
from lotclock.streaming.feeds import read_record_stream
from lotclock.streaming.job import StreamJob, merge_batch
from lotclock.warehouse import Warehouse


class ForecastAlerts(StreamJob):
    """Emits an alert when a daily record cuts a vehicle's forecast by at least ``min_gain`` days.

    Records are evaluated in ``line_id`` order. A record dated before a preceding record for the
    same vehicle is stale and ignored. Records with a missing measure are also ignored, since they
    would look like a large change.

    Normally a batch needs only each vehicle's last accepted record. If a lower ``line_id`` arrives
    out of order, the vehicle is recomputed from its full history. Invalidated alerts are retracted
    by a row with a ``change`` of -1, so the result is independent of batch boundaries.
    """

    RULES = EligibilityRules(listed_year=False, required_measures=DAILY_MEASURES)
    RECORD_SCHEMA = (
        "vehicle_id string, line_id bigint, feed_date date, days int, price double"
    )
    ALERT_SCHEMA = """
        line_id bigint, vehicle_id string, feed_date date, old_days int, new_days int,
        old_price double, new_price double, change bigint
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: TreeEnsemble,
        codes: AllowedCodes = DEFAULT_CODES,
        min_gain: int = 5,
    ):
        super().__init__(spark, folder)
        self.model = model
        self.codes = codes
        self.min_gain = min_gain
        # A vehicle's last accepted record has the highest line_id on its latest feed_date.
        keep_latest = partial(
            keep_greatest, keys=["vehicle_id"], order=["feed_date", "line_id"]
        )
        self.last_accepted = KeyedTable(
            spark,
            f"{folder}/last_accepted",
            self.RECORD_SCHEMA,
            keep_latest,
            sorted_by="vehicle_id",
        )
        self.records = AppendTable(
            spark, f"{folder}/records", self.RECORD_SCHEMA, "feed_date"
        )
        self.alerts = AppendTable(
            spark, f"{folder}/alerts", self.ALERT_SCHEMA, "feed_date"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        scored_df = self.model.score(self.RULES.prepare(stream_df, self.codes))
        forecast_days = truncate_to_days().alias("days")
        return scored_df.select(
            "vehicle_id", "line_id", "feed_date", forecast_days, "price"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.records.append(batch_df, batch_id)
        new_records = self.records.read_batch(batch_id)
        # Commit alerts before state, so a replay after a failure in between sees the same state.
        if not self.alerts.holds(batch_id):
            self.alerts.append(self._changes(new_records), batch_id)
        merge_batch(self.last_accepted, new_records, batch_id)

    def read(self) -> DataFrame:
        return _cancel_retracted_alerts(self.alerts.read()).drop("change")

    def _changes(self, new_records: DataFrame) -> DataFrame:
        if not self.last_accepted.layers():
            return self._alerts(new_records)
        first_id = F.min("line_id").alias("first_id")
        vehicles = checkpoint(new_records.groupBy("vehicle_id").agg(first_id))
        previous_state = checkpoint(self.last_accepted.read_keys(vehicles))
        incremental_df = union_all([previous_state, new_records])
        late_keys = previous_state.join(vehicles, "vehicle_id").filter(
            "first_id < line_id"
        )
        late_keys = checkpoint(late_keys.select("vehicle_id"))
        if late_keys.isEmpty():
            return self._alerts(incremental_df)

        late_keys = broadcast_if_small(late_keys)
        history_df = self.records.read().join(late_keys, "vehicle_id", "left_semi")
        records = union_all(
            [incremental_df.join(late_keys, "vehicle_id", "left_anti"), history_df]
        )
        old_alerts = self.alerts.read().join(late_keys, "vehicle_id", "left_semi")
        return _cancel_retracted_alerts(
            union_all(
                [
                    self._alerts(records),
                    old_alerts.withColumn("change", -old_alerts.change),
                ]
            )
        )

    def _alerts(self, records: DataFrame) -> DataFrame:
        is_accepted = "feed_date_before IS NULL OR feed_date >= feed_date_before"
        # The struct sorts by line_id first, so the max over preceding rows is the previous record.
        record_struct = struct("line_id", "days", "price")
        return (
            SlicedGroups.cut(records, ["vehicle_id"], ["line_id"])
            .running_max("feed_date")
            .transform(
                lambda df: df.filter(is_accepted).withColumn("step", record_struct)
            )
            .running_max("step")
            .rows()
            .filter(col("step_before.days") - col("days") >= self.min_gain)
            .select(
                "line_id",
                "vehicle_id",
                "feed_date",
                col("step_before.days").alias("old_days"),
                col("days").alias("new_days"),
                col("step_before.price").alias("old_price"),
                col("price").alias("new_price"),
                lit(1).alias("change"),
            )
        )


def _cancel_retracted_alerts(changes: DataFrame) -> DataFrame:
    """Sum ``change`` per alert and drop alerts that net to zero after retractions."""
    grouped_alerts = changes.groupBy(*changes.drop("change").columns)
    return grouped_alerts.agg(F.sum("change").alias("change")).filter("change != 0")


def stream_forecast_alerts(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    files_per_batch: int | None = None,
    header: str | None = None,
) -> DataFrame:
    """Return alerts for changes, such as price cuts, that reduce a forecast by at least 5 days."""
    warehouse = Warehouse(spark, data_dir)
    path = path or make_scratch_folder(spark, "forecast-alerts")
    job = ForecastAlerts(spark, path, warehouse.saved_model("gbt"), warehouse.codes)
    return job.catch_up(
        read_record_stream(warehouse, DAILY, path, header, files_per_batch)
    )
