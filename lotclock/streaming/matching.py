"""Incremental join of published forecasts to the sales reported within a time horizon."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    isnotnull,
    sequence,
    struct,
    unix_date,
)

from lotclock.evaluation.outcomes import filter_matchable_sales
from lotclock.operators.joins import salted_join
from lotclock.operators.reshape import union_all
from lotclock.sources.feeds import HISTORY
from lotclock.sources.scores import get_active_forecasts
from lotclock.storage.scratch import make_scratch_folder
from lotclock.storage.tables import AppendTable
from lotclock.streaming.feeds import read_record_stream
from lotclock.streaming.job import StreamJob
from lotclock.warehouse import Warehouse

SCORE_COLUMNS = ("score_id", "model_name", "vehicle_id", "predicted_days")
SALE_COLUMNS = ("line_id", "vehicle_id", "days")


def union_scores_and_sales(score_log: DataFrame, history: DataFrame) -> DataFrame:
    """Union scores and sales into a single event stream for :class:`ScoreSaleMatcher`."""
    scores = get_active_forecasts(score_log).select(
        *SCORE_COLUMNS, col("run_date").alias("event_date")
    )
    sales = filter_matchable_sales(history).select(
        *SALE_COLUMNS, col("feed_date").alias("event_date")
    )
    return union_all([scores, sales])


class ScoreSaleMatcher(StreamJob):
    """Joins each forecast to its vehicle's sales reported 1 to ``horizon_days`` days later.

    Both sides are stored by date. Each batch joins its new rows on either side to the other side's
    rows within the horizon, so every pair is emitted exactly once, when its second row arrives.
    Unlike a stream-stream join, these joins can be salted to spread a skewed vehicle across tasks.
    """

    EVENT_SCHEMA = """
        score_id bigint, model_name string, vehicle_id string, predicted_days int,
        line_id bigint, days double, event_date date
    """
    PAIR_SCHEMA = """
        score_id bigint, line_id bigint, model_name string, vehicle_id string, predicted_days int,
        actual_days double, error_days double, run_date date
    """

    def __init__(self, spark: SparkSession, folder: str, horizon_days: int = 28):
        super().__init__(spark, folder)
        self.delays = range(1, horizon_days + 1)
        self.events = AppendTable(
            spark, f"{folder}/events", self.EVENT_SCHEMA, "event_date"
        )
        self.pairs = AppendTable(spark, f"{folder}/pairs", self.PAIR_SCHEMA, "run_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.events.append(batch, batch_id)
        new_events = self.events.read_batch(batch_id)
        dates = self.events.dates_of(batch_id)
        later_events = self.events.read_before(
            batch_id + 1, _shift_dates(dates, self.delays)
        )
        pairs = self._pair(new_events, later_events)
        if batch_id > 0:
            earlier_events = self.events.read_before(
                batch_id, _shift_dates(dates, [-n for n in self.delays])
            )
            pairs = pairs.union(self._pair(earlier_events, new_events))
        self.pairs.append(pairs, batch_id)

    def read(self) -> DataFrame:
        return self.pairs.read().drop("run_date")

    def _pair(self, score_events: DataFrame, sale_events: DataFrame) -> DataFrame:
        event_date = col("event_date")
        scores = score_events.filter(isnotnull("score_id")).select(
            *SCORE_COLUMNS, event_date.alias("run_date")
        )
        sales = sale_events.filter(isnotnull("line_id")).select(
            *SALE_COLUMNS, event_date.alias("feed_date")
        )
        in_horizon = datediff("feed_date", "run_date").between(
            self.delays[0], self.delays[-1]
        )
        # Bin the range join into horizon-length periods. A score's horizon overlaps at most two,
        # so adding the period to the join key avoids generating pairs that are far apart in time.
        first, last = (
            self._period(date_add("run_date", self.delays[i])) for i in (0, -1)
        )
        scores = scores.withColumn("period", explode(sequence(first, last)))
        sales = sales.withColumn("period", self._period(col("feed_date")))
        join_key = struct("vehicle_id", "period").alias("key")
        return (
            salted_join(
                scores.select(join_key, *SCORE_COLUMNS, "run_date"),
                sales.select(join_key, "line_id", "days", "feed_date"),
                "key",
            )
            .filter(in_horizon)
            .select(
                *SCORE_COLUMNS, "run_date", "line_id", col("days").alias("actual_days")
            )
            .withColumn("error_days", col("predicted_days") - col("actual_days"))
        )

    def _period(self, date_col: Column) -> Column:
        return floor(unix_date(date_col) / len(self.delays))


def _shift_dates(dates: Iterable[date], offsets: Sequence[int]) -> list[date]:
    return sorted({day + timedelta(offset) for day in dates for offset in offsets})


def stream_match_scores_to_sales(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    files_per_batch: int | None = None,
    header: str | None = None,
) -> DataFrame:
    """Match each published forecast to its vehicle's sales in the following four weeks."""
    warehouse = Warehouse(spark, data_dir)
    path = path or make_scratch_folder(spark, "score-sale-pairs")
    score_log = warehouse.stream("score_log", files_per_batch)
    history = read_record_stream(warehouse, HISTORY, path, header, files_per_batch)
    return ScoreSaleMatcher(spark, path).catch_up(
        union_scores_and_sales(score_log, history)
    )
