"""Infer training labels from the daily feed before the weekly sales reports arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, lag, lit, max_by, when

from lotclock.warehouse import Warehouse

# The feed skips days, so a listing must be absent for this many days before it counts as sold.
ABSENCE_DAYS = 3


def build_listing_intervals(
    daily_feed: DataFrame, last_feed_date: date | None, absence_days: int = ABSENCE_DAYS
) -> DataFrame:
    """Sessionize the daily feed into one row per vehicle and continuous listing interval.

    Records are first deduplicated by vehicle and date, so each window partition holds at most one
    row per calendar day.
    """
    deduplicated = (
        daily_feed.filter("days >= 0")
        .groupBy("vehicle_id", "feed_date")
        .agg(*(max_by(name, "line_id").alias(name) for name in ("price", "days")))
    )
    window = Window.partitionBy("vehicle_id").orderBy("feed_date")
    gap = datediff("feed_date", lag("feed_date").over(window))
    sessionized = deduplicated.withColumn(
        "spell_no", count_if(gap > absence_days).over(window)
    )

    is_sold = datediff(lit(last_feed_date), F.max("feed_date")) >= absence_days
    intervals = sessionized.groupBy("vehicle_id", "spell_no").agg(
        F.min("feed_date").alias("first_seen"),
        F.max("feed_date").alias("last_seen"),
        count("*").alias("n_days_seen"),
        max_by("price", "feed_date").alias("last_price"),
        is_sold.alias("sold"),
        when(is_sold, max_by("days", "feed_date") + 1).alias("days_infer"),
    )
    return intervals.drop("spell_no")


def infer_days_on_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing intervals, with inferred days on sale for those that have ended."""
    warehouse = Warehouse(spark, data_dir)
    return build_listing_intervals(
        warehouse.daily.records(), warehouse.latest("daily_feed", "feed_date")
    )
