"""Days-on-sale statistics and survival curves."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    isnotnull,
    lit,
    max_by,
    product,
    when,
)

from lotclock.features.labels import ABSENCE_DAYS
from lotclock.fields import ALL
from lotclock.operators.eligibility import days_in_range
from lotclock.operators.ranking import median, rank_values
from lotclock.operators.reshape import compute_once, explode_entries
from lotclock.sources.codes import AllowedCodes
from lotclock.warehouse import Warehouse

SEGMENT_KEYS = ("dma_code", "make_id", "model_year")


def summarize_segments(sales: DataFrame) -> DataFrame:
    """Roll up counts, mean and exact median days on sale: overall, then by market, make and year."""
    keys = ["level_no", *SEGMENT_KEYS]
    levels = explode_entries(
        {
            "level_no": level,
            **{c: col(c) if c in SEGMENT_KEYS[:level] else ALL for c in SEGMENT_KEYS},
        }
        for level in range(len(SEGMENT_KEYS) + 1)
    )
    base_counts = sales.groupBy(*SEGMENT_KEYS, col("days").alias("value")).agg(
        count("*").alias("n")
    )
    counts = (
        base_counts.select(levels, "value", "n")
        .groupBy(*keys, "value")
        .agg(F.sum("n").alias("n"))
    )
    duration_stats = (
        rank_values(counts, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_sold"),
            (F.sum(col("value") * col("n")) / F.sum("n")).alias("mean_days"),
            median().alias("median_days"),
        )
    )
    vehicle_counts = (
        sales.select(levels, "vehicle_id")
        .groupBy(*keys)
        .agg(count_distinct("vehicle_id").alias("n_vehicles"))
    )
    summary = duration_stats.join(vehicle_counts, keys)
    return summary.select(*keys, "n_sold", "n_vehicles", "mean_days", "median_days")


def survival_curves(
    daily_feed: DataFrame, codes: AllowedCodes, last_feed_date: date | None
) -> DataFrame:
    """Compute the Kaplan-Meier probability of still being on sale, by market and listing age.

    A vehicle's last appearance in the feed is treated as its sale. The last few feed dates are
    excluded, because a sale on those dates is indistinguishable from a gap in the feed.
    """
    is_outcome_known = datediff(lit(last_feed_date), "feed_date") >= ABSENCE_DAYS
    is_eligible = is_outcome_known & days_in_range(low=0) & codes.listed("make_id")
    # Keep ineligible records here: they still show that the vehicle was listed on that date.
    observations = (
        compute_once(daily_feed, {"counted_line": when(is_eligible, col("line_id"))})
        .groupBy("vehicle_id", "feed_date")
        .agg(
            *(max_by(name, "counted_line").alias(name) for name in ("dma_code", "days"))
        )
    )
    # Window partitions are small: one row per date for a vehicle, and one per age for a market.
    last_seen = F.max("feed_date").over(Window.partitionBy("vehicle_id"))
    age_window = Window.partitionBy("dma_code").orderBy("age_days")
    survival_rate = 1 - col("n_sold") / col("n_at_risk")
    return (
        observations.withColumn("sold", col("feed_date") == last_seen)
        .filter(isnotnull("days"))
        .groupBy("dma_code", floor("days").cast("int").alias("age_days"))
        .agg(count("*").alias("n_at_risk"), count_if("sold").alias("n_sold"))
        .withColumn("still_on_sale", product(survival_rate).over(age_window))
    )


def days_on_sale_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days on sale for eligible sales, overall and by market, make and year."""
    return summarize_segments(Warehouse(spark, data_dir).sales())


def still_on_sale_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's survival curve by listing age, including unsold (censored) listings."""
    warehouse = Warehouse(spark, data_dir)
    last_feed_date = warehouse.latest("daily_feed", "feed_date")
    return survival_curves(warehouse.daily.records(), warehouse.codes, last_feed_date)
