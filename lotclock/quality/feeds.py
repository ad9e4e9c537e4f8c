"""Feed file audits and numeric field profiling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    lit,
    sha2,
    unhex,
    when,
)

from lotclock.fields import NUMERIC_FIELDS
from lotclock.functions.dates import days_late
from lotclock.functions.text import to_number
from lotclock.operators.reshape import compute_once, explode_entries, union_all
from lotclock.sources.feeds import Feed
from lotclock.warehouse import Warehouse

FILE_KEY = ("file_name", "feed_date")
COUNT_COLUMN_BY_LINE_TYPE = {
    "header": "n_headers",
    "short": "n_short",
    "no_id": "n_no_id",
    "record": "n_records",
}


def audit_files(feed: Feed) -> DataFrame:
    """Return line counts by type, duplicate counts and days late for each archived file.

    Duplicates are detected by SHA-256 digest to avoid shuffling the full line text.
    """
    line_type = col("verdict")
    line_count = col("copies")
    grouped_lines = (
        feed.classified()
        .groupBy(
            *FILE_KEY, "verdict", when(line_type == "record", unhex(sha2("line", 256)))
        )
        .agg(count("*").alias("copies"), F.max("landed_at").alias("landed_at"))
    )

    def sum_for_type(value: Column, target_type: str) -> Column:
        return F.sum(when(line_type == target_type, value).otherwise(0))

    return grouped_lines.groupBy(
        lit(feed.layout.name).alias("feed_name"), *FILE_KEY
    ).agg(
        F.sum(line_count).alias("n_lines"),
        *(
            sum_for_type(line_count, kind).alias(name)
            for kind, name in COUNT_COLUMN_BY_LINE_TYPE.items()
        ),
        sum_for_type(line_count - 1, "record").alias("n_repeats"),
        days_late(F.max("landed_at"), col("feed_date")).alias("days_late"),
    )


def profile_numbers(listings: DataFrame) -> DataFrame:
    """Return one row of statistics per numeric field present, whether string or numeric in type."""
    dtypes = dict(listings.dtypes)
    fields = [name for name in NUMERIC_FIELDS if name in dtypes]
    string_fields = {name for name in fields if dtypes[name] == "string"}
    numeric_columns = {
        f"_{name}": (
            to_number(name) if name in string_fields else col(name).cast("double")
        )
        for name in fields
    }

    def profile_field(name: str) -> dict[str, object]:
        value = col(f"_{name}")
        is_blank = col(name) == "" if name in string_fields else isnull(name)
        return {
            "field_name": name,
            "n_rows": count("*"),
            "n_blank": count_if(is_blank),
            "n_malformed": count("*") - count_if(is_blank) - count(value),
            "n_zero": count_if(value == 0),
            "n_negative": count_if(value < 0),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "mean_value": avg(value),
        }

    return compute_once(listings, numeric_columns).select(
        explode_entries(map(profile_field, fields))
    )


def audit_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid, rejected and duplicate line counts and the arrival delay of each feed file."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(map(audit_files, (warehouse.history, warehouse.daily)))


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both feeds' rejected lines, with source file and reason, to report to the provider."""
    warehouse = Warehouse(spark, data_dir)
    rejects = union_all(
        feed.rejects().withColumn("feed_name", lit(feed.layout.name))
        for feed in (warehouse.history, warehouse.daily)
    )
    return rejects.select("feed_name", "line_id", *FILE_KEY, "reason", "line")


def profile_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile blank, malformed, zero and negative values per numeric field, before filtering."""
    warehouse = Warehouse(spark, data_dir)
    sources = {
        "history": warehouse.history.text_records(),
        "daily": warehouse.daily.text_records(),
        "active": warehouse.table("active_listings"),
    }
    return union_all(
        profile_numbers(df).select(lit(name).alias("source_name"), "*")
        for name, df in sources.items()
    )
