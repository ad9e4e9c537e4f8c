"""Jobs that ingest delivered files into tables and quarantine malformed records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from lotclock.errors import InputError
from lotclock.sources.active import read_active
from lotclock.sources.feeds import DAILY, HISTORY, Feed
from lotclock.storage import files
from lotclock.storage.folders import (
    overwrite_folder,
    overwrite_partitions,
    require_disjoint_paths,
)


def ingest_history(
    spark: SparkSession,
    feed_path: str,
    table_path: str,
    quarantine_path: str,
    header: str | None = None,
) -> DataFrame:
    """Load history files into a table of twelve string columns and return it.

    Malformed lines are quarantined unchanged, with the reason. A rerun overwrites both outputs.
    """
    feed = Feed.from_files(spark, feed_path, HISTORY, header)
    require_disjoint_paths(spark, [feed_path], [table_path, quarantine_path])
    records = feed.text_records().select(*HISTORY.positions)
    overwrite_folder(records, table_path)
    overwrite_folder(feed.rejects(), quarantine_path)
    return spark.read.schema(records.schema).parquet(table_path)


def ingest_daily(
    spark: SparkSession,
    feed_path: str,
    table_path: str,
    quarantine_path: str,
    header: str | None = None,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Load daily files into a typed table partitioned by feed date and return it.

    ``feed_path`` contains partitions such as ``feed_date=2017-06-12``. Only the partitions for
    ``dates`` (by default, all available dates) are overwritten in the table and the quarantine.
    """
    files.require_exists(spark, feed_path, "daily feed")
    require_disjoint_paths(spark, [feed_path], [table_path, quarantine_path])
    available_dates = files.list_dates(spark, feed_path, "feed_date")
    dates = available_dates if dates is None else list(dates)
    missing = sorted(set(dates) - set(available_dates))
    if missing or not available_dates:
        raise InputError(
            f"no folder feed_date={missing[0] if missing else '...'} in {feed_path}"
        )

    feed = Feed.from_files(spark, feed_path, DAILY, header)
    records = feed.records().select("feed_date", *DAILY.positions)
    for df, path in ((records, table_path), (feed.rejects(), quarantine_path)):
        filtered_df = df.filter(col("feed_date").isin(dates))
        overwrite_partitions(filtered_df, path, ["feed_date"], [[day] for day in dates])
    return (
        spark.read.schema(records.schema).parquet(table_path).select(*records.columns)
    )


def ingest_active(
    spark: SparkSession, active_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load active listing extracts into a table with a unified schema and return it.

    Rows without a vehicle id are quarantined. A rerun overwrites both outputs.
    """
    listings = read_active(spark, active_path)
    require_disjoint_paths(spark, [active_path], [table_path, quarantine_path])
    id_is_null = isnull("vehicle_id")
    overwrite_folder(listings.filter(~id_is_null), table_path)
    overwrite_folder(
        listings.filter(id_is_null).withColumn("reason", lit("no_id")), quarantine_path
    )
    return spark.read.schema(listings.schema).parquet(table_path)
