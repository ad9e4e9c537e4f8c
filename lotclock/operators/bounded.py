"""Collect and broadcast helpers that enforce size limits."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotclock.errors import SizeLimitError
from lotclock.storage.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20
# 100 years of dates. Per-date state scales with the date range, not the number of listings.
MAX_DATES = 36_525


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ``SizeLimitError`` instead of truncating above ``max_rows``."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise SizeLimitError(f"expected at most {max_rows:,} {description}, found more")
    return collected


def collect_distinct_dates(rows: DataFrame, column: str) -> list[date]:
    """Return the distinct values of a date column in ascending order."""
    collected = collect_bounded(rows.select(column).distinct(), MAX_DATES, "dates")
    return sorted(row[0] for row in collected)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed or saved table if its size is within the limit.

    Larger tables use a shuffle join, where adaptive query execution (AQE) handles skew. That only
    works because the table is materialized, not the direct output of an aggregation on the join keys.
    """
    return broadcast_by_size(df, df.agg(estimate_size_bytes(df)).first()[0])


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression estimating the in-memory size of ``rows`` in bytes."""
    row_bytes = lit(8 * (len(rows.columns) + 1))
    for field in rows.schema:
        if field.dataType.typeName() in ("string", "binary", "array", "map", "struct"):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return zeroifnull(F.sum(row_bytes))


def broadcast_by_size(df: DataFrame, n_bytes: int) -> DataFrame:
    """Like ``broadcast_if_small``, but use a size precomputed with ``estimate_size_bytes``."""
    return broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``lookup_df``, which must have one row per key. Unmatched rows get nulls."""
    return rows.join(broadcast_if_small(checkpoint(lookup_df)), list(keys), "left")
