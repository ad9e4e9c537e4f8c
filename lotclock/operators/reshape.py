"""Shared helpers for reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct


def explode_entries(entries: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression for ``select`` that explodes each row into one row per entry.

    All entries must map the same column names to columns or literals.
    """
    structs = (
        struct(*(lit(v).alias(name) for name, v in entry.items())) for entry in entries
    )
    return inline(array(*structs))


def compute_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns like ``withColumns``, but evaluate expensive, reused expressions only once.

    Predicate pushdown inlines a projected expression into every filter that references it. Spark
    can't inline generator output, so the columns are produced by a single-row generator.
    """
    return rows.select("*", explode_entries([columns]))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values.

    Using an aggregation instead of a window shuffles only one row per key from each task.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    max_per_key = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_greatest")
    )
    return max_per_key.select(*keys, "_greatest.*")
