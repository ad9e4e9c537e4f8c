"""Exact running totals, ranks and quantiles for groups of any size.

A standard window sorts each group in one task. This module first range-partitions rows by group
and sort key into evenly sized partitions (slices), distributing large groups across tasks. The
window runs within each slice and is then combined with the aggregate of the group's earlier slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    spark_partition_id,
    zeroifnull,
)

from lotclock.storage.scratch import checkpoint

SortOrder = Sequence[str | Column]


@dataclass(frozen=True)
class SlicedGroups:
    """Ordered groups, range-partitioned into slices. ``order`` must be unique within a group."""

    sliced: DataFrame
    by: Sequence[str]
    order: SortOrder
    n_slices: int

    @classmethod
    def cut(cls, df: DataFrame, by: Sequence[str], order: SortOrder) -> Self:
        """Range-partition ``df`` and checkpoint it to keep the sampled boundaries stable."""
        partitioned = df.repartitionByRange(*by, *order)
        sliced = checkpoint(partitioned.withColumn("_slice", spark_partition_id()))
        return cls(sliced, by, order, sliced.rdd.getNumPartitions())

    def rows(self) -> DataFrame:
        """Return the rows with all computed columns, dropping the internal slice ID."""
        return self.sliced.drop("_slice")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``func`` to filter rows or add columns between scans, without repartitioning."""
        return replace(self, sliced=func(self.sliced))

    def running_totals(self, columns: Sequence[str]) -> Self:
        """Add ``<column>_before`` (exclusive running sum) and ``<column>_total`` per group."""
        return self._scan(
            columns, F.sum, lambda *partial_sums: sum(map(zeroifnull, partial_sums))
        )

    def running_max(self, column: str) -> Self:
        """Add ``<column>_before``, the maximum over the group's preceding rows, or null if none."""
        scanned = self._scan([column], F.max, greatest)
        return scanned.transform(lambda df: df.drop(f"{column}_total"))

    def _scan(
        self,
        columns: Sequence[str],
        aggregate: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        keys = ["_slice", *self.by]
        df = self.sliced
        if self.n_slices > 1:
            join_condition = [col(key).eqNullSafe(col(f"_key_{key}")) for key in keys]
            df = df.join(
                broadcast(self._carried(columns, aggregate)), join_condition, "left"
            )

        def get_cross_slice_agg(name: str) -> Column:
            return col(name) if self.n_slices > 1 else lit(None)

        slice_window = Window.partitionBy(*keys).orderBy(*self.order)
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        output_cols = []
        for name in columns:
            before = combine(
                get_cross_slice_agg(f"_before_{name}"),
                aggregate(name).over(preceding_window),
            )
            total = coalesce(
                get_cross_slice_agg(f"_total_{name}"), aggregate(name).over(full_window)
            )
            output_cols += [
                before.alias(f"{name}_before"),
                total.alias(f"{name}_total"),
            ]
        return replace(self, sliced=df.select(*self.sliced.columns, *output_cols))

    def _carried(
        self, columns: Sequence[str], aggregate: Callable[[str], Column]
    ) -> DataFrame:
        """Return preceding-slice and whole-group aggregates for groups that span multiple slices.

        Only a slice's first and last groups can cross a boundary, giving at most two rows per slice.
        """
        keys = ["_slice", *self.by]
        group_window = Window.partitionBy(*self.by)
        preceding_window = group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return (
            self.sliced.groupBy(*keys)
            .agg(*(aggregate(name).alias(name) for name in columns))
            .select(
                *(col(key).alias(f"_key_{key}") for key in keys),
                *(
                    aggregate(name).over(preceding_window).alias(f"_before_{name}")
                    for name in columns
                ),
                *(
                    aggregate(name).over(group_window).alias(f"_total_{name}")
                    for name in columns
                ),
                count("*").over(group_window).alias("_n_pieces"),
            )
            .filter("_n_pieces > 1")
        )


def running_totals(
    df: DataFrame, by: Sequence[str], order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before`` (exclusive running sum) and ``<column>_total`` per group."""
    return SlicedGroups.cut(df, by, order).running_totals(columns).rows()


def add_row_numbers(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Add ``place`` (the zero-based row number within the group) and ``group_size``."""
    numbered = running_totals(df.withColumn("_one", lit(1)), by, order, ["_one"]).drop(
        "_one"
    )
    return numbered.withColumnsRenamed(
        {"_one_before": "place", "_one_total": "group_size"}
    )


def rank_values(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add cumulative counts to a (``value``, ``n``) frequency table, in ascending value order.

    Group the result by ``by`` and aggregate with ``median`` or ``decile`` to get exact quantiles.
    """
    return running_totals(counts, by, ["value"], ["n"])


def median() -> Column:
    """Return an aggregate for the exact median, averaging the middle two values for even counts."""
    return (
        _value_at_rank("(n_total + 1) div 2") / 2
        + _value_at_rank("n_total div 2 + 1") / 2
    )


def decile(k: int) -> Column:
    """Return an aggregate for the value at one-based rank ``ceil(k * n / 10)`` of ``n`` values."""
    return _value_at_rank(f"({k} * n_total + 9) div 10")


def _value_at_rank(rank_expr: str) -> Column:
    return expr(
        f"max(value) FILTER (WHERE {rank_expr} BETWEEN n_before + 1 AND n_before + n)"
    )
