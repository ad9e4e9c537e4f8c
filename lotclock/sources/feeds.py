"""Readers for the comma-separated history and daily feeds.

Spark's CSV reader is unsuitable: headers repeat within files, quotes are literal characters, and an
empty field differs from a missing one. Lines are therefore read as text and parsed by position.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, split, when

from lotclock.errors import InputError
from lotclock.fields import NUMERIC_FIELDS
from lotclock.functions.text import strip_padding, to_number
from lotclock.operators.reshape import compute_once
from lotclock.storage import files


@dataclass(frozen=True)
class FeedLayout:
    """The zero-based position of each field in a feed. Unmapped positions are ignored."""

    name: str
    positions: Mapping[str, int]

    @property
    def width(self) -> int:
        """The minimum number of fields required to parse a line."""
        return max(self.positions.values()) + 1


HISTORY = FeedLayout(
    "history",
    {
        "vehicle_id": 0,
        "dma_code": 2,
        "mileage": 3,
        "price": 4,
        "photo_count": 5,
        "days": 6,
        "vdp_views": 7,
        "total_vehicles": 8,
        "make_id": 11,
        "make_model_id": 12,
        "model_year": 13,
        "trim_id": 14,
    },
)

DAILY = FeedLayout(
    "daily",
    {
        "vehicle_id": 0,
        "dma_code": 7,
        "make_id": 8,
        "make_model_id": 9,
        "model_year": 10,
        "trim_id": 11,
        "photo_count": 20,
        "price": 21,
        "mileage": 22,
        "total_vehicles": 23,
        "days": 27,
    },
)


@dataclass(frozen=True)
class Feed:
    """A batch or streaming DataFrame of raw lines, with the layout and header used to parse it.

    ``lines`` must have a ``line`` column. All its columns are passed through to the output.
    """

    lines: DataFrame
    layout: FeedLayout
    header: str | None

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        path: str,
        layout: FeedLayout,
        header: str | None = None,
    ) -> Self:
        """Read a text file, folder or glob. The header defaults to the first file's first line."""
        files.require_exists(spark, path, f"{layout.name} feed")
        lines = spark.read.text(path).withColumnRenamed("value", "line")
        uris = sorted(lines.inputFiles())
        if not uris:
            raise InputError(f"the {layout.name} feed at {path} has no files")
        return cls(
            lines, layout, _read_first_line(spark, uris) if header is None else header
        )

    @classmethod
    def from_archive(cls, lines: DataFrame, layout: FeedLayout) -> Self:
        """Read archived lines, using the line with the lowest ``line_id`` as the header."""
        # Look up the id first to avoid scanning the text of every line.
        [min_line_id] = lines.agg(F.min("line_id")).first()
        if min_line_id is None:
            return cls(lines, layout, None)
        header_row = lines.filter(col("line_id") == min_line_id).select("line").first()
        return cls(lines, layout, header_row.line)

    def classified(self) -> DataFrame:
        """Label each line with a ``verdict``: 'header', 'short', 'no_id' or 'record'."""
        line_type = (
            when(self._is_header(), "header")
            .when(self._is_short(), "short")
            .when(self._text("vehicle_id") == "", "no_id")
            .otherwise("record")
        )
        return self._split().select(*self.lines.columns, line_type.alias("verdict"))

    def rejects(self) -> DataFrame:
        """Return malformed lines unchanged, with a ``reason`` of 'short' or 'no_id'."""
        rejected_df = self.classified().filter(col("verdict").isin("short", "no_id"))
        return rejected_df.withColumnRenamed("verdict", "reason")

    def text_records(self) -> DataFrame:
        """Parse valid lines, keeping every field as a trimmed, possibly empty string."""
        return self._records(numeric=())

    def records(self) -> DataFrame:
        """Parse valid lines, casting numeric fields to double. Non-numeric values become null."""
        return self._records(NUMERIC_FIELDS)

    def _records(self, numeric: Sequence[str]) -> DataFrame:
        fields = {
            name: to_number(self._raw(name)) if name in numeric else self._text(name)
            for name in self.layout.positions
        }
        # Nearly every job filters on days and vehicle_id, so evaluate them only once. The other
        # fields remain a plain projection, so column pruning skips parsing the unused ones.
        days = fields.pop("days")
        vehicle_id = fields.pop("vehicle_id")
        df = self._split().filter(~self._is_header() & ~self._is_short())
        df = compute_once(df, {"days": days}).withColumns(fields)
        df = compute_once(df, {"vehicle_id": vehicle_id}).filter("vehicle_id != ''")
        return df.select(*self.lines.columns, *self.layout.positions)

    def _split(self) -> DataFrame:
        return compute_once(
            self.lines, {"_fields": split("line", ",", self.layout.width + 1)}
        )

    def _raw(self, field_name: str) -> str:
        return f"get(_fields, {self.layout.positions[field_name]})"

    def _text(self, field_name: str) -> Column:
        return strip_padding(self._raw(field_name))

    def _is_header(self) -> Column:
        return col("line").eqNullSafe(self.header)

    def _is_short(self) -> Column:
        return size("_fields") < self.layout.width


def _read_first_line(spark: SparkSession, uris: Sequence[str]) -> str | None:
    """Return the first line of the first non-empty file."""
    for uri in uris:
        text_df = spark.read.text(files.uri_to_path(uri))
        first_row = text_df.filter("_metadata.file_block_start = 0").first()
        if first_row is not None:
            return first_row.value
    return None
