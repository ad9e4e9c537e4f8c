"""Incremental processing by date, so reruns only reprocess dates whose data changed."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from lotclock.operators.bounded import MAX_DATES, collect_bounded
from lotclock.storage.tables import KeyedTable

logger = logging.getLogger(__name__)


def fingerprints_by_date(df: DataFrame, date_column: str) -> dict[date, str]:
    """Return a ``count:checksum`` fingerprint per date for change detection, oldest first."""
    summary = df.groupBy(date_column).agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(20, 0)"))
    )
    collected = collect_bounded(summary, MAX_DATES, "dates")
    return {day: f"{n_rows}:{checksum}" for day, n_rows, checksum in sorted(collected)}


def merge_by_date(table: KeyedTable, changes: DataFrame, date_column: str) -> None:
    """Merge ``changes`` into ``table`` one date at a time.

    Each merge records the fingerprints of all dates merged so far. Unchanged dates are skipped.
    Dates with late-arriving rows are merged again, so the table's merge must be idempotent.
    """
    merged_fingerprints = table.notes().get("merged", {})
    for day, fingerprint in fingerprints_by_date(changes, date_column).items():
        if merged_fingerprints.get(day.isoformat()) != fingerprint:
            merged_fingerprints[day.isoformat()] = fingerprint
            table.merge(
                changes.filter(col(date_column) == day), merged=merged_fingerprints
            )
            logger.info("merged %s into %s", day, table.path)


def get_merged_dates(table: KeyedTable) -> list[date]:
    """Return the dates that :func:`merge_by_date` has merged into ``table``, oldest first."""
    return sorted(map(date.fromisoformat, table.notes().get("merged", {})))
