"""Incrementally updated Parquet tables with atomic commits.

Each write goes to its own numbered folder and becomes visible only once the commit file references
it. Readers never see a partial batch, and an interrupted job simply rewrites the same folder.
The commit file lists the small set of active folders, so updates never scan the table's history.
Each table supports only one writer at a time.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lotclock.operators.bounded import (
    broadcast_if_small,
    collect_distinct_dates,
    create_local_df,
)
from lotclock.storage import files
from lotclock.storage.scratch import cached

logger = logging.getLogger(__name__)

COMMIT_FILE = "_commit.json"


class _TransactionalTable:
    def __init__(self, spark: SparkSession, path: str, schema: str, label: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._label = label

    def newest(self) -> int | None:
        """Return the latest committed version or batch id, or None if there are no commits."""
        return self._last_commit().get("number")

    def _last_commit(self) -> dict[str, Any]:
        return files.read_json(self.spark, f"{self.path}/{COMMIT_FILE}") or {}

    def _commit(self, number: int, **metadata: Any) -> None:
        files.write_json(
            self.spark, f"{self.path}/{COMMIT_FILE}", {"number": number, **metadata}
        )
        logger.info("committed %s", self._folder(number))

    def _folder(self, name: int | str) -> str:
        return f"{self.path}/{self._label}={name}"

    def _read(self, names: Iterable[int | str]) -> DataFrame:
        folders = [self._folder(name) for name in names]
        if not folders:
            return create_local_df(self.spark, [], self.schema.toDDL())
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def _write(self, df: DataFrame, name: int | str, by: Sequence[str] = ()) -> None:
        writer = df.to(self.schema).write.mode("overwrite").partitionBy(list(by))
        writer.option("partitionOverwriteMode", "static").parquet(self._folder(name))


class SnapshotTable(_TransactionalTable):
    """A small table fully rewritten on each update. Old versions are kept for active readers."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, "version")

    def read(self) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame if none has been published."""
        version = self.newest()
        return self._read([version] if version else [])

    def publish(self, df: DataFrame) -> None:
        """Write and commit ``df`` as the new snapshot."""
        version = (self.newest() or 0) + 1
        self._write(df, version)
        self._commit(version)


class KeyedTable(_TransactionalTable):
    """A merge-on-read table with one row per key.

    ``combine`` reduces rows to one per key and must be associative. Each merge writes only its
    changes, as a delta layer that readers combine with earlier layers. A merge compacts the layers
    into a new base only when the deltas exceed the base in size or ``MAX_LAYERS`` is reached. Old
    versions are kept only for active readers. For key lookups, set ``sorted_by`` to the key column.
    """

    MAX_LAYERS = 32
    # Maximum number of keys pushed down to the Parquet scan, which skips pages with no matches.
    MAX_PUSHED_KEYS = 1_000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        sorted_by: str | None = None,
    ):
        super().__init__(spark, path, schema, "version")
        self.combine = combine
        self.sorted_by = sorted_by

    def layers(self) -> list[int]:
        """Return the versions of the active layers, starting with the base."""
        return self._last_commit().get("layers", [])

    def notes(self) -> dict[str, Any]:
        """Return the writer's metadata from the last merge."""
        return self._last_commit().get("notes", {})

    def read(self) -> DataFrame:
        """Return one row per key, as of the last committed merge."""
        layers = self.layers()
        df = self._read(layers)
        return self.combine(df).to(self.schema) if len(layers) > 1 else df

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Look up rows by the ``sorted_by`` column. ``keys`` must be checkpointed and unique."""
        keys = keys.select(self.sorted_by)
        df = self._read(self.layers())
        collected_keys = keys.take(self.MAX_PUSHED_KEYS + 1)
        if len(collected_keys) <= self.MAX_PUSHED_KEYS:
            df = df.filter(col(self.sorted_by).isin([key for (key,) in collected_keys]))
        else:
            df = df.join(broadcast_if_small(keys), self.sorted_by, "left_semi")
        return self.combine(df).to(self.schema)

    def merge(self, changes: DataFrame, **notes: Any) -> None:
        """Upsert ``changes`` and record ``notes`` in a single atomic commit."""
        layers = self.layers()
        version = max(layers, default=0) + 1
        sizes = [files.size(self.spark, self._folder(layer)) for layer in layers]
        if len(layers) >= self.MAX_LAYERS or sum(sizes[1:]) > sum(sizes[:1]):
            changes, layers = self._read(layers).unionByName(changes), []
        df = self.combine(changes)
        self._write(df.orderBy(self.sorted_by) if self.sorted_by else df, version)
        self._commit(version, layers=[*layers, version], notes=notes)


# Maps each partition date to its segments, as (compaction level, folder name) pairs.
Segments = dict[str, list[tuple[int, str]]]


class AppendTable(_TransactionalTable):
    """An append-only table, partitioned by date so each batch reads only the dates it needs.

    Once a date has ``MERGE_WIDTH`` segments at one level, they are compacted into one at the next.
    Segment count and write amplification therefore grow logarithmically with the number of batches.
    """

    MERGE_WIDTH = 8

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        super().__init__(spark, path, schema, "batch")
        self.date_column = date_column

    def holds(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return self._last_commit().get("number", -1) >= batch_id

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read_segments(self._segments())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows added by one committed batch."""
        return self._read([batch_id])

    def read_before(self, batch_id: int, dates: Sequence[date]) -> DataFrame:
        """Read the rows for ``dates`` that were committed before ``batch_id``.

        ``batch_id`` must be the latest committed batch or a later one.
        """
        segments = self._segments()
        excluded = str(batch_id)
        return self._read_segments(
            {
                day: [s for s in segments.get(day, []) if s[1] != excluded]
                for day in map(str, dates)
            }
        )

    def dates_of(self, batch_id: int) -> list[date]:
        """Return the partition dates written by a batch."""
        return files.list_dates(self.spark, self._folder(batch_id), self.date_column)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. Batch ids must increase monotonically."""
        if self.holds(batch_id):
            return
        # Only the latest batch can be replayed, so only its rows must be excluded from compaction.
        segments = self._compacted(self._segments(), f"{batch_id}-merged")
        self._write(df, batch_id, by=[self.date_column])
        for day in self.dates_of(batch_id):
            segments.setdefault(str(day), []).append((0, str(batch_id)))
        self._commit(batch_id, segments=segments)

    def append_new(
        self, df: DataFrame, batch_id: int, dedup_keys: Sequence[str]
    ) -> None:
        """Append the distinct rows whose date and ``dedup_keys`` are not already in the table.

        Map-side deduplication runs before the shuffle, so heavily duplicated rows are cheap.
        """
        if not self._segments():
            self.append(df.distinct(), batch_id)
            return
        with cached(df.distinct()) as batch_df:
            existing_df = self.read_before(
                batch_id, collect_distinct_dates(batch_df, self.date_column)
            )
            self.append(
                batch_df.join(
                    existing_df, [self.date_column, *dedup_keys], "left_anti"
                ),
                batch_id,
            )

    def _segments(self) -> Segments:
        return self._last_commit().get("segments", {})

    def _read_segments(self, segments: Segments) -> DataFrame:
        return self._read(
            f"{name}/{self.date_column}={day}"
            for day, entries in segments.items()
            for _, name in entries
        )

    def _compacted(self, segments: Segments, output_name: str) -> Segments:
        """Compact at most one full level per date in a single write and return the new segments."""
        to_compact = {}
        for day, entries in segments.items():
            for _, level_entries in groupby(sorted(entries), itemgetter(0)):
                if len(candidates := list(level_entries)) >= self.MERGE_WIDTH:
                    to_compact[day] = candidates
        if to_compact:
            df = self._read_segments(to_compact).hint("rebalance", self.date_column)
            self._write(df, output_name, by=[self.date_column])
        return segments | {
            day: [
                *(s for s in segments[day] if s not in merged),
                (merged[0][0] + 1, output_name),
            ]
            for day, merged in to_compact.items()
        }
