"""Distributed grouping by key, for datasets with an entry for nearly every byte of a corpus.

One Spark row per entry would be many times the size of the text. Instead, entries are packed into
compressed blocks, which Spark shuffles and sorts by bucket. Each task then sorts its own buckets.

Entries are the columns of an integer matrix. The first two rows are the key, the last row is 1 if
the key is already known to be duplicated, and the rows in between are the values.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from lotclock.llm.arrays import GOLDEN_RATIO_64, run_start_mask, mix64

BLOCK_SCHEMA = "bucket long, block binary"
# Approximate number of entries in a slab, the unit that is buffered and sorted in memory.
SLAB_ENTRIES = 2**19
# Target number of entries per bucket. Only one entry per key is held in memory.
BUCKET_ENTRIES = 2**21
# Maximum number of buckets a slab is partitioned into per shuffle. More buckets require multiple
# shuffles (hops), which keeps the blocks few and large enough to compress at any scale.
FAN_OUT = 256
_BATCH_BYTES = 2**22

Block = tuple[int, bytes]
# Deduplicates entries by key, returning the retained entries and the results for the duplicates.
Combiner = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
# Assigns each column of a matrix to a bucket.
Partitioner = Callable[[np.ndarray], np.ndarray]
# Converts a task's blocks to its output record batches.
OutputEncoder = Callable[[Iterable[Block]], Iterator[pa.RecordBatch]]


def pack(matrix: np.ndarray) -> bytes:
    """Split a matrix into byte planes and compress it.

    Rows of positions are delta-encoded, and compress to almost nothing across repeated text. Rows
    of text or hashes have mostly large deltas, so they skip delta encoding.
    """
    values = np.diff(matrix, axis=1, prepend=0).astype("<i8", "C", copy=False)
    is_raw = (np.abs(values[:, :32]) >= 2**48).mean(axis=1) > 0.75
    values[is_raw] = matrix[is_raw]
    planes = values.view(np.uint8).reshape(len(matrix), -1, 8).transpose(0, 2, 1)
    return bytes([len(matrix), *is_raw.tolist()]) + zstandard.compress(
        planes.tobytes(), 1
    )


def unpack(block: bytes) -> np.ndarray:
    """Decompress a block produced by ``pack`` into the original matrix."""
    n_rows = block[0]
    planes = np.frombuffer(zstandard.decompress(block[1 + n_rows :]), np.uint8)
    values = np.stack(list(planes.reshape(n_rows, 8, -1).swapaxes(0, 1)), 2).view(
        "<i8"
    )[:, :, 0]
    is_raw = np.frombuffer(block, bool, n_rows, 1)
    return np.where(is_raw[:, None], values, values.cumsum(axis=1))


def partition_into_blocks(matrix: np.ndarray, buckets: np.ndarray) -> Iterator[Block]:
    """Yield one compressed block per bucket, preserving column order within each block."""
    if len(buckets) == 0:
        return
    relative = buckets - buckets.min()
    order = np.argsort(
        relative.astype(np.min_scalar_type(relative.max())), kind="stable"
    )
    bounds = np.flatnonzero(run_start_mask(buckets[order])).tolist()
    for start, stop in pairwise([*bounds, len(order)]):
        yield int(buckets[order[start]]), pack(matrix.take(order[start:stop], 1))


def coalesce_matrices(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate matrices into slabs of at least ``SLAB_ENTRIES`` columns, except for the last."""
    buffer, size = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        size += matrix.shape[1]
        if size >= SLAB_ENTRIES:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)


def to_batches(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    """Convert blocks to Arrow record batches with schema ``BLOCK_SCHEMA``."""
    buffer, size = [], 0
    for block in blocks:
        buffer.append(block)
        size += len(block[1])
        if size >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), ["bucket", "block"])
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), ["bucket", "block"])


def shuffle_and_map_buckets(
    blocks: DataFrame,
    step: Callable[[int, Iterator[bytes]], Iterable[Block]],
    encoder: OutputEncoder = to_batches,
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Shuffle blocks by bucket and stream each bucket through ``step``.

    Blocks are sorted so that their order is deterministic across task retries.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1]))
        return encoder(
            result
            for bucket, group in groupby(rows, itemgetter(0))
            for result in step(bucket, (block.as_py() for _, block in group))
        )

    sorted_blocks = blocks.repartition("bucket").sortWithinPartitions("bucket", "block")
    return sorted_blocks.mapInArrow(map_partition, schema)


def first_occurrence_indices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each ``(left, right)`` pair.

    Pairs are sorted by hash with their index in the low bits. Hash collisions are detected and
    resolved recursively, so the result is exact.
    """
    index = np.arange(len(left))
    bits = len(left).bit_length()
    hashes = mix64(left.view(np.uint64) * GOLDEN_RATIO_64 + right.view(np.uint64))
    sorted_keys = np.sort(hashes.view(np.int64) << bits | index)
    order = sorted_keys & (1 << bits) - 1
    starts = np.flatnonzero(run_start_mask(sorted_keys >> bits))
    first_idx = np.empty_like(index)
    first_idx[order] = np.repeat(order[starts], np.diff(starts, append=len(order)))
    collisions = np.flatnonzero((left[first_idx] != left) | (right[first_idx] != right))
    if len(collisions):
        first_idx[collisions] = collisions[
            first_occurrence_indices(left[collisions], right[collisions])
        ]
    return first_idx


def follow_first(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate by key, keeping the first entry and flagging it if it has duplicates.

    Also return each duplicate's values, followed by the first value of the retained entry.
    """
    first_idx = first_occurrence_indices(entries[0], entries[1])
    is_duplicate = first_idx != np.arange(len(first_idx))
    retained_idx = first_idx[is_duplicate]
    entries[-1, retained_idx] = 1
    results = np.vstack(
        [entries[2:-1].compress(is_duplicate, 1), entries[2, retained_idx]]
    )
    return entries.compress(~is_duplicate, 1), results


def follow_smallest(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry with the smallest values for each key, and the values of the duplicates."""
    entries = entries.take(np.lexsort(entries[-2:1:-1]), 1)
    is_duplicate = first_occurrence_indices(entries[0], entries[1]) != np.arange(
        entries.shape[1]
    )
    return entries.compress(~is_duplicate, 1), entries[2:-1].compress(is_duplicate, 1)


def anywhere(results: np.ndarray) -> np.ndarray:
    """Assign all ``results`` to one arbitrary bucket, for output that needs no set partitioning."""
    return np.full(results.shape[1], results[:, :1].sum() & 0x7FFFFFFF)


@dataclass(frozen=True)
class DistributedKeySort:
    """A distributed sort of approximately ``n_entries`` entries.

    ``combine`` runs per slab on both the map and reduce sides, so a hot key is shuffled once per
    slab and held in memory once per bucket. ``address`` assigns each result its output bucket.
    With ``follow_first``, an entry references its key's first occurrence in the slab, which in turn
    references the global first occurrence; that entry references itself.
    """

    n_entries: int
    combine: Combiner
    address: Partitioner
    bucket_entries: int = BUCKET_ENTRIES
    fan_out: int = FAN_OUT

    @property
    def n_buckets(self) -> int:
        """The number of buckets after the last hop."""
        return self.n_entries // self.bucket_entries + 1

    @property
    def n_hops(self) -> int:
        """The number of shuffles needed to route an entry or a result to its destination bucket."""
        return max(1, math.ceil(math.log(self.n_buckets, self.fan_out)))

    def send(self, entries: np.ndarray) -> Iterator[Block]:
        """Apply the map-side combine to a slab and yield its shuffle blocks."""
        retained, results = self.combine(entries)
        yield from partition_into_blocks(
            retained, self._outward(self.n_hops - 1, retained)
        )
        yield from partition_into_blocks(results, self._homeward(0, results))

    def results(
        self,
        blocks_df: DataFrame,
        encoder: OutputEncoder = to_batches,
        schema: str = BLOCK_SCHEMA,
    ) -> DataFrame:
        """Shuffle and reduce the blocks from ``send``, and return the encoded results."""
        entry_hops = range(self.n_hops - 1)[::-1]
        result_hops = range(0) if self.address is anywhere else entry_hops
        *intermediate_steps, final_step = (
            *(
                partial(_process_and_repartition, partial(self._outward, left), iter)
                for left in entry_hops
            ),
            partial(
                _process_and_repartition,
                partial(self._homeward, len(result_hops)),
                self._settle,
            ),
            *(
                partial(_process_and_repartition, partial(self._homeward, left), iter)
                for left in result_hops
            ),
        )
        for step in intermediate_steps:
            blocks_df = shuffle_and_map_buckets(blocks_df, step)

        def encode_results(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
            return encoder((~bucket, block) for bucket, block in blocks)

        return shuffle_and_map_buckets(blocks_df, final_step, encode_results, schema)

    def _bucket(self, values: np.ndarray, hops_left: int) -> np.ndarray:
        return (mix64(values) % self.n_buckets).view(
            np.int64
        ) // self.fan_out**hops_left

    def _outward(self, hops_left: int, entries: np.ndarray) -> np.ndarray:
        """Bucket entries by key, co-locating runs of up to 256 keys whose halves both increment."""
        left, right = entries[:2].view(np.uint64)
        return self._bucket((left >> 8) * GOLDEN_RATIO_64 + right - left, hops_left)

    def _homeward(self, hops_left: int, results: np.ndarray) -> np.ndarray:
        """Return each result's next bucket. A negative bucket marks the final destination."""
        output_buckets = self.address(results)
        return self._bucket(output_buckets, hops_left) if hops_left else ~output_buckets

    def _settle(self, slabs: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        retained = None
        for slab in slabs:
            retained, results = self.combine(
                slab if retained is None else np.hstack([retained, slab])
            )
            yield results
        if retained[-1].any():
            representatives = retained.compress(retained[-1] == 1, 1)
            yield np.vstack([representatives[2:-1], representatives[2]])


def _process_and_repartition(
    route: Partitioner, process: Callable, bucket: int, blocks: Iterator[bytes]
) -> Iterator[Block]:
    """Apply ``process`` to a bucket's slabs and repartition the output with ``route``.

    Blocks already at their final destination (a negative bucket) pass through unchanged.
    """
    if bucket < 0:
        yield from ((bucket, block) for block in blocks)
        return
    for matrix in coalesce_matrices(process(coalesce_matrices(map(unpack, blocks)))):
        yield from partition_into_blocks(matrix, route(matrix))
