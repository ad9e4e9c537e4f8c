"""Find repeated substrings with distributed prefix doubling (Manber and Myers 1993).

The initial rank of each position is its next eight bytes. Each round pairs a position's rank with
the rank at a growing offset, sorts the pairs across the cluster and reranks, extending the prefix
from 8 bytes to 16, 32, 64 and finally the target length. Positions with a unique pair are
discarded, as are the positions that would pair with them (Dementiev et al. 2008). Only equality
matters here, so a rank is the position of a representative suffix rather than the group's
lexicographic rank. Matches are exact and never rely on a hash.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotclock.llm.arrays import counts_to_offsets
from lotclock.llm.key_sort import (
    BLOCK_SCHEMA,
    Block,
    DistributedKeySort,
    anywhere,
    follow_first,
    follow_smallest,
    pack,
    shuffle_and_map_buckets,
    coalesce_matrices,
    to_batches,
    unpack,
)
from lotclock.storage.scratch import Workspace

SEED_BYTES = 8
CHUNK_BYTES = 2**19
# A position has the chunk number in its high bits and the offset in the chunk in these low bits.
_OFFSET_BITS = 21
# A chunk number has the partition id in its high bits and a per-partition index in these low bits.
_CHUNK_BITS = 21
# A block's first byte is its type tag: 0 for text, else its row count (2 for ranks, 3 for layout).
_TEXT, _LAYOUT = 0, 3


def seed_ranks(data: bytes | np.ndarray) -> np.ndarray:
    """Return each full sliding window of ``SEED_BYTES`` bytes as an integer."""
    return np.ndarray(
        max(len(data) - SEED_BYTES + 1, 0), "<i8", data, strides=(1,)
    ).copy()


def _to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Group segments into chunks, each with a text block and a layout block of source locations."""
    chunk_numbers = count(TaskContext.get().partitionId() << _CHUNK_BITS)

    def build_chunk(segments: list[tuple[int, int, bytes]]) -> list[Block]:
        doc_ids, starts, texts = zip(*sorted(segments))
        layout = np.array([doc_ids, starts, list(map(len, texts))])
        number = next(chunk_numbers)
        return [(number, bytes([_TEXT]) + b" ".join(texts)), (number, pack(layout))]

    buffer, buffered_bytes = [], 0
    for batch in batches:
        for segment in zip(*batch.to_pydict().values()):
            buffer.append(segment)
            buffered_bytes += len(segment[2])
            if buffered_bytes >= CHUNK_BYTES:
                yield from build_chunk(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield from build_chunk(buffer)


class _Chunk:
    """A chunk's segment layout, with one-byte separators, and the ranks of its live positions."""

    def __init__(self, number: int, blocks: Iterator[bytes]) -> None:
        *data_blocks, layout = blocks
        self.doc_ids, self.starts, lengths = unpack(layout)
        self.offsets = counts_to_offsets(lengths + 1)
        self.ranks = np.zeros(self.offsets[-1], np.int64)
        self.live = np.zeros(self.offsets[-1], bool)
        if data_blocks and data_blocks[0][0] == _TEXT:
            self._seed(data_blocks[0][1:])
        else:
            self._gather(number, data_blocks)

    def _seed(self, text: bytes) -> None:
        self.ranks[:-SEED_BYTES] = seed_ranks(text)
        # Discard windows that overlap a separator, so that no later pair can span one either.
        self.live[:] = True
        self.live[self.offsets[1:, None] - np.arange(1, SEED_BYTES + 1)] = False

    def _gather(self, number: int, blocks: list[bytes]) -> None:
        base = number << _OFFSET_BITS
        for positions, ranks in map(unpack, blocks):
            self.ranks[positions - base], self.live[positions - base] = ranks, True
        # A pair combined map-side points to its shuffled representative, so look up that rank.
        merged = np.flatnonzero(self.live & (self.ranks >> _OFFSET_BITS == number))
        self.ranks[merged] = self.ranks[self.ranks[merged] - base]

    def origins(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map ascending chunk positions to document ids and offsets within those documents."""
        counts = np.diff(positions.searchsorted(self.offsets))
        shifts = np.repeat(self.starts - self.offsets[:-1], counts)
        return np.repeat(self.doc_ids, counts), positions + shifts


def _emit_rank_pairs(
    sort: DistributedKeySort,
    offset: int,
    is_last: bool,
    number: int,
    blocks: Iterator[bytes],
) -> Iterator[Block]:
    """Emit a rank pair for each chunk position ``i`` where ``i`` and ``i + offset`` are live."""
    chunk = _Chunk(number, blocks)
    idx = np.flatnonzero(chunk.live[:-offset] & chunk.live[offset:])
    values = chunk.origins(idx) if is_last else [idx + (number << _OFFSET_BITS)]
    return sort.send(
        np.stack([chunk.ranks[idx], chunk.ranks[idx + offset], *values, 0 * idx])
    )


def _repeated_spans(length: int, block: bytes) -> np.ndarray:
    """Return the spans of a block's repeated substrings, merging adjacent or overlapping ones."""
    doc_ids, starts = unpack(block)
    # A block may hold the results of several independently sorted batches.
    deltas = np.diff(starts)
    is_boundary = (np.diff(doc_ids) != 0) | (deltas < 0) | (deltas > length)
    is_start = np.append(True, is_boundary)
    is_end = np.append(is_boundary, True)
    return np.stack([doc_ids[is_start], starts[is_start], starts[is_end] + length])


def _to_span_batches(length: int, blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    for spans in coalesce_matrices(
        _repeated_spans(length, block) for _, block in blocks
    ):
        yield pa.record_batch(list(spans), ["doc_id", "start", "stop"])


def find_repeated_spans(
    segments: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return possibly overlapping spans (``doc_id``, ``start``, ``stop``) that cover exactly the
    substrings of ``length`` bytes that have an earlier occurrence.

    ``segments`` is a materialized table of ``doc_id``, ``start`` and ``content``, which must be
    from ``length`` bytes to one megabyte long. No substring occurrence may be in two segments.
    Segments with the same ``likeness`` are colocated in a chunk, so their pairs are combined before
    the shuffle.
    """
    n_positions = segments.agg(F.sum(F.length("content"))).first()[0] or 0
    sort_keys = ["likeness", "doc_id", "start"]
    chunks = workspace.store(
        segments.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "start", "content")
        .mapInArrow(lambda batches: to_batches(_to_chunks(batches)), BLOCK_SCHEMA)
    )
    workspace.discard(segments)
    layouts = workspace.store(
        chunks.filter(col("block").startswith(lit(bytes([_LAYOUT]))))
    )

    rank_sort = DistributedKeySort(
        n_positions, follow_first, lambda results: results[0] >> _OFFSET_BITS
    )
    state = chunks
    previous = chunks
    prefix_length = SEED_BYTES
    while 2 * prefix_length < length:
        pairs = shuffle_and_map_buckets(
            state, partial(_emit_rank_pairs, rank_sort, prefix_length, False)
        )
        ranks = workspace.store(rank_sort.results(pairs))
        workspace.discard(previous)
        state = ranks.union(layouts)
        previous = ranks
        prefix_length = 2 * prefix_length
        if ranks.isEmpty():
            break

    final_sort = DistributedKeySort(n_positions, follow_smallest, anywhere)
    pairs = shuffle_and_map_buckets(
        state, partial(_emit_rank_pairs, final_sort, length - prefix_length, True)
    )
    return final_sort.results(
        pairs, partial(_to_span_batches, length), "doc_id long, start long, stop long"
    )
