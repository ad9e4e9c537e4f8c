"""Winnowing prefilter that discards text which cannot contain a repeated substring.

The anchor of a substring is its n-gram with the smallest hash (Schleimer et al. 2003). Equal
substrings have equal anchors, so a substring whose anchor occurs once in the corpus is unique.
Adjacent substrings usually share an anchor, so this is far cheaper than ranking every position.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array

from lotclock.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    concat_ranges,
    raw_bytes,
    run_start_mask,
    mix64,
    to_binary_array,
)
from lotclock.llm.batches import slices
from lotclock.llm.documents import semi_join_ids
from lotclock.llm.key_sort import (
    BLOCK_SCHEMA,
    SLAB_ENTRIES,
    Block,
    DistributedKeySort,
    anywhere,
    follow_first,
    coalesce_matrices,
    to_batches,
    unpack,
)
from lotclock.llm.prefix_doubling import SEED_BYTES, seed_ranks
from lotclock.storage.scratch import Workspace

# Anchors are computed, and segments extracted, in chunks of 2 ** _STEP_BITS start positions.
_STEP_BITS = 16


def _anchor_length(length: int) -> int:
    return max(length // 2 // SEED_BYTES, 1) * SEED_BYTES


def _hash_ngrams(data: np.ndarray, n_bytes: int) -> np.ndarray:
    """Hash the n-gram of ``n_bytes`` bytes starting at each position."""
    seeds = mix64(seed_ranks(data))
    hashes = np.zeros(len(data) - n_bytes + 1, np.uint64)
    for shift in range(0, n_bytes, SEED_BYTES):
        hashes *= GOLDEN_RATIO_64
        hashes += seeds[shift : shift + len(hashes)]
    return hashes.view(np.int64)


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each window's leftmost minimum hash, comparing the upper 40 bits."""
    minima = hashes >> 24 << 24 | np.arange(len(hashes))
    span = 1
    while span < window_size:
        shift = min(span, window_size - span)
        minima = np.minimum(minima[:-shift], minima[shift:])
        span += shift
    return minima & 2**24 - 1


def _anchor_runs(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    """Yield sort entries (hash, doc_id, start, count) for runs of substrings sharing an anchor."""
    data, offsets = raw_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    n_bytes = _anchor_length(length)
    for base in range(0, len(data) - length + 1, 2**_STEP_BITS):
        hashes = _hash_ngrams(data[base : base + 2**_STEP_BITS + length - 1], n_bytes)
        anchors = _sliding_argmin(hashes, length - n_bytes + 1)
        is_start = run_start_mask(anchors)
        is_start[
            offsets[slice(*offsets.searchsorted([base, base + len(anchors)]))] - base
        ] = True
        starts = base + np.flatnonzero(is_start)
        doc_idx = offsets.searchsorted(starts, "right") - 1
        max_counts = offsets[doc_idx + 1] - length + 1 - starts
        counts = np.minimum(np.diff(starts, append=base + len(anchors)), max_counts)
        keys = hashes[anchors[is_start]]
        zeros = np.zeros_like(starts)
        entries = np.stack(
            [keys, zeros, doc_ids[doc_idx], starts - offsets[doc_idx], counts, zeros]
        )
        yield entries.compress(counts > 0, 1)


def _merge_adjacent_runs(
    doc_keys: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Merge contiguous runs that start in the same chunk of a document."""
    is_start = run_start_mask(doc_keys) | run_start_mask(starts >> _STEP_BITS)
    is_start[1:] |= starts[1:] != (starts + counts)[:-1]
    return [
        doc_keys[is_start],
        starts[is_start],
        np.add.reduceat(counts, np.flatnonzero(is_start)),
    ]


def _to_run_batches(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    for slab in coalesce_matrices(unpack(block) for _, block in blocks):
        doc_ids, starts, counts = _merge_adjacent_runs(*slab[:3])
        yield pa.record_batch([doc_ids, starts << 32 | counts], ["doc_id", "run"])


def _extract_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each document's adjacent runs and extract the bytes their substrings cover."""
    n_bytes = _anchor_length(length)
    for sub_batch in (
        batch[rows] for batch in batches for rows in slices(batch["text"])
    ):
        data, offsets = raw_bytes(sub_batch["text"])
        doc_idx = sub_batch["runs"].value_parent_indices().to_numpy()
        runs = np.divmod(sub_batch["runs"].flatten().to_numpy(), 2**32)
        doc_idx, starts, counts = _merge_adjacent_runs(doc_idx, *runs)
        sizes = counts + length - 1
        content = data[concat_ranges(offsets[doc_idx] + starts, sizes)]
        bounds = counts_to_offsets(sizes)
        ngram_bounds = np.column_stack([bounds[:-1], bounds[1:] - n_bytes]).ravel()
        min_hashes = np.minimum.reduceat(_hash_ngrams(content, n_bytes), ngram_bounds)[
            ::2
        ]
        columns = [
            sub_batch["doc_id"].take(doc_idx),
            starts,
            to_binary_array(content, bounds),
            min_hashes,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "content", "likeness"])


def find_candidate_segments(
    texts: DataFrame, n_bytes: int, length: int, workspace: Workspace
) -> DataFrame:
    """Return text segments that cover every occurrence of every repeated substring.

    ``texts`` is the output of ``prepare_texts``, and ``n_bytes`` is its total text size or an upper
    bound. The result is materialized with ``doc_id``, ``start``, ``content`` and ``likeness`` (the
    segment's minimum anchor hash).
    """
    n_anchors = 2 * n_bytes // (length - _anchor_length(length) + 2)
    # Use small buckets: most anchors are unique, and every distinct key is held in memory.
    sorter = DistributedKeySort(
        n_anchors, follow_first, anywhere, bucket_entries=SLAB_ENTRIES
    )

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (entries for batch in batches for entries in _anchor_runs(batch, length))
        return to_batches(
            block for slab in coalesce_matrices(runs) for block in sorter.send(slab)
        )

    runs = sorter.results(
        texts.mapInArrow(emit_blocks, BLOCK_SCHEMA),
        _to_run_batches,
        "doc_id long, run long",
    )
    runs = workspace.store(
        runs.groupBy("doc_id").agg(sort_array(collect_list("run")).alias("runs"))
    )
    schema = "doc_id long, start long, content binary, likeness long"
    candidates = semi_join_ids(texts, runs).join(runs, "doc_id")
    return workspace.store(
        candidates.mapInArrow(partial(_extract_segments, length), schema)
    )
