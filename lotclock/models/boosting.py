"""Histogram-based gradient-boosted trees for large training sets.

MLlib scans every one-hot dimension of every row at each tree level, although at most one is set
per categorical feature. Here a row stores one bin index per feature, regardless of cardinality.
One aggregation per level sums the rows by node and bin, which is enough to evaluate every split.
"""

import math
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotclock.errors import InputError
from lotclock.fields import MEASURES
from lotclock.models.ensemble import ROOT_NODE_ID, Node, Tree
from lotclock.storage.scratch import get_checkpoint_dir

PARTITION_ROWS = 2_000_000
# A tree level with more (node, bin) pairs than this is processed in multiple passes.
CELLS_PER_PASS = 2**18
# Approximate number of partial histograms merged by each treeReduce reducer.
FAN_IN = 16
TREES_PER_CHECKPOINT = 40
# Gains within this relative tolerance differ only by rounding; ties go to the first candidate.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Bins:
    """Candidate splits: values of categorical features and thresholds of numeric features.

    Each feature has one bin per candidate, plus one for rows that match none. A row falls in the
    bin of the first candidate it matches. Bin indices run consecutively across all features.
    """

    tests: Mapping[str, Sequence[str] | Sequence[float]]

    @cached_property
    def starts(self) -> list[int]:
        """The bin offset of each feature, followed by the total number of bins."""
        return list(
            accumulate((len(values) + 1 for values in self.tests.values()), initial=0)
        )

    def blocks(self, sales: DataFrame, n_partitions: int) -> RDD:
        """Encode sales as blocks of two arrays: bin indices (one row per feature) and labels."""
        candidates = self.tests
        starts = self.starts
        dtype = np.min_scalar_type(self.starts[-1])

        def bucketize(name: str, values: pa.Array) -> np.ndarray:
            if name in MEASURES:
                numbers = values.to_numpy(zero_copy_only=False)
                if not np.isfinite(numbers).all():
                    raise ValueError(f"every sale to train on needs a finite {name}")
                return np.searchsorted(candidates[name], numbers)
            indices = pc.index_in(values, pa.array(candidates[name], values.type))
            return indices.fill_null(len(candidates[name])).to_numpy()

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bins = [
                    bucketize(name, batch[name]) + start
                    for name, start in zip(candidates, starts)
                ]
                arrays = np.stack(bins).astype(dtype), batch["days"].to_numpy(
                    zero_copy_only=False
                )
                yield pa.record_batch(
                    [[array.tobytes()] for array in arrays], ["bins", "days"]
                )

        def unpack(row) -> tuple[np.ndarray, np.ndarray]:
            return np.frombuffer(row.bins, dtype).reshape(
                len(candidates), -1
            ), np.frombuffer(row.days)

        features = (
            col(name).cast("double" if name in MEASURES else "string")
            for name in candidates
        )
        df = sales.select(col("days").cast("double"), *features)
        packed = df.mapInArrow(pack, "bins binary, days binary")
        return packed.repartition(n_partitions).rdd.map(unpack)


class _Split(NamedTuple):
    """A split that sends bins ``low`` through ``high`` left, with each child's mean residual."""

    field_no: int
    low: int
    high: int
    gain: float
    means: list[float]


def fit_boosted_trees(
    sales: DataFrame,
    n_records: int,
    bins: Bins,
    weights: Sequence[float],
    max_depth: int,
    min_leaf: int,
) -> tuple[list[Tree], dict[str, float]]:
    """Fit one tree per weight. Return the trees and normalized gain-based feature importances."""
    spark = sales.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_records / PARTITION_ROWS)
    )
    features = list(bins.tests)
    trees = []
    gains = dict.fromkeys(bins.tests, 0.0)
    blocks = bins.blocks(sales, n_partitions)
    cached_rdds = []
    try:
        for tree_idx, weight in enumerate(weights):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if tree_idx and tree_idx % TREES_PER_CHECKPOINT == 0:
                get_checkpoint_dir(spark)
                blocks.checkpoint()
            means, splits = _grow(blocks, bins, max_depth, min_leaf)
            if tree_idx:
                cached_rdds.pop(0).unpersist()

            # Trees after the first fit the loss's negative gradient, which is twice the residual.
            scale = 2 if tree_idx else 1
            tree = {
                node_id: Node(scale * mean, weight) for node_id, mean in means.items()
            }
            for node_id, split in splits.items():
                name = features[split.field_no]
                value = bins.tests[name][split.high - bins.starts[split.field_no]]
                condition = {"threshold" if name in MEASURES else "category": value}
                tree[node_id] = tree[node_id]._replace(feature=name, **condition)
                gains[name] += scale**2 * split.gain
            trees.append(tree)
            blocks = _update_residuals(blocks, tree, splits)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    total_gain = sum(gains.values()) or 1.0
    return trees, {name: gain / total_gain for name, gain in gains.items()}


def _grow(
    blocks: RDD, bins: Bins, max_depth: int, min_leaf: int
) -> tuple[dict[int, float], dict[int, _Split]]:
    """Grow one tree level by level. Return its mean residuals and splits, keyed by node id."""
    means, splits, level = {}, {}, [ROOT_NODE_ID]
    while level:
        children = []
        for nodes in batched(level, max(CELLS_PER_PASS // bins.starts[-1], 1)):
            for node_id, hist in zip(
                nodes, _build_histograms(blocks, bins.starts[-1], splits, nodes)
            ):
                count, total = hist[:, : bins.starts[1]].sum(axis=1).tolist()
                if not math.isfinite(total):
                    raise InputError("every sale to train on needs a finite label")
                means[node_id] = total / count
                if max_depth and (split := _find_best_split(hist, bins, min_leaf)):
                    splits[node_id] = split
                    means.update(enumerate(split.means, start=2 * node_id))
                    children += [2 * node_id, 2 * node_id + 1]
        level = [node_id for node_id in children if node_id.bit_length() <= max_depth]
    return means, splits


def _find_best_split(hist: np.ndarray, bins: Bins, min_leaf: int) -> _Split | None:
    """Find the split that most reduces squared error, if any, from a node's histogram."""
    best = None
    for feature_idx, (name, (start, stop)) in enumerate(
        zip(bins.tests, pairwise(bins.starts))
    ):
        parent_stats = hist[:, start:stop].sum(axis=1)
        bin_stats = hist[:, start : stop - 1]
        left_stats = bin_stats.cumsum(axis=1) if name in MEASURES else bin_stats
        counts, totals = np.stack(
            [left_stats, parent_stats[:, None] - left_stats], axis=1
        )
        means = totals / np.maximum(counts, 1)
        gains = counts.prod(axis=0) / parent_stats[0] * (means[0] - means[1]) ** 2
        gains[counts.min(axis=0) < min_leaf] = 0
        gain = float(gains.max(initial=0))
        if gain * (1 - TIE_TOLERANCE) > (
            best.gain if best else parent_stats[0] * np.finfo(float).eps
        ):
            split_idx = int(np.argmax(gains >= gain * (1 - TIE_TOLERANCE)))
            high = start + split_idx
            low = start if name in MEASURES else high
            best = _Split(feature_idx, low, high, gain, means[:, split_idx].tolist())
    return best


def _build_histograms(
    blocks: RDD, n_bins: int, splits: Mapping[int, _Split], nodes: Sequence[int]
) -> np.ndarray:
    """Aggregate the row count and residual sum per bin for each of the unsplit ``nodes``."""
    locate = _make_node_locator(splits, nodes)

    def aggregate_partition(
        partition: Iterator[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[np.ndarray]:
        counts, totals = hist = np.zeros((2, (len(nodes) + 1) * n_bins))
        for bins, residuals in partition:
            cells = (locate(bins) * n_bins + bins).ravel()
            counts += np.bincount(cells, minlength=len(counts))
            totals += np.bincount(cells, np.tile(residuals, len(bins)), len(totals))
        yield hist.reshape(2, -1, n_bins)[:, :-1]

    depth = max(math.ceil(math.log(blocks.getNumPartitions(), FAN_IN)), 1)
    return (
        blocks.mapPartitions(aggregate_partition)
        .treeReduce(operator.add, depth)
        .swapaxes(0, 1)
    )


def _update_residuals(blocks: RDD, tree: Tree, splits: Mapping[int, _Split]) -> RDD:
    """Subtract the tree's weighted predictions from each block's residuals."""
    leaves = [node_id for node_id in tree if node_id not in splits]
    leaf_values = np.array([tree[node_id].weighted_value for node_id in leaves])
    locate = _make_node_locator(splits, leaves)
    return blocks.map(
        lambda block: (block[0], block[1] - leaf_values[locate(block[0])])
    )


def _make_node_locator(splits: Mapping[int, _Split], nodes: Sequence[int]) -> Callable:
    """Build a function mapping binned rows to indices in ``nodes``, or ``len(nodes)`` if none."""
    node_ids = [
        ROOT_NODE_ID,
        *(2 * node_id + side for node_id in splits for side in (0, 1)),
    ]
    positions = {node_id: position for position, node_id in enumerate(node_ids)}
    # An unsplit node matches every bin and transitions to itself, so rows stay there.
    transitions = np.array(
        [(0, 0, np.iinfo(np.intp).max, position) for position in positions.values()]
    )
    for node_id, split in splits.items():
        transitions[positions[node_id]] = (
            split.field_no,
            split.low,
            split.high,
            positions[2 * node_id],
        )
    feature_idx, low, high, left_child = transitions.T.copy()
    output_indices = np.full(len(node_ids), len(nodes))
    output_indices[[positions[node_id] for node_id in nodes]] = range(len(nodes))
    depth = max(nodes).bit_length() - 1

    def locate(bins: np.ndarray) -> np.ndarray:
        row_idx = np.arange(bins.shape[1])
        current = np.zeros_like(row_idx)
        for _ in range(depth):
            bin_idx = bins[feature_idx[current], row_idx]
            current = left_child[current] + (
                (bin_idx < low[current]) | (bin_idx > high[current])
            )
        return output_indices[current]

    return locate
