"""Train gradient-boosted trees and random forests to predict days on sale.

Training uses MLlib by default. For boosting on many rows or one-hot slots, where MLlib's repeated
passes are expensive, :mod:`lotclock.models.boosting` fits the same trees from the same thresholds.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import ClassVar

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, xxhash64

from lotclock.errors import InputError
from lotclock.features.encoding import VectorEncoder
from lotclock.fields import FEATURES
from lotclock.models.boosting import Bins, fit_boosted_trees
from lotclock.models.ensemble import ROOT_NODE_ID, Node, Tree, TreeEnsemble
from lotclock.models.store import Model
from lotclock.models.thresholds import find_candidate_thresholds
from lotclock.storage.scratch import cached

logger = logging.getLogger(__name__)

# MLlib caches four bytes per slot for every training row, even for sparse vectors. Size partitions
# by that footprint rather than the much smaller input, and cap their count at what Spark schedules
# efficiently. Above the cap, partitions grow and spill to executor disk.
PARTITION_BYTES = 128 * 2**20
MAX_PARTITIONS = 100_000
# Keep some parallelism for small training sets, unless the partitions would be nearly empty.
BASE_PARTITIONS = 8
MIN_PARTITION_ROWS = 4_000
# Up to this many cells (rows x one-hot slots), MLlib is fast enough that binning isn't worthwhile.
MAX_DENSE_CELLS = 100_000_000
# The equivalent row limit: even with few slots, MLlib caches several objects per row and tree.
MAX_VECTOR_ROWS = 200_000


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with squared loss. The first has weight 1, the others ``step``."""

    name: ClassVar[str] = "gbt"
    n_trees: int
    max_depth: int
    step: float
    min_leaf: int = 1
    seed: int = 42

    def estimator(self) -> GBTRegressor:
        """Create the MLlib estimator with the boosting-specific parameters."""
        return GBTRegressor(maxIter=self.n_trees, stepSize=self.step)

    def weights(self) -> list[float]:
        """Return each tree's weight in the ensemble."""
        return [1.0] + [self.step] * (self.n_trees - 1)


@dataclass(frozen=True)
class Forest:
    """A random forest, which averages the predictions of its trees."""

    name: ClassVar[str] = "forest"
    n_trees: int
    max_depth: int
    min_leaf: int = 1
    seed: int = 42

    def estimator(self) -> RandomForestRegressor:
        """Create the MLlib estimator with the forest-specific parameters."""
        return RandomForestRegressor(numTrees=self.n_trees)

    def weights(self) -> list[float]:
        """Return each tree's weight in the ensemble."""
        return [1 / self.n_trees] * self.n_trees


Learner = Boosting | Forest


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data that can be reused across learners.

    ``spread`` holds ``rows`` with the same partitioning and sort order as ``vectors``.
    """

    rows: DataFrame
    spread: DataFrame
    vectors: DataFrame
    encoder: VectorEncoder
    features: tuple[str, ...]
    n_records: int
    mean_days: float
    _bins_by_seed: dict[int, Bins] = field(
        default_factory=dict, init=False, compare=False
    )

    def fit(self, learner: Learner) -> Model:
        """Fit ``learner`` and return a model whose splits reference listing columns."""
        n_slots = len(self.encoder.slots)
        logger.info(
            "fitting %s to %d sales with %d slots", learner, self.n_records, n_slots
        )
        n_cells = self.n_records * (n_slots - len(self.encoder.measures))
        is_large = n_cells > MAX_DENSE_CELLS or self.n_records > MAX_VECTOR_ROWS
        use_bins = isinstance(learner, Boosting) and is_large
        trees, importances = (
            self._fit_bins(learner) if use_bins else self._fit_vectors(learner)
        )
        return Model(
            TreeEnsemble(tuple(trees), self.features),
            vocabularies=self.encoder.vocabularies,
            settings={"learner": learner.name, **asdict(learner)},
            n_records=self.n_records,
            mean_days=self.mean_days,
            importances=dict.fromkeys(self.features, 0.0) | importances,
        )

    def _fit_vectors(self, learner: Learner) -> tuple[list[Tree], dict[str, float]]:
        estimator = learner.estimator().setParams(
            labelCol="days",
            maxDepth=learner.max_depth,
            minInstancesPerNode=learner.min_leaf,
            seed=learner.seed,
        )
        mllib_model = estimator.fit(self.vectors)
        trees = [
            _convert_mllib_tree(tree._java_obj.rootNode(), self.encoder.slots, weight)
            for tree, weight in zip(mllib_model.trees, learner.weights(), strict=True)
        ]
        importances = dict.fromkeys(self.features, 0.0)
        for (name, _), importance in zip(
            self.encoder.slots, mllib_model.featureImportances.toArray()
        ):
            importances[name] += float(importance)
        return trees, importances

    def _fit_bins(self, learner: Boosting) -> tuple[list[Tree], dict[str, float]]:
        if learner.seed not in self._bins_by_seed:
            measures = self.encoder.measures
            thresholds = find_candidate_thresholds(
                self.spread, self.n_records, measures, learner.seed
            )
            self._bins_by_seed[learner.seed] = Bins(self.encoder.blocks | thresholds)
        bins = self._bins_by_seed[learner.seed]
        weights = learner.weights()
        return fit_boosted_trees(
            self.rows,
            self.n_records,
            bins,
            weights,
            learner.max_depth,
            learner.min_leaf,
        )


def _encode(sales: DataFrame, features: Sequence[str]) -> TrainingSet:
    """Fit the vocabularies and lazily encode ``sales``, which should already be cached."""
    train_df = sales.select("days", *features)
    n_records, mean_days = train_df.agg(count("*"), avg("days")).first()
    if n_records == 0:
        raise InputError("there are no eligible sales to train on")
    encoder = VectorEncoder.fit(train_df, features)
    n_partitions = _partition_count(n_records, len(encoder.slots))
    # MLlib samples by row position. Sort deterministically so that a partition recomputed
    # after an executor failure yields the same sample.
    partitioned = train_df.repartition(n_partitions).sortWithinPartitions(
        xxhash64(*train_df.columns)
    )
    vectors = encoder.transform(partitioned).select("features", "days")
    return TrainingSet(
        train_df, partitioned, vectors, encoder, tuple(features), n_records, mean_days
    )


@contextmanager
def training_set(
    sales: DataFrame, features: Sequence[str] = FEATURES
) -> Iterator[TrainingSet]:
    """Encode ``sales`` for reuse across learners, caching the vectors until the context exits."""
    dataset = _encode(sales, features)
    with cached(dataset.vectors):
        yield dataset


def train(
    sales: DataFrame, learner: Learner, features: Sequence[str] = FEATURES
) -> Model:
    """Train one model, fitting both its trees and its vocabularies on ``sales`` only."""
    with cached(sales.select("days", *features)) as train_df:
        return train_on_cached(train_df, learner, features)


def train_on_cached(
    sales: DataFrame,
    learner: Learner,
    features: Sequence[str] = FEATURES,
    label: str = "days",
) -> Model:
    """Like ``train``, but reuse data the caller has cached instead of caching another copy."""
    return _encode(sales.withColumn("days", col(label).cast("double")), features).fit(
        learner
    )


def _partition_count(n_records: int, n_slots: int) -> int:
    n_by_size = min(
        math.ceil(n_records * 4 * n_slots / PARTITION_BYTES), MAX_PARTITIONS
    )
    return max(
        n_by_size, min(math.ceil(n_records / MIN_PARTITION_ROWS), BASE_PARTITIONS)
    )


def _convert_mllib_tree(
    root, slots: Sequence[tuple[str, str | None]], weight: float
) -> Tree:
    """Convert an MLlib tree, mapping splits on vector slots to splits on named features."""
    tree, stack = {}, [(ROOT_NODE_ID, root)]
    while stack:
        node_no, node = stack.pop()
        if node.numDescendants() == 0:
            tree[node_no] = Node(node.prediction(), weight)
            continue
        split = node.split()
        true_child = node.leftChild()
        false_child = node.rightChild()
        feature, category = slots[split.featureIndex()]
        threshold = split.threshold() if category is None else None
        if category is not None and split.leftCategories()[0] == 0:
            true_child, false_child = false_child, true_child
        tree[node_no] = Node(node.prediction(), weight, feature, category, threshold)
        stack += [(2 * node_no, true_child), (2 * node_no + 1, false_child)]
    return tree
