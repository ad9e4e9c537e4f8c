"""Representation and scoring of tree ensembles over named listing features.

Used both for models trained here and for models loaded from a table. Splits store raw category
values, so scoring needs no vocabulary, feature vector or shuffle: each tree becomes a nested
conditional expression that Spark compiles along with the scan.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate, count
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    expr,
    lit,
    try_element_at,
    zeroifnull,
)

from lotclock.errors import ModelError
from lotclock.fields import CATEGORIES, FEATURES, MEASURES
from lotclock.functions.literals import double_literal, text_literal
from lotclock.operators.bounded import collect_bounded
from lotclock.operators.reshape import compute_once

ROOT_NODE_ID = 1
MAX_NODES = 100_000

# The JVM doesn't JIT-compile methods over 8,000 bytes, which makes scoring several times slower.
# Trees are therefore evaluated in batches of about this many nodes.
NODES_PER_STEP = 130
# Trees or models above these limits are too large for Spark codegen and are interpreted instead.
MAX_COMPILED_TREE_NODES = 255
MAX_COMPILED_NODES = 5_000


class Node(NamedTuple):
    """A tree node: its predicted value and, unless it is a leaf, its split condition."""

    value: float
    weight: float = 1.0
    feature: str | None = None
    category: str | None = None
    threshold: float | None = None

    @property
    def weighted_value(self) -> float:
        """The tree's contribution to the prediction when traversal ends at this node."""
        return self.weight * self.value


# Nodes keyed by id. A row goes from node n to 2n if the split condition holds, else to 2n + 1.
Tree = Mapping[int, Node]

# Builds the SQL expression for a terminal node's output, given the node id and the node.
Outcome = Callable[[int, Node], str]


@dataclass(frozen=True)
class TreeEnsemble:
    """Boosted trees or a forest. ``features`` are the required input columns.

    ``tree_numbers`` holds the trees' original ids; if omitted, trees are numbered from 0.
    """

    trees: tuple[Tree, ...]
    features: tuple[str, ...]
    tree_numbers: tuple[int, ...] = field(default=(), compare=False)

    def __post_init__(self):
        if not self.trees:
            raise ModelError("a model needs at least one tree")
        for tree_id, tree in self.numbered().items():
            if ROOT_NODE_ID not in tree:
                raise ModelError(f"tree {tree_id} has no root")
            for node in tree.values():
                is_known = node.feature in self.features and node.feature in FEATURES
                if node.feature is not None and not is_known:
                    raise ModelError(
                        f"tree {tree_id} tests the unknown feature {node.feature!r}"
                    )

    @classmethod
    def of(cls, trees: Sequence[Tree], tree_ids: Sequence[int] = ()) -> Self:
        """Build an ensemble that requires only the features its trees split on."""
        used = {node.feature for tree in trees for node in tree.values()}
        return cls(
            tuple(trees),
            tuple(name for name in FEATURES if name in used),
            tuple(tree_ids),
        )

    def numbered(self) -> dict[int, Tree]:
        """Return the trees in order, keyed by tree id."""
        return dict(zip(self.tree_numbers or count(), self.trees))

    def fingerprint(self) -> str:
        """Return a SHA-256 hex digest of the model's trees."""
        nodes = [sorted(tree.items()) for tree in self.trees]
        return hashlib.sha256(repr(nodes).encode()).hexdigest()

    def first(self, n_trees: int) -> Self:
        """Return a copy with only the first ``n_trees`` trees."""
        return replace(self, trees=self.trees[:n_trees])

    def pruned(self, max_depth: int) -> Self:
        """Return a copy with every tree pruned to ``max_depth``."""
        pruned_trees = (
            {
                node_id: node
                for node_id, node in tree.items()
                if node_id.bit_length() <= max_depth + 1
            }
            for tree in self.trees
        )
        return replace(self, trees=tuple(pruned_trees))

    def require_fields(self, columns: Sequence[str]) -> None:
        """Raise ``ModelError`` if a required feature is missing from ``columns``."""
        missing = [name for name in self.features if name not in columns]
        if missing:
            raise ModelError(
                f"the model needs {', '.join(missing)}, which the listings lack"
            )

    def score(self, listings: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column with the weighted sum of the trees' outputs.

        Null numeric features are treated as 0. Null, empty or unseen categories match no split.
        """
        df, total = self._with_inputs(listings), "0D"
        if not self._compilable():
            summed = aggregate(
                self._interpreted(_weighted_value_sql), lit(0.0), lambda acc, x: acc + x
            )
            return compute_once(df, {output_col: summed}).select(
                *listings.columns, output_col
            )

        for batch_idx, trees in enumerate(self._steps()):
            terms = [_tree_to_sql(tree, _weighted_value_sql) for tree in trees]
            df = compute_once(
                df, {f"_total_{batch_idx}": expr(" + ".join([total, *terms]))}
            )
            total = f"_total_{batch_idx}"
        return df.select(*listings.columns, col(total).alias(output_col))

    def with_votes(
        self, listings: DataFrame, output_col: str = "tree_votes"
    ) -> DataFrame:
        """Add an array column with each tree's unweighted prediction."""
        return self._per_tree(
            listings, output_col, lambda _, node: double_literal(node.value)
        )

    def with_leaves(self, listings: DataFrame, output_col: str = "leaves") -> DataFrame:
        """Add an array column with the id of the terminal node reached in each tree."""
        return self._per_tree(listings, output_col, lambda node_id, _: str(node_id))

    def with_stages(self, listings: DataFrame, output_col: str = "stages") -> DataFrame:
        """Add an array column of staged predictions: the cumulative prediction after each tree."""
        return self._per_tree(
            listings, output_col, _weighted_value_sql, cumulative=True
        )

    def _per_tree(
        self,
        listings: DataFrame,
        output_col: str,
        leaf_to_sql: Outcome,
        cumulative: bool = False,
    ) -> DataFrame:
        df, tree_cols = self._with_inputs(listings), []
        if not self._compilable():
            values = self._interpreted(leaf_to_sql)
            values = _cumulative_sums(values) if cumulative else values
            return compute_once(df, {output_col: values}).select(
                *listings.columns, output_col
            )

        for trees in self._steps():
            indexed = enumerate(trees, start=len(tree_cols))
            exprs = {
                f"_tree_{i}": expr(_tree_to_sql(tree, leaf_to_sql))
                for i, tree in indexed
            }
            df = compute_once(df, exprs)
            if cumulative:
                terms = [*tree_cols[-1:], *exprs]
                df = df.withColumns(dict(zip(terms, accumulate(map(col, terms)))))
            tree_cols.extend(exprs)
        return df.select(*listings.columns, array(*tree_cols).alias(output_col))

    def _with_inputs(self, listings: DataFrame) -> DataFrame:
        self.require_fields(listings.columns)
        inputs = {
            f"_{name}": (
                expr(f"nanvl(coalesce(double({name}), 0D), 0D)")
                if name in MEASURES
                else col(name)
            )
            for name in self.features
        }
        return compute_once(listings, inputs) if inputs else listings

    def _compilable(self) -> bool:
        sizes = [len(tree) for tree in self.trees]
        return (
            max(sizes) <= MAX_COMPILED_TREE_NODES and sum(sizes) <= MAX_COMPILED_NODES
        )

    def _interpreted(self, leaf_to_sql: Outcome) -> Column:
        """Return an array of tree outputs. The identity ``transform`` makes Spark skip codegen."""
        exprs = ", ".join(_tree_to_sql(tree, leaf_to_sql) for tree in self.trees)
        return expr(f"transform(array({exprs}), outcome -> outcome)")

    def _steps(self) -> Iterator[list[Tree]]:
        batch: list[Tree] = []
        for tree in self.trees:
            if batch and sum(map(len, batch)) + len(tree) > NODES_PER_STEP:
                yield batch
                batch = []
            batch.append(tree)
        yield batch


def ensembles_from_table(nodes: DataFrame) -> dict[str, TreeEnsemble]:
    """Load models from a node table, keyed by name. Raise ``ModelError`` for a malformed model."""
    models = defaultdict(lambda: defaultdict(dict))
    for row in collect_bounded(nodes, MAX_NODES, "tree nodes"):
        node = Node(
            row.node_value, row.tree_weight, row.feature, row.category, row.threshold
        )
        models[row.model_name][row.tree_no][row.node_no] = node
    return {
        name: TreeEnsemble.of(
            [trees[tree_id] for tree_id in sorted(trees)], sorted(trees)
        )
        for name, trees in sorted(models.items())
    }


def path_to_node(tree: Tree, node_id: int) -> list[tuple[Node, int]]:
    """Return the decision path from the root to a node as (split node, child id) pairs."""
    path = []
    while (
        (parent := tree.get(node_id // 2)) and parent.feature and node_id > ROOT_NODE_ID
    ):
        path.insert(0, (parent, node_id))
        node_id //= 2
    return path


def _tree_to_sql(tree: Tree, leaf_to_sql: Outcome, node_id: int = ROOT_NODE_ID) -> str:
    """Convert a tree to nested SQL conditionals. A missing child uses its parent's output."""
    node = tree[node_id]
    if node.feature is None:
        return leaf_to_sql(node_id, node)
    left_sql, right_sql = (
        (
            _tree_to_sql(tree, leaf_to_sql, child)
            if child in tree
            else leaf_to_sql(node_id, node)
        )
        for child in (2 * node_id, 2 * node_id + 1)
    )
    return f"if({_split_condition_sql(node)}, {left_sql}, {right_sql})"


def _weighted_value_sql(_: int, node: Node) -> str:
    return double_literal(node.weighted_value)


def _cumulative_sums(values: Column) -> Column:
    def append_running_sum(acc: Column, value: Column) -> Column:
        return array_append(acc, zeroifnull(try_element_at(acc, lit(-1))) + value)

    return aggregate(values, array().cast("array<double>"), append_running_sum)


def _split_condition_sql(node: Node) -> str:
    if node.feature in CATEGORIES and node.category is not None:
        return f"_{node.feature} <=> {text_literal(node.category)}"
    if node.feature in MEASURES and node.threshold is not None:
        return f"_{node.feature} <= {double_literal(node.threshold)}"
    return "false"
