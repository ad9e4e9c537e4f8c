import math
import random
from itertools import accumulate

import pytest

from lotclock.errors import ModelError
from lotclock.models.ensemble import Node, TreeEnsemble, ensembles_from_table
from lotclock.models.store import Model, ModelRegistry, load_model, save_model
from lotclock.operators.bounded import create_local_df
from lotclock.sources import schemas

TRIMS = ["base", "Base", "", "it's", "a\\b", "😀", "${x}"]
SCHEMA = "trim_id string, price double, mileage int"


def random_tree(rng) -> dict[int, Node]:
    """Generate a random decision tree of depth at most five, with some nodes missing."""
    tree, weight = {}, rng.random()
    for node_no in range(1, 64):
        if node_no == 1 or rng.random() < 0.9:
            categorical_split = ("trim_id", rng.choice(TRIMS), None)
            numeric_split = (
                rng.choice(["price", "mileage"]),
                None,
                float(rng.randrange(-2, 10)),
            )
            split = rng.choice(
                [categorical_split, numeric_split, numeric_split, numeric_split, ()]
            )
            tree[node_no] = Node(rng.uniform(-50, 50), weight, *split)
    return tree


def traverse_tree(tree, listing) -> int:
    node_no = 1
    while (node := tree[node_no]).feature:
        value = listing[node.feature]
        if node.feature == "trim_id":
            go_left = value == node.category
        else:
            go_left = (
                0 if value is None or math.isnan(value) else value
            ) <= node.threshold
        if (child := 2 * node_no + (not go_left)) not in tree:
            break
        node_no = child
    return node_no


@pytest.mark.parametrize("interpreted", [False, True])
def test_scoring_matches_reference_tree_traversal(spark, monkeypatch, interpreted):
    if interpreted:
        monkeypatch.setattr("lotclock.models.ensemble.MAX_COMPILED_NODES", 0)
    rng = random.Random(5)
    model = TreeEnsemble.of([random_tree(rng) for _ in range(9)])
    rows = [
        (trim, price, mileage)
        for trim in [*TRIMS, "unseen", None]
        for price in [-1.0, 0.0, 2.5, 5.0, 9.0, math.nan, None]
        for mileage in [-2, 3, 8, None]
    ]
    scored_df = create_local_df(spark, rows, SCHEMA)
    for transform in (
        model.score,
        model.with_votes,
        model.with_leaves,
        model.with_stages,
    ):
        scored_df = transform(scored_df)

    results = scored_df.collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.leaves == [traverse_tree(tree, row) for tree in model.trees]
        leaves = [tree[node_no] for tree, node_no in zip(model.trees, row.leaves)]
        stages = list(accumulate(node.weight * node.value for node in leaves))
        assert row.tree_votes == [node.value for node in leaves]
        assert row.stages == pytest.approx(stages)
        assert row.prediction == row.stages[-1]


def test_scoring_supports_hundreds_of_trees(spark):
    rng = random.Random(8)
    model = TreeEnsemble.of([random_tree(rng) for _ in range(500)])
    listings_df = spark.range(8).selectExpr(
        "'base' AS trim_id", "id AS price", "9 - id AS mileage"
    )
    for row in model.score(listings_df).collect():
        leaves = (tree[traverse_tree(tree, row)] for tree in model.trees)
        assert row.prediction == pytest.approx(
            sum(node.weight * node.value for node in leaves)
        )


@pytest.mark.parametrize(
    "node_no, feature, complaint",
    [(1, "colour", "unknown feature 'colour'"), (2, None, "no root")],
)
def test_rejects_malformed_tree(spark, node_no, feature, complaint):
    node = ("m", 0, node_no, feature, "red", None, 1.0, 1.0)
    nodes_df = create_local_df(spark, [node], schemas.SAVED_TREES)
    with pytest.raises(ModelError, match=complaint):
        ensembles_from_table(nodes_df)


def test_scoring_rejects_missing_feature_columns(spark):
    model = TreeEnsemble.of([{1: Node(1.0, 1.0, "vdp_views", None, 3.0)}])
    with pytest.raises(ModelError, match="vdp_views"):
        model.score(create_local_df(spark, [], SCHEMA))


def test_saved_model_round_trips_and_overwrites_previous_model(spark, tmp_path):
    rng = random.Random(6)
    previous_model = Model(TreeEnsemble.of([random_tree(rng) for _ in range(3)]))
    model = Model(
        TreeEnsemble.of([random_tree(rng)]), {"trim_id": TRIMS}, mean_days=0.1 + 0.2
    )
    save_model(spark, previous_model, str(tmp_path))
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded == model
    assert loaded.ensemble.fingerprint() == model.ensemble.fingerprint()
    assert loaded.ensemble.fingerprint() != previous_model.ensemble.fingerprint()


def test_registry_promotes_only_registered_versions(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    versions = [
        registry.add(Model(TreeEnsemble.of([{1: Node(days)}]))) for days in (10.0, 20.0)
    ]
    assert (versions, registry.serving_version()) == ([1, 2], None)
    registry.promote(2)
    registry.promote(1)
    with pytest.raises(ModelError):
        registry.promote(3)
    assert registry.serving_version() == 1
