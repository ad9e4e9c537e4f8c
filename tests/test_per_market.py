import math

import pytest

from lotclock.fields import MEASURES
from lotclock.models.ensemble import ensembles_from_table
from lotclock.models.per_market import (
    TREE_FEATURES,
    fit_market_trees,
    load_market_model,
    per_market_models,
)
from lotclock.warehouse import Warehouse
from tests.support import as_if_large, rmse, run_reference_sql


def split_mask(sales, feature, split_value):
    return (
        sales[feature] <= split_value
        if feature in MEASURES
        else sales[feature] == split_value
    )


def squared_error(sales, mask) -> float:
    return sum(
        ((days - days.mean()) ** 2).sum()
        for days in (sales.days[mask], sales.days[~mask])
    )


def two_digits_up(value: float) -> int:
    unit = 10 ** max(len(str(int(abs(value)))) - 2, 0)
    return math.ceil(value / unit) * unit


def allowed_splits(sales, min_leaf):
    for feature in TREE_FEATURES:
        values = set(sales[feature]) - {""}
        for split_value in (
            set(map(two_digits_up, values)) if feature in MEASURES else values
        ):
            left_mask = split_mask(sales, feature, split_value)
            if min_leaf <= left_mask.sum() <= len(sales) - min_leaf:
                yield left_mask


def assert_greedy_tree(tree, sales, min_leaf, node_id=1):
    """Assert that each node stores its mean target and uses the best valid split, up to depth 3."""
    node = tree[node_id]
    assert node.value == pytest.approx(sales.days.mean())
    splits = allowed_splits(sales, min_leaf) if node_id < 8 else []
    errors = [squared_error(sales, left_mask) for left_mask in splits]
    assert (node.feature is not None) == bool(errors)
    if errors:
        left_mask = split_mask(sales, node.feature, node.category or node.threshold)
        assert squared_error(sales, left_mask) == pytest.approx(min(errors))
        assert_greedy_tree(tree, sales[left_mask], min_leaf, 2 * node_id)
        assert_greedy_tree(tree, sales[~left_mask], min_leaf, 2 * node_id + 1)


def test_each_market_tree_matches_greedy_fit_on_its_sales(spark, awkward_dir):
    sales = run_reference_sql(
        awkward_dir, "SELECT * EXCLUDE (landed_at) FROM train_sales"
    )
    markets = {
        f"market:{code}": df for code, df in sales.groupby("dma_code") if len(df) >= 30
    }
    assert 1 < len(markets)
    with as_if_large(spark):
        train = Warehouse(spark, awkward_dir).train_sales()
        models = ensembles_from_table(fit_market_trees(train, min_sales=30, min_leaf=8))

    assert set(models) == {*markets, "shared"}
    for name, model in models.items():
        assert_greedy_tree(model.trees[0], markets.get(name, sales), min_leaf=8)


def test_market_predictions_match_reloaded_market_model(spark, medium_dir, tmp_path):
    scored = (
        per_market_models(spark, medium_dir, str(tmp_path))
        .toPandas()
        .set_index("line_id")
    )
    sales = run_reference_sql(
        medium_dir, "SELECT line_id, dma_code, side, days FROM sales"
    )
    train = sales[sales.side == "train"]
    counts = train.dma_code.value_counts()

    assert sorted(scored.index) == sorted(sales.line_id[sales.side == "test"])
    assert set(scored.dma_code[scored.model_scope == "market"]) == set(
        counts.index[counts >= 200]
    )
    assert rmse(scored.prediction, scored.days) <= 0.92 * rmse(
        train.days.mean(), scored.days
    )

    listings_df = Warehouse(spark, medium_dir).sales()
    for market in (counts.index[0], counts.index[20]):
        rescored_df = load_market_model(spark, str(tmp_path), market).score(listings_df)
        expected = dict(rescored_df.select("line_id", "prediction").collect())
        actual = scored.prediction[scored.dma_code == market]
        assert len(actual) and actual.to_dict() == {
            key: expected[key] for key in actual.index
        }
