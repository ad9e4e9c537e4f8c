"""Test that boosting on large inputs reproduces MLlib's trees without scanning one-hot features."""

from contextlib import contextmanager
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor

from lotclock.errors import InputError
from lotclock.models import boosting, learners
from lotclock.models.ensemble import ROOT_NODE_ID, Node
from lotclock.models.learners import Boosting, training_set
from lotclock.models.thresholds import find_candidate_thresholds
from tests.support import simulate_executor_loss


@pytest.fixture(scope="module")
def sales(spark):
    """Generate enough synthetic sales that MLlib uses sampling to choose split thresholds."""
    rng, size = np.random.default_rng(7), 18_000
    pdf = pd.DataFrame(
        {
            "vehicle_id": np.arange(size).astype(str),
            "dma_code": rng.integers(300, size=size).astype(str),
            "make_id": rng.choice(["a", "b", "é"], size, p=[0.3, 0.2, 0.5]),
            "make_model_id": rng.choice(["m", "n", "", None], size),
            "model_year": "2016",
            "trim_id": rng.integers(6, size=size).astype(str),
            "mileage": rng.normal(0, 5e4, size).round() * rng.integers(2, size=size),
            "price": 1e12 + rng.integers(500, size=size),
            "photo_count": rng.integers(9, size=size).astype(float),
            "vdp_views": rng.exponential(50, size).round(),
        }
    )
    categorical_effect = 20 * (pdf.make_id == "é") + 15 * (pdf.make_model_id == "m")
    numeric_effect = pdf.mileage / 4e3 + pdf.price % 1e3 / 20 - 3 * pdf.photo_count
    pdf["days"] = (
        rng.normal(90, 5, size)
        + categorical_effect
        + numeric_effect
        - pdf.vdp_views / 7
    ).round()
    pdf.loc[0, "mileage"] = 1e300
    return spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None))


@contextmanager
def as_if_many():
    """Force histogram-based boosting instead of MLlib, regardless of input size."""
    with (
        mock.patch.object(learners, "MAX_DENSE_CELLS", -1),
        mock.patch.object(
            GBTRegressor, "fit", side_effect=AssertionError("boosted on vectors")
        ),
    ):
        yield


def flatten_nodes(model):
    trees = enumerate(model.ensemble.trees)
    return [
        (tree_id, node_id, *node)
        for tree_id, tree in trees
        for node_id, node in sorted(tree.items())
    ]


def approx_rows(rows):
    return [
        tuple(
            pytest.approx(v, rel=1e-13, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in rows
    ]


def test_histogram_boosting_matches_mllib_trees(spark, sales):
    learner = Boosting(n_trees=4, max_depth=4, step=0.3, min_leaf=40, seed=5)

    def grow_with_executor_loss(*args, original_grow=boosting._grow):
        result = original_grow(*args)
        simulate_executor_loss(spark)
        return result

    with training_set(sales) as training_data:
        expected = training_data.fit(learner)
        limits = {"CELLS_PER_PASS": 1_500, "TREES_PER_CHECKPOINT": 2, "FAN_IN": 3}
        with as_if_many(), mock.patch.multiple(
            boosting, _grow=grow_with_executor_loss, **limits
        ):
            actual = training_data.fit(learner)
    assert expected.importances["make_id"] > 0 and expected.importances["price"] > 0
    assert flatten_nodes(actual) == approx_rows(flatten_nodes(expected))
    assert actual.importances == pytest.approx(expected.importances)


def test_unsplittable_data_produces_root_only_trees(sales):
    with as_if_many():
        model = learners.train(
            sales.where("vehicle_id = '1'"), Boosting(2, 3, step=0.1)
        )
    assert model.ensemble.trees == (
        {ROOT_NODE_ID: Node(model.mean_days)},
        {ROOT_NODE_ID: Node(0.0, 0.1)},
    )
    assert set(model.importances.values()) == {0}


def test_rejects_null_label(sales):
    with as_if_many(), pytest.raises(InputError, match="finite label"):
        learners.train(
            sales.replace(90.0, None, "days"), Boosting(1, 1, step=0.1), ["make_id"]
        )


@pytest.mark.parametrize("value", [None, float("nan"), float("inf")])
def test_rejects_null_or_non_finite_numeric_feature(spark, value):
    df = spark.createDataFrame([(5.0, 1.0), (9.0, value)], "days double, price double")
    with as_if_many(), pytest.raises(Exception, match="needs a finite price"):
        learners.train(df, Boosting(1, 1, step=0.1), ["price"])


@pytest.mark.parametrize("size, seed", [(33, 42), (25_000, -3), (25_000, 2**40)])
def test_candidate_thresholds_match_mllib(spark, size, seed):
    # Synthetic prices, including zeros and negative values.
    prices = pd.Series(np.random.default_rng(3).normal(500, 900, size).round())
    prices[::40] = 0
    df = spark.createDataFrame(pd.DataFrame({"price": prices, "label": prices.rank()}))
    # A fully grown tree uses every threshold when the label increases with the feature.
    features_df = VectorAssembler(inputCols=["price"], outputCol="features").transform(
        df
    )
    mllib_model = DecisionTreeRegressor(maxDepth=30, seed=seed).fit(features_df)
    tree = learners._convert_mllib_tree(
        mllib_model._java_obj.rootNode(), [("price", None)], 1.0
    )
    expected = sorted(node.threshold for node in tree.values() if node.feature)
    assert len(expected) >= 31
    assert find_candidate_thresholds(df, size, ["price"], seed) == {"price": expected}
