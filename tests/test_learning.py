"""Tests for tree model structure and prediction error on held-out sales."""

from collections import Counter
from datetime import date
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from lotclock.errors import InputError
from lotclock.features.encoding import (
    VectorEncoder,
    assemble_features,
    assemble_scoring_features,
)
from lotclock.features.vocabulary import category_vocabularies, index_categories
from lotclock.fields import CATEGORIES, FEATURES, MEASURES
from lotclock.functions.holdout import SplitConfig, side
from lotclock.models import inspection
from lotclock.models.learners import Boosting, Forest, train, training_set
from lotclock.models.node_table import export_trained_trees, verify_same_scores
from lotclock.models.store import load_model
from lotclock.operators.eligibility import SALES_OF_ANY_YEAR
from lotclock.plans.departures import sale_probability_job
from lotclock.plans.training import row_split_backtest_job
from lotclock.scoring.active import forecast_active_listings
from lotclock.warehouse import Warehouse
from tests.awkward import awkward_tables
from tests.support import (
    LISTING,
    assert_matches_sql,
    assert_same_rows,
    append_to_tables,
    rmse,
    run_reference_sql,
    write_warehouse,
    read_output_lines,
)


@pytest.fixture(scope="module")
def sales(medium_dir):
    return run_reference_sql(medium_dir, "SELECT * EXCLUDE (landed_at) FROM sales")


def relative_rmse(predictions) -> float:
    """Return the test RMSE divided by that of a baseline that predicts the training mean."""
    test = predictions[predictions.side == "test"]
    train_mean = predictions.days[predictions.side == "train"].mean()
    return rmse(test.prediction, test.days) / rmse(train_mean, test.days)


def test_array_and_vector_encodings_match(spark, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir)
    arrays_df = assemble_features(
        warehouse.active_listings(), index_categories(warehouse.sales())
    )
    rows = VectorEncoder.fit(warehouse.sales(), FEATURES).transform(arrays_df).collect()
    assert any(row.n_unseen for row in rows)
    for row in rows:
        expected = np.zeros(row.vector_size)
        expected[row.slots] = row.slot_values
        assert row.features.toArray().tolist() == expected.tolist()


def test_scoring_loads_saved_vocabularies_without_history(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "vocabularies")
    category_vocabularies(spark, awkward_dir, path)
    no_history_dir = write_warehouse(
        tmp_path / "data", **{**awkward_tables(), "history_feed": []}
    )
    encoded_df = assemble_scoring_features(spark, no_history_dir, path)
    assert_matches_sql(encoded_df, assemble_scoring_features, awkward_dir)


def test_refuse_unseen_raises_on_unseen_categories(spark, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir)
    vocabularies = index_categories(warehouse.sales())
    assert (
        assemble_features(warehouse.sales(), vocabularies, refuse_unseen=True).count()
        > 0
    )
    with pytest.raises(SparkRuntimeException, match="unseen trim_id: t3"):
        assemble_features(
            warehouse.active_listings(), vocabularies, refuse_unseen=True
        ).count()


@pytest.mark.parametrize(
    "learner", [Boosting(3, 5, step=0.3), Forest(4, 6)], ids=["gbt", "forest"]
)
def test_ensemble_predictions_match_mllib(spark, awkward_dir, learner):
    warehouse = Warehouse(spark, awkward_dir)
    with training_set(warehouse.sales()) as dataset:
        model = dataset.fit(learner)
        estimator = learner.estimator().setParams(
            labelCol="days", maxDepth=learner.max_depth, seed=learner.seed
        )
        mllib_model = estimator.fit(dataset.vectors)
    assert any(node.category for tree in model.ensemble.trees for node in tree.values())

    scored_df = model.ensemble.score(warehouse.active_listings(), "named")
    rows = mllib_model.transform(dataset.encoder.transform(scored_df)).collect()
    assert [row.named for row in rows] == pytest.approx(
        [row.prediction for row in rows]
    )


def test_training_is_deterministic(spark, small_dir):
    sales = Warehouse(spark, small_dir).train_sales()
    assert (
        train(sales, Forest(3, 3)).ensemble
        == train(sales.repartition(5), Forest(3, 3)).ensemble
    )


def test_training_requires_at_least_one_sale(spark, small_dir):
    sales = Warehouse(spark, small_dir).sales().orderBy("line_id")
    model = train(sales.limit(1), Boosting(2, 3, step=0.1))
    assert {row.prediction for row in model.ensemble.score(sales).collect()} == {
        model.mean_days
    }
    with pytest.raises(InputError):
        train(sales.limit(0), Forest(1, 1))


def test_gbt_predictions_are_unchanged_after_reload(spark, medium_dir, sales):
    scored = inspection.train_gbt_and_reload(spark, medium_dir).toPandas()
    assert sorted(scored.line_id) == sorted(sales.line_id)
    assert (scored.prediction == scored.reloaded_prediction).all()
    assert relative_rmse(scored) <= 0.85


def test_forest_prediction_is_mean_of_tree_votes(spark, medium_dir):
    scored = inspection.train_forest_with_tree_votes(spark, medium_dir).toPandas()
    votes = np.stack(scored.tree_votes)
    assert votes.shape[1] == 3 and 1 <= votes.min() and votes.max() <= 180
    assert all(len(set(tree_votes)) <= 32 for tree_votes in votes.T)
    assert len({tuple(tree_votes) for tree_votes in votes.T}) == 3
    assert scored.prediction.to_numpy() == pytest.approx(votes.mean(axis=1))
    assert relative_rmse(scored) <= 0.92


def test_numeric_features_dominate_forest_importance(spark, medium_dir, sales):
    ranked = (
        inspection.feature_importance(spark, medium_dir)
        .toPandas()
        .set_index("feature_name")
    )
    training = sales[sales.side == "train"]
    assert ranked.n_values.to_dict() == {
        name: len(set(training[name]) - {""}) for name in FEATURES
    }
    assert ranked.importance.sum() == pytest.approx(1)
    assert ranked.sort_values("rank_no").importance.is_monotonic_decreasing
    assert ranked.importance[list(MEASURES)].sum() > 0.5
    assert ranked.importance["photo_count"] > ranked.importance[list(CATEGORIES)].max()


def test_every_complete_active_listing_gets_a_forecast(spark, awkward_dir):
    forecasts_df = forecast_active_listings(spark, awkward_dir)
    in_range_df = forecasts_df.where(col("predicted_days").between(1, 180)).select(
        "vehicle_id"
    )
    expected = run_reference_sql(
        awkward_dir, "SELECT vehicle_id FROM eligible_active WHERE complete"
    )
    assert_same_rows(in_range_df.collect(), expected.to_numpy())


def test_forecasts_beat_mean_baseline_on_holdout(spark, medium_dir, sales, tmp_path):
    test = sales[sales.side == "test"].reset_index()
    listings = test[list(FEATURES)].astype(dict.fromkeys(MEASURES, int))
    listings = listings.assign(vehicle_id=test.index.astype(str), total_vehicles=1)
    append_to_tables(tmp_path, active_listings=listings.to_dict("records"))
    for name in ("history_feed.parquet", "allowed_codes.parquet"):
        (tmp_path / name).symlink_to(Path(medium_dir, name))

    forecasts = forecast_active_listings(spark, str(tmp_path)).toPandas()
    labels = test.days[forecasts.vehicle_id.astype(int)]
    assert rmse(forecasts.predicted_days, labels) < 0.9 * rmse(labels.mean(), labels)


def test_truncated_ensembles_match_directly_fitted_models(spark, awkward_dir):
    sales = Warehouse(spark, awkward_dir).sales()
    learners = {Forest(3, 5): Forest(3, 3), Boosting(5, 3, 0.1): Boosting(3, 3, 0.1)}
    with training_set(sales) as dataset:
        for large, small in learners.items():
            truncated = (
                dataset.fit(large).ensemble.first(small.n_trees).pruned(small.max_depth)
            )
            verify_same_scores(dataset.fit(small).ensemble, truncated, sales)


def test_exported_node_values_equal_mean_training_target(spark, medium_dir):
    nodes = (
        export_trained_trees(spark, medium_dir).orderBy("tree_no", "node_no").collect()
    )
    df = (
        Warehouse(spark, medium_dir).sales(SALES_OF_ANY_YEAR).withColumn("side", side())
    )
    df = df.select("side", "days", *FEATURES).toPandas().assign(prediction=0.0)
    for tree_no, tree in groupby(nodes, lambda node: node.tree_no):
        target = 2 * (df.days - df.prediction) if tree_no else df.days
        node_ids = np.ones(len(df), int)
        for node in tree:
            in_node = node_ids == node.node_no
            labels = target[in_node & (df.side == "train")]
            assert (node.n_records, node.tree_weight) == (
                len(labels),
                0.001 if tree_no else 1,
            )
            assert node.node_value == pytest.approx(labels.mean(), abs=1e-6)
            if node.feature is None:
                df.prediction += in_node * node.tree_weight * node.node_value
                continue
            values = df[node.feature]
            goes_left = (
                values == node.category if node.category else values <= node.threshold
            )
            node_ids = np.where(in_node, 2 * node_ids + ~goes_left, node_ids)
    assert tree_no == 4 and relative_rmse(df) <= 0.9


def test_row_level_split_flags_vehicle_leakage(spark, medium_dir, tmp_path):
    scored = row_split_backtest_job(spark, medium_dir, str(tmp_path)).toPandas()
    is_train = scored.side == "train"
    assert abs(is_train.sum() - 0.7 * len(scored)) < 2.5 * len(scored) ** 0.5
    assert scored.leaked.any() and relative_rmse(scored) <= 0.9
    assert scored.leaked.equals(
        ~is_train & scored.vehicle_id.isin(scored.vehicle_id[is_train])
    )
    assert (
        len(read_output_lines(tmp_path / "documents"))
        == scored.vehicle_id[~is_train].nunique()
    )
    saved_rmse = load_model(spark, str(tmp_path / "model")).metrics["test"]["rmse"]
    assert saved_rmse == pytest.approx(
        rmse(scored.prediction[~is_train], scored.days[~is_train])
    )


def test_duplicate_rows_are_split_independently_regardless_of_partitioning(spark):
    sales = spark.range(4_000).selectExpr("string(id % 2) AS vehicle_id")
    baseline, repartitioned, reseeded = (
        Counter(SplitConfig("record", 25, seed).assign(df).collect())
        for df, seed in ((sales, 1), (sales.repartition(3), 1), (sales, 2))
    )
    assert baseline == repartitioned != reseeded and baseline.total() == 4_000
    assert abs(baseline["0", "train"] - 500) < 60
    with pytest.raises(InputError, match="split by"):
        SplitConfig("market")


def test_delisted_vehicles_get_higher_sale_probabilities(spark, medium_dir, tmp_path):
    scored = sale_probability_job(spark, medium_dir, str(tmp_path)).toPandas()
    latest_sql = (
        "FROM active_listings QUALIFY snapshot_date = max(snapshot_date) OVER ()"
    )
    is_latest = scored.snapshot_date == scored.snapshot_date.max()
    labeled = scored[~is_latest].astype({"gone": bool})
    assert labeled.gone.equals(
        ~labeled.vehicle_id.isin(run_reference_sql(medium_dir, latest_sql).vehicle_id)
    )
    assert (
        scored.gone[is_latest].isna().all() and scored.probability.between(0, 1).all()
    )

    pos, neg = (
        labeled.probability[mask].to_numpy() for mask in (labeled.gone, ~labeled.gone)
    )
    auc = (np.sign(pos[:, None] - neg).mean() + 1) / 2
    assert auc >= 0.56 and abs(labeled.probability.mean() - labeled.gone.mean()) < 0.04
    assert load_model(spark, str(tmp_path / "model")).metrics["test"][
        "auc"
    ] == pytest.approx(auc)
    assert (
        spark.read.parquet(str(tmp_path / "probabilities")).count() == is_latest.sum()
    )


def test_two_snapshots_produce_labels_but_no_probabilities(spark, tmp_path):
    observations = [
        ("sold", 5, 1),
        ("unsold", 5, 1),
        ("unsold", 12, None),
        ("new", 12, 1),
    ]
    listings = [
        {
            **LISTING,
            "vehicle_id": vehicle_id,
            "snapshot_date": date(2017, 6, day),
            "price": price,
        }
        for vehicle_id, day, price in observations
    ]
    data_dir = write_warehouse(
        tmp_path, **{**awkward_tables(), "active_listings": listings}
    )
    result_df = sale_probability_job(spark, data_dir)
    expected = [("sold", True, None), ("unsold", False, None), ("new", None, None)]
    assert_same_rows(
        result_df.select("vehicle_id", "gone", "probability").collect(), expected
    )
