"""Tests for ridge regression, category effects and PCA against dense reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from lotclock.features.components import (
    feature_principal_components,
    principal_components,
)
from lotclock.fields import CATEGORIES, FEATURES, MEASURES
from lotclock.models.baselines import predict_ridge, ridge_days_baseline
from lotclock.models.effects import fit_category_effects, category_effects_on_days
from lotclock.warehouse import Warehouse
from tests.awkward import awkward_tables
from tests.support import (
    HISTORY_HEADER,
    as_if_large,
    assert_same_rows,
    history_line,
    run_reference_sql,
    write_warehouse,
)


@pytest.fixture(scope="module")
def uniform_dir(tmp_path_factory):
    """Create a warehouse where all sales features except price and trim are constant."""
    lines = [HISTORY_HEADER] + [
        history_line(
            vehicle_id=n, price=n, mileage=0.1, trim_id=n % 2, days=1 + n * 7 % 50
        )
        for n in range(40)
    ]
    base_row = awkward_tables()["history_feed"][0]
    return write_warehouse(
        tmp_path_factory.mktemp("uniform"),
        history_feed=[
            {**base_row, "line_id": n, "line": line} for n, line in enumerate(lines)
        ],
        allowed_codes=awkward_tables()["allowed_codes"],
    )


@pytest.fixture(params=["small_dir", "awkward_dir", "uniform_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_train_test(data_dir):
    sales = run_reference_sql(data_dir, "SELECT * EXCLUDE (landed_at) FROM sales")
    return sales[sales.side == "train"], sales[sales.side == "test"]


def design_matrix(train, df, ddof: int) -> np.ndarray:
    columns = [
        df[name] == v for name in CATEGORIES for v in sorted(set(train[name]) - {""})
    ]
    for name in MEASURES:
        scale = 1 / train[name].std(ddof=ddof) if train[name].nunique() > 1 else 0
        columns.append((df[name] - train[name].mean()) * scale)
    return np.column_stack(columns).astype(float)


def backfit(train, n_sweeps: int) -> list[tuple]:
    effects = pd.DataFrame(0.0, index=train.index, columns=CATEGORIES)
    for name in CATEGORIES * n_sweeps:
        residuals = (
            train.days - train.days.mean() - effects.drop(columns=name).sum(axis=1)
        )
        grouped = residuals.groupby(train[name])
        effects[name] = grouped.transform("sum") / (grouped.transform("size") + 10)
    return [
        (name, value, len(group), float(group.iloc[0]))
        for name in CATEGORIES
        for value, group in effects[name].groupby(train[name])
    ]


def test_ridge_matches_closed_form_solution(spark, data_dir):
    train, test = load_train_test(data_dir)
    x = design_matrix(train, train, ddof=0)
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(x) + 0.01 * np.eye(x.shape[1])
    weights = np.linalg.solve(gram, centred.T @ train.days / len(x))
    expected = (
        design_matrix(train, test, ddof=0) - x.mean(axis=0)
    ) @ weights + train.days.mean()

    actual = (
        ridge_days_baseline(spark, data_dir).toPandas().set_index("line_id").prediction
    )
    assert len(actual) == len(test)
    assert actual[test.line_id].to_numpy() == pytest.approx(
        expected.clip(1, 180), rel=1e-4
    )


def test_pca_variances_match_leading_covariance_eigenvalues(spark, data_dir):
    train, _ = load_train_test(data_dir)
    covariance = np.cov(design_matrix(train, train, ddof=1), rowvar=False)
    variances = np.linalg.eigvalsh(covariance)[::-1][:10]
    variance_ratios = variances / covariance.trace()
    expected = zip(range(1, 11), variances, variance_ratios, variance_ratios.cumsum())
    assert_same_rows(feature_principal_components(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("n_trims", [1, 30_000])
def test_pca_preserves_repeated_eigenvalues_for_any_vocabulary_size(spark, n_trims):
    # Every trim is sold once in each of six markets; all other features are constant.
    n = 6 * n_trims
    columns = {name: lit(1.0 if name in MEASURES else "") for name in FEATURES}
    columns |= {"dma_code": expr("string(id % 6)"), "trim_id": expr("string(id div 6)")}
    actual = principal_components(spark.range(n).withColumns(columns)).collect()
    expected = [1 / 6] * 5 + ([1 / n_trims] * 5 if n_trims > 1 else [0] * 5)
    assert [row.component_variance * (n - 1) / n for row in actual] == pytest.approx(
        expected
    )


def test_category_effects_match_reference_backfitting(spark, data_dir):
    expected = backfit(load_train_test(data_dir)[0], n_sweeps=10)
    assert_same_rows(category_effects_on_days(spark, data_dir).collect(), expected)


def test_category_effects_match_reference_with_many_partitions(spark, awkward_dir):
    with as_if_large(spark):
        actual = fit_category_effects(
            Warehouse(spark, awkward_dir).train_sales()
        ).collect()
    assert_same_rows(actual, backfit(load_train_test(awkward_dir)[0], n_sweeps=10))


def test_ridge_with_too_many_features_for_exact_solver(spark):
    # Trims are equally frequent, so each coefficient is the trim's mean deviation from the
    # overall mean, shrunk by a known factor.
    n_trims, reg_param = 4_200, 1e-4
    columns = {name: lit(1.0 if name in MEASURES else "") for name in FEATURES}
    columns |= {
        "trim_id": expr("string(id div 2)"),
        "days": expr("20D + id div 2 % 3 * 40"),
    }
    sales = spark.range(2 * n_trims).withColumns(columns)
    actual = predict_ridge(sales, sales, reg_param).toPandas()
    expected = 60 + (actual.days - 60) / (1 + n_trims * reg_param)
    assert actual.prediction.to_numpy() == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize(
    "query", [category_effects_on_days, feature_principal_components]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
