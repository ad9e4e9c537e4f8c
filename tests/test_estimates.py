"""Test that sketch and bootstrap estimates are within tolerance of the exact results."""

import numpy as np
import pytest

from lotclock.evaluation.accuracy import QUANTILES, approx_error_quantiles
from lotclock.evaluation.comparison import bootstrap_error_interval, bootstrap_interval
from lotclock.features.bins import approx_feature_bins
from lotclock.fields import MEASURES
from lotclock.market.stock import approx_vehicle_counts
from lotclock.warehouse import Warehouse
from tests.support import run_reference_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate: float, values, probability: float) -> None:
    assert (values == estimate).any()
    assert (values < estimate).mean() <= probability + 0.005
    assert (values <= estimate).mean() >= probability - 0.005


def test_approx_vehicle_counts_are_within_tolerance(spark, data_dir):
    exact_counts = run_reference_sql(
        data_dir,
        """
        SELECT
            ['market_snapshot', 'market', 'snapshot', 'total'][grouping(market, day) + 1],
            coalesce(market, 'ALL'), coalesce(day, 'ALL'), count(*), count(DISTINCT vehicle_id)
        FROM (
            SELECT *, coalesce(dma_code, '') AS market, snapshot_date::VARCHAR AS day
            FROM active_listings WHERE vehicle_id IS NOT NULL
        )
        GROUP BY CUBE (market, day) HAVING count(*) > 0
        """,
    )
    expected = sorted(map(tuple, exact_counts.to_numpy()))
    actual = sorted(approx_vehicle_counts(spark, data_dir).collect())
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for row, (*_, n_vehicles) in zip(actual, expected):
        assert abs(row.approx_vehicles - n_vehicles) <= 0.05 * n_vehicles


def test_approx_feature_bins_are_within_tolerance(spark, data_dir):
    sales = run_reference_sql(data_dir, f"SELECT {', '.join(MEASURES)} FROM sales")
    cuts = approx_feature_bins(spark, data_dir).collect()
    expected = (
        {(name, i) for name in MEASURES for i in range(1, 32)} if len(sales) else set()
    )
    assert sorted(row[:2] for row in cuts) == sorted(expected)
    for row in cuts:
        assert row.n_records == len(sales)
        assert_is_quantile(row.cut_value, sales[row.measure_name], row.cut_no / 32)


def test_approx_error_quantiles_are_within_tolerance(spark, data_dir):
    scores = run_reference_sql(
        data_dir, "SELECT *, coalesce(dma_code, '') AS market FROM labelled_scores"
    )
    groups = dict(list(scores.groupby(["model_name", "split", "market"]).error))
    actual = approx_error_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(groups)
    for row in actual:
        abs_errors = groups[row[:3]].abs()
        assert row.n_rows == len(abs_errors)
        for name, probability in QUANTILES.items():
            assert_is_quantile(row[name], abs_errors, probability)


def test_bootstrap_interval_is_close_to_normal_approximation(spark, data_dir):
    vehicle_errors = run_reference_sql(
        data_dir,
        """
        SELECT run_date::VARCHAR AS run, model_name, vehicle_id, avg(abs(error)) AS error
        FROM holdout_scores GROUP BY ALL
        """,
    )
    groups = dict(list(vehicle_errors.groupby(["run", "model_name"]).error))
    actual = bootstrap_error_interval(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        errors = groups[str(row.run_date), row.model_name]
        assert (row.n_vehicles, row.mae) == pytest.approx((len(errors), errors.mean()))
        assert errors.min() - 1e-9 <= row.mae_low <= row.mae_high <= errors.max() + 1e-9
        if len(errors) >= 100:
            std_error = errors.std(ddof=0) / np.sqrt(len(errors))
            assert row.mae_low == pytest.approx(
                row.mae - 1.96 * std_error, abs=std_error
            )
            assert row.mae_high == pytest.approx(
                row.mae + 1.96 * std_error, abs=std_error
            )


def test_bootstrap_is_independent_of_partitioning(spark, small_dir):
    log_df = Warehouse(spark, small_dir).score_log()
    first, second = (
        sorted(bootstrap_interval(log_df.repartition(n)).collect()) for n in (1, 7)
    )
    assert first == second
