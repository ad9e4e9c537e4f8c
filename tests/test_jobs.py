"""End-to-end tests for the batch jobs."""

import json
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from lotclock.errors import ExportError, InputError, ModelError
from lotclock.models.assess import constant_model
from lotclock.models.learners import Boosting
from lotclock.models.store import Model, ModelRegistry, load_model, save_model
from lotclock.plans.daily import backfill, backfill_daily_predictions, score_daily
from lotclock.plans.promotion import challenge, retrain_and_promote_model
from lotclock.plans.training import (
    forest_train_and_score,
    gbt_backtest,
    gbt_train_and_score,
)
from lotclock.storage import files
from lotclock.warehouse import Warehouse
from tests.awkward import awkward_tables
from tests.support import (
    DAILY_HEADER,
    SimulatedCrash,
    as_if_large,
    assert_matches_sql,
    daily_line,
    append_to_tables,
    part_files,
    rmse,
    run_reference_sql,
    stopped_at,
    write_text,
    write_warehouse,
    read_output_lines,
)

RUN_DATE = date(2017, 6, 12)


@pytest.fixture(scope="module")
def history(medium_dir, tmp_path_factory):
    history_dir = tmp_path_factory.mktemp("history")
    archive = run_reference_sql(
        medium_dir, "SELECT file_name, line FROM history_feed ORDER BY line_id"
    )
    for file_name, lines in archive.groupby("file_name").line:
        write_text(history_dir / file_name, lines)
    return str(history_dir)


@pytest.fixture(scope="module")
def active(medium_dir):
    return f"{medium_dir}/active_listings.parquet"


@pytest.fixture(scope="module")
def baseline_rmse(medium_dir):
    sales = run_reference_sql(medium_dir, "SELECT side, days FROM sales")
    return rmse(
        sales.days[sales.side == "train"].mean(), sales.days[sales.side == "test"]
    )


@pytest.fixture
def out(tmp_path):
    """Return an output directory containing a stale line from a previous run."""
    return str(Path(write_text(tmp_path / "out/part-earlier", ["stale"])).parent)


@pytest.fixture
def model_path(tmp_path):
    return str(tmp_path / "model")


def vehicle_counts(data_dir, source: str) -> Counter:
    return Counter(
        run_reference_sql(data_dir, f"SELECT vehicle_id FROM {source}").vehicle_id
    )


def entry_counts(documents) -> Counter:
    """Count entries per vehicle, asserting that each date is RUN_DATE plus the predicted days."""
    counts = Counter()
    for document in map(json.loads, documents):
        [vehicle_id] = {next(iter(entry.values())) for entry in document["prediction"]}
        assert vehicle_id not in counts
        for *_, days, predicted_date in (
            entry.values() for entry in document["prediction"]
        ):
            assert predicted_date == str(RUN_DATE + timedelta(int(days)))
            counts[vehicle_id] += 1
    return counts


def test_backtest_exports_test_split(
    spark, medium_dir, history, baseline_rmse, out, model_path
):
    report = gbt_backtest(spark, history, out, model_path, RUN_DATE)
    holdout_source = """eligible_records WHERE feed_name = 'history'
        AND ('0x' || md5('42:' || vehicle_id)[:8])::BIGINT % 100 >= 70"""
    assert entry_counts(read_output_lines(out)) == vehicle_counts(
        medium_dir, holdout_source
    )
    assert report.metrics["test"]["rmse"] <= 0.9 * baseline_rmse

    model = load_model(spark, model_path)
    assert model.metrics == report.metrics
    assert [tree[1].weight for tree in model.ensemble.trees] == [
        1,
        0.001,
        0.001,
        0.001,
        0.001,
    ]


def test_same_model_scores_active_listings_and_daily_feed(
    spark, medium_dir, history, active, baseline_rmse, out, model_path, tmp_path
):
    report = gbt_train_and_score(spark, history, active, out, model_path, RUN_DATE)
    assert entry_counts(read_output_lines(out)) == vehicle_counts(
        medium_dir, "eligible_active"
    )
    assert report.metrics["test"]["rmse"] <= 0.9 * baseline_rmse

    vocabularies = run_reference_sql(
        medium_dir, "SELECT * FROM vocabularies ORDER BY value_index"
    )
    expected = vocabularies.groupby("category_name").category_value.agg(list).to_dict()
    assert load_model(spark, model_path).vocabularies == expected

    # A listing's forecast is independent of the other rows in the feed.
    feed = run_reference_sql(
        medium_dir, "SELECT line FROM daily_feed ORDER BY line_id"
    ).line
    write_text(tmp_path / "daily/1.csv", feed[:200])
    score_daily(spark, f"{tmp_path}/daily", out, model_path, RUN_DATE)
    subset_output = Counter(read_output_lines(out))
    write_text(tmp_path / "daily/2.csv", feed[200:])
    score_daily(spark, f"{tmp_path}/daily", out, model_path, RUN_DATE, single_file=True)

    assert len(part_files(out)) == 1
    assert len(subset_output) > 100 and subset_output <= Counter(read_output_lines(out))
    scored_counts = Counter(
        json.loads(line)["vehicle_id"] for line in read_output_lines(out)
    )
    assert scored_counts == vehicle_counts(medium_dir, "daily_listings")


def test_job_supports_record_level_split_and_sorted_exports(
    spark, history, active, out, model_path, tmp_path
):
    holdout_dir = str(tmp_path / "holdout")
    options = {
        "split_unit": "record",
        "train_percent": 50,
        "split_seed": 7,
        "ordered": True,
    }
    with as_if_large(spark):
        report = forest_train_and_score(
            spark, history, active, holdout_dir, out, model_path, RUN_DATE, **options
        )
    n_train, n_test = (report.metrics[split]["n_rows"] for split in ("train", "test"))
    assert n_train == pytest.approx(n_test, rel=0.1)
    for export_dir in (holdout_dir, out):
        lines = b"".join(
            file.read_bytes() for file in part_files(export_dir)
        ).splitlines()
        ids = [line.split(b"\t")[0][:-1] for line in lines]
        assert len(part_files(export_dir)) > 1 and ids == sorted(set(ids))


def test_forest_job_writes_both_exports(
    spark, medium_dir, history, active, baseline_rmse, out, model_path, tmp_path
):
    holdout_dir = str(tmp_path / "holdout")
    report = forest_train_and_score(
        spark,
        history,
        active,
        holdout_dir,
        out,
        model_path,
        RUN_DATE,
        key_prefix="car:",
    )
    for export_dir, source in (
        (holdout_dir, "sales WHERE side = 'test' AND list_count(numbers[1:4]) = 4"),
        (out, "eligible_active WHERE complete"),
    ):
        documents = dict(line.split("\t") for line in read_output_lines(export_dir))
        expected = vehicle_counts(medium_dir, source)
        assert set(documents) == {f'"car:{vehicle_id}"' for vehicle_id in expected}
        assert entry_counts(documents.values()) == expected

    assert report.counts == {"n_vehicles": len(expected), "n_documents": len(expected)}
    assert all(
        metrics["rmse"] <= 0.97 * baseline_rmse for metrics in report.metrics.values()
    )


def test_invalid_input_fails_job_before_modifying_existing_output(
    spark, medium_dir, history, active, out, model_path, tmp_path
):
    missing_path = str(tmp_path / "absent")
    daily_path = write_text(tmp_path / "daily.csv", [DAILY_HEADER, daily_line()])
    model_requiring_views = Model(Warehouse(spark, medium_dir).saved_model("forest"))
    save_model(spark, model_requiring_views, model_path)

    for expected_error, job, paths in (
        (InputError, gbt_backtest, (missing_path, out, model_path)),
        (ExportError, gbt_backtest, (history, history, model_path)),
        (InputError, gbt_train_and_score, (history, missing_path, out, model_path)),
        (
            InputError,
            forest_train_and_score,
            (missing_path, active, f"{out}-2", out, model_path),
        ),
        (InputError, score_daily, (missing_path, out, model_path)),
        (ModelError, score_daily, (daily_path, out, missing_path)),
        (ModelError, score_daily, (daily_path, out, model_path)),
    ):
        with pytest.raises(expected_error):
            job(spark, *paths, RUN_DATE)
    assert read_output_lines(out) == ["stale"]
    assert load_model(spark, model_path) == model_requiring_views


def test_backfill_reprocesses_only_incomplete_and_changed_dates(spark, tmp_path):
    tables = awkward_tables()
    dates = sorted({row["feed_date"] for row in tables["daily_feed"]})
    late_rows = [
        row for row in tables["daily_feed"] if row["file_name"].endswith("_2.csv")
    ]
    initial_rows = [row for row in tables["daily_feed"] if row not in late_rows]
    data_dir = write_warehouse(
        tmp_path / "data", **{**tables, "daily_feed": initial_rows}
    )
    out = str(tmp_path / "out")

    def run_backfill(model=None):
        warehouse = Warehouse(spark, data_dir)
        model = model or warehouse.saved_model("gbt")
        return backfill(warehouse.daily, model, out, warehouse.codes, dates_per_step=8)

    with stopped_at(files, "write_json", call_no=7), pytest.raises(SimulatedCrash):
        run_backfill()
    assert run_backfill() == dates[6:]
    assert run_backfill() == []

    before = set(part_files(out))
    append_to_tables(data_dir, daily_feed=late_rows)
    assert run_backfill() == [dates[1]]
    assert {file.parent.name for file in before ^ set(part_files(out))} == {
        f"run_date={dates[1]}"
    }
    output_df = backfill_daily_predictions(spark, data_dir, out)
    assert_matches_sql(output_df, backfill_daily_predictions, data_dir)
    assert run_backfill(constant_model(30.0)) == dates


def test_retraining_serves_model_with_lower_rmse(
    spark, medium_dir, baseline_rmse, tmp_path
):
    rows = retrain_and_promote_model(spark, medium_dir, str(tmp_path)).collect()
    candidate, saved = sorted(rows)
    holdout_sql = (
        "SELECT prediction, days FROM scored WHERE side = 'test' AND model_name = 'gbt'"
    )
    expected = run_reference_sql(medium_dir, holdout_sql)
    assert saved.rmse == pytest.approx(rmse(expected.prediction, expected.days))
    assert saved.rmse == saved.saved_rmse == candidate.saved_rmse
    assert saved.n_test == candidate.n_test == len(expected)
    assert candidate.rmse <= 0.9 * baseline_rmse
    assert candidate.serving == (candidate.rmse < saved.rmse) != saved.serving

    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.serving_version() == (2 if candidate.serving else 1)
    assert registry.load(2).metrics["test"]["rmse"] == candidate.rmse


def test_crash_or_tie_leaves_serving_model_unchanged(spark, small_dir, tmp_path):
    sales_df = Warehouse(spark, small_dir).sales()
    learner = Boosting(1, 2, step=0.1)
    registry = ModelRegistry(spark, str(tmp_path))
    registry.promote(registry.add(Model(constant_model(170.0))))

    with stopped_at(files, "write_json", call_no=2), pytest.raises(SimulatedCrash):
        challenge(registry, sales_df, learner)
    assert registry.serving_version() == 1

    assert challenge(registry, sales_df, learner).promoted
    assert not challenge(registry, sales_df, learner).promoted
    assert registry.serving_version() == 3
