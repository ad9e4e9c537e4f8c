"""Tests that streaming matches batch output regardless of batching, arrival order or restarts."""

import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from lotclock.errors import InputError, ModelError
from lotclock.models.assess import constant_model
from lotclock.models.learners import Boosting
from lotclock.models.store import Model
from lotclock.sources.feeds import DAILY, HISTORY
from lotclock.storage import files
from lotclock.streaming import retraining
from lotclock.streaming.alerts import ForecastAlerts, stream_forecast_alerts
from lotclock.streaming.feeds import read_record_stream
from lotclock.streaming.forecasts import stream_score_daily_feed
from lotclock.streaming.inventory import MarketInventory, stream_market_inventory
from lotclock.streaming.matching import stream_match_scores_to_sales
from lotclock.streaming.monitors import stream_error_monitor, stream_unseen_categories
from lotclock.streaming.retraining import ForecastService
from lotclock.streaming.training_table import stream_training_table
from lotclock.warehouse import Warehouse
from tests.awkward import awkward_tables
from tests.support import (
    DAILY_HEADER,
    HISTORY_HEADER,
    assert_matches_sql,
    history_line,
    append_to_tables,
    run_reference_sql,
    stopped_at,
    write_warehouse,
)

# (streaming query, source tables, number of tables updated per micro-batch)
STREAMS = [
    (stream_training_table, ["history_feed"], 1),
    (stream_score_daily_feed, ["daily_feed"], 1),
    (stream_market_inventory, ["daily_feed"], 2),
    (stream_forecast_alerts, ["daily_feed"], 3),
    (stream_error_monitor, ["history_feed"], 1),
    (stream_match_scores_to_sales, ["history_feed", "score_log"], 2),
    (stream_unseen_categories, ["daily_feed"], 1),
]
HEADERS = {"history_feed": HISTORY_HEADER, "daily_feed": DAILY_HEADER}
LEARNER = Boosting(n_trees=2, max_depth=2, step=0.1)


def split_into_three_batches(table_name: str, keep_order: bool) -> list[list[dict]]:
    """Split a table's rows into three batches, either in order or shuffled with the header last."""
    rows = sorted(awkward_tables()[table_name], key=lambda row: row.get("line_id", 0))
    if not keep_order:
        rows = [*random.Random(4).sample(rows[1:], len(rows) - 1), rows[0]]
    batch_size = len(rows) // 3
    return [
        rows[:batch_size],
        rows[batch_size : 2 * batch_size],
        rows[2 * batch_size :],
    ]


def read_feed_streams(warehouse: Warehouse, job_dir: Path) -> list:
    return [
        read_record_stream(warehouse, layout, str(job_dir))
        for layout in (HISTORY, DAILY)
    ]


def delete_last_commit(path: str) -> None:
    """Simulate a crash between the last sink write and Spark's checkpoint commit."""
    commits_dir = Path(path, "progress/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "query, followed, n_tables", STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_stream_matches_batch_after_empty_start_crash_and_replay(
    spark, awkward_dir, tmp_path, query, followed, n_tables
):
    batches_by_table = {
        name: split_into_three_batches(name, keep_order=False) for name in followed
    }
    batches = [
        {name: chunks[n] for name, chunks in batches_by_table.items()} for n in range(3)
    ]
    data_dir = write_warehouse(
        tmp_path / "data", **awkward_tables() | dict.fromkeys(followed, [])
    )
    path = str(tmp_path / "job")
    assert query(spark, data_dir, path, header=HEADERS[followed[0]]).isEmpty()
    append_to_tables(data_dir, **batches[0])
    query(spark, data_dir, path)

    append_to_tables(data_dir, **batches[1])
    with (
        stopped_at(files, "write_json", n_tables),
        pytest.raises(StreamingQueryException),
    ):
        query(spark, data_dir, path)
    append_to_tables(data_dir, **batches[2])
    query(spark, data_dir, path)

    delete_last_commit(path)
    assert_matches_sql(query(spark, data_dir, path), query, awkward_dir)


def test_single_run_processes_files_in_multiple_micro_batches(
    spark, awkward_dir, tmp_path
):
    for rows in split_into_three_batches("daily_feed", keep_order=False):
        append_to_tables(tmp_path / "data", daily_feed=rows)
    path = str(tmp_path / "job")
    result_df = stream_market_inventory(
        spark, str(tmp_path / "data"), path, 1, DAILY_HEADER
    )
    assert MarketInventory(spark, path).seen.newest() == 2
    assert_matches_sql(result_df, stream_market_inventory, awkward_dir)


def test_header_is_not_inferred_from_data_row_and_cannot_change(spark, tmp_path):
    history = sorted(awkward_tables()["history_feed"], key=lambda row: row["line_id"])
    sale_row = {**history[-1], "line": history_line()}
    warehouse = Warehouse(
        spark, write_warehouse(tmp_path / "data", history_feed=[sale_row])
    )
    job_dir = str(tmp_path / "job")
    with pytest.raises(InputError, match="has to be given"):
        read_record_stream(warehouse, HISTORY, job_dir)
    read_record_stream(warehouse, HISTORY, job_dir, HISTORY_HEADER)
    read_record_stream(warehouse, HISTORY, job_dir)
    with pytest.raises(InputError, match="another header"):
        read_record_stream(warehouse, HISTORY, job_dir, HISTORY_HEADER.upper())


@pytest.mark.parametrize("step", [1, -1], ids=["in order", "highest ids first"])
def test_alerts_are_independent_of_file_arrival_order(
    spark, awkward_dir, tmp_path, step
):
    data_dir = write_warehouse(
        tmp_path / "data", **{**awkward_tables(), "daily_feed": []}
    )
    for rows in split_into_three_batches("daily_feed", keep_order=True)[::step]:
        time.sleep(0.02)
        append_to_tables(data_dir, daily_feed=rows)
    path = str(tmp_path / "job")
    alerts_df = stream_forecast_alerts(spark, data_dir, path, files_per_batch=1)
    n_alerts = assert_matches_sql(alerts_df, stream_forecast_alerts, awkward_dir)
    if step == 1:
        assert (
            ForecastAlerts(spark, path, constant_model(1.0)).alerts.read().count()
            == n_alerts
        )


def test_scoring_continues_during_retraining_then_switches_models(
    spark, awkward_dir, tmp_path
):
    batches = split_into_three_batches("daily_feed", keep_order=True)
    data_dir = write_warehouse(
        tmp_path / "data", **{**awkward_tables(), "daily_feed": batches[0]}
    )
    warehouse = Warehouse(spark, data_dir)
    service = ForecastService(
        spark, str(tmp_path / "job"), LEARNER, codes=warehouse.codes
    )
    service.registry.promote(service.registry.add(Model(constant_model(170.0))))

    training_started = threading.Event()
    resume_training = threading.Event()

    def blocking_challenge(*args, original_challenge=retraining.challenge):
        training_started.set()
        assert resume_training.wait(120)
        return original_challenge(*args)

    streams = read_feed_streams(warehouse, tmp_path / "job")
    with (
        mock.patch.object(retraining, "challenge", blocking_challenge),
        service.running(*streams, "100 milliseconds") as (
            training_query,
            scoring_query,
        ),
    ):
        assert training_started.wait(120)
        append_to_tables(data_dir, daily_feed=batches[1])
        scoring_query.processAllAvailable()
        resume_training.set()
        training_query.processAllAvailable()
        append_to_tables(data_dir, daily_feed=batches[2])
        scoring_query.processAllAvailable()

    forecasts = service.scorer.read().collect()
    eligible_ids = run_reference_sql(
        awkward_dir, "SELECT line_id FROM daily_listings"
    ).line_id
    assert sorted(row.line_id for row in forecasts) == sorted(eligible_ids)

    rescored = service.registry.load(2).ensemble.score(
        Warehouse(spark, data_dir).daily_listings()
    )
    expected = {row.line_id: (2, int(row.prediction)) for row in rescored.collect()}
    expected |= {row["line_id"]: (1, 170) for row in batches[0] + batches[1]}
    assert all(
        (row.model_version, row.pred_days) == expected[row.line_id] for row in forecasts
    )


def test_service_trains_initial_model_and_skips_retraining_below_growth_threshold(
    spark, tmp_path
):
    history = sorted(awkward_tables()["history_feed"], key=lambda row: row["line_id"])
    tables_without_sales = {**awkward_tables(), "history_feed": history[:1]}
    data_dir = write_warehouse(tmp_path / "data", **tables_without_sales)
    warehouse = Warehouse(spark, data_dir)
    service = ForecastService(
        spark, str(tmp_path / "job"), LEARNER, codes=warehouse.codes
    )

    def run_service():
        streams = read_feed_streams(warehouse, tmp_path / "job")
        with service.running(*streams, "100 milliseconds") as queries:
            for query in queries:
                query.processAllAvailable()

    with pytest.raises(ModelError, match="no model serves"):
        run_service()
    append_to_tables(data_dir, history_feed=history[1:])
    run_service()
    append_to_tables(
        data_dir,
        history_feed=[{**row, "feed_date": date(2017, 7, 3)} for row in history[1:10]],
    )
    run_service()
    assert files.list_partitions(spark, service.registry.path, "version") == ["1"]
    assert service.scorer.read().count() == warehouse.daily_listings().count()


def test_serve_forecasts_exits_when_one_stream_stops(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path / "data", **{**awkward_tables(), "history_feed": []}
    )
    path = str(tmp_path / "job")
    service = ForecastService(spark, path)
    service.registry.promote(service.registry.add(Model(constant_model(30.0))))

    with ThreadPoolExecutor(1) as pool:
        args = (spark, data_dir, path, "100 milliseconds", HISTORY_HEADER, DAILY_HEADER)
        future = pool.submit(retraining.serve_forecasts, *args)
        while len(spark.streams.active) < 2 and not future.done():
            time.sleep(0.1)
        try:
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
        future.result()

    assert spark.streams.active == []
    assert {row.pred_days for row in service.scorer.read().collect()} == {30}
