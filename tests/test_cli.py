import json
from datetime import date

import pytest

from lotclock import cli
from lotclock.catalog import FILE_JOBS, discover_warehouse_queries
from tests.support import (
    DAILY_HEADER,
    HISTORY_HEADER,
    daily_line,
    history_line,
    write_text,
    read_output_lines,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    help_text = parser.format_help()
    for function in (*FILE_JOBS, *discover_warehouse_queries()):
        command = function.__name__.replace("_", "-")
        assert command in help_text
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])


def test_train_then_score_defaults_to_current_date(small_dir, tmp_path, capsys):
    sales = [
        history_line(vehicle_id=n, price=n % 2, days=10 + 30 * (n % 2))
        for n in range(40)
    ]
    history_path = write_text(tmp_path / "history.csv", [HISTORY_HEADER, *sales])
    daily_path = write_text(tmp_path / "daily.csv", [DAILY_HEADER, daily_line(price=1)])
    model_arg = f"--model-path={tmp_path}/model"

    train_command = f"""gbt-train-and-score --history-path={history_path} --output-path={tmp_path}/documents
        --active-path={small_dir}/active_listings.parquet --codes={small_dir}/allowed_codes.parquet
        --n-trees=1 --max-depth=1 --run-date=2017-06-12 {model_arg}"""
    assert cli.main(train_command.split()) == 0
    assert json.loads(capsys.readouterr().out)["metrics"]["test"]["rmse"] == 0

    start_date = date.today()
    score_command = (
        f"score-daily --feed-path={daily_path} --output-path={tmp_path}/out {model_arg}"
    )
    assert cli.main(score_command.split()) == 0
    [forecast] = map(json.loads, read_output_lines(tmp_path / "out"))
    assert forecast["pred_days"] == 40
    assert start_date <= date.fromisoformat(forecast["current_date"]) <= date.today()


def test_query_views_saves_ad_hoc_sql_results(spark, small_dir, tmp_path):
    sql = "SELECT vehicle_id FROM history_records INTERSECT SELECT vehicle_id FROM active_rows"
    options = [f"--data-dir={small_dir}", f"--sql={sql}", f"--save-to={tmp_path}"]
    assert cli.main(["query-views", *options]) == 0
    assert spark.read.parquet(str(tmp_path)).count() > 0


def test_missing_input_prints_one_line_error_and_exits_nonzero(tmp_path, capsys):
    path_args = [
        f"--{name}-path={tmp_path}/{name}" for name in ("feed", "table", "quarantine")
    ]
    assert cli.main(["ingest-history", *path_args]) == 1
    assert (
        capsys.readouterr().err
        == f"lotclock: history feed not found at {tmp_path}/feed\n"
    )
