import json
import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from lotclock.errors import ExportError
from lotclock.exports import formats, publish
from lotclock.exports.files import verify_key_values, verify_line_counts, write_lines
from lotclock.exports.ordered import sort_predictions_by_vehicle
from lotclock.functions.dates import forecast_columns
from lotclock.operators.bounded import create_local_df
from lotclock.sources.scores import RUN_KEY, get_active_forecasts
from lotclock.warehouse import Warehouse
from tests.support import (
    as_if_large,
    part_files,
    settings,
    write_warehouse,
    read_output_lines,
)

RUN_DATE = date(2017, 6, 12)


def forecasts(spark, rows):
    schema = "vehicle_id string, days double, prediction double, run_date date"
    scores_df = create_local_df(spark, [(*row, RUN_DATE) for row in rows], schema)
    return scores_df.withColumns(forecast_columns())


def collect_lines(lines_df) -> list[str]:
    return sorted(row.line for row in lines_df.collect())


def write_score_log(directory, *scores) -> str:
    columns = ("model_name", "vehicle_id", "prediction")
    rows = [
        {
            **dict(zip(columns, score)),
            "score_id": n,
            "run_date": RUN_DATE,
            "split": "active",
        }
        for n, score in enumerate(scores)
    ]
    return write_warehouse(directory, score_log=rows)


def test_each_format_serializes_to_exact_output(spark, tmp_path):
    df = forecasts(spark, [("v01", 45.0, 41.9)])
    cases = [
        (
            formats.to_document_lines(df, entry=formats.UPPER_CASE_ENTRY_FIELDS),
            '{"vehicle_id":"v01","prediction":'
            '[{"VEHICLE_ID":"v01","PRED_DAYS":"41","PREDICTED_DATE":"2017-07-23"}]}',
        ),
        (
            formats.to_document_lines(df),
            '{"vehicle_id":"v01","prediction":'
            '[{"vehicle_id":"v01","predicted_days":"41","predicted_date":"2017-07-23"}]}',
        ),
        (
            formats.to_flat_lines(df),
            '{"vehicle_id":"v01","current_date":"2017-06-12",'
            '"pred_days":41,"predicted_date":"2017-07-23"}',
        ),
        (
            formats.to_key_value_lines(df, entry=formats.LABELLED_ENTRY_FIELDS),
            '"veh::v01"\t{"prediction":[{"vehicle_id":"v01","days_infer":"45.0",'
            '"predicted_days":"41","predicted_date":"2017-07-23"}]}',
        ),
        (
            formats.to_key_value_lines(df, prefix="car/"),
            '"car/v01"\t{"prediction":'
            '[{"vehicle_id":"v01","predicted_days":"41","predicted_date":"2017-07-23"}]}',
        ),
    ]
    for lines_df, expected_line in cases:
        write_lines(lines_df, str(tmp_path))
        assert read_output_lines(tmp_path) == [expected_line]


def test_rejects_key_prefix_containing_tab(spark):
    with pytest.raises(ExportError, match="prefix"):
        formats.to_key_value_lines(forecasts(spark, []), prefix="a\tb")


def test_labels_use_shortest_repr_and_sort_numerically(spark):
    rng = random.Random(2)
    labels = sorted(round(rng.uniform(1, 180), rng.randrange(17)) for _ in range(3_000))
    df = forecasts(spark, [("v", days, 1.0) for days in labels])
    [line] = collect_lines(
        formats.to_document_lines(df, entry=formats.LABELLED_ENTRY_FIELDS)
    )
    serialized_labels = [
        entry["days_infer"] for entry in json.loads(line)["prediction"]
    ]
    assert serialized_labels == list(map(repr, labels))


def test_vehicle_with_millions_of_forecasts_exports_one_sorted_line(spark, tmp_path):
    exprs = ["if(id > 0, '7', '8') AS vehicle_id", "id % 3 + 8D AS prediction"]
    df = (
        spark.range(4_000_003)
        .selectExpr(*exprs)
        .withColumns(forecast_columns(RUN_DATE))
    )
    write_lines(formats.to_key_value_lines(df), str(tmp_path))

    def format_entry(days: int) -> str:
        predicted_date = RUN_DATE + timedelta(days)
        return f'{{"vehicle_id":"7","predicted_days":"{days}","predicted_date":"{predicted_date}"}}'

    entries = ",".join(
        ",".join([format_entry(days)] * 1_333_334) for days in (8, 9, 10)
    )
    is_exact_match = (
        read_output_lines(tmp_path)[0] == f'"veh::7"\t{{"prediction":[{entries}]}}'
    )
    assert is_exact_match
    assert verify_key_values(df, str(tmp_path)) == {"n_vehicles": 2, "n_documents": 2}


def test_oversized_line_error_includes_vehicle_id(spark, monkeypatch):
    monkeypatch.setattr(formats, "MAX_LINE_BYTES", 500)
    df = forecasts(spark, [("small", None, 1.0), *[("huge", None, 1.0)] * 9])
    with pytest.raises(SparkRuntimeException, match="one line: vehicle huge"):
        formats.to_document_lines(df).collect()


def test_documents_round_trip_with_edge_case_ids(spark):
    ids = ["", "{", '},{"vehicle_id":"x', "ends with \\", "$1}\n", "é😀"]
    df = forecasts(
        spark, [(id_, None, 1.0) for n, id_ in enumerate(ids) for _ in range(n + 1)]
    )
    lines_df = formats.to_document_lines(df, entry=formats.UPPER_CASE_ENTRY_FIELDS)
    actual = (
        formats.parse_documents(lines_df)
        .select("vehicle_id", "n_predictions")
        .collect()
    )
    assert dict(actual) == {id_: n + 1 for n, id_ in enumerate(ids)}


def test_ordered_key_values_are_sorted_by_id_across_files(spark, tmp_path):
    ids = [*map(str, range(300)), "7 ", "7!", "é"]
    data_dir = write_score_log(
        tmp_path / "data", *((model, id_, 5.0) for model in "ab" for id_ in ids)
    )
    with as_if_large(spark), settings(
        spark, {"spark.sql.files.maxPartitionBytes": "2k"}
    ):
        export_df = publish.export_ordered_key_values(
            spark, data_dir, str(tmp_path / "out"), "k:"
        )
        rows = export_df.collect()

    keys = [f'"k:{id_}"' for id_ in sorted(ids, key=str.encode)]
    files = part_files(tmp_path / f"out/run_date={RUN_DATE}/model_name=b")
    lines = [line for file in files for line in file.read_text("utf-8").splitlines()]
    assert len(files) > 2 and [line.split("\t")[0] for line in lines] == keys
    assert sorted(row[2:4] for row in rows if row.model_name == "b") == list(
        enumerate(keys, 1)
    )


def test_rerun_removes_stale_documents_and_preserves_other_runs(spark, tmp_path):
    out = str(tmp_path / "out")
    first_dir = write_score_log(
        tmp_path / "1", ("a", "1", 5), ("a", "2", 5), ("b", "3", 5), ("c", "4", 5)
    )
    second_dir = write_score_log(tmp_path / "2", ("a", "1", 6.0), ("b", "3", None))
    publish.export_prediction_documents(spark, first_dir, out)
    rows = publish.export_prediction_documents(
        spark, second_dir, out, upper_case=True
    ).collect()
    documents = {row.vehicle_id: row.document for row in rows}
    assert set(documents) == {"1", "4"}
    assert (
        '"PRED_DAYS":"6"' in documents["1"] and '"predicted_days":"5"' in documents["4"]
    )


def test_flat_export_single_file_option_writes_one_file_per_partition(spark, tmp_path):
    for vehicle_id in "123":
        data_dir = write_score_log(
            tmp_path / "data", ("a", vehicle_id, 5.0), ("b", vehicle_id, 5.0)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        publish.export_flat_predictions(spark, data_dir, str(tmp_path / "out"))
        assert len(part_files(tmp_path / "out")) == 6
        publish.export_flat_predictions(
            spark, data_dir, str(tmp_path / "out"), single_file=True
        )
    assert (
        len(part_files(tmp_path / "out")),
        len(read_output_lines(tmp_path / "out")),
    ) == (2, 6)


def test_predictions_are_globally_sorted_in_filename_order(
    spark, awkward_dir, tmp_path
):
    with as_if_large(spark):
        sort_predictions_by_vehicle(spark, awkward_dir, str(tmp_path))
    rows_per_file = [pq.read_table(file).to_pylist() for file in part_files(tmp_path)]
    keys = [
        (row["vehicle_id"].encode(), row["score_id"])
        for rows in rows_per_file
        for row in rows
    ]
    assert keys == sorted(keys)
    assert max(map(len, rows_per_file)) < len(keys) / 4


def test_reconciliation_ignores_runs_no_longer_in_score_log(spark, tmp_path):
    for model_name in "ab":
        data_dir = write_score_log(tmp_path / model_name, (model_name, "1", 5.0))
        counts = publish.reconcile_export_counts(
            spark, data_dir, str(tmp_path / "out")
        ).collect()
        assert [(row.model_name, row.n_documents) for row in counts] == [
            (model_name, 1)
        ]


def test_missing_document_fails_validation(spark, tmp_path):
    log_df = Warehouse(
        spark, write_score_log(tmp_path / "data", ("a", "1", 5.0), ("a", "2", 5.0))
    ).score_log()
    incomplete_df = get_active_forecasts(log_df).filter("vehicle_id = '1'")
    with pytest.raises(ExportError, match="doesn't match"):
        publish.reconcile(
            log_df, formats.to_document_lines(incomplete_df, RUN_KEY), RUN_KEY
        )

    write_lines(formats.to_key_value_lines(incomplete_df), str(tmp_path / "out"))
    with pytest.raises(ExportError, match="1 documents for 2 vehicles"):
        verify_key_values(log_df, str(tmp_path / "out"))


def test_duplicate_vehicle_line_fails_validation(spark, tmp_path):
    log_df = Warehouse(
        spark, write_score_log(tmp_path / "data", ("a", "1", 5.0), ("a", "1", 6.0))
    ).score_log()
    score_key = [*RUN_KEY, "score_id"]
    with pytest.raises(ExportError, match="doesn't match"):
        publish.reconcile(
            log_df,
            formats.to_document_lines(get_active_forecasts(log_df), score_key),
            RUN_KEY,
        )

    lines_df = formats.to_key_value_lines(get_active_forecasts(log_df), score_key)
    with pytest.raises(ExportError, match="doesn't match"):
        verify_line_counts(log_df, lines_df, RUN_KEY)
    write_lines(lines_df.select("line"), str(tmp_path / "out"))
    with pytest.raises(ExportError, match="2 documents for 1 vehicles"):
        verify_key_values(log_df, str(tmp_path / "out"))
