"""Tests for file ingestion. Input lines are synthetic, and some are deliberately malformed."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotclock.errors import InputError
from lotclock.operators import eligibility
from lotclock.sources.active import read_active
from lotclock.sources.codes import DEFAULT_CODES
from lotclock.sources.feeds import HISTORY, Feed
from lotclock.sources.ingest import ingest_active, ingest_daily, ingest_history
from lotclock.warehouse import Warehouse
from tests.support import (
    DAILY_HEADER,
    HISTORY_HEADER,
    LISTING,
    arrow_table,
    assert_same_rows,
    daily_line,
    history_line,
    write_text,
)

HISTORY_LINES = [
    HISTORY_HEADER,
    history_line(),
    history_line(price=15490, days=52),
    history_line(vehicle_id="v02", dma_code=" 502 ", days=1, make_id="\t20068O "),
    history_line(
        vehicle_id="v03", days=180, make_id="44763O", model_year="2007O", trim_id=""
    ),
    history_line(vehicle_id="v04", days=0),
    history_line(vehicle_id="v05", days=181),
    HISTORY_HEADER,
    history_line(vehicle_id="v06", days=12.5, model_year="2017O"),
    history_line(vehicle_id="v07", days="abc"),
    history_line(vehicle_id="v08", mileage=""),
    history_line(vehicle_id="v09", make_id="200010"),
    history_line(vehicle_id="v10", model_year="2006O"),
    "v11,x,502",
    "",
    history_line(vehicle_id=" "),
]
EXTRACT = arrow_table(
    "active_listings",
    [
        {
            **LISTING,
            "vehicle_id": " v1 ",
            "snapshot_date": date(2017, 6, 5),
            "seller_notes": "",
        },
        {
            **LISTING,
            "vehicle_id": None,
            "snapshot_date": date(2017, 6, 5),
            "price": None,
        },
    ],
)


@pytest.fixture
def outputs(tmp_path):
    return str(tmp_path / "table"), str(tmp_path / "quarantine")


def write_parquet(directory, *tables) -> str:
    directory.mkdir()
    for i, table in enumerate(tables):
        pq.write_table(table, directory / f"{i}.parquet")
    return str(directory)


def test_default_codes_match_sample_tables(spark, small_dir):
    assert Warehouse(spark, small_dir).codes == DEFAULT_CODES


@pytest.mark.parametrize(
    "rules, survivors",
    [
        (eligibility.SALES_OF_ANY_YEAR, "v01 v01 v02 v03 v06 v08 v10"),
        (eligibility.SALES, "v01 v01 v02 v03 v06 v08"),
        (eligibility.COMPLETE_SALES, "v01 v01 v02 v03 v06"),
    ],
)
def test_eligibility_rules_filter_history_records(spark, tmp_path, rules, survivors):
    feed = Feed.from_files(
        spark, write_text(tmp_path / "feed.csv", HISTORY_LINES), HISTORY
    )
    eligible_rows = rules.prepare(feed.records(), DEFAULT_CODES).collect()
    assert sorted(row.vehicle_id for row in eligible_rows) == survivors.split()
    assert all(
        row.mileage == (0 if row.vehicle_id == "v08" else 42000)
        for row in eligible_rows
    )


def test_header_is_read_from_first_nonempty_file_by_name(spark, tmp_path):
    write_text(tmp_path / "a.csv", [])
    write_text(tmp_path / "b [1] 100%.csv", [HISTORY_HEADER, history_line()])
    write_text(
        tmp_path / "c.csv",
        [HISTORY_HEADER.upper(), HISTORY_HEADER, *[history_line()] * 50],
    )
    feed = Feed.from_files(spark, str(tmp_path), HISTORY)
    assert feed.header == HISTORY_HEADER
    assert feed.records().count() == 52


def test_rejects_missing_or_empty_feed(spark, tmp_path):
    with pytest.raises(InputError, match="not found"):
        Feed.from_files(spark, f"{tmp_path}/absent", HISTORY)
    with pytest.raises(InputError, match="no files"):
        Feed.from_files(spark, str(tmp_path), HISTORY)


def test_history_lines_are_parsed_or_quarantined_unchanged(spark, tmp_path, outputs):
    feed_path = write_text(tmp_path / "feed.csv", HISTORY_LINES)
    rows = {
        row.vehicle_id: row
        for row in ingest_history(spark, feed_path, *outputs).collect()
    }
    assert (rows["v02"].dma_code, rows["v02"].make_id) == ("502", "20068O")
    assert (rows["v03"].trim_id, rows["v07"].days, rows["v08"].mileage) == (
        "",
        "abc",
        "",
    )
    assert spark.read.parquet(outputs[0]).count() == 11
    assert_same_rows(
        spark.read.parquet(outputs[1]).collect(),
        [
            ("v11,x,502", "short"),
            ("", "short"),
            (history_line(vehicle_id=" "), "no_id"),
        ],
    )

    write_text(tmp_path / "feed.csv", HISTORY_LINES[:2])
    assert ingest_history(spark, feed_path, *outputs).count() == 1
    assert spark.read.parquet(outputs[1]).count() == 0


def test_reingesting_feed_date_overwrites_only_that_partition(spark, tmp_path, outputs):
    def write_feed(day, *lines):
        write_text(
            tmp_path / f"feed/feed_date=2017-06-0{day}/daily.csv",
            [DAILY_HEADER, *lines],
        )

    def run_ingest(dates=None):
        df = ingest_daily(spark, f"{tmp_path}/feed", *outputs, dates=dates)
        return {row.feed_date.day: row.price for row in df.collect()}

    write_feed(1, daily_line(price="+7"), "bad on the first")
    write_feed(2, daily_line(price="$7"), "bad on the second")
    write_feed(3, daily_line(price="7e1"))
    assert run_ingest() == {1: 7, 2: None, 3: 70}

    write_feed(1, daily_line(price=1))
    write_feed(2, daily_line(price=2))
    write_feed(3)
    assert run_ingest([date(2017, 6, 2), date(2017, 6, 3)]) == {1: 7, 2: 2}
    assert [row.line for row in spark.read.parquet(outputs[1]).collect()] == [
        "bad on the first"
    ]
    with pytest.raises(InputError, match="2017-06-04"):
        run_ingest([date(2017, 6, 4)])


def test_ingest_active_preserves_rows_and_quarantines_null_ids(
    spark, tmp_path, outputs
):
    input_dir = write_parquet(
        tmp_path / "active", EXTRACT.drop_columns("seller_notes"), EXTRACT
    )
    valid_row = EXTRACT.to_pylist()[0]
    assert_same_rows(
        ingest_active(spark, input_dir, *outputs).collect(),
        [valid_row.values(), {**valid_row, "seller_notes": None}.values()],
    )
    assert [row.reason for row in spark.read.parquet(outputs[1]).collect()] == [
        "no_id"
    ] * 2


@pytest.mark.parametrize("narrow_first", [True, False])
def test_column_positions_are_independent_of_file_order(spark, tmp_path, narrow_first):
    row = {
        **LISTING,
        "snapshot_date": date(2017, 6, 5),
        "median_price": 1,
        "seller_notes": "x",
    }
    wide_table = arrow_table("active_listings", [row]).rename_columns(
        [f"c{n}" for n in range(14)]
    )
    tables = [wide_table.drop_columns("c3"), wide_table][:: 1 if narrow_first else -1]
    df = read_active(spark, write_parquet(tmp_path / "active", *tables))
    assert_same_rows(
        df.select("mileage", "price").collect(), [(42000, 15990), (None, 15990)]
    )


@pytest.mark.parametrize("renamed_first", [True, False])
def test_preserves_values_when_column_name_differs_across_files(
    spark, tmp_path, renamed_first
):
    original = arrow_table(
        "active_listings", [{**LISTING, "snapshot_date": date(2017, 6, 5)}]
    )
    renamed = original.select(range(13)).set_column(
        11, "model_year_id", pa.array(["2015O"])
    )
    tables = [renamed, original][:: 1 if renamed_first else -1]
    df = read_active(spark, write_parquet(tmp_path / "active", *tables))
    expected = [("2014O", "t1", None), ("2015O", "t1", None)]
    assert_same_rows(
        df.select("model_year", "trim_id", "seller_notes").collect(), expected
    )

    shifted_dir = write_parquet(
        tmp_path / "shifted", original, renamed.drop_columns("mileage")
    )
    with pytest.raises(InputError, match="'model_year_id' that fits no position"):
        read_active(spark, shifted_dir)


def test_numeric_ids_are_cast_to_string(spark, tmp_path):
    numeric_id_table = EXTRACT.set_column(0, "listing_no", pa.array([7, 8], pa.int64()))
    df = read_active(spark, write_parquet(tmp_path / "active", numeric_id_table))
    assert sorted(row.vehicle_id for row in df.collect()) == ["7", "8"]


@pytest.mark.parametrize(
    "tables, complaint",
    [
        ([], "no readable Parquet"),
        ([EXTRACT.select(range(12))], "need 13 columns, found 12"),
        (
            [EXTRACT, EXTRACT.set_column(4, "price", pa.array(["a", "b"]))],
            "conflicting types",
        ),
        ([EXTRACT.set_column(4, "cost", pa.array(["a", "b"]))], r"\(cost\) is string"),
    ],
)
def test_rejects_invalid_extracts(spark, tmp_path, tables, complaint):
    with pytest.raises(InputError, match=complaint):
        read_active(spark, write_parquet(tmp_path / "active", *tables))
