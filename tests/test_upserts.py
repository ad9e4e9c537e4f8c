"""Tests that upserts give the same result regardless of batching, ordering, replays or crashes."""

import pytest
from pyspark.sql.functions import col

from lotclock.exports.serving import LatestPredictionsTable, upsert_latest_predictions
from lotclock.market.stock import CurrentListingsTable, upsert_current_listings
from lotclock.storage import files
from lotclock.warehouse import Warehouse
from tests.support import SimulatedCrash, assert_matches_sql, stopped_at

parametrize_tables = pytest.mark.parametrize(
    "table_class, source, date_column, query",
    [
        (
            CurrentListingsTable,
            "active_listings",
            "snapshot_date",
            upsert_current_listings,
        ),
        (LatestPredictionsTable, "score_log", "run_date", upsert_latest_predictions),
    ],
)


@parametrize_tables
def test_upsert_handles_late_rows_and_out_of_order_dates(
    spark, awkward_dir, tmp_path, table_class, source, date_column, query
):
    warehouse = Warehouse(spark, awkward_dir)
    source_df = warehouse.table(source)
    target_table = table_class(spark, str(tmp_path))
    latest_df = source_df.filter(
        col(date_column) == warehouse.latest(source, date_column)
    )
    target_table.apply(latest_df.filter("dma_code = '214'"))
    target_table.apply(source_df)
    assert_matches_sql(target_table.read(), query, awkward_dir)


@parametrize_tables
def test_rerun_after_crash_processes_only_remaining_dates(
    spark, awkward_dir, tmp_path, table_class, source, date_column, query
):
    with stopped_at(files, "write_json", call_no=2), pytest.raises(SimulatedCrash):
        query(spark, awkward_dir, str(tmp_path))
    table = table_class(spark, str(tmp_path)).table
    assert table.newest() == 1

    n_dates = (
        Warehouse(spark, awkward_dir)
        .table(source)
        .select(date_column)
        .distinct()
        .count()
    )
    for _ in range(2):
        assert_matches_sql(query(spark, awkward_dir, str(tmp_path)), query, awkward_dir)
        assert table.newest() == n_dates
