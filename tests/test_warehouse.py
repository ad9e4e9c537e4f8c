"""Tests for date-partitioned tables, whose data files omit the partition column.

Large tables are usually stored this way.
"""

import pyarrow.parquet as pq
import pytest

from lotclock.errors import InputError, ModelError
from lotclock.market.stock import upsert_current_listings
from lotclock.scoring.daily import overdue_listings
from lotclock.sources.active import read_active
from lotclock.streaming.inventory import stream_market_inventory
from lotclock.streaming.matching import stream_match_scores_to_sales
from lotclock.warehouse import Warehouse
from tests.awkward import awkward_tables
from tests.support import arrow_table, assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def partitioned_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("partitioned")
    for name, rows in awkward_tables().items():
        table = arrow_table(name, rows)
        date_cols = [
            column for column in table.column_names if column.endswith("_date")
        ]
        pq.write_to_dataset(
            table, base_dir / f"{name}.parquet", partition_cols=date_cols
        )
    return str(base_dir)


@pytest.mark.parametrize(
    "query",
    [
        overdue_listings,
        upsert_current_listings,
        stream_market_inventory,
        stream_match_scores_to_sales,
    ],
)
def test_partitioned_results_match_unpartitioned(
    spark, partitioned_dir, awkward_dir, query
):
    assert_matches_sql(query(spark, partitioned_dir), query, awkward_dir)


def test_read_active_preserves_columns_when_partitioned(
    spark, partitioned_dir, awkward_dir
):
    listings_df = read_active(spark, f"{partitioned_dir}/active_listings.parquet")
    expected_df = Warehouse(spark, awkward_dir).table("active_listings")
    assert_same_rows(listings_df.collect(), expected_df.collect())


def test_missing_table_or_model_error_includes_name(spark, awkward_dir, tmp_path):
    with pytest.raises(InputError, match="table score_log not found"):
        Warehouse(spark, tmp_path).score_log()
    with pytest.raises(ModelError, match="no saved model 'linear'"):
        Warehouse(spark, awkward_dir).saved_model("linear")
