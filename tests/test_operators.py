import math
import random
import statistics
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from lotclock.errors import SizeLimitError
from lotclock.operators.bounded import collect_bounded, create_local_df, join_lookup
from lotclock.operators.joins import salted_join
from lotclock.operators.ranking import (
    SlicedGroups,
    decile,
    median,
    add_row_numbers,
    rank_values,
    running_totals,
)
from lotclock.operators.reshape import keep_greatest
from tests.support import as_if_large, assert_same_rows, executed_plan

SCHEMA = "key string, id int, value double"


@pytest.fixture(params=["one slice", "many slices"])
def any_size(request, spark):
    with as_if_large(spark) if request.param == "many slices" else nullcontext():
        yield


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None, None, "", *"abcdef"]
    skewed_rows = [
        (rng.choice(keys), n, float(rng.randrange(-20, 60))) for n in range(600)
    ]
    return [*skewed_rows, ("alone", 0, 1.0)]


def group_by_key(rows):
    return [[row for row in rows if row[0] == key] for key in {row[0] for row in rows}]


def test_running_totals(spark, any_size, rows):
    expected = [
        (*row, sum(r[2] for r in group[:index]), sum(r[2] for r in group))
        for group in group_by_key(rows)
        for index, row in enumerate(group)
    ]
    actual = running_totals(
        create_local_df(spark, rows, SCHEMA), ["key"], ["id"], ["value"]
    )
    assert_same_rows(actual.collect(), expected)


def test_running_max(spark, any_size, rows):
    expected = [
        (*row, max((r[2] for r in group[:index]), default=None))
        for group in group_by_key(rows)
        for index, row in enumerate(group)
    ]
    groups = SlicedGroups.cut(create_local_df(spark, rows, SCHEMA), ["key"], ["id"])
    assert_same_rows(groups.running_max("value").rows().collect(), expected)


def test_add_row_numbers_in_descending_order(spark, any_size, rows):
    expected = [
        (*row, index, len(group))
        for group in group_by_key(rows)
        for index, row in enumerate(sorted(group, key=lambda r: (-r[2], r[1])))
    ]
    actual = add_row_numbers(
        create_local_df(spark, rows, SCHEMA), ["key"], [desc("value"), "id"]
    )
    assert_same_rows(actual.collect(), expected)


def test_quantiles_are_exact(spark, any_size, rows):
    expected = []
    for group in group_by_key(rows):
        values = sorted(row[2] for row in group)
        deciles = (values[math.ceil(k * len(values) / 10) - 1] for k in range(1, 10))
        expected.append((group[0][0], statistics.median(values), *deciles))
    counts = (
        create_local_df(spark, rows, SCHEMA)
        .groupBy("key", "value")
        .agg(count("*").alias("n"))
    )
    actual = (
        rank_values(counts, ["key"])
        .groupBy("key")
        .agg(median(), *map(decile, range(1, 10)))
    )
    assert_same_rows(actual.collect(), expected)


def test_single_large_group_is_partitioned_evenly(spark):
    with as_if_large(spark):
        groups = SlicedGroups.cut(
            spark.range(8_000).withColumn("key", lit(1)), ["key"], ["id"]
        )
    assert groups.n_slices == 8
    assert (
        groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] < 2_000
    )


def test_keep_greatest_preserves_nulls_in_selected_row(spark):
    df = create_local_df(spark, [("a", 1, 5.0), ("a", 2, None), (None, 1, 3.0)], SCHEMA)
    actual = keep_greatest(df, ["key"], ["id"]).collect()
    assert_same_rows(actual, [("a", 2, None), (None, 1, 3.0)])


@pytest.mark.parametrize("rows_per_salt", [20, 1_000])
def test_salted_join_returns_each_match_once(spark, rows, rows_per_salt):
    right_rows = [
        (key, n) for key in ("hot", "a", "alone", "absent", None) for n in range(50)
    ]
    right_df = create_local_df(spark, right_rows, "key string, n int")
    joined_df = salted_join(
        create_local_df(spark, rows, SCHEMA), right_df, "key", rows_per_salt
    )
    expected = [
        (*row, n) for row in rows for key, n in right_rows if key and key == row[0]
    ]
    assert_same_rows(joined_df.collect(), expected)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "ids")) == 5
    with pytest.raises(SizeLimitError, match="at most 5 ids"):
        collect_bounded(spark.range(6), 5, "ids")


def test_join_lookup_broadcasts_only_small_tables(spark):
    lookup_df = spark.range(50).withColumn("name", lit("x"))
    assert "BroadcastHashJoin" in executed_plan(
        join_lookup(spark.range(100), lookup_df, ["id"])
    )
    with as_if_large(spark):
        assert "Broadcast" not in executed_plan(
            join_lookup(spark.range(100), lookup_df, ["id"])
        )
