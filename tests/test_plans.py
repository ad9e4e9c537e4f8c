"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from lotclock.exports.formats import to_document_lines
from lotclock.features.encoding import assemble_training_features
from lotclock.features.training_rows import prepare_forest_rows, split_holdout
from lotclock.operators.bounded import join_lookup
from lotclock.scoring.active import (
    score_active_with_saved_trees,
    soonest_to_sell_by_market,
)
from lotclock.scoring.daily import explain_predictions, price_cut_what_if
from lotclock.scoring.intervals import prediction_intervals
from tests.support import as_if_large, executed_plan, settings

# The JVM interprets larger methods instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8_000


def capture_explain(df, mode: str, capsys) -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_scoring_uses_single_filtered_scan_without_shuffle_join_or_udf(
    spark, small_dir, capsys
):
    plan = capture_explain(
        score_active_with_saved_trees(spark, small_dir), "formatted", capsys
    )
    [filters] = re.findall(r"PushedFilters: .*", plan)
    assert (
        "In(make_id" in filters
        and "In(model_year" in filters
        and "IsNotNull(price)" in filters
    )
    assert not re.search("Exchange|Join|Python|UDF|seller_notes|median_price", plan)


def test_lines_are_split_once_and_unused_fields_are_pruned(spark, small_dir, capsys):
    plan = capture_explain(split_holdout(spark, small_dir), "formatted", capsys)
    assert plan.count("split(") == 1
    assert set(re.findall(r"_fields#\d+\[(\d+)\]", plan)) == {"0", "6", "11", "13"}
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_top_ten_per_market_applies_partial_limit_before_shuffle(spark, small_dir):
    with as_if_large(spark):
        plan = executed_plan(soonest_to_sell_by_market(spark, small_dir))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


def test_export_scans_and_scores_listings_once(spark, small_dir):
    forecasts = score_active_with_saved_trees(spark, small_dir)
    plan = executed_plan(to_document_lines(forecasts, ["model_name"])).split(
        "== Initial Plan =="
    )[0]
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).alias("key")
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        join_key, xxhash64("id").alias("payload")
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with as_if_large(spark), settings(spark, skew_conf):
        joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(
            joined_df.agg(F.max("payload"), F.sum("count"))
        )


@pytest.mark.parametrize(
    "query",
    [
        prepare_forest_rows,
        assemble_training_features,
        score_active_with_saved_trees,
        prediction_intervals,
        price_cut_what_if,
        explain_predictions,
    ],
)
def test_generated_methods_stay_below_jit_size_limit(spark, small_dir, query, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = capture_explain(query(spark, small_dir), "codegen", capsys)
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", code)
    ]
    assert method_sizes and all(
        0 < size < MAX_COMPILED_METHOD_BYTES for size in method_sizes
    )
