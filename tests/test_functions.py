import hashlib
import math
import random
import re
from datetime import date

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col, struct

from lotclock.functions.dates import clamp_days, forecast_columns, predicted_date
from lotclock.functions.holdout import bucket, side
from lotclock.functions.metrics import regression_metrics
from lotclock.functions.text import strip_padding, to_number
from lotclock.operators.bounded import create_local_df
from tests.awkward import EDGE_CASE_IDS, EDGE_CASE_NUMBERS

PADDING = "".join(map(chr, range(0x21)))


def random_texts(alphabet: str) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(5_000)]


def evaluate(spark, column, values, schema="text string") -> list:
    df = create_local_df(spark, list(zip(values)), schema)
    return [row[0] for row in df.select(column).collect()]


def test_strip_padding_removes_only_code_points_up_to_space(spark):
    texts = random_texts("a!é😀 \t\x00\x1f\x7f\xa0\u2003")
    expected = [text.strip(PADDING) for text in texts]
    assert evaluate(spark, strip_padding("text"), texts) == expected


def test_to_number_parses_only_finite_decimals(spark):
    def parse_decimal(text):
        text = text.strip(PADDING)
        match = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        return float(text) if match and math.isfinite(float(text)) else None

    texts = [
        *EDGE_CASE_NUMBERS,
        "9" * 400,
        "1\u2028",
        *random_texts("0123456789..eE+-dfx \x00"),
    ]
    assert evaluate(spark, to_number("text"), texts) == list(map(parse_decimal, texts))


def test_forecast_columns_truncate_toward_zero_and_add_calendar_days(spark):
    rows = [[41.9], [-0.9], [-2.5], [180.0], [math.nan]]
    scores_df = create_local_df(spark, rows, "prediction double")
    forecasts_df = scores_df.withColumns(forecast_columns(date(2017, 6, 12))).drop(
        "prediction"
    )
    assert list(map(tuple, forecasts_df.collect())) == [
        (41, date(2017, 7, 23)),
        (0, date(2017, 6, 12)),
        (-2, date(2017, 6, 10)),
        (180, date(2017, 12, 9)),
        (None, None),
    ]


def test_predicted_date_counts_leap_days(spark):
    column = predicted_date(date(2016, 2, 28), "days")
    assert evaluate(spark, column, [1], "days int") == [date(2016, 2, 29)]


def test_clamp_days_preserves_null(spark):
    clamped = evaluate(
        spark, clamp_days(col("days")), [-3.0, 7.5, 999.0, None], "days double"
    )
    assert clamped == [1, 7.5, 180, None]


@pytest.mark.parametrize("seed", [42, 7])
def test_bucket_and_split_are_determined_by_id_hash(spark, seed):
    ids = [*EDGE_CASE_IDS, *map(str, range(500))]
    buckets = [
        int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids
    ]
    actual = evaluate(
        spark, struct(bucket(seed), side(80, seed)), ids, "vehicle_id string"
    )
    assert list(map(tuple, actual)) == [
        (n, "train" if n < 80 else "test") for n in buckets
    ]


def test_unique_key_produces_row_level_split(spark):
    splits = evaluate(spark, side(key="line_id"), range(2_000), "line_id bigint")
    assert splits.count("train") == pytest.approx(1_400, abs=60)


def test_metrics_match_mllib(spark):
    pairs = [(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 37.0)]
    df = create_local_df(spark, pairs, "days double, prediction double")
    metrics = df.agg(*regression_metrics()).first()
    assert tuple(metrics) == pytest.approx((4, 6.5, 2.549510, 2.5, 0.948))
    for name in ("mse", "rmse", "mae", "r2"):
        evaluator = RegressionEvaluator(labelCol="days", metricName=name)
        assert metrics[name] == pytest.approx(evaluator.evaluate(df))


def test_metrics_are_null_where_undefined(spark):
    df = create_local_df(spark, [(0.1, 1.0)] * 3, "days double, prediction double")
    assert df.agg(*regression_metrics()).first().r2 is None
    assert tuple(df.limit(0).agg(*regression_metrics()).first()) == (
        0,
        None,
        None,
        None,
        None,
    )
