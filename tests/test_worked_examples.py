"""Test reports on a small synthetic dataset against hand-calculated results."""

from datetime import date, datetime, time, timedelta
from math import sqrt

import pytest

from lotclock.catalog import discover_warehouse_queries
from tests.awkward import awkward_tables
from tests.support import (
    DAILY_HEADER,
    HISTORY_HEADER,
    LISTING,
    assert_same_rows,
    daily_line,
    history_line,
    write_warehouse,
)

RUN = date(2017, 5, 15)
NEXT_RUN = date(2017, 5, 22)
MAKE = LISTING["make_id"]
YEAR = LISTING["model_year"]


def june(day: int) -> date:
    return date(2017, 6, day)


SCORE_FIELDS = (
    "run_date",
    "model_name",
    "split",
    "vehicle_id",
    "dma_code",
    "days",
    "prediction",
)
SCORES = [
    (RUN, "champion", "test", "a", "501", 10, 13),
    (RUN, "champion", "test", "a", "501", 20, 11),
    (RUN, "champion", "test", "b", None, 60, 78),
    (RUN, "champion", "test", "c", "501", 200, 1),
    (RUN, "champion", "train", "a", "501", 10, None),
    (RUN, "challenger", "test", "a", "501", 10, 12),
    (RUN, "challenger", "test", "b", "501", 60, 40),
    (RUN, "champion", "active", "a", "501", None, 41.9),
    (RUN, "champion", "active", "0", "501", None, 5),
    (NEXT_RUN, "champion", "active", "a", "501", None, 35.5),
    (NEXT_RUN, "champion", "active", "b", "501", None, -2.5),
]
HISTORY = [
    (NEXT_RUN, HISTORY_HEADER),
    (NEXT_RUN, history_line(vehicle_id="a", days=45)),
    (NEXT_RUN, history_line(vehicle_id="0", days=5, dma_code="")),
    (NEXT_RUN, history_line(vehicle_id="0", days=5, dma_code="")),
    (NEXT_RUN, "too,short"),
    (NEXT_RUN, history_line(vehicle_id=" ")),
    (june(13), history_line(vehicle_id="a", days=25)),
    (june(13), history_line(vehicle_id="b", days=181)),
]
DAILY = [
    (june(1), DAILY_HEADER),
    (june(1), daily_line(vehicle_id="a", days=1, price=900)),
    (june(2), daily_line(vehicle_id="a", days=2, price=900)),
    (june(2), daily_line(vehicle_id="a", days=2, price=800)),
    (june(1), daily_line(vehicle_id="b", days=1, price="N/A")),
    (june(2), daily_line(vehicle_id="c", days=2, price=700)),
    (june(9), daily_line(vehicle_id="c", days=9, price=600)),
]
ACTIVE = [
    {"vehicle_id": "a", "snapshot_date": june(5), "price": 900},
    {"vehicle_id": "a", "snapshot_date": june(12), "price": 700},
    {"vehicle_id": "b", "snapshot_date": june(12), "price": None},
    {"vehicle_id": "c", "snapshot_date": june(5), "price": 1, "make_id": "200010"},
    {"vehicle_id": "d", "snapshot_date": june(12), "price": 800, "dma_code": ""},
]
NODE_FIELDS = ("model_name", "node_no", "feature", "threshold", "node_value")
NODES = [
    ("gbt", 1, "price", 750.0, 5.0),
    ("gbt", 2, None, None, 3.9),
    ("gbt", 3, None, None, 20.5),
    ("forest", 1, None, None, 10.0),
]

EXPECTED = {
    "eligibility_funnel": [
        *(
            (f"{job}_history", 5, 1, 0, 0, 0, 0, 4)
            for job in ("backtest", "gbt", "forest")
        ),
        ("daily", 6, 0, 0, 0, 0, 0, 6),
        *((f"{job}_active", 5, 0, 1, 1, 0, 0, 3) for job in ("gbt", "forest")),
    ],
    "unlisted_code_report": [("active", "make_id", "200010", 1, 1, MAKE)],
    "market_supply_from_views": [
        ("501", MAKE, 2, 35.0, 2, 1.0),
        ("", MAKE, 2, 5.0, 1, 0.5),
    ],
    "upsert_current_listings": [
        ("a", june(5), june(12), 2, 700, 42000, "501", True),
        ("b", june(12), june(12), 1, None, 42000, "501", True),
        ("c", june(5), june(5), 1, 1, 42000, "501", False),
        ("d", june(12), june(12), 1, 800, 42000, "", True),
    ],
    "score_active_with_saved_trees": [
        ("gbt", "a", june(5), "501", 20.5, 20, date(2017, 7, 2)),
        ("gbt", "a", june(12), "501", 3.9, 3, june(15)),
        ("gbt", "d", june(12), "", 20.5, 20, date(2017, 7, 2)),
        ("forest", "a", june(5), "501", 10.0, 10, june(22)),
        ("forest", "a", june(12), "501", 10.0, 10, june(22)),
        ("forest", "d", june(12), "", 10.0, 10, june(22)),
    ],
    "soonest_to_sell_by_market": [
        ("501", 1, "a", 10, june(22)),
        ("", 1, "d", 10, june(22)),
    ],
    "overdue_listings": [("c", "501", 9.0, 3, 6.0, 1)],
    "price_cut_what_if": [
        ("a", 2, 784.0, 20, 20, 0),
        ("a", 5, 760.0, 20, 20, 0),
        ("a", 10, 720.0, 20, 3, 17),
        *(
            ("c", pct, price, 3, 3, 0)
            for pct, price in ((2, 588.0), (5, 570.0), (10, 540.0))
        ),
    ],
    "explain_predictions": [
        *((vehicle_id, "base", 5.0) for vehicle_id in "abc"),
        ("a", "price", 15.5),
        ("b", "price", -1.1),
        ("c", "price", -1.1),
    ],
    "stream_score_daily_feed": [
        ("a", 3, june(2), 20, june(22)),
        ("b", 4, june(1), 3, june(4)),
        ("c", 6, june(9), 3, june(12)),
    ],
    "upsert_latest_predictions": [
        ("champion", "a", 9, NEXT_RUN, RUN, 35, june(26)),
        ("champion", "0", 8, RUN, RUN, 5, date(2017, 5, 20)),
        ("champion", "b", 10, NEXT_RUN, NEXT_RUN, -2, date(2017, 5, 20)),
    ],
    "reconcile_export_counts": [
        (RUN, "champion", "test", 4, 0, 3, 0, 3, 4),
        (RUN, "challenger", "test", 2, 0, 2, 0, 2, 2),
        *((run, "champion", "active", 2, 0, 2, 0, 2, 2) for run in (RUN, NEXT_RUN)),
    ],
    "regression_metrics_by_split": [
        (RUN, "champion", "test", 3, 138.0, sqrt(138), 10.0, 1 - 414 / 1400),
        (RUN, "challenger", "test", 2, 202.0, sqrt(202), 11.0, 1 - 202 / 625),
    ],
    "median_absolute_error": [
        (RUN, "champion", "test", 3, 9.0, 1 / 3, 2 / 3),
        (RUN, "challenger", "test", 2, 11.0, 0.5, 0.5),
    ],
    "error_by_segment": [
        ("champion", "dma_code", "501", 2, -3.0, 6.0, sqrt(45), 0.6),
        ("champion", "dma_code", "", 1, 18.0, 18.0, 18.0, 1.8),
        ("champion", "make_id", "", 3, 4.0, 10.0, sqrt(138), 1.0),
        ("challenger", "dma_code", "501", 2, -9.0, 11.0, sqrt(202), 1.0),
        ("challenger", "make_id", "", 2, -9.0, 11.0, sqrt(202), 1.0),
    ],
    "prediction_calibration": [
        ("champion", 1, 1, 11.0, 11.0, 11.0, 20.0, 1.0),
        ("champion", 4, 1, 13.0, 13.0, 13.0, 10.0, 1.0),
        ("champion", 7, 1, 78.0, 78.0, 78.0, 60.0, 0.0),
        ("challenger", 1, 1, 12.0, 12.0, 12.0, 10.0, 1.0),
        ("challenger", 6, 1, 40.0, 40.0, 40.0, 60.0, 0.0),
    ],
    "ab_compare_models": [(RUN, 2, 12.0, 11.0, 1.0, 3.0, 1)],
    "holdout_leakage_report": [
        (RUN, "champion", 3, 2, 1, sqrt(45), 18.0),
        (RUN, "challenger", 2, 0, 0, None, sqrt(202)),
    ],
    "realized_prediction_error": [
        (RUN, "champion", 2, 1, -4.0, 4.0, 4.0),
        (NEXT_RUN, "champion", 2, 1, 10.0, 10.0, 10.0),
    ],
    "stream_match_scores_to_sales": [
        (7, 1, "champion", "a", 41, 45.0, -4.0),
        (9, 6, "champion", "a", 35, 25.0, 10.0),
    ],
    "prediction_changes_between_runs": [
        ("champion", NEXT_RUN, "a", RUN, "changed", 41, 35),
        ("champion", NEXT_RUN, "b", RUN, "added", None, -2),
        ("champion", NEXT_RUN, "0", RUN, "removed", 5, None),
    ],
    "sort_predictions_by_vehicle": [
        (8, 1, "0", 5, date(2017, 5, 20)),
        (7, 2, "a", 41, june(25)),
        (9, 3, "a", 35, june(26)),
        (10, 4, "b", -2, date(2017, 5, 20)),
    ],
    "days_on_sale_by_segment": [
        (0, "ALL", "ALL", "ALL", 4, 2, 20.0, 15.0),
        (1, "501", "ALL", "ALL", 2, 1, 35.0, 35.0),
        (2, "501", MAKE, "ALL", 2, 1, 35.0, 35.0),
        (3, "501", MAKE, YEAR, 2, 1, 35.0, 35.0),
        (1, "", "ALL", "ALL", 2, 1, 5.0, 5.0),
        (2, "", MAKE, "ALL", 2, 1, 5.0, 5.0),
        (3, "", MAKE, YEAR, 2, 1, 5.0, 5.0),
    ],
    "still_on_sale_curve": [("501", 1, 2, 1, 0.5), ("501", 2, 2, 1, 0.25)],
    "infer_days_on_sale": [
        ("a", june(1), june(2), 2, 800.0, True, 3.0),
        ("b", june(1), june(1), 1, None, True, 2.0),
        ("c", june(2), june(2), 1, 700.0, True, 3.0),
        ("c", june(9), june(9), 1, 600.0, False, None),
    ],
    "stream_market_inventory": [
        (june(1), "501", 2, 2, 900.0, 1.0, 0),
        (june(2), "501", 3, 2, 800.0, 2.0, 0),
        (june(9), "501", 1, 1, 600.0, 9.0, 0),
    ],
    "audit_feed_files": [
        ("history", "2017-05-22.csv", NEXT_RUN, 6, 1, 1, 1, 3, 1, 2),
        ("history", "2017-06-13.csv", june(13), 2, 0, 0, 0, 2, 0, 2),
        ("daily", "2017-06-01.csv", june(1), 3, 1, 0, 0, 2, 0, 2),
        ("daily", "2017-06-02.csv", june(2), 3, 0, 0, 0, 3, 0, 2),
        ("daily", "2017-06-09.csv", june(9), 1, 0, 0, 0, 1, 0, 2),
    ],
}
QUERIES = {query.__name__: query for query in discover_warehouse_queries()}


def make_feed_rows(lines: list[tuple[date, str]]) -> list[dict]:
    """Build feed table rows with `landed_at` set two days after `feed_date`."""
    return [
        {
            "line_id": line_id,
            "file_name": f"{feed_date}.csv",
            "feed_date": feed_date,
            "landed_at": datetime.combine(feed_date + timedelta(2), time(12)),
            "line": line,
        }
        for line_id, (feed_date, line) in enumerate(lines)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("worked"),
        score_log=[
            {"score_id": i, **dict(zip(SCORE_FIELDS, row))}
            for i, row in enumerate(SCORES)
        ],
        history_feed=make_feed_rows(HISTORY),
        daily_feed=make_feed_rows(DAILY),
        active_listings=[{**LISTING, **listing} for listing in ACTIVE],
        saved_trees=[
            dict(zip(NODE_FIELDS, node), tree_no=0, tree_weight=1.0) for node in NODES
        ],
        allowed_codes=awkward_tables()["allowed_codes"],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    assert_same_rows(QUERIES[name](spark, data_dir).collect(), EXPECTED[name])


def test_leaf_report_preserves_tree_numbers_and_escapes_quotes(spark, tmp_path):
    fields = ("tree_no", "node_no", "feature", "category", "node_value")
    nodes = [
        (3, 1, None, None, 40.0),
        (7, 1, "trim_id", "6' bed", 0.0),
        (7, 2, None, None, 20.0),
    ]
    data_dir = write_warehouse(
        tmp_path,
        history_feed=make_feed_rows(
            [
                HISTORY[0],
                *(
                    (RUN, history_line(vehicle_id=i, trim_id="6' bed"))
                    for i in range(30)
                ),
            ]
        ),
        saved_trees=[
            dict(zip(fields, node), model_name="m", tree_weight=0.5) for node in nodes
        ],
        allowed_codes=awkward_tables()["allowed_codes"],
    )
    assert_same_rows(
        QUERIES["saved_model_leaf_report"](spark, data_dir).drop("n_sales").collect(),
        [
            ("m", 3, 1, "", 20.0, 45.0, -15.0),
            ("m", 7, 2, "trim_id = '6'' bed'", 10.0, 45.0, -15.0),
        ],
    )
