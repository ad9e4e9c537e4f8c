"""A small synthetic warehouse covering edge cases and data quality problems.

The data is skewed: one vehicle and one market each account for a third of the rows. Ids, codes and
numbers are deliberately corrupted, lines are duplicated, truncated and late, and the saved trees
are incomplete.
"""

import math
import random
from datetime import UTC, date, datetime, time, timedelta
from functools import cache

from lotclock.fields import CATEGORIES, NUMERIC_FIELDS
from lotclock.sources.feeds import DAILY, HISTORY
from tests.support import DAILY_HEADER, HISTORY_HEADER, feed_line

EDGE_CASE_IDS = [
    *("0", "07", "10", "9", '"q"', "a\\b"),
    *("é", "e\u0301", "😀", "\uff5e", "a\tb", "\u00a0x", "a\x01b"),
]
# These can't occur in a feed, where fields are trimmed and delimited by commas or line breaks.
TABLE_ONLY_IDS = ["", " 7", "7 ", "a,b", "a\nb", "a\rb"]
EDGE_CASE_NUMBERS = [
    *("", " ", "N/A", "NaN", "Infinity", "$9500", "12d", "0x1p3", "1e999", "１２"),
    *("1 2", "7\x7f", ".", "+7", "007", "7.", ".5", "7e0", "12.5", "\t30 "),
    *("-0", "0", "-1", "180", "180.5", "999999"),
]
MAKES = ["20001O", "20005O", "44763O"]
YEARS = ["2007O", "2014O", "2017O"]
CODES = {
    "dma_code": ["214"] * 4 + ["501", "502", "503", "", "ALL", "é", "10", "9"],
    "make_id": MAKES * 12 + ["200010", "20005o", " 20001O", "99999O", "2014O", ""],
    "make_model_id": ["m1", "m1", "m2", "M2", "it's", "a=b", ""],
    "model_year": YEARS * 12 + ["2006O", "20140", "2014O ", ""],
    "trim_id": ["t1", "t1", "t2", "Base", "base", "😀", "\uff5e", ""],
}
INVALID_SCORES = [None, math.nan, math.inf, -math.inf, 3.1e9, 10_000.5]
EDGE_SCORES = [10_000.0, -10_000.0, -0.9, -2.5, 0.0, 41.0, 41.0, 41.9]


@cache
def awkward_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history_dates = [date(2017, 4, 3) + timedelta(weeks=n) for n in range(11)] + [
        date(2017, 6, 18)
    ]
    daily_dates = [date(2017, 5, 30) + timedelta(n) for n in range(14)]
    return {
        "history_feed": _feed(rng, HISTORY, HISTORY_HEADER, history_dates),
        "daily_feed": _feed(rng, DAILY, DAILY_HEADER, daily_dates),
        "active_listings": _active(rng),
        "score_log": _generate_score_rows(rng),
        "saved_trees": _build_tree_rows(),
        "allowed_codes": [
            *({"code": code, "field": "make_id"} for code in MAKES),
            *({"code": code, "field": "model_year"} for code in YEARS),
        ],
    }


def _random_vehicle_id(rng, edge_ids=EDGE_CASE_IDS) -> str:
    return rng.choice(
        ["7", "7", rng.choice(edge_ids), *map(str, rng.sample(range(100, 160), 3))]
    )


def _listing(rng, edge_ids=EDGE_CASE_IDS) -> dict:
    price = rng.randrange(2_000, 60_000, 250)
    photo_count = rng.randrange(30)
    return {
        "vehicle_id": _random_vehicle_id(rng, edge_ids),
        **{name: rng.choice(CODES[name]) for name in CATEGORIES},
        "mileage": rng.randrange(-1_000, 150_000),
        "price": price,
        "photo_count": photo_count,
        "vdp_views": rng.randrange(300),
        "total_vehicles": rng.randrange(90),
        "days": price // 700 + 30 - photo_count + rng.randrange(-10, 20),
    }


def _random_feed_line(rng, layout, header: str, previous_rows: list[dict]) -> str:
    fields = _listing(rng)
    if layout is DAILY and rng.random() < 0.1:
        fields[rng.choice(["dma_code", "trim_id"])] = rng.choice(
            ["new", "New", "e\u0301"]
        )
    for name in NUMERIC_FIELDS:
        if rng.random() < 0.1:
            fields[name] = rng.choice(EDGE_CASE_NUMBERS)
    line = feed_line(layout, fields)
    if rng.random() < 0.8:
        return line
    return rng.choice(
        [
            *(
                header,
                header.upper(),
                f" {header}",
                "",
                "  ",
                ",,,",
                "," * layout.width,
            ),
            line.rsplit(",", 1)[0],
            line + ",,surplus",
            line.replace(",x,", ',"shifts, fields",', 1),
            line.replace(",x,", f",{'long remark ' * 500},", 1),
            line.replace(",", " ,\t"),
            feed_line(layout, {**fields, "vehicle_id": " \t"}),
            *(row["line"] for row in rng.choices(previous_rows, k=6)),
        ]
    )


def _feed(rng, layout, header: str, dates: list[date]) -> list[dict]:
    deliveries = [(day, 0) for day in dates] + [(dates[n], n + 1) for n in range(6)]
    rows = []
    for day, delay in sorted(deliveries, key=lambda d: d[0] + timedelta(d[1])):
        arrival_time = rng.choice([time(0, 0, 0), time(23, 59, 59, 999_999)])
        file_metadata = {
            "file_name": f"{layout.name}_{day.weekday()}_{delay}.csv",
            "feed_date": day,
            "landed_at": datetime.combine(day + timedelta(delay), arrival_time, UTC),
        }
        rows.append({**file_metadata, "line_id": 3 * len(rows) - 5, "line": header})
        for _ in range(20 if delay else 70):
            line = _random_feed_line(
                rng, layout, header, [row for row in rows if row["feed_date"] == day]
            )
            rows.append({**file_metadata, "line_id": 3 * len(rows) - 5, "line": line})
    rng.shuffle(rows)
    return rows


def _inject_nulls(rng, row: dict) -> dict:
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _active(rng) -> list[dict]:
    rows = []
    for _ in range(700):
        listing = _listing(rng, EDGE_CASE_IDS + TABLE_ONLY_IDS)
        listing["trim_id"] = {"t2": "t3"}.get(listing["trim_id"], listing["trim_id"])
        extra = {
            "median_price": 20_000,
            "seller_notes": rng.choice([None, "", "two\nlines"]),
        }
        snapshot_date = date(2017, 5, 22) + timedelta(weeks=rng.randrange(4))
        rows.append(
            {**_inject_nulls(rng, {**listing, **extra}), "snapshot_date": snapshot_date}
        )
    return rows + rng.choices(rows, k=60)


def _generate_score_rows(rng) -> list[dict]:
    rows = []
    for _ in range(1_500):
        listing = _listing(rng, EDGE_CASE_IDS + TABLE_ONLY_IDS)
        typical_scores = [listing["days"] + rng.gauss(0, 12)] * 6
        nullable_fields = {
            "dma_code": listing["dma_code"],
            "make_id": listing["make_id"],
            "days": listing["days"] + rng.choice([0, 0, 0, 0.5, 0.1, 150]),
            "prediction": rng.choice(
                [*typical_scores, *map(rng.choice, (INVALID_SCORES, EDGE_SCORES))]
            ),
        }
        required_fields = {
            "run_date": date(2017, 5, 15) + timedelta(weeks=rng.randrange(3)),
            "model_name": rng.choice(
                ["champion", "challenger"] * 30 + ["", "a/b=c%", "007"]
            ),
            "split": rng.choice(["train", "test", "active"]),
            "vehicle_id": listing["vehicle_id"],
        }
        rows.append({**_inject_nulls(rng, nullable_fields), **required_fields})
    rows += rng.choices(rows, k=100)
    return [{**row, "score_id": score_id} for score_id, row in enumerate(rows)]


def _build_tree_rows() -> list[dict]:
    """Build node rows from trees defined as {node_no: (value, feature, category or threshold)}.

    Some nodes are missing a child or a split condition.
    """
    price_tree = {
        1: (50.0, "price", 25_000.0),
        2: (40.25, "photo_count", 9.0),
        3: (80.5, "make_model_id", "it's"),
        4: (55.125,),
        5: (-0.75,),
        6: (120.0,),
        7: (70.375, "price", 45_000.0),
        15: (99.5,),
    }
    category_tree = {
        1: (0.5, "trim_id", "😀"),
        2: (31.0, "mileage", None),
        3: (-2.0, "dma_code", ""),
        4: (1_000.0,),
        5: (17.0,),
        6: (-23.0, "mileage", 0.0),
        7: (3.0, None, 5.0),
        12: (9.0,),
        13: (-41.0,),
        14: (1_000.0,),
        15: (2_000.0,),
    }
    views_tree = {1: (45.0, "vdp_views", 100.0), 2: (61.3,), 3: (33.1,)}
    models = {
        "gbt": [(1.0, price_tree), (0.11, category_tree), (0.11, {1: (1.7,)})],
        "forest": [(0.5, price_tree), (0.5, views_tree)],
    }
    rows = []
    for model_name, trees in models.items():
        for tree_no, (weight, nodes) in enumerate(trees):
            for node_no, node in nodes.items():
                value, feature, operand = (*node, None, None)[:3]
                split = {
                    "category" if isinstance(operand, str) else "threshold": operand
                }
                key = {"model_name": model_name, "tree_no": tree_no, "node_no": node_no}
                rows.append(
                    {
                        **key,
                        **split,
                        "feature": feature,
                        "node_value": value,
                        "tree_weight": weight,
                    }
                )
    return rows
