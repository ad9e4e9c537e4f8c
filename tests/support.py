"""Shared helpers for building test inputs and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lotclock.crosscheck import get_crosscheck_sql, prepend_shared_relations
from lotclock.operators import bounded
from lotclock.sources import schemas
from lotclock.sources.feeds import DAILY, HISTORY, FeedLayout

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# A synthetic listing that is valid input for every job.
LISTING = {
    "vehicle_id": "v01",
    "dma_code": "501",
    "make_id": "20001O",
    "make_model_id": "m1",
    "model_year": "2014O",
    "trim_id": "t1",
    "mileage": 42000,
    "price": 15990,
    "photo_count": 12,
    "vdp_views": 130,
    "total_vehicles": 80,
    "days": 45,
}


def feed_line(layout: FeedLayout, overrides: dict) -> str:
    fields = ["x"] * layout.width
    for name, position in layout.positions.items():
        fields[position] = str(overrides.get(name, LISTING[name]))
    return ",".join(fields)


def history_line(**overrides) -> str:
    return feed_line(HISTORY, overrides)


def daily_line(**overrides) -> str:
    return feed_line(DAILY, overrides)


HISTORY_HEADER = history_line(**{name: name for name in LISTING})
DAILY_HEADER = daily_line(**{name: name for name in LISTING})


def write_text(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def part_files(output_dir) -> list[Path]:
    return sorted(Path(output_dir).rglob("part-*"))


def read_output_lines(output_dir) -> list[str]:
    """Read an export's part files without Spark and return the lines in sorted order."""
    texts = (file.read_bytes().decode() for file in part_files(output_dir))
    return sorted(line for text in texts for line in text.split("\n")[:-1])


def arrow_table(name: str, rows) -> pa.Table:
    columns = (column.split() for column in schemas.TABLES[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((col_name, ARROW_TYPES[dtype]) for col_name, dtype in columns)
    )


def append_to_tables(data_dir, **tables) -> None:
    """Append one Parquet file to each of the named warehouse tables."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a temporary path and rename so a running stream never reads a partial file.
        temp_path = table_dir / "_draft"
        pq.write_table(arrow_table(name, rows), temp_path)
        temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_warehouse(data_dir, **tables) -> str:
    """Write a warehouse with the given rows, leaving unspecified tables empty."""
    append_to_tables(
        data_dir, **{name: tables.get(name, []) for name in schemas.TABLES}
    )
    return str(data_dir)


@contextmanager
def duck(data_dir: str):
    """Yield a DuckDB connection with a view for each table in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        yield connection


def run_reference_sql(data_dir: str, sql: str):
    """Run SQL against the shared cross-check relations and return a pandas DataFrame."""
    with duck(data_dir) as connection:
        return connection.execute(prepend_shared_relations(sql)).df()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a 1e-9 tolerance for floats."""

    def sort_key(row):
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, query, data_dir: str) -> int:
    """Assert that a DataFrame matches the query's cross-check SQL and return the row count."""
    with duck(data_dir) as connection:
        expected = connection.execute(get_crosscheck_sql(query)).fetchall()
        assert result_df.columns == [column[0] for column in connection.description]
    assert_same_rows(result_df.collect(), expected)
    return len(expected)


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


@contextmanager
def settings(spark, changes: dict):
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def as_if_large(spark):
    """Force large-data code paths by disabling partition coalescing and broadcast joins."""
    changes = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, changes), mock.patch.object(bounded, "MAX_BROADCAST_BYTES", 0):
        yield


def executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by discarding all shuffle output and cached partitions."""
    sc = spark.sparkContext._jsc.sc()
    spark_env = sc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_info in sc.getRDDStorageInfo():
        spark_env.blockManager().removeRdd(rdd_info.id())


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_at(owner, name: str, call_no: int = 1):
    """Patch a function so that call number `call_no` raises SimulatedCrash instead of running."""
    original, calls = getattr(owner, name), []

    def crash_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_no:
            raise SimulatedCrash(f"stopped at {name}")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, crash_on_nth_call):
        yield
