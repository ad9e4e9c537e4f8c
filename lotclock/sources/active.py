"""Reader for Parquet snapshots of active listings, with support for schema evolution."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit
from pyspark.sql.types import AtomicType, DataType, IntegralType, StructType

from lotclock.errors import InputError
from lotclock.operators.bounded import collect_bounded
from lotclock.sources import schemas
from lotclock.storage import files

# Number of leading schema columns required in every snapshot. The rest are optional.
REQUIRED_COLUMNS = 13
MAX_LAYOUTS = 10_000


def read_active(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet directory with schema merging and conform it to the canonical schema."""
    files.require_exists(spark, path, "active listings")
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException as exc:
        raise InputError(f"no readable Parquet files at {path}") from exc
    except Py4JJavaError as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
        raise InputError(
            f"the files at {path} give a column conflicting types"
        ) from exc
    return conform_active(_restore_column_order(merged))


def conform_active(df: DataFrame) -> DataFrame:
    """Rename and cast columns to the canonical schema by position, ignoring their source names.

    Values are unchanged, except that numeric ids and codes are cast to strings.
    """
    fields = df.schema.fields
    if len(fields) < REQUIRED_COLUMNS:
        raise InputError(
            f"active listings need {REQUIRED_COLUMNS} columns, found {len(fields)}"
        )

    columns = []
    for position, expected in enumerate(StructType.fromDDL(schemas.ACTIVE_LISTINGS)):
        value = lit(None)
        if position < len(fields):
            actual = fields[position]
            if not _is_compatible_type(actual.dataType, expected.dataType):
                raise InputError(
                    f"column {position} ({actual.name}) is {actual.dataType.simpleString()}, "
                    f"but {expected.name} is {expected.dataType.simpleString()}"
                )
            value = col(f"_{position}")
        columns.append(value.cast(expected.dataType).alias(expected.name))
    return df.toDF(*(f"_{position}" for position in range(len(fields)))).select(
        *columns
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return isinstance(
        actual, IntegralType if isinstance(expected, IntegralType) else AtomicType
    )


def _restore_column_order(merged: DataFrame) -> DataFrame:
    """Restore the canonical column order, falling back to the order of the widest file.

    Spark lists the first file's columns first and partition columns last, which would break
    positional mapping. Schema merging also treats a renamed column as two, so these are coalesced.
    """
    canonical = StructType.fromDDL(schemas.ACTIVE_LISTINGS).names
    layouts = (
        [] if set(merged.columns) <= set(canonical) else _detect_column_layouts(merged)
    )
    columns = {name: col(_quote_identifier(name)) for name in merged.columns}
    order = []
    for aliases in _resolve_column_aliases(layouts):
        order.append(next((name for name in aliases if name in canonical), aliases[0]))
        columns[order[-1]] = coalesce(*map(columns.pop, aliases))
    if not layouts or set(canonical[:REQUIRED_COLUMNS]) <= set(columns):
        order = [name for name in canonical if name in columns]
    return merged.select(
        *(columns[name].alias(name) for name in dict.fromkeys([*order, *columns]))
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _detect_column_layouts(merged: DataFrame) -> list[list[str]]:
    """Return the columns of one sample file per distinct set of populated columns, widest first."""
    populated = array(
        *(count(_quote_identifier(name)) > 0 for name in merged.columns)
    ).alias("filled")
    by_file = merged.groupBy("_metadata.file_path").agg(populated)
    sample_files = by_file.groupBy("filled").agg(F.min("file_path"))
    rows = collect_bounded(sample_files, MAX_LAYOUTS, "layouts")
    paths = sorted(files.uri_to_path(uri) for _, uri in rows)
    return sorted(
        (merged.sparkSession.read.parquet(path).columns for path in paths), key=len
    )[::-1]


def _resolve_column_aliases(layouts: Sequence[Sequence[str]]) -> list[list[str]]:
    """Return the column aliases for each position in the widest layout.

    A name missing from the widest layout is treated as a rename only if all known columns in its
    layout are in their expected positions. Otherwise it is ambiguous and raises ``InputError``.
    """
    widest = layouts[0] if layouts else []
    positions = {name: position for position, name in enumerate(widest)}
    for layout in layouts:
        for position, name in enumerate(layout):
            if name in widest:
                continue
            is_aligned = all(
                positions.get(column, i) == i for i, column in enumerate(layout)
            )
            if not is_aligned:
                raise InputError(
                    f"some extracts have a column {name!r} that fits no position"
                )
            positions[name] = position
    return [
        [name for name in positions if positions[name] == i] for i in range(len(widest))
    ]
