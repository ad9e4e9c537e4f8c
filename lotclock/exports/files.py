"""Write, read and validate line-based export files.

Lines are written with the text writer, because the CSV writer would add its own quoting.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
)

from lotclock.errors import ExportError
from lotclock.exports.formats import is_valid_key_id
from lotclock.operators.bounded import create_local_df
from lotclock.operators.ranking import add_row_numbers
from lotclock.storage import files
from lotclock.storage.folders import overwrite_folder, overwrite_partitions


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a folder with ``lines``. With ``single_file``, only the write runs as one task."""
    overwrite_folder(lines.repartition(1) if single_file else lines, path, "text")


def write_partitioned_lines(
    lines: DataFrame,
    path: str,
    partitions: Iterable[Sequence[object]],
    single_file: bool = False,
) -> None:
    """Overwrite partitions of a text export, partitioned by every column except ``line``.

    ``partitions`` lists the partition values to overwrite, including any with no lines to write.
    """
    partition_cols = [name for name in lines.columns if name != "line"]
    output_df = lines.repartition(*partition_cols) if single_file else lines
    overwrite_partitions(output_df, path, partition_cols, partitions, "text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files into a ``line`` column."""
    return spark.read.schema("line string").text(path)


def read_partitioned_lines(
    spark: SparkSession, path: str, partition_schema: str
) -> DataFrame:
    """Read the lines of all partitions under ``path``, along with their partition columns."""
    schema = f"line string, {partition_schema}"
    # Spark only discovers partition columns if at least one partition contains a file.
    if not files.exists(spark, path) or read_lines(spark, path).columns == ["line"]:
        return create_local_df(spark, [], schema)
    # Spark writes empty strings and nulls to the same default partition, and reads both as null.
    return spark.read.schema(schema).text(path).fillna("")


def add_line_numbers(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a 1-based ``line_no`` per partition to lines read from files, in file name order."""
    position_cols = {
        "_file": input_file_name(),
        "_block": input_file_block_start(),
        "_read": monotonically_increasing_id(),
    }
    numbered = add_row_numbers(
        lines.withColumns(position_cols), by, list(position_cols)
    )
    return numbered.select(*lines.columns, (col("place") + 1).alias("line_no"))


def verify_key_values(listings: DataFrame, path: str) -> dict[str, int]:
    """Count the vehicles in ``listings`` and the documents at ``path``; raise if they differ."""
    n_vehicles = (
        listings.filter(is_valid_key_id()).agg(count_distinct("vehicle_id")).first()[0]
    )
    n_documents = read_lines(listings.sparkSession, path).count()
    if n_documents != n_vehicles:
        raise ExportError(
            f"{path} has {n_documents:,} documents for {n_vehicles:,} vehicles"
        )
    return {"n_vehicles": n_vehicles, "n_documents": n_documents}


def verify_line_counts(
    forecasts: DataFrame, lines: DataFrame, by: Sequence[str]
) -> None:
    """Raise if a partition's line count differs from its vehicle count in ``forecasts``."""
    n_vehicles = count_distinct("vehicle_id").alias("n_vehicles")
    expected = forecasts.filter(is_valid_key_id()).groupBy(*by).agg(n_vehicles)
    counts = expected.join(
        lines.groupBy(*by).agg(count("*").alias("n_lines")), list(by), "left"
    )
    if mismatch := counts.filter("n_lines IS DISTINCT FROM n_vehicles").first():
        raise ExportError(
            f"the export doesn't match its forecasts: {mismatch.asDict()}"
        )
