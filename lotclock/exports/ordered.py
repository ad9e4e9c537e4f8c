"""Globally sorted prediction exports."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from lotclock.operators.bounded import collect_bounded, create_local_df
from lotclock.sources.scores import get_active_forecasts
from lotclock.storage.folders import overwrite_folder
from lotclock.storage.scratch import make_scratch_folder
from lotclock.warehouse import Warehouse

# Spark pads part file numbers to five digits, so names sort incorrectly beyond this limit.
MAX_FILES = 100_000


def write_sorted(df: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Write files that are globally sorted by ``order`` when read in file name order.

    Returns the written rows with a 1-based ``sort_position``, computed from the row's index in its
    file and the row counts of the preceding files. Each task processes only its own range.
    """
    spark = df.sparkSession
    overwrite_folder(df.orderBy(*order), path)
    written = spark.read.schema(df.schema).parquet(path)
    indexed = written.select("*", "_metadata.file_name", "_metadata.row_index")

    row_counts = sorted(
        collect_bounded(indexed.groupBy("file_name").count(), MAX_FILES, "files")
    )
    offsets = zip(
        (name for name, _ in row_counts),
        accumulate((n for _, n in row_counts), initial=1),
    )
    offsets_df = create_local_df(
        spark, list(offsets), "file_name string, first_position bigint"
    )
    position = (col("first_position") + col("row_index")).alias("sort_position")
    return indexed.join(broadcast(offsets_df), "file_name").select(
        position, *df.columns
    )


def sort_predictions_by_vehicle(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export all active predictions, sorted lexicographically by vehicle id."""
    columns = ["vehicle_id", "predicted_days", "predicted_date"]
    forecasts = get_active_forecasts(Warehouse(spark, data_dir).score_log())
    path = path or make_scratch_folder(spark, "sorted")
    # Including score_id in the sort key spreads a hot vehicle id across range partitions.
    sorted_df = write_sorted(
        forecasts.select("score_id", *columns), ["vehicle_id", "score_id"], path
    )
    return sorted_df.select("score_id", "sort_position", *columns)
