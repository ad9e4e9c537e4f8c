"""Publish scores for downstream consumers. Each query reads back and returns its own export."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lotclock.errors import ExportError
from lotclock.exports import formats
from lotclock.exports.files import (
    add_line_numbers,
    read_partitioned_lines,
    read_lines,
    verify_key_values,
    verify_line_counts,
    write_partitioned_lines,
    write_lines,
)
from lotclock.fields import DEFAULT_RUN_DATE
from lotclock.functions.dates import forecast_columns
from lotclock.operators.bounded import collect_bounded
from lotclock.operators.eligibility import COMPLETE_ACTIVE_LISTINGS
from lotclock.sources.scores import (
    RUN_KEY,
    get_active_forecasts,
    holdout_scores,
    is_valid_prediction,
)
from lotclock.storage.scratch import checkpoint, make_scratch_folder
from lotclock.warehouse import Warehouse

MAX_OUTPUT_PARTITIONS = 100_000


def publish_runs(
    lines: DataFrame, score_log: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Overwrite the partition of each run in ``score_log`` with its lines and read the export back.

    A run that no longer has any lines is left with an empty partition. Other runs are untouched.
    """
    keys = score_log.select(*lines.drop("line").columns)

    def iter_partitions() -> Iterator[Row]:
        yield from collect_bounded(
            keys.distinct(), MAX_OUTPUT_PARTITIONS, "export folders"
        )

    write_partitioned_lines(lines, path, iter_partitions(), single_file)
    return read_partitioned_lines(score_log.sparkSession, path, keys.schema.toDDL())


def reconcile(score_log: DataFrame, lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count scores and vehicles in ``score_log`` and documents and entries in ``lines``.

    Raises unless there is one entry per valid score and one document per vehicle that has any.
    """
    log_counts = (
        score_log.groupBy(*by, "vehicle_id")
        .agg(count("*").alias("n"), count_if(~is_valid_prediction()).alias("failed"))
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n_scores"),
            F.sum("failed").alias("n_failed"),
            count("*").alias("n_vehicles"),
            count_if(col("failed") == col("n")).alias("n_lost"),
        )
    )
    export_counts = (
        formats.parse_documents(lines)
        .groupBy(*by)
        .agg(count("*").alias("n_documents"), F.sum("n_predictions").alias("n_entries"))
    )
    counts = checkpoint(log_counts.join(export_counts, list(by), "left").fillna(0))
    mismatches = counts.filter(
        "n_documents != n_vehicles - n_lost OR n_entries != n_scores - n_failed"
    )
    if mismatch := mismatches.first():
        raise ExportError(
            f"the export doesn't match the score log: {mismatch.asDict()}"
        )
    return counts


def export_prediction_documents(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    upper_case: bool = False,
) -> DataFrame:
    """Publish each run's active scores as one JSON document per vehicle."""
    score_log = Warehouse(spark, data_dir).score_log()
    entry_fields = (
        formats.UPPER_CASE_ENTRY_FIELDS if upper_case else formats.ENTRY_FIELDS
    )
    lines = formats.to_document_lines(
        get_active_forecasts(score_log), RUN_KEY, entry_fields
    )
    written = publish_runs(
        lines, score_log, path or make_scratch_folder(spark, "documents")
    )
    return formats.parse_documents(written).select(
        *RUN_KEY, "vehicle_id", "n_predictions", col("line").alias("document")
    )


def export_flat_predictions(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Publish each run's active scores as flat JSON lines with whole days and calendar dates."""
    score_log = Warehouse(spark, data_dir).score_log()
    lines = formats.to_flat_lines(get_active_forecasts(score_log), RUN_KEY)
    written = publish_runs(
        lines, score_log, path or make_scratch_folder(spark, "flat"), single_file
    )
    return formats.parse_flat_lines(written).select(
        *RUN_KEY,
        "vehicle_id",
        "pred_days",
        "predicted_date",
        col("line").alias("json_line"),
    )


def export_holdout_key_values(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    prefix: str = formats.KEY_PREFIX,
) -> DataFrame:
    """Publish each run's test predictions, with their actual days, as key/value lines."""
    score_log = Warehouse(spark, data_dir).score_log()
    forecasts = holdout_scores(score_log).withColumns(forecast_columns())
    lines = formats.to_key_value_lines(
        forecasts, RUN_KEY, formats.LABELLED_ENTRY_FIELDS, prefix
    )
    written = publish_runs(
        lines, score_log, path or make_scratch_folder(spark, "holdout-key-values")
    )
    return formats.split_key_values(written).select(*RUN_KEY, "doc_key", "doc_json")


def export_active_key_values(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    prefix: str = formats.KEY_PREFIX,
    run_date: date = DEFAULT_RUN_DATE,
    ordered: bool = False,
) -> DataFrame:
    """Score the active listings with the saved forest and publish them as key/value lines."""
    path = path or make_scratch_folder(spark, "active-key-values")
    warehouse = Warehouse(spark, data_dir)
    listings = warehouse.active_listings(COMPLETE_ACTIVE_LISTINGS)
    scored = warehouse.saved_model("forest").score(listings)
    forecasts = scored.withColumns(forecast_columns(run_date))
    write_lines(
        formats.to_key_value_lines(forecasts, prefix=prefix, ordered=ordered), path
    )
    verify_key_values(listings, path)
    return formats.split_key_values(read_lines(spark, path)).select(
        "doc_key", "doc_json"
    )


def export_ordered_key_values(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    prefix: str = formats.KEY_PREFIX,
) -> DataFrame:
    """Publish each run's active scores as key/value files sorted by id, for bulk loading."""
    score_log = Warehouse(spark, data_dir).score_log()
    forecasts = get_active_forecasts(score_log)
    lines = formats.to_key_value_lines(forecasts, RUN_KEY, prefix=prefix, ordered=True)
    written = publish_runs(
        lines, score_log, path or make_scratch_folder(spark, "ordered-key-values")
    )
    verify_line_counts(forecasts, written, RUN_KEY)
    numbered = formats.split_key_values(add_line_numbers(written, RUN_KEY))
    return numbered.select(*RUN_KEY, "line_no", "doc_key", "doc_json")


def reconcile_export_counts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export each run's test and active scores, and reconcile the files with the score log."""
    by = (*RUN_KEY, "split")
    score_log = (
        Warehouse(spark, data_dir)
        .score_log()
        .filter(col("split").isin("test", "active"))
    )
    lines = formats.to_document_lines(
        score_log.filter(is_valid_prediction()).withColumns(forecast_columns()), by
    )
    return reconcile(
        score_log,
        publish_runs(lines, score_log, path or make_scratch_folder(spark, "documents")),
        by,
    )
