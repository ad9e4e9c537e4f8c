"""Batch scoring and backfill of the daily feed with a pretrained model."""

import logging
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotclock.exports.files import (
    read_partitioned_lines,
    write_partitioned_lines,
    write_lines,
)
from lotclock.exports.formats import to_flat_lines, parse_flat_lines
from lotclock.functions.dates import forecast_columns
from lotclock.models.ensemble import TreeEnsemble
from lotclock.models.store import load_model
from lotclock.operators.eligibility import DAILY_LISTINGS
from lotclock.operators.incremental import fingerprints_by_date
from lotclock.sources.codes import DEFAULT_CODES, AllowedCodes
from lotclock.sources.feeds import DAILY, Feed
from lotclock.storage import files
from lotclock.storage.folders import partition_path, require_disjoint_paths
from lotclock.storage.scratch import make_scratch_folder
from lotclock.warehouse import Warehouse

logger = logging.getLogger(__name__)

COMPLETION_MARKER_FILE = "_complete.json"


def score_daily(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    model_path: str,
    run_date: date,
    single_file: bool = False,
    codes: AllowedCodes = DEFAULT_CODES,
    header: str | None = None,
) -> None:
    """Score daily files with a saved model and write one flat JSON line per prediction.

    The model is not refitted. The job fails before modifying existing output if the feed or model
    is missing, or if the feed lacks a field that the model requires.
    """
    feed = Feed.from_files(spark, feed_path, DAILY, header)
    model = load_model(spark, model_path)
    require_disjoint_paths(spark, [feed_path, model_path], [output_path])

    scored = model.ensemble.score(DAILY_LISTINGS.prepare(feed.records(), codes))
    forecasts = scored.withColumn("run_date", lit(run_date)).withColumns(
        forecast_columns()
    )
    write_lines(to_flat_lines(forecasts), output_path, single_file)


def backfill(
    feed: Feed,
    model: TreeEnsemble,
    path: str,
    codes: AllowedCodes = DEFAULT_CODES,
    dates_per_step: int = 31,
) -> list[date]:
    """Score each archived feed date into its own ``run_date`` partition; return the dates scored.

    Each finished partition gets a completion marker identifying its input lines, model and codes.
    Dates with a matching marker are skipped, so a rerun only processes partitions that are
    incomplete or stale, such as after an interrupted run or a late-arriving file.
    """
    spark = feed.lines.sparkSession
    scoring_config = {
        "model": model.fingerprint(),
        "codes": [*codes.make_id, *codes.model_year],
    }
    fingerprints = fingerprints_by_date(
        feed.lines.select("feed_date", "line_id"), "feed_date"
    )
    markers = {
        day: {"lines": digest, **scoring_config} for day, digest in fingerprints.items()
    }

    def marker_path(day: date) -> str:
        return f"{partition_path(path, ['run_date'], [day])}/{COMPLETION_MARKER_FILE}"

    def is_up_to_date(day: date) -> bool:
        return files.read_json(spark, marker_path(day)) == markers[day]

    pending_dates = [day for day in markers if not is_up_to_date(day)]
    scored = model.score(DAILY_LISTINGS.prepare(feed.records(), codes))
    forecasts = scored.withColumnRenamed("feed_date", "run_date").withColumns(
        forecast_columns()
    )
    lines = to_flat_lines(forecasts, by=["run_date"], extra=["line_id"])

    for batch in batched(pending_dates, dates_per_step):
        write_partitioned_lines(
            lines.filter(col("run_date").isin(*batch)), path, zip(batch)
        )
        for day in batch:
            files.write_json(spark, marker_path(day), markers[day])
        logger.info(
            "scored %d feed dates from %s to %s", len(batch), batch[0], batch[-1]
        )
    return pending_dates


def backfill_daily_predictions(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Backfill daily scoring for every past feed date and return the written predictions."""
    path = path or make_scratch_folder(spark, "backfill")
    warehouse = Warehouse(spark, data_dir)
    backfill(warehouse.daily, warehouse.saved_model("gbt"), path, warehouse.codes)
    written = parse_flat_lines(read_partitioned_lines(spark, path, "run_date date"))
    return written.select(
        "line_id", "vehicle_id", "run_date", "pred_days", "predicted_date"
    )
