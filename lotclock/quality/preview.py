"""Preview the first records of a large feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lotclock.fields import CATEGORIES, NUMERIC_FIELDS
from lotclock.operators.eligibility import SALES_OF_ANY_YEAR
from lotclock.warehouse import Warehouse


def preview_history_records(
    spark: SparkSession, data_dir: str, n_records: int = 20
) -> DataFrame:
    """Return the first history records that pass the training filters, with fields left as text."""
    warehouse = Warehouse(spark, data_dir)
    eligible = warehouse.sales(SALES_OF_ANY_YEAR).select("line_id", "line")
    preview_feed = replace(
        warehouse.history, lines=eligible.orderBy("line_id").limit(n_records)
    )
    return preview_feed.text_records().select(
        "line_id", "vehicle_id", *CATEGORIES, *NUMERIC_FIELDS
    )
