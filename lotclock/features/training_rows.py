"""Input datasets for model training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotclock.fields import DEFAULT_RUN_DATE, FEATURES
from lotclock.functions.holdout import bucket, side
from lotclock.operators.eligibility import (
    COMPLETE_ACTIVE_LISTINGS,
    COMPLETE_SALES,
    SALES_OF_ANY_YEAR,
)
from lotclock.operators.reshape import union_all
from lotclock.warehouse import Warehouse


def prepare_backtest_rows(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the boosted-tree training set: eligible sales of any year, with nulls zero-filled."""
    sales = Warehouse(spark, data_dir).sales(SALES_OF_ANY_YEAR)
    df = sales.select("line_id", "vehicle_id", *FEATURES, "days")
    return df.withColumn("run_date", lit(run_date))


def prepare_forest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the random forest dataset from sold and active listings.

    Rows with missing numeric features are dropped rather than imputed.
    """
    warehouse = Warehouse(spark, data_dir)
    sources = {
        "history": warehouse.sales(COMPLETE_SALES),
        "active": warehouse.active_listings(COMPLETE_ACTIVE_LISTINGS),
    }
    combined = union_all(
        df.withColumn("source_name", lit(name)) for name, df in sources.items()
    )
    return combined.select("source_name", "vehicle_id", *FEATURES, "days")


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible sale's hash bucket and its assignment in the 70/30 train/test split."""
    sales = Warehouse(spark, data_dir).sales()
    return sales.select(
        "line_id", "vehicle_id", bucket().alias("bucket_no"), side().alias("side")
    )
