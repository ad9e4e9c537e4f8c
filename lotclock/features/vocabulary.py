"""Vocabularies: value-to-index mappings for categorical features, fitted once on training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, lit, when, zeroifnull

from lotclock.fields import CATEGORIES
from lotclock.operators.ranking import add_row_numbers
from lotclock.operators.reshape import explode_entries, union_all
from lotclock.storage.folders import overwrite_folder
from lotclock.storage.scratch import make_scratch_folder
from lotclock.warehouse import Warehouse

CATEGORY_KEYS = ("category_name", "category_value")
SCHEMA = (
    "category_name string, category_value string, n_records bigint, value_index int"
)


def explode_categories(
    listings: DataFrame,
    keep: Sequence[str] = (),
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Unpivot to one row per listing and non-empty category, retaining the ``keep`` columns."""
    values = explode_entries(
        {"category_name": name, "category_value": col(name)} for name in categories
    )
    return listings.select(*keep, values).filter("category_value != ''")


def count_values(
    listings: DataFrame, by: Sequence[str] = (), categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Count listings per non-empty category value."""
    values = explode_categories(listings, by, categories)
    return values.groupBy(*by, *CATEGORY_KEYS).agg(count("*").alias("n_records"))


def index_categories(listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Index each category's values from 0, by descending frequency and then lexicographically."""
    order_by = [desc("n_records"), "category_value"]
    ranked = add_row_numbers(
        count_values(listings, by), [*by, "category_name"], order_by
    )
    index = col("place").cast("int").alias("value_index")
    return ranked.select(*by, *CATEGORY_KEYS, "n_records", index)


def save_vocabularies(vocabularies: DataFrame, path: str) -> None:
    """Write vocabularies to ``path``, overwriting any existing ones."""
    overwrite_folder(vocabularies, path)


def load_vocabularies(spark: SparkSession, path: str) -> DataFrame:
    """Read stored vocabularies."""
    return spark.read.schema(SCHEMA).parquet(path)


def compare_vocabularies(train: DataFrame, active: DataFrame) -> DataFrame:
    """Return each value's count and index in both datasets, and how refitting would affect it."""
    sources = {"train": train, "active": active}
    combined = union_all(
        df.select(*CATEGORIES, lit(name).alias("source"))
        for name, df in sources.items()
    )

    def get_source_value(source: str, column: str):
        return F.max(when(col("source") == source, col(column)))

    comparison = (
        index_categories(combined, by=["source"])
        .groupBy(*CATEGORY_KEYS)
        .agg(
            *(
                zeroifnull(get_source_value(source, "n_records")).alias(f"n_{source}")
                for source in sources
            ),
            *(
                get_source_value(source, "value_index").alias(f"{source}_index")
                for source in sources
            ),
        )
    )
    status = (
        when(isnull("train_index"), "unseen")
        .when(isnull("active_index"), "absent")
        .when(col("train_index") == col("active_index"), "same")
        .otherwise("moved")
    )
    return comparison.withColumn("status", status)


def category_vocabularies(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Fit vocabularies on the training data and save them to ``path`` for use in scoring."""
    path = path or make_scratch_folder(spark, "vocabularies")
    save_vocabularies(index_categories(Warehouse(spark, data_dir).train_sales()), path)
    return load_vocabularies(spark, path)


def vocabulary_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which category values a refit on the active listings would add, remove or reindex."""
    warehouse = Warehouse(spark, data_dir)
    return compare_vocabularies(warehouse.train_sales(), warehouse.active_listings())
