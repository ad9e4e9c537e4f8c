"""Access to a folder of Parquet tables and the query inputs derived from them."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotclock.errors import ModelError
from lotclock.functions.holdout import is_train_vehicle
from lotclock.models.ensemble import TreeEnsemble, ensembles_from_table
from lotclock.operators.eligibility import (
    ACTIVE_LISTINGS,
    DAILY_LISTINGS,
    SALES,
    EligibilityRules,
)
from lotclock.sources import schemas
from lotclock.sources.codes import AllowedCodes
from lotclock.sources.feeds import DAILY, HISTORY, Feed
from lotclock.storage import files


class Warehouse:
    """Reads :mod:`lotclock.sources.schemas` tables, each a ``<name>.parquet`` file or folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        files.require_exists(self.spark, self.path(name), f"table {name}")
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's files, oldest first. By default, each batch reads all new files."""
        files.require_exists(self.spark, self.path(name), f"table {name}")
        reader = self.spark.readStream.schema(schemas.TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if files.is_folder(self.spark, self.path(name)):
            return reader.parquet(self.path(name))
        # The streaming file source accepts a single file only through a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def latest(self, name: str, column: str) -> date | None:
        """Return the maximum date in a column as a constant usable for predicate pushdown."""
        return self.table(name).agg(F.max(column)).first()[0]

    @cached_property
    def codes(self) -> AllowedCodes:
        """The allowed makes and model years."""
        return AllowedCodes.from_table(self.table("allowed_codes"))

    @cached_property
    def history(self) -> Feed:
        """The history feed, with one line per sold listing."""
        return Feed.from_archive(self.table("history_feed"), HISTORY)

    @cached_property
    def daily(self) -> Feed:
        """The daily feed, with one line per listing per day on sale."""
        return Feed.from_archive(self.table("daily_feed"), DAILY)

    def sales(self, rules: EligibilityRules = SALES) -> DataFrame:
        """Return the eligible history records from both the training and hold-out splits."""
        return rules.prepare(self.history.records(), self.codes)

    def train_sales(self) -> DataFrame:
        """Return the eligible history records in the training split."""
        return self.sales().filter(is_train_vehicle())

    def daily_listings(self) -> DataFrame:
        """Return the daily records eligible for scoring."""
        return DAILY_LISTINGS.prepare(self.daily.records(), self.codes)

    def active_listings(self, rules: EligibilityRules = ACTIVE_LISTINGS) -> DataFrame:
        """Return the active listings eligible for scoring, across all snapshots."""
        return rules.prepare(self.table("active_listings"), self.codes)

    def score_log(self) -> DataFrame:
        """Return all predictions from past scoring runs."""
        return self.table("score_log")

    def saved_models(self) -> dict[str, TreeEnsemble]:
        """Load all saved models, keyed by name."""
        return ensembles_from_table(self.table("saved_trees"))

    def saved_model(self, name: str) -> TreeEnsemble:
        """Load a saved model by name."""
        nodes = self.table("saved_trees").filter(col("model_name") == name)
        model = ensembles_from_table(nodes).get(name)
        if model is None:
            raise ModelError(f"there is no saved model {name!r} in {self.folder}")
        return model
