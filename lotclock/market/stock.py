"""Vehicle inventory across the weekly snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_set,
    count,
    flatten,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    unix_date,
    xxhash64,
)

from lotclock.fields import ALL
from lotclock.operators.incremental import merge_by_date, get_merged_dates
from lotclock.storage.folders import overwrite_folder
from lotclock.storage.scratch import make_scratch_folder
from lotclock.storage.tables import KeyedTable
from lotclock.warehouse import Warehouse

OFFER_COLUMNS = ("price", "mileage", "dma_code")

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_SCHEMA = "dma_code string, snapshot_date date, n_rows bigint, vehicles binary"


class CurrentListingsTable:
    """A persisted table with one current row per vehicle.

    Stores the dates each vehicle was seen on rather than a count, so merges are idempotent and
    snapshots can be applied out of order.
    """

    SCHEMA = """
        vehicle_id string, last_seen date, price int, mileage int, dma_code string,
        seen_on array<date>
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SCHEMA, self._combine)

    def apply(self, snapshots: DataFrame) -> None:
        """Upsert each new or changed snapshot in a separate merge."""
        changes = snapshots.select(
            "vehicle_id",
            col("snapshot_date").alias("last_seen"),
            *OFFER_COLUMNS,
            array("snapshot_date").alias("seen_on"),
        )
        merge_by_date(self.table, changes, "last_seen")

    def read(self) -> DataFrame:
        """Return each vehicle's latest offer and whether it appears in the latest snapshot."""
        latest_date = max(get_merged_dates(self.table), default=None)
        return self.table.read().select(
            "vehicle_id",
            array_min("seen_on").alias("first_seen"),
            "last_seen",
            size("seen_on").cast("bigint").alias("n_snapshots"),
            *OFFER_COLUMNS,
            (col("last_seen") == latest_date).alias("on_sale"),
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        # Keep the latest offer. Break ties on the offer columns, ascending with nulls last.
        sort_keys = [(-unix_date("last_seen")).alias("age")]
        for name in OFFER_COLUMNS:
            sort_keys += [isnull(name).alias(f"no_{name}"), col(name)]
        latest_offer = F.min(struct(*sort_keys))
        return (
            df.filter(isnotnull("vehicle_id"))
            .groupBy("vehicle_id")
            .agg(
                F.max("last_seen").alias("last_seen"),
                *(latest_offer[name].alias(name) for name in OFFER_COLUMNS),
                array_distinct(flatten(collect_set("seen_on"))).alias("seen_on"),
            )
        )


def vehicle_sketches(active_listings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of vehicle ids per market and snapshot."""
    # Hash the ids first because the sketch would ignore an empty string.
    sketch = hll_sketch_agg(xxhash64("vehicle_id"), SKETCH_BITS)
    return (
        active_listings.filter(isnotnull("vehicle_id"))
        .fillna({"dma_code": ""})
        .groupBy("dma_code", "snapshot_date")
        .agg(count("*").alias("n_rows"), sketch.alias("vehicles"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct vehicle counts over a market-by-snapshot cube."""
    level_names = lit(["market_snapshot", "market", "snapshot", "total"])
    return (
        sketches.withColumn("snapshot_day", col("snapshot_date").cast("string"))
        .cube("dma_code", "snapshot_day")
        .agg(
            level_names[grouping_id()].alias("level_name"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("vehicles")).alias("approx_vehicles"),
        )
        .fillna(ALL)
        .select("level_name", "dma_code", "snapshot_day", "n_rows", "approx_vehicles")
    )


def upsert_current_listings(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert all active listing snapshots into the table at ``path`` and return its rows."""
    listings = CurrentListingsTable(
        spark, path or make_scratch_folder(spark, "current-listings")
    )
    listings.apply(Warehouse(spark, data_dir).table("active_listings"))
    return listings.read()


def approx_vehicle_counts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write a sketch per market and snapshot to ``path``, then estimate distinct vehicle counts."""
    path = path or make_scratch_folder(spark, "vehicle-sketches")
    overwrite_folder(
        vehicle_sketches(Warehouse(spark, data_dir).table("active_listings")), path
    )
    return roll_up_sketches(spark.read.schema(SKETCH_SCHEMA).parquet(path))
