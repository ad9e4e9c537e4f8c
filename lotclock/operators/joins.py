"""Joins for tables whose keys may be skewed on both sides."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lotclock.operators.bounded import broadcast_if_small
from lotclock.operators.reshape import union_all
from lotclock.storage.scratch import checkpoint


def salted_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = 2_000
) -> DataFrame:
    """Inner join two deduplicated DataFrames, salting hot keys to distribute them across tasks.

    Adaptive query execution detects skew by input size, so it misses keys where a few megabytes
    produce billions of matches. Each side hashes a hot key's rows into small salt buckets, then
    replicates them across the other side's salts so that every pair of buckets joins separately.
    """
    sides = {"left": left, "right": right}
    keys = union_all(
        df.select(key, lit(side).alias("_side")) for side, df in sides.items()
    )
    n_salts = (
        ceil(count_if(col("_side") == side) / rows_per_salt).alias(f"_n_{side}")
        for side in sides
    )
    hot_keys = checkpoint(
        keys.groupBy(key).agg(*n_salts).filter("greatest(_n_left, _n_right) > 1")
    )
    if hot_keys.isEmpty():
        return left.join(right, key)

    hot_keys = broadcast_if_small(hot_keys)
    salt_cols = ["_left_salt", "_right_salt"]
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salts(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        n_own_salts, n_other_salts = (
            greatest(f"_n_{name}", lit(1)) for name in (side, other_side)
        )
        own_salt = pmod(xxhash64(*df.columns), n_own_salts).alias(f"_{side}_salt")
        other_salts = explode(sequence(lit(0), n_other_salts - 1)).alias(
            f"_{other_side}_salt"
        )
        replicated = df.join(hot_keys, key, "left").select(
            *df.columns, own_salt, other_salts
        )
        # An explicit partition count prevents Spark from coalescing the small partitions.
        return replicated.repartition(n_partitions, key, *salt_cols)

    return (
        add_salts("left", "right")
        .join(add_salts("right", "left"), [key, *salt_cols])
        .drop(*salt_cols)
    )
