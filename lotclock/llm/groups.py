"""Attach group statistics to documents, using salting to handle skewed keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, pmod, xxhash64


def find_rows_with_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, with statistics for their group.

    The added columns are ``group_size``, ``first_id`` and ``last_id`` (the minimum and maximum
    ``doc_id``), and ``members_hash``, which is equal for groups with the same documents. Both the
    aggregation and the join are salted, so a large group is spread across tasks.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", pmod(F.hash("doc_id"), lit(n_salts)))
    aggs = {
        "group_size": (F.sum, lit(1)),
        "first_id": (F.min, col("doc_id")),
        "last_id": (F.max, col("doc_id")),
        "members_hash": (bit_xor, xxhash64("doc_id")),
    }
    window = Window.partitionBy(key)
    group_stats = (
        salted.groupBy(key, "salt")
        .agg(*(agg_func(value).alias(name) for name, (agg_func, value) in aggs.items()))
        .withColumns(
            {name: agg_func(name).over(window) for name, (agg_func, _) in aggs.items()}
        )
        .filter("group_size > 1")
    )
    return salted.join(group_stats, [key, "salt"]).drop("salt")
