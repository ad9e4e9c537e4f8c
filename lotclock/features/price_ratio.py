"""A listing's price relative to the median price of comparable vehicles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lotclock.operators.bounded import broadcast_if_small
from lotclock.operators.ranking import median, rank_values
from lotclock.storage.scratch import checkpoint
from lotclock.warehouse import Warehouse

NATIONAL_KEYS = ["make_model_id", "model_year"]
MARKET_KEYS = [*NATIONAL_KEYS, "dma_code"]


def median_prices(sales: DataFrame) -> DataFrame:
    """Compute the exact median of positive prices per model and year, by market and nationally.

    National rows have a null ``dma_code``.
    """
    priced = sales.filter("price > 0").withColumnRenamed("price", "value")
    grouped = priced.groupingSets(
        [[*MARKET_KEYS, "value"], [*NATIONAL_KEYS, "value"]], *MARKET_KEYS, "value"
    )
    ranked = rank_values(grouped.agg(count("*").alias("n")), MARKET_KEYS)
    return ranked.groupBy(*MARKET_KEYS).agg(
        F.sum("n").alias("n"), median().alias("median")
    )


def with_price_ratio(
    listings: DataFrame, train: DataFrame, min_comparables: int = 5
) -> DataFrame:
    """Add the ratio of each listing's price to the median of its market's comparables in ``train``.

    Falls back to the national median if there are fewer than ``min_comparables`` in the market.
    """
    medians = broadcast_if_small(checkpoint(median_prices(train)))
    market = medians.filter(isnotnull("dma_code") & (col("n") >= min_comparables))
    national = medians.filter(isnull("dma_code"))

    def pack_stats(alias: str) -> Column:
        return struct("n", "median").alias(alias)

    joined = listings.join(
        market.select(*MARKET_KEYS, pack_stats("_market")), MARKET_KEYS, "left"
    ).join(
        national.select(*NATIONAL_KEYS, pack_stats("_national")), NATIONAL_KEYS, "left"
    )
    comparable_stats = coalesce("_market", "_national")
    ratio = when(col("price") > 0, try_divide("price", comparable_stats["median"]))
    return joined.select(
        *listings.columns,
        when(isnull("_market"), "national").otherwise("market").alias("scope_name"),
        zeroifnull(comparable_stats["n"]).alias("n_comparables"),
        comparable_stats["median"].alias("comparable_price"),
        ratio.alias("price_ratio"),
    )


def price_ratio_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each eligible sale's price by the median of its comparables in the training split."""
    warehouse = Warehouse(spark, data_dir)
    return with_price_ratio(warehouse.sales(), warehouse.train_sales()).select(
        "line_id", "scope_name", "n_comparables", "comparable_price", "price_ratio"
    )
