"""Overdue rankings, price cut simulations and feature attribution for the latest daily listings."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    posexplode,
    when,
)

from lotclock.fields import DAILY_FEATURES
from lotclock.functions.dates import truncate_to_days
from lotclock.models.ensemble import ROOT_NODE_ID, Tree, TreeEnsemble, path_to_node
from lotclock.operators.bounded import create_local_df, join_lookup
from lotclock.operators.ranking import running_totals
from lotclock.operators.reshape import keep_greatest
from lotclock.storage.scratch import checkpoint
from lotclock.warehouse import Warehouse

PRICE_CUT_PERCENTS = (2, 5, 10)


def get_latest_per_vehicle(listings: DataFrame) -> DataFrame:
    """Return each vehicle's latest record by feed date, breaking ties by highest ``line_id``."""
    order_by = ["feed_date", "line_id"]
    records = listings.select("vehicle_id", *order_by, *DAILY_FEATURES, "days")
    return keep_greatest(records, ["vehicle_id"], order_by)


def rank_overdue(listings: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Rank listings on sale for longer than predicted within each market. Ties share a rank."""
    overdue = checkpoint(
        model.score(listings)
        .select(
            "vehicle_id", "dma_code", "days", truncate_to_days().alias("predicted_days")
        )
        .withColumn("days_overdue", col("days") - col("predicted_days"))
        .filter("days_overdue > 0")
    )
    join_keys = ["dma_code", "days_overdue"]
    counts = overdue.groupBy(*join_keys).agg(count("*").alias("n"))
    ranks = running_totals(counts, ["dma_code"], [desc("days_overdue")], ["n"]).select(
        *join_keys, (col("n_before") + 1).alias("market_rank")
    )
    return join_lookup(overdue, ranks, join_keys).select(
        *overdue.columns, "market_rank"
    )


def simulate_price_cuts(
    listings: DataFrame,
    model: TreeEnsemble,
    cut_percents: Sequence[int] = PRICE_CUT_PERCENTS,
) -> DataFrame:
    """Return one row per listing and price cut, with the predicted whole days before and after."""
    reduced_price = col("price") * (100 - col("cut_percent")) / 100
    # Spark's floor returns a 64-bit integer, which would overflow on an extreme price.
    new_price = when(F.abs(reduced_price) < 2**53, floor(reduced_price)).otherwise(
        reduced_price
    )
    repriced = (
        model.score(listings, "before")
        .withColumn("cut_percent", explode(lit(list(cut_percents))))
        .withColumn("price", new_price)
    )
    days_before = truncate_to_days("before")
    days_after = truncate_to_days("after")
    return model.score(repriced, "after").select(
        "vehicle_id",
        "cut_percent",
        col("price").alias("new_price"),
        days_before.alias("days_before"),
        days_after.alias("days_after"),
        (days_before - days_after).alias("days_gained"),
    )


def feature_contributions(listings: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Decompose each prediction into a 'base' value and per-feature contributions in days.

    Each split on the decision path attributes the change in node value to its split feature.
    Contributions depend only on the terminal node, so they are precomputed per node and joined.
    """
    rows = [
        (tree_index, node_id, feature, contribution)
        for tree_index, tree in enumerate(model.trees)
        for node_id in tree
        for feature, contribution in _path_contributions(tree, node_id).items()
    ]
    # A few rows per node of a model that is already in memory, so safe to broadcast.
    schema = "tree_no int, node_no int, feature_name string, credit double"
    contributions = broadcast(create_local_df(listings.sparkSession, rows, schema))
    return (
        model.with_leaves(listings)
        .select("vehicle_id", posexplode("leaves").alias("tree_no", "node_no"))
        .join(contributions, ["tree_no", "node_no"])
        .groupBy("vehicle_id", "feature_name")
        .agg(F.sum("credit").alias("contribution"))
    )


def _path_contributions(tree: Tree, node_id: int) -> Counter:
    """Return the base value and per-feature contributions on the path from the root to a node."""
    contributions = Counter(base=tree[ROOT_NODE_ID].weighted_value)
    for parent, child_id in path_to_node(tree, node_id):
        contributions[parent.feature] += (
            tree[child_id].weighted_value - parent.weighted_value
        )
    return contributions


def overdue_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed date's listings that have exceeded the saved model's forecast."""
    warehouse = Warehouse(spark, data_dir)
    is_latest = col("feed_date") == warehouse.latest("daily_feed", "feed_date")
    listings = get_latest_per_vehicle(warehouse.daily_listings().filter(is_latest))
    return rank_overdue(listings, warehouse.saved_model("gbt"))


def price_cut_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many days sooner each vehicle would sell after a 2%, 5% or 10% price cut."""
    warehouse = Warehouse(spark, data_dir)
    listings = get_latest_per_vehicle(warehouse.daily_listings().filter("price > 0"))
    return simulate_price_cuts(listings, warehouse.saved_model("gbt"))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature contributions, in days, to each vehicle's forecast."""
    warehouse = Warehouse(spark, data_dir)
    listings = get_latest_per_vehicle(warehouse.daily_listings())
    return feature_contributions(listings, warehouse.saved_model("gbt"))
