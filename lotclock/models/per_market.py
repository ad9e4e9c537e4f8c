"""Small per-market regression trees, with a shared fallback for markets with too few sales.

Training markets sequentially would launch several Spark jobs per market, and training each in a
single task would fail on the largest. All trees are therefore trained together, level by level:
one aggregation finds the best split for each active node, and one join routes sales to child nodes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log10,
    when,
    zeroifnull,
)

from lotclock.errors import ModelError
from lotclock.features.splits import candidate_splits
from lotclock.fields import FEATURES, MEASURES
from lotclock.functions.holdout import is_train_vehicle
from lotclock.models.ensemble import ROOT_NODE_ID, TreeEnsemble, ensembles_from_table
from lotclock.operators.bounded import broadcast_if_small
from lotclock.operators.reshape import (
    compute_once,
    keep_greatest,
    explode_entries,
    union_all,
)
from lotclock.sources import schemas
from lotclock.storage.folders import overwrite_folder
from lotclock.storage.scratch import cached, checkpoint, make_scratch_folder
from lotclock.warehouse import Warehouse

SHARED_MODEL_NAME = "shared"
MARKET_PREFIX = "market:"
TREE_FEATURES = tuple(name for name in FEATURES if name != "dma_code")
NODE_KEY = ["model_name", "node_no"]
SPLIT_COLUMNS = ["feature", "category", "threshold"]


def fit_market_trees(
    sales: DataFrame, min_sales: int = 200, max_depth: int = 3, min_leaf: int = 20
) -> DataFrame:
    """Fit the shared and per-market trees and return their nodes in the saved-trees schema."""
    rounded = sales.withColumns(
        {name: _round_up_to_threshold(col(name)) for name in MEASURES}
    )
    with cached(rounded.select(*FEATURES, "days")) as train_df:
        assigned = train_df.withColumn(
            "model_name", explode(array(_market_model_name(), lit(SHARED_MODEL_NAME)))
        )
        roots = checkpoint(
            assigned.groupBy("model_name")
            .agg(count("*").alias("n"), avg("days").alias("node_value"))
            .filter((col("n") >= min_sales) | (col("model_name") == SHARED_MODEL_NAME))
            .select("model_name", lit(ROOT_NODE_ID).alias("node_no"), "node_value")
        )

        routed, levels = (
            assigned.join(broadcast_if_small(roots.select(*NODE_KEY)), "model_name"),
            [],
        )
        for depth in range(max_depth):
            if levels:
                rerouted = _route_to_children(routed, broadcast_if_small(levels[-1]))
                routed = rerouted.filter(col("node_no") >= 2**depth)
            levels.append(checkpoint(_find_best_splits(routed, min_leaf)))

    splits = union_all(levels)
    children = explode_entries(
        {"node_no": 2 * col("node_no") + offset, "node_value": col(mean_col)}
        for offset, mean_col in enumerate(["left_mean", "right_mean"])
    )
    partial_nodes = union_all(
        [
            roots,
            splits.select("model_name", children),
            splits.select(*NODE_KEY, *SPLIT_COLUMNS),
        ]
    )
    nodes = partial_nodes.groupBy(*NODE_KEY).agg(
        *(F.max(name).alias(name) for name in (*SPLIT_COLUMNS, "node_value"))
    )
    return nodes.withColumns({"tree_no": lit(0), "tree_weight": lit(1.0)})


def score_by_market(listings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``model_scope``, using the market's tree or the shared fallback."""
    max_node_no = nodes.agg(F.max("node_no")).first()[0] or ROOT_NODE_ID
    nodes = broadcast_if_small(nodes)

    model_names = nodes.filter(col("node_no") == ROOT_NODE_ID).select(
        col("model_name").alias("_own")
    )
    routed = listings.join(
        model_names, _market_model_name() == col("_own"), "left"
    ).withColumns(
        {
            "model_name": coalesce("_own", lit(SHARED_MODEL_NAME)),
            "node_no": lit(ROOT_NODE_ID),
        }
    )
    for _ in range(max_node_no.bit_length() - 1):
        routed = _route_to_children(routed, nodes)
    return routed.join(nodes.select(*NODE_KEY, "node_value"), NODE_KEY, "left").select(
        *listings.columns,
        when(isnull("_own"), SHARED_MODEL_NAME)
        .otherwise("market")
        .alias("model_scope"),
        col("node_value").alias("prediction"),
    )


def save_market_trees(nodes: DataFrame, path: str) -> None:
    """Write all trees, sorted by market to enable data skipping when loading a single market."""
    overwrite_folder(
        nodes.repartition("model_name").sortWithinPartitions(*NODE_KEY), path
    )


def load_market_trees(spark: SparkSession, path: str) -> DataFrame:
    """Read the nodes of all saved trees."""
    return spark.read.schema(schemas.SAVED_TREES).parquet(path)


def load_market_model(spark: SparkSession, path: str, dma_code: str) -> TreeEnsemble:
    """Load a market's model, falling back to the shared model if it has none."""
    model_name = MARKET_PREFIX + dma_code
    nodes = load_market_trees(spark, path).filter(
        col("model_name").isin(model_name, SHARED_MODEL_NAME)
    )
    models = ensembles_from_table(nodes)
    if not models:
        raise ModelError(f"no market models found at {path}")
    return models.get(model_name) or models[SHARED_MODEL_NAME]


def _market_model_name() -> Column:
    return concat(lit(MARKET_PREFIX), "dma_code")


def _round_up_to_threshold(measure: Column) -> Column:
    """Round up to an integer with two significant digits, such as 27,895 to 28,000.

    The rounded values are the candidate split thresholds, which limits the aggregates per node.
    """
    unit = F.pow(10, greatest(floor(log10(F.abs(measure))) - 1, lit(0)))
    return ceil(measure / unit) * unit


def _find_best_splits(df: DataFrame, min_leaf: int) -> DataFrame:
    candidates = candidate_splits(df, TREE_FEATURES, min_leaf, by=NODE_KEY).filter(
        "gain > 0"
    )
    return keep_greatest(
        candidates.withColumnRenamed("feature_name", "feature"), NODE_KEY, ["gain"]
    )


def _route_to_children(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Route each row to the child selected by its node's split. Rows at leaves are unchanged."""
    goes_left = coalesce(
        *(
            when(col("feature") == name, _split_condition(name))
            for name in TREE_FEATURES
        )
    )
    child = 2 * col("node_no") + when(goes_left, 0).otherwise(1)
    next_node = when(isnull("feature"), col("node_no")).otherwise(child)
    with_splits = df.join(nodes.select(*NODE_KEY, *SPLIT_COLUMNS), NODE_KEY, "left")
    routed = compute_once(with_splits, {"_next": next_node}).drop(
        "node_no", *SPLIT_COLUMNS
    )
    return routed.withColumnRenamed("_next", "node_no")


def _split_condition(feature: str) -> Column:
    if feature in MEASURES:
        return zeroifnull(feature) <= col("threshold")
    return col(feature) == col("category")


def per_market_models(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Fit the per-market trees, save them to ``path``, and score the holdout set."""
    path = path or make_scratch_folder(spark, "market-models")
    sales = Warehouse(spark, data_dir).sales()
    save_market_trees(fit_market_trees(sales.filter(is_train_vehicle())), path)
    scored = score_by_market(
        sales.filter(~is_train_vehicle()), load_market_trees(spark, path)
    )
    return scored.select("line_id", "dma_code", "model_scope", "days", "prediction")
