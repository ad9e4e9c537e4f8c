"""Report the decision rule and sales statistics for each tree leaf."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
)

from lotclock.fields import CATEGORIES
from lotclock.functions.holdout import is_train_vehicle
from lotclock.functions.metrics import error
from lotclock.models.ensemble import Tree, TreeEnsemble, path_to_node
from lotclock.operators.bounded import create_local_df
from lotclock.operators.reshape import explode_entries
from lotclock.warehouse import Warehouse

LEAF_KEY = ["model_name", "tree_no", "node_no"]


def describe_leaves(sales: DataFrame, models: Mapping[str, TreeEnsemble]) -> DataFrame:
    """Return one row per non-empty leaf, with its rule and the ensemble's bias on its sales.

    A leaf with many sales and a large bias identifies listings that the model predicts poorly.
    """
    model_outputs = []
    for i, (name, model) in enumerate(models.items()):
        prediction_col = f"_prediction_{i}"
        leaves_col = f"_leaves_{i}"
        sales = model.with_leaves(model.score(sales, prediction_col), leaves_col)
        leaf_by_tree = map_from_arrays(lit(list(model.numbered())), leaves_col)
        model_outputs.append(
            {
                "model_name": name,
                "prediction": col(prediction_col),
                "leaves": leaf_by_tree,
            }
        )
    leaf_stats = (
        sales.select("days", explode_entries(model_outputs))
        .select("*", explode("leaves").alias("tree_no", "node_no"))
        .groupBy(*LEAF_KEY)
        .agg(
            count("*").alias("n_sales"),
            avg("days").alias("mean_days"),
            avg(error()).alias("bias"),
        )
    )

    nodes = [
        (
            name,
            tree_no,
            node_no,
            format_decision_rule(tree, node_no),
            node.weighted_value,
        )
        for name, model in models.items()
        for tree_no, tree in model.numbered().items()
        for node_no, node in tree.items()
    ]
    # Safe to broadcast: there is one row per node, and the models already fit in memory.
    schema = (
        "model_name string, tree_no int, node_no int, rule string, adds_days double"
    )
    return broadcast(create_local_df(sales.sparkSession, nodes, schema)).join(
        leaf_stats, LEAF_KEY
    )


def format_decision_rule(tree: Tree, node_no: int) -> str:
    """Format a node's decision path, such as ``price <= 27895.0 and trim_id != '7662'``."""
    conditions = []
    for parent, child_no in path_to_node(tree, node_no):
        is_left = child_no % 2 == 0
        if parent.feature in CATEGORIES and parent.category is not None:
            escaped = parent.category.replace("'", "''")
            conditions.append(
                f"{parent.feature} {'=' if is_left else '!='} '{escaped}'"
            )
        elif parent.feature not in CATEGORIES and parent.threshold is not None:
            conditions.append(
                f"{parent.feature} {'<=' if is_left else '>'} {parent.threshold}"
            )
    return " and ".join(conditions)


def saved_model_leaf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pretrained models' leaf rules and their performance on the holdout set."""
    warehouse = Warehouse(spark, data_dir)
    return describe_leaves(
        warehouse.sales().filter(~is_train_vehicle()), warehouse.saved_models()
    )
