"""Export trained trees as a flat node table for inspection and downstream systems."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from lotclock.errors import ExportError
from lotclock.models.assess import split_train_test, assign_split
from lotclock.models.ensemble import MAX_NODES, TreeEnsemble, ensembles_from_table
from lotclock.models.learners import Boosting, train_on_cached
from lotclock.operators.bounded import collect_bounded, create_local_df
from lotclock.operators.eligibility import SALES_OF_ANY_YEAR
from lotclock.sources import schemas
from lotclock.storage.folders import overwrite_folder
from lotclock.storage.scratch import cached, make_scratch_folder
from lotclock.warehouse import Warehouse

SCHEMA = f"{schemas.SAVED_TREES}, n_records bigint"
PUBLISHED_TREES = Boosting(n_trees=5, max_depth=3, step=0.001, min_leaf=3)


def build_node_table(name: str, model: TreeEnsemble, sales: DataFrame) -> DataFrame:
    """Return the model's nodes in the saved-trees schema, with the count of sales reaching each."""
    leaf_counts = (
        model.with_leaves(sales)
        .select(posexplode("leaves"))
        .groupBy("pos", "col")
        .count()
    )
    node_counts = Counter()
    for tree_idx, leaf_no, n_sales in collect_bounded(leaf_counts, MAX_NODES, "leaves"):
        node_counts.update(
            {
                (tree_idx, leaf_no >> shift): n_sales
                for shift in range(leaf_no.bit_length())
            }
        )
    rows = [
        (
            name,
            tree_no,
            node_no,
            feature,
            category,
            threshold,
            value,
            weight,
            node_counts[tree_idx, node_no],
        )
        for tree_idx, (tree_no, tree) in enumerate(model.numbered().items())
        for node_no, (value, weight, feature, category, threshold) in sorted(
            tree.items()
        )
    ]
    return create_local_df(sales.sparkSession, rows, SCHEMA)


def verify_same_scores(
    fitted: TreeEnsemble, loaded: TreeEnsemble, sales: DataFrame
) -> None:
    """Raise ``ExportError`` if the two models' predictions differ for any sale."""
    scored = loaded.score(fitted.score(sales, "fitted"), "loaded")
    if n_mismatches := scored.filter("fitted IS DISTINCT FROM loaded").count():
        raise ExportError(
            f"the written trees score {n_mismatches:,} sales unlike the fitted model"
        )


def export_trained_trees(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Train boosted trees and export them as a drop-in replacement for the saved-trees table."""
    path = path or make_scratch_folder(spark, "trained-trees")
    with cached(
        assign_split(Warehouse(spark, data_dir).sales(SALES_OF_ANY_YEAR))
    ) as sales:
        train_df, test_df = split_train_test(sales)
        fitted = train_on_cached(train_df, PUBLISHED_TREES).ensemble
        overwrite_folder(
            build_node_table(PUBLISHED_TREES.name, fitted, train_df).coalesce(1), path
        )
        exported = spark.read.schema(SCHEMA).parquet(path)
        verify_same_scores(
            fitted, ensembles_from_table(exported)[PUBLISHED_TREES.name], test_df
        )
    return exported
