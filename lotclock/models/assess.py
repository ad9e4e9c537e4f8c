"""Model evaluation on labelled sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from lotclock.fields import FEATURES
from lotclock.functions.holdout import SplitConfig
from lotclock.functions.metrics import regression_metrics
from lotclock.models.ensemble import ROOT_NODE_ID, Node, TreeEnsemble

# Keys: ``n_rows``, ``mse``, ``rmse``, ``mae`` and ``r2``. The last four are None for empty input.
Metrics = dict[str, float | None]


def assign_split(sales: DataFrame, split: SplitConfig = SplitConfig()) -> DataFrame:
    """Select the training and evaluation columns and add the split (``side``). Worth caching."""
    return split.assign(sales.select("vehicle_id", *FEATURES, "days"))


def split_train_test(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sales into train and test sets on the ``side`` column."""
    return sales.filter("side = 'train'"), sales.filter("side = 'test'")


def constant_model(days: float) -> TreeEnsemble:
    """Build a model that predicts ``days`` for every listing."""
    return TreeEnsemble.of([{ROOT_NODE_ID: Node(days)}])


def evaluate_models(sales: DataFrame, models: Sequence[TreeEnsemble]) -> list[Metrics]:
    """Compute metrics for each model's untruncated predictions in a single pass over ``sales``."""
    pred_cols = [f"_prediction_{i}" for i in range(len(models))]
    for name, model in zip(pred_cols, models):
        sales = model.score(sales, name)
    summary = sales.agg(
        *(struct(*regression_metrics(name)).alias(name) for name in pred_cols)
    )
    return [metrics.asDict() for metrics in summary.first()]


def evaluate_by_split(sales: DataFrame, model: TreeEnsemble) -> dict[str, Metrics]:
    """Compute a model's metrics on the 'train' and 'test' splits in a single pass."""
    empty_metrics = {"n_rows": 0, "mse": None, "rmse": None, "mae": None, "r2": None}
    summary = model.score(sales).groupBy("side").agg(struct(*regression_metrics()))
    metrics_by_split = {name: metrics.asDict() for name, metrics in summary.collect()}
    return {
        name: metrics_by_split.get(name, empty_metrics) for name in ("train", "test")
    }
