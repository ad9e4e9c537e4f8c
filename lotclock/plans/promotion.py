"""Champion/challenger retraining: promote a new model only if it outperforms the serving one."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lotclock.fields import DAILY_FEATURES
from lotclock.models.assess import (
    Metrics,
    evaluate_models,
    split_train_test,
    assign_split,
)
from lotclock.models.learners import Boosting, Learner, train_on_cached
from lotclock.models.store import Model, ModelRegistry
from lotclock.operators.bounded import create_local_df
from lotclock.storage.scratch import cached, make_scratch_folder
from lotclock.warehouse import Warehouse

CANDIDATE_LEARNER = Boosting(n_trees=20, max_depth=3, step=0.1)


@dataclass(frozen=True)
class ChallengerResult:
    """Holdout metrics for a candidate and the incumbent (if any), with the promotion outcome."""

    version: int
    candidate: Metrics
    incumbent: Metrics | None
    promoted: bool


def challenge(
    registry: ModelRegistry, sales: DataFrame, learner: Learner = CANDIDATE_LEARNER
) -> ChallengerResult:
    """Train and register a candidate, and promote it if its holdout RMSE is strictly lower.

    The candidate excludes page-view features so that it can score the daily feed. The first model
    in a registry is always promoted.
    """
    serving_version = registry.serving_version()
    baselines = (
        [] if serving_version is None else [registry.load(serving_version).ensemble]
    )
    with cached(assign_split(sales)) as cached_sales:
        train_df, test_df = split_train_test(cached_sales)
        model = train_on_cached(train_df, learner, DAILY_FEATURES)
        metrics, *baseline_metrics = evaluate_models(
            test_df, [model.ensemble, *baselines]
        )

    version = registry.add(replace(model, metrics={"test": metrics}))
    promoted = all(
        baseline["n_rows"] and metrics["rmse"] < baseline["rmse"]
        for baseline in baseline_metrics
    )
    if promoted:
        registry.promote(version)
    return ChallengerResult(
        version, metrics, baseline_metrics[0] if baseline_metrics else None, promoted
    )


def retrain_and_promote_model(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Retrain on the current history and promote the candidate if it beats the serving model.

    Uses the registry at ``path``. A new registry is seeded with the warehouse's saved GBT model.
    """
    warehouse = Warehouse(spark, data_dir)
    registry = ModelRegistry(spark, path or make_scratch_folder(spark, "registry"))
    if registry.serving_version() is None:
        registry.promote(registry.add(Model(warehouse.saved_model("gbt"))))

    result = challenge(registry, warehouse.sales())
    rows = [
        (
            role,
            metrics["n_rows"],
            result.incumbent["rmse"],
            metrics["rmse"],
            metrics["mae"],
            is_serving,
        )
        for role, metrics, is_serving in (
            ("saved", result.incumbent, not result.promoted),
            ("candidate", result.candidate, result.promoted),
        )
    ]
    schema = """
        model_role string, n_test bigint, saved_rmse double, rmse double, mae double,
        serving boolean
    """
    return create_local_df(spark, rows, schema)
