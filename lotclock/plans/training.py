"""Jobs that train a model on the sales history, save it and export predictions.

Each job opens all inputs before writing, so a missing input leaves existing output unchanged.
A rerun, even after an interruption, overwrites the model and the exports. Predicted dates are
relative to ``run_date``, and ``header`` defaults to the feed's first line. The train/test split is
configured by ``split_unit`` ('vehicle' or 'record'), ``train_percent`` and ``split_seed``.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, least

from lotclock.exports import formats
from lotclock.exports.files import verify_key_values, write_lines
from lotclock.fields import DAILY_FEATURES, DEFAULT_RUN_DATE, FEATURES
from lotclock.functions.dates import forecast_columns
from lotclock.functions.holdout import SplitConfig
from lotclock.models.assess import (
    Metrics,
    evaluate_by_split,
    split_train_test,
    assign_split,
)
from lotclock.models.learners import Boosting, Forest, Learner, train_on_cached
from lotclock.models.store import Model, save_model
from lotclock.operators import eligibility
from lotclock.operators.bounded import join_lookup
from lotclock.sources.active import read_active
from lotclock.sources.codes import DEFAULT_CODES, AllowedCodes
from lotclock.sources.feeds import HISTORY, Feed
from lotclock.storage.folders import require_disjoint_paths
from lotclock.storage.scratch import cached, make_scratch_folder
from lotclock.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Default hyperparameters for each job's learner.
BACKTEST_TREES = Boosting(n_trees=5, max_depth=3, step=0.001, min_leaf=3)
SCORING_TREES = Boosting(n_trees=5, max_depth=3, step=0.0001)
FOREST = Forest(n_trees=3, max_depth=3)


@dataclass(frozen=True)
class JobReport:
    """Model metrics for the 'train' and 'test' splits, and any export validation counts."""

    metrics: Mapping[str, Metrics]
    counts: Mapping[str, int] = field(default_factory=dict)


def gbt_backtest(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    model_path: str,
    run_date: date,
    n_trees: int = BACKTEST_TREES.n_trees,
    max_depth: int = BACKTEST_TREES.max_depth,
    step: float = BACKTEST_TREES.step,
    codes: AllowedCodes = DEFAULT_CODES,
    header: str | None = None,
    split_unit: str = SplitConfig.unit,
    train_percent: int = SplitConfig.train_percent,
    split_seed: int = SplitConfig.seed,
) -> JobReport:
    """Train a GBT model and export its holdout predictions as one JSON document per vehicle."""
    split = SplitConfig(split_unit, train_percent, split_seed)
    history = Feed.from_files(spark, history_path, HISTORY, header)
    require_disjoint_paths(spark, [history_path], [output_path, model_path])

    sales = assign_split(
        eligibility.SALES_OF_ANY_YEAR.prepare(history.records(), codes), split
    )
    learner = Boosting(n_trees, max_depth, step, BACKTEST_TREES.min_leaf)
    with _train_and_save(sales, learner, FEATURES, model_path) as (model, holdout):
        forecasts = _forecast(model, holdout, run_date)
        write_lines(
            formats.to_document_lines(forecasts, entry=formats.UPPER_CASE_ENTRY_FIELDS),
            output_path,
        )
    return JobReport(model.metrics)


def gbt_train_and_score(
    spark: SparkSession,
    history_path: str,
    active_path: str,
    output_path: str,
    model_path: str,
    run_date: date,
    n_trees: int = SCORING_TREES.n_trees,
    max_depth: int = SCORING_TREES.max_depth,
    step: float = SCORING_TREES.step,
    codes: AllowedCodes = DEFAULT_CODES,
    header: str | None = None,
    split_unit: str = SplitConfig.unit,
    train_percent: int = SplitConfig.train_percent,
    split_seed: int = SplitConfig.seed,
) -> JobReport:
    """Train a GBT model and export each active vehicle's predicted sale date as a JSON document.

    The model excludes page-view features, so it can also score the daily feed.
    """
    split = SplitConfig(split_unit, train_percent, split_seed)
    history = Feed.from_files(spark, history_path, HISTORY, header)
    active = eligibility.ACTIVE_LISTINGS.prepare(read_active(spark, active_path), codes)
    require_disjoint_paths(
        spark, [history_path, active_path], [output_path, model_path]
    )

    sales = assign_split(eligibility.SALES.prepare(history.records(), codes), split)
    learner = Boosting(n_trees, max_depth, step)
    with _train_and_save(sales, learner, DAILY_FEATURES, model_path) as (model, _):
        write_lines(
            formats.to_document_lines(_forecast(model, active, run_date)), output_path
        )
    return JobReport(model.metrics)


def forest_train_and_score(
    spark: SparkSession,
    history_path: str,
    active_path: str,
    holdout_output_path: str,
    active_output_path: str,
    model_path: str,
    run_date: date,
    n_trees: int = FOREST.n_trees,
    max_depth: int = FOREST.max_depth,
    key_prefix: str = formats.KEY_PREFIX,
    codes: AllowedCodes = DEFAULT_CODES,
    header: str | None = None,
    split_unit: str = SplitConfig.unit,
    train_percent: int = SplitConfig.train_percent,
    split_seed: int = SplitConfig.seed,
    ordered: bool = False,
) -> JobReport:
    """Train a random forest and export holdout and active predictions as key/value files.

    Listings with missing numeric values are dropped rather than imputed. If ``ordered`` is set,
    each export is sorted by ascending vehicle id.
    """
    split = SplitConfig(split_unit, train_percent, split_seed)
    history = Feed.from_files(spark, history_path, HISTORY, header)
    active = eligibility.COMPLETE_ACTIVE_LISTINGS.prepare(
        read_active(spark, active_path), codes
    )
    output_paths = [holdout_output_path, active_output_path, model_path]
    require_disjoint_paths(spark, [history_path, active_path], output_paths)

    sales = assign_split(
        eligibility.COMPLETE_SALES.prepare(history.records(), codes), split
    )
    with _train_and_save(sales, Forest(n_trees, max_depth), FEATURES, model_path) as (
        model,
        holdout,
    ):
        for listings, entry_fields, path in (
            (holdout, formats.LABELLED_ENTRY_FIELDS, holdout_output_path),
            (active, formats.ENTRY_FIELDS, active_output_path),
        ):
            forecasts = _forecast(model, listings, run_date)
            write_lines(
                formats.to_key_value_lines(
                    forecasts, (), entry_fields, key_prefix, ordered
                ),
                path,
            )
    return JobReport(model.metrics, verify_key_values(active, active_output_path))


def row_split_backtest_job(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    split_unit: str = "record",
    train_percent: int = SplitConfig.train_percent,
    split_seed: int = SplitConfig.seed,
) -> DataFrame:
    """Backtest a GBT model on a row-level split and flag train/test leakage.

    A test record is flagged if its vehicle also appears in the training set. The model and its
    metrics are saved to ``model`` under ``path``, and the test predictions to ``documents``.
    """
    path = path or make_scratch_folder(spark, "row-split-backtest")
    sales = Warehouse(spark, data_dir).sales(eligibility.SALES_OF_ANY_YEAR)
    split = SplitConfig(split_unit, train_percent, split_seed)
    sales = split.assign(sales.select("line_id", "vehicle_id", *FEATURES, "days"))
    with _train_and_save(sales, BACKTEST_TREES, FEATURES, f"{path}/model") as (
        model,
        holdout,
    ):
        forecasts = _forecast(model, holdout, run_date)
        write_lines(formats.to_document_lines(forecasts), f"{path}/documents")
        split_flags = (bool_or(col("side") == name) for name in ("train", "test"))
        overlap = sales.groupBy("vehicle_id").agg(least(*split_flags).alias("shared"))
        is_leaked = expr("side = 'test' AND shared IS TRUE").alias("leaked")
        flagged = join_lookup(
            model.ensemble.score(sales), overlap.filter("shared"), ["vehicle_id"]
        )
    return flagged.select(
        "line_id", "vehicle_id", "days", "side", is_leaked, "prediction"
    )


@contextmanager
def _train_and_save(
    sales: DataFrame, learner: Learner, features: Sequence[str], model_path: str
) -> Iterator[tuple[Model, DataFrame]]:
    """Train, evaluate and save a model. Yield it with the test split, cached to avoid reparsing."""
    with cached(sales) as cached_sales:
        train_df, test_df = split_train_test(cached_sales)
        model = train_on_cached(train_df, learner, features)
        model = replace(model, metrics=evaluate_by_split(cached_sales, model.ensemble))
        logger.info("test metrics: %s", model.metrics["test"])
        save_model(sales.sparkSession, model, model_path)
        yield model, test_df


def _forecast(model: Model, listings: DataFrame, run_date: date) -> DataFrame:
    return model.ensemble.score(listings).withColumns(forecast_columns(run_date))
