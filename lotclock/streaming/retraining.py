"""Score the daily stream while a second stream retrains the model.

The two streams share only a model registry. The trainer promotes a version when it outperforms
the serving one, and the scorer looks up the serving version at the start of every batch. Scoring
therefore never blocks on retraining, and every forecast records the version that produced it.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from lotclock.errors import ModelError
from lotclock.fields import DAILY_FEATURES
from lotclock.functions.dates import predicted_date, truncate_to_days
from lotclock.models.learners import Learner
from lotclock.models.store import ModelRegistry
from lotclock.operators.eligibility import DAILY_LISTINGS
from lotclock.plans.promotion import CANDIDATE_LEARNER, challenge
from lotclock.sources.codes import DEFAULT_CODES, AllowedCodes
from lotclock.sources.feeds import DAILY, HISTORY
from lotclock.storage import files
from lotclock.storage.tables import AppendTable
from lotclock.streaming.feeds import read_record_stream
from lotclock.streaming.job import StreamJob
from lotclock.streaming.training_table import TrainingTable
from lotclock.warehouse import Warehouse


class Retrainer(TrainingTable):
    """Appends to the training table and trains a challenger once growth exceeds ``min_growth``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: ModelRegistry,
        learner: Learner,
        min_growth: float,
        codes: AllowedCodes,
    ):
        super().__init__(spark, folder, codes)
        self.registry = registry
        self.learner = learner
        self.min_growth = min_growth

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        state_path = f"{self.folder}/tally.json"
        state = files.read_json(self.spark, state_path) or {
            "n_records": 0,
            "trained_on": 0,
        }
        if state.get("batch_id") == batch_id:
            return
        state["n_records"] += (
            self.sales.read_batch(batch_id).filter("side = 'train'").count()
        )
        if state["n_records"] > state["trained_on"] * (1 + self.min_growth):
            challenge(self.registry, self.read(), self.learner)
            state["trained_on"] = state["n_records"]
        files.write_json(self.spark, state_path, {**state, "batch_id": batch_id})


class LiveScorer(StreamJob):
    """Scores the daily stream with the model version that is serving at the start of each batch."""

    SCHEMA = """
        line_id bigint, vehicle_id string, feed_date date, model_version int, pred_days int,
        predicted_date date
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: ModelRegistry,
        codes: AllowedCodes,
    ):
        super().__init__(spark, folder)
        self.registry = registry
        self.codes = codes
        self.forecasts = AppendTable(
            spark, f"{folder}/forecasts", self.SCHEMA, "feed_date"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        listings = DAILY_LISTINGS.prepare(stream, self.codes)
        return listings.select("line_id", "vehicle_id", "feed_date", *DAILY_FEATURES)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        version = self.registry.serving_version()
        scored = self.registry.load(version).ensemble.score(batch)
        forecasts = scored.select(
            "line_id",
            "vehicle_id",
            "feed_date",
            lit(version).alias("model_version"),
            truncate_to_days().alias("pred_days"),
            predicted_date("feed_date", truncate_to_days()).alias("predicted_date"),
        )
        self.forecasts.append(forecasts, batch_id)

    def read(self) -> DataFrame:
        return self.forecasts.read()


class ForecastService:
    """Manages a trainer, a scorer and their shared model registry under one folder.

    The trainer refits whenever the training split grows by more than the fraction ``min_growth``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        learner: Learner = CANDIDATE_LEARNER,
        min_growth: float = 0.05,
        codes: AllowedCodes = DEFAULT_CODES,
    ):
        self.registry = ModelRegistry(spark, f"{folder}/registry")
        self.scorer = LiveScorer(spark, f"{folder}/scorer", self.registry, codes)
        self.trainer = Retrainer(
            spark, f"{folder}/trainer", self.registry, learner, min_growth, codes
        )

    @contextmanager
    def running(
        self, history: DataFrame, daily: DataFrame, interval: str = "1 minute"
    ) -> Iterator[tuple[StreamingQuery, StreamingQuery]]:
        """Start the training and scoring queries, and stop them when the context exits.

        Scoring blocks only on a cold start, until a model is trained on the available history.
        """
        with ExitStack() as stack:
            with _scheduler_pool(history.sparkSession, "retraining"):
                training_query = self.trainer.start(history, interval)
            stack.callback(training_query.stop)
            if self.registry.serving_version() is None:
                training_query.processAllAvailable()
            if self.registry.serving_version() is None:
                raise ModelError(
                    "no model serves, and there are no eligible sales to train one"
                )
            scoring_query = self.scorer.start(daily, interval)
            stack.callback(scoring_query.stop)
            yield training_query, scoring_query


@contextmanager
def _scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Start queries in pool ``name`` so that, under fair scheduling, they can't starve others."""
    sc = spark.sparkContext
    pool_property = "spark.scheduler.pool"
    previous_pool = sc.getLocalProperty(pool_property)
    sc.setLocalProperty(pool_property, name)
    try:
        yield
    finally:
        sc.setLocalProperty(pool_property, previous_pool)


def serve_forecasts(
    spark: SparkSession,
    data_dir: str,
    path: str,
    interval: str = "1 minute",
    history_header: str | None = None,
    daily_header: str | None = None,
) -> None:
    """Continuously score the daily feed and retrain on new sales until either query stops."""
    warehouse = Warehouse(spark, data_dir)
    service = ForecastService(spark, path, codes=warehouse.codes)
    history = read_record_stream(warehouse, HISTORY, path, history_header)
    daily = read_record_stream(warehouse, DAILY, path, daily_header)
    with service.running(history, daily, interval) as queries:
        while not any(query.awaitTermination(timeout=1) for query in queries):
            continue
