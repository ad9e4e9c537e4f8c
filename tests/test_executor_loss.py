"""Test that results are unchanged when all data held by executors is lost mid-job."""

from unittest import mock

import pytest

from lotclock.evaluation.accuracy import prediction_calibration
from lotclock.features.price_ratio import price_ratio_feature
from lotclock.models.learners import Forest, training_set
from lotclock.streaming.alerts import stream_forecast_alerts
from lotclock.warehouse import Warehouse
from tests.support import as_if_large, assert_matches_sql, simulate_executor_loss


@pytest.mark.parametrize(
    "query", [prediction_calibration, price_ratio_feature, stream_forecast_alerts]
)
def test_query_tolerates_executor_loss_after_each_checkpoint(spark, awkward_dir, query):
    df_class = type(spark.range(0))

    def checkpoint_with_loss(df, checkpoint=df_class.checkpoint):
        checkpointed_df = checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    with as_if_large(spark), mock.patch.object(
        df_class, "checkpoint", checkpoint_with_loss
    ):
        assert_matches_sql(query(spark, awkward_dir), query, awkward_dir)


def test_forest_sampling_is_deterministic_after_executor_loss(spark, medium_dir):
    with training_set(Warehouse(spark, medium_dir).train_sales()) as train_set:
        before = train_set.fit(Forest(n_trees=3, max_depth=3))
        simulate_executor_loss(spark)
        assert train_set.fit(Forest(n_trees=3, max_depth=3)).ensemble == before.ensemble
