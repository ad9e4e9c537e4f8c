"""Filters for the score log, which records the predictions of every scoring run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lotclock.functions.dates import forecast_columns
from lotclock.operators.eligibility import days_in_range

# The columns that identify one model's scoring run.
RUN_KEY = ("run_date", "model_name")

# A prediction is invalid if it is null, NaN or exceeds this limit in absolute value.
MAX_PREDICTION_DAYS = 10_000


def is_valid_prediction() -> Column:
    """Return a boolean column, never null, indicating whether the prediction is valid."""
    prediction = col("prediction")
    return prediction.isNotNull() & prediction.between(
        -MAX_PREDICTION_DAYS, MAX_PREDICTION_DAYS
    )


def labelled_scores(score_log: DataFrame) -> DataFrame:
    """Return valid predictions whose label (actual days on sale) is present and in range."""
    return score_log.filter(is_valid_prediction() & days_in_range())


def holdout_scores(score_log: DataFrame) -> DataFrame:
    """Return the labelled scores from each run's test set."""
    return labelled_scores(score_log).filter(col("split") == "test")


def get_active_forecasts(score_log: DataFrame) -> DataFrame:
    """Return valid predictions for active listings, adding whole-day forecasts and their dates."""
    return score_log.filter(
        is_valid_prediction() & (col("split") == "active")
    ).withColumns(forecast_columns())
