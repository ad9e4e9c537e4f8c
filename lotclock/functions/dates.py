"""Convert raw predictions to user-facing day counts and calendar dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    floor,
    lit,
    unix_date,
    unix_seconds,
    when,
)

from lotclock.fields import MAX_DAYS, MIN_DAYS

_SECONDS_PER_DAY = 24 * 60 * 60


def truncate_to_days(prediction_col: str = "prediction") -> Column:
    """Truncate a prediction toward zero, without rounding or clamping; null if the cast fails."""
    return col(prediction_col).try_cast("int")


def predicted_date(start: str | date, days: str | Column = "predicted_days") -> Column:
    """Add ``days`` calendar days to ``start``, which is a date or the name of a date column."""
    return date_add(lit(start) if isinstance(start, date) else start, days)


def forecast_columns(start: str | date = "run_date") -> dict[str, Column]:
    """Derive ``predicted_days`` and ``predicted_date`` from ``prediction``, for ``withColumns``.

    Days are counted from ``start``; the time a listing has already been on sale isn't subtracted.
    """
    days = truncate_to_days()
    return {"predicted_days": days, "predicted_date": predicted_date(start, days)}


def clamp_days(days: Column) -> Column:
    """Clamp ``days`` to the valid label range, preserving nulls."""
    return (
        when(days < MIN_DAYS, MIN_DAYS).when(days > MAX_DAYS, MAX_DAYS).otherwise(days)
    )


def days_late(landed_at: Column, feed_date: Column) -> Column:
    """Count days from the feed date to the UTC arrival date, regardless of session time zone."""
    arrival_day = floor(unix_seconds(landed_at) / _SECONDS_PER_DAY)
    return (arrival_day - unix_date(feed_date)).cast("int")
