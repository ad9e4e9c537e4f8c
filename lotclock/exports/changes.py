"""Change feed between consecutive scoring runs, so consumers can load incrementally."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, when

from lotclock.operators.bounded import join_lookup
from lotclock.operators.reshape import explode_entries
from lotclock.sources.scores import RUN_KEY, get_active_forecasts
from lotclock.warehouse import Warehouse


def forecast_changes(score_log: DataFrame) -> DataFrame:
    """Find vehicles whose minimum forecast was added, removed or changed since a model's prior run.

    Each score is exploded into two rows: the new value for its own run and the old value for the
    next run. A single aggregation then pairs them, avoiding a self-join between runs.
    """
    forecasts = get_active_forecasts(score_log)
    run_window = Window.partitionBy("model_name").orderBy("run_date")
    adjacent_runs = {
        "run_before": lag("run_date").over(run_window),
        "run_after": lead("run_date").over(run_window),
    }
    runs = forecasts.select(*RUN_KEY).distinct().withColumns(adjacent_runs)

    run = col("run_date")
    days = col("predicted_days")
    columns = ("run_date", "previous_run_date", "old_days", "new_days")
    new_row = (run, col("run_before"), None, days)
    old_row = (col("run_after"), run, days, None)
    diff_rows = explode_entries(dict(zip(columns, row)) for row in (new_row, old_row))

    old, new = col("old_days"), col("new_days")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    keys = ["model_name", "run_date", "vehicle_id", "previous_run_date"]
    return (
        join_lookup(forecasts, runs, RUN_KEY)
        .select("model_name", "vehicle_id", diff_rows)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min(old).alias("old_days"), F.min(new).alias("new_days"))
        .filter(~old.eqNullSafe(new))
        .select(*keys, change_kind.alias("change_kind"), old, new)
    )


def prediction_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the forecasts that were added, removed or changed in each run of each model."""
    return forecast_changes(Warehouse(spark, data_dir).score_log())
