"""Paired model comparison, holdout leakage checks and confidence intervals for test error.

Rows of the same vehicle aren't independent, so these reports first aggregate the log by vehicle.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    percentile,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lotclock.functions.metrics import error, mae
from lotclock.operators.eligibility import days_in_range
from lotclock.sources.scores import RUN_KEY, holdout_scores, is_valid_prediction
from lotclock.warehouse import Warehouse

# Gains below this threshold are treated as rounding error rather than an improvement.
MIN_GAIN = 1e-6

# Floating-point summation order varies between runs. Round to this precision for reproducibility.
REPEATABLE_DECIMALS = 9


def paired_comparison(
    score_log: DataFrame, champion: str = "champion", challenger: str = "challenger"
) -> DataFrame:
    """Compute each model's MAE and the challenger's gain per run, on test vehicles both scored."""
    mae_by_role = {
        role: mae(when(col("model_name") == name, error())).alias(role)
        for role, name in (("champion", champion), ("challenger", challenger))
    }
    pairs = (
        holdout_scores(score_log)
        .groupBy("run_date", "vehicle_id")
        .agg(*mae_by_role.values())
        .dropna()
    )
    gain = col("champion") - col("challenger")
    return pairs.groupBy("run_date").agg(
        F.count("*").alias("n_pairs"),
        *(avg(role).alias(f"{role}_mae") for role in mae_by_role),
        avg(gain).alias("mean_gain"),
        (stddev_samp(gain) / sqrt(F.count("*"))).alias("gain_std_error"),
        count_if(gain > MIN_GAIN).alias("n_challenger_better"),
    )


def holdout_leakage(score_log: DataFrame) -> DataFrame:
    """Count test scores of vehicles seen in training and compute their RMSE, per run and model."""
    is_valid_test = (col("split") == "test") & is_valid_prediction() & days_in_range()
    is_train = col("split") == "train"
    vehicles = (
        score_log.filter(is_valid_test | is_train)
        .groupBy(*RUN_KEY, "vehicle_id")
        .agg(
            bool_or(is_train).alias("leaked"),
            count_if(is_valid_test).alias("n"),
            F.sum(when(is_valid_test, error() ** 2)).alias("squares"),
        )
        .filter("n > 0")
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)))

    is_leaked = col("leaked")
    return vehicles.groupBy(*RUN_KEY).agg(
        F.sum("n").alias("n_test"),
        zeroifnull(sum_if("n", is_leaked)).alias("n_leaked"),
        count_if(is_leaked).alias("n_leaked_vehicles"),
        sqrt(sum_if("squares", is_leaked) / sum_if("n", is_leaked)).alias(
            "rmse_leaked"
        ),
        sqrt(sum_if("squares", ~is_leaked) / sum_if("n", ~is_leaked)).alias(
            "rmse_clean"
        ),
    )


def bootstrap_interval(
    score_log: DataFrame, n_resamples: int = 256, seed: int = 42
) -> DataFrame:
    """Compute the mean per-vehicle test MAE and its 95% confidence interval, per run and model.

    Uses the Poisson bootstrap: sampling n vehicles with replacement would require collecting them,
    so each vehicle gets a Poisson(1) weight in each resample instead. Weights are derived from a
    hash of the vehicle and resample, so they are deterministic across reruns and task retries.
    """
    vehicles = (
        holdout_scores(score_log)
        .groupBy(*RUN_KEY, "vehicle_id")
        .agg(mae(error()).alias("error"))
    )
    # Sample 0 includes every vehicle exactly once and provides the point estimate.
    is_original = col("sample_no") == 0
    weight = when(is_original, 1).otherwise(
        _poisson_from_hash(xxhash64("vehicle_hash", "sample_no"))
    )
    samples = (
        vehicles.withColumn("vehicle_hash", xxhash64(lit(seed), "vehicle_id"))
        .withColumn("sample_no", explode(sequence(lit(0), lit(n_resamples))))
        .withColumn("copies", weight)
        .groupBy(*RUN_KEY, "sample_no")
        .agg(
            F.sum("copies").alias("n"),
            F.sum(col("copies") * col("error")).alias("total"),
        )
    )
    sample_mae = try_divide("total", "n")
    metrics = {
        "mae": F.max(when(is_original, sample_mae)),
        "mae_low": percentile(when(~is_original, sample_mae), 0.025),
        "mae_high": percentile(when(~is_original, sample_mae), 0.975),
    }
    return samples.groupBy(*RUN_KEY).agg(
        F.max(when(is_original, col("n"))).alias("n_vehicles"),
        *(
            F.round(value, REPEATABLE_DECIMALS).alias(name)
            for name, value in metrics.items()
        ),
    )


def _poisson_from_hash(hash_value: Column, max_count: int = 12) -> Column:
    """Map a uniformly distributed 64-bit integer to a Poisson(1) count."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(max_count))
    thresholds = [int(probability * 2**64) - 2**63 for probability in cdf]
    count = when(hash_value < thresholds[0], 0)
    for k in range(1, max_count):
        count = count.when(hash_value < thresholds[k], k)
    return count.otherwise(max_count)


def ab_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the challenger with the champion on the same test vehicles in each run."""
    return paired_comparison(Warehouse(spark, data_dir).score_log())


def holdout_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's train/test vehicle overlap and its effect on test error."""
    return holdout_leakage(Warehouse(spark, data_dir).score_log())


def bootstrap_error_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for each run's test error by resampling vehicles."""
    return bootstrap_interval(Warehouse(spark, data_dir).score_log())
