"""Candidate split thresholds for numeric features.

The thresholds match MLlib's, so both training implementations produce the same model. MLlib
derives them from a position-based sample of about 10,000 rows but doesn't expose them, so this
module reproduces that sample in one pass. The trees themselves are trained on all sales.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from lotclock.operators.bounded import collect_bounded

# MLlib's defaults.
N_BINS = 32
SAMPLE_SIZE = 10_000


def find_candidate_thresholds(
    sales: DataFrame, n_records: int, measures: Sequence[str], seed: int
) -> dict[str, list[float]]:
    """Return ascending thresholds per measure. Results depend on partitioning and row order."""
    if not measures:
        return {}
    fraction = min(SAMPLE_SIZE / n_records, 1.0)
    sample = collect_bounded(
        _sample_like_mllib(sales.select(*measures), fraction, seed),
        2 * SAMPLE_SIZE,
        "draws",
    )
    columns = zip(measures, np.array(sample, float).T)
    return {
        name: _equal_frequency_thresholds(values, fraction * n_records)
        for name, values in columns
    }


def _sample_like_mllib(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Reproduce MLlib's sample for this seed. ``DataFrame.sample`` would select different rows."""
    if fraction == 1:
        return df
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _equal_frequency_thresholds(sample: np.ndarray, n_expected: float) -> list[float]:
    """Return midpoints between adjacent values that form roughly equal-frequency bins."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    # Infer the zero count as expected size minus non-zero count, ignoring floating-point error.
    n_zeros = n_expected - counts.sum()
    if n_zeros > 100 * counts.sum() * np.finfo(float).eps:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, n_zeros)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(values) <= N_BINS:
        return midpoints

    thresholds, cum_counts = [], counts.cumsum()
    target = bin_size = n_expected / N_BINS
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        if abs(cum_count - target) < abs(next_cum_count - target):
            thresholds.append(midpoint)
            target += bin_size
    return thresholds
