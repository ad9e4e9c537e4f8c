"""Approximate equal-frequency binning of the measures, using mergeable quantile sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx, posexplode

from lotclock.fields import MEASURES
from lotclock.operators.reshape import explode_entries
from lotclock.warehouse import Warehouse

N_BINS = 32

# The relative rank error of a bin edge is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def compute_bin_edges(listings: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Compute ``n_bins - 1`` quantile bin edges per measure, chosen from its observed values."""
    quantiles = [edge_no / n_bins for edge_no in range(1, n_bins)]
    summary = listings.agg(
        count("*").alias("n_records"),
        *(
            percentile_approx(name, quantiles, PERCENTILE_ACCURACY).alias(name)
            for name in MEASURES
        ),
    )
    per_measure = explode_entries(
        {"measure_name": name, "cuts": col(name)} for name in MEASURES
    )
    return (
        summary.select("n_records", per_measure)
        .select(
            "measure_name", "n_records", posexplode("cuts").alias("place", "cut_value")
        )
        .select(
            "measure_name", (col("place") + 1).alias("cut_no"), "n_records", "cut_value"
        )
    )


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return a value's bin index: the number of edges strictly below it."""
    return sum(((value > edge).cast("int") for edge in edges), lit(0))


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 32 bins per measure, for tree split candidates and monitoring."""
    return compute_bin_edges(Warehouse(spark, data_dir).sales())
