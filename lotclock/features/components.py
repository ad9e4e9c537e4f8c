"""PCA explained variance for the high-dimensional one-hot feature space."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_samp

from lotclock.errors import ModelError
from lotclock.features.cross_tabs import CrossTabs, cross_tabs
from lotclock.fields import MEASURES
from lotclock.operators.bounded import create_local_df
from lotclock.warehouse import Warehouse

SCHEMA = """
    component_no int, component_variance double, variance_share double, cumulative_share double
"""

MAX_LANCZOS_STEPS = 500


@dataclass(frozen=True)
class Covariance:
    """Sample covariance matrix of the one-hot features followed by the standardized numeric ones.

    The one-hot block is never materialized because it grows quadratically with vocabulary size.
    """

    n: int
    tabs: CrossTabs
    with_measures: np.ndarray
    among_measures: np.ndarray

    def diagonal(self) -> np.ndarray:
        """Return the variance of each feature vector dimension."""
        counts = self.tabs.totals.n_records.to_numpy(float)
        return np.r_[
            counts * (1 - counts / self.n) / (self.n - 1),
            self.among_measures.diagonal(),
        ]

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the covariance matrix by the column vectors in ``vectors``."""
        counts = self.tabs.totals.n_records.to_numpy(float)[:, None]
        upper, lower = np.vsplit(vectors, [len(counts)])
        gram_product = counts * upper + self.tabs.sum_over_others(upper)
        one_hot_product = (gram_product - counts * (counts.T @ upper) / self.n) / (
            self.n - 1
        )
        numeric_product = self.with_measures.T @ upper + self.among_measures @ lower
        return np.vstack(
            [one_hot_product + self.with_measures @ lower, numeric_product]
        )


@contextmanager
def feature_covariance(listings: DataFrame) -> Iterator[Covariance | None]:
    """Compute the covariance from contingency tables and moments, without assembling vectors.

    Yields None if there are fewer than two listings.
    """
    n, means, has_variance, numeric_cov = listings.agg(
        count("*"),
        array(*map(avg, MEASURES)),
        array(*(F.min(name) < F.max(name) for name in MEASURES)),
        array(*(array(*(covar_samp(a, b) for b in MEASURES)) for a in MEASURES)),
    ).first()
    if n < 2:
        yield None
        return
    stddevs = np.sqrt(np.diagonal(numeric_cov))
    scale = np.divide(1, stddevs, out=np.zeros(len(MEASURES)), where=has_variance)
    with cross_tabs(listings, MEASURES, with_empty=False) as tabs:
        centered = tabs.totals[list(MEASURES)].to_numpy() - np.outer(
            tabs.totals.n_records, means
        )
        cross_cov = centered * scale / (n - 1)
        yield Covariance(n, tabs, cross_cov, numeric_cov * np.outer(scale, scale))


def leading_eigenvalues(
    covariance: Covariance, k: int, tolerance: float = 1e-6
) -> np.ndarray:
    """Return the top ``k`` eigenvalues in descending order, using thick-restart block Lanczos.

    Unlike single-vector iteration, block iteration recovers the multiplicity of repeated
    eigenvalues. Each step performs one covariance matrix multiplication, which runs one Spark job.
    """
    n_dims = len(covariance.diagonal())
    basis = products = np.zeros((n_dims, 0))
    directions = np.random.default_rng(0).standard_normal((n_dims, 2 * k))
    for _ in range(MAX_LANCZOS_STEPS):
        block = np.linalg.qr(np.hstack([basis, directions]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        products = np.hstack([products, covariance.times(block)])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1][: 4 * k]
        eigvecs = eigvecs[:, ::-1][:, : 4 * k]
        basis = basis @ eigvecs
        products = products @ eigvecs
        directions = (products - basis * eigvals)[:, : 2 * k]
        if np.linalg.norm(directions[:, :k]) <= tolerance:
            return eigvals[:k].clip(min=0)
    raise ModelError("the principal components didn't converge")


def principal_components(listings: DataFrame, n_components: int = 10) -> DataFrame:
    """Return the explained variance and explained variance ratios of the top components."""
    rows = []
    with feature_covariance(listings) as covariance:
        if covariance:
            variances = leading_eigenvalues(covariance, n_components)
            total = covariance.diagonal().sum()
            for rank, (variance, cumulative) in enumerate(
                zip(variances, variances.cumsum()), 1
            ):
                ratios = (
                    (variance / total, cumulative / total) if total else (None, None)
                )
                rows.append((rank, variance, *ratios))
    return create_local_df(listings.sparkSession, rows, SCHEMA)


def feature_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the variance explained by the training data's top ten principal components."""
    return principal_components(Warehouse(spark, data_dir).train_sales())
