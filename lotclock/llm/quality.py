"""A quality classifier: a factorisation machine (Rendle 2010) over words, structure and metadata.

Each feature has a linear weight and a short vector of latent factors, and each pair of features
contributes the dot product of their vectors. The pairwise interactions add up to half of (the
square of the sum - the sum of the squares), so scoring is linear in a document's feature count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8

from lotclock.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    to_list_array,
)
from lotclock.llm.batches import map_text_batches
from lotclock.llm.documents import read_documents, read_labels
from lotclock.llm.structure import structure_statistics
from lotclock.llm.training import (
    Adam,
    held_out,
    sample_labelled_documents,
    minibatches,
    sigmoid,
    classify_scores,
)
from lotclock.llm.words import EncodedWords, distinct_per_row

THRESHOLD = 0.5
WORD_BUCKETS = 2**15
TRAIN_BATCH_SIZE = 128
# Numeric features are binarized at each of these sample quantiles, which are denser in the tails.
QUANTILES = (
    0.005,
    0.01,
    0.02,
    0.04,
    0.07,
    0.12,
    0.25,
    0.5,
    0.75,
    0.88,
    0.93,
    0.96,
    0.98,
    0.99,
)
_FEATURE_SCHEMA = "struct<buckets: array<short>, numbers: array<double>>"


def _extract_features(texts: pa.Array, *metadata: pa.Array) -> pa.StructArray:
    """Extract each text's hashed words, statistics and metadata, filling missing values with -1."""
    words = EncodedWords.plain(texts)
    buckets = distinct_per_row(
        (words.hashes() % WORD_BUCKETS).astype(np.int16), words.offsets
    )
    metadata_arrays = (column.to_numpy(zero_copy_only=False) for column in metadata)
    numeric = np.nan_to_num(
        np.column_stack([structure_statistics(texts, words), *metadata_arrays]), nan=-1
    )
    numeric_lists = to_list_array(
        numeric.ravel(), np.arange(len(texts) + 1) * numeric.shape[1]
    )
    return pa.StructArray.from_arrays(
        [to_list_array(*buckets), numeric_lists], ["buckets", "numbers"]
    )


def _numeric_features(raw_features: pa.StructArray) -> np.ndarray:
    return from_list_array(raw_features.field("numbers"))[0].reshape(
        len(raw_features), -1
    )


@dataclass(frozen=True)
class SparseRows:
    """Feature indices and values in compressed sparse row (CSR) format, one row per document."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(cls, raw_features: pa.StructArray, thresholds: np.ndarray) -> Self:
        """L2-normalize word features and thermometer-encode numeric ones from the median out."""
        buckets, word_offsets = from_list_array(raw_features.field("buckets"))
        numeric = _numeric_features(raw_features)[:, :, None]
        active = np.where(
            np.array(QUANTILES) < 0.5, numeric < thresholds, numeric > thresholds
        )
        active = active.reshape(len(raw_features), -1)
        n_words = np.diff(word_offsets)
        n_active = active.sum(axis=1)
        offsets = counts_to_offsets(n_words + n_active)
        features = np.empty(offsets[-1], np.intp)
        values = np.ones(offsets[-1], np.float32)
        word_positions = concat_ranges(offsets[:-1], n_words)
        features[word_positions] = buckets
        values[word_positions] = np.repeat(np.maximum(n_words, 1) ** -0.5, n_words)
        features[concat_ranges(offsets[:-1] + n_words, n_active)] = (
            WORD_BUCKETS + active.nonzero()[1]
        )
        return cls(features, values, offsets)


@dataclass(frozen=True)
class FactorisationMachine:
    """A second-order model with a bias and per-feature linear weights and latent factors."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, 0) * rows.values[:, None]
        sums = row_sums(terms, rows.offsets)
        unary = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->i", terms, terms) / 2
        )
        return (
            self.bias + row_sums(unary, rows.offsets) + (sums**2).sum(axis=1) / 2,
            terms,
            sums,
        )

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds that each document is high quality."""
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss for the bias, weights and factors."""
        logits, terms, sums = self._forward(rows)
        errors = (sigmoid(logits) - labels) / len(labels)
        row_idx = row_indices(np.diff(rows.offsets))
        weight_grads = errors[row_idx] * rows.values
        grads = [weight_grads, *(weight_grads * (sums[row_idx] - terms).T)]
        totals = np.stack(
            [np.bincount(rows.features, grad, len(self.weights)) for grad in grads]
        )
        return [
            errors.sum(keepdims=True),
            totals[0].astype("f4"),
            totals[1:].T.astype("f4", "C"),
        ]


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine, its quantile thresholds (``steps``) and metadata columns."""

    machine: FactorisationMachine
    steps: np.ndarray
    metadata: tuple[str, ...]

    def probabilities(self, texts: pa.Array, *metadata: pa.Array) -> pa.Array:
        """Return the probability that each text in a batch is high quality."""
        rows = SparseRows.encode(_extract_features(texts, *metadata), self.steps)
        return pa.array(sigmoid(self.machine.logits(rows).astype(float)))

    def score(self) -> Column:
        """Return a column expression for the probability that ``text`` is high quality."""
        text = make_valid_utf8("text")
        return map_text_batches(
            self.probabilities, "double", text, *_cast_to_double(self.metadata)
        )


def _cast_to_double(columns: Sequence[str]) -> list[Column]:
    return [col(name).try_cast("double") for name in columns]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 4,
    max_docs: int = 20_000,
    n_steps: int = 500,
    seed: int = 0,
) -> QualityModel:
    """Train on a sample of at most ``max_docs`` documents that have a ``label`` of 0 or 1.

    ``metadata`` lists numeric columns of ``docs`` to use as additional features. Null labels are
    ignored. If there are no labels, the model scores every text 0.5.
    """
    sample = sample_labelled_documents(docs, labels, max_docs, seed, metadata)
    features_col = map_text_batches(
        _extract_features, _FEATURE_SCHEMA, "text", *_cast_to_double(metadata)
    )
    table = (
        sample.select("doc_id", "label", features_col.alias("about"))
        .toArrow()
        .sort_by("doc_id")
    )
    placeholder = _extract_features(
        pa.array([""]), *(pa.array([0.0]) for _ in metadata)
    )
    raw_features = table["about"].combine_chunks() if len(table) else placeholder
    thresholds = np.quantile(
        _numeric_features(raw_features), QUANTILES, axis=0, method="lower"
    ).T

    rng = np.random.default_rng(seed)
    targets = table["label"].to_numpy()
    n_features = WORD_BUCKETS + thresholds.size
    factors = rng.normal(0, 0.01 if len(table) else 0, (n_features, rank)).astype("f4")
    fm = FactorisationMachine(np.zeros(1, "f4"), np.zeros(n_features, "f4"), factors)
    optimizer = Adam([fm.bias, fm.weights, fm.factors], 0.03, n_steps)
    for batch in islice(minibatches(len(table), TRAIN_BATCH_SIZE, rng), n_steps):
        rows = SparseRows.encode(raw_features.take(batch), thresholds)
        bias_grad, weight_grads, factor_grads = fm.gradients(rows, targets[batch])
        # L2 regularization (Gaussian priors): stronger for the factors, weaker as the sample grows.
        weight_grads += fm.weights / len(table)
        factor_grads += 30 * fm.factors / len(table)
        optimizer.step([bias_grad, weight_grads, factor_grads])
    return QualityModel(fm, thresholds, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the quality ``score`` of the full text for each row of ``docs``.

    Null text is treated as empty and null metadata as -1. Identical inputs get identical scores.
    Null and duplicate ids are passed through, other columns are ignored, and empty input yields
    an empty result.
    """
    return docs.select("doc_id", model.score().alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and classify those scoring at least 0.5 as high quality."""
    n_chars = coalesce("n_chars", length("text"), lit(0))
    docs = read_documents(spark, data_dir).withColumn("n_chars", n_chars)
    labels = read_labels(spark, data_dir, "quality").filter(~held_out())
    return classify_scores(
        score_quality(docs, train_quality_model(docs, labels, ["n_chars"])), THRESHOLD
    )
