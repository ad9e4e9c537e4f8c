"""Language identification with a byte-level convolutional neural network.

Filters of several widths are convolved over windows of a text's UTF-8 bytes. The activations are
max-pooled per window and fed to a softmax over the languages. Bytes are one-hot encoded, so each
convolution reduces to a sum of table lookups.
"""

from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    substring,
)

from lotclock.llm.arrays import (
    counts_to_offsets,
    row_indices,
    concat_ranges,
    raw_bytes,
    row_sums,
)
from lotclock.llm.batches import map_text_batches
from lotclock.llm.documents import read_documents
from lotclock.llm.training import Adam, held_out, sample_labelled_documents, minibatches

UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOW = 128
WIDTHS = (2, 3, 5)
# Padding value for window positions past the end of the text.
PADDING = 256
# Windows per inference batch, sized so that the activations fit in the CPU cache.
INFERENCE_BATCH_SIZE = 1024
TRAIN_BATCH_SIZE = 64
EXCERPTS_PER_DOC = 8


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return padded windows of ``data``, one per column."""
    windows = np.full((len(starts), WINDOW), PADDING, np.int16)
    windows[np.arange(WINDOW) < lengths[:, None]] = data[concat_ranges(starts, lengths)]
    return np.ascontiguousarray(windows.T, np.intp)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A CNN language classifier. ``filters`` holds one (tap, byte, filter) array per width."""

    languages: tuple[str, ...]
    filters: tuple[np.ndarray, ...]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, languages: list[str], n_filters: int, rng: np.random.Generator
    ) -> Self:
        """Initialise a network with small random weights."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = tuple(init_weights(width, PADDING + 1, n_filters) for width in WIDTHS)
        weights = init_weights(len(WIDTHS) * n_filters, len(languages))
        return cls(
            tuple(languages), filters, weights, np.zeros(len(languages), np.float32)
        )

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        pooled = []
        for kernel in self.filters:
            maxima, activation, term = np.zeros(
                (3, windows.shape[1], kernel.shape[2]), np.float32
            )
            for position in range(WINDOW - len(kernel) + 1):
                kernel[0].take(windows[position], 0, activation, "clip")
                for shift in range(1, len(kernel)):
                    activation += kernel[shift].take(
                        windows[position + shift], 0, term, "clip"
                    )
                np.maximum(maxima, activation, out=maxima)
            pooled.append(maxima)
        return _softmax(np.hstack(pooled) @ self.weights + self.bias)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss for the filters, weights and bias."""
        argmaxes, pooled = [], []
        for kernel in self.filters:
            out_len = WINDOW - len(kernel) + 1
            activation = sum(
                tap.take(windows[i : i + out_len], 0) for i, tap in enumerate(kernel)
            )
            argmaxes.append(activation.argmax(axis=0))
            pooled.append(activation.max(axis=0, initial=0))
        features = np.hstack(pooled)
        rows = np.arange(len(targets))
        error = _softmax(features @ self.weights + self.bias)
        error[rows, targets] -= 1
        error /= len(targets)

        pooled_grads = np.hsplit(
            (error @ self.weights.T) * (features > 0), len(self.filters)
        )
        filter_grads = [np.zeros_like(kernel) for kernel in self.filters]
        for filter_grad, argmax, pooled_grad in zip(
            filter_grads, argmaxes, pooled_grads
        ):
            for shift, tap_grad in enumerate(filter_grad):
                input_bytes = windows[argmax + shift, rows[:, None]]
                np.add.at(
                    tap_grad, (input_bytes, np.arange(tap_grad.shape[1])), pooled_grad
                )
        return [*filter_grads, features.T @ error, error.sum(axis=0)]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, averaged over windows."""
        data, offsets = raw_bytes(texts)
        sizes = np.diff(offsets)
        n_windows = -(-sizes // WINDOW)
        doc_idx = row_indices(n_windows)
        starts = offsets[doc_idx] + WINDOW * concat_ranges(0, n_windows)
        lengths = np.minimum(offsets[doc_idx + 1] - starts, WINDOW)
        probs = np.zeros((len(starts), len(self.languages)))
        for batch_start in range(0, len(starts), INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
            probs[batch] = self.window_probabilities(
                _extract_windows(data, starts[batch], lengths[batch])
            )
        doc_probs = row_sums(
            probs * (lengths / sizes[doc_idx])[:, None], counts_to_offsets(n_windows)
        )

        has_letter = pc.match_substring_regex(texts, LETTER)
        lang_pred = pc.if_else(
            has_letter, pa.array(self.languages).take(doc_probs.argmax(1)), UNDETERMINED
        )
        score = pc.if_else(
            pc.equal(lang_pred, UNDETERMINED), 0.0, doc_probs.max(axis=1).clip(0, 1)
        )
        return pa.StructArray.from_arrays([lang_pred, score], ["lang_pred", "score"])


def _sample_training_excerpts(docs: DataFrame, max_docs: int, seed: int) -> pa.Table:
    """Collect evenly spaced, window-sized excerpts from a language-balanced sample."""
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = sample_labelled_documents(docs, labels, max_docs, seed, even_out=True)
    size = octet_length("text")
    stride = greatest(lit(WINDOW), ceil(size / EXCERPTS_PER_DOC)).cast("int")
    excerpt = substring(col("text").cast("binary"), "start", WINDOW).alias("excerpt")
    return (
        sample.filter(col("text").rlike(LETTER))
        .withColumn("start", explode(sequence(lit(1), size, stride)))
        .select("doc_id", "start", "label", excerpt)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("start", "ascending")])
    )


def train_language_model(
    docs: DataFrame,
    max_docs: int = 8_000,
    n_filters: int = 16,
    n_steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_docs`` sampled documents.

    Up to a kilobyte per document is collected to the driver. Rows without an id, a language or any
    letters are skipped. With no training data, the model always predicts ``und``.
    """
    rng = np.random.default_rng(seed)
    excerpts = _sample_training_excerpts(docs, max_docs, seed)
    languages, targets = np.unique(excerpts["label"].to_numpy(), return_inverse=True)
    model = LanguageModel.untrained(
        languages.tolist() or [UNDETERMINED], n_filters, rng
    )
    data, offsets = raw_bytes(excerpts["excerpt"].combine_chunks())
    optimiser = Adam([*model.filters, model.weights, model.bias], 0.03, n_steps)
    for batch in islice(minibatches(len(targets), TRAIN_BATCH_SIZE, rng), n_steps):
        # Randomly crop most windows so that the network also learns to classify short texts.
        sizes = offsets[batch + 1] - offsets[batch]
        lengths = np.minimum(sizes, WINDOW >> rng.integers(0, 4, len(batch)))
        starts = offsets[batch] + rng.integers(0, sizes - lengths + 1)
        optimiser.step(
            model.gradients(_extract_windows(data, starts, lengths), targets[batch])
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row of ``docs``.

    Predictions use only the text, without truncation. Null texts and texts without letters get
    ``und`` with score 0; ties are broken alphabetically. Null and duplicate ids are passed
    through, other columns are ignored, and empty input gives an empty result.
    """
    prediction = map_text_batches(
        model.predict, "struct<lang_pred: string, score: double>", "text"
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the corpus and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
