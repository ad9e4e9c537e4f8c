"""Shared classifier utilities: holdout split, bounded training sample and optimiser."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lotclock.llm.documents import text_or_empty
from lotclock.operators.bounded import join_lookup
from lotclock.storage.scratch import materialize


def held_out() -> Column:
    """Return whether a document is in the one-third holdout fold. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(True))


def _sample_labels(
    labels: DataFrame, size: int, seed: int, even_out: bool
) -> DataFrame:
    """Draw a seeded sample of labels. ``even_out`` roughly balances classes with enough rows."""
    if even_out:
        with_counts = join_lookup(labels, labels.groupBy("label").count(), ["label"])
    else:
        with_counts = labels.withColumn("count", lit(labels.count()))
    uniform = (
        shiftrightunsigned(xxhash64(col("doc_id").cast("long"), lit(seed)), 11) / 2**53
    )
    expected_rank = uniform * col("count")
    # Pre-filter so that only likely candidates reach the single task that applies the limit.
    return (
        with_counts.filter(expected_rank < 2 * size + 100)
        .orderBy(expected_rank, "doc_id")
        .limit(size)
        .select("doc_id", "label")
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    size: int,
    seed: int,
    columns: Sequence[str] = (),
    even_out: bool = False,
) -> DataFrame:
    """Materialize ``doc_id``, ``label``, ``text`` and ``columns`` for ``size`` sampled documents.

    Sampling uses only ids, so only the sampled texts are shuffled. Null labels are ignored.
    Labels and texts are deduplicated by id, keeping the maximum value.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled = _sample_labels(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        size,
        seed,
        even_out,
    )
    content = struct(make_valid_utf8(text_or_empty()).alias("text"), *columns).alias(
        "content"
    )
    return materialize(
        docs.select("doc_id", content)
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("content").alias("content"))
        .select("doc_id", "label", "content.*")
    )


def classify_scores(scored: DataFrame, threshold: float) -> DataFrame:
    """Return ``doc_id``, a holdout flag, ``score`` and a 0/1 prediction (score >= threshold)."""
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minibatches(
    n_rows: int, size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield batches of row indices indefinitely, reshuffling every epoch."""
    while n_rows:
        yield from np.array_split(rng.permutation(n_rows), -(-n_rows // size))


class Adam:
    """Adam optimiser with linear learning rate decay to zero. Updates ``parameters`` in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], lr: float, n_steps: int
    ) -> None:
        self._states = [
            (param, *np.zeros((2, *param.shape), "f4")) for param in parameters
        ]
        self._rate = lr
        self._n_steps = n_steps
        self._step = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to each parameter."""
        lr = self._rate * (1 - self._step / self._n_steps)
        self._step += 1
        lr *= (1 - 0.999**self._step) ** 0.5 / (1 - 0.9**self._step)
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._states, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
