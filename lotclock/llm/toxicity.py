"""A toxicity classifier with counterfactual regularization.

The model is a sparse logistic regression over words and word stems. In labelled data, some identity
terms often occur mostly in abusive text, so a naive model learns to flag the term itself. To reduce
this bias, each labelled sentence with an identity term is paired with copies that substitute
another, and training penalizes the squared logit difference (counterfactual logit pairing,
Garg et al. 2019).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    get,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    map_from_arrays,
    map_keys,
    pmod,
    sequence,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lotclock.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    row_indices,
    row_sums,
    mix64,
    to_list_array,
)
from lotclock.llm.batches import map_text_batches
from lotclock.llm.documents import read_documents, read_labels
from lotclock.llm.training import (
    held_out,
    sample_labelled_documents,
    sigmoid,
    classify_scores,
)
from lotclock.llm.words import EncodedWords, distinct_per_row, hash_strings

THRESHOLD = 0.7
STEM_CHARS = 5
# Minimum log-likelihood ratio in favour of the toxic class for a feature to be selected.
MIN_EVIDENCE = 6.0
N_DROPOUT_COPIES = 3
# Neutral identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "mexican",
        "white",
    ),
    ("africans", "arabs", "asians", "europeans", "immigrants", "indians", "mexicans"),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    ("boy", "female", "girl", "male", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)
Identities = Sequence[Sequence[str]]


def _hash_word_features(words: pa.Array) -> np.ndarray:
    """Return a word hash and a stem hash per word. The two are identical for short words."""
    word_hashes = hash_strings(words)
    stems = pc.utf8_slice_codeunits(words, 0, STEM_CHARS).dictionary_encode()
    stems = hash_strings(stems.dictionary)[stems.indices.to_numpy()]
    hashes = np.stack(
        [word_hashes, np.where(stems == word_hashes, word_hashes, mix64(stems))], axis=1
    )
    return hashes.view(np.int64)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word and stem hashes, with the row offsets."""
    words = EncodedWords.plain(texts)
    codes, offsets = distinct_per_row(words.codes, words.offsets)
    return distinct_per_row(
        _hash_word_features(words.vocabulary)[codes].ravel(), 2 * offsets
    )


def _lookup_feature_indices(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``vocabulary`` indices of each text's features, with the row offsets.

    Most words are out of vocabulary, so they are filtered out before features are deduplicated.
    """
    words = EncodedWords.plain(texts)
    indices = pc.index_in(
        _hash_word_features(words.vocabulary).ravel(), value_set=pa.array(vocabulary)
    )
    indices = indices.fill_null(-1).to_numpy().reshape(-1, 2)
    hits = np.flatnonzero((indices >= 0).any(axis=1)[words.codes])
    feature_idx = indices[words.codes[hits]].ravel()
    offsets = counts_to_offsets(feature_idx >= 0)[2 * hits.searchsorted(words.offsets)]
    return distinct_per_row(feature_idx[feature_idx >= 0], offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic model: the selected feature hashes, their weights and the intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text in a batch is toxic."""
        indices, offsets = _lookup_feature_indices(texts, self.vocabulary)
        return pa.array(sigmoid(self.bias + row_sums(self.weights[indices], offsets)))

    def score(self, text: Column | str = "text") -> Column:
        """Return a column expression for the probability that ``text`` is toxic."""
        return map_text_batches(self.probabilities, "double", make_valid_utf8(text))


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the features that are most over-represented in the sample's toxic texts."""
    features = map_text_batches(
        lambda texts: to_list_array(*_extract_features(texts)), "array<long>", "text"
    )
    doc_weight = sqrt(length("text"))
    # Longer texts have more features by chance, growing roughly as the square root of the length.
    weighted_rate = try_divide(F.sum(doc_weight * col("label")), F.sum(doc_weight))
    [base_rate] = sample.agg(F.round(weighted_rate, 6)).first()
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64)
    rate = avg("label")
    log_likelihood_ratio = count("*") * (
        rate * log(rate / base_rate)
        + zeroifnull((1 - rate) * log((1 - rate) / (1 - base_rate)))
    )
    ranked = (
        sample.select("label", explode(features).alias("feature"))
        .groupBy("feature")
        .agg(when(rate > base_rate, log_likelihood_ratio).alias("evidence"))
        .filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "feature")
    )
    return ranked.limit(max_features).toArrow()["feature"].to_numpy()


def _augment_with_dropout(rows: pa.Table, rng: np.random.Generator) -> pa.Table:
    """Add copies of toxic rows with 50% feature dropout, so one insult suffices to flag a text."""
    indices, offsets = from_list_array(rows.filter(pc.field("label") == 1)["features"])
    tables = [rows.select(["features", "label"])]
    for _ in range(N_DROPOUT_COPIES):
        keep_mask = rng.random(len(indices)) < 0.5
        features = to_list_array(
            indices[keep_mask], np.unique(counts_to_offsets(keep_mask)[offsets])
        )
        tables.append(
            pa.table([features, np.ones(len(features), int)], schema=tables[0].schema)
        )
    return pa.concat_tables(tables)


def counterfactual_pairs(
    texts: DataFrame, identities: Identities, n_swaps: int = 3
) -> DataFrame:
    """Pair each ``sentence`` that has identity terms with ``n_swaps`` ``swapped`` variants."""
    alternatives = {
        term: [other for other in group if other != term]
        for group in identities
        for term in group
        if len(group) > 1
    }
    replacement_map = map_from_arrays(
        lit(list(alternatives)).cast("array<string>"),
        lit(list(alternatives.values())).cast("array<array<string>>"),
    )

    def swap_term(word: Column) -> Column:
        choices = replacement_map[word]
        idx = pmod(xxhash64("words", "swap", word), array_size(choices)).cast("int")
        return coalesce(get(choices, idx), word)

    return (
        texts.select(explode(split(lower("text"), r"[.!?\n]+")).alias("sentence"))
        .select(split("sentence", r"[^\p{L}\p{M}\p{N}]+").alias("words"))
        .filter(arrays_overlap("words", map_keys(replacement_map)))
        .withColumn("swap", explode(sequence(lit(1), lit(n_swaps))))
        .select(
            concat_ws(" ", "words").alias("sentence"),
            concat_ws(" ", transform("words", swap_term)).alias("swapped"),
        )
    )


def _swap_moments(pairs: DataFrame, identity_features: np.ndarray) -> np.ndarray:
    """Compute the matrix ``M`` such that ``w @ M @ w`` is the pairs' mean squared logit difference.

    A swap changes only identity features, so the matrix is small regardless of the number of pairs.
    """
    n_features = len(identity_features)

    def encode_multi_hot(texts: pa.Array) -> np.ndarray:
        indices, offsets = _lookup_feature_indices(texts, identity_features)
        indicators = np.zeros((len(texts), n_features))
        indicators[row_indices(np.diff(offsets)), indices] = 1
        return indicators

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_features * n_features + 1)
        for batch in batches:
            delta = encode_multi_hot(batch["swapped"]) - encode_multi_hot(
                batch["sentence"]
            )
            sums += np.append(delta.T @ delta, len(batch))
        yield pa.record_batch(
            [np.flatnonzero(sums), sums[sums != 0]], ["cell", "total"]
        )

    sums = np.zeros(n_features * n_features + 1)
    cells = (
        pairs.mapInArrow(sum_outer_products, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    for cell, total in cells.collect():
        sums[cell] = total
    return sums[:-1].reshape(n_features, n_features) / max(sums[-1], 1)


def _fit_logistic_regression(
    rows: pa.Table,
    n_features: int,
    penalty_matrix: np.ndarray,
    l1_penalty: float,
    n_epochs: int = 60,
) -> tuple[np.ndarray, float]:
    """Minimize ``log_loss + l1_penalty * sum(w) + w @ penalty_matrix @ w`` by coordinate descent.

    Weights are non-negative, so benign padding cannot offset an insult. Each epoch adds only the
    features with the steepest gradients to the active set, so they fit a text before its rare words.
    """
    indices, offsets = from_list_array(rows["features"])
    labels = rows["label"].to_numpy()
    row_idx = row_indices(np.diff(offsets))
    rows_by_feature = row_idx[np.argsort(indices, kind="stable")]
    feature_offsets = counts_to_offsets(np.bincount(indices, minlength=n_features))
    weights = np.zeros(n_features)
    bias = 0.0
    logits = np.zeros(len(labels))
    identity_slice = slice(len(penalty_matrix))

    for epoch in range(n_epochs):
        # One pseudo-observation per class keeps the intercept finite.
        probs = sigmoid(np.append(logits, [0, 0]) + bias)
        gradient = probs.sum() - labels.sum() - 1
        hessian = probs @ (1 - probs)
        bias -= np.clip(gradient / hessian, -1, 1)

        gains = np.bincount(
            indices, (labels - sigmoid(logits + bias))[row_idx], n_features
        )
        candidates = np.argsort(np.where(weights > 0, 0, -gains), kind="stable")[
            : 2 + epoch**2
        ]
        active = [*np.flatnonzero(weights), *candidates[gains[candidates] > l1_penalty]]
        for feature in [*active, *range(len(penalty_matrix))]:
            feature_rows = rows_by_feature[
                feature_offsets[feature] : feature_offsets[feature + 1]
            ]
            probs = sigmoid(logits[feature_rows] + bias)
            gradient = (probs - labels[feature_rows]).sum() + l1_penalty
            hessian = probs @ (1 - probs) + 1e-3
            if feature < len(penalty_matrix):
                gradient += 2 * penalty_matrix[feature] @ weights[identity_slice]
                hessian += 2 * penalty_matrix[feature, feature]
            step = max(np.clip(-gradient / hessian, -2, 2), -weights[feature])
            weights[feature] += step
            logits[feature_rows] += step
    return weights, float(bias)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identities: Identities = IDENTITY_TERMS,
    swap_penalty: float = 1.0,
    l1_penalty: float = 0.3,
    max_docs: int = 30_000,
    max_features: int = 50_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of at most ``max_docs`` documents that have a ``label`` of 0 or 1.

    ``swap_penalty`` weights the counterfactual penalty relative to the mean log loss. Null labels
    are ignored. If there are no labels, the model scores every text 0.5.
    """
    sample = sample_labelled_documents(docs, labels, max_docs, seed)
    terms = pa.array([term for group in identities for term in group], pa.string())
    identity_features = np.unique(_extract_features(terms)[0])
    selected_features = np.setdiff1d(
        _select_features(sample, max_features), identity_features
    )
    vocabulary = np.concatenate([identity_features, selected_features])

    def vectorize(texts: pa.Array) -> pa.ListArray:
        return to_list_array(*_lookup_feature_indices(texts, vocabulary))

    features = map_text_batches(vectorize, "array<int>", "text").alias("features")
    rows = sample.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    rows = _augment_with_dropout(rows, np.random.default_rng(seed))
    moments = _swap_moments(counterfactual_pairs(sample, identities), identity_features)
    weights, bias = _fit_logistic_regression(
        rows, len(vocabulary), swap_penalty * len(rows) * moments, l1_penalty
    )
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` of the full text for each row of ``docs``.

    Null or empty text gets the model's minimum score, and identical texts get identical scores.
    Null and duplicate ids are passed through, other columns are ignored, and empty input yields
    an empty result.
    """
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, unchanged."""
    return docs.filter(model.score() < threshold)


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the held-out third."""
    labels = read_labels(spark, data_dir, "toxic").filter(~held_out())
    return train_toxicity_model(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those scoring at least 0.7."""
    model = train_corpus_toxicity_model(spark, data_dir)
    return classify_scores(
        score_toxicity(read_documents(spark, data_dir), model), THRESHOLD
    )
