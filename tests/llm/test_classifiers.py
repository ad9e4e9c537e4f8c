"""Gradient checks and held-out accuracy tests for the language, quality and toxicity models."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lotclock.llm import language, quality, toxicity
from lotclock.llm.training import sample_labelled_documents, sigmoid
from lotclock.operators.bounded import create_local_df
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, corpus, generate_text

EDGE_CASE_ID_COUNTS = Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)


def make_labels_df(spark, pairs):
    return create_local_df(spark, pairs, "doc_id long, label int")


def held_out_rows(result, data_dir: str, table: str) -> pd.DataFrame:
    rows = result.toPandas()
    assert rows.doc_id.is_unique and rows.score.between(0, 1).all()
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in rows.doc_id
    ]
    return rows[rows.held_out].merge(pd.read_parquet(f"{data_dir}/{table}.parquet"))


def assert_gradients(loss, parameters, gradients, step: float = 1e-3) -> None:
    for values, gradient in zip(parameters, gradients, strict=True):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = loss()
        values[max_index] += step
        assert (loss() - base_loss) / step == pytest.approx(
            gradient[max_index], rel=0.05
        )
        values[max_index] -= step


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = corpus(spark, [*EDGE_CASE_ROWS, *((n, f"text {n}") for n in range(50))])
    labels = make_labels_df(spark, [(n // 2, n % 2) for n in range(-20, 400)])
    first, second = (
        sorted(sample_labelled_documents(df, labels, size=20, seed=0).collect())
        for df in (docs, docs.repartition(7))
    )
    assert first == second and len({row.doc_id for row in first}) == len(first) == 20
    assert {row.label for row in first} == {1}


def test_language_model_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = language.LanguageModel.untrained(["a", "b", "c"], 4, rng)
    windows = rng.integers(0, 257, (language.WINDOW, 3))
    targets = np.array([0, 2, 2])

    def loss() -> float:
        probabilities = model.window_probabilities(windows).astype(float)
        return -np.log(probabilities[np.arange(3), targets]).mean()

    parameters = [*model.filters, model.weights, model.bias]
    assert_gradients(loss, parameters, model.gradients(windows, targets))


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    rows = held_out_rows(
        language.document_languages(spark, medium_dir), medium_dir, "documents"
    )
    assert (rows.lang_pred == rows.lang).mean() > 0.98


def test_language_identification_handles_edge_cases_and_uses_full_text(spark):
    alphabets = {"latin": "abcdefghijklmnopé", "greek": "αβγδεζηθ"}
    train_rows = [
        (n, generate_text(40, n, alphabets[lang]), lang)
        for n, lang in enumerate([*alphabets] * 9)
    ]
    model = language.train_language_model(
        corpus(spark, EDGE_CASE_ROWS + train_rows), n_steps=100
    )
    test_rows = [
        (1, "12 + 3 = 15 😀"),
        (2, generate_text(2_000, 0, alphabets["greek"]) + LONG_TEXT),
        (3, "βγ"),
    ]
    rows = language.identify_languages(
        corpus(spark, EDGE_CASE_ROWS + test_rows), model
    ).collect()

    assert Counter(row.doc_id for row in rows) == EDGE_CASE_ID_COUNTS + Counter(
        [1, 2, 3]
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert {rows_by_id[n][1:] for n in (-(2**63), -7, -6, 1)} == {("und", 0)}
    assert [rows_by_id[n].lang_pred for n in (2, 3)] == ["latin", "greek"]


def test_factorisation_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) / 2 for shape in (1, 9, (9, 3))]
    model = quality.FactorisationMachine(*parameters)
    rows = quality.SparseRows(
        np.array([0, 3, 4, 8, 3]), rng.random(5), np.array([0, 4, 4, 5])
    )
    labels = np.array([1, 0, 0])

    terms = list(zip(rows.features[:4], rows.values))
    linear = model.bias[0] + sum(model.weights[i] * x for i, x in terms)
    factors = model.factors
    pairwise = sum(
        factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(terms, 2)
    )
    assert model.logits(rows)[:2] == pytest.approx([linear + pairwise, model.bias[0]])

    def loss() -> float:
        return -np.log(sigmoid(model.logits(rows) * (2 * labels - 1))).mean()

    assert_gradients(loss, parameters, model.gradients(rows, labels))


def test_quality_accuracy_on_held_out_documents(spark, medium_dir):
    rows = held_out_rows(
        quality.quality_scores(spark, medium_dir), medium_dir, "labels"
    )
    assert rows.predicted.tolist() == (rows.score >= 0.5).tolist()
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() > 0.9


def test_quality_model_learns_word_metadata_interaction(spark):
    # The label is the XOR of the word and the flag, so a linear model could not learn it.
    train_rows = [(n, ["alpha", "omega"][n // 2 % 2]) for n in range(2_000)]
    docs = corpus(spark, EDGE_CASE_ROWS + train_rows).selectExpr(
        "*", "doc_id % 2 AS flag"
    )
    labels = [(n, (n + n // 2) % 2) for n, _ in train_rows]
    model = quality.train_quality_model(
        docs, make_labels_df(spark, [*labels, (-7, None)]), ["flag"]
    )
    rows = quality.score_quality(docs, model).collect()

    assert Counter(row.doc_id for row in rows) == EDGE_CASE_ID_COUNTS + Counter(
        range(2_000)
    )
    scores = dict(rows)
    assert all(0 <= score <= 1 for score in scores.values())
    assert all(round(scores[n]) == label for n, label in labels)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, medium_dir
):
    rows = held_out_rows(
        toxicity.toxicity_scores(spark, medium_dir), medium_dir, "labels"
    )
    assert rows.predicted.tolist() == (rows.score >= 0.7).tolist()
    positive_rates = rows.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.5


@pytest.mark.parametrize("n_known", [0, 1, 300])
def test_toxicity_score_counts_each_known_word_and_stem_once(n_known):
    texts = [
        "",
        "abcdefg abcdeh ABCDEFG! abcde",
        *(generate_text(n, n, "abé") for n in range(40)),
        "",
    ]
    features = [set(toxicity._extract_features(pa.array([text]))[0]) for text in texts]
    rng = np.random.default_rng(0)
    vocab = rng.permutation(sorted(set().union(*features)))[:n_known]
    weights = rng.random(n_known)
    logits = [
        sum(weights[np.isin(vocab, list(doc_features))]) - 3.0
        for doc_features in features
    ]

    scores = toxicity.ToxicityModel(vocab, weights, -3.0).probabilities(pa.array(texts))
    assert scores.to_numpy() == pytest.approx(sigmoid(np.array(logits)))


def test_identity_swap_penalty_prevents_false_positives_on_neutral_mentions(spark):
    # Deliberately biased synthetic data: one group appears only in toxic sentences.
    rng = random.Random(0)
    other_groups = ["catholic", "hindu", "atheist", "sikh", "buddhist"]
    toxic = [f"Such a {insult}." for insult in ["nitwit", "dunce", "buffoon"] * 12]
    toxic += [f"The muslim baker is a {generate_text(1, n)}." for n in range(25)]
    clean = [
        f"The {rng.choice(other_groups)} baker is such a {generate_text(1, -n)}."
        for n in range(400)
    ]
    docs = corpus(spark, [*EDGE_CASE_ROWS, *enumerate(toxic + clean)])
    labels = make_labels_df(
        spark, [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    )

    neutral_mentions = ["My neighbour is Muslim.", "My neighbour is Hindu."]
    test_texts = pa.array([*neutral_mentions, f"{LONG_TEXT} “DUNCE”!"])
    baseline_model = toxicity.train_toxicity_model(docs, labels, swap_penalty=0)
    debiased_model = toxicity.train_toxicity_model(docs, labels)
    assert baseline_model.probabilities(test_texts)[0].as_py() > 0.7
    group_score, control_score, insult_score = debiased_model.probabilities(
        test_texts
    ).to_pylist()
    assert (
        group_score < 0.5
        and abs(group_score - control_score) < 0.25
        and insult_score > 0.7
    )

    rows = toxicity.score_toxicity(
        corpus(spark, EDGE_CASE_ROWS), debiased_model
    ).collect()
    assert Counter(row.doc_id for row in rows) == EDGE_CASE_ID_COUNTS
    assert dict(rows)[-7] == dict(rows)[2**63 - 1] == min(row.score for row in rows)


def test_models_trained_on_empty_data_return_default_predictions(spark):
    empty_docs = corpus(spark, [])
    empty_labels = make_labels_df(spark, [])
    docs = corpus(spark, EDGE_CASE_ROWS)
    quality_model = quality.train_quality_model(empty_docs, empty_labels, ["n_chars"])
    for model, predict, expected in (
        (
            language.train_language_model(empty_docs),
            language.identify_languages,
            ("und", 0),
        ),
        (quality_model, quality.score_quality, (0.5,)),
        (
            toxicity.train_toxicity_model(empty_docs, empty_labels),
            toxicity.score_toxicity,
            (0.5,),
        ),
    ):
        assert {row[1:] for row in predict(docs, model).collect()} == {expected}
        assert predict(empty_docs, model).collect() == []
