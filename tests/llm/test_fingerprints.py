import numpy as np
import pyarrow as pa
import pytest

from lotclock.errors import InputError
from lotclock.llm.fingerprints import Fingerprinter, fingerprint_documents
from lotclock.operators.bounded import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    generate_text,
    shingle_set,
)


def estimate_similarities(spark, pairs, fingerprinter: Fingerprinter) -> np.ndarray:
    fingerprints_df = create_local_df(spark, pairs, "a string, b string").select(
        fingerprinter.fingerprint("a").alias("a"),
        fingerprinter.fingerprint("b").alias("b"),
    )
    return np.array(
        fingerprints_df.select(fingerprinter.similarity("a", "b")).collect()
    ).ravel()


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize("n_words, n_edits", [(24, 1), (2_000, 100)])
def test_estimates_are_unbiased_even_when_most_bins_are_empty(
    spark, n_words, n_edits, bits
):
    pairs = [
        (
            generate_text(n_words, n),
            replace_random_words(generate_text(n_words, n), n_edits, n),
        )
        for n in range(120)
    ]
    shingle_sets = [tuple(map(shingle_set, pair)) for pair in pairs]
    exact_jaccard = [len(a & b) / len(a | b) for a, b in shingle_sets]
    errors = (
        estimate_similarities(spark, pairs, Fingerprinter(bits=bits)) - exact_jaccard
    )
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_similarity_of_equivalent_and_disjoint_texts(spark):
    equivalent_pairs = [
        ("One  two\nTHREE", "one two three"),
        (None, " "),
        (LONG_TEXT, LONG_TEXT),
    ]
    disjoint_pairs = [("", "word"), *((f"word{n}", f"other{n}") for n in range(100))]
    scores = estimate_similarities(
        spark, equivalent_pairs + disjoint_pairs, Fingerprinter()
    )
    assert (
        scores[:3].tolist() == [1, 1, 1]
        and 0 <= scores[3:].min()
        and scores[3:].max() < 0.1
    )


def test_long_text_is_not_truncated(spark):
    [similarity] = estimate_similarities(
        spark, [(LONG_TEXT, LONG_TEXT[: len(LONG_TEXT) // 2])], Fingerprinter()
    )
    assert similarity == pytest.approx(0.5, abs=0.1)


def test_batched_fingerprints_match_per_row_fingerprints(spark):
    rows = fingerprint_documents(corpus(spark, EDGE_CASE_ROWS)).collect()
    expected = [
        (n, Fingerprinter().pack(pa.array([text or ""]))[0].as_py())
        for n, text in EDGE_CASE_ROWS
    ]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert {len(row.fingerprint) for row in rows} == {128}
    assert fingerprint_documents(corpus(spark, [])).collect() == []


def test_rejects_bit_width_that_does_not_pack_evenly():
    with pytest.raises(InputError):
        Fingerprinter(bits=3)
