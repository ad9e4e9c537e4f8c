import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotclock.errors import InputError
from lotclock.llm.cutting_stock import best_fit_decreasing, solve_knapsack, plan_bins
from lotclock.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    packing_layout,
)
from lotclock.llm.tokens import BatchTokenizer
from lotclock.operators.bounded import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text
from tests.support import as_if_large, assert_same_rows

EDGE_CASE_FRAGMENTS = [
    "a",
    "Z",
    "É",
    "é",
    "́",
    "ΑΣ",
    "İ",
    "'s",
    "'",
    ".",
    ",!",
    "7",
    "中",
    "😀",
    "ǅ",
]
EDGE_CASE_FRAGMENTS += [
    " ",
    "\n",
    " ",
    " ",
    "\x1c",
    "\x00",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]
# Synthetic data: capitals with a combining mark that composes with only one case of the letter.
CAPITALS_WITH_DIACRITICS = [
    "J\u030c",
    "H\u0331",
    "T\u0308",
    "W\u030a",
    "Y\u030a",
    "I\u0307",
]
EDGE_CASE_FRAGMENTS += CAPITALS_WITH_DIACRITICS


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def length_histogram(length_counts: dict[int, int], capacity: int) -> np.ndarray:
    return np.array([length_counts.get(length, 0) for length in range(capacity + 1)])


def count_packed_lengths(bins: Counter) -> Counter:
    length_counts = Counter()
    for pattern, count in bins.items():
        for length in pattern:
            length_counts[length] += count
    return length_counts


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_batch_tokenizer_matches_reference_token_ids(name):
    reference = Tokenizer.from_file(tokenizer_path(name))
    batched = BatchTokenizer(Path(tokenizer_path(name)).read_text("utf-8"))
    fragments = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.lists(fragments, max_size=20).map("".join), min_size=1, max_size=5)
    )
    def assert_token_ids_match(texts):
        ids, offsets = batched.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


@pytest.mark.parametrize("capital", CAPITALS_WITH_DIACRITICS)
def test_capital_with_combining_mark_matches_reference_token_ids(capital):
    reference = Tokenizer.from_file(tokenizer_path())
    batched = BatchTokenizer(Path(tokenizer_path()).read_text("utf-8"))
    for text in (
        capital.lower(),
        capital,
        f"The {capital}AB, the {capital.lower()}ab. END.",
    ):
        ids, _ = batched.encode(pa.array([text]))
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


def test_knapsack_allows_repeated_items_and_unused_capacity():
    best_values, choices = solve_knapsack(np.array([0, 0, 0, 4.0, 0, 7.0, 0, 0, 0, 0]))
    assert best_values.tolist() == [0, 0, 0, 4, 4, 7, 8, 8, 11, 12]
    assert (choices[2], choices[5], choices[9]) == (0, 5, 3)


@pytest.mark.parametrize("times", [20, 10**9])
def test_plan_uses_fewer_bins_on_best_fit_worst_case(times):
    demand = {51: 6 * times, 27: 6 * times, 26: 6 * times, 23: 12 * times}
    assert (
        best_fit_decreasing(Counter(), length_histogram(demand, 100)).total()
        == 11 * times
    )
    bins = plan_bins(length_histogram(demand, 100))
    assert count_packed_lengths(bins) == demand and bins.total() == 9 * times


@settings(deadline=None, database=None, max_examples=40)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 500), max_size=10))
def test_plan_meets_exact_demand_with_bin_count_near_best_fit(demand):
    bins = plan_bins(length_histogram(demand, 24))
    assert count_packed_lengths(bins) == demand and all(
        sum(pattern) <= 24 for pattern in bins
    )
    assert (
        bins.total()
        <= best_fit_decreasing(Counter(), length_histogram(demand, 24)).total() * 1.02
        + 1
    )


def test_layout_packs_all_pieces_contiguously_in_fewest_sequences(spark):
    boundary_rows = [(n, "a " * n) for n in (2_046, 2_047, 2_048, 4_095)]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        *((n, generate_text(n * 37 % 400, n)) for n in range(300)),
    ]
    with as_if_large(spark):
        layout = packing_layout(corpus(spark, rows)).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2_048)):
            piece_tokens = ids[start : start + 2_048]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    assert_same_rows([row[:5] for row in layout], expected)

    seq_lengths = defaultdict(int)
    for row in sorted(layout, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= 2_048 and len(seq_lengths) == -(
        -sum(seq_lengths.values()) // 2_048
    )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs_df = corpus(spark, [(n, generate_text(n, n)) for n in range(40)])
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, tokenizer_path(), capacity=64), capacity=64
    )
    sequences = dict(assemble_sequences(packed_df).collect())
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


def test_packing_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    schema = "length int, place string, row string, offset string"
    pieces_df = create_local_df(spark, [(3, "x", "y", "z")], schema)
    assert pack_pieces(pieces_df, 4).first().asDict() == {
        "length": 3,
        "place": "x",
        "row": "y",
        "offset": 0,
        "sequence_id": 0,
    }
    with pytest.raises(InputError, match="doesn't fit"):
        pack_pieces(pieces_df, 2)


def test_empty_corpus(spark):
    assert packing_layout(corpus(spark, [])).collect() == []
