import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from lotclock.errors import InputError
from lotclock.llm import key_sort, prefix_doubling
from lotclock.llm.arrays import GOLDEN_RATIO_64
from lotclock.llm.key_sort import (
    BLOCK_SCHEMA,
    DistributedKeySort,
    anywhere,
    first_occurrence_indices,
    follow_first,
    pack,
    unpack,
)
from lotclock.llm.repeats import remove_repeated_substrings
from lotclock.operators.bounded import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    texts_by_id,
    generate_text,
)
from tests.support import as_if_large

PASSAGE = generate_text(80, "passage", "abcdefgh")
TEXTS = [
    f"<{PASSAGE}>",
    f"[{PASSAGE[:99]}]",
    f"({PASSAGE[:100]})",
    f"{PASSAGE[200:300]}{PASSAGE[:100]}",
    # These two contain a repeat if concatenated, but matches never cross document boundaries.
    generate_text(30, "left") + PASSAGE[:60],
    PASSAGE[60:120] + generate_text(30, "right"),
    "a" * 100,
    "b" * 101,
    "xyz" * 5_000,
    "é" * 120,
    "short copy",
    "short copy",
    LONG_TEXT[60_000:140_000],
    *[generate_text(40, "copied")] * 20,
    *(replace_random_words(generate_text(200, "near"), n % 7, n) for n in range(30)),
    *(f"{generate_text(n, n)} {PASSAGE} {generate_text(n, -n)}" for n in range(60)),
]


def brute_force_repeats(rows, min_bytes: int) -> dict[int, tuple]:
    seen, expected = set(), {}
    for doc_id, text in texts_by_id(rows).items():
        data = text.encode()
        repeat_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                repeat_mask[start : start + min_bytes] = True
            seen.add(data[start : start + min_bytes])
        spans = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        deduped_bytes = np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()
        expected[doc_id] = (len(data), list(map(tuple, spans.tolist())), deduped_bytes)
    return expected


def found(spark, rows, min_bytes: int) -> dict[int, tuple]:
    result = remove_repeated_substrings(corpus(spark, rows), min_bytes).collect()
    assert len(result) == len(texts_by_id(rows))
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result
    }


def test_removed_bytes_match_brute_force_across_chunks(spark):
    ids = random.Random(1).sample(range(10**12), len(TEXTS))
    rows = [*EDGE_CASE_ROWS, *zip(ids, TEXTS)]
    with (
        as_if_large(spark),
        mock.patch.object(prefix_doubling, "CHUNK_BYTES", 4_000),
        mock.patch.object(key_sort, "SLAB_ENTRIES", 3_000),
    ):
        assert found(spark, rows, 100) == brute_force_repeats(rows, 100)


def test_shifted_duplicate_spanning_multiple_batches_is_fully_removed(spark):
    # Synthetic text made of random letters.
    text = "".join(random.Random(0).choices("abcdefghijklmnop ", k=1_030_000))
    rows = [(1, text[30_000:]), (2, text)]
    assert len(rows[0][1]) > key_sort.SLAB_ENTRIES
    result = found(spark, rows, 100)
    assert result[2][1] == [(30_000, 1_030_000)]
    assert result == brute_force_repeats(rows, 100)


def test_decreasing_offset_within_document_starts_new_span():
    block = pack(np.array([[7, 7, 7, 7], [500, 501, 20, 21]]))
    assert sorted(prefix_doubling._repeated_spans(100, block).T.tolist()) == [
        [7, 20, 121],
        [7, 500, 601],
    ]


@pytest.mark.parametrize("length", [9, 32])
def test_binary_alphabet_with_many_partial_matches(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", [9, 1], k=rng.randrange(120)))) for n in range(60)
    ]
    with mock.patch.object(prefix_doubling, "CHUNK_BYTES", 500):
        assert found(spark, rows, length) == brute_force_repeats(rows, length)


def test_empty_corpus(spark):
    assert found(spark, [], 100) == {}


def test_min_bytes_must_exceed_initial_prefix_length(spark):
    with pytest.raises(InputError, match="min_bytes"):
        remove_repeated_substrings(corpus(spark, []), 8)


def test_pack_unpack_round_trips_int64_values():
    matrix = np.random.default_rng(0).integers(-(2**63), 2**63, (4, 50))
    assert (unpack(pack(matrix)) == matrix).all()


def test_hash_collisions_do_not_merge_distinct_pairs():
    left = np.array([0, 1, 2, 1, 0, 2], np.uint64)
    right = (-left * GOLDEN_RATIO_64).view(np.int64)
    assert first_occurrence_indices(left.view(np.int64), right).tolist() == [
        0,
        1,
        2,
        1,
        0,
        2,
    ]


def test_multi_pass_sort_assigns_one_leader_per_key(spark):
    keys = np.random.default_rng(0).zipf(1.3, 3_000) % 10**6 * 1_000
    entries = np.stack([keys, 0 * keys, np.arange(len(keys)), 0 * keys])
    sorter = DistributedKeySort(
        len(keys), follow_first, anywhere, bucket_entries=100, fan_out=4
    )
    assert sorter.n_hops == 3
    input_blocks = [
        block
        for batch in np.array_split(entries, 7, axis=1)
        for block in sorter.send(batch)
    ]
    output_blocks = sorter.results(
        create_local_df(spark, input_blocks, BLOCK_SCHEMA)
    ).collect()
    members, leaders = np.hstack([unpack(row.block) for row in output_blocks])

    key_counts = Counter(keys)
    assert sorted(members) == [i for i, key in enumerate(keys) if key_counts[key] > 1]
    leaders = list(map(dict(zip(members, leaders)).get, leaders))
    assert (keys[members] == keys[leaders]).all()
    assert len(set(leaders)) == len(set(keys[members]))
