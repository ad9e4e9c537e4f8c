import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from lotclock.llm.components import connected_components
from lotclock.llm.linking import cluster_buckets
from lotclock.llm.near_dedup import (
    TensoredMinHash,
    drop_near_duplicates,
    mark_near_duplicates,
)
from lotclock.operators.bounded import create_local_df
from lotclock.storage.scratch import Workspace
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    texts_by_id,
    generate_text,
    shingle_set,
)
from tests.support import as_if_large, assert_same_rows

WORDS = generate_text(400, "sliding").split()
TEXTS = [
    "Two  WORDS",
    "two words",
    "two words more",
    replace_random_words(LONG_TEXT, 300, "long"),
    # 17 of 20 shared shingles is exactly the 85% threshold; 16 of 19 is just below it.
    *(" ".join(generate_text(24, "enough").split()[:n]) for n in (24, 21)),
    *(" ".join(generate_text(23, "short").split()[:n]) for n in (23, 20)),
    # Only adjacent sliding windows meet the similarity threshold.
    *(" ".join(WORDS[start : start + 104]) for start in range(0, 140, 7)),
    *(replace_random_words(generate_text(150, "near"), n % 5, n) for n in range(150)),
    *(f"{generate_text(100, 'quoted')} {generate_text(n, n)}" for n in range(4, 44)),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *zip(random.Random(1).sample(range(10**12), len(TEXTS)), TEXTS),
]


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(sets: dict[int, set], threshold_pct: int) -> dict[int, int]:
    pairs = combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    return reference_connected_components(
        sets,
        (
            (a, b)
            for a, b in pairs
            if (100 + threshold_pct) * len(sets[a] & sets[b])
            >= threshold_pct * (len(sets[a]) + len(sets[b]))
        ),
    )


@pytest.fixture(scope="module")
def sets():
    return {doc_id: shingle_set(text) for doc_id, text in texts_by_id(ROWS).items()}


def test_components_match_brute_force_without_broadcast(spark, sets):
    expected = [
        (n, len(sets[n]), root, n == root)
        for n, root in brute_force_clusters(sets, 85).items()
    ]
    with as_if_large(spark):
        actual = mark_near_duplicates(
            corpus(spark, ROWS), TensoredMinHash(percent=85)
        ).collect()
    assert_same_rows(actual, expected)


def test_drop_duplicates_keeps_one_full_row_per_component(spark, sets):
    docs_df = corpus(spark, ROWS)
    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(
        set(brute_force_clusters(sets, 80).values())
    )
    assert set(deduped_rows) <= set(docs_df.collect())


def test_empty_corpus(spark):
    assert mark_near_duplicates(corpus(spark, [])).collect() == []


def test_finds_duplicate_pairs_dissimilar_to_initial_pivots(spark):
    shingle_rows = [
        (n, [*range(100 * (n % 12), 100 * (n % 12) + 30), -1 - n]) for n in range(24)
    ]
    buckets_df = spark.range(24).selectExpr("0L AS bucket", "id AS doc_id")
    shingles_df = create_local_df(
        spark, shingle_rows, "doc_id long, shingles array<long>"
    )
    with Workspace() as workspace:
        actual = cluster_buckets(buckets_df, shingles_df, 85, workspace).collect()
    assert_same_rows(actual, [(n + 12, n) for n in range(12)])


def test_connected_components_on_long_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(1_000), 160)
    edges = [*pairwise(nodes[:40]), *pairwise(sorted(nodes[40:80]))]
    edges += [(1_000, leaf) for leaf in nodes[80:]]
    expected = reference_connected_components([*nodes, 1_000], edges).items()
    with Workspace() as workspace:
        actual = connected_components(
            create_local_df(spark, edges, "a long, b long"), workspace
        ).collect()
    assert_same_rows(actual, [(node, root) for node, root in expected if node != root])


def test_half_key_collision_rate_matches_false_negative_model():
    minhash = TensoredMinHash()
    texts = [generate_text(104, n) for n in range(400)]
    keys = [
        np.array(minhash.sketches(pa.array(batch)).field("half_keys").to_pylist())
        for batch in (texts, [" ".join(text.split()[:89]) for text in texts])
    ]
    match_counts = (keys[0] == keys[1]).sum(axis=1)
    match_prob = 0.85**minhash.hashes_per_half
    assert match_counts.mean() == pytest.approx(minhash.n_halves * match_prob, rel=0.03)
    assert match_counts.var() == pytest.approx(
        minhash.n_halves * match_prob * (1 - match_prob), rel=0.25
    )
    assert match_counts.min() >= 2 and minhash.miss_chance(0.85) < 1e-6
