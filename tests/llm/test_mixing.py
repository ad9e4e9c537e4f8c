from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotclock.errors import InputError
from lotclock.llm.mixing import (
    DEFAULT_MIX_CONFIG,
    MixConfig,
    apportion,
    allocate_capped_shares,
    mix_documents,
    plan_mix,
    sainte_lague,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    corpus,
    texts_by_id,
    generate_text,
    split_words,
)
from tests.support import as_if_large

SOURCES = ["hot", "hot", "hot", "b", "Z", "é", ""]
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, generate_text(20 + n * 7 % 300, n), None, SOURCES[n % 7])
        for n in range(700)
    ),
    (700, "three small words", None, "tiny"),
    (701, None, None, "wordless"),
]
APPORTIONMENT_INPUTS = st.lists(
    st.tuples(st.integers(1, 40), st.integers(1, 12)), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(APPORTIONMENT_INPUTS, st.data())
def test_sainte_lague_matches_sequential_allocation(parties, data):
    votes, caps = map(np.array, zip(*parties))
    n_seats = data.draw(st.integers(0, int(caps.sum())))
    seats = np.zeros_like(caps)
    for _ in range(n_seats):
        seats[np.where(seats < caps, votes / (2 * seats + 1), -1).argmax()] += 1
    assert sainte_lague(votes.astype(float), caps, n_seats).tolist() == seats.tolist()


def test_excess_over_cap_is_fully_redistributed():
    shares = allocate_capped_shares(
        100, np.array([5.0, 2, 1, 0]), np.array([10, 50, 500, 500])
    )
    assert shares.tolist() == [10, 50, 40, 0]


def test_shard_quotas_are_proportional_and_balanced():
    config = MixConfig((5, 2, 1), scale=0.5, n_shards=10, block_words=2_048)
    plan = apportion(np.array([8, 4, 4]) * 10**12, np.array([5.0, 2, 1]), config)
    ideal_quotas = plan.targets[:, None] / 2_048 / 10
    assert np.abs(plan.quotas - ideal_quotas).max() < 2
    assert np.ptp(plan.quotas.sum(axis=0)) <= 1


def test_weights_are_validated():
    assert MixConfig({"a": 2}).weights_of(["a", None]).tolist() == [2, 0]
    with pytest.raises(InputError, match="weight"):
        MixConfig((1, -1)).weights_of(["a", "b"])


def test_plan_meets_targets_within_max_epochs(spark):
    with as_if_large(spark):
        plan = plan_mix(corpus(spark, ROWS), DEFAULT_MIX_CONFIG).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(split_words(text)) for doc_id, text in texts_by_id(ROWS).items()
    }
    by_source = defaultdict(list)
    shard_sizes = Counter()
    for row in plan:
        by_source[row.source].append(row)
        sample_counts = np.zeros(row.size, int)
        for doc_slice in row.slices:
            sample_counts[doc_slice.start : doc_slice.start + doc_slice.length] += 1
            shard_sizes[doc_slice.shard] += doc_slice.length
        assert sample_counts.sum() == row.taken and sample_counts.max(initial=0) <= 2
    assert len(shard_sizes) == 16 and np.ptp(list(shard_sizes.values())) <= 1

    source_order = ["", "Z", "b", "hot", "tiny", "wordless", "é", None]
    sizes = np.array(
        [sum(row.size for row in by_source[source]) for source in source_order]
    )
    targets = allocate_capped_shares(
        1.5 * sizes.sum(), np.array([5.0, 2, 1, 5, 2, 1, 5, 2]), 2 * sizes
    )
    for source, size, target in zip(source_order, sizes, targets):
        assert {(row.source_size, row.target) for row in by_source[source]} == {
            (size, target)
        }
        assert abs(sum(row.taken for row in by_source[source]) - target) <= 1


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = corpus(spark, ROWS[len(EDGE_CASE_ROWS) :])
    config = MixConfig((1,), scale=0.5, block_words=64)
    baseline, repartitioned, reseeded = (
        sorted(
            plan_mix(df, replace(config, seed=seed)).select("doc_id", "taken").collect()
        )
        for df, seed in ((docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1))
    )
    assert baseline == repartitioned != reseeded


def test_mix_documents_samples_full_rows_by_source_weight(spark):
    docs_df = corpus(spark, ROWS)
    mixed_df = mix_documents(
        docs_df, MixConfig({"hot": 1, "b": 2}, scale=0.24, max_epochs=2)
    )
    assert mixed_df.columns == docs_df.columns
    row_counts = Counter(mixed_df.collect())
    word_counts = Counter()
    assert set(row_counts) <= set(docs_df.collect()) and max(row_counts.values()) == 2
    for row in row_counts.elements():
        word_counts[row.source] += len(split_words(row.text))
    assert set(word_counts) == {"hot", "b"} and word_counts["b"] / word_counts[
        "hot"
    ] == pytest.approx(2, rel=0.05)


def test_empty_corpus(spark):
    assert mix_documents(corpus(spark, []), DEFAULT_MIX_CONFIG).collect() == []
