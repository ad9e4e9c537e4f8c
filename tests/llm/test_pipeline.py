"""End-to-end tests for the corpus pipeline, including recovery from repeated executor loss."""

from collections import Counter
from unittest import mock

import pytest

import corpus_pipeline
from lotclock.storage import scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    generate_text,
    write_corpus,
)
from tests.support import simulate_executor_loss

CLEAN = [(n, generate_text(150, n), f"source {n % 3}") for n in range(90)]
# A placeholder insult marks the toxic documents.
TOXIC = [
    (n, f"{generate_text(70, n)} zzyzx! {generate_text(70, -n)}", "source 0")
    for n in range(100, 120)
]
DUPLICATES = [
    (200, CLEAN[0][1].replace("a", "A"), None),
    (201, replace_random_words(CLEAN[1][1], 1, 0), "source 1"),
]
ROWS = CLEAN + TOXIC + DUPLICATES


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    labels = (
        [(n, 0) for n in range(60)] + [(n, 1) for n in range(100, 112)] + [(60, None)]
    )
    return write_corpus(tmp_path_factory.mktemp("corpus"), ROWS, labels)


def test_each_stage_handles_edge_cases_despite_executor_loss(spark, data_dir):
    def store_with_executor_loss(df, path, original_store=scratch._store):
        table = original_store(df, path)
        simulate_executor_loss(spark)
        return table

    docs_df = corpus(
        spark, EDGE_CASE_ROWS + [(n, text, None, source) for n, text, source in ROWS]
    )
    input_rows, ids_by_stage = docs_df.collect(), {}
    with mock.patch.object(scratch, "_store", store_with_executor_loss):
        for name, stage in corpus_pipeline.PIPELINE_STAGES:
            docs_df = scratch.materialize(stage(spark, docs_df, data_dir))
            rows = docs_df.collect()
            assert name == "packing" or set(rows) <= set(input_rows)
            ids_by_stage[name] = Counter(
                row.doc_id for row in rows if name != "packing" or row.piece == 0
            )

    assert Counter(row.doc_id for row in input_rows) - ids_by_stage[
        "toxicity"
    ] == Counter(range(100, 120))
    assert ids_by_stage["toxicity"] - ids_by_stage["exact_dedup"] == Counter(
        [0, -(2**63), -7, -3, -2, None]
    )
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == Counter([201])
    assert set(ids_by_stage["source_mixing"]) <= set(ids_by_stage["near_dedup"])
    assert max(ids_by_stage["source_mixing"].values()) == 2
    assert ids_by_stage["packing"] == ids_by_stage["source_mixing"]


def test_full_run_packs_only_documents_that_pass_filters(spark, data_dir):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}
    assert len(packed_ids) > 60 and packed_ids <= {*range(1, 90), 200}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.PIPELINE_STAGES).values())
def test_empty_corpus(spark, data_dir, stage):
    assert stage(spark, corpus(spark, []), data_dir).collect() == []
