from collections import defaultdict
from pathlib import Path

import duckdb

from lotclock.llm import exact_dedup
from lotclock.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, ascii_lower, corpus, texts_by_id
from tests.support import as_if_large, assert_same_rows

TEXTS = [
    "Same Text",
    "sAME tEXT",
    "same text ",
    "same next",
    "École",
    "école",
    LONG_TEXT,
    LONG_TEXT[:-1] + "#",
    *["a frequent copy"] * 300,
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(TEXTS)]


def brute_force_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts_by_id(rows).items():
        groups[ascii_lower(text)].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


def test_duplicate_groups_match_brute_force_without_broadcast(spark):
    with as_if_large(spark):
        assert_same_rows(
            mark_exact_duplicates(corpus(spark, ROWS)).collect(),
            brute_force_dedup(ROWS),
        )


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = corpus(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    rows = deduped_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        {row[1] for row in brute_force_dedup(ROWS)}
    )
    assert set(rows) <= set(docs_df.collect())


def test_empty_corpus(spark):
    assert mark_exact_duplicates(corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        sql = Path(exact_dedup.__file__).with_name("exact_duplicates.sql").read_text()
        expected = connection.execute(sql).fetchall()
    assert_same_rows(exact_duplicates(spark, medium_dir).collect(), expected)
