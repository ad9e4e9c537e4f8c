import re

import pytest

from lotclock.errors import InputError
from lotclock.llm.licenses import scan_licenses
from lotclock.llm.notices import FAMILY_PHRASES, NOTICES, Notice
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, ascii_lower, corpus
from tests.support import assert_same_rows

TEXTS = [
    "MIT License",
    "...mit--\nLICENSE; the Apache_License! cc cc by by",
    "mit licenses, émit license, mit license é, gnu general license",
    "MİT license and mit license",
    f"{LONG_TEXT} GNU General Public License",
    "cc by " * 3_000,
]


def brute_force_license_matches(doc_id, text) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = {
        start: label
        for phrase, label in FAMILY_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    position_bounds = min(matches, default=None), max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        *position_bounds,
        ",".join(sorted(set(matches.values()))),
    )


def test_license_family_detection_matches_brute_force(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[1])]
    scanned = scan_licenses(corpus(spark, rows)).collect()
    assert_same_rows(
        [row[:6] for row in scanned],
        [brute_force_license_matches(*row) for row in rows],
    )
    for row in scanned:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_notice_match_requires_key_phrases_and_most_words_aligned(spark):
    texts = {
        "reworded": "Licensed to you under the Apache License (Version 2.0)",
        "other version": "Licensed under the Apache License, Version 1.1",
        "key far away": "Licensed under the Apache License, Version a b c d e f g h 2.0",
        "keys alone": "x x x x x x x x x x Mozilla Public License 2.0",
        "no key": "This Source Code Form is subject to the terms of the Mozilla License, v. 2.0",
    }
    verbatim = [re.sub("[{}]", "", notice.template) for notice in NOTICES]
    docs_df = corpus(spark, list(enumerate([*texts.values(), *verbatim])))
    rows = scan_licenses(docs_df).orderBy("doc_id").collect()

    results = dict(zip(texts, rows))
    assert (results["reworded"].labels, results["reworded"].score) == (
        "apache,apache-2.0",
        1,
    )
    assert results["other version"].labels == results["key far away"].labels == "apache"
    assert results["keys alone"].labels == "" and 0 < results["keys alone"].score < 0.6
    assert (results["no key"].labels, results["no key"].score) == ("", 0)
    for notice, row in zip(NOTICES, rows[len(texts) :]):
        assert notice.label in row.labels.split(",") and row.score == 1


def test_rejects_notice_without_key_phrase():
    with pytest.raises(InputError, match="key phrase"):
        Notice("vague", "some words")


def test_empty_corpus(spark):
    assert scan_licenses(corpus(spark, [])).collect() == []
