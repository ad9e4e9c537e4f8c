"""Licence detection with a positional index of rare words, using built-in Spark functions.

A single pass reduces each document to the positions of words that occur in any notice. Its rarest
words select the candidate notices. The notice and document postings are then aligned by relative
position, and a notice matches only where all its key phrases are at the expected positions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lotclock.llm.documents import ascii_lower, read_documents, text_or_empty
from lotclock.llm.notices import FAMILY_PHRASES, NOTICES, SEPARATORS, Notice
from lotclock.operators.bounded import collect_bounded, create_local_df
from lotclock.storage.scratch import materialize

MATCH_KEYS = ["row_key", "notice", "start"]


@dataclass(frozen=True)
class _NoticeIndex:
    """The notices, identified by list position, and the corpus IDF weights of their words.

    The derived tables have at most one row per template word, so they are safe to broadcast.
    """

    spark: SparkSession
    notices: Sequence[Notice]
    idf: Mapping[str, float]

    def probes(self) -> dict[str, list[int]]:
        """Map words to candidate notice ids, keying each notice by its rarest required word."""
        notices_by_word: dict[str, list[int]] = {}
        for notice_id, notice in enumerate(self.notices):
            required = (word for _, words in notice.key_phrases for word in words)
            notices_by_word.setdefault(max(required, key=self.idf.get), []).append(
                notice_id
            )
        return notices_by_word

    def postings(self) -> DataFrame:
        """Return each template word's offset, IDF weight and key phrase, if any."""
        rows = []
        for notice_id, notice in enumerate(self.notices):
            phrase_by_offset = {
                start + i: (start, len(words))
                for start, words in notice.key_phrases
                for i in range(len(words))
            }
            for offset, word in enumerate(notice.words):
                phrase = phrase_by_offset.get(offset, (None, None))
                rows.append((word, notice_id, offset, self.idf[word], *phrase))
        schema = "word string, notice int, offset int, idf double, phrase int, phrase_length int"
        return broadcast(create_local_df(self.spark, rows, schema))

    def totals(self) -> DataFrame:
        """Return each notice's label, key phrase count and total IDF weight."""
        rows = [
            (
                notice_id,
                notice.label,
                len(notice.key_phrases),
                sum(map(self.idf.get, notice.words)),
            )
            for notice_id, notice in enumerate(self.notices)
        ]
        schema = "notice int, label string, n_phrases int, full_weight double"
        return broadcast(create_local_df(self.spark, rows, schema))


def _index_documents(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Materialize one row per document, with its licence words and their positions in ``hits``."""
    words = array_remove(split(ascii_lower(text_or_empty()), f"[{SEPARATORS}]+"), "")

    def to_posting(word: Column, position: Column) -> Column:
        posting = struct(word.alias("word"), position.alias("position"))
        return when(word.isin(*vocabulary), posting)

    return materialize(
        docs.select("doc_id", words.alias("words")).select(
            monotonically_increasing_id().alias("row_key"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            array_compact(transform("words", to_posting)).alias("hits"),
        )
    )


def _compute_idf(indexed: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed IDF of every licence word over all documents."""
    counts = indexed.select(explode(array_distinct("hits.word"))).groupBy("col").count()
    doc_freq = dict(collect_bounded(counts, len(vocabulary), "licence words"))
    n_docs = indexed.count()
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freq.get(word, 0)))
        for word in vocabulary
    }


def _align_with_notices(indexed: DataFrame, index: _NoticeIndex) -> DataFrame:
    """Join each document's words to the postings of its candidate notices.

    ``start`` is the document position at which the notice must begin for the two words to align.
    """
    probes = index.probes()
    notices_by_word = map_from_arrays(lit(list(probes)), lit(list(probes.values())))
    rare_words = array_intersect(lit(list(probes)), "hits.word")
    candidates = flatten(transform(rare_words, lambda word: notices_by_word[word]))
    return (
        indexed.select("row_key", "hits", candidates.alias("tried"))
        .filter(size("tried") > 0)
        .select("row_key", "tried", inline("hits"))
        .join(index.postings(), "word")
        .filter(array_contains("tried", col("notice")))
        .withColumn("start", (col("position") - col("offset")).cast("long"))
        .select(*MATCH_KEYS, "offset", "idf", "phrase", "phrase_length")
    )


def _find_notice_matches(
    aligned: DataFrame, index: _NoticeIndex, slop: int
) -> DataFrame:
    """Find positions where all of a notice's key phrases match, with ``label`` and ``coverage``."""
    phrases = (
        aligned.filter(col("phrase").isNotNull())
        .groupBy(*MATCH_KEYS, "phrase", "phrase_length")
        .count()
        .filter("count = phrase_length")
        .select(*MATCH_KEYS, "phrase")
    )
    starts = explode(sequence(col("start") - slop, col("start") + slop)).alias("start")
    anchors = phrases.select("row_key", "notice", col("start").alias("anchor"), starts)
    matches = aligned.select(*MATCH_KEYS, "offset", "idf").unionByName(phrases, True)
    word = when(col("offset").isNotNull(), struct("offset", "idf"))
    weight = aggregate(sort_array("words"), lit(0.0), lambda acc, word: acc + word.idf)
    return (
        anchors.join(matches, MATCH_KEYS)
        .groupBy("row_key", "notice", "anchor")
        .agg(collect_set(word).alias("words"), collect_set("phrase").alias("phrases"))
        .join(index.totals(), "notice")
        .filter(size("phrases") == col("n_phrases"))
        .withColumn("coverage", F.round(weight / col("full_weight"), 9))
    )


def scan_licenses(
    docs: DataFrame,
    families: Mapping[str, str] = FAMILY_PHRASES,
    notices: Sequence[Notice] = NOTICES,
    min_coverage: float = 0.6,
    slop: int = 3,
) -> DataFrame:
    """Detect the licences mentioned in each text, returning one row per row of ``docs``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarise matches of the phrases
    in ``families``, using zero-based word positions. ``labels`` adds every notice whose key phrases
    all match and that has at least ``min_coverage`` of its IDF weight within ``slop`` words of the
    expected position. ``score`` is the best coverage among notices whose key phrases match, or 0.

    A null or empty text has no words, null positions and empty labels. Long texts are not
    truncated. Null and duplicate ids are passed through, other columns are ignored, and empty
    input gives an empty result.
    """
    patterns = [
        *(Notice(label, f"{{{phrase}}}") for phrase, label in families.items()),
        *notices,
    ]
    vocabulary = sorted({word for notice in patterns for word in notice.words})
    indexed = _index_documents(docs, vocabulary)
    index = _NoticeIndex(docs.sparkSession, patterns, _compute_idf(indexed, vocabulary))

    is_family = col("notice") < len(families)

    def concat_labels(condition: Column) -> Column:
        return concat_ws(",", sort_array(collect_set(when(condition, col("label")))))

    match_summary = (
        _find_notice_matches(
            materialize(_align_with_notices(indexed, index)), index, slop
        )
        .groupBy("row_key")
        .agg(
            count_if(is_family).alias("n_base"),
            F.min(when(is_family, col("anchor"))).alias("first_word"),
            F.max(when(is_family, col("anchor"))).alias("last_word"),
            concat_labels(is_family).alias("base_labels"),
            concat_labels(is_family | (col("coverage") >= min_coverage)).alias(
                "labels"
            ),
            F.max(when(~is_family, col("coverage"))).alias("score"),
        )
    )
    scanned = (
        indexed.drop("hits").join(match_summary, "row_key", "left").drop("row_key")
    )
    return scanned.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences mentioned in each document, with their positions."""
    return scan_licenses(read_documents(spark, data_dir))
