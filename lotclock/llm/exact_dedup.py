"""Exact deduplication by progressive refinement, using built-in Spark functions.

Documents are grouped by length, and groups of two or more are split by a hash of the text prefix.
Only the remaining duplicate candidates are normalised and hashed in full.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from lotclock.llm.documents import (
    ascii_lower,
    prepare_texts,
    deduplicate_by_id,
    read_documents,
    semi_join_ids,
    anti_join_ids,
)
from lotclock.llm.groups import find_rows_with_duplicate_keys
from lotclock.storage.scratch import Workspace, materialize

PREFIX_CHARS = 256


def _drop_singletons(signatures: DataFrame, *keys: str) -> DataFrame:
    """Drop documents in groups of size 1. The join key is ``doc_id``, which avoids skew."""
    groups = signatures.groupBy(*keys).agg(
        count("*").alias("size"), F.max("doc_id").alias("only")
    )
    singleton_ids = groups.filter("size = 1").select(col("only").alias("doc_id"))
    return signatures.join(singleton_ids, "doc_id", "left_anti")


def find_duplicate_groups(texts: DataFrame, ignore_case: bool) -> DataFrame:
    """Find documents with duplicate text in the output of ``prepare_texts``.

    The result has ``doc_id``, ``first_id``, ``last_id`` and ``group_size``.
    """
    normalise = ascii_lower if ignore_case else (lambda text: text)
    length = octet_length("text").alias("length")
    prefix_hash = xxhash64(normalise(substring("text", 1, PREFIX_CHARS))).alias(
        "prefix_hash"
    )
    full_hash = unhex(sha2(normalise(col("text")), 256)).alias("full_hash")
    with Workspace() as workspace:
        signatures = workspace.store(texts.select("doc_id", length, prefix_hash))
        same_length = _drop_singletons(signatures, "length")
        same_prefix = _drop_singletons(same_length, "length", "prefix_hash")
        candidates = semi_join_ids(texts, workspace.store(same_prefix.select("doc_id")))
        groups = find_rows_with_duplicate_keys(
            workspace.store(candidates.select("doc_id", full_hash)), "full_hash"
        )
        return materialize(groups.select("doc_id", "first_id", "last_id", "group_size"))


def mark_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Among documents with equal text, the one with the largest id is kept. ``ignore_case`` applies
    to ASCII letters only. Null text is treated as empty, and texts of any length are compared in
    full. Rows with a null id are dropped, rows with the same id count once (``deduplicate_by_id``),
    and other columns are ignored. Empty input produces an empty result.
    """
    texts = prepare_texts(docs)
    keep_id = coalesce("last_id", "doc_id")
    return (
        texts.select("doc_id")
        .join(find_duplicate_groups(texts, ignore_case), "doc_id", "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (keep_id == col("doc_id")).alias("kept"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return one row, with all columns, for each document ``mark_exact_duplicates`` keeps."""
    duplicates = find_duplicate_groups(prepare_texts(docs), ignore_case)
    return anti_join_ids(
        deduplicate_by_id(docs), duplicates.filter("doc_id != last_id")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates in the corpus and add the SHA-256 of each normalised text."""
    docs = read_documents(spark, data_dir)
    digest = sha2(ascii_lower("text"), 256).alias("text_sha256")
    return mark_exact_duplicates(docs).join(
        prepare_texts(docs).select("doc_id", digest), "doc_id"
    )
