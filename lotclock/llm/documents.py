"""Corpus table readers and document transformations shared by several operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json, translate

from lotclock.operators.bounded import broadcast_if_small
from lotclock.storage.scratch import materialize


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` (from ``quality`` or ``toxic``) for the labelled documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", col(label_col).alias("label"))


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the materialized table ``ids``."""
    return _join_on_doc_id(docs, ids, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in the materialized table ``ids``."""
    return _join_on_doc_id(docs, ids, "left_anti")


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(ids.select("doc_id")).alias("listed")
    return docs.alias("docs").join(
        join_keys, col("docs.doc_id") == col("listed.doc_id"), how
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, for operators that use it as a unique key in their results.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is
    kept; the other columns break ties.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize(duplicate_ids)
    duplicate_rows = semi_join_ids(docs, duplicate_ids).select(struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("best")
    deduplicated = duplicate_rows.groupBy("row.doc_id").agg(max_row).select("best.*")
    return anti_join_ids(docs, duplicate_ids).union(deduplicated)


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return a unique ``doc_id`` and non-null ``text`` per document; see ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
