"""Remove passages that occur earlier in the corpus (suffix-array deduplication, Lee et al. 2022).

``prefix_doubling`` finds the repeated substrings. Two prefilters reduce its input: exact duplicates
of earlier documents are removed in full, and ``anchors`` prunes text that cannot contain a repeat.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    least,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from lotclock.errors import InputError
from lotclock.llm.anchors import find_candidate_segments
from lotclock.llm.arrays import to_list_array
from lotclock.llm.documents import prepare_texts, read_documents, anti_join_ids
from lotclock.llm.exact_dedup import find_duplicate_groups
from lotclock.llm.prefix_doubling import SEED_BYTES, find_repeated_spans
from lotclock.storage.scratch import Workspace, materialize

MIN_BYTES_LIMIT = 2**16
_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"
_WHOLE_TEXT = 2**31


def _merge_spans(covered: pa.Array) -> pa.Array:
    """Merge each document's overlapping or adjacent spans, which must already be sorted."""
    doc_idx = covered.value_parent_indices().to_numpy()
    spans = covered.flatten()
    starts, stops = (
        doc_idx << 32 | spans.field(name).to_numpy() for name in ("start", "stop")
    )
    max_stops = np.maximum.accumulate(stops)
    is_start = np.append(True, starts[1:] > max_stops[:-1])
    merged = [starts[is_start] % 2**32, max_stops[np.roll(is_start, -1)] % 2**32]
    offsets = doc_idx[is_start].searchsorted(np.arange(len(covered) + 1))
    return to_list_array(pa.StructArray.from_arrays(merged, ["start", "stop"]), offsets)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted byte spans. The casts and ``concat_ws`` preserve partial UTF-8 characters."""

    def concat_gaps(content: Column) -> Column:
        starts = array_prepend(spans["stop"].cast("array<int>"), 0)
        stops = array_append(spans["start"].cast("array<int>"), length(content))
        gaps = zip_with(starts, stops, lambda a, b: substring(content, a + 1, b - a))
        return concat_ws("", gaps.cast("array<string>")).cast("binary")

    # Bind the bytes to a lambda variable so they are copied out of the row once, not once per gap.
    return transform(array(data), concat_gaps)[0]


def _covered_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return a materialized table of ``doc_id`` and its merged repeated spans (``covered``)."""
    texts = texts.filter(octet_length("text") >= min_bytes)
    duplicates = find_duplicate_groups(texts, ignore_case=False).filter(
        "doc_id != first_id"
    )
    originals = anti_join_ids(texts, duplicates)
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    sorted_spans = sort_array(collect_list(struct("start", "stop")))
    with Workspace() as workspace:
        segments = find_candidate_segments(originals, n_bytes, min_bytes, workspace)
        return materialize(
            find_repeated_spans(segments, min_bytes, workspace)
            .union(duplicates.select("doc_id", lit(0), lit(_WHOLE_TEXT)))
            .groupBy("doc_id")
            .agg(arrow_udf(_merge_spans, _SPANS_SCHEMA)(sorted_spans).alias("covered"))
        )


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that has an earlier occurrence.

    Occurrences are ordered by document id, then by start offset. Matches may overlap, never cross
    documents and are evaluated on the original input. Each output row has ``doc_id``, ``n_bytes``,
    the removed ``spans`` and the remaining UTF-8 bytes (``kept``), which may be cut mid-character.

    Null text is treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts
    are searched in full. Rows with a null id are dropped, rows sharing an id are deduplicated
    (``deduplicate_by_id``), other columns are ignored, and empty input yields an empty result.
    """
    if not SEED_BYTES < min_bytes <= MIN_BYTES_LIMIT:
        raise InputError(
            f"min_bytes must be from {SEED_BYTES + 1} to {MIN_BYTES_LIMIT}"
        )
    texts = prepare_texts(docs)
    data = col("text").cast("binary")
    n_bytes = octet_length("text").cast("long")

    def clip_span(span: Column) -> Column:
        return span.withField("stop", least(span["stop"], n_bytes))

    return (
        texts.join(_covered_spans(texts, min_bytes), "doc_id", "left")
        .withColumn("spans", transform(coalesce("covered", array()), clip_span))
        .withColumn("kept", _remove_spans(data, col("spans")))
        .select("doc_id", n_bytes.alias("n_bytes"), "spans", "kept")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's repeats of at least 100 bytes and hash its remaining bytes."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
