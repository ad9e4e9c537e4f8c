"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here they form a small set of
half keys, and each pair of half keys is the key of one table (Andoni and Indyk 2006), so 96
minhashes yield 276 tables of 8. Documents that collide in a table are candidates, which
``linking`` verifies against their full shingle sets.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from lotclock.llm.arrays import mix64, to_list_array
from lotclock.llm.batches import map_text_batches
from lotclock.llm.documents import (
    prepare_texts,
    deduplicate_by_id,
    read_documents,
    semi_join_ids,
    anti_join_ids,
)
from lotclock.llm.groups import find_rows_with_duplicate_keys
from lotclock.llm.linking import MAX_SMALL_BUCKET_SIZE, cluster_buckets
from lotclock.llm.words import distinct_per_row, shingles
from lotclock.storage.scratch import Workspace, materialize

_SKETCH_SCHEMA = "struct<n_shingles: long, set_hash: binary, half_keys: array<long>>"


@dataclass(frozen=True)
class TensoredMinHash:
    """MinHash LSH over word shingles, with ``percent`` as the Jaccard similarity threshold."""

    percent: int = 80
    shingle_words: int = 5
    n_halves: int = 24
    hashes_per_half: int = 4
    seed: int = 0

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative probability at this similarity: 6e-7 at 0.85 by default."""
        p_match = similarity**self.hashes_per_half
        n = self.n_halves
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the 64-bit hashes of each text's distinct shingles."""
        hashes, offsets = distinct_per_row(*shingles(texts, self.shingle_words))
        return to_list_array(hashes.view(np.int64), offsets)

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, hash and half keys of each text's shingle set."""
        hashes, offsets = distinct_per_row(*shingles(texts, self.shingle_words))
        sizes = np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets.tolist())
        ]

        shape = (self.n_halves, self.hashes_per_half)
        multipliers = (
            np.random.default_rng(self.seed).integers(2**32, size=shape, dtype="u4") | 1
        )
        hashes32 = hashes.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        keys = np.tile(mix64(np.arange(self.n_halves)), (len(texts), 1))
        minhashes = np.zeros(len(texts), np.uint64)
        for (half, _), multiplier in np.ndenumerate(multipliers):
            minhashes[sizes > 0] = np.minimum.reduceat(hashes32 * multiplier, starts)
            keys[:, half] = mix64(keys[:, half] + minhashes)
        half_keys = to_list_array(
            keys.view(np.int64).ravel(), np.arange(len(texts) + 1) * self.n_halves
        )
        columns = [sizes, pa.array(digests, pa.binary()), half_keys]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "set_hash", "half_keys"]
        )


def _lsh_table_keys(half_keys: Column) -> Column:
    """Build an LSH table key for each pair of a document's half keys, which must be sorted."""

    def hash_with_preceding(key: Column, index: Column) -> Column:
        return transform(
            F.slice(half_keys, 1, index), lambda other: xxhash64(other, key)
        )

    return flatten(transform(half_keys, hash_with_preceding))


def _build_lsh_buckets(sketches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``bucket`` and ``doc_id`` for every group of documents that collide in an LSH table.

    A half key unique to one document can't be part of a shared key, so most documents are filtered
    out before their table keys are built. A group that collides in many tables forms one bucket,
    and ``bucket`` is null for all oversized buckets.
    """
    halves = find_rows_with_duplicate_keys(
        sketches.select("doc_id", explode("half_keys").alias("key")), "key"
    )
    shared = halves.groupBy("doc_id").agg(
        sort_array(collect_list("key")).alias("halves")
    )
    shared = workspace.store(shared.filter(size("halves") > 1))
    keys = shared.select("doc_id", explode(_lsh_table_keys(col("halves"))).alias("key"))
    bucket = when(
        col("group_size") <= MAX_SMALL_BUCKET_SIZE, col("members_hash")
    ).alias("bucket")
    return workspace.store(
        find_rows_with_duplicate_keys(keys, "key").select(bucket, "doc_id").distinct()
    )


def _mark_components(texts: DataFrame, minhash: TensoredMinHash) -> DataFrame:
    sketch = map_text_batches(minhash.sketches, _SKETCH_SCHEMA, "text").alias("sketch")
    shingle_set = map_text_batches(minhash.shingle_sets, "array<long>", "text").alias(
        "shingles"
    )
    with Workspace() as workspace:
        sketches = workspace.store(
            texts.select("doc_id", sketch).select("doc_id", "sketch.*")
        )
        non_empty = sketches.filter("n_shingles > 0")
        # Deduplicate identical shingle sets so that only the first document enters the search.
        duplicates = find_rows_with_duplicate_keys(
            non_empty.select("doc_id", "set_hash"), "set_hash"
        )
        duplicates = workspace.store(
            duplicates.filter("doc_id != first_id").select("doc_id", "first_id")
        )
        buckets = _build_lsh_buckets(anti_join_ids(non_empty, duplicates), workspace)
        sets = workspace.store(
            semi_join_ids(texts, buckets).select("doc_id", shingle_set)
        )
        components = cluster_buckets(buckets, sets, minhash.percent, workspace)

        component_id = coalesce("component_id", "stand_in")
        return materialize(
            sketches.join(duplicates, "doc_id", "left")
            .withColumn("stand_in", coalesce("first_id", "doc_id"))
            .join(components.toDF("stand_in", "component_id"), "stand_in", "left")
            .select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
            )
        )


def mark_near_duplicates(
    docs: DataFrame, minhash: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Each connected component of near duplicates is identified by its smallest id, which is the
    document kept. A null text or one without words has no shingles and forms its own component; a
    text shorter than a shingle is treated as a single shingle. Long texts are not truncated. Rows
    with a null id are dropped, the rest are deduplicated (``deduplicate_by_id``), other columns
    are ignored, and empty input gives an empty result.
    """
    return _mark_components(prepare_texts(docs), minhash)


def drop_near_duplicates(
    docs: DataFrame, minhash: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Return one row per document kept by ``mark_near_duplicates``, with all its columns."""
    return anti_join_ids(
        deduplicate_by_id(docs), mark_near_duplicates(docs, minhash).filter("NOT kept")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have at least 85% Jaccard similarity."""
    return mark_near_duplicates(
        read_documents(spark, data_dir), TensoredMinHash(percent=85)
    )
