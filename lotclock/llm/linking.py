"""Cluster candidate buckets into connected components without enumerating all pairs.

Each round compares a few pivots per bucket with the members outside their component, then removes
those pivots from the bucket. A bucket is resolved once all its members share a component, so one
round usually resolves a duplicate group of any size. The pivot count grows geometrically between
rounds, and no candidate pair that could merge two components is skipped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    row_number,
    sequence,
    struct,
)

from lotclock.llm.components import connected_components
from lotclock.llm.documents import semi_join_ids
from lotclock.llm.groups import find_rows_with_duplicate_keys
from lotclock.operators.bounded import broadcast_if_small, create_local_df
from lotclock.operators.ranking import add_row_numbers
from lotclock.storage.scratch import Workspace

INITIAL_PIVOTS = 4
# The largest bucket guaranteed to be resolved in the first round. Larger buckets are oversized.
MAX_SMALL_BUCKET_SIZE = INITIAL_PIVOTS + 1
PIVOT_GROWTH = 8
# Pivots are joined to bucket members in chunks of this size, to spread the work across tasks.
MEMBERS_PER_SALT = 64
_MEMBER_COLUMNS = ("bucket", "doc_id", "size", "n_common")


def _meets_similarity_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check whether these set sizes and overlap give at least ``percent`` Jaccard similarity."""
    return (100 + percent) * overlap.cast("long") >= percent * (
        size.cast("long") + other_size
    )


def _rebucket_by_prefix(sets: DataFrame, percent: int) -> DataFrame:
    """Rebucket documents from oversized buckets by their rarest shingles (prefix filtering).

    With shingles ordered from rare to frequent, the first one two documents share bounds their
    overlap by ``n_common``, so similar documents must share a prefix shingle (Xiao et al. 2008).
    This adds no false negatives and separates documents that only quote the same passage.
    """
    shingles = sets.select(
        "doc_id", F.size("shingles").alias("size"), explode("shingles")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("group_size"), "bucket"
    )
    return (
        find_rows_with_duplicate_keys(
            shingles.withColumnRenamed("col", "bucket"), "bucket"
        )
        .withColumn("n_common", row_number().over(frequency_window))
        .filter(
            _meets_similarity_threshold(
                col("n_common"), col("size"), col("n_common"), percent
            )
        )
        .select(*_MEMBER_COLUMNS)
    )


def _add_overlap_bounds(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add each member's set ``size`` and ``n_common``, its maximum overlap via this bucket."""
    sizes = sets.select(
        "doc_id", *(F.size("shingles").alias(n) for n in ("size", "n_common"))
    )
    small_buckets = (
        buckets.filter(isnotnull("bucket"))
        .join(sizes, "doc_id")
        .select(*_MEMBER_COLUMNS)
    )
    sets_to_rebucket = semi_join_ids(sets, buckets.filter(isnull("bucket")))
    return small_buckets.union(_rebucket_by_prefix(sets_to_rebucket, percent))


def _find_unresolved_buckets(members: DataFrame, percent: int) -> DataFrame:
    """Find buckets that may still merge components. ``main_id`` is their most common component."""
    bounds = F.min("min_size").alias("min_size"), F.max("max_common").alias(
        "max_common"
    )
    return (
        members.withColumns({"min_size": col("size"), "max_common": col("n_common")})
        .groupBy("bucket", "component_id")
        .agg(count("*").alias("n_members"), *bounds)
        .groupBy("bucket")
        .agg(
            count("*").alias("n_components"),
            F.max(struct("n_members", "component_id"))["component_id"].alias("main_id"),
            *bounds,
        )
        .filter(col("n_components") > 1)
        .filter(
            _meets_similarity_threshold(
                col("max_common"), col("min_size"), col("min_size"), percent
            )
        )
    )


def _rank_members(
    members: DataFrame, unresolved_buckets: DataFrame, percent: int
) -> DataFrame:
    """Rank bucket members: outside the main component first, then by fewest unshared shingles."""
    max_overlap = least("n_common", "max_common")
    candidates = (
        members.join(broadcast_if_small(unresolved_buckets), "bucket")
        .filter(
            _meets_similarity_threshold(
                max_overlap, col("size"), col("min_size"), percent
            )
        )
        .select(
            *members.columns, (col("component_id") == col("main_id")).alias("in_main")
        )
    )
    n_unshared = col("size") - col("n_common")
    return add_row_numbers(candidates, ["bucket"], ["in_main", n_unshared, "doc_id"])


def _generate_candidate_pairs(
    ranked: DataFrame, n_pivots: int, percent: int
) -> DataFrame:
    """Pair each ``pivot`` with every later bucket ``member`` in another component it could match.

    ``salt`` spreads the chunks of a large bucket across partitions. A small bucket has one chunk.
    """
    n_salts = int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_ids = sequence(
        expr(f"place div {MEMBERS_PER_SALT}"),
        expr(f"(group_size - 1) div {MEMBERS_PER_SALT}"),
    )
    pivots = ranked.filter((col("place") < n_pivots) & ~col("in_main"))
    pivots = pivots.withColumn("part", explode(chunk_ids)).alias("a")
    members = ranked.withColumn("part", expr(f"place div {MEMBERS_PER_SALT}")).alias(
        "b"
    )
    max_overlap = least("a.n_common", "b.n_common")
    return (
        pivots.join(members, ["bucket", "part"])
        .filter("a.place < b.place AND a.component_id != b.component_id")
        .filter(
            _meets_similarity_threshold(
                max_overlap, col("a.size"), col("b.size"), percent
            )
        )
        .groupBy(col("a.doc_id").alias("pivot"), col("b.doc_id").alias("member"))
        .agg((F.max("part") % n_salts).alias("salt"))
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the materialized pairs whose full shingle sets meet the similarity threshold.

    A pivot's set is shuffled once per salt. Without salting, one task would copy it for every
    member of its group, and adaptive execution would miss the skew because the pair rows are small.
    """
    overlap = F.size(array_intersect("pivot_set", "member_set"))
    salts = pairs.select("pivot", "salt").distinct()
    return (
        pairs.join(sets.toDF("member", "member_set"), "member")
        .join(salts.join(sets.toDF("pivot", "pivot_set"), "pivot"), ["pivot", "salt"])
        .filter(
            _meets_similarity_threshold(
                overlap, F.size("pivot_set"), F.size("member_set"), percent
            )
        )
        .select("pivot", "member")
    )


def cluster_buckets(
    buckets: DataFrame, sets: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each document connected to one with a smaller id.

    ``buckets`` has ``doc_id`` and ``bucket``, which is null for oversized buckets; ``sets`` has
    those documents' ``doc_id`` and ``shingles``. Both must be materialized.
    """
    members = workspace.store(_add_overlap_bounds(buckets, sets, percent))
    components = create_local_df(
        buckets.sparkSession, [], "doc_id long, component_id long"
    )
    n_pivots = INITIAL_PIVOTS
    while True:
        labelled = members.join(components, "doc_id", "left")
        labelled = labelled.withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
        unresolved_buckets = workspace.store(
            _find_unresolved_buckets(labelled, percent)
        )
        if unresolved_buckets.isEmpty():
            return components
        ranked = workspace.store(_rank_members(labelled, unresolved_buckets, percent))
        pairs = workspace.store(_generate_candidate_pairs(ranked, n_pivots, percent))
        components = connected_components(
            components.union(_verify_pairs(pairs, sets, percent)), workspace
        )
        workspace.discard(unresolved_buckets, pairs)
        members = ranked.filter((col("place") >= n_pivots) | col("in_main"))
        members = members.select(*_MEMBER_COLUMNS)
        n_pivots *= PIVOT_GROWTH
