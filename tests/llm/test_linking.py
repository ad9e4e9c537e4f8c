"""Test that salting distributes a skewed bucket's candidate pairs without dropping any."""

from collections import Counter

from lotclock.llm import linking

N_MEMBERS = 2_048


def test_skewed_bucket_pairs_are_salted_evenly_and_verified_once(spark):
    members_df = spark.range(N_MEMBERS).toDF("doc_id")
    ranked_df = members_df.selectExpr(
        "7L AS bucket",
        "doc_id",
        "doc_id AS place",
        "doc_id AS component_id",
        f"{N_MEMBERS}L AS group_size",
        "20 AS size",
        "20 AS n_common",
        "false AS in_main",
    )
    pairs_df = linking._generate_candidate_pairs(ranked_df, n_pivots=1, percent=80)
    n_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs_per_salt = Counter(row.salt for row in pairs_df.collect())
    assert (
        pairs_per_salt.total() == N_MEMBERS - 1
        and max(pairs_per_salt.values()) <= N_MEMBERS / n_salts
    )

    # Members with an even id share 19 of their 20 shingles with the pivot, the others none.
    shingles_expr = (
        "array_append(sequence(doc_id % 2 * 100, doc_id % 2 * 100 + 18), -1 - doc_id)"
    )
    edges_df = linking._verify_pairs(
        pairs_df, members_df.selectExpr("doc_id", shingles_expr), percent=80
    )
    assert sorted(edges_df.collect()) == [
        (0, member) for member in range(2, N_MEMBERS, 2)
    ]
