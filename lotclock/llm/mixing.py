"""Mix sources to target weights using Sainte-Laguë apportionment.

The mix consists of blocks with a fixed word count. Each block goes to the source with the highest
quotient ``target / (2 * blocks + 1)``, and shards are filled in order, giving each source an
integer quota per shard. A seed then selects the blocks: it shuffles a source's documents into a
circular order (a ring) and picks the block at which the source starts filling its quotas.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    col,
    inline,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from lotclock.errors import InputError
from lotclock.llm.arrays import (
    counts_to_offsets,
    row_indices,
    concat_ranges,
    raw_bytes,
    to_list_array,
)
from lotclock.llm.batches import map_text_batches
from lotclock.llm.documents import deduplicate_by_id, read_documents
from lotclock.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
)
from lotclock.operators.ranking import running_totals
from lotclock.storage.scratch import Workspace, materialize

# Maximum number of (source, shard) pairs, since their quotas are computed on the driver.
MAX_QUOTAS = 8_000_000
MAX_BLOCK_WORDS = 2_048
SLICE_FIELDS = ("shard", "start", "length")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` maps each source to its weight, defaulting to 0; a sequence is instead cycled over
    the sources in code point order, nulls last. The mix has ``scale`` times the corpus word count
    and uses each word at most ``max_epochs`` times. ``block_words`` defaults to a thousandth of
    the smallest target, clamped between 1 and ``MAX_BLOCK_WORDS``.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 1
    n_shards: int = 16
    block_words: int | None = None
    seed: int = 0

    def weights_of(self, sources: Sequence[str | None]) -> np.ndarray:
        """Return the weight of each source, in the given order."""
        if isinstance(self.weights, Mapping):
            weights = [self.weights.get(source, 0) for source in sources]
        else:
            weights = [weight for _, weight in zip(sources, cycle(self.weights))]
        if len(weights) < len(sources) or not all(
            0 <= weight < np.inf for weight in weights
        ):
            raise InputError("every source needs a finite weight of 0 or more")
        return np.array(weights, float)


DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), scale=1.5, max_epochs=2)


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the uncapped shares."""
    shares = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        shares[active] = (
            (total - shares[~active].sum()) * weights[active] / weights[active].sum()
        )
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        active &= ~exceeds_cap
    return shares


def sainte_lague(votes: np.ndarray, caps: np.ndarray, n_seats: int) -> np.ndarray:
    """Allocate seats to the ``n_seats`` highest quotients; ties favour the earlier party.

    The cutoff quotient is found by bisection, so the cost doesn't grow with the number of seats.
    """

    def count_seats(quotient: float) -> np.ndarray:
        return np.minimum(np.floor((votes / quotient + 1) / 2), caps).astype(np.int64)

    if n_seats == 0:
        return np.zeros(len(votes), np.int64)
    low = (votes / (2 * caps + 1))[votes > 0].min()
    high = 2 * votes.max()
    while low < (mid := (low + high) / 2) < high:
        if count_seats(mid).sum() >= n_seats:
            low = mid
        else:
            high = mid
    seats = count_seats(high)
    tied = np.flatnonzero(count_seats(low) > seats)
    seats[tied[: n_seats - seats.sum()]] += 1
    return seats


@dataclass(frozen=True)
class Apportionment:
    """Each source's size and target in words, its block quota per shard and its starting block."""

    sizes: np.ndarray
    targets: np.ndarray
    block_words: int
    quotas: np.ndarray
    first_blocks: np.ndarray
    max_epochs: int

    def shard_words(self) -> np.ndarray:
        """Return the quotas in words, truncating each source's last block at its epoch limit."""
        limits = self.max_epochs * self.sizes[:, None]
        return np.diff(
            np.minimum(self.quotas.cumsum(axis=1) * self.block_words, limits), prepend=0
        )


def apportion(
    sizes: np.ndarray, weights: np.ndarray, config: MixConfig
) -> Apportionment:
    """Compute each source's quota per shard, keeping every prefix of the shards proportional."""
    limits = config.max_epochs * sizes
    targets = allocate_capped_shares(config.scale * sizes.sum(), weights, limits)
    min_target = targets[targets > 0].min(initial=np.inf)
    block_words = config.block_words or int(
        np.clip(min_target / 1000, 1, MAX_BLOCK_WORDS)
    )
    caps = np.where(targets > 0, -(-limits // block_words), 0)
    n_blocks = min(round(targets.sum() / block_words), int(caps.sum()))
    cumulative_quotas = [
        sainte_lague(targets, caps, n_blocks * shard // config.n_shards)
        for shard in range(config.n_shards + 1)
    ]
    quotas = np.diff(np.stack(cumulative_quotas, axis=1))
    first_blocks = np.random.default_rng(config.seed).integers(
        np.maximum(sizes // block_words, 1)
    )
    return Apportionment(
        sizes, targets, block_words, quotas, first_blocks, config.max_epochs
    )


def _select_slices(
    plan: Apportionment, source: np.ndarray, size: np.ndarray, offset: np.ndarray
) -> pa.ListArray:
    """Return each document's slices, given its word ``offset`` in its source's ring."""
    n_shards = plan.quotas.shape[1]
    # Concatenate all sources' quotas on one axis, and unroll each ring's epochs along it.
    bounds = counts_to_offsets(plan.shard_words().ravel())
    low = bounds[source * n_shards, None]
    high = bounds[(source + 1) * n_shards, None]
    epoch_offsets = plan.sizes[source, None] * np.arange(plan.max_epochs + 1)
    origins = (
        low
        + epoch_offsets
        + (offset - plan.first_blocks[source] * plan.block_words)[:, None]
    )
    starts = np.maximum(origins, low)
    stops = np.minimum(origins + size[:, None], high)
    in_range = starts < stops
    doc_idx = in_range.nonzero()[0]
    origins, starts, stops = origins[in_range], starts[in_range], stops[in_range]

    first_quota = np.searchsorted(bounds, starts, "right") - 1
    n_quotas = np.searchsorted(bounds, stops) - first_quota
    quota_idx = concat_ranges(first_quota, n_quotas)
    span_idx = row_indices(n_quotas)
    start = np.maximum(starts[span_idx], bounds[quota_idx])
    length = np.minimum(stops[span_idx], bounds[quota_idx + 1]) - start
    fields = [
        field[length > 0]
        for field in (quota_idx % n_shards, start - origins[span_idx], length)
    ]
    counts = np.bincount(doc_idx[span_idx][length > 0], minlength=len(size))
    return to_list_array(
        pa.StructArray.from_arrays(fields, SLICE_FIELDS), counts_to_offsets(counts)
    )


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, offsets = raw_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    at_boundary = np.append(True, is_space)
    at_boundary[offsets] = True
    return pa.array(
        np.diff(np.searchsorted(np.flatnonzero(at_boundary[:-1] & ~is_space), offsets))
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document describing its contribution to the mix.

    The columns are ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, the
    words ``taken``, ``source``, and ``slices``: the ``shard``, ``start`` word and ``length`` of
    each selected span. The plan is deterministic for the same documents and config.

    A null source is treated as a separate source. A null or empty text has size 0 and contributes
    nothing; a long one may span shards. Rows with a null id are dropped, the rest are deduplicated
    (``deduplicate_by_id``), other columns are ignored, and empty input gives an empty plan.
    """
    return _build_mix_plan(deduplicate_by_id(docs), config)


def _build_mix_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    spark = docs.sparkSession
    size = map_text_batches(count_words, "long", "text").alias("size")
    sort_key = xxhash64(col("doc_id").cast("long"), lit(config.seed)).alias("lot")
    with Workspace() as workspace:
        doc_sizes = workspace.store(
            docs.select("doc_id", col("source").cast("string"), size, sort_key)
        )
        totals = doc_sizes.groupBy("source").agg(F.sum("size"))
        word_counts = dict(
            collect_bounded(totals, MAX_QUOTAS // config.n_shards, "sources")
        )
        doc_offsets = running_totals(doc_sizes, ["source"], ["lot", "doc_id"], ["size"])

    names = sorted(word_counts, key=lambda name: (name is None, name))
    sizes = np.array([word_counts[name] for name in names], np.int64)
    plan = apportion(sizes, config.weights_of(names), config)
    rows = list(zip(names, range(len(names)), sizes.tolist(), plan.targets.tolist()))
    sources = create_local_df(
        spark, rows, "name string, number long, source_size long, target double"
    )

    @arrow_udf("array<struct<shard: long, start: long, length: long>>")
    def select_slices_udf(
        source: pa.Array, size: pa.Array, offset: pa.Array
    ) -> pa.Array:
        return _select_slices(
            plan, source.to_numpy(), size.to_numpy(), offset.to_numpy()
        )

    taken = aggregate(
        "slices.length", lit(0).cast("long"), lambda acc, length: acc + length
    )
    return (
        doc_offsets.join(
            broadcast_if_small(sources), col("source").eqNullSafe(col("name"))
        )
        .withColumn("slices", select_slices_udf("number", "size", "size_before"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            taken.alias("taken"),
            "source",
            "slices",
        )
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs`` as many times as ``plan_mix`` selects it, keeping all columns.

    The two partial documents at the ends of a source's blocks are rounded to whole copies.
    """
    docs = deduplicate_by_id(docs)
    copies = F.round(try_divide("taken", "size")).cast("int").alias("copies")
    copy_counts = materialize(
        _build_mix_plan(docs, config).select("doc_id", copies).filter("copies > 0")
    )
    join_condition = col("docs.doc_id") == col("chosen.doc_id")
    return (
        docs.alias("docs")
        .join(broadcast_if_small(copy_counts).alias("chosen"), join_condition)
        .select(inline(array_repeat(struct("docs.*"), col("chosen.copies"))))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus in up to two epochs, cycling source weights 5, 2 and 1."""
    return plan_mix(read_documents(spark, data_dir), DEFAULT_MIX_CONFIG).drop("slices")
