"""Pack documents into training sequences, splitting only those longer than one sequence.

Only the histogram of piece lengths is collected to the driver. ``cutting_stock`` uses it to compute
the number of sequences for each configuration of lengths. The n-th piece of a given length is then
assigned to the n-th slot of that length.
"""

import os
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from lotclock.errors import InputError
from lotclock.llm.arrays import (
    counts_to_offsets,
    row_indices,
    concat_ranges,
    to_binary_array,
)
from lotclock.llm.batches import slices
from lotclock.llm.cutting_stock import plan_bins
from lotclock.llm.documents import read_documents, text_or_empty
from lotclock.llm.tokens import BatchTokenizer
from lotclock.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
)
from lotclock.operators.ranking import add_row_numbers
from lotclock.storage.scratch import Workspace

SEQUENCE_TOKENS = 2_048
DEFAULT_TOKENIZER = "word_bpe_49k.json"
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = (
    "length long, first_place long, n_places long, each long, sequence long, at long"
)


def _tokenize_and_split_batch(
    docs: pa.RecordBatch, tokenizer: BatchTokenizer, capacity: int, eos_id: int
) -> pa.RecordBatch:
    ids, offsets = tokenizer.encode(docs["text"])
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = row_indices(n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": to_binary_array(
                np.insert(ids, offsets[1:], eos_id), counts_to_offsets(lengths)
            ),
        }
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Each output row has ``doc_id``, ``piece``, ``start`` (the token offset in the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields one
    piece containing only ``eos_id``. Rows with null or duplicate ids are processed too, since a
    data mix repeats documents intentionally. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the tokenizer's word cache.
        if "tokenizer" not in broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["tokenizer"] = BatchTokenizer(broadcast.value["definition"])
        for batch in batches:
            for rows in slices(batch["text"]):
                yield _tokenize_and_split_batch(
                    batch[rows], broadcast.value["tokenizer"], capacity, eos_id
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _iter_slots(bin_counts: Counter) -> Iterator[tuple[int, ...]]:
    """Yield a row mapping a range of pieces to slots for each length in each configuration."""
    assigned_counts, sequence_id = Counter(), 0
    for configuration, n_bins in sorted(bin_counts.items(), reverse=True):
        offset = 0
        for length, run in groupby(configuration):
            per_bin = len(list(run))
            yield length, assigned_counts[
                length
            ], per_bin * n_bins, per_bin, sequence_id, offset
            assigned_counts[length] += per_bin * n_bins
            offset += per_bin * length
        sequence_id += n_bins


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, aiming for the fewest sequences.

    Each row must have a ``length`` from 1 to ``capacity``. Other columns are passed through, but
    existing ``sequence_id`` and ``offset`` columns are overwritten. Pieces of equal length are
    assigned in hash order, so the result is deterministic. Empty input yields an empty result.
    """
    row = struct("*")
    with Workspace() as workspace:
        hashed = workspace.store(
            pieces.select("length", xxhash64(row).alias("lot"), row.alias("row"))
        )
        demand = np.zeros(capacity + 1, np.int64)
        for length, count in collect_bounded(
            hashed.groupBy("length").count(), capacity, "lengths"
        ):
            if length not in range(1, capacity + 1):
                raise InputError(
                    f"a piece of length {length} doesn't fit {capacity} tokens"
                )
            demand[length] = count
        numbered = add_row_numbers(hashed, ["length"], ["lot"])

    slots = create_local_df(
        pieces.sparkSession, list(_iter_slots(plan_bins(demand))), _SLOT_SCHEMA
    )
    assigned = (
        numbered.join(broadcast_if_small(slots), "length")
        .withColumn("nth", col("place") - col("first_place"))
        .filter("nth >= 0 AND nth < n_places")
    )
    output_row = (
        col("row")
        .withField("sequence_id", expr("sequence + nth div each"))
        .withField("offset", expr("at + nth % each * length"))
    )
    return assigned.select(output_row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces' ``ids`` into one row per ``sequence_id`` for a data loader."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    return packed_pieces.groupBy("sequence_id").agg(concatenated.alias("ids"))


def packing_layout(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the pieces from ``tokenize_and_split``, replacing their token ids with a CRC-32.

    The tokenizer defaults to the word-level BPE in the ``TOKENIZER_DIR`` directory.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    return pack_pieces(
        tokenize_and_split(docs, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout that packs all documents into as few 2,048-token sequences as possible."""
    return packing_layout(read_documents(spark, data_dir))
