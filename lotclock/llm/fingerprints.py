"""Document fingerprints using one-permutation MinHash.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash. An empty
bin copies the first non-empty bin in its own probe sequence (optimal densification,
Shrivastava 2017), and only the lowest bits of each bin are stored (Li and König 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    conv,
    greatest,
    lit,
    sequence,
    shiftright,
    substring,
)

from lotclock.errors import InputError
from lotclock.llm.arrays import row_indices, mix64, to_binary_array
from lotclock.llm.batches import map_text_batches
from lotclock.llm.words import shingles

_EMPTY_BIN = np.iinfo(np.uint64).max


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row. Every row must have at least one non-empty bin."""
    n_bins = minima.shape[1]
    non_empty = minima != _EMPTY_BIN
    dense = minima.copy()
    rows, bins = np.nonzero(~non_empty)
    attempt = 0
    while len(rows):
        probes = (mix64(np.arange(n_bins) + attempt * n_bins) % n_bins).astype(np.intp)[
            bins
        ]
        hit = non_empty[rows, probes]
        dense[rows[hit], bins[hit]] = minima[rows[hit], probes[hit]]
        rows, bins = rows[~hit], bins[~hit]
        attempt += 1
    return dense


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``n_bins * bits`` bits over word shingles."""

    n_bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.n_bins < 1
            or self.n_bins * self.bits % 32
        ):
            raise InputError(
                "a bin has 1, 2, 4 or 8 bits, and a fingerprint a multiple of 32"
            )

    def pack(self, texts: pa.Array) -> pa.BinaryArray:
        """Compute bit-packed fingerprints for a batch of texts."""
        hashes, offsets = shingles(texts, self.shingle_words)
        counts = np.diff(offsets)
        bins = ((hashes >> 32) * self.n_bins >> 32).astype(np.intp)
        minima = np.full((len(texts), self.n_bins), _EMPTY_BIN, np.uint64)
        np.minimum.at(minima.ravel(), row_indices(counts) * self.n_bins + bins, hashes)
        minima[counts == 0] = 0
        # Rehash per bin so that bins densified from the same hash don't have correlated collisions.
        rehashed = mix64(densify(minima) + np.arange(self.n_bins, dtype=np.uint64))
        low_bits = (
            (rehashed & (2**self.bits - 1)).astype(np.uint8).reshape(-1, 8 // self.bits)
        )
        packed = sum(column << self.bits * i for i, column in enumerate(low_bits.T))
        return to_binary_array(
            packed, np.arange(len(texts) + 1) * (self.n_bins * self.bits // 8)
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the text's binary fingerprint, ignoring ASCII case and the type of whitespace."""
        return map_text_batches(self.pack, "binary", text)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets from their fingerprints.

        The estimate corrects for unrelated bins colliding with probability ``2 ** -bits``.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, 32, self.bits))

        def add_word_mismatches(acc: Column, start: Column) -> Column:
            left_word, right_word = (
                conv(F.hex(substring(fingerprint, start, 4)), 16, 10).cast("long")
                for fingerprint in (left, right)
            )
            return aggregate(
                array(left_word.bitwiseXOR(right_word)), acc, add_nonzero_bins
            )

        def add_nonzero_bins(acc: Column, diff_bits: Column) -> Column:
            folded = diff_bits
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(shiftright(diff_bits, shift))
            return acc + bit_count(folded.bitwiseAND(low_bit_mask))

        starts = sequence(lit(1), lit(self.n_bins * self.bits // 8), lit(4))
        match_rate = 1 - aggregate(starts, lit(0), add_word_mismatches) / self.n_bins
        collision_prob = 2.0**-self.bits
        return greatest(lit(0.0), (match_rate - collision_prob) / (1 - collision_prob))


def fingerprint_documents(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of the full text for each row of ``docs``.

    Null texts and texts without words share one fingerprint, so they match only each other.
    Null and duplicate ids are passed through, other columns are ignored, and empty input produces
    an empty result.
    """
    return docs.select("doc_id", fingerprinter.fingerprint("text").alias("fingerprint"))
