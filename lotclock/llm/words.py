"""Word tokenization and shingling for batches of texts, using flat arrays."""

import string
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lotclock.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    concat_ranges,
    raw_bytes,
    run_start_mask,
    mix64,
    to_binary_array,
)

_PUNCTUATION_TO_SPACE = np.arange(256, dtype=np.uint8)
_PUNCTUATION_TO_SPACE[list(string.punctuation.encode())] = ord(" ")
_TYPOGRAPHIC_MARKS = "“”„‘’‚«»‹›¿¡…–—·• "


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of each text: ``codes`` index into the batch's ``vocabulary``.

    This lets per-word computations run once per batch instead of once per occurrence.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace, dropping empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = counts_to_offsets(tokens.value_lengths().to_numpy())
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        offsets -= np.searchsorted(empty_indices, offsets)
        return cls(encoded.dictionary, np.delete(codes, empty_indices), offsets)

    @classmethod
    def plain(cls, texts: pa.Array) -> Self:
        """Tokenize, lowercase and strip punctuation. The vocabulary may contain duplicates."""
        data, offsets = raw_bytes(texts)
        words = cls.split(
            to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
        )
        vocabulary = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _TYPOGRAPHIC_MARKS))
        return cls(vocabulary, words.codes, words.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle; one with no words yields none.
    """
    words = EncodedWords.split(pc.ascii_lower(texts))
    starts = counts_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[shift : shift + len(window_hashes)]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return mix64(window_hashes[concat_ranges(starts[:-1], counts)]), counts_to_offsets(
        counts
    )


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, along with the new offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], counts_to_offsets(is_first)[offsets]
