"""Structural text statistics: length, character class frequencies and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotclock.llm.arrays import (
    counts_to_offsets,
    row_indices,
    raw_bytes,
    row_sums,
    run_start_mask,
)
from lotclock.llm.words import EncodedWords, distinct_per_row

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    ".!?",
    ",;:'\"()-",
    "|/\\<>[]{}=_",
    "#$%&*+@^~`",
)
_BYTE_CLASS_LOOKUP = np.full(256, len(_BYTE_CLASSES), np.uint8)
for _kind, _members in enumerate(_BYTE_CLASSES):
    _BYTE_CLASS_LOOKUP[list(_members.encode())] = _kind


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each row's values that duplicate an earlier value in the row."""
    counts = np.diff(offsets)
    return _safe_ratio(counts - np.diff(distinct_per_row(values, offsets)[1]), counts)


def _byte_statistics(texts: pa.Array, n_words: np.ndarray) -> list[np.ndarray]:
    data, offsets = raw_bytes(texts)
    sizes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    flat_idx = (
        np.repeat(np.arange(len(texts)) * n_classes, sizes) + _BYTE_CLASS_LOOKUP[data]
    )
    counts = np.bincount(flat_idx, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return [_safe_ratio(sizes, n_words), *_safe_ratio(counts.T, sizes)]


def _word_statistics(words: EncodedWords) -> list[np.ndarray]:
    codes = words.codes.astype(np.int64)
    prev_codes = np.roll(codes, 1)
    prev_codes[run_start_mask(row_indices(words.counts))] = -1
    return [
        words.counts,
        _duplicate_ratio(codes, words.offsets),
        _duplicate_ratio(prev_codes << 32 | codes, words.offsets),
        _safe_ratio(row_sums(codes == prev_codes, words.offsets), words.counts),
    ]


def _line_statistics(texts: pa.Array, n_words: np.ndarray) -> list[np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    nonempty = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(nonempty)
    offsets = counts_to_offsets(nonempty)[counts_to_offsets(line_lists.value_lengths())]
    data, byte_offsets = raw_bytes(lines)
    ends_sentence = np.isin(data[byte_offsets[1:] - 1], list(b'.!?"'))
    return [
        _safe_ratio(n_words, np.diff(offsets)),
        _safe_ratio(row_sums(ends_sentence, offsets), np.diff(offsets)),
        _duplicate_ratio(lines.dictionary_encode().indices.to_numpy(), offsets),
    ]


def structure_statistics(texts: pa.Array, words: EncodedWords) -> np.ndarray:
    """Return one row of word, byte and line statistics per text, all zeros for an empty text."""
    return np.column_stack(
        [
            *_word_statistics(words),
            *_byte_statistics(texts, words.counts),
            *_line_statistics(texts, words.counts),
        ]
    )
