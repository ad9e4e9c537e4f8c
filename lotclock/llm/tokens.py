"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import string
from collections.abc import Sequence
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lotclock.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    raw_bytes,
    to_binary_array,
)
from lotclock.llm.words import EncodedWords

TOKEN_DTYPE = np.dtype("<u4")
# Approximate size limit of each worker's word-to-ids cache. Entries are never evicted.
CACHE_BYTES = 2**25
_MAX_CHUNKS = 128
_WORDS_PER_CALL = 256
_EMPTY_WORD_CACHE = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
_PROBE_TEXT = "It's  a Probe,\tof ÉTÉ and 12.5%...\n\nWhat's next?! e.g. x,y  "
_TRAILING_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_ASCII_LETTERS = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def _to_token_ids(encodings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = raw_bytes(encodings)
    return data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize


def _split_and_normalize_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words, separating trailing punctuation that follows an ASCII letter.

    Only ASCII words are lowercased: case can affect how a letter composes with a combining mark.
    """
    data, offsets = raw_bytes(texts)
    punct_idx = np.flatnonzero(_TRAILING_PUNCTUATION[data[1:]]) + 1
    punct_idx = punct_idx[_ASCII_LETTERS[data[punct_idx - 1]]]
    spaced = to_binary_array(
        np.insert(data, punct_idx, ord(" ")), offsets + punct_idx.searchsorted(offsets)
    )
    words = EncodedWords.split(spaced.view(pa.string()))
    vocab = words.vocabulary
    normalized = pc.if_else(
        pc.string_is_ascii(vocab), pc.ascii_lower(vocab), vocab
    ).dictionary_encode()
    return EncodedWords(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )


class BatchTokenizer:
    """Batch encoder that returns the wrapped tokenizer's ids, without adding special tokens.

    A probe text checks whether the tokenizer ignores case and spacing and splits at punctuation.
    If so, ids are cached per word and only cache misses are encoded, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _EMPTY_WORD_CACHE
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [id_ for token, id_ in vocab.items() if suffix in token]
            ] = True
        probe_ids, _ = self._encode_by_word(pa.array([_PROBE_TEXT]))
        self._words_suffice = probe_ids.tobytes() == self._encode(_PROBE_TEXT.encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets where each text starts."""
        if self._words_suffice and not self._spells_added_token(texts):
            return self._encode_by_word(texts)
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return _to_token_ids(
            pa.array(list(map(self._encode, raw_texts)), pa.large_binary())
        )

    def _spells_added_token(self, texts: pa.Array) -> bool:
        """Check for possible added tokens. They match before normalization, so case matters."""
        lowercased = raw_bytes(texts)[0].tobytes().lower()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return any(
            token.content.encode().lower() in lowercased for token in added_tokens
        )

    def _encode(self, text: bytes) -> bytes:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_DTYPE).tobytes()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _split_and_normalize_words(texts)
        vocab = words.vocabulary.cast(pa.binary())
        lookup = self._known.filter(pc.is_in(self._known["word"], vocab))
        new_entries = self._learn(
            vocab.filter(pc.invert(pc.is_in(vocab, lookup["word"])))
        )
        if len(new_entries) and self._known.nbytes < CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
            if self._known["word"].num_chunks > _MAX_CHUNKS:
                self._known = self._known.combine_chunks()

        lookup = pa.concat_tables([lookup, new_entries])
        codes = pc.index_in(vocab, lookup["word"]).to_numpy()[words.codes]
        ids, starts = _to_token_ids(lookup["ids"].combine_chunks())
        counts = np.diff(starts)[codes]
        return (
            ids[concat_ranges(starts[codes], counts)],
            counts_to_offsets(counts)[words.offsets],
        )

    def _learn(self, uncached_words: pa.Array) -> pa.Table:
        alpha_words, other_words = [], []
        for word in uncached_words.to_numpy(zero_copy_only=False):
            (
                alpha_words if word.decode(errors="replace").isalpha() else other_words
            ).append(word)
        alpha_encodings = chain.from_iterable(
            map(self._encode_all, batched(alpha_words, _WORDS_PER_CALL))
        )
        encodings = [*alpha_encodings, *map(self._encode, other_words)]
        return pa.table(
            [alpha_words + other_words, encodings], schema=_EMPTY_WORD_CACHE.schema
        )

    def _encode_all(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode alphabetic words in one call if the tokenizer marks word ends, else one by one."""
        encoded = self._encode(b" ".join(words))
        ends = TOKEN_DTYPE.itemsize * (
            np.flatnonzero(self._ends_word[np.frombuffer(encoded, TOKEN_DTYPE)]) + 1
        )
        if len(ends) != len(words):
            return list(map(self._encode, words))
        return [encoded[start:stop] for start, stop in pairwise([0, *ends.tolist()])]
