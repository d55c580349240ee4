"""CRC-32 feature hashing for word n-grams, with a cache of frequent words and bigrams.

The cache (the vocabulary's head) holds CRC states for frequent words and buckets for frequent
bigrams. CRC is linear: appending a word shifts the state by the word's length and XORs in the word's
own state. An n-gram ending in a cached word therefore needs only table lookups, while uncached words
are hashed directly. Both paths give exactly the CRC of the words joined by single spaces.

Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Longer words are never cached, which bounds the cache size.
HEAD_WORD_BYTES = 32

_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
).lower()


class Words(NamedTuple):
    """The flattened words of a batch of texts, with the index of each word's source text."""

    spellings: pa.Array
    owners: np.ndarray


def split_words(texts: Sequence[bytes]) -> Words:
    codes = np.frombuffer(
        b"\0".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = codes != 0
    bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = bounds[::2]
    offsets = np.concatenate(([0], np.cumsum(bounds[1::2] - bounds[::2])))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes[in_word])]
    counts = np.diff(
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )
    tokens = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return Words(tokens, np.repeat(np.arange(len(texts)), counts))


def _count_repeated_features(words: Words) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """Count the unigrams and bigrams that occur more than once, skipping words too long to cache."""
    encoded = words.spellings.dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    vocab = encoded.dictionary
    is_short = (pc.binary_length(vocab).to_numpy() <= HEAD_WORD_BYTES)[word_ids]
    is_bigram = is_short[:-1] & is_short[1:] & (words.owners[:-1] == words.owners[1:])

    def count_repeated(keys: np.ndarray) -> tuple[np.ndarray, list[int]]:
        distinct, counts = np.unique(keys, return_counts=True)
        return distinct[counts > 1], counts[counts > 1].tolist()

    unigrams, unigram_counts = count_repeated(word_ids[is_short])
    bigrams, bigram_counts = count_repeated(
        (word_ids[:-1] * len(vocab) + word_ids[1:])[is_bigram]
    )
    bigram_words = [
        vocab.take(ids).to_pylist() for ids in np.divmod(bigrams, len(vocab))
    ]
    return (
        dict(zip(vocab.take(unigrams).to_pylist(), unigram_counts)),
        dict(zip(map(b" ".join, zip(*bigram_words)), bigram_counts)),
    )


def frequent_features(
    blocks: Iterable[Words], top_k: int
) -> Iterator[tuple[int, bytes, int]]:
    """Yield a stream's `top_k` unigrams and bigrams as (n, n-gram, lower bound on its count).

    Rare entries are evicted periodically to keep memory bounded.
    """
    counters = [Counter(), Counter()]
    for words in blocks:
        for n, counts in enumerate(_count_repeated_features(words)):
            counters[n].update(counts)
            if len(counters[n]) > 4 * top_k:
                counters[n] = Counter(dict(counters[n].most_common(top_k)))
    for n_words, counter in enumerate(counters, 1):
        yield from ((n_words, *entry) for entry in counter.most_common(top_k))


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in `value_set`, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def _compute_crc32(tokens: pa.Array, states: np.ndarray) -> np.ndarray:
    token_bytes = tokens.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(zlib.crc32, token_bytes, states.tolist()), np.uint32, len(states)
    )


def _shift_table(length: int) -> list[int]:
    """Build the lookup table that advances each of a CRC state's four bytes by `length` bytes."""
    zeros = bytes(length)
    states = (value << 8 * byte for byte in range(4) for value in range(256))
    return [zlib.crc32(zeros, state) ^ zlib.crc32(zeros) for state in states]


class Vocabulary:
    """A CRC cache for words and space-joined bigrams. Affects speed, never bucket assignment."""

    def __init__(self, words: Sequence[bytes], bigrams: Sequence[bytes], buckets: int):
        self.buckets = buckets
        self._words = pa.array(words, pa.large_binary())
        self._states = np.array([zlib.crc32(word) for word in words], np.uint32)
        self._lengths = np.array([len(word) for word in words], np.int64)
        self._shifts = np.array(
            [_shift_table(n) for n in range(HEAD_WORD_BYTES + 1)], np.uint32
        )
        word_to_id = {word: n for n, word in enumerate(words)}
        bigram_crcs = {
            self._pair_key(*map(word_to_id.get, bigram_words)): zlib.crc32(bigram)
            for bigram in bigrams
            if word_to_id.keys() >= set(bigram_words := bigram.split(b" "))
        }
        self._pairs = pa.array(list(bigram_crcs), pa.int64())
        self._pair_states = np.array(list(bigram_crcs.values()), np.uint32)
        self._pair_buckets = self._pair_states % buckets

    def _pair_key(self, first_id, second_id):
        """Combine two word IDs into a key. An uncached word (-1) never matches a cached bigram."""
        return (first_id + 1) * (len(self._words) + 1) + second_id + 1

    def _shifted(self, states: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        row_offsets = lengths * self._shifts.shape[1]
        shifted = np.zeros_like(states)
        for byte in range(4):
            shifted ^= self._shifts.take(
                row_offsets + 256 * byte + (states >> 8 * byte & 255)
            )
        return shifted

    def _appended(
        self,
        states: np.ndarray,
        words: Words,
        word_ids: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return each CRC state after appending the word at the corresponding position."""
        next_ids = word_ids[positions]
        result = np.empty_like(states)
        hits = np.flatnonzero(next_ids >= 0)
        misses = np.flatnonzero(next_ids < 0)
        hit_ids = next_ids[hits]
        result[hits] = (
            self._shifted(states[hits], self._lengths[hit_ids]) ^ self._states[hit_ids]
        )
        result[misses] = _compute_crc32(
            words.spellings.take(positions[misses]), states[misses]
        )
        return result

    def features(
        self, words: Words, max_n: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (text indices, buckets) for all n-grams of up to `max_n` words."""
        word_ids = _lookup_indices(words.spellings, self._words)
        text_ids = words.owners
        has_next = np.diff(text_ids, append=-1) == 0
        ends = np.arange(len(word_ids))
        states = self._appended(np.zeros(len(ends), np.uint32), words, word_ids, ends)
        yield text_ids, states % self.buckets
        for n_words in range(2, max_n + 1):
            can_extend = has_next[ends]
            ends = ends[can_extend] + 1
            states = states[can_extend]
            misses = slice(None)
            if n_words == 2:
                keys = pa.array(self._pair_key(word_ids[ends - 1], word_ids[ends]))
                bigram_ids = _lookup_indices(keys, self._pairs)
                hits = np.flatnonzero(bigram_ids >= 0)
                misses = np.flatnonzero(bigram_ids < 0)
                states[hits] = self._pair_states[bigram_ids[hits]]
                yield text_ids[ends[hits]], self._pair_buckets[bigram_ids[hits]]
            with_space = self._shifted(states[misses], 1) ^ np.uint32(zlib.crc32(b" "))
            states[misses] = self._appended(with_space, words, word_ids, ends[misses])
            yield text_ids[ends[misses]], states[misses] % self.buckets
