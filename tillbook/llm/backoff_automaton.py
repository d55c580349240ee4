"""An n-gram model as a weighted automaton with failure arcs, for one block of documents.

Each state represents an n-gram history. It has an arc for each token that followed it in training,
and a failure (backoff) arc that drops the oldest token and is taken when no other arc matches. See
Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models"
(2003).

A block is a stream of token IDs with `END_TOKEN` at the start and after every document. The history
of a document's first word is therefore `END_TOKEN`, and histories never cross document boundaries.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

END_TOKEN = 0

_ROOT = 0
_LANE_TOKENS = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002) over an add-half unigram model.

    The relative frequencies for a history with count c are weighted by
    `trust * c / (c + prior)`. The remaining weight goes to the next shorter history.
    """

    order: int = 3
    trust: float = 0.6
    prior: float = 30.0

    def own_share(self, counts: np.ndarray) -> np.ndarray:
        return self.trust * counts / (counts + self.prior)


def unigram_probabilities(
    counts: np.ndarray, total: int, vocab_size: int
) -> np.ndarray:
    """Return add-half smoothed probabilities, reserving one extra entry for all unknown tokens."""
    return (counts + 0.5) / (total + 0.5 * (vocab_size + 1))


def ngram_hashes(
    tokens: np.ndarray, vocab_hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and hashes of all n-grams, for n = 1, 2, ...

    `vocab_hashes` maps token IDs to hashes, so an n-gram has the same hash in every block.
    """
    positions = np.arange(len(tokens))
    hashes = vocab_hashes[tokens]
    can_extend = positions < len(tokens) - 1
    while True:
        yield positions, hashes
        mixed = hashes[can_extend] * _HASH_MULTIPLIER
        positions = positions[can_extend] + 1
        hashes = (mixed ^ mixed >> np.uint64(32)) * _HASH_MULTIPLIER + vocab_hashes[
            tokens[positions]
        ]
        can_extend = tokens[positions] != END_TOKEN


class Automaton:
    """The states and arcs of the corpus-wide model that are reachable from one block.

    `counts[n - 1]` holds the corpus counts of the block's distinct n-grams, ordered by hash.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        vocab_hashes: np.ndarray,
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        self._n_tokens = len(vocab_hashes)
        self._memory = smoothing.order - 1
        # Assign an ID to every n-gram. IDs below the highest order also serve as state IDs.
        all_counts = np.concatenate([[0], *counts])
        probs = np.zeros(len(all_counts))
        self._failure = np.zeros(len(all_counts), np.int32)
        ngram_ids = np.full(len(tokens), _ROOT, np.int32)
        offset = 1
        arcs = []
        for n, (positions, hashes) in zip(
            range(smoothing.order), ngram_hashes(tokens, vocab_hashes)
        ):
            distinct, inverse = np.unique(hashes, return_inverse=True)
            ends = np.empty(len(distinct), np.int64)
            ends[inverse] = positions
            ngrams = slice(offset, offset + len(distinct))
            history = ngram_ids[ends - 1]
            backoff = ngram_ids[ends]
            token = tokens[ends]
            if n == 0:
                start, probs[ngrams] = offset + inverse[0], unigram_probs
            else:
                total = all_counts[history]
                weight = smoothing.own_share(total)
                freq = all_counts[ngrams] / np.maximum(total, 1)
                probs[ngrams] = weight * freq + (1 - weight) * probs[backoff]
            target = np.where(
                token == END_TOKEN,
                start,
                np.r_[ngrams] if n < self._memory else backoff,
            )
            has_arc = (all_counts[ngrams] > 0) | (n == 0)
            key = history.astype(np.int64) * self._n_tokens + token
            arcs.append(
                (key[has_arc], target[has_arc], np.log10(probs[ngrams][has_arc]))
            )
            self._failure[ngrams], ngram_ids[positions] = backoff, offset + inverse
            offset += len(distinct)
        keys, targets, weights = map(np.concatenate, zip(*arcs))
        by_key = np.argsort(keys)
        self._keys = keys[by_key]
        self._targets = targets[by_key]
        self._weights = weights[by_key]
        self._failure_weights = np.log10(
            1 - smoothing.own_share(all_counts[: offset - len(distinct)])
        )

    def _step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by its token, in place, and return the log10 transition weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            lookup_keys = states[pending] * self._n_tokens + tokens[pending]
            # Arc lookup is much faster with sorted keys.
            sort_order = np.argsort(lookup_keys)
            pending = pending[sort_order]
            lookup_keys = lookup_keys[sort_order]
            arcs = np.minimum(
                np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
            )
            has_arc = self._keys[arcs] == lookup_keys
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure[states[pending]]
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The stream is split into lanes for vectorised processing. A state depends only on the last
        few tokens, so each lane replays those first to recover the previous lane's final state.
        """
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        padded = np.pad(tokens, (self._memory, _LANE_TOKENS), constant_values=END_TOKEN)
        states = np.full(len(starts), _ROOT)
        weights = [
            self._step(states, padded[starts + n])
            for n in range(self._memory + _LANE_TOKENS)
        ]
        return np.column_stack(weights[self._memory :]).ravel()[: len(tokens)]
