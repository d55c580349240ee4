"""Find all periodic runs in a batch of texts using Kruskal's algorithm on their suffix array.

Adjacent suffixes are merged in descending order of longest common prefix (LCP), so the suffixes in
a component always share at least the current LCP. Each component keeps its positions sorted.
When a union makes two positions adjacent at a distance within the LCP, the words repeat with that
distance as their period for exactly distance + LCP words. The period is minimal, as otherwise a
third position would lie between the two. If the preceding words differ, the run starts there.
"""

from bisect import bisect
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count
from math import inf
from typing import NamedTuple

import numpy as np

_CHUNK = 512


class Run(NamedTuple):
    start: int
    length: int
    period: int


class _SortedPositionSet:
    """A sorted set stored in chunks, so an insertion shifts elements in at most one chunk."""

    __slots__ = ("chunks", "later_starts", "size")

    def __init__(self, position: int):
        self.chunks = [[position]]
        self.later_starts = []
        self.size = 1

    def add(self, position: int) -> tuple[float, float]:
        """Insert a position and return its predecessor and successor (-inf or inf if absent)."""
        starts = self.later_starts
        chunk_idx = bisect(starts, position)
        chunk = self.chunks[chunk_idx]
        idx = bisect(chunk, position)
        prev_pos = chunk[idx - 1] if idx else -inf
        next_pos = (
            chunk[idx]
            if idx < len(chunk)
            else starts[chunk_idx] if chunk_idx < len(starts) else inf
        )
        chunk.insert(idx, position)
        self.size += 1
        if len(chunk) == 2 * _CHUNK:
            self.chunks[chunk_idx : chunk_idx + 1] = chunk[:_CHUNK], chunk[_CHUNK:]
            starts.insert(chunk_idx, chunk[_CHUNK])
        return prev_pos, next_pos


def _encode_texts(texts: Sequence[Sequence]) -> tuple[list[int], list[int]]:
    """Return the texts as one list of token IDs, along with each text's start offset.

    A word's ID is the position of its first occurrence in its text, and each text ends with a
    unique sentinel, so matches never cross text boundaries.
    """
    tokens, starts = [], []
    for words in texts:
        starts.append(len(tokens))
        tokens += map({}.setdefault, words, count(len(tokens)))
        tokens.append(len(tokens))
    return tokens, starts


def _find_group_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element in a sorted array."""
    is_first = np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))
    return np.maximum.accumulate(np.arange(len(sorted_values)) * is_first)


def _compute_suffix_ranks(
    tokens: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's rank, and the suffixes that may share `min_lcp` words with another.

    Uses prefix doubling, skipping each suffix once its rank is unique.
    """
    ranks = np.zeros_like(tokens)
    tied = np.arange(len(tokens))
    keys = tokens
    prefix_len = 1
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        group = _find_group_starts(keys[order])
        ranks[tied] += group - _find_group_starts(ranks[tied])
        tied = tied[np.bincount(group)[group] > 1]
        if prefix_len <= min_lcp:
            candidates = tied
        keys = ranks[tied] * len(tokens) + ranks[tied + prefix_len]
        prefix_len *= 2
    return ranks, np.sort(candidates)


def _iter_lcp_edges(tokens: list[int], min_lcp: int) -> Iterator[tuple[int, int, int]]:
    """Yield the LCP and positions of suffix array neighbours sharing at least `min_lcp` words.

    Suffixes are visited in text order, where the LCP drops by at most one per step (Kasai et al.).
    """
    ranks, candidates = _compute_suffix_ranks(np.array(tokens, np.int64), min_lcp)
    suffix_array = np.empty_like(ranks)
    suffix_array[ranks] = np.arange(len(ranks))
    end = 0
    for position, neighbour in zip(
        candidates.tolist(), suffix_array[ranks[candidates] - 1].tolist()
    ):
        end = max(end, position)
        offset = neighbour - position
        while tokens[end] == tokens[end + offset]:
            end += 1
        if end - position >= min_lcp:
            yield end - position, position, neighbour


def _iter_run_candidates(
    edges: Iterable[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Yield two positions and their LCP whenever a union makes them adjacent within that LCP.

    Uses union by size, so each position moves O(log n) times.
    """
    components: dict[int, _SortedPositionSet] = {}

    def find(position: int) -> _SortedPositionSet:
        return components.get(position) or components.setdefault(
            position, _SortedPositionSet(position)
        )

    for lcp, src, dst in sorted(edges, reverse=True):
        small, large = find(src), find(dst)
        if small.size > large.size:
            small, large = large, small
        positions = [-inf, *chain.from_iterable(small.chunks), inf]
        for old_prev, position, old_next in zip(
            positions, positions[1:], positions[2:]
        ):
            components[position] = large
            prev_pos, next_pos = large.add(position)
            if prev_pos > old_prev and position - prev_pos <= lcp:
                yield prev_pos, position, lcp
            if next_pos < old_next and next_pos - position <= lcp:
                yield position, next_pos, lcp


def find_runs(texts: Sequence[Sequence], min_words: int) -> list[list[Run]]:
    """Return each word list's runs of at least `min_words`, sorted by start and then period."""
    tokens, starts = _encode_texts(texts)
    runs: list[list[Run]] = [[] for _ in texts]
    # A run spans at least two periods, so the LCP of its first two period starts is at least half of it.
    for first, second, lcp in _iter_run_candidates(
        _iter_lcp_edges(tokens, max((min_words + 1) // 2, 1))
    ):
        period = second - first
        if period + lcp >= min_words and tokens[first - 1] != tokens[second - 1]:
            text_idx = bisect(starts, first) - 1
            runs[text_idx].append(Run(first - starts[text_idx], period + lcp, period))
    return [
        sorted(text_runs, key=lambda run: (run.start, run.period)) for text_runs in runs
    ]
