"""Deduplicate repeated word sequences using a suffix tree partitioned into subtrees.

Suffixes are partitioned by their first word. If a group exceeds the memory limit or would skew a
task, its prefix is lengthened until all groups fit. Each group is one subtree, which a task builds
from its sorted suffixes. See Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (2011).

An internal node is a right-maximal repeat. The tree indexes only suffixes that start at anchors
(see `repeats`), so the leaves of each sufficiently deep node are extended left while they match to
obtain maximal repeats. Text is shuffled once per distinct leaf. Suffixes with a unique prefix are
pruned before that shuffle, since they have no sufficiently deep ancestor.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import cast_to_original_type
from tillbook.llm.repeats import (
    MAX_GROUP_SIZE,
    anchors,
    get_group_size_limit,
    collect_arrays_by_row,
    number_texts,
    iter_slices_outside_spans,
    join_spans_to_texts,
)
from tillbook.llm.staging import join_document_results, stage
from tillbook.llm.tasks import flat_map, map_groups
from tillbook.operators.joins import join_aggregated

WINDOW_WORDS = 35

_PREFIX_BYTES = 8


class SuffixTreeNode(NamedTuple):
    """An internal node, with its depth in words and the range of sorted leaves below it."""

    depth: int
    leaves: range


def _count_common_prefix_words(left: bytes, right: bytes) -> int:
    """Count the words in the longest common prefix (LCP). Each word must end with a space."""
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size], "big") ^ int.from_bytes(right[:size], "big")
    return left.count(b" ", 0, size - (diff_bits.bit_length() + 7) // 8)


def iter_internal_nodes(suffixes: Sequence[bytes]) -> Iterator[SuffixTreeNode]:
    """Yield the non-root internal nodes of the tree over sorted suffixes, in post-order.

    Each suffix branches off the rightmost path, completing the nodes below the branch point.
    """
    stack = [(0, 0)]
    lcp_lengths = [_count_common_prefix_words(*pair) for pair in pairwise(suffixes)]
    for leaf, lcp_length in enumerate([*lcp_lengths, 0], 1):
        first_leaf = leaf - 1
        while stack[-1][0] > lcp_length:
            depth, first_leaf = stack.pop()
            yield SuffixTreeNode(depth, range(first_leaf, leaf))
        if stack[-1][0] < lcp_length:
            stack.append((lcp_length, first_leaf))


class _TokenizedText:
    """Whitespace-normalized text with its word offsets and window anchors."""

    def __init__(self, text: bytes, window: int, choices: int):
        words = text.split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        candidate_hashes = hashes[: max(len(words) - window + choices, 0)]
        self.anchors, self.firsts, self.lasts = anchors(candidate_hashes, choices)
        self._text = b" ".join([b"", *words, b""])
        self._spaces = np.flatnonzero(np.frombuffer(self._text, np.uint8) == ord(" "))

    def _slices(self, starts: np.ndarray, ends: np.ndarray, shift: int) -> list[bytes]:
        byte_starts, byte_ends = (
            (self._spaces[idx] + shift).tolist() for idx in (starts, ends)
        )
        return [self._text[start:end] for start, end in zip(byte_starts, byte_ends)]

    def forwards(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return self._slices(starts, ends, 1)

    def backwards(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [words[::-1] for words in self._slices(starts, ends, 0)]


@dataclass(frozen=True)
class _SuffixForest:
    """Executor-side suffix tree operations for a fixed window length."""

    window: int

    @property
    def deep(self) -> int:
        """Minimum useful node depth: every window has at least this many words from its anchor."""
        return self.window // 3 + 1

    def _words(self, text: bytes) -> _TokenizedText:
        return _TokenizedText(text, self.window, self.window - self.deep + 1)

    def _leaf_names(
        self, words: _TokenizedText, positions, firsts, lasts
    ) -> list[bytes]:
        """Build leaf IDs from each suffix's prefix hash and a hash of the words in its windows."""
        prefix_hashes = map(
            xxhash.xxh3_64_digest, words.forwards(positions, positions + self.deep)
        )
        spans = words.forwards(firsts, lasts + self.window)
        offsets = (positions - firsts).tolist()
        return list(
            map(
                bytes.__add__, prefix_hashes, map(xxhash.xxh3_64_digest, spans, offsets)
            )
        )

    def suffixes(self, row_id: int, text: bytes):
        """Yield the start positions and leaf IDs of a text's sampled suffixes."""
        words = self._words(text)
        yield row_id, words.anchors, self._leaf_names(
            words, words.anchors, words.firsts, words.lasts
        )

    def leaves(
        self, row_id: int, text: bytes, positions: np.ndarray, counts: np.ndarray
    ):
        """Return the suffix and reversed left context at each position, bounded by its windows."""
        words = self._words(text)
        anchor_indices = np.searchsorted(words.anchors, positions)
        firsts = words.firsts[anchor_indices]
        lasts = words.lasts[anchor_indices]
        return zip(
            words.forwards(positions, lasts + self.window),
            words.backwards(firsts, positions),
            self._leaf_names(words, positions, firsts, lasts),
            counts.tolist(),
        )

    def unsampled(self, suffix: bytes, left_context: bytes, leaf_id: bytes, count: int):
        """Expand a sampled leaf into one suffix per window, with its offset from the anchor."""
        left_words = left_context[::-1].split()
        words = left_words + suffix.split()
        for start in range(len(words) - self.window + 1):
            ngram = b" ".join([*words[start : start + self.window], b""])
            yield ngram, xxhash.xxh3_128_digest(ngram), count, leaf_id, start - len(
                left_words
            )

    def maximal_repeats(self, leaves: list[tuple]):
        """Return the left and right repeat extents for a subtree's distinct leaves."""
        suffixes, left_contexts, leaf_ids, counts = zip(*sorted(leaves))
        extents = {
            leaf: (left_contexts[leaf].count(b" "), suffixes[leaf].count(b" "))
            for leaf, count in enumerate(counts)
            if count > 1
        }
        for depth, node_leaves in iter_internal_nodes(suffixes):
            if depth < self.deep:
                continue
            for pair in pairwise(sorted(node_leaves, key=left_contexts.__getitem__)):
                left_lcp = _count_common_prefix_words(
                    left_contexts[pair[0]], left_contexts[pair[1]]
                )
                if left_lcp + depth >= self.window:
                    for leaf in pair:
                        left, right = extents.get(leaf, (0, 0))
                        extents[leaf] = max(left, left_lcp), max(right, depth)
        return [
            (leaf_ids[leaf], left, right) for leaf, (left, right) in extents.items()
        ]


def _extract_deep_leaves(
    texts: DataFrame, suffixes: DataFrame, forest: _SuffixForest
) -> DataFrame:
    """Extract each distinct leaf under a sufficiently deep node from one text that contains it."""
    copy_count = F.count("*").alias("copies")
    location_aggs = [F.first(name).alias(name) for name in ("row", "at")]
    distinct_leaves = stage(suffixes.groupBy("leaf").agg(copy_count, *location_aggs))
    with_prefix = distinct_leaves.withColumn(
        "opening", F.substring("leaf", 1, _PREFIX_BYTES)
    ).drop("leaf")
    prefix_counts = with_prefix.groupBy("opening").agg(F.sum("copies").alias("total"))
    deep_leaves = join_aggregated(
        with_prefix,
        prefix_counts.filter(F.col("total") > 1),
        "opening",
        how="left_semi",
    )
    source_texts = join_document_results(
        texts.drop("doc_id"),
        stage(collect_arrays_by_row(deep_leaves, "at", "copies")),
        "row",
    )
    schema = "suffix binary, before binary, leaf binary, copies long"
    return stage(flat_map(source_texts, forest.leaves, schema))


def partition_by_prefix(leaves: DataFrame, max_words: int, capacity: int) -> DataFrame:
    """Add a `prefix` partition key that groups at most `capacity` suffixes together.

    The key hashes the leading words, doubling their number until the group fits. It is null for
    groups that are still oversized at `max_words` words.
    """

    def prefix_hash(length: int) -> Column:
        return F.xxhash64(
            F.substring_index(F.col("suffix").cast("string"), " ", length)
        )

    prefix_lengths = {
        min(2**power, max_words) for power in range(max_words.bit_length() + 1)
    }
    shortest_prefix, *longer_prefixes = map(prefix_hash, sorted(prefix_lengths))
    grouped = leaves.withColumn("prefix", shortest_prefix)
    for next_prefix in [*longer_prefixes, F.lit(None)]:
        oversized = stage(
            grouped.groupBy("prefix").count().filter(F.col("count") > capacity)
        )
        if oversized.isEmpty():
            break
        partition_key = F.when(F.col("count").isNull(), F.col("prefix")).otherwise(
            next_prefix
        )
        with_counts = grouped.join(oversized, "prefix", "left")
        grouped = with_counts.withColumn("prefix", partition_key).drop("count")
    return grouped


def _find_subtree_repeats(grouped: DataFrame, forest: _SuffixForest) -> DataFrame:
    subtrees = grouped.select("prefix", "suffix", "before", "leaf", "copies")
    return map_groups(
        subtrees, forest.maximal_repeats, "leaf binary, left int, right int"
    )


def _find_oversized_subtree_repeats(
    leaves: DataFrame, forest: _SuffixForest, capacity: int
) -> DataFrame:
    """Find repeats in oversized subtrees by expanding each leaf into one suffix per window.

    Leaves that need left extension cannot be partitioned beyond depth `forest.deep`. The expanded
    suffixes need no extension, so their prefixes can be lengthened until every group fits.
    """
    schema = "suffix binary, leaf binary, copies long, sampled binary, at int"
    suffixes = stage(flat_map(leaves, forest.unsampled, schema))
    suffix_counts = suffixes.groupBy("suffix", "leaf").agg(
        F.sum("copies").alias("copies")
    )
    distinct_leaves = stage(suffix_counts).withColumn("before", F.lit(b""))
    grouped = partition_by_prefix(
        distinct_leaves, forest.window, get_group_size_limit(distinct_leaves, capacity)
    )
    repeats = _find_subtree_repeats(grouped, forest)
    repeated_suffixes = join_aggregated(
        suffixes.drop("suffix"), repeats, "leaf", how="left_semi"
    )
    return repeated_suffixes.groupBy("sampled").agg(
        -F.min("at"), F.max("at") + forest.window
    )


def _compute_repeat_extents(
    leaves: DataFrame, forest: _SuffixForest, capacity: int
) -> DataFrame:
    """Return the `left` and `right` extents, in words, of each distinct `leaf` in a repeat."""
    grouped = partition_by_prefix(
        leaves, forest.deep, get_group_size_limit(leaves, capacity)
    )
    within_capacity = F.col("prefix").isNotNull()
    repeats = _find_subtree_repeats(grouped.filter(within_capacity), forest)
    oversized = stage(
        grouped.filter(~within_capacity).select(leaves.columns).repartition("leaf")
    )
    return (
        repeats
        if oversized.isEmpty()
        else repeats.union(_find_oversized_subtree_repeats(oversized, forest, capacity))
    )


def _remove_word_spans(doc_id: str, text: bytes, starts: np.ndarray, ends: np.ndarray):
    words = text.split()
    remaining_words = chain.from_iterable(
        iter_slices_outside_spans(words, starts, ends)
    )
    yield doc_id, len(words), list(zip(starts.tolist(), ends.tolist())), b" ".join(
        remaining_words
    )


def remove_repeated_words(
    docs: DataFrame, window_words: int = WINDOW_WORDS, capacity: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Remove every sequence of `window_words` words that occurs more than once in the corpus.

    Returns one row per document with `doc_id`, `n_words`, the maximal removed `spans` as (`start`,
    `end`) word offsets, and `kept`, the remaining words joined by single spaces.

    Words are matched exactly, ignoring the whitespace between them. All occurrences are removed,
    including the first. They may overlap or be in the same document, but windows never cross
    document boundaries. Nothing is removed from null or empty texts, or those shorter than a
    window. Repeated rows count as duplicates of each other. `capacity` limits the leaves per
    subtree and does not affect the result. Texts are never truncated, and empty input returns
    no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = number_texts(docs)
    forest = _SuffixForest(window_words)
    schema = "row long, at array<int>, leaf array<binary>"
    suffix_arrays = stage(
        flat_map(texts.select("row", "text"), forest.suffixes, schema)
    )
    suffixes = suffix_arrays.select("row", F.inline(F.arrays_zip("at", "leaf")))
    extents = _compute_repeat_extents(
        _extract_deep_leaves(texts, suffixes, forest), forest, capacity
    )
    spans = join_aggregated(suffixes, extents, "leaf", how="inner").select(
        "row",
        (F.col("at") - F.col("left")).alias("start"),
        (F.col("at") + F.col("right")).alias("end"),
    )
    with_spans = join_spans_to_texts(texts, spans)
    schema = "doc_id string, n_words long, spans array<struct<start: int, end: int>>, kept binary"
    deduped = flat_map(
        with_spans.withColumn("doc_id", F.col("doc_id").cast("string")),
        _remove_word_spans,
        schema,
    )
    kept_text = F.col("kept").cast("string")
    return deduped.withColumns(
        {"doc_id": cast_to_original_type(docs, "doc_id"), "kept": kept_text}
    )
