"""Suffix sampling and span utilities shared by the two substring deduplication methods.

Indexing every suffix would take many times the size of the corpus. Instead, each window selects an
anchor: the position with the smallest hash among its first few (a minimizer: Roberts et al., 2004).
Adjacent windows usually select the same anchor, and identical windows select it at the same offset.
Indexing only the suffixes that start at anchors therefore still finds every repeated window.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.columns import text_bytes
from tillbook.llm.staging import join_document_results, stage, stage_with_row_ids
from tillbook.session import shuffle_partitions

# Maximum number of distinct suffixes compared in memory by one task; larger groups are split.
MAX_GROUP_SIZE = 50_000

# Groups below this size are not worth splitting.
_SMALL_GROUP_SIZE = 128
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def number_texts(docs: DataFrame) -> DataFrame:
    """Stage the documents with a unique `row` ID, `doc_id` and `text` as UTF-8 bytes."""
    return stage_with_row_ids(docs.select("doc_id", text_bytes().alias("text")))


def anchors(
    hashes: np.ndarray, num_candidates: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select each window's minimizer from its first `num_candidates` hashes, leftmost on ties.

    Returns the anchor positions, and the first and last window that select each anchor.
    """
    if len(hashes) < num_candidates:
        return (np.empty(0, np.int64),) * 3
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    changes = np.flatnonzero(minima[1:] != minima[:-1])
    first = np.concatenate(([0], changes + 1))
    last = np.concatenate((changes, [len(minima) - 1]))
    return (minima[first] & _LOW_32_BITS_MASK).astype(np.int64), first, last


def get_group_size_limit(members: DataFrame, capacity: int) -> int:
    """Return the maximum group size that fits in memory and half of an average partition."""
    rows_per_partition = members.count() // shuffle_partitions(members.sparkSession)
    return min(capacity, max(rows_per_partition // 2, _SMALL_GROUP_SIZE))


def with_merged_spans(spans: DataFrame, key: str = "row") -> DataFrame:
    """Add `run_start` and `run_end` by merging overlapping or adjacent [`start`, `end`) per key.

    A row with a null `end` is a single position and gets the last run starting at or before it.
    """
    window_spec = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.col("end").isNotNull() & (
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    )
    running_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("run_start", F.when(is_run_start, F.col("start")))
        .withColumn("run_start", F.max("run_start").over(running_window))
        .withColumn("run_end", F.max("end").over(Window.partitionBy(key, "run_start")))
    )


def collect_arrays_by_row(df: DataFrame, *columns: str) -> DataFrame:
    """Collect each column into one array per text (`row`), sorted by the first column."""
    items = F.sort_array(F.collect_list(F.struct(*columns))).alias("items")
    grouped = df.groupBy("row").agg(items)
    return grouped.select(
        "row", *[F.col("items")[name].alias(name) for name in columns]
    )


def join_spans_to_texts(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return every text with the `starts` and `ends` of its merged spans, empty if it has none."""
    merged_spans = (
        with_merged_spans(spans).select("row", "run_start", "run_end").distinct()
    )
    span_arrays = stage(collect_arrays_by_row(merged_spans, "run_start", "run_end"))
    empty_array = F.array().cast("array<int>")
    return join_document_results(texts, span_arrays, "row", "left").select(
        "doc_id",
        "text",
        F.coalesce("run_start", empty_array).alias("starts"),
        F.coalesce("run_end", empty_array).alias("ends"),
    )


def iter_slices_outside_spans(
    items: Sequence, starts: Sequence[int], ends: Sequence[int]
) -> Iterator[Sequence]:
    """Yield the slices of `items` before, between and after the spans."""
    return (items[low:high] for low, high in zip([0, *ends], [*starts, len(items)]))
