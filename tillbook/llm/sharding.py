"""Build size-balanced shards by minimax partitioning of ordered, indivisible groups.

Rows are assigned cumulative offsets in group order. A binary search finds the smallest capacity at
which greedy packing fits in the requested number of shards, and those greedy boundaries are used.

Groups are never collected to the driver. The search runs on a bounded histogram (`outline`) that
merges consecutive groups into ranges and treats them as splittable anywhere. Ranges containing a
boundary are then refined until every boundary lies between actual groups. Splittable ranges are a
relaxation of the problem, so the resulting boundaries are optimal for the actual groups too.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import text_bytes, text_digest, row_struct
from tillbook.llm.staging import (
    join_document_results,
    compute_running_totals,
    stage,
    stage_with_row_ids,
)

# Approximate number of buckets added to the histogram per refinement pass.
HISTOGRAM_SIZE = 16_384


class GroupRange(NamedTuple):
    """A range of consecutive groups, with the size and row offsets of its first and last group."""

    start: int
    last_start: int
    rank: int
    last_rank: int


def _compute_greedy_boundaries(
    outline: Sequence[GroupRange], total_size: int, capacity: int, num_shards: int
) -> list[int]:
    """Return each shard's end offset. A group larger than `capacity` gets its own shard."""
    boundaries, offset = [], 0
    while offset < total_size and len(boundaries) < num_shards:
        max_end = offset + capacity
        next_idx = bisect_right(
            outline, max_end, key=lambda group_range: group_range.start
        )
        boundary = (
            total_size
            if max_end >= total_size
            else min(max_end, outline[next_idx - 1].last_start)
        )
        if boundary == offset:
            boundary = (
                outline[next_idx].start if next_idx < len(outline) else total_size
            )
        boundaries.append(offset := boundary)
    return boundaries


def compute_minimax_boundaries(
    outline: Sequence[GroupRange], total_size: int, num_shards: int
) -> list[int]:
    """Return the start offset of each shard after the first, at the smallest feasible capacity."""

    def is_feasible(capacity: int) -> bool:
        return (
            _compute_greedy_boundaries(outline, total_size, capacity, num_shards)[-1]
            == total_size
        )

    capacity = bisect_left(range(total_size), True, lo=1, key=is_feasible)
    return _compute_greedy_boundaries(outline, total_size, capacity, num_shards)[:-1]


def _bucket_index(edges: Sequence[int], column: str) -> Column:
    """Return the bucket index of `column`: the number of edges at or below its value."""
    sorted_edges = np.array(sorted(edges), np.int64)

    @F.arrow_udf("int")
    def bucketize(values: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(sorted_edges, values.to_numpy(), "right"), pa.int32()
        )

    return bucketize(column)


def _compute_shard_offsets(
    row_offsets: DataFrame, num_shards: int, outline_size: int
) -> dict[int, int]:
    """Map the size offset of each shard after the first to its row offset."""
    groups = stage(
        row_offsets.groupBy("group").agg(
            F.min("size_before").alias("start"),
            F.min("one_before").alias("rank"),
            F.sum("size").alias("size"),
        )
    )
    total_size = groups.agg(F.sum("size")).first()[0] or 0
    edges, ranges_to_refine = set(), {(0, total_size)}
    while ranges_to_refine:
        num_buckets = max(outline_size // len(ranges_to_refine), 2)
        for low, high in ranges_to_refine:
            edges.update(
                high - (high - low) * i // num_buckets for i in range(num_buckets)
            )
        buckets = groups.groupBy(_bucket_index(edges, "start").alias("cell")).agg(
            F.min("start"), F.max("start"), F.min("rank"), F.max("rank")
        )
        outline = sorted(GroupRange(*bucket[1:]) for bucket in buckets.collect())
        ranks = {r.start: r.rank for r in outline} | {
            r.last_start: r.last_rank for r in outline
        }
        boundaries = compute_minimax_boundaries(outline, total_size, num_shards)
        # A boundary shifts slightly as earlier ones are resolved, so refine nearby ranges too.
        next_indices = [
            bisect_right(outline, (boundary,))
            for boundary in boundaries
            if boundary not in ranks
        ]
        ranges_to_refine = {
            r[:2] for idx in next_indices for r in outline[max(idx - 3, 0) : idx + 2]
        }
    return {boundary: ranks[boundary] for boundary in boundaries}


def _shuffle_within_shards(row_offsets: DataFrame, seed: int) -> DataFrame:
    """Reorder each shard's rows by a seeded hash of their rank, which is unique even for duplicates."""
    sort_key = F.xxhash64(F.lit(seed), "one_before").alias("ticket")
    keyed_rows = stage(row_offsets.select("row", "shard", "one", sort_key))
    return compute_running_totals(
        keyed_rows, ["shard", "ticket"], ["one"], ["row", "shard"]
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    outline_size: int = HISTOGRAM_SIZE,
    seed: int | None = None,
) -> DataFrame:
    """Add a zero-based `shard` ID and `slot`, the row's consecutive zero-based index in its shard.

    By default a row's size is its UTF-8 byte length plus one, and identical texts form a group,
    with null treated as empty. Groups are ordered by digest, which also shuffles the corpus, and
    rows within a group by `doc_id`. Sizes that are null or below one count as one. A `seed` keeps
    the shard assignment but shuffles each shard, so duplicate texts are adjacent only by chance.

    The result minimizes the largest shard over all contiguous partitions. With few groups, trailing
    shards may be empty. Duplicate rows each get a slot, and existing `shard` and `slot` columns are
    replaced. Texts are never split, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.length(text_bytes()) + 1 if size is None else size
    staged_docs = stage_with_row_ids(
        docs.select(
            "doc_id",
            (text_digest() if group is None else group).alias("group"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
            row_struct().alias("doc"),
        )
    )
    sizes = staged_docs.drop("doc").withColumn("one", F.lit(1))
    row_offsets = compute_running_totals(
        sizes, ["group", "doc_id", "row"], ["size", "one"], ["group", "row"]
    )
    shard_offsets = _compute_shard_offsets(row_offsets, num_shards, outline_size)
    first_ranks = F.from_json(F.lit(str([0, *shard_offsets.values()])), "array<bigint>")
    row_offsets = row_offsets.withColumn(
        "shard", _bucket_index(list(shard_offsets), "size_before")
    )
    if seed is not None:
        row_offsets = _shuffle_within_shards(row_offsets, seed)
    slot = F.col("one_before") - first_ranks[F.col("shard")]
    assignments = row_offsets.select("row", "shard", slot.alias("slot"))
    doc_cols = [
        F.col("doc")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return join_document_results(
        staged_docs.select("row", "doc"), assignments, "row"
    ).select(*doc_cols, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard` and sorted by `slot`."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
