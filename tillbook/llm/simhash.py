"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

Each bit position gets a non-zero vector of `radius + 1` bits. Each such vector also defines a hash
table, whose mask keeps the positions that have an odd dot product with it. Any `radius` vectors are
orthogonal to some non-zero vector, so two fingerprints within the radius always collide under some
mask. See Pagh, "Locality-sensitive Hashing without False Negatives" (2016).

Fingerprints are deduplicated before the search. Oversized buckets are split by applying the same
scheme to their unmasked bits, which loses no edges.
"""

from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import text_bytes, row_struct
from tillbook.llm.staging import join_document_results, stage, stage_with_row_ids
from tillbook.llm.tasks import flat_map
from tillbook.operators.components import find_component_roots
from tillbook.operators.joins import join_aggregated, union_all

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
MAX_BUCKET_SIZE = 256

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        hash_bytes = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of UTF-8 bytes: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased. Shorter texts form one shingle; texts with no words hash to zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text)


def build_covering_masks(base_mask: int, radius: int) -> list[int]:
    """Extend `base_mask` into signed 64-bit masks so any `radius` other bits are unset in some mask."""
    tables = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    # Assign unit vectors first, so every mask gains a bit while more than `radius` bits are free.
    vectors = list(zip(free_bits, cycle(sorted(tables, key=int.bit_count))))
    added_bits = [
        sum(1 << bit for bit, vector in vectors if (vector & table).bit_count() % 2)
        for table in tables
    ]
    return [((base_mask | bits) + 2**63) % 2**64 - 2**63 for bits in added_bits]


def _build_spanning_edges(members: np.ndarray, radius: int):
    """Return an edge from each bucket member to its component's minimum, excluding self-loops."""
    members = np.unique(members)
    adjacency = np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= radius
    labels, min_labels = None, np.arange(len(members))
    while not np.array_equal(labels, min_labels):
        labels = min_labels[min_labels]
        min_labels = np.where(adjacency, labels, len(members)).min(axis=1)
    return [
        edge
        for edge in zip(members.tolist(), members[min_labels].tolist())
        if edge[0] != edge[1]
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    capacity: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges that transitively connect all distinct fingerprints within `radius` bits."""
    capacity = max(capacity, 2**radius)
    oversized = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, buckets = [0], []
    while masks:
        child_masks = [
            F.array(*map(F.lit, build_covering_masks(mask, radius))) for mask in masks
        ]
        mask_lookup = F.map_from_arrays(F.lit(masks), F.array(*child_masks)).cast(
            "map<long,array<long>>"
        )
        members = oversized.select(
            "fingerprint", F.explode(mask_lookup[F.col("mask")]).alias("mask")
        )
        # Deduplicate, since two oversized buckets can produce the same child bucket.
        members = members.distinct() if buckets else members
        masked = F.col("fingerprint").bitwiseAND(F.col("mask"))
        members = members.withColumn("bucket", F.xxhash64("mask", masked))
        bucket_sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
        members_with_counts = stage(
            join_aggregated(members, bucket_sizes, "bucket", how="inner")
        )
        buckets.append(members_with_counts.filter(F.col("count") <= capacity))
        oversized = members_with_counts.filter(F.col("count") > capacity)
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    grouped = (
        union_all(buckets)
        .groupBy("bucket")
        .agg(F.collect_list("fingerprint"))
        .drop("bucket")
    )
    return flat_map(
        grouped,
        lambda members: _build_spanning_edges(members, radius),
        "a long, b long",
    )


def _cluster_fingerprints(
    docs: DataFrame, payload: Column, shingle_words: int, radius: int
):
    """Return documents with row IDs, and each distinct fingerprint's `root` and `first` document."""
    fingerprint_col = fingerprint(text_bytes(), shingle_words).alias("fingerprint")
    staged_docs = stage_with_row_ids(
        docs.select("doc_id", fingerprint_col, payload.alias("doc"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("is_last"), "doc_id", "row")
    fingerprints = stage(
        staged_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_component_roots(find_near_duplicate_edges(fingerprints, radius)).toDF(
        "fingerprint", "root"
    )
    clusters = fingerprints.join(roots, "fingerprint", "left")
    return staged_docs, clusters.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return `doc_id`, hex `fingerprint`, `component_id` and `kept` for each document.

    A group is a connected component of fingerprints within Hamming distance `radius`, so all null
    and empty texts share one. `component_id` is the group's smallest ID, and is null only if all
    its IDs are. Exactly one row per group is `kept`, one with that ID, even with duplicate rows.
    Texts are fingerprinted without truncation, and empty input returns no rows.
    """
    staged_docs, clusters = _cluster_fingerprints(docs, F.lit(0), shingle_words, radius)
    representatives = clusters.groupBy("root").agg(F.min("first").alias("leader"))
    representative_lookup = join_aggregated(clusters, representatives, "root").select(
        "fingerprint", "leader"
    )
    return join_aggregated(staged_docs, representative_lookup, "fingerprint").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
        (F.col("row") == F.col("leader.row")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep one document, with all its columns, per group from `find_near_duplicate_groups`."""
    staged_docs, clusters = _cluster_fingerprints(
        docs, row_struct(), shingle_words, radius
    )
    representatives = clusters.groupBy("root").agg(F.min("first")["row"].alias("row"))
    return join_document_results(
        staged_docs, representatives, "row", "left_semi"
    ).select("doc.*")
