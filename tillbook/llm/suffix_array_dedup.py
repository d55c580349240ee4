"""Exact substring deduplication using a suffix array built with a difference cover.

1. Texts are split at their anchors (see `repeats`) into content-defined chunks, which serve as the
   alphabet. A chunk's end depends only on the bytes from its start on, so identical passages
   produce identical chunks.
2. A unique chunk terminates any match, just like the end of a text. Unique chunks are dropped, and
   the remaining segments of consecutive chunks are deduplicated before their suffixes are sorted.
3. Adjacent suffixes in the suffix array are compared by prefix. Matching chunks that span at least
   a window are a full match. Suffixes that share less, but enough to lie in a repeated window, are
   candidates.
4. A match can start and end inside a chunk. Candidate windows that are not already removed are
   compared byte by byte, which makes the result exact. Groups too large for one task use a
   distributed sort and compare adjacent windows instead.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.difference_cover import suffix_ranks
from tillbook.llm.repeats import (
    MAX_GROUP_SIZE,
    anchors,
    get_group_size_limit,
    collect_arrays_by_row,
    number_texts,
    iter_slices_outside_spans,
    join_spans_to_texts,
    with_merged_spans,
)
from tillbook.llm.staging import (
    join_document_results,
    compute_running_totals,
    stage,
    stage_with_row_ids,
)
from tillbook.llm.tasks import flat_map, map_groups
from tillbook.operators.joins import join_aggregated

WINDOW_BYTES = 400

_GRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of leading chunks that suffixes are sorted by. A window holds about seven; windows that
# exceed this depth fall back to byte-level comparison.
_SORT_DEPTH = 9
_NEIGHBOUR_BATCH_SIZE = 512
_PIECE_BATCH_SIZE = 1024


def _name(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) >> 1


@dataclass(frozen=True)
class _TextChunker:
    """Splits texts into chunks (`phrases`), segments (`stretches`) and pieces for one window size."""

    window: int

    @property
    def choices(self) -> int:
        """Number of leading positions from which a window selects its anchor."""
        return (self.window - _GRAM_BYTES) // 3

    @property
    def core(self) -> int:
        """Number of bytes, starting at an anchor, shared by every window that selects it."""
        return self.window - self.choices + 1

    @property
    def reach(self) -> int:
        """Maximum offset from the anchor at which a chunk can start and be determined by the core."""
        return self.core - self.choices - _GRAM_BYTES

    def _anchors(self, text: bytes):
        ngrams = np.ndarray(len(text) - _GRAM_BYTES + 1, "<u8", text, strides=(1,))
        return anchors(ngrams * _HASH_MULTIPLIER, self.choices)

    def phrases(self, row_id: int, text: bytes):
        if len(text) >= self.window:
            bounds = sorted({0, *self._anchors(text)[0].tolist(), len(text)})
            chunk_hashes = [_name(text[low:high]) for low, high in pairwise(bounds)]
            yield row_id, len(text), bounds[:-1], np.diff(bounds), chunk_hashes

    def stretches(self, row_id: int, starts, lengths, chunk_hashes, text_length: int):
        """Yield the segments of consecutive chunks long enough to lie in a repeated window."""
        ends = starts + lengths
        breaks = np.flatnonzero(starts[1:] != ends[:-1]) + 1
        for low, high in pairwise([0, *breaks.tolist(), len(starts)]):
            start, end = int(starts[low]), int(ends[high - 1])
            if end - start > self.reach:
                boundary_flags = (start == 0, end == text_length)
                symbols = chunk_hashes[low:high]
                digest = xxhash.xxh3_128_digest(
                    bytes(boundary_flags) + symbols.tobytes()
                )
                yield row_id, start, digest, symbols, lengths[low:high], *boundary_flags

    def prefixes(
        self,
        segment_id: int,
        num_copies: int,
        symbols,
        lengths,
        is_text_start,
        is_text_end,
    ):
        """Yield each suffix's two prefix hashes and the byte range covered by its anchor's windows.

        The `short` prefix is determined by the core, and the `long` prefix covers a full window.
        Trailing suffixes lack the long prefix or both, so these arrays may be shorter.
        """
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        packed = symbols.tobytes()
        starts = bounds[bounds + self.reach < bounds[-1]]
        positions = np.arange(len(starts))

        def hash_prefixes(stops: np.ndarray) -> list[int]:
            return [
                _name(packed[8 * pos : 8 * stop])
                for pos, stop in enumerate(stops.tolist())
            ]

        short_stops = np.searchsorted(bounds, starts + self.reach, "right")
        long_stops = np.searchsorted(
            bounds, starts[starts + self.window <= bounds[-1]] + self.window
        )
        short = hash_prefixes(np.minimum(short_stops, positions + _SORT_DEPTH))
        long = hash_prefixes(long_stops)
        lows = starts - self.choices + 1
        highs = starts + self.window
        lows = np.maximum(lows, 0) if is_text_start else lows
        highs = np.minimum(highs, bounds[-1]) if is_text_end else highs
        yield segment_id, num_copies, positions, starts, bounds[
            long_stops
        ], short, long, lows, highs

    def pieces(self, row_id: int, text: bytes, target_anchors):
        """Yield the bytes covered by each target anchor's windows, replacing the core with its digest."""
        positions, first_windows, last_windows = self._anchors(text)
        window_ranges = dict(
            zip(positions.tolist(), zip(first_windows.tolist(), last_windows.tolist()))
        )
        for anchor in target_anchors.tolist():
            first, last = window_ranges.get(anchor, (0, -1))
            last = min(last, len(text) - self.window)
            if first <= last:
                core_digest = xxhash.xxh3_128_digest(text[anchor : anchor + self.core])
                piece = (
                    text[first:anchor]
                    + core_digest
                    + text[anchor + self.core : last + self.window]
                )
                digest = xxhash.xxh3_128_digest(piece)
                yield row_id, first, digest, core_digest, piece, anchor - first, last - first + 1


def _find_shared_segments(texts: DataFrame, chunker: _TextChunker) -> DataFrame:
    schema = "row long, size int, start array<int>, length array<int>, name array<long>"
    chunked_texts = stage(
        flat_map(texts.select("row", "text"), chunker.phrases, schema)
    )
    chunks = chunked_texts.select(
        "row", F.inline(F.arrays_zip("start", "length", "name"))
    )
    duplicate_hashes = (
        chunks.groupBy("name").count().filter(F.col("count") > 1).select("name")
    )
    shared_chunks = join_aggregated(chunks, duplicate_hashes, "name", how="left_semi")
    chunk_arrays = collect_arrays_by_row(shared_chunks, "start", "length", "name")
    schema = """row long, origin int, stretch binary, symbols array<long>, lengths array<int>,
        opens_text boolean, closes_text boolean"""
    with_text_size = chunk_arrays.join(chunked_texts.select("row", "size"), "row")
    return stage(flat_map(with_text_size, chunker.stretches, schema))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    content = F.first(
        F.struct("symbols", "lengths", "opens_text", "closes_text")
    ).alias("content")
    distinct_segments = segments.groupBy("stretch").agg(
        F.count("*").alias("copies"), content
    )
    return stage_with_row_ids(distinct_segments, "string")


def _find_candidate_suffixes(segments: DataFrame, chunker: _TextChunker) -> DataFrame:
    """Return suffixes sharing their `short` prefix with a neighbour; `end` is set for full matches.

    Duplicates of a segment count as neighbours. The suffix array is processed in blocks, and a
    suffix at a block boundary is always treated as a candidate.
    """
    symbols = segments.select(
        "string", F.posexplode("content.symbols").alias("pos", "symbol")
    )
    schema = """string long, copies long, pos array<int>, start array<int>, end array<int>,
        short array<long>, long array<long>, low array<int>, high array<int>"""
    prefix_arrays = flat_map(
        segments.select("string", "copies", "content.*"), chunker.prefixes, schema
    )
    prefixes = prefix_arrays.select(
        "string", "copies", F.inline(F.arrays_zip(*prefix_arrays.columns[2:]))
    )
    ranked = prefixes.join(suffix_ranks(symbols, _SORT_DEPTH), ["string", "pos"])
    window_spec = Window.partitionBy(
        F.floor(F.col("rank") / _NEIGHBOUR_BATCH_SIZE)
    ).orderBy("rank")

    def is_shared(prefix_col: str) -> Column:
        neighbours = F.lag(prefix_col).over(window_spec), F.lead(prefix_col).over(
            window_spec
        )
        return (F.col("copies") > 1) | F.col(prefix_col).isin(*neighbours)

    compared = ranked.select(
        *["string", "copies", "start", "short", "low", "high"],
        F.when(is_shared("long"), F.col("end")).alias("end"),
        F.coalesce(is_shared("short"), F.lit(True)).alias("is_close"),
    )
    return compared.filter("is_close").drop("is_close")


def _find_unresolved_suffixes(candidates: DataFrame) -> DataFrame:
    """Return candidates not covered by full matches, plus all that share their `short` prefix."""
    is_resolved = (F.col("run_start") <= F.col("low")) & (
        F.col("run_end") >= F.col("high")
    )
    resolved_count = F.sum(F.when(is_resolved, F.col("copies"))).alias("settled")
    unresolved_groups = (
        candidates.groupBy("short")
        .agg(F.sum("copies").alias("members"), resolved_count)
        .filter(F.col("members") > F.greatest("settled", F.lit(1)))
        .select("short")
    )
    return join_aggregated(candidates, unresolved_groups, "short", how="inner").select(
        "string", "start"
    )


def _map_matches_to_texts(matches: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Map each segment's matches to every text containing it, converting `start` to a text offset."""
    matches_by_segment = matches.groupBy("string").agg(
        F.collect_list(F.struct("*")).alias("findings")
    )
    joined = join_aggregated(occurrences, matches_by_segment, "string", how="inner")
    exploded = joined.select("row", "origin", F.inline("findings"))
    return exploded.withColumn("start", F.col("origin") + F.col("start"))


def _find_repeated_windows(pieces: list[tuple]):
    """Return the first and last repeated window of each distinct piece that shares one core.

    Identical windows start at the same offset from the core, so large groups are batched by offset.
    """
    ranges = {
        digest: [0, count - 1]
        for digest, _, _, count, num_copies in pieces
        if num_copies > 1
    }
    num_batches = 1 + len(pieces) // _PIECE_BATCH_SIZE
    for batch_idx in range(num_batches if len(pieces) > max(len(ranges), 1) else 0):
        batch = []
        for digest, piece, core_offset, count, _ in pieces:
            width, offsets = len(piece) - count + 1, range(
                (core_offset + batch_idx) % num_batches, count, num_batches
            )
            batch.append(
                (
                    digest,
                    offsets,
                    [piece[offset : offset + width] for offset in offsets],
                )
            )
        window_counts = Counter(chain.from_iterable(windows for _, _, windows in batch))
        for digest, offsets, windows in batch:
            if matches := [
                offset
                for offset, window in zip(offsets, windows)
                if window_counts[window] > 1
            ]:
                match_offsets = ranges.get(digest, []) + matches
                ranges[digest] = [min(match_offsets), max(match_offsets)]
    return [(digest, first, last) for digest, (first, last) in ranges.items()]


def _find_repeated_windows_by_sort(pieces: DataFrame) -> DataFrame:
    """Distributed `_find_repeated_windows`: range-sort all windows and compare adjacent ones.

    The sorted windows are processed in blocks that overlap by one row, so no adjacent pair is missed.
    """
    offset = F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    window = F.col("piece").substr(
        F.col("at") + 1, F.length("piece") - F.col("windows") + 1
    )
    windows = (
        stage(pieces)
        .withColumn("at", offset)
        .withColumns({"window": window, "n": F.lit(1)})
    )
    order_by = ["window", "digest", "at"]
    rank = F.col("n_before")
    ranked = compute_running_totals(windows, order_by, ["n"], [*order_by, "count"])
    block_ids = F.sequence(
        *[F.floor((rank + step) / _NEIGHBOUR_BATCH_SIZE) for step in (0, 1)]
    )
    window_spec = Window.partitionBy("block").orderBy(rank)
    neighbours = F.lag("window").over(window_spec), F.lead("window").over(window_spec)
    return (
        ranked.withColumn("block", F.explode(block_ids))
        .withColumn(
            "is_repeated", (F.col("count") > 1) | F.col("window").isin(*neighbours)
        )
        .filter("is_repeated")
        .groupBy("digest")
        .agg(F.min("at"), F.max("at"))
    )


def _compare_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Return the `first` and `last` repeated window for each piece's `digest`."""
    group_sizes = pieces.groupBy("core").agg(F.count_distinct("digest").alias("n"))
    skewed_keys = stage(
        group_sizes.filter(F.col("n") > get_group_size_limit(pieces, capacity)).select(
            "core"
        )
    )

    def deduplicate_pieces(how: str) -> DataFrame:
        filtered = pieces.join(skewed_keys, "core", how)
        return filtered.groupBy("core", "digest", "piece", "lead", "windows").count()

    schema = "digest binary, first int, last int"
    matches = map_groups(
        deduplicate_pieces("left_anti"), _find_repeated_windows, schema
    )
    return (
        matches
        if skewed_keys.isEmpty()
        else matches.union(
            _find_repeated_windows_by_sort(deduplicate_pieces("left_semi"))
        )
    )


def _find_boundary_spans(
    texts: DataFrame, unresolved: DataFrame, chunker: _TextChunker, capacity: int
) -> DataFrame:
    """Return the spans of repeated windows for anchors left unresolved by chunk-level matching."""
    start = F.col("start")
    target_anchors = stage(collect_arrays_by_row(unresolved, "start"))
    schema = "row long, start int, digest binary, core binary, piece binary, lead int, windows int"
    texts_with_anchors = join_document_results(
        texts.drop("doc_id"), target_anchors, "row"
    )
    pieces = stage(flat_map(texts_with_anchors, chunker.pieces, schema))
    return join_aggregated(
        pieces, _compare_pieces(pieces, capacity), "digest", how="inner"
    ).select(
        "row",
        (start + F.col("first")).alias("start"),
        (start + F.col("last") + chunker.window).alias("end"),
    )


def _deduplicated_text() -> Column:
    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts, starts.to_pylist(), ends.to_pylist())
        deduplicated = (
            b"".join(iter_slices_outside_spans(text.as_py(), *spans))
            for text, *spans in rows
        )
        return pa.array(deduplicated, pa.binary(), size=len(texts))

    # Avoid serializing texts to the Python worker when they have no spans to remove.
    has_spans = F.size("starts") > 0
    udf_input = F.when(has_spans, F.col("text")).otherwise(F.lit(b""))
    return F.when(has_spans, remove_spans(udf_input, "starts", "ends")).otherwise(
        F.col("text")
    )


def remove_repeated_bytes(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, capacity: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Remove every byte covered by a window of UTF-8 bytes that occurs more than once.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` of (`start`, `end`), and `kept`, the
    remaining bytes, for each document. `kept` is binary because a span may end inside a character.

    All occurrences are removed, including the first. They may overlap or lie in the same document,
    but windows never cross documents. Null, empty and other texts shorter than a window have
    nothing removed. Duplicate rows count as separate occurrences. `capacity` bounds memory without
    affecting the result. Texts are searched without truncation, and empty input returns no rows.
    """
    if window_bytes < 2 * _GRAM_BYTES:
        raise ValueError(f"a window needs at least {2 * _GRAM_BYTES} bytes")
    texts = number_texts(docs)
    chunker = _TextChunker(window_bytes)
    segments = _find_shared_segments(texts, chunker)
    distinct_segments = _deduplicate_segments(segments)
    candidates = stage(
        with_merged_spans(
            _find_candidate_suffixes(distinct_segments, chunker), "string"
        )
    )
    occurrences = stage(
        segments.join(distinct_segments, "stretch").select("string", "row", "origin")
    )
    start = F.col("start")
    runs = candidates.filter(start == F.col("run_start")).withColumn(
        "length", F.col("run_end") - start
    )
    full_matches = _map_matches_to_texts(
        runs.select("string", "start", "length"), occurrences
    )
    boundary_spans = _find_boundary_spans(
        texts,
        _map_matches_to_texts(_find_unresolved_suffixes(candidates), occurrences),
        chunker,
        capacity,
    )
    spans = boundary_spans.union(
        full_matches.select("row", start, start + F.col("length"))
    )
    return join_spans_to_texts(texts, spans).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end")).alias(
            "spans"
        ),
        _deduplicated_text().alias("kept"),
    )
