"""Detect benchmark contamination in documents, even where numbers, names or units were changed.

Documents and benchmark items are split into token windows, which are joined on their text hash and
on their template hash (see `templates`). Equal text is an exact match. An equal template aligns a
document passage with an item, and the slots are then checked for consistency over the whole match.

A fixed-size Bloom filter of benchmark hashes lets tasks skip windows that cannot match, so little
of the corpus is shuffled. Passages and items that differ only in their numbers are deduplicated
and aligned once, however many documents contain them.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import (
    text_bytes,
    text_digest,
    cast_to_original_type,
    row_struct,
)
from tillbook.llm.staging import join_document_results, stage
from tillbook.llm.tasks import flat_map, map_partitions
from tillbook.llm.templates import (
    TemplateTokenizer,
    Tokens,
    find_consistent_matches,
    stretches,
)
from tillbook.operators.joins import join_aggregated

WINDOW_TOKENS = 12
MIN_KEPT_WORDS = 6

# Bloom filter size in 64-bit words (8 MiB), independent of the benchmark size.
_BITMAP_WORDS = 1 << 20
# Shifts that extract the two bit positions and the word index from a hash.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6), 12

_PASSAGE_SCHEMA = "length int, shape binary, wordings array<long>, at array<int>, template array<long>"


def _build_passage(tokenizer: TemplateTokenizer, tokens: Tokens, length: int) -> tuple:
    """Build a passage row. All-numeric windows would match any table, so only extend matches."""
    seed_starts = np.flatnonzero(
        np.convolve(tokens.is_word(), np.ones(length, bool), "valid")
    )
    templates = [hashes[seed_starts] for hashes in tokenizer.templates(tokens, length)]
    positions = np.tile(seed_starts, len(templates))
    text_hashes = tokenizer.windows(tokens.values, length)
    return length, tokens.shape(), text_hashes, positions, np.concatenate(templates)


def _build_item_passages(benchmark: DataFrame, window_tokens: int) -> DataFrame:
    """Build one passage per benchmark item. A short item yields a single, shorter window."""

    def tokenize_items(items):
        tokenizer = TemplateTokenizer()
        for item_id, text in items:
            tokens = tokenizer.read(text)
            if length := min(len(tokens.kinds), window_tokens):
                hashes = np.concatenate(tokenizer.templates(tokens, length))
                yield item_id, hashes, *_build_passage(tokenizer, tokens, length)

    texts = benchmark.select(F.col("item_id").cast("string"), text_bytes())
    items = map_partitions(
        texts, tokenize_items, f"item_id string, hashes array<long>, {_PASSAGE_SCHEMA}"
    )
    return stage(
        items.withColumn("item_id", cast_to_original_type(benchmark, "item_id"))
    )


def _build_bitmap(items: DataFrame) -> np.ndarray:
    word_index = (
        F.shiftright("hash", _WORD_SHIFT).bitwiseAND(_BITMAP_WORDS - 1).alias("word")
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in _BIT_SHIFTS)
    )
    hashes = items.select(F.explode("hashes").alias("hash"))
    nonzero_words = (
        hashes.groupBy(word_index).agg(F.bit_or(mask).alias("bits")).toArrow()
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _bitmap_contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = bitmap[hashes >> _WORD_SHIFT & _BITMAP_WORDS - 1]
    first_bit, second_bit = (words >> (hashes >> shift & 63) for shift in _BIT_SHIFTS)
    return first_bit & second_bit & 1


def _find_candidate_passages(
    docs: DataFrame, lengths: Sequence[int], bitmap: np.ndarray
) -> DataFrame:
    """Return the document passages in which every window has a template in the Bloom filter."""
    bitmap_bc = docs.sparkSession.sparkContext.broadcast(bitmap)

    def extract_passages(texts):
        tokenizer = TemplateTokenizer()
        for digest, text in texts:
            tokens = tokenizer.read(text)
            for length in lengths:
                hits = sum(
                    _bitmap_contains(bitmap_bc.value, hashes)
                    for hashes in tokenizer.templates(tokens, length)
                )
                for start, stop in stretches(hits):
                    passage = tokens.between(start, stop + length - 1)
                    yield digest, start, *_build_passage(tokenizer, passage, length)

    texts = docs.select(text_digest(), text_bytes())
    return stage(
        map_partitions(
            texts, extract_passages, f"digest binary, start int, {_PASSAGE_SCHEMA}"
        )
    )


def _min_item_id() -> Column:
    return F.min("item_id").alias("item_id")


def _find_exact_matches(candidates: DataFrame, items: DataFrame) -> DataFrame:
    text_hashes = F.posexplode("wordings").alias("place", "wording")
    item_windows = (
        items.select("item_id", text_hashes).groupBy("wording").agg(_min_item_id())
    )
    doc_windows = candidates.select("digest", "length", "start", text_hashes)
    return join_aggregated(doc_windows, item_windows, "wording", how="inner").drop(
        "wording"
    )


def _find_matched_positions(
    min_words: int, passage, item_id, length, shape, item_shape, offsets
):
    token_seqs = Tokens.from_shape(shape), Tokens.from_shape(item_shape)
    matches = (
        find_consistent_matches(*token_seqs, offset, length, min_words)
        for offset in offsets.tolist()
    )
    return ((passage, position, item_id) for position in set().union(*matches))


def _find_template_matches(
    candidates: DataFrame, items: DataFrame, min_words: int
) -> DataFrame:
    shape_key = F.concat_ws(":", "length", F.md5("shape"))
    shape_cols = ("shape", "at", "template")
    keyed = candidates.withColumn("passage", shape_key)
    seeds = F.inline(F.arrays_zip("at", "template"))
    passages = stage(
        keyed.select("passage", "length", *shape_cols).dropDuplicates(["passage"])
    )
    distinct_items = stage(
        items.groupBy(shape_key.alias("item"), *shape_cols).agg(_min_item_id())
    )
    aligned = (
        passages.select("passage", seeds)
        .join(
            distinct_items.select("item", seeds).withColumnRenamed("at", "item_at"),
            "template",
        )
        .groupBy("passage", "item")
        .agg(F.collect_set(F.col("at") - F.col("item_at")).alias("offsets"))
    )
    item_shapes = distinct_items.selectExpr(
        "item", "string(item_id) AS item_id", "shape AS item_shape"
    )
    pairs = (
        join_document_results(
            aligned, passages.select("passage", "length", "shape"), "passage"
        )
        .join(item_shapes, "item")
        .select("passage", "item_id", "length", "shape", "item_shape", "offsets")
    )
    schema = "passage string, place int, item_id string"
    passage_matches = (
        flat_map(pairs, partial(_find_matched_positions, min_words), schema)
        .groupBy("passage", "place")
        .agg(F.min(cast_to_original_type(items, "item_id")).alias("item_id"))
        .groupBy("passage")
        .agg(F.collect_list(F.struct("place", "item_id")).alias("places"))
    )
    doc_matches = join_document_results(
        keyed.drop("wordings", *shape_cols), stage(passage_matches), "passage"
    )
    return doc_matches.select("digest", "length", "start", F.inline("places"))


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, window_tokens: int, min_words: int
) -> DataFrame:
    """Return `digest`, `n_windows`, `n_quoted` and the smallest `item_id` per contaminated text."""
    items = _build_item_passages(benchmark, window_tokens)
    lengths = [row.length for row in items.select("length").distinct().collect()]
    candidates = _find_candidate_passages(docs, lengths, _build_bitmap(items))
    exact_matches = _find_exact_matches(candidates, items).withColumn(
        "is_quoted", F.lit(True)
    )
    template_matches = _find_template_matches(candidates, items, min_words).withColumn(
        "is_quoted", F.lit(False)
    )
    return stage(
        exact_matches.unionByName(template_matches)
        .groupBy("digest", "length", F.col("start") + F.col("place"))
        .agg(_min_item_id(), F.bool_or("is_quoted").alias("is_quoted"))
        .groupBy("digest")
        .agg(_min_item_id(), F.count("*"), F.count_if("is_quoted"))
        .toDF("digest", "item_id", "n_windows", "n_quoted")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    min_words: int = MIN_KEPT_WORDS,
) -> DataFrame:
    """Return each document's `contaminated` flag, match count (`n_windows`) and matching item.

    A document is `quoted` if it contains an item's window verbatim. An item shorter than a window
    counts as one window, even if it is a single token. A document is `reparameterised` if it has
    other windows in a match accepted by `templates.find_consistent_matches`. If a passage has
    conflicting names, however far apart, only its exact matches count.

    `benchmark` must have `item_id` and `text` columns. If several items match, the smallest ID is
    reported. Null texts and texts without tokens never match, on either side. Texts are never
    truncated, duplicate documents each get a row, and duplicate items count once. An empty
    benchmark flags no documents, and an empty corpus returns no rows.
    """
    leaks = _find_leaks(docs, benchmark, window_tokens, min_words)
    keyed_docs = docs.select("doc_id", text_digest().alias("digest"))
    joined = join_document_results(keyed_docs, leaks, "digest", "left").fillna(
        0, ["n_windows", "n_quoted"]
    )
    return joined.select(
        "doc_id",
        (F.col("n_windows") > 0).alias("contaminated"),
        "n_windows",
        "item_id",
        (F.col("n_quoted") > 0).alias("quoted"),
        (F.col("n_windows") > F.col("n_quoted")).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    min_words: int = MIN_KEPT_WORDS,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    leaks = _find_leaks(docs, benchmark, window_tokens, min_words)
    keyed_docs = docs.select(row_struct().alias("doc"), text_digest().alias("digest"))
    return join_document_results(keyed_docs, leaks, "digest", "left_anti").select(
        "doc.*"
    )
