"""Score documents with a distributed n-gram model of any size, trained on the corpus itself.

The model is never pruned or collected on one node. Documents are packed into blocks. For each
order, a block emits its distinct n-grams with their local counts and receives their corpus-wide
counts (see `count_exchange`). It then builds and traverses its part of the `backoff_automaton`.

N-grams are identified by 64-bit hashes.
"""

from collections import defaultdict
from collections.abc import Callable
from functools import partial
from itertools import accumulate, count, islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.backoff_automaton import (
    END_TOKEN,
    Automaton,
    Smoothing,
    ngram_hashes,
    unigram_probabilities,
)
from tillbook.llm.columns import text_bytes, cast_to_original_type
from tillbook.llm.count_exchange import FAN_IN, corpus_counts, pack, unpack
from tillbook.llm.staging import stage
from tillbook.llm.tasks import flat_map, map_partitions
from tillbook.operators.joins import union_all

# A block is flushed once it reaches this many tokens.
BLOCK_TOKENS = 250_000

_BLOCK_SCHEMA = """place long, doc_ids array<string>, held_out array<boolean>, tokens binary,
    vocabulary binary"""
_SCORES_SCHEMA = """doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


def _build_blocks(documents, block_tokens: int):
    for block_index in count():
        token_ids = defaultdict(count(END_TOKEN + 1).__next__, {b"": END_TOKEN})
        doc_ids, held_out, tokens = [], [], [END_TOKEN]
        for doc_id, is_held_out, text in documents:
            doc_ids.append(doc_id)
            held_out.append(is_held_out)
            tokens += map(token_ids.__getitem__, text.lower().split())
            tokens.append(END_TOKEN)
            if len(tokens) >= block_tokens:
                break
        if not doc_ids:
            return
        vocabulary = np.fromiter(map(xxhash.xxh3_64_intdigest, token_ids), np.uint64)
        yield block_index, doc_ids, held_out, pack(
            np.array(tokens)
        ), vocabulary.tobytes()


def _assign_block_ids(packed: DataFrame) -> tuple[DataFrame, int]:
    """Return the staged blocks with consecutive 0-based IDs, and the number of blocks."""
    blocks = stage(packed.withColumn("part", F.spark_partition_id()))
    sizes = dict(blocks.groupBy("part").count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[F.col("part")]
    return blocks.withColumn("asker", offset + F.col("place")), sum(sizes.values())


def _count_local_ngrams(
    order: int, is_wanted: Callable, held_out, packed: bytes, vocabulary: bytes
):
    """Return a block's distinct n-grams matching `is_wanted`, with their local training counts."""
    tokens = unpack(packed)
    hashes_by_order = ngram_hashes(tokens, np.frombuffer(vocabulary, np.uint64))
    positions, hashes = next(islice(hashes_by_order, order - 1, None))
    selected = np.flatnonzero(is_wanted(hashes))
    lengths = np.diff(np.flatnonzero(tokens == END_TOKEN))
    is_training = np.concatenate(([False], np.repeat(~held_out, lengths)))
    ngrams, ngram_ids = np.unique(hashes[selected], return_inverse=True)
    return ngrams, np.bincount(
        ngram_ids[is_training[positions[selected]]], minlength=len(ngrams)
    )


def _score_block(smoothing: Smoothing, total: int, distinct: int, *block):
    doc_ids, held_out, packed, vocabulary, orders, packed_counts = block
    tokens = unpack(packed)
    vocabulary = np.frombuffer(vocabulary, np.uint64)
    counts = [
        np.concatenate(
            [np.empty(0, np.int64), *map(unpack, packed_counts[orders == order])]
        )
        for order in range(1, smoothing.order + 1)
    ]
    unigrams = unigram_probabilities(counts[0], total, distinct)
    weights = Automaton(tokens, vocabulary, counts, unigrams, smoothing).traverse(
        tokens
    )
    word_ids = np.unique(vocabulary, return_inverse=True)[1][tokens]
    boundaries = np.flatnonzero(tokens == END_TOKEN)
    per_token = (
        (counts[0] > 0).astype(np.int64)[word_ids],
        np.log10(unigrams)[word_ids],
        weights,
    )
    n_known, base_scores, scores = (
        np.add.reduceat(values, boundaries[:-1] + 1).tolist() for values in per_token
    )
    lengths = np.diff(boundaries).tolist()
    return zip(
        doc_ids,
        held_out.tolist(),
        lengths,
        n_known,
        [total] * len(n_known),
        base_scores,
        scores,
    )


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    smoothing: Smoothing = Smoothing(),
    block_tokens: int = BLOCK_TOKENS,
    fan: int = FAN_IN,
) -> DataFrame:
    """Return each document's log10 probability as `score`, training on those not `held_out`.

    Tokens are the ASCII-lowercased words followed by one end token. Of a document's `n_tokens`,
    `n_known` occur in the training set of `train_tokens` tokens. `base_score` is its log10
    probability under the unigram model alone.

    A null or empty text has only the end token. Duplicate rows are counted and scored separately,
    and a null `held_out` is treated as false. Without training data, all scores are zero. Texts are
    never truncated, and empty input returns no rows.
    """
    if smoothing.order < 2:
        raise ValueError("a backoff model needs an order of at least two")
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("string"), held_out, text_bytes())
    packed = map_partitions(
        texts, partial(_build_blocks, block_tokens=block_tokens), _BLOCK_SCHEMA, 4
    )
    blocks, n_blocks = _assign_block_ids(packed)
    requests = blocks.select("asker", "held_out", "tokens", "vocabulary")
    counts_by_order = [
        corpus_counts(
            requests, n_blocks, partial(_count_local_ngrams, n), fan
        ).withColumn("order", F.lit(n))
        for n in range(1, smoothing.order + 1)
    ]
    total, distinct = counts_by_order[0].agg(F.sum("total"), F.sum("distinct")).first()
    parts = F.sort_array(F.collect_list(F.struct("order", "shard", "counts"))).alias(
        "parts"
    )
    counts_by_block = (
        union_all(counts_by_order).repartition("asker").groupBy("asker").agg(parts)
    )
    joined = blocks.join(counts_by_block, "asker").select(
        "doc_ids", "held_out", "tokens", "vocabulary", "parts.order", "parts.counts"
    )
    scores = flat_map(
        joined,
        partial(_score_block, smoothing, total or 0, distinct or 0),
        _SCORES_SCHEMA,
    )
    return scores.withColumn("doc_id", cast_to_original_type(docs, "doc_id"))
