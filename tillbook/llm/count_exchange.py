"""Tree aggregation that gives each block the corpus-wide counts of its n-grams.

If every block queried every shard directly, the message count would be quadratic in the corpus
size. Requests are instead aggregated over several levels. Each node merges the requests of at most
`fan` requesters for one hash range and forwards narrower ranges to at most `fan` nodes on the next
level. The last level covers all blocks, and its responses propagate back along the same routes.

Each level has at most about `fan` messages per block, and a node holds about as many n-grams as a
block. Skew is bounded: even the most frequent word reaches a node only once per requester.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.staging import stage
from tillbook.llm.tasks import flat_map
from tillbook.operators.joins import union_all

FAN_IN = 64

_REQUEST_SCHEMA = "asker long, shard long, grams binary, counts binary"
_RESPONSE_SCHEMA = "asker long, shard long, counts binary, total long, distinct long"


def pack(values: np.ndarray) -> bytes:
    """Encode non-negative integers as a width byte plus byte planes, which compress well."""
    downcast = values.astype(np.min_scalar_type(int(values.max())))
    return (
        bytes([downcast.itemsize])
        + downcast.view(np.uint8).reshape(len(downcast), -1).T.tobytes()
    )


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    return planes.T.ravel().view(f"u{packed[0]}")


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Partition hashes into equal ranges. Using a multiple of `shards` subdivides these ranges."""
    return (hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)


def _build_requests(
    requester: int, ngrams: np.ndarray, counts: np.ndarray, shards: int
) -> Iterator[tuple]:
    shard_ids = _shard_of(ngrams, shards)
    boundaries = (np.flatnonzero(shard_ids[1:] != shard_ids[:-1]) + 1).tolist()
    for start, end in pairwise([0, *boundaries, len(ngrams)] if len(ngrams) else []):
        yield requester, int(shard_ids[start]), ngrams[start:end].tobytes(), pack(
            counts[start:end]
        )


def _merge_requests(questions: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams requested from a node and each entry's index into them."""
    ngrams = np.frombuffer(b"".join(questions["grams"].to_pylist()), np.uint64)
    return np.unique(ngrams, return_inverse=True)


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    return np.concatenate(list(map(unpack, messages["counts"].to_pylist())))


def _forward_requests(fan: int, shards: int, questions: pa.Table) -> Iterator[tuple]:
    ngrams, inverse = _merge_requests(questions)
    sums = np.bincount(inverse, _unpack_counts(questions)).astype(np.int64)
    return _build_requests(questions["asker"][0].as_py() // fan, ngrams, sums, shards)


def _build_responses(
    questions: pa.Table, replies: pa.Table | None = None
) -> Iterator[tuple]:
    """Build responses from the next level's `replies`, or from the requests on the last level.

    Only the first requester receives the totals for the node's range, to avoid double counting.
    """
    _, inverse = _merge_requests(questions)
    if replies is None:
        sums = np.bincount(inverse, _unpack_counts(questions)).astype(np.int64)
        totals = int(sums.sum()), np.count_nonzero(sums)
    else:
        sums = _unpack_counts(replies.sort_by("shard"))
        totals = [sum(replies[name].to_pylist()) for name in ("total", "distinct")]
    ends = np.cumsum([ngrams.as_buffer().size // 8 for ngrams in questions["grams"]])
    request_keys = zip(questions["asker"].to_pylist(), questions["shard"].to_pylist())
    for request_key, counts in zip(request_keys, np.split(sums[inverse], ends)):
        yield *request_key, pack(counts), *totals
        totals = 0, 0


def _at_nodes(
    step: Callable, schema: str, questions: DataFrame, *replies: DataFrame
) -> DataFrame:
    """Apply `step` to each node's messages. Steps on the same requests reuse a single shuffle."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run_step(*messages: pa.Table) -> pa.Table:
        return pa.table(list(map(list, zip(*step(*messages)))), schema=arrow_schema)

    grouped = questions.groupBy("node", "shard")
    if not replies:
        return grouped.applyInArrow(lambda requests: run_step(requests), schema)
    cogrouped = grouped.cogroup(replies[0].groupBy("asker", "asked_shard"))
    return cogrouped.applyInArrow(
        lambda requests, responses: run_step(requests, responses), schema
    )


def _resolve_requests(
    questions: DataFrame, n_requesters: int, shards: int, fan: int
) -> DataFrame:
    questions = questions.withColumn("node", F.floor(F.col("asker") / fan))
    n_nodes = ceil(n_requesters / fan)
    if n_nodes == 1:
        return _at_nodes(_build_responses, _RESPONSE_SCHEMA, questions)
    fan_out = min(n_nodes, fan)
    forwarded = _at_nodes(
        partial(_forward_requests, fan, shards * fan_out), _REQUEST_SCHEMA, questions
    )
    replies = _resolve_requests(forwarded, n_nodes, shards * fan_out, fan)
    keyed_replies = replies.withColumn("asked_shard", F.floor(F.col("shard") / fan_out))
    return _at_nodes(_build_responses, _RESPONSE_SCHEMA, questions, keyed_replies)


def corpus_counts(
    blocks: DataFrame, n_blocks: int, count_fn: Callable, fan: int = FAN_IN
) -> DataFrame:
    """Return the corpus-wide `counts` of each block's distinct n-grams, in ascending hash order.

    `asker` is the block ID, and a block's counts are split into chunks ordered by `shard`. Summed
    over all rows, `total` and `distinct` give the corpus's total and distinct n-gram counts.

    The first column of `blocks` is a zero-based block ID. `count_fn` takes a hash predicate and the
    other columns, and returns the block's sorted, distinct matching hashes and their counts.
    """
    if fan < 2:
        raise ValueError("a node must merge at least two askers")
    n_requesters, n_levels = max(n_blocks, 1), 1
    while fan**n_levels < n_requesters:
        n_levels += 1
    shards = min(n_requesters, fan)

    def request_counts(pass_id: int, block_id: int, *block) -> Iterator[tuple]:
        counted = count_fn(
            lambda hashes: _shard_of(hashes, shards) % np.uint64(n_passes) == pass_id,
            *block,
        )
        return _build_requests(block_id, *counted, shards)

    # All levels are on disk at once. Process shards in passes to cap usage at one level's size.
    n_passes = min(n_levels, shards)
    requests = (
        flat_map(blocks, partial(request_counts, n), _REQUEST_SCHEMA, batch_rows=64)
        for n in range(n_passes)
    )
    return union_all(
        stage(_resolve_requests(df, n_requesters, shards, fan)) for df in requests
    )
