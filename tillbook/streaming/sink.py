"""A streaming sink that publishes every micro-batch to a store exactly once."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillbook.sources.store import Draft, Store

Stage = Callable[[Draft, DataFrame], Any]
PostBatchHook = Callable[[Store], Any]


def into_store(
    stream: DataFrame,
    store: Store,
    checkpoint: str,
    stage: Stage,
    follow_up: PostBatchHook | None = None,
) -> DataStreamWriter:
    """Return a writer that stages and publishes each micro-batch. Set a trigger and start it.

    The batch id is committed with the changes, so a batch that was already committed is skipped on
    retry. The `follow_up` hook runs afterwards in either case, and must be idempotent.

    State is kept in the store's tables rather than Spark's state store, so skewed keys are split
    as in the batch job, and late data is never dropped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Track batch ids per query: a new checkpoint resets them and also gets a new query id.
        query_id = (
            store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            or checkpoint
        )
        draft = store.begin()
        if batch_id > draft.base.marks.get(query_id, -1):
            stage(draft, batch_df)
            draft.marks[query_id] = batch_id
            draft.publish()
        if follow_up:
            follow_up(store)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )
