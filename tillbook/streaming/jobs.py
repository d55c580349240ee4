"""Streaming jobs. Each takes a stream, a store and a checkpoint location and returns a writer."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillbook.operators.entities import PRODUCT
from tillbook.plans import changes, history_sync, keyed, loading, selling, upkeep
from tillbook.sources.store import Draft, Store
from tillbook.sources.text_files import number_lines
from tillbook.streaming.feeds import read_text_stream
from tillbook.streaming.sink import Stage, into_store

_LANDED_BODIES = "landed sale bodies"


def _with_layout(layout: Sequence[str | keyed.DerivedState], stage: Stage) -> Stage:
    """Apply `layout` before `stage`. Bucket pruning amortizes the cost over many micro-batches."""

    def stage_with_layout(draft: Draft, batch_df: DataFrame) -> None:
        keyed.lay_out(draft, *layout)
        stage(draft, batch_df)

    return stage_with_layout


def load_ledger(
    ledger_rows: DataFrame, store: Store, checkpoint: str
) -> DataStreamWriter:
    """Merge raw ledger rows into the eight tables as they arrive, in `seq` order."""

    def stage(draft: Draft, batch_df: DataFrame) -> None:
        loading.stage_merge(draft, loading.materialize_typed_ledger(batch_df))

    return into_store(
        ledger_rows, store, checkpoint, _with_layout(loading.LAYOUT, stage)
    )


def keep_sale_totals(
    line_changes: DataFrame, store: Store, checkpoint: str
) -> DataStreamWriter:
    """Update sale lines and totals, tolerating late, duplicate and out-of-order changes."""
    return into_store(line_changes, store, checkpoint, upkeep.stage_sale_totals)


def keep_stock(requests: DataFrame, store: Store, checkpoint: str) -> DataStreamWriter:
    """Allocate each requested item from the current stock."""
    return into_store(requests, store, checkpoint, selling.stage_allocation)


def _write_with_history_sync(
    stream: DataFrame, store: Store, checkpoint: str, stage: Stage
) -> DataStreamWriter:
    """Return a writer that refreshes the affected customer histories after each micro-batch.

    Refreshes left pending by an earlier run are retried first, even if there is no new data.
    """
    history_sync.try_owed_histories(store)
    return into_store(stream, store, checkpoint, stage, history_sync.try_owed_histories)


def record_sales(
    requests: DataFrame, store: Store, checkpoint: str
) -> DataStreamWriter:
    """Record sale requests against current stock, leaving customer history refreshes pending."""
    return into_store(requests, store, checkpoint, selling.stage_sales)


def replay_requests(
    requests: DataFrame, store: Store, checkpoint: str
) -> DataStreamWriter:
    """Apply all sales and changes as they arrive, and refresh the affected customer histories."""
    stage = _with_layout(selling.REPLAY_LAYOUT, selling.stage_replay)
    return _write_with_history_sync(requests, store, checkpoint, stage)


def record_body_files(
    lines: DataFrame, store: Store, checkpoint: str, sale_date: date | None = None
) -> DataStreamWriter:
    """Record JSON sale payloads from whole files, once per file, and refresh customer histories.

    `lines` comes from `read_text_stream`, or already numbered from an archive of landed files.
    """

    def stage(draft: Draft, batch_df: DataFrame) -> None:
        if "line_no" not in batch_df.columns:
            last_line_no = draft.marks.get(_LANDED_BODIES, 0)
            batch_df = number_lines(batch_df, last_line_no + 1)
            draft.marks[_LANDED_BODIES] = last_line_no + batch_df.count()
        selling.stage_body_files(draft, batch_df, sale_date)

    return _write_with_history_sync(lines, store, checkpoint, stage)


def record_sales_from_folder(
    landing_dir: str,
    store: Store,
    checkpoint: str,
    sale_date: date | None = None,
    batch_bytes: int | None = None,
) -> DataStreamWriter:
    """Apply `record_body_files` to the files in a landing directory, in arrival order."""
    lines = read_text_stream(store.spark, landing_dir, batch_bytes)
    return record_body_files(lines, store, checkpoint, sale_date)


def keep_products(
    requests: DataFrame, store: Store, checkpoint: str
) -> DataStreamWriter:
    """Apply product creates, updates and deletes, and record them in the audit log."""
    stage = partial(changes.stage_change_log, entities=[PRODUCT])
    return into_store(
        requests,
        store,
        checkpoint,
        _with_layout(changes.get_required_layout([PRODUCT]), stage),
    )


def keep_histories(sales: DataFrame, store: Store, checkpoint: str) -> DataStreamWriter:
    """Store incoming sale headers and rebuild histories for the affected customers only."""
    return _write_with_history_sync(
        sales, store, checkpoint, history_sync.stage_sale_headers
    )
