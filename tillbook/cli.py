"""The command line: loads, request logs, streams and upkeep on a store, and ready-made queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillbook.operators.documents import HISTORIES
from tillbook.plans import (
    changes,
    collections,
    history_requests,
    keyed,
    loading,
    selling,
    stored_reports,
    upkeep,
)
from tillbook.plans.history_sync import HistoriesOwed, refresh_owed_histories
from tillbook.queries.directory import discover_queries
from tillbook.schemas import RAW_REQUEST, TABLES
from tillbook.session import build_session
from tillbook.sources.json_lines import export_json
from tillbook.sources.store import Draft, Snapshot, Store
from tillbook.sources.text_files import read_lines
from tillbook.streaming import feeds, jobs

# Maps each job name to its streaming function and the table that defines its input schema.
_STREAMS = {
    "ledger": (jobs.load_ledger, "ledger_rows"),
    "requests": (jobs.replay_requests, "api_requests"),
    "sales": (jobs.record_sales, "api_requests"),
    "stock": (jobs.keep_stock, "api_requests"),
    "products": (jobs.keep_products, "api_requests"),
    "sale-totals": (jobs.keep_sale_totals, "line_changes"),
    "histories": (jobs.keep_histories, "shop_sale"),
}
_UPKEEP = {
    "histories": collections.stage_history_sync,
    "inventory": upkeep.stage_revaluation,
    "reports": stored_reports.stage_reports,
}


def _store(args: argparse.Namespace) -> Store:
    return Store(build_session(args.master), args.store)


def _report_published(snapshot: Snapshot) -> int:
    print(f"the store is at version {snapshot.version}")
    return 0


def _refresh_pending_histories(store: Store) -> int:
    return _report_published(refresh_owed_histories(store))


def _publish_sales(store: Store, draft: Draft) -> int:
    draft.publish()
    return _refresh_pending_histories(store)


def _migrate(args: argparse.Namespace) -> int:
    report = loading.migrate(
        build_session(args.master), args.csv, args.store, args.mode
    )
    print(report.message)
    return 0 if report.ok else 1


def _adopt(args: argparse.Namespace) -> int:
    return _report_published(_store(args).adopt(args.data))


def _apply_layout(args: argparse.Namespace) -> int:
    draft = _store(args).begin()
    keyed.lay_out(
        draft,
        *loading.LAYOUT,
        *selling.REPLAY_LAYOUT,
        keyed.PURCHASES,
        keyed.LINE_SALES,
    )
    return _report_published(draft.publish())


def _replay(args: argparse.Namespace) -> int:
    store = _store(args)
    requests_df = store.spark.read.schema(TABLES["api_requests"]).parquet(args.requests)
    draft = store.begin()
    selling.stage_replay(draft, requests_df)
    return _publish_sales(store, draft)


def _sell(args: argparse.Namespace) -> int:
    store = _store(args)
    draft = store.begin()
    selling.stage_bodies(draft, read_lines(store.spark, args.bodies), args.date)
    return _publish_sales(store, draft)


def _apply(args: argparse.Namespace) -> int:
    store = _store(args)
    draft = store.begin()
    changes.stage_request_bodies(
        draft, store.spark.read.schema(RAW_REQUEST).parquet(args.requests)
    )
    return _report_published(draft.publish())


def _import_histories(args: argparse.Namespace) -> int:
    store = _store(args)
    lines_df = read_lines(store.spark, args.documents)
    return _report_published(
        collections.stage_import(store.begin(), HISTORIES, lines_df).publish()
    )


def _serve_history_requests(args: argparse.Namespace) -> int:
    store = _store(args)
    requests_df = store.spark.read.schema(TABLES["api_requests"]).parquet(args.requests)
    return _report_published(history_requests.serve(store, requests_df))


def _history(args: argparse.Namespace) -> int:
    report = history_requests.get_history_report(_store(args).snapshot(), args.email)
    print(
        json.dumps(report.asDict(recursive=True), default=str)
        if report
        else "no such history"
    )
    return 0 if report else 1


def _refresh_reports_from_changes(args: argparse.Namespace) -> int:
    store = _store(args)
    changes_df = store.spark.read.schema(TABLES["line_changes"]).parquet(args.changes)
    return _report_published(
        stored_reports.stage_refresh(store.begin(), changes_df).publish()
    )


def _run_stream(
    writer: DataStreamWriter, store: Store, trigger_interval: str | None
) -> int:
    if trigger_interval:
        writer.trigger(processingTime=trigger_interval).start().awaitTermination()
    else:
        feeds.catch_up(writer)
    return _report_published(store.snapshot())


def _stream(args: argparse.Namespace) -> int:
    store, (job, source_table) = _store(args), _STREAMS[args.job]
    stream_df = feeds.read_parquet_stream(
        store.spark, args.inbox, TABLES[source_table], args.batch_bytes
    )
    return _run_stream(
        job(stream_df, store, f"{store.root}/checkpoints/{args.job}"), store, args.every
    )


def _watch(args: argparse.Namespace) -> int:
    store = _store(args)
    checkpoint = f"{store.root}/checkpoints/bodies"
    writer = jobs.record_sales_from_folder(
        args.landing, store, checkpoint, args.date, args.batch_bytes
    )
    return _run_stream(writer, store, args.every)


def _refresh(args: argparse.Namespace) -> int:
    return _report_published(_UPKEEP[args.what](_store(args).begin()).publish())


def _output_rows(df: DataFrame, output_path: str | None) -> int:
    if output_path:
        export_json(df, output_path)
    else:
        df.show(truncate=40)
    return 0


def _table(args: argparse.Namespace) -> int:
    snapshot = _store(args).snapshot()
    if not snapshot.has(args.name):
        print(f"no such table; the store holds: {', '.join(sorted(snapshot.tables))}")
        return 1
    return _output_rows(snapshot.read(args.name), args.output)


def _query(args: argparse.Namespace) -> int:
    return _output_rows(
        discover_queries()[args.name](build_session(args.master), args.data),
        args.output,
    )


def _list(_: argparse.Namespace) -> int:
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    migrate_parser = add_command(
        "migrate", _migrate, "load ledger CSV files into a store"
    )
    migrate_parser.add_argument("csv", help="a CSV file, folder or glob")
    migrate_parser.add_argument("store")
    migrate_parser.add_argument("--mode", choices=loading.MODES, default="full")

    adopt_parser = add_command(
        "adopt", _adopt, "start a store from a data folder or a store, in place"
    )
    adopt_parser.add_argument("data")
    adopt_parser.add_argument("store")

    layout_parser = add_command(
        "lay-out", _apply_layout, "key and index a store for many small loads and logs"
    )
    layout_parser.add_argument("store")

    replay_parser = add_command(
        "replay", _replay, "apply a request log's new requests to a store"
    )
    replay_parser.add_argument("requests", help="the request log, as Parquet")
    replay_parser.add_argument("store")

    sell_parser = add_command(
        "sell", _sell, "record the new ones among raw JSON sale bodies"
    )
    sell_parser.add_argument("bodies", help="a JSON-lines file, folder or glob")
    sell_parser.add_argument("store")

    watch_parser = add_command(
        "watch", _watch, "record the files of sale bodies that have landed, each once"
    )
    watch_parser.add_argument("landing")
    watch_parser.add_argument("store")

    for command_parser in (sell_parser, watch_parser):
        command_parser.add_argument(
            "--date", type=date.fromisoformat, help="of the sales; by default today"
        )

    apply_parser = add_command(
        "apply", _apply, "apply raw customer, product and supplier requests"
    )
    apply_parser.add_argument(
        "requests", help="Parquet, with each request's JSON text in `body`"
    )
    apply_parser.add_argument("store")

    import_parser = add_command(
        "import-histories", _import_histories, "take over a history collection"
    )
    import_parser.add_argument("documents", help="a JSON-lines file, folder or glob")
    import_parser.add_argument("store")

    answer_parser = add_command(
        "answer",
        _serve_history_requests,
        "record a log's sales and answer its history requests",
    )
    answer_parser.add_argument("requests", help="the request log, as Parquet")
    answer_parser.add_argument("store")

    history_parser = add_command(
        "history", _history, "print the purchase history report of one email"
    )
    history_parser.add_argument("email")
    history_parser.add_argument("store")

    amend_parser = add_command(
        "amend",
        _refresh_reports_from_changes,
        "apply changes of sale lines and refresh the stored reports",
    )
    amend_parser.add_argument("changes", help="the line changes, as Parquet")
    amend_parser.add_argument("store")

    catch_up_parser = add_command(
        "catch-up",
        lambda args: _refresh_pending_histories(_store(args)),
        "rebuild owed histories",
    )
    catch_up_parser.add_argument("store")

    stream_parser = add_command(
        "stream", _stream, "handle the Parquet files that have arrived in a folder"
    )
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("store")

    for command_parser in (stream_parser, watch_parser):
        command_parser.add_argument(
            "--every", help="keep running, with a batch this often: '1 minute'"
        )
        command_parser.add_argument(
            "--batch-bytes", type=int, help="cut a backlog into such batches"
        )

    refresh_parser = add_command(
        "refresh", _refresh, "rebuild all histories or reports, or revalue inventory"
    )
    refresh_parser.add_argument("what", choices=_UPKEEP)
    refresh_parser.add_argument("store")

    table_parser = add_command("table", _table, "show or export a table of a store")
    table_parser.add_argument("name")
    table_parser.add_argument("store")

    query_parser = add_command(
        "query", _query, "run a ready-made query on a data folder or store"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data")

    for command_parser in (table_parser, query_parser):
        command_parser.add_argument(
            "--output", help="a new folder for the rows as JSON lines"
        )
    add_command("list", _list, "list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        return args.run(args)
    except HistoriesOwed as exc:
        print(f"the sales are recorded, but histories are owed until a catch-up: {exc}")
        return 1
