"""Ingest, store, validate and analyse monthly stock price histories.

Secrets are read from environment variables: QUOTEMILL_ACCESS_KEY for the quote API, and QUOTEMILL_JDBC_URL,
QUOTEMILL_JDBC_USER and QUOTEMILL_JDBC_PASSWORD for the SQL warehouse.
"""

import argparse
import functools
import inspect
import logging
import os
import sys
from argparse import Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.catalog import get_all_queries
from quotemill.jobs import (
    current_bars,
    daily,
    fetch,
    load,
    maintenance,
    publish,
    reports,
    sketches,
)
from quotemill.jobs.backfill import backfill_reports
from quotemill.jobs.catalog_history import CatalogHistory
from quotemill.jobs.file_load import ResponseFileLoader
from quotemill.jobs.mirror import mirror_history
from quotemill.jobs.warehouse_audit import audit_loads
from quotemill.plans.history.audits import symbol_coverage
from quotemill.session import start_session
from quotemill.sources import stores
from quotemill.sources.catalog_table import holds_catalog_table
from quotemill.sources.inputs import read_input
from quotemill.sources.landing import (
    read_landed,
    quarantine_corrupt_lines,
    stream_landed,
)
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.alerts import MoveAlerts
from quotemill.streaming.boards import CurrentBars, LatestQuotes
from quotemill.streaming.health import FetchHealth
from quotemill.streaming.refresh import SnapshotRefresh
from quotemill.streaming.restatements import RestatedCloses

_STATEFUL_STREAMS = {
    "quotes": LatestQuotes,
    "bars": CurrentBars,
    "restated": RestatedCloses,
}
_KEYED_STREAMS = {"snapshots": SnapshotRefresh, **_STATEFUL_STREAMS}


def _get_secret(name: str) -> str:
    if name not in os.environ:
        raise SystemExit(f"Set the environment variable {name}.")
    return os.environ[name]


def _read_payloads(
    spark: SparkSession, args: Namespace, process_dates: Sequence[date] | None = None
) -> DataFrame:
    if args.landing:
        quarantine_corrupt_lines(spark, args.landing, process_dates)
        return read_landed(spark, args.landing)
    if args.data:
        return read_input(spark, args.data, "payloads")
    raise SystemExit("Give --landing, or --data with a payloads table.")


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    jdbc_options = {
        "user": os.environ.get("QUOTEMILL_JDBC_USER"),
        "password": os.environ.get("QUOTEMILL_JDBC_PASSWORD"),
        "driver": args.jdbc_class,
    }
    properties = {name: value for name, value in jdbc_options.items() if value}
    url = _get_secret("QUOTEMILL_JDBC_URL")
    return Warehouse(
        spark,
        url,
        args.sql_table,
        properties,
        args.connections,
        args.table_options,
        args.units_per_character,
    )


def _open_catalog_history(spark: SparkSession, args: Namespace) -> CatalogHistory:
    return CatalogHistory(spark, args.catalog_name, args.history, args.buckets)


def _open_stored_history(spark: SparkSession, args: Namespace) -> stores.StoredHistory:
    if args.catalog_name:
        return _open_catalog_history(spark, args)
    if holds_catalog_table(spark, args.history):
        raise SystemExit(
            f"{args.history} holds a catalog table; give its --catalog-name."
        )
    return stores.history_table(spark, args.history)


def _open_text_history(spark: SparkSession, args: Namespace) -> stores.TextHistory:
    if args.history and not args.sql_table:
        return _open_stored_history(spark, args)
    if args.sql_table and args.quarantine and not args.history:
        return stores.WarehouseHistory(_open_warehouse(spark, args), args.quarantine)
    raise SystemExit("Give either --history, or --sql-table with --quarantine.")


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)


def _fetch_live(
    watchlists: DataFrame, args: Namespace, landing: str, process_date: date
) -> None:
    access_key = _get_secret("QUOTEMILL_ACCESS_KEY")
    requested_count = fetch.fetch_live_quotes(
        watchlists,
        args.url,
        access_key,
        landing,
        process_date,
        args.per_minute,
        args.workers,
        args.retry,
    )
    print(f"Asked for {requested_count} symbols.")


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch each watchlist symbol's history from the quote API into the landing zone, respecting the rate limit."""
    _fetch_live(
        read_input(spark, args.data, "watchlists"),
        args,
        args.landing,
        args.date or date.today(),
    )


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Load one day's quotes for all watchlist symbols and write the report. With --url, fetch the quotes first."""
    if args.url and not (args.landing and args.per_minute):
        raise SystemExit("--url needs --landing and --per-minute.")
    watchlists = read_input(spark, args.data, "watchlists")
    history = _open_text_history(spark, args)
    if args.landing:
        fetch_fn = (
            functools.partial(_fetch_live, watchlists, args) if args.url else None
        )
        result = daily.run_from_landing(
            watchlists,
            args.landing,
            history,
            args.outbox,
            args.date,
            args.strict,
            fetch_fn,
        )
    else:
        result = daily.run_daily(
            watchlists,
            _read_payloads(spark, args),
            history,
            args.outbox,
            args.date,
            args.strict,
        )
    print(f"Report: {result.message}\nNotice: {result.notice}")


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one day's responses to the text history, quarantining any that drop or restate too much past data."""
    history = _open_stored_history(spark, args)
    process_date = args.date or date.today()
    validation_results = publish.validate_and_publish(
        _read_payloads(spark, args, [process_date]),
        history,
        args.quarantine,
        process_date,
    )
    validation_results.groupBy("verdict").count().show()


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append landed responses to a typed table as dated snapshots, quarantining invalid records."""
    table = stores.snapshot_table(spark, args.table)
    print(
        load.load_snapshots(
            _read_payloads(spark, args, args.dates),
            table,
            args.quarantine,
            args.dates,
            args.replace,
        )
    )


def _rerun(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the text history's snapshots for the given dates with their landed payloads."""
    load.replace_snapshots(
        _read_payloads(spark, args, args.dates),
        _open_text_history(spark, args),
        args.dates,
    )


def _undo(spark: SparkSession, args: Namespace) -> None:
    """Roll back a date's latest load into a catalog history table, restoring the previous snapshot."""
    rolled_back = _open_catalog_history(spark, args).undo(args.date)
    print(
        f"Restored {args.date}."
        if rolled_back
        else f"There is nothing to take back for {args.date}."
    )


def _review(spark: SparkSession, args: Namespace) -> None:
    """Count the rows removed and added per symbol by a date's latest load, which 'undo' would roll back."""
    _write_or_show(_open_catalog_history(spark, args).review(args.date), args)


def _log(spark: SparkSession, args: Namespace) -> None:
    """List the most recent loads, overwrites, rollbacks and deletions of a catalog history table."""
    for entry, process_date, action in _open_catalog_history(spark, args).table.log(
        args.entries
    ):
        print(entry, process_date or "undated", action)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill multiple dates into a catalog history table and write a point-in-time report for each."""
    report_rows = backfill_reports(
        _read_payloads(spark, args, args.dates),
        _open_catalog_history(spark, args),
        args.outbox,
        args.dates,
    )
    report_rows.groupBy("report_date").count().orderBy("report_date").show()


def _summary(spark: SparkSession, args: Namespace) -> None:
    """Show the row count and latest date per snapshot and symbol in a catalog history table."""
    _write_or_show(_open_catalog_history(spark, args).read_summary(), args)


def _changes(spark: SparkSession, args: Namespace) -> None:
    """Show the typed rows of a catalog history table with their month-over-month change."""
    _write_or_show(_open_catalog_history(spark, args).with_variation(args.dates), args)


def _as_of(spark: SparkSession, args: Namespace) -> None:
    """Show the bars in a catalog history table as of a given date."""
    _write_or_show(_open_catalog_history(spark, args).as_of(args.date), args)


def _diff(spark: SparkSession, args: Namespace) -> None:
    """Show the months added, removed, redated or restated by a date's load into a catalog history table."""
    _write_or_show(_open_catalog_history(spark, args).differences(args.date), args)


def _mirror(spark: SparkSession, args: Namespace) -> None:
    """Sync the text history to a replica in the catalog, for migration, backup or rebucketing."""
    replica = CatalogHistory(spark, args.copy_name, args.copy, args.copy_buckets)
    for process_date, action in mirror_history(
        _open_stored_history(spark, args), replica
    ).items():
        print(process_date or "undated", action)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the orphaned directories of a catalog history table, which can be deleted manually."""
    history = _open_catalog_history(spark, args).create()
    for directory in history.table.unused_folders() + history.summary.unused_folders():
        print(directory)


def _load_files(spark: SparkSession, args: Namespace) -> None:
    """Load a directory with one raw response per file, and record each request's outcome in a ledger."""
    requests = spark.read.schema(schemas.REQUEST_LOG).parquet(args.requests)
    print(
        f"Stored {ResponseFileLoader(spark, args.folder).run(requests, args.answers)} bars."
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a SQL warehouse with the landed payloads to find missing, partial and duplicate loads."""
    _write_or_show(
        audit_loads(_read_payloads(spark, args), _open_warehouse(spark, args)), args
    )


def _last_dates(spark: SparkSession, args: Namespace) -> None:
    """Query a SQL warehouse for each symbol's latest date, to find stale symbols."""
    _write_or_show(_open_warehouse(spark, args).last_dates(), args)


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the landed symbols and dates that are missing from the text history."""
    appended_rows = load.resume_loads(
        _read_payloads(spark, args), _open_stored_history(spark, args)
    )
    print(f"Appended {appended_rows.count()} rows.")


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the market report from the current text history."""
    _, report_path = reports.report_on(_open_text_history(spark, args), args.outbox)
    print(f"Report: {report_path}")


def _import(spark: SparkSession, args: Namespace) -> None:
    """Append the data directory's price_history table to the text history."""
    source_df = read_input(spark, args.data, "price_history")
    history = _open_text_history(spark, args)
    if isinstance(history, stores.WarehouseHistory):
        oversized_rows = maintenance.import_into_warehouse(source_df, history.warehouse)
        history.quarantine.append(stores.to_rejected_bar_rows(oversized_rows))
    else:
        maintenance.import_history(source_df, history)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Expire old snapshots from the text history, retaining the most recent ones and the last of each month."""
    expired = maintenance.expire_snapshots(_open_stored_history(spark, args), args.keep)
    print("Deleted:", *expired)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Remove exact duplicate rows from the text history's snapshots."""
    print(
        "Compacted:",
        *maintenance.compact(_open_stored_history(spark, args), args.dates),
    )


def _sketch(spark: SparkSession, args: Namespace) -> None:
    """Refresh the sketches for new and changed text history snapshots, then show approximate distinct counts."""
    table = sketches.sketch_table(spark, args.table)
    sketches.refresh_stored_sketches(table, _open_stored_history(spark, args))
    _write_or_show(
        sketches.estimate_distinct_counts(table).orderBy("process_date"), args
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert each symbol's latest quotes into the current bars table."""
    table = current_bars.current_bar_table(
        spark, args.table, args.buckets or stores.DEFAULT_BUCKETS
    )
    current_bars.merge_quotes(table, _read_payloads(spark, args)).groupBy(
        "action"
    ).count().show()
    if args.compact:
        table.compact()


def _coverage(spark: SparkSession, args: Namespace) -> None:
    """Scan the full text history and show each symbol's row count, snapshot count and latest date."""
    _write_or_show(symbol_coverage(_open_text_history(spark, args).read()), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream from the landing zone into a table of snapshots, quotes, bars, restated closes, health or alerts."""
    if args.job == "alerts":
        if not args.data:
            raise SystemExit("Alerts need --data, for the watchlists and subscribers.")
        lookup_tables = (
            read_input(spark, args.data, name) for name in ("watchlists", "subscribers")
        )
        job = MoveAlerts(spark, args.folder, *lookup_tables)
    elif args.job == "health":
        job = FetchHealth(spark, args.folder)
    else:
        job_class = _KEYED_STREAMS[args.job]
        job = (
            job_class(spark, args.folder, args.buckets)
            if args.buckets
            else job_class(spark, args.folder)
        )
    job.run(stream_landed(spark, args.landing, args.batch_bytes), args.every)
    if args.compact:
        # The streaming job only counts corrupt lines, so quarantine them here.
        quarantine_corrupt_lines(spark, args.landing)
        job.compact()


def _stream_changes(spark: SparkSession, args: Namespace) -> None:
    """Show a stream's changelog for all retained micro-batches, or only those after --batch."""
    _write_or_show(
        _STATEFUL_STREAMS[args.job](spark, args.folder).changes(args.batch), args
    )


def _stream_as_of(spark: SparkSession, args: Namespace) -> None:
    """Show a stream's output as of the end of an earlier micro-batch."""
    _write_or_show(
        _STATEFUL_STREAMS[args.job](spark, args.folder).read_after(args.batch), args
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory. Use 'list' to see the available queries."""
    query = get_all_queries()[args.name]
    options = {
        name: value
        for name, value in {"day": args.date, "output": args.folder}.items()
        if value
    }
    if not options.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} does not take all of these options.")
    _write_or_show(query(spark, args.data, **options), args)


_OPTIONS = {
    "data": {"help": "folder with the input tables, each as NAME.parquet"},
    "landing": {
        "help": "landing zone: payloads as JSON lines in a folder per process date"
    },
    "history": {"help": "folder of the text history table"},
    "catalog-name": {
        "help": "keep the history as a bucketed table of this name in Spark's catalog"
    },
    "copy": {"help": "folder of the copy"},
    "copy-name": {"help": "name of the copy in Spark's catalog"},
    "copy-buckets": {
        "type": int,
        "help": "hash buckets of the copy; fixed when it is created",
    },
    "answers": {
        "help": "folder with one raw answer per file, each named after its payload_id"
    },
    "requests": {
        "help": "Parquet table with payload_id, process_date, symbol, fetched_at and error"
    },
    "table": {"help": "folder of the table to write"},
    "folder": {"help": "folder in which the job keeps its tables"},
    "quarantine": {"help": "folder for what cannot be loaded"},
    "outbox": {"help": "folder for messages"},
    "output": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
    "date": {
        "type": date.fromisoformat,
        "help": "the day, as YYYY-MM-DD; a process date defaults to today",
    },
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "process dates, as YYYY-MM-DD",
    },
    "strict": {
        "action": "store_true",
        "help": "load nothing if a watched symbol has no usable answer",
    },
    "replace": {"action": "store_true", "help": "replace the dates' stored rows"},
    "entries": {
        "type": int,
        "default": 20,
        "help": "how many of the last changes are listed",
    },
    "keep": {
        "type": int,
        "default": 3,
        "help": "how many of the newest snapshots stay",
    },
    "buckets": {
        "type": int,
        "help": "hash buckets of symbols; fixed when the table is created",
    },
    "url": {"help": "address of the quote service, without parameters"},
    "per-minute": {
        "type": float,
        "help": "requests per minute that the access key allows",
    },
    "workers": {"type": int, "default": 8, "help": "requests under way at a time"},
    "retry": {
        "action": "store_true",
        "help": "also ask again for symbols whose answer was unusable",
    },
    "sql-table": {
        "help": "table in a SQL warehouse that holds the text history, in place of --history"
    },
    "jdbc-class": {"help": "Java class of the database's JDBC connector"},
    "connections": {
        "type": int,
        "default": 8,
        "help": "database connections used at a time",
    },
    "table-options": {
        "default": "",
        "help": "the end of CREATE TABLE, such as distribution and sort keys",
    },
    "units-per-character": {
        "type": int,
        "default": 1,
        "help": "4 if the database counts text in bytes",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute'; without it, catch up and end"
    },
    "compact": {
        "action": "store_true",
        "help": "afterwards remove superseded rows from the table",
    },
    "batch": {"type": int, "help": "number of a finished batch of the stream, from 0"},
    "batch-bytes": {"type": int, "help": "bytes of landed files per batch"},
}

_CONNECTION_OPTIONS = "jdbc-class connections table-options units-per-character"
_CATALOG_OPTIONS = "catalog-name buckets"
_HISTORY_OPTIONS = (
    f"history {_CATALOG_OPTIONS} sql-table quarantine {_CONNECTION_OPTIONS}"
)

# Maps each command name to (handler, required options, optional options).
_COMMANDS = {
    "fetch": (_fetch, "data landing url per-minute", "date workers retry"),
    "daily": (
        _daily,
        "data outbox",
        f"landing date strict url per-minute workers retry {_HISTORY_OPTIONS}",
    ),
    "publish": (
        _publish,
        "history quarantine",
        f"landing data date {_CATALOG_OPTIONS}",
    ),
    "load": (_load, "table quarantine", "landing data dates replace"),
    "rerun": (_rerun, "dates", f"landing data {_HISTORY_OPTIONS}"),
    "load-files": (_load_files, "answers requests folder", ""),
    "resume": (_resume, "history", f"landing data {_CATALOG_OPTIONS}"),
    "backfill": (
        _backfill,
        "history catalog-name outbox",
        "landing data dates buckets",
    ),
    "undo": (_undo, "history catalog-name date", "buckets"),
    "review": (_review, "history catalog-name date", "output buckets"),
    "log": (_log, "history catalog-name", "entries buckets"),
    "summary": (_summary, "history catalog-name", "output buckets"),
    "changes": (_changes, "history catalog-name", "dates output buckets"),
    "as-of": (_as_of, "history catalog-name date", "output buckets"),
    "diff": (_diff, "history catalog-name date", "output buckets"),
    "mirror": (_mirror, "history copy copy-name", f"copy-buckets {_CATALOG_OPTIONS}"),
    "unused": (_unused, "history catalog-name", "buckets"),
    "audit": (_audit, "sql-table", f"landing data output {_CONNECTION_OPTIONS}"),
    "last-dates": (_last_dates, "sql-table", f"output {_CONNECTION_OPTIONS}"),
    "report": (_report, "outbox", _HISTORY_OPTIONS),
    "coverage": (_coverage, "", f"output {_HISTORY_OPTIONS}"),
    "import": (_import, "data", _HISTORY_OPTIONS),
    "expire": (_expire, "history", f"keep {_CATALOG_OPTIONS}"),
    "compact": (_compact, "history", f"dates {_CATALOG_OPTIONS}"),
    "sketch": (_sketch, "history table", f"output {_CATALOG_OPTIONS}"),
    "merge": (_merge, "table", "landing data buckets compact"),
    "stream": (_stream, "landing folder", "data buckets every batch-bytes compact"),
    "stream-changes": (_stream_changes, "folder", "batch output"),
    "stream-as-of": (_stream_as_of, "folder batch", "output"),
    "query": (_query, "data", "output folder date"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Name the queries and say what each is for.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.choices["stream"].add_argument(
        "job", choices=[*_KEYED_STREAMS, "health", "alerts"]
    )
    for name in ("stream-changes", "stream-as-of"):
        subparsers.choices[name].add_argument("job", choices=list(_STATEFUL_STREAMS))
    subparsers.choices["query"].add_argument(
        "name", choices=list(get_all_queries()), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(
        stream=sys.stderr, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("quotemill").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or start_session(f"quotemill {args.command}"),
        args,
    )
