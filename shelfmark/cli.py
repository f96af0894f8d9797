"""Command-line interface: ``python -m shelfmark <command> --warehouse <folder> ...``.

Each command prints one line of JSON. The exit code is 0 on success and 3 if the input was rejected. Unlike other
failures, a rejection should not be retried.
"""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from shelfmark.audits.warehouse import compute_version_totals
from shelfmark.errors import LoadRefused
from shelfmark.maintenance.compaction import DEFAULT_TARGET_BYTES, compact
from shelfmark.maintenance.corrections import merge_corrections
from shelfmark.maintenance.csv_export import export_price_files
from shelfmark.maintenance.housekeeping import history, restore, unused_folders
from shelfmark.maintenance.importing import import_tables
from shelfmark.maintenance.log import repair_log
from shelfmark.maintenance.migration import add_primary_key
from shelfmark.maintenance.respelling import unify_code_spellings
from shelfmark.maintenance.rewind import rewind
from shelfmark.maintenance.summary import refresh_summary
from shelfmark.plans.append import append_file
from shelfmark.plans.backfill import backfill
from shelfmark.plans.catch_up import catch_up
from shelfmark.plans.lenient import load_leniently, release_quarantine
from shelfmark.plans.publishing import LoadResult
from shelfmark.reports import REPORTS, run_report
from shelfmark.schema import DEFAULT_PREFIX, DEFAULT_START
from shelfmark.session import get_session
from shelfmark.sources.feed import MonthlyFeed
from shelfmark.storage.warehouse import Warehouse
from shelfmark.streaming.catch_up import start_catch_up
from shelfmark.streaming.landing import LandingZone

Outcome = dict[str, Any]
Handler = Callable[[Warehouse, Namespace], Outcome | None]

EXIT_REFUSED = 3

# Only these commands create a warehouse. For the others, a missing warehouse indicates a mistyped path.
LOADING_COMMANDS = (
    "append",
    "backfill",
    "catch-up",
    "stream",
    "load-leniently",
    "import",
)

OPTIONS: dict[str, dict[str, Any]] = {
    "warehouse": {"required": True, "help": "folder of the price table and its log"},
    "feed": {"required": True, "help": "folder of the monthly files"},
    "prefix": {
        "default": DEFAULT_PREFIX,
        "help": "files are named PREFIX_YYYY-MM.parquet (default: %(default)s)",
    },
    "mirror": {
        "action": "append",
        "default": [],
        "help": "folder to try next for a missing month; may be repeated",
    },
    "full-addresses": {
        "action": "store_true",
        "help": "log the place that each file was read from, not only its name",
    },
    "file": {"required": True, "help": "the Parquet file to append"},
    "keyless": {
        "action": "store_true",
        "help": "a price table that has to be created gets no primary key",
    },
    "start": {
        "type": date.fromisoformat,
        "default": DEFAULT_START,
        "help": "first date (default: %(default)s)",
    },
    "end": {"type": date.fromisoformat, "help": "last date (default: today)"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "time of the run (default: the current time)",
    },
    "look-back": {
        "type": int,
        "default": 0,
        "help": "days before the mark to read again, for late rows",
    },
    "landing": {"required": True, "help": "folder in which downloads land"},
    "checkpoints": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "interval": {
        "help": "keep running and look for files this often, such as '10 minutes'"
    },
    "prices": {"required": True, "help": "Parquet export of a price table"},
    "log": {"help": "Parquet export of its load log"},
    "cut-off": {
        "type": date.fromisoformat,
        "required": True,
        "help": "last date to keep",
    },
    "version": {"type": int, "required": True, "help": "the version to go back to"},
    "target-bytes": {
        "type": int,
        "default": DEFAULT_TARGET_BYTES,
        "help": "file size to aim for",
    },
    "name": {
        "choices": REPORTS,
        "metavar": "NAME",
        "required": True,
        "help": "one of %(choices)s",
    },
    "output": {"required": True, "help": "folder to create for the result"},
    "destination": {
        "required": True,
        "help": "folder in which each export gets a numbered folder",
    },
    "against": {
        "metavar": "FEED",
        "help": "folder of the monthly files, for a report that compares with them",
    },
    "keep-versions": {
        "type": int,
        "default": 1,
        "help": "how many of the newest versions must stay readable",
    },
}

FEED_OPTIONS = ("feed", "prefix", "mirror")

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its outcome and return the exit status."""
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    outcome = run_command(spark or get_session(), arguments)
    print(json.dumps(outcome, default=str))
    return 0 if outcome["accepted"] else EXIT_REFUSED


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser(
        prog="shelfmark",
        description="Load monthly price files into a keyed, logged warehouse.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in ("warehouse", *options):
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser.parse_args(argv)


def run_command(spark: SparkSession, arguments: Namespace) -> Outcome:
    """Run a parsed command. A rejected load is reported in the outcome; any other error propagates."""
    handler, _ = _COMMANDS[arguments.command]
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.command not in LOADING_COMMANDS and not warehouse.newest_version():
        raise FileNotFoundError(f"there is no warehouse at {warehouse.root}")
    try:
        details = {"accepted": True, **(handler(warehouse, arguments) or {})}
    except LoadRefused as error:
        details = {
            "accepted": False,
            "records_loaded": 0,
            "file": error.file,
            "problems": error.problems,
            "sample_keys": error.sample_keys,
        }
    return {
        "command": arguments.command,
        **details,
        "version": warehouse.newest_version(),
    }


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _build_feed(warehouse: Warehouse, arguments: Namespace) -> MonthlyFeed:
    log_full_paths = getattr(arguments, "full_addresses", False)
    return MonthlyFeed(
        warehouse.spark,
        arguments.feed,
        arguments.prefix,
        arguments.mirror,
        log_full_paths,
    )


def _format_load_outcome(result: LoadResult) -> Outcome:
    resumed_fields = (
        {"records_resumed": result.resumed.records_loaded} if result.resumed else {}
    )
    large_count_fields = (
        {"log_rows_with_large_count": result.large_counts}
        if result.large_counts
        else {}
    )
    return {
        "records_loaded": result.records_loaded,
        **resumed_fields,
        **large_count_fields,
    }


@_register_command("append", "file", "keyless")
def _append(warehouse: Warehouse, arguments: Namespace) -> Outcome:
    """Append one file as is, without writing a log entry."""
    return {
        "records_loaded": append_file(
            arguments.file, warehouse, keyed=not arguments.keyless
        ).file_rows
    }


@_register_command("backfill", *FEED_OPTIONS, "full-addresses", "start", "end", "now")
def _backfill(warehouse: Warehouse, arguments: Namespace) -> Outcome:
    """Load new keys from every monthly file in a date range."""
    result = backfill(
        _build_feed(warehouse, arguments),
        warehouse,
        arguments.start,
        arguments.end,
        arguments.now,
    )
    return _format_load_outcome(result)


@_register_command(
    "catch-up", *FEED_OPTIONS, "full-addresses", "start", "now", "look-back"
)
def _catch_up(warehouse: Warehouse, arguments: Namespace) -> Outcome:
    """Load incrementally from the last logged date, or from the start date if the log is empty."""
    result = catch_up(
        _build_feed(warehouse, arguments),
        warehouse,
        arguments.start,
        arguments.now,
        arguments.look_back,
    )
    return _format_load_outcome(result)


@_register_command(
    "stream", "landing", "checkpoints", "prefix", "full-addresses", "interval"
)
def _stream(warehouse: Warehouse, arguments: Namespace) -> None:
    """Stream downloads from the landing zone, including late-arriving rows."""
    landing = LandingZone(
        warehouse.spark, arguments.landing, arguments.checkpoints, arguments.interval
    )
    start_catch_up(
        landing, warehouse, arguments.prefix, arguments.full_addresses
    ).awaitTermination()


@_register_command("load-leniently", *FEED_OPTIONS, "start")
def _load_leniently(warehouse: Warehouse, arguments: Namespace) -> Outcome:
    """Load valid rows and quarantine invalid ones."""
    outcomes = load_leniently(
        _build_feed(warehouse, arguments), warehouse, arguments.start
    )
    return {"rows": dict(outcomes.groupBy("outcome").sum("row_count").collect())}


@_register_command("release-quarantine")
def _release_quarantine(warehouse: Warehouse, arguments: Namespace) -> Outcome:
    """Load the quarantined rows that can be repaired unambiguously."""
    return {"records_loaded": release_quarantine(warehouse).count()}


@_register_command("unify-codes")
def _normalize_codes(warehouse: Warehouse, arguments: Namespace) -> None:
    """Normalize numeric codes and merge the resulting duplicate keys."""
    unify_code_spellings(warehouse)


@_register_command("export-csv", "destination")
def _export_csv(warehouse: Warehouse, arguments: Namespace) -> Outcome:
    """Export the price table as verified monthly CSV files with a manifest."""
    return {"output": export_price_files(warehouse, arguments.destination)}


@_register_command("merge-corrections", *FEED_OPTIONS, "start")
def _merge_corrections(warehouse: Warehouse, arguments: Namespace) -> None:
    """Upsert the publisher's latest price for each key."""
    merge_corrections(_build_feed(warehouse, arguments), warehouse, arguments.start)


@_register_command("import", "prices", "log", "keyless")
def _import(warehouse: Warehouse, arguments: Namespace) -> None:
    """Initialize a warehouse from tables exported from another database."""
    read_parquet = warehouse.spark.read.parquet
    log = read_parquet(arguments.log) if arguments.log else None
    import_tables(
        warehouse, read_parquet(arguments.prices), log, keyed=not arguments.keyless
    )


@_register_command("add-primary-key")
def _add_primary_key(warehouse: Warehouse, arguments: Namespace) -> None:
    """Add a primary key to a keyless price table."""
    add_primary_key(warehouse)


@_register_command("repair-log", "prefix", "now")
def _repair_log(warehouse: Warehouse, arguments: Namespace) -> None:
    """Rebuild the load log from the price table."""
    repair_log(warehouse, arguments.now, arguments.prefix)


@_register_command("rewind", "cut-off")
def _rewind(warehouse: Warehouse, arguments: Namespace) -> None:
    """Delete rows dated after the cutoff from the price table and load log."""
    rewind(warehouse, arguments.cut_off)


@_register_command("restore", "version")
def _restore(warehouse: Warehouse, arguments: Namespace) -> None:
    """Republish the price table and load log from an earlier version."""
    restore(warehouse, arguments.version)


@_register_command("compact", "target-bytes")
def _compact(warehouse: Warehouse, arguments: Namespace) -> None:
    """Compact small files in the price table."""
    compact(warehouse, arguments.target_bytes)


@_register_command("refresh-summary")
def _refresh_summary(warehouse: Warehouse, arguments: Namespace) -> None:
    """Refresh the summary by month and item."""
    refresh_summary(warehouse)


@_register_command("report", "name", "output", "against", "prefix", "now")
def _report(warehouse: Warehouse, arguments: Namespace) -> Outcome:
    """Write an audit, a price report or model output as Parquet."""
    feed = (
        MonthlyFeed(warehouse.spark, arguments.against, arguments.prefix)
        if arguments.against
        else None
    )
    report = run_report(arguments.name, warehouse.snapshot(), feed, arguments.now)
    report.write.parquet(arguments.output)
    return {"output": arguments.output, "columns": report.columns}


@_register_command("status")
def _status(warehouse: Warehouse, arguments: Namespace) -> Outcome:
    """Show the watermark and the row counts of the price table and load log."""
    return (
        compute_version_totals(warehouse, [warehouse.newest_version()]).first().asDict()
    )


@_register_command("history", "keep-versions")
def _history(warehouse: Warehouse, arguments: Namespace) -> Outcome:
    """List the job that created each version, and the folders that can be expired."""
    return {
        "jobs": {snapshot.version: snapshot.job for snapshot in history(warehouse)},
        "unused_folders": unused_folders(warehouse, arguments.keep_versions),
    }
