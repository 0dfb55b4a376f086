"""Command-line interface with one subcommand per job. A rejected load exits with status 1 so schedulers detect it."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from inspect import getdoc, signature

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.billing.totals import sync_totals
from tallyhouse.catalog import Query, discover_queries
from tallyhouse.ingest.intake import add_run
from tallyhouse.ingest.runs import BACKFILL, WEEKLY
from tallyhouse.loading.deliveries import load_csv_file
from tallyhouse.loading.invoices import InvoiceStore
from tallyhouse.loading.loads import upsert_documents
from tallyhouse.loading.warehouse import import_tables
from tallyhouse.marts import history, star
from tallyhouse.marts.metastore import register_warehouse
from tallyhouse.marts.refresh import refresh_fact
from tallyhouse.marts.tables import DIMENSIONS, FACT_SALES
from tallyhouse.periods import CALENDAR, Period, parse_day
from tallyhouse.plans import reloads, weekly
from tallyhouse.plans.backfill import backfill_range
from tallyhouse.session import build_session
from tallyhouse.sources import tables
from tallyhouse.sources.database import Database
from tallyhouse.sources.dataset import Dataset
from tallyhouse.streaming import documents, loads, sales
from tallyhouse.streaming.sinks import run_available_now

log = logging.getLogger(__name__)

# A command returns False if a load was rejected.
type Command = Callable[[SparkSession, Namespace], bool | None]

_RAW_TABLES = {table.name: table for table in tables.RAW_TABLES}
_EXPORTABLE_TABLES = {
    **_RAW_TABLES,
    **{table.name: table for table in (*DIMENSIONS, FACT_SALES)},
}

# Stream factories by name. Each takes the input dataset and the target warehouse.
_STREAMS: dict[str, Callable[[Dataset, Dataset], DataStreamWriter]] = {
    "intervals": lambda source, target: loads.load_intervals(
        source.stream(tables.EXTRACT_RUNS), source, target
    ),
    "customers": lambda source, target: loads.refresh_customers(
        source.stream(tables.LIST_PAGES), source.stream(tables.EXTRACT_RUNS), target
    ),
    "line-log": lambda source, target: documents.log_lines(
        source.stream(tables.INVOICE_DOCS), target
    ),
    "balances": lambda source, target: documents.update_balances(
        source.stream(tables.INVOICE_DOCS), target
    ),
    "statuses": lambda source, target: documents.track_status_changes(
        source.stream(tables.INVOICE_DOCS), target
    ),
    "weekly-sales": lambda source, target: sales.update_weekly_sales(
        source.stream(tables.INVOICE), target
    ),
    "facts": lambda source, target: sales.append_facts(
        source.stream(tables.INVOICE),
        source.stream(tables.INVOICE_DETAIL),
        masters=target,
        target=target,
    ),
}

_OPTIONS = {
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "QUERY",
        "help": "a name that `list` shows",
    },
    "stream": {"choices": list(_STREAMS)},
    "--data": {"required": True, "help": "a folder of tables, such as the warehouse"},
    "--extracts": {"required": True, "help": "the folder in which extracts arrive"},
    "--warehouse": {"required": True, "help": "the folder of the stored tables"},
    "--landing": {"required": True, "help": "the folder of the CSV files"},
    "--files": {
        "required": True,
        "help": "the folder with <entity>/page_<n>.json and invoice_docs/*.jsonl",
    },
    "--kind": {"choices": [WEEKLY, BACKFILL], "default": WEEKLY},
    "--extracted-at": {
        "type": datetime.fromisoformat,
        "help": "the local time of the extraction; by default now",
    },
    "--start": {
        "required": True,
        "type": parse_day,
        "help": "the first day, as yyyy-mm-dd",
    },
    "--end": {
        "required": True,
        "type": parse_day,
        "help": "the last day, which is included",
    },
    "--run-id": {
        "type": int,
        "help": "which extraction of the interval to use; by default the newest",
    },
    "--calendar": {
        "nargs": 2,
        "type": parse_day,
        "default": (CALENDAR.start, CALENDAR.end),
        "metavar": ("FIRST", "LAST"),
        "help": "the days of the date dimension",
    },
    "--tables": {
        "nargs": "+",
        "choices": list(_RAW_TABLES),
        "default": list(_RAW_TABLES),
    },
    "--table": {"required": True, "choices": list(_EXPORTABLE_TABLES)},
    "--into": {"required": True, "choices": list(_RAW_TABLES)},
    "--csv": {
        "required": True,
        "nargs": "+",
        "metavar": "FILE",
        "help": "CSV files with a header line",
    },
    "--infer-members": {
        "action": BooleanOptionalAction,
        "help": "add the members that are known only from invoices; by default as in the last build",
    },
    "--prefix": {
        "default": "",
        "help": "put before the names raw, staging and marts of the catalog's databases",
    },
    "--url": {"required": True, "help": "the JDBC URL of the target"},
    "--append": {
        "action": "store_true",
        "help": "add to the target's rows instead of replacing them",
    },
    "--every": {"help": "keep running with this trigger interval, such as '5 minutes'"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it, the first rows are shown"
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options
        return command

    return register


@_register_command("query", "query", "--data", "--set", "--output")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query without modifying the input directory."""
    query = discover_queries()[args.query]
    result = query(spark, args.data, **_parse_query_params(query, args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


@_register_command("import", "--data", "--warehouse", "--tables")
def _import(spark: SparkSession, args: Namespace) -> None:
    """Copy existing raw tables into the warehouse. This is also how branches are loaded."""
    selected_tables = [_RAW_TABLES[name] for name in args.tables]
    import_tables(
        Dataset(spark, args.data), _open_warehouse(spark, args), selected_tables
    )


@_register_command(
    "add-run", "--files", "--extracts", "--kind", "--start", "--end", "--extracted-at"
)
def _add_run(spark: SparkSession, args: Namespace) -> None:
    """Ingest an extraction's JSON files into the extract tables and print the new run ID."""
    interval = Period.parse(args.start, args.end)
    extracted_at = args.extracted_at or datetime.now()
    print(
        add_run(
            Dataset(spark, args.extracts), args.files, args.kind, interval, extracted_at
        ).run_id
    )


@_register_command(
    "backfill", "--extracts", "--warehouse", "--start", "--end", "--run-id", "--prefix"
)
def _backfill(spark: SparkSession, args: Namespace) -> bool:
    """Append master data and a date range of invoices to the raw tables."""
    report = backfill_range(
        *_open_datasets(spark, args), args.start, args.end, args.run_id
    )
    report.show(truncate=False)
    return report.filter("status = 'failed'").isEmpty()


@_register_command(
    "weekly",
    "--extracts",
    "--warehouse",
    "--start",
    "--end",
    "--run-id",
    "--calendar",
    "--prefix",
)
def _weekly(spark: SparkSession, args: Namespace) -> bool:
    """Load one weekly interval and rebuild the marts."""
    calendar = Period.parse(*args.calendar)
    return weekly.run_interval(
        *_open_datasets(spark, args), args.start, args.end, args.run_id, calendar
    ).marts_rebuilt


@_register_command("catch-up", "--extracts", "--warehouse", "--calendar", "--prefix")
def _catch_up(spark: SparkSession, args: Namespace) -> bool:
    """Load every weekly run that is not in the run log yet. Fails if the latest run was rejected."""
    run_results = weekly.catch_up(
        *_open_datasets(spark, args), Period.parse(*args.calendar)
    ).sort("run_id", ascending=False)
    run_results.show(truncate=False)
    return run_results.limit(1).filter("refusals IS NOT NULL").isEmpty()


@_register_command("extract", "--extracts", "--landing", "--start", "--end", "--run-id")
def _extract(spark: SparkSession, args: Namespace) -> bool:
    """Extract one weekly interval to CSV files in the landing directory."""
    extracts = Dataset(spark, args.extracts)
    landing = Dataset(spark, args.landing)
    rejection_reason = reloads.extract_interval(
        extracts, landing, args.start, args.end, args.run_id
    )
    if rejection_reason:
        log.warning("the extract should not be loaded: %s", rejection_reason)
    return rejection_reason is None


@_register_command(
    "load", "--landing", "--warehouse", "--start", "--end", "--calendar", "--prefix"
)
def _load(spark: SparkSession, args: Namespace) -> bool:
    """Load one interval's CSV files and rebuild the marts."""
    landing = Dataset(spark, args.landing)
    warehouse = _open_warehouse(spark, args)
    calendar = Period.parse(*args.calendar)
    return reloads.load_landed_interval(
        landing, warehouse, args.start, args.end, calendar
    ).marts_rebuilt


@_register_command(
    "load-manual",
    "--extracts",
    "--warehouse",
    "--start",
    "--end",
    "--run-id",
    "--calendar",
    "--prefix",
)
def _load_manual(spark: SparkSession, args: Namespace) -> bool:
    """Load a manual delivery of CSV records and rebuild the marts."""
    calendar = Period.parse(*args.calendar)
    return reloads.load_manual_run(
        *_open_datasets(spark, args), args.start, args.end, args.run_id, calendar
    ).marts_rebuilt


@_register_command(
    "load-csv", "--csv", "--warehouse", "--into", "--extracted-at", "--prefix"
)
def _load_csv(spark: SparkSession, args: Namespace) -> bool:
    """Append CSV files to a raw table, matching columns by header. A rejected file does not stop the others."""
    warehouse = _open_warehouse(spark, args)
    loaded_at = args.extracted_at or datetime.now()
    results = [
        load_csv_file(warehouse, _RAW_TABLES[args.into], file, loaded_at)
        for file in args.csv
    ]
    return all(result.loaded for result in results)


@_register_command(
    "correct-window",
    "--extracts",
    "--warehouse",
    "--start",
    "--end",
    "--run-id",
    "--prefix",
)
def _correct_window(spark: SparkSession, args: Namespace) -> bool:
    """Load only the invoices from a manual delivery and merge the changes into the fact table."""
    return reloads.correct_window(
        *_open_datasets(spark, args), args.start, args.end, args.run_id
    ).loaded


@_register_command("upsert", "--extracts", "--warehouse", "--prefix")
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest fetched version of every invoice into the raw tables."""
    extracts, warehouse = _open_datasets(spark, args)
    upsert_documents(warehouse, extracts.read(tables.INVOICE_DOCS))


@_register_command("purge", "--warehouse", "--start", "--end", "--prefix")
def _purge(spark: SparkSession, args: Namespace) -> None:
    """Delete a date range of invoices and their lines from the raw tables."""
    InvoiceStore(_open_warehouse(spark, args)).purge(Period.parse(args.start, args.end))


@_register_command("sync-totals", "--warehouse")
def _sync_totals(spark: SparkSession, args: Namespace) -> None:
    """Recompute the totals and balance of every stored invoice header from its lines."""
    InvoiceStore(_open_warehouse(spark, args)).update_headers(sync_totals)


@_register_command(
    "build-marts", "--warehouse", "--calendar", "--infer-members", "--prefix"
)
def _build_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dimension and fact tables from the raw tables."""
    warehouse = _open_warehouse(spark, args)
    InvoiceStore(warehouse).recover()
    star.write_star(
        warehouse,
        warehouse,
        Period.parse(*args.calendar),
        infer_members=args.infer_members,
    )


@_register_command("refresh-fact", "--warehouse", "--prefix")
def _refresh_fact(spark: SparkSession, args: Namespace) -> None:
    """Merge invoice changes into the fact table, preserving the audit timestamps of unchanged rows."""
    refresh_fact(_open_warehouse(spark, args)).groupBy("change").count().show()


@_register_command("customer-history", "--extracts", "--warehouse")
def _customer_history(spark: SparkSession, args: Namespace) -> None:
    """Merge new customer snapshots into the history table, which is seeded from the stored customers."""
    history.update_customer_history(*_open_datasets(spark, args))


@_register_command("register", "--warehouse", "--prefix")
def _register_tables(spark: SparkSession, args: Namespace) -> None:
    """Register the tables and staging views in the Spark catalog for reporting tools."""
    register_warehouse(_open_warehouse(spark, args))


@_register_command("deliver", "--warehouse", "--table", "--url", "--append")
def _export_table(spark: SparkSession, args: Namespace) -> None:
    """Write a table to a relational database."""
    table = _EXPORTABLE_TABLES[args.table]
    database = Database(args.url)
    write = database.append if args.append else database.replace
    write(table, _open_warehouse(spark, args).read(table))


@_register_command("stream", "stream", "--extracts", "--warehouse", "--every")
def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a stream from its checkpoint, either until all available data is processed or indefinitely."""
    writer = _STREAMS[args.stream](*_open_datasets(spark, args))
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:36}{_get_doc_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    command, _ = _COMMANDS[args.command]
    spark = SparkSession.getActiveSession() or build_session()
    succeeded = command(spark, args) is not False
    # Even a job with a rejected load may have changed other tables.
    if "prefix" in args and command is not _register_tables:
        _register_tables(spark, args)
    return 0 if succeeded else 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyhouse", description="A sales warehouse on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.")
    for name, (command, options) in _COMMANDS.items():
        subparser = commands.add_parser(
            name, help=_get_doc_summary(command), description=_get_doc_summary(command)
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _open_warehouse(spark: SparkSession, args: Namespace) -> Dataset:
    return Dataset(spark, args.warehouse, getattr(args, "prefix", None))


def _open_datasets(spark: SparkSession, args: Namespace) -> tuple[Dataset, Dataset]:
    return Dataset(spark, args.extracts), _open_warehouse(spark, args)


def _parse_query_params(
    query: Query, settings: Sequence[str]
) -> dict[str, str | list[str]]:
    """Parse NAME=VALUE strings into query arguments, splitting multi-value parameters on commas."""
    list_params = {
        name
        for name, parameter in signature(query).parameters.items()
        if isinstance(parameter.default, tuple)
    }
    pairs = (setting.split("=", 1) for setting in settings)
    return {
        name: value.split(",") if name in list_params else value
        for name, value in pairs
    }


def _get_doc_summary(function: Callable) -> str:
    return getdoc(function).splitlines()[0]
