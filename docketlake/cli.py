"""Run a query or a warehouse job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from docketlake.functions.sql_functions import register_functions
from docketlake.operators.frames import constant_table
from docketlake.plans.catalog import inventory, lineage_refresh, refresh
from docketlake.plans.court import (
    curation,
    incremental,
    ledger,
    loader,
    lookup,
    reconciliation,
    stages,
    verification,
)
from docketlake.plans.governance import (
    glossary,
    key_audit,
    lineage,
    retention,
    seeds,
    submissions,
    views,
)
from docketlake.registry import QUERIES, run_query
from docketlake.session import build_session, temporary_scratch
from docketlake.sources.court_files import COURT_FILE_PATTERN, find_court_files
from docketlake.sources.files import FileSet
from docketlake.sources.schemas import SCHEMAS
from docketlake.sources.warehouse import Warehouse
from docketlake.streaming.court import watch_folder

Option = tuple[str, dict]
Job = Callable[[Warehouse, Namespace], Sequence[DataFrame] | None]

JOBS: dict[str, tuple[Job, tuple[Option, ...]]] = {}

FOLDER_ARG = "folder", {"help": "the inbound folder"}
PATTERN_OPTION = "--pattern", {
    "default": COURT_FILE_PATTERN,
    "help": "a glob for the names of court files",
}
SHEET_OPTION = "--sheet", {
    "default": lookup.SHEET_NAME,
    "help": "the name of the lookup's export",
}
TARGETS_ONLY_OPTION = "--targets-only", {
    "action": "store_true",
    "help": "store debt and eviction cases only",
}
INPUT_FORMAT_OPTION = "--format", {
    "default": "parquet",
    "choices": ["parquet", "json", "orc"],
}

CATALOG_JOBS = {
    "court": refresh.refresh_court,
    "governance-tables": refresh.refresh_governance_tables,
    "governance-views": refresh.refresh_governance_views,
}


def register_job(*options: Option) -> Callable[[Job], Job]:
    """Register a function as a subcommand. The function returns the DataFrames to display, if any."""

    def register(function: Job) -> Job:
        JOBS[function.__name__.replace("_", "-")] = function, options
        return function

    return register


def _resolve_now(args: Namespace) -> datetime:
    return args.now or datetime.now(UTC)


@register_job(FOLDER_ARG, PATTERN_OPTION, SHEET_OPTION)
def load(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Reload the lookup, load every court file and rebuild the final tables."""
    report = loader.load_and_curate(
        warehouse, args.folder, _resolve_now(args), args.pattern, args.sheet
    )
    return [report.totals, report.category_shares.orderBy("position")]


@register_job(FOLDER_ARG, SHEET_OPTION)
def reload_lookup(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the case-type lookup from its export file, if the file is valid."""
    if lookup.reload_lookup(warehouse, args.folder, _resolve_now(args), args.sheet):
        raise SystemExit(1)


@register_job(FOLDER_ARG, PATTERN_OPTION)
def resume(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Load new court files and retry incomplete loads."""
    return [
        loader.resume(warehouse, args.folder, _resolve_now(args), args.pattern)
        .groupBy("action")
        .count()
    ]


@register_job(("files", {"nargs": "+"}))
def add(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Load individual files with standard CSV null handling and rebuild the final tables."""
    return [
        loader.add_by_hand(
            warehouse, FileSet.named(warehouse.spark, args.files), _resolve_now(args)
        )
    ]


@register_job(FOLDER_ARG, PATTERN_OPTION)
def load_legacy(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Overwrite legacy_source_data from the files with the legacy camelCase header."""
    return [
        loader.load_legacy(warehouse, args.folder, args.pattern)
        .groupBy("file_name")
        .count()
    ]


@register_job(
    FOLDER_ARG,
    PATTERN_OPTION,
    (
        "--interval",
        {"help": "keep watching, as in '5 minutes'; by default stop when caught up"},
    ),
)
def watch(warehouse: Warehouse, args: Namespace) -> None:
    """Load and process each court file once, as it arrives."""
    stream = watch_folder(
        warehouse,
        args.folder,
        lambda: _resolve_now(args),
        pattern=args.pattern,
        interval=args.interval,
    )
    stream.awaitTermination()


@register_job(FOLDER_ARG, PATTERN_OPTION)
def inspect(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """List the inbound court files and any duplicates among them."""
    files = find_court_files(warehouse.spark, args.folder, args.pattern)
    duplicates = ledger.find_duplicate_files(files.hashes()).filter("is_duplicate")
    return [
        ledger.describe_files(files.listing(), warehouse[loader.LEDGER]),
        duplicates,
    ]


@register_job(
    ("--only", {"choices": [ledger.STARTED, ledger.COMPLETED, ledger.FAILED]})
)
def status(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """List loads, newest first."""
    warehouse.require(loader.LEDGER)
    return [
        ledger.build_status_report(warehouse[loader.LEDGER], args.only).orderBy(
            "position"
        )
    ]


@register_job()
def rebuild(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Rebuild the final tables from the landed rows."""
    warehouse.require(*stages.INPUT_TABLES)
    curation.rebuild(warehouse)
    return [curation.summarize_final_tables(warehouse)]


@register_job()
def verify(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Validate the tables produced by a load."""
    return list(verification.verify(warehouse).values())


@register_job(
    (
        "--loads",
        {"nargs": "+", "type": int, "help": "load ids; by default all pending loads"},
    ),
    TARGETS_ONLY_OPTION,
)
def process(warehouse: Warehouse, args: Namespace) -> None:
    """Apply loads to the incremental case and party tables."""
    loads = (
        warehouse[loader.LEDGER].filter(col("load_id").isin(args.loads))
        if args.loads
        else None
    )
    incremental.process_loads(
        warehouse, _resolve_now(args), loads, targets_only=args.targets_only
    )


@register_job(TARGETS_ONLY_OPTION)
def reprocess(warehouse: Warehouse, args: Namespace) -> None:
    """Truncate the incremental tables and reprocess every load."""
    incremental.reprocess_loads(
        warehouse, _resolve_now(args), targets_only=args.targets_only
    )


@register_job()
def seed(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Insert the baseline roles, policies, markings and uses."""
    return [
        seeds.insert_missing_seeds(warehouse, _resolve_now(args)).select("kind", "name")
    ]


@register_job(("path", {"help": "the submissions"}), INPUT_FORMAT_OPTION)
def submit(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Apply submitted metadata."""
    submitted = warehouse.spark.read.load(
        args.path, args.format, SCHEMAS["metadata_submission"], mode="FAILFAST"
    )
    return [
        submissions.summarize_changes(
            warehouse, submissions.apply(warehouse, submitted, _resolve_now(args))
        )
    ]


@register_job(
    ("table", {"choices": retention.DELETABLE_TABLES}),
    ("condition", {"help": "SQL that is true for the rows to go"}),
)
def delete(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Delete governance rows, cascading to their dependents."""
    warehouse.require(args.table)
    deletion = retention.delete(warehouse, {args.table: expr(args.condition)})
    return [
        deletion.removed.groupBy("table_name").count(),
        deletion.detached.groupBy("relation").count(),
    ]


@register_job(
    ("ids", {"nargs": "+"}),
    ("--upstream", {"action": "store_true"}),
    ("--depth", {"type": int}),
)
def trace(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Trace the downstream or upstream lineage of the given datasets."""
    warehouse.require("dataset_lineage")
    direction = lineage.UPSTREAM if args.upstream else lineage.DOWNSTREAM
    requests = [
        (request_id, dataset_id, direction, args.depth)
        for request_id, dataset_id in enumerate(dict.fromkeys(args.ids))
    ]
    traced = lineage.trace_lineage(
        warehouse, constant_table(warehouse.spark, requests, SCHEMAS["lineage_request"])
    )
    return [traced.orderBy("request_id", "depth", "dataset_id").drop("request_id")]


@register_job()
def publish_glossary(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Insert missing seed rows and overwrite the business glossary."""
    glossary.publish(warehouse, _resolve_now(args))
    return [warehouse["glossary"].groupBy("kind").count()]


@register_job(
    (
        "--stored-cases",
        {
            "action": "store_true",
            "help": "check the stored cases and parties, not those on offer",
        },
    )
)
def audit_keys(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Check key constraints and required columns, and write violations to key_offenders."""
    return [
        key_audit.audit_keys(warehouse, stored_cases=args.stored_cases).orderBy(
            desc("bad_rows")
        )
    ]


@register_job()
def reconcile_cases(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Count matching and mismatched cases between the incremental and final tables."""
    warehouse.require(*key_audit.CASE_TABLES)
    return [reconciliation.compare_case_tables(warehouse).groupBy("verdict").count()]


@register_job(
    (
        "--origins",
        {
            "nargs": "+",
            "choices": lineage_refresh.ORIGINS,
            "default": lineage_refresh.ORIGINS,
        },
    ),
    (
        "--replace-views",
        {
            "action": "store_true",
            "help": "forget the view lineage that was stored before",
        },
    ),
)
def refresh_lineage(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Merge view, query and procedure lineage into the stored lineage."""
    warehouse.require("catalog_inventory")
    edges = lineage_refresh.refresh_lineage(
        warehouse,
        _resolve_now(args),
        origins=args.origins,
        replace_views=args.replace_views,
    )
    return [edges.groupBy("job", "origin").count()]


@register_job(("subject", {"choices": list(CATALOG_JOBS)}))
def refresh_catalog(warehouse: Warehouse, args: Namespace) -> None:
    """Run one of the daily catalog jobs."""
    CATALOG_JOBS[args.subject](warehouse, _resolve_now(args))


@register_job(
    ("path", {"help": "the crawls"}),
    INPUT_FORMAT_OPTION,
    ("--mark-deleted", {"action": "store_true"}),
)
def sync_catalog(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Merge the latest crawl of external databases into the catalog."""
    crawls = warehouse.spark.read.load(
        args.path, args.format, SCHEMAS["catalog_inventory"], mode="FAILFAST"
    )
    merged = inventory.sync_crawls(
        warehouse, inventory.latest_crawl(crawls), mark_deleted=args.mark_deleted
    )
    return [merged.groupBy("change").count()]


@register_job(("statement", {}))
def sql(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    """Run SQL against the warehouse tables, curation stages and governance views."""
    for name in warehouse:
        warehouse[name].createOrReplaceTempView(name)
    stages.register_stages(warehouse)
    views.register_views(warehouse)
    register_functions(warehouse.spark)
    return [warehouse.spark.sql(args.statement)]


@register_job(("tables", {"nargs": "+"}))
def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact tables fragmented across folders by many small writes."""
    for name in args.tables:
        warehouse.compact(name)


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="run as if at this time, by default in UTC",
    )
    common.add_argument(
        "--rows", type=int, default=30, help="how many rows of a result to show"
    )
    parser = ArgumentParser("docketlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="List the queries.")
    query = commands.add_parser(
        "query", parents=[common], help="Run a query. Its input is never changed."
    )
    query.add_argument("name", choices=list(QUERIES), metavar="name")
    query.add_argument("data", help="a warehouse, or a folder of tables")
    query.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    for name, (function, options) in JOBS.items():
        command = commands.add_parser(
            name, parents=[common], help=function.__doc__, description=function.__doc__
        )
        command.add_argument("warehouse", help="the warehouse's folder")
        command.add_argument(
            "--base", help="the tables that a new warehouse starts from"
        )
        for flag, settings in options:
            command.add_argument(flag, **settings)
    return parser


def _run_command(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    if args.command != "query":
        return (
            JOBS[args.command][0](Warehouse(spark, args.warehouse, args.base), args)
            or []
        )
    result = run_query(args.name, spark, args.data, _resolve_now(args))
    if not args.output:
        return [result]
    result.write.parquet(args.output)
    return []


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()))
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("docketlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_scratch(spark):
            for result in _run_command(spark, args):
                result.show(args.rows, truncate=False)
    except (AnalysisException, FileNotFoundError, FileExistsError, LookupError) as exc:
        raise SystemExit(f"error: {exc}") from exc
