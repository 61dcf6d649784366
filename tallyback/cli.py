"""Clean, audit and monitor supplier rebate ledgers.

The exit status is 0 on success, 1 if a job failed, and 3 if it ran but data checks failed.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyback.incremental.claims import ClaimStore
from tallyback.incremental.monthly_summary import SummaryStore
from tallyback.incremental.roster import RosterStore
from tallyback.incremental.silent_cases import SilentCaseStore
from tallyback.incremental.tier_history import TierHistory
from tallyback.jobs import feeds, landing, marts, monitoring
from tallyback.jobs.policy_impact import policy_impact
from tallyback.jobs.remediation import remediate_and_build
from tallyback.plans.feeds import validate_files
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.queries.directory import find_queries
from tallyback.queries.inputs import (
    active_months,
    load_checked_lines,
    load_standardized_lines,
    standard_roster,
    materialize_shop_activity,
)
from tallyback.session import get_session
from tallyback.sources import synthetic
from tallyback.sources.catalog import Warehouse
from tallyback.sources.csv_files import write_csv
from tallyback.sources.layer import Layer
from tallyback.sources.tables import read_for_parsing, read_table
from tallyback.streaming import monitoring as line_streams
from tallyback.streaming import payouts, spells
from tallyback.streaming.runtime import StreamTarget, read_landing
from tallyback.workspace import materialize

log = logging.getLogger("tallyback")

JOB_FAILED = 1
CHECKS_FAILED = 3

_REBATE_LINE_STREAMS = {
    "silver": line_streams.start_silver_stream,
    "ledger": line_streams.start_ledger_stream,
    "feed-health": line_streams.start_feed_health_stream,
}
_LOAD_STREAMS = {
    "payouts": payouts.start_payout_stream,
    "exception-rate": payouts.start_exception_rate_stream,
    "spells": spells.start_spell_stream,
}

_ARGUMENTS = {
    "bronze": {
        "help": "folder with the CSV feeds bronze_rebates, bronze_affiliates and bronze_partners"
    },
    "silver": {"help": "folder of the silver tables and the exception ledger"},
    "gold": {"help": "folder of the gold tables"},
    "tables": {"help": "folder with the input tables as <name>.parquet"},
    "output": {"help": "folder to write to"},
    "warehouse": {"help": "folder of the catalog tables"},
    "store": {"help": "folder of the table that is kept current"},
    "number": {
        "type": int,
        "help": "number of the load, greater than those of earlier loads",
    },
    "landing": {"help": "folder in which Parquet files arrive"},
    "stream": {"choices": [*_REBATE_LINE_STREAMS, *_LOAD_STREAMS]},
    "query": {"nargs": "?", "help": "name of the query; leave it out to list them"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "time to stamp on the outputs (default: now)",
    },
    "--policy": {
        "type": Path,
        "help": "JSON file with tier rates and thresholds; options override it",
    },
    "--decline-share": {
        "type": Decimal,
        "help": "share of its usual month below which a shop declines",
    },
    "--partial-feed-share": {
        "type": Decimal,
        "help": "share of its usual lines below which a feed is thin",
    },
    "--fence-factor": {
        "type": Decimal,
        "help": "interquartile ranges from a quartile to its outlier fence",
    },
    "--date-format": {
        "action": "append",
        "default": [],
        "help": "a further date pattern, as dd.MM.yyyy",
    },
    "--append-findings": {
        "action": "store_true",
        "help": "keep the findings of earlier gold runs",
    },
    "--database": {
        "default": "rebates",
        "help": "catalog database (default: %(default)s)",
    },
    "--tables": {"help": "folder with the input tables as <name>.parquet"},
    "--bronze": {"help": "folder with CSV feeds to land first and to build from"},
    "--any-layout": {
        "action": "store_true",
        "help": "take the feeds' own columns, not the declared ones",
    },
    "--gated": {
        "action": "store_true",
        "help": "publish only models that pass their checks",
    },
    "--check": {"action": "store_true", "help": "run the data checks afterwards"},
    "--dashboard": {
        "help": "folder in which to refresh the dashboard reports afterwards"
    },
    "--silver": {
        "help": "silver folder: a query's input, or the supplier list of a stream of raw lines"
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files in one batch (default: all that are new)",
    },
    "--output": {
        "help": "new Parquet folder for the result (default: print its first rows)"
    },
    "--shops": {"type": int, "default": 150},
    "--partners": {"type": int, "default": 5},
    "--purchases": {"type": int, "default": 5000},
    "--seed": {"type": int, "default": 0},
}
_RUN_OPTIONS = ("--run-time", "--policy")
_THRESHOLD_OPTIONS = ("--decline-share", "--partial-feed-share", "--fence-factor")
_BUILD_OPTIONS = (
    "--tables",
    "--bronze",
    "--any-layout",
    "--gated",
    "--check",
    "--dashboard",
)
_TRIGGER_OPTIONS = ("--every", "--files-per-batch")


def _show(report: DataFrame) -> None:
    report.show(100, truncate=False)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _build_policy(args: argparse.Namespace) -> Policy:
    policy = (
        Policy.from_json(args.policy.read_text(encoding="utf-8"))
        if args.policy
        else DEFAULT_POLICY
    )
    options = {field.name: getattr(args, field.name, None) for field in fields(Policy)}
    overrides = {name: value for name, value in options.items() if value is not None}
    return replace(
        policy,
        **overrides,
        date_formats=(*policy.date_formats, *getattr(args, "date_format", ())),
    )


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.warehouse)


def _open_warehouse_with_sources(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    """Open the warehouse with sources from the CLI options, falling back to the last build's, then landed feeds."""
    warehouse = _open_warehouse(spark, args)
    if args.bronze:
        landing.load_feeds(warehouse, args.bronze, args.any_layout)
    if args.tables:
        marts.register_sources(warehouse, args.tables)
    elif args.bronze or not (warehouse.notes or warehouse.has_table("source_rebates")):
        marts.register_landed_feeds(warehouse)
    else:
        marts.reregister_sources(warehouse)
    return warehouse


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the three raw CSV feeds into silver tables and a fresh exception ledger."""
    outputs = monitoring.run_silver(
        spark, args.bronze, args.silver, args.run_time, _build_policy(args)
    )
    _show(monitoring.silver_manifest(outputs))


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all detectors on the silver tables, publish the gold tables and add findings to the ledger."""
    run = monitoring.run_gold(
        spark,
        args.silver,
        args.gold,
        args.run_time,
        _build_policy(args),
        args.append_findings,
    )
    _show(monitoring.gold_manifest(run.stored))


def _policy_impact(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the findings that different rates and thresholds would raise, clear or reprice."""
    _write_or_show(policy_impact(spark, args.silver, _build_policy(args)), args)


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the silver job, then the gold job. Safe to rerun after a failure."""
    folders = args.bronze, args.silver, args.gold
    outputs = monitoring.run_monitoring(
        spark, *folders, args.run_time, _build_policy(args)
    )
    _show(monitoring.monitoring_manifest(outputs))


def _deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the delivered files, quarantine invalid data and load the rest into a common schema."""
    files = materialize(
        validate_files(read_for_parsing(spark, args.tables, "feed_files"))
    )
    audit = feeds.audit_deliveries(files, args.output)
    feeds.load_rebate_deliveries(files, args.output)
    feeds.load_dimension_deliveries(files, args.output)
    _show(audit.groupBy("kind", "status").count().orderBy("kind", "status"))


def _deliveries_to_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the gold tables from the existing silver tables and the delivered files."""
    files = read_for_parsing(spark, args.tables, "feed_files")
    run = feeds.run_deliveries_to_gold(
        files, args.silver, args.gold, args.run_time, _build_policy(args)
    )
    _show(monitoring.gold_manifest(run.stored))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the three raw CSV feeds as catalog tables."""
    warehouse = _open_warehouse(spark, args)
    landing.load_feeds(warehouse, args.bronze, args.any_layout)
    _show(landing.build_load_audit(warehouse))


def _marts(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Build and publish the payout star schema."""
    warehouse = _open_warehouse_with_sources(spark, args)
    if args.gated:
        build_results = marts.build_marts_gated(warehouse)
        _show(build_results)
        if not build_results.filter("status != 'passed'").isEmpty():
            return CHECKS_FAILED
    else:
        marts.build_marts(warehouse)
        _show(marts.marts_manifest(warehouse))
    if args.dashboard:
        _show(
            marts.dashboard_manifest(marts.refresh_dashboard(warehouse, args.dashboard))
        )
    return _check(spark, args) if args.check else None


def _remediate(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Quarantine the source rows that fail the data checks, and build the marts from the rest."""
    report = remediate_and_build(
        _open_warehouse(spark, args), marts.read_sources(spark, args.tables)
    )
    _show(report.orderBy("table_name", "outcome"))
    return (
        None
        if report.filter("outcome = 'published'").count() == len(marts.MART_TABLES)
        else CHECKS_FAILED
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Run all data checks on the published marts."""
    result = marts.check_marts(
        marts.reopen_warehouse(spark, args.database, args.warehouse)
    )
    _show(result.report.orderBy("passed", "table_name", "check_name"))
    return None if result.passed else CHECKS_FAILED


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboard reports from the published marts."""
    warehouse = marts.reopen_warehouse(spark, args.database, args.warehouse)
    _show(marts.dashboard_manifest(marts.refresh_dashboard(warehouse, args.output)))


def _merge_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one numbered warehouse load into the claims table. The merge is idempotent."""
    ClaimStore(spark, args.store).merge(
        read_table(spark, args.tables, "source_rebates"), args.number
    )


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply newly arrived raw lines to the stored shop-month summary."""
    lines = load_checked_lines(spark, args.tables)
    roster = standard_roster(spark, args.tables)
    log.info(
        "The summary is at version %d.",
        SummaryStore(spark, args.store).apply(lines, roster),
    )


def _upsert_roster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert delivered roster files into the stored roster, which is initialized from the bronze roster."""
    store = RosterStore(spark, args.store)
    store.start(standard_roster(spark, args.tables))
    store.apply(read_for_parsing(spark, args.tables, "feed_files"))
    _show(store.compared_with_start().groupBy("change_type").count())


def _track_cases(spark: SparkSession, args: argparse.Namespace) -> None:
    """Open, extend and resolve the stored silent-shop cases up to the latest month."""
    store = SilentCaseStore(spark, args.store)
    store.catch_up(*materialize_shop_activity(spark, args.tables, active_months))
    _show(store.read().groupBy("status").count())


def _track_tiers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the tier history from delivered roster files, and reconcile the rebate lines against it."""
    history = TierHistory(spark, args.store)
    history.start(standard_roster(spark, args.tables))
    history.apply(read_for_parsing(spark, args.tables, "feed_files"))
    _write_or_show(
        history.reconcile(
            load_standardized_lines(spark, args.tables), _build_policy(args)
        ),
        args,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream landing files into a table, resuming where the last run stopped."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    target = StreamTarget(spark, args.output, trigger)
    if args.stream in _LOAD_STREAMS:
        loads = read_landing(
            spark, args.landing, "source_rebates", args.files_per_batch
        )
        query = _LOAD_STREAMS[args.stream](loads, target)
    elif args.silver:
        raw = read_landing(spark, args.landing, "bronze_rebates", args.files_per_batch)
        partners = Layer(spark, args.silver).read("silver_partner")
        query = _REBATE_LINE_STREAMS[args.stream](
            raw, partners, target, _build_policy(args)
        )
    else:
        raise ValueError(
            f"The {args.stream} stream needs --silver for its supplier list."
        )
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on the input or silver tables, or list the available queries."""
    queries = find_queries()
    if args.query is None:
        for name, query in queries.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.query not in queries or not (args.tables or args.silver):
        raise ValueError("Give the name of a listed query, and --tables or --silver.")
    query = queries[args.query]
    policy = _build_policy(args)
    options = (
        {"policy": policy} if "policy" in inspect.signature(query).parameters else {}
    )
    if policy != DEFAULT_POLICY and not options:
        raise ValueError(f"{args.query} takes no rates or thresholds.")
    _write_or_show(query(spark, args.silver or args.tables, **options), args)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write three synthetic CSV feeds to a new folder as sample input for the jobs."""
    shops = synthetic.generate_affiliates(spark, args.shops, args.seed)
    partners = synthetic.generate_partners(spark, args.partners, args.seed)
    rebates = synthetic.generate_rebates(shops, partners, args.purchases, args.seed)
    write_csv(shops, f"{args.bronze}/bronze_affiliates")
    write_csv(partners, f"{args.bronze}/bronze_partners")
    write_csv(rebates, f"{args.bronze}/bronze_rebates")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyback", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *arguments: str) -> None:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=handler, run_time=datetime.now())

    add_command("silver", _silver, "bronze", "silver", *_RUN_OPTIONS, "--date-format")
    add_command(
        "gold",
        _gold,
        "silver",
        "gold",
        *_RUN_OPTIONS,
        "--append-findings",
        *_THRESHOLD_OPTIONS,
    )
    add_command(
        "monitor",
        _monitor,
        "bronze",
        "silver",
        "gold",
        *_RUN_OPTIONS,
        "--date-format",
        *_THRESHOLD_OPTIONS,
    )
    add_command(
        "policy-impact",
        _policy_impact,
        "silver",
        "--policy",
        *_THRESHOLD_OPTIONS,
        "--output",
    )
    add_command("deliveries", _deliveries, "tables", "output")
    add_command(
        "deliveries-to-gold",
        _deliveries_to_gold,
        "tables",
        "silver",
        "gold",
        *_RUN_OPTIONS,
        *_THRESHOLD_OPTIONS,
    )
    add_command("load", _load, "bronze", "warehouse", "--database", "--any-layout")
    add_command("marts", _marts, "warehouse", "--database", *_BUILD_OPTIONS)
    add_command("remediate", _remediate, "tables", "warehouse", "--database")
    add_command("check", _check, "warehouse", "--database")
    add_command("dashboard", _dashboard, "warehouse", "output", "--database")
    add_command("merge-load", _merge_load, "tables", "store", "number")
    add_command("restate", _restate, "tables", "store")
    add_command("upsert-roster", _upsert_roster, "tables", "store")
    add_command("track-cases", _track_cases, "tables", "store")
    add_command("track-tiers", _track_tiers, "tables", "store", "--policy", "--output")
    add_command(
        "stream",
        _stream,
        "stream",
        "landing",
        "output",
        "--silver",
        "--policy",
        *_TRIGGER_OPTIONS,
    )
    add_command(
        "query",
        _query,
        "query",
        "--tables",
        "--silver",
        "--policy",
        *_THRESHOLD_OPTIONS,
        "--output",
    )
    add_command(
        "generate",
        _generate,
        "bronze",
        "--shops",
        "--partners",
        "--purchases",
        "--seed",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(spark or get_session(), args) or 0
    except Exception:
        log.exception("The job failed.")
        return JOB_FAILED
