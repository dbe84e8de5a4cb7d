"""Load, maintain and query a patient warehouse.

Commands that modify the warehouse are idempotent, so a scheduler can safely retry them.
"""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from batchstar.functions.parsing import ISO_DATE
from batchstar.identity.merges import merge_members, merge_patients
from batchstar.plans import bronze, exports, facts, gold, patients, retention, silver
from batchstar.plans.backfill import backfill
from batchstar.plans.daily import DailyLoad
from batchstar.plans.gate import Gate
from batchstar.plans.release import export_anonymised_stays
from batchstar.plans.setup import set_up
from batchstar.quality.backlog import check_load_status
from batchstar.registry import QUERIES, STREAMS
from batchstar.reports import dashboard
from batchstar.schemas import (
    DAILY_SUMMARY,
    DIM_DATE,
    DIM_DISEASE,
    DIM_HOSPITAL,
    DIM_PATIENT,
    FACT_TREATMENT,
    GOLD_TABLES,
    PATIENT_CLEAN,
    PATIENT_FEED,
    PATIENT_RAW,
    WAREHOUSE_TABLES,
)
from batchstar.session import session_builder
from batchstar.sources.feed import DETECT, FeedError, read_feeds, write_feed
from batchstar.sources.folder import stream_table
from batchstar.sources.synthetic import synthetic_feed
from batchstar.sources.warehouse import LayoutError, Warehouse
from batchstar.streaming.facts import retry_parked

Command = Callable[[Warehouse, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("batchstar").setLevel(logging.INFO)
    spark = session_builder(f"batchstar {args.command}").getOrCreate()
    try:
        args.handle(Warehouse(spark, args.warehouse, args.prefix), args)
    except (FeedError, gold.LateBatchError, LayoutError) as error:
        raise SystemExit(f"batchstar: {error}") from error


def _cmd_generate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write a synthetic CSV feed to a new folder."""
    write_feed(
        synthetic_feed(warehouse.spark, args.date, args.records, args.seed), args.feed
    )


def _cmd_setup(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create any missing layers, tables and columns."""
    set_up(warehouse, args.take_over)


def _cmd_run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load CSV feeds through bronze, silver and gold."""
    load = DailyLoad(
        warehouse,
        retries=args.retries,
        retry_delay=args.retry_delay,
        allow_late=args.allow_late,
        date_format=args.date_format,
        gate=Gate() if args.gate else None,
        on_step=_print_step,
    )
    load.catch_up(_resolve_feed_paths(args))


def _cmd_bronze(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load CSV feeds into bronze only."""
    records = read_feeds(warehouse.spark, _resolve_feed_paths(args), args.date_format)
    rows = bronze.load_bronze(
        warehouse, records, *args.dates, clear_if_empty=args.clear_if_empty
    )
    _print_step("bronze", rows)


def _cmd_silver(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Clean bronze batches and load them into silver."""
    _print_step("silver", silver.build_silver(warehouse, *args.dates))


def _cmd_gold(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load silver batches into the star schema and the daily summary."""
    gold.build_gold(
        warehouse, *args.dates, allow_late=args.allow_late, on_step=_print_step
    )


def _cmd_quarantine(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Quarantine bronze rows rejected from silver, with the rejection reason."""
    warehouse.ensure(PATIENT_RAW)
    batches = warehouse.read_partitions(PATIENT_RAW, args.dates)
    _print_step("quarantine", silver.quarantine_rejects(warehouse, batches))


def _cmd_backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Discard silver and gold and rebuild them from bronze."""
    backfill(warehouse, _print_step)


def _cmd_rollback(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Roll back the latest batch dates in gold."""
    gold.roll_back(warehouse, *args.dates)


def _cmd_repair(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Repair the SCD2 patient history, correct fact foreign keys and delete duplicate facts."""
    _print_step("patient_versions", patients.repair_patients(warehouse))
    _print_step("misbound_facts", facts.rebind_facts(warehouse).count())
    _print_step("surplus_facts", facts.remove_surplus_facts(warehouse).count())


def _cmd_merge_patients(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge duplicate patient ids across facts and patient versions."""
    _print_step("retired_ids", merge_patients(warehouse))


def _cmd_merge_members(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge hospital and disease members whose names differ by case or a typo."""
    _print_step(
        "removed_members",
        merge_members(warehouse).where("member_sk <> kept_sk").count(),
    )


def _cmd_purge(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Permanently delete patients with no activity within the retention period."""
    for table, rows in retention.purge_patients(
        warehouse, args.as_of, args.days
    ).deleted.items():
        _print_step(table, rows)


def _cmd_check(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the load status for a date and any batches that are incomplete, stale or follow a gap."""
    warehouse.ensure(PATIENT_FEED, *WAREHOUSE_TABLES)
    backlog, message = check_load_status(warehouse.read, args.date)
    print(message)
    for batch in backlog.where(
        "reached <> 'summary' OR stale OR missed_days > 0"
    ).collect():
        print(", ".join(f"{name}: {value}" for name, value in batch.asDict().items()))


def _cmd_alert(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the stakeholder alert for a date, or nothing if it has no complete summary."""
    warehouse.ensure(DAILY_SUMMARY)
    alert = dashboard.build_summary_alerts(
        warehouse.read(DAILY_SUMMARY), args.date
    ).first()
    if alert and alert.message:
        print(alert.message)


def _cmd_dashboard(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish the four dashboard tables."""
    star_tables = (FACT_TREATMENT, DIM_HOSPITAL, DIM_DISEASE, DIM_DATE)
    warehouse.ensure(*star_tables)
    dashboard.refresh_dashboard(
        warehouse, *map(warehouse.read, star_tables), batch_date=args.date
    )


def _cmd_export_star(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the star schema as one denormalised Parquet table."""
    warehouse.ensure(*GOLD_TABLES)
    exports.export_star(
        warehouse.read(FACT_TREATMENT), warehouse.read, args.destination
    )


def _cmd_export_feed(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export silver as CSV files in the feed layout."""
    warehouse.ensure(PATIENT_CLEAN)
    exports.export_feed(warehouse.read(PATIENT_CLEAN), args.destination)


def _cmd_release(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export stays pseudonymised with the RELEASE_SECRET environment variable."""
    if not (secret := os.environ.get("RELEASE_SECRET")):
        raise SystemExit("batchstar: set RELEASE_SECRET")
    warehouse.ensure(FACT_TREATMENT, DIM_PATIENT)
    star_dfs = warehouse.read(FACT_TREATMENT), warehouse.read(DIM_PATIENT)
    for outcome, stay_count in export_anonymised_stays(
        *star_dfs, args.destination, secret, args.min_patients
    ).items():
        _print_step(outcome, stay_count)


def _cmd_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Start or resume a stream."""
    source, start_stream = STREAMS[args.name]
    stream_df = stream_table(warehouse.spark, args.source, source)
    start_stream(warehouse, stream_df, args.every).awaitTermination()


def _cmd_retry_parked(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Retry dimension lookups for rows that the fact stream could not resolve."""
    retry_parked(warehouse)


def _cmd_query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a report, audit, model or dry run without modifying the warehouse."""
    result = QUERIES[args.name](warehouse.spark, warehouse.root)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _resolve_feed_paths(args: argparse.Namespace) -> dict[date, str]:
    return {day: args.feed.replace("{date}", day.isoformat()) for day in args.dates}


def _print_step(step: str, rows: int) -> None:
    print(f"{step}: {rows} rows", flush=True)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="batchstar", description=__doc__)
    parser.add_argument(
        "-w", "--warehouse", default="warehouse", help="the folder of the tables"
    )
    parser.add_argument(
        "--prefix", default="", help="put before the names of the databases"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> None:
        help_options = {"help": handler.__doc__, "description": handler.__doc__}
        subparsers.add_parser(name, parents=parents, **help_options).set_defaults(
            handle=handler
        )

    def make_arg(
        name: str, help_text: str, **options: object
    ) -> argparse.ArgumentParser:
        parent_parser = argparse.ArgumentParser(add_help=False)
        parent_parser.add_argument(name, help=help_text, **options)
        return parent_parser

    def make_flag(name: str, help_text: str) -> argparse.ArgumentParser:
        return make_arg(name, help_text, action="store_true")

    iso_date = date.fromisoformat
    dates = make_arg(
        "dates", "run dates as YYYY-MM-DD", nargs="+", type=iso_date, metavar="DATE"
    )
    feed = make_arg(
        "--feed", "a CSV file or folder; {date} stands for the run date", required=True
    )
    allow_late = make_flag(
        "--allow-late", "accept a date that is older than the patient history"
    )
    date_format = make_arg(
        "--date-format", f"such as dd/MM/yyyy, or {DETECT}", default=ISO_DATE
    )
    run_date = make_arg(
        "date", "default: today", nargs="?", type=iso_date, default=date.today()
    )
    destination = make_arg("destination", "the folder to export into")

    add_command(
        "generate",
        _cmd_generate,
        make_arg("feed", "the folder to create"),
        make_arg(
            "--date", "the last day of the stays", type=iso_date, default=date.today()
        ),
        make_arg("--records", "how many patients", type=int, default=1000),
        make_arg("--seed", "another seed gives other patients", type=int, default=0),
    )
    add_command(
        "setup",
        _cmd_setup,
        make_arg("--take-over", "a folder of existing tables to start from"),
    )
    add_command(
        "run",
        _cmd_run,
        dates,
        feed,
        date_format,
        allow_late,
        make_flag("--gate", "refuse a feed that is unusable or far shorter than usual"),
        make_arg(
            "--retries", "further attempts at a layer that fails", type=int, default=0
        ),
        make_arg("--retry-delay", "seconds between attempts", type=float, default=300),
    )
    clear_if_empty = make_flag("--clear-if-empty", "let an empty feed empty its date")
    add_command("bronze", _cmd_bronze, dates, feed, date_format, clear_if_empty)
    add_command("silver", _cmd_silver, dates)
    add_command("gold", _cmd_gold, dates, allow_late)
    add_command("quarantine", _cmd_quarantine, dates)
    add_command("backfill", _cmd_backfill)
    add_command("rollback", _cmd_rollback, dates)
    add_command("repair", _cmd_repair)
    add_command("merge-patients", _cmd_merge_patients)
    add_command("merge-members", _cmd_merge_members)
    add_command(
        "purge",
        _cmd_purge,
        make_arg("--as-of", "default: the newest date in the warehouse", type=iso_date),
        make_arg(
            "--days", "the retention period", type=int, default=retention.RETENTION_DAYS
        ),
    )
    add_command("alert", _cmd_alert, run_date)
    add_command("check", _cmd_check, run_date)
    add_command(
        "dashboard",
        _cmd_dashboard,
        make_arg("--date", "default: the newest batch", type=iso_date),
    )
    add_command("export-star", _cmd_export_star, destination)
    add_command("export-feed", _cmd_export_feed, destination)
    min_patients = make_arg(
        "--min-patients", "the fewest who must look alike", type=int, default=5
    )
    add_command("release", _cmd_release, destination, min_patients)
    add_command(
        "stream",
        _cmd_stream,
        make_arg("name", "what the stream keeps up to date", choices=list(STREAMS)),
        make_arg("source", "the folder that holds the table to follow"),
        make_arg("--every", 'keep running at an interval such as "10 minutes"'),
    )
    add_command("retry-parked", _cmd_retry_parked)
    add_command(
        "query",
        _cmd_query,
        make_arg(
            "name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="NAME"
        ),
        make_arg("--output", "write the whole result as Parquet into this new folder"),
        make_arg("--show", "how many rows to print otherwise", type=int, default=20),
    )
    return parser
