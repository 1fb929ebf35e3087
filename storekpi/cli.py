"""Command-line interface: `python -m storekpi COMMAND --source FOLDER --output FOLDER`."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from inspect import getdoc, signature

from storekpi.catalog import LIVE_TABLES, QUERIES
from storekpi.functions.clock import today
from storekpi.jobs.backfill import WeeklyHistory
from storekpi.jobs.current_orders import CurrentOrders
from storekpi.jobs.exports import (
    export_monthly_report,
    export_monthly_sheet,
    export_weekly_report,
)
from storekpi.jobs.load import LoadedFacts
from storekpi.jobs.order_master import OrderMaster
from storekpi.jobs.refresh import StoredMonthlyReport
from storekpi.jobs.review_history import ReviewHistory
from storekpi.jobs.sales_linkage import SalesLinks
from storekpi.jobs.store_days import StoreDays
from storekpi.rules import DEFAULT_RULES, Rules
from storekpi.session import build_session
from storekpi.sketches.transactions import TransactionSketches
from storekpi.sources.sheets import write_csv_export
from storekpi.sources.warehouse import Warehouse

Command = Callable[[Warehouse, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Cluster settings come from `spark-submit`."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {getdoc(query).splitlines()[0]}")
        return
    open_warehouse = Warehouse.from_catalog if args.catalog else Warehouse.from_folder
    args.run(open_warehouse(build_session(), args.source, args.rules), args)


def _run_weekly_report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the weekly report as CSV."""
    export_weekly_report(warehouse.spark, warehouse, args.output, args.year, args.as_of)


def _run_monthly_report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the monthly report as CSV."""
    export_monthly_report(
        warehouse.spark, warehouse, args.output, args.year, args.as_of
    )


def _run_monthly_sheet(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the monthly report as CSV with a column per month."""
    export_monthly_sheet(warehouse.spark, warehouse, args.output, args.year, args.as_of)


def _run_backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run or resume the weekly report backfill for all years."""
    history = WeeklyHistory(warehouse.spark, args.output, args.as_of)
    history.backfill(warehouse, args.max_years)


def _run_refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Refresh the stored monthly report."""
    report = StoredMonthlyReport(warehouse.spark, args.output)
    report.refresh(warehouse, args.year, args.as_of or today(), args.synced_since)


def _run_load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the fact tables by month and quarantine invalid rows."""
    LoadedFacts(warehouse.spark, args.output).load(warehouse)


def _run_store_days(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build the daily store table, or rebuild one month of it."""
    table = StoreDays(warehouse.spark, args.output)
    if args.month_of:
        table.rebuild_month(warehouse, args.month_of)
    else:
        table.build(warehouse)


def _run_merge_orders(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge a batch of platform orders into the current orders table."""
    batch = warehouse.synced(args.synced_since, args.synced_before).table(
        "platform_orders"
    )
    CurrentOrders(warehouse.spark, args.output).merge(batch, args.batch_id)


def _run_merge_reviews(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge a batch of reviews into the review history table."""
    batch = warehouse.synced(args.synced_since, args.synced_before).table("reviews")
    ReviewHistory(warehouse.spark, args.output, warehouse.rules).merge(batch)


def _run_order_master(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build the order master table, with one row per order."""
    OrderMaster(warehouse.spark, args.output).build(warehouse)


def _run_link_sales(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Link sales without a usable order code to their platform orders."""
    SalesLinks(warehouse.spark, args.output).build(warehouse)


def _run_sketch_transactions(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge transactions into a stored sketch for each store and day."""
    TransactionSketches(warehouse.spark, args.output).add(
        warehouse.synced(args.synced_since)
    )


def _run_live(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stream newly arrived files into a live table."""
    table_cls = LIVE_TABLES[args.name]
    table = table_cls(
        warehouse,
        args.inbox or args.source,
        args.output,
        **_period_options(table_cls, args),
    )
    table.start(args.every).awaitTermination()


def _run_query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a query and write its result to OUTPUT/NAME, which must not already exist."""
    query = QUERIES[args.name]
    defaults = {"as_of": today()} if "as_of" in signature(query).parameters else {}
    result = query(
        warehouse.spark, warehouse, **defaults | _period_options(query, args)
    )
    output_path = f"{args.output}/{args.name}"
    if args.format == "csv":
        write_csv_export(result, output_path)
    else:
        result.write.parquet(output_path)


def _period_options(target: Callable, args: argparse.Namespace) -> dict:
    options = {
        name: value for name in ("year", "as_of") if (value := getattr(args, name))
    }
    for name in options.keys() - signature(target).parameters.keys():
        raise SystemExit(f"{args.name} takes no --{name.replace('_', '-')}")
    return options


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="storekpi", description="Store KPI reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=getdoc(handler), description=getdoc(handler)
        )
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--source", required=True, help="folder with TABLE.parquet for each table"
        )
        sub.add_argument(
            "--catalog", action="store_true", help="the source is a catalog database"
        )
        sub.add_argument(
            "--output", required=True, help="folder to make the job's subfolder in"
        )
        sub.add_argument(
            "--rules", type=Rules.from_toml, default=DEFAULT_RULES, help="TOML file"
        )
        return sub

    def add_period_args(
        sub: argparse.ArgumentParser, year_required: bool
    ) -> argparse.ArgumentParser:
        sub.add_argument(
            "--year", type=int, required=year_required, help="the reporting year"
        )
        sub.add_argument(
            "--as-of", type=date.fromisoformat, help="take periods begun before this"
        )
        return sub

    add_period_args(
        add_command("weekly-report", _run_weekly_report), year_required=True
    )
    add_period_args(
        add_command("monthly-report", _run_monthly_report), year_required=True
    )
    add_period_args(
        add_command("monthly-sheet", _run_monthly_sheet), year_required=True
    )

    backfill = add_command("backfill", _run_backfill)
    backfill.add_argument(
        "--as-of", type=date.fromisoformat, required=True, help="same to resume"
    )
    backfill.add_argument("--max-years", type=int, help="stop after this many years")

    refresh = add_period_args(add_command("refresh", _run_refresh), year_required=True)
    refresh.add_argument(
        "--synced-since",
        type=_parse_timestamp,
        help="only months with rows synced since",
    )

    add_command("load", _run_load)
    add_command("order-master", _run_order_master)
    add_command("link-sales", _run_link_sales)

    sketch = add_command("sketch-transactions", _run_sketch_transactions)
    sketch.add_argument(
        "--synced-since", type=_parse_timestamp, help="only rows that arrived since"
    )

    store_days = add_command("store-days", _run_store_days)
    store_days.add_argument(
        "--month-of", type=date.fromisoformat, help="a day of the one month"
    )

    merge_orders = add_command("merge-orders", _run_merge_orders)
    merge_orders.add_argument(
        "--batch-id", type=int, required=True, help="the same when run again"
    )
    for merge in (merge_orders, add_command("merge-reviews", _run_merge_reviews)):
        merge.add_argument(
            "--synced-since", type=_parse_timestamp, help="first arrival in the batch"
        )
        merge.add_argument(
            "--synced-before",
            type=_parse_timestamp,
            help="first arrival after the batch",
        )

    live = add_period_args(add_command("live", _run_live), year_required=False)
    live.add_argument("name", choices=LIVE_TABLES)
    live.add_argument(
        "--inbox", help="folder where new fact files arrive (default: the source)"
    )
    live.add_argument(
        "--every", help="such as '15 minutes' (default: catch up, then stop)"
    )

    query = add_period_args(add_command("query", _run_query), year_required=False)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    return parser
