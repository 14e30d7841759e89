"""Sync a shop's order-line fact table and product catalogue, and run related reports, audits and models."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tradeloom.database import Database
from tradeloom.plans.feeds import get_change_feeds
from tradeloom.plans.rules import DEFAULT_RULES, ShopRules
from tradeloom.session import build_session
from tradeloom.sources.database import DatabaseReader
from tradeloom.sources.schemas import CHANGE_FEED_TABLES
from tradeloom.sources.shop import open_validated_shop
from tradeloom.sources.snapshot import land_snapshot, open_snapshot, snapshot_manifest
from tradeloom.streaming.orders import (
    ChangeLanding,
    OrderLineSync,
    OverdueDispatches,
    StatusCounts,
)
from tradeloom.streaming.payments import CartPaymentMatch, RetryBursts
from tradeloom.streaming.totals import CurrentPrices, DiscountTotals, HourlyPayments
from tradeloom.sync.database_warehouse import DatabaseWarehouse
from tradeloom.sync.jobs import (
    refresh_dimensions,
    reprocess_quarantine,
    reload_orders,
    sync_all,
    sync_feeds,
)
from tradeloom.sync.live import sync_all_from_database
from tradeloom.sync.log import SUCCESS, get_sync_state
from tradeloom.sync.policy import DEFAULT_POLICY, SyncPolicy
from tradeloom.sync.warehouse import (
    ORDER_MONTH_PARTITIONING,
    ORDERS,
    FileWarehouse,
    Warehouse,
)

QUERY_PACKAGES = (
    *("sync", "streaming", "audits", "reports", "mining", "models"),
    *("plans", "sources", "sinks", "operators", "functions"),
)

STREAM_JOBS = {
    "order-lines": OrderLineSync,
    "change-landing": ChangeLanding,
    "status-counts": StatusCounts,
    "overdue-dispatches": OverdueDispatches,
    "current-prices": CurrentPrices,
    "discount-totals": DiscountTotals,
    "hourly-payments": HourlyPayments,
    "retry-bursts": RetryBursts,
    "cart-payment-match": CartPaymentMatch,
}

_POLICY_CHOICES = ("mark_from", "after_failure", "on_null_key", "replace", "watch")
_SOURCE_FOLDER = {"metavar": "FOLDER", "help": "the source tables as Parquet"}
_DATABASE_FILE = {
    "metavar": "FILE",
    "type": Database.from_file,
    "help": "a database's connection settings",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tradeloom").setLevel(logging.INFO)
    parser = _build_parser()
    try:
        args = parser.parse_args(argv)
        return args.command(args) or 0
    except FileNotFoundError as exc:
        parser.error(str(exc))


def package_queries(
    package: str,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = import_module(f"tradeloom.{package}.queries")
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradeloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    sync_parser = add_command("sync", _sync)
    source_group = sync_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", **_SOURCE_FOLDER)
    source_group.add_argument(
        "--source-snapshot", metavar="FOLDER", help="the latest snapshot in this folder"
    )
    source_group.add_argument("--source-database", **_DATABASE_FILE)
    _add_warehouse_options(sync_parser)
    _add_policy_options(sync_parser)

    reload_parser = add_command("reload", _reload)
    reload_parser.add_argument("--source", required=True, **_SOURCE_FOLDER)
    selection_group = reload_parser.add_mutually_exclusive_group(required=True)
    selection_group.add_argument(
        "--orders", metavar="FOLDER", help="Parquet with a column order_id"
    )
    selection_group.add_argument(
        "--quarantined", action="store_true", help="the orders in the quarantine"
    )
    changed_help = "the orders that these tables' change feeds touch; without a table, those of all feeds"
    selection_group.add_argument(
        "--changed", nargs="*", choices=CHANGE_FEED_TABLES, help=changed_help
    )
    changed_lines_kwargs = {
        "dest": "changed",
        "action": "store_const",
        "const": ["line_item"],
    }
    selection_group.add_argument(
        "--changed-lines",
        **changed_lines_kwargs,
        help="the same as --changed line_item",
    )
    _add_warehouse_options(reload_parser)

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument("--source", required=True, **_SOURCE_FOLDER)
    _add_warehouse_options(refresh_parser)

    add_command("compact", _compact).add_argument(
        "--target", metavar="FOLDER", required=True, help="the warehouse"
    )

    _add_warehouse_options(add_command("state", _state))

    snapshot_parser = add_command("snapshot", _snapshot)
    snapshot_parser.add_argument("--source", required=True, **_SOURCE_FOLDER)
    snapshot_parser.add_argument(
        "--target", metavar="FOLDER", required=True, help="where the snapshots are kept"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("--source", required=True, **_SOURCE_FOLDER)
    stream_parser.add_argument(
        "--target",
        metavar="FOLDER",
        required=True,
        help="the job's results and progress",
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, catch up and stop",
    )

    for command_parser in (sync_parser, reload_parser, stream_parser):
        command_parser.add_argument(
            "--zone",
            default=DEFAULT_RULES.zone,
            help="the zone of dispatch and delivery dates",
        )

    run_parser = add_command("run", _run)
    run_parser.add_argument("query", type=_query, help="a name from the list")
    run_parser.add_argument("--source", required=True, **_SOURCE_FOLDER)
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result; without it, show some rows",
    )

    add_command("list", _list)
    return parser


def _add_warehouse_options(parser: argparse.ArgumentParser) -> None:
    target_help = (
        "staging and quarantine; also tables and log, unless there is a target database"
    )
    parser.add_argument("--target", metavar="FOLDER", required=True, help=target_help)
    layout_group = parser.add_mutually_exclusive_group()
    layout_group.add_argument("--target-database", **_DATABASE_FILE)
    layout_group.add_argument(
        "--by-month",
        action="store_true",
        help="give a new order table one folder per month",
    )


def _add_policy_options(parser: argparse.ArgumentParser) -> None:
    for name in _POLICY_CHOICES:
        default = getattr(DEFAULT_POLICY, name)
        flag = f"--{name.replace('_', '-')}"
        enum_type = type(default)
        parser.add_argument(
            flag,
            type=enum_type,
            choices=enum_type,
            default=default,
            help=f"{enum_type.__doc__} Default: {default}.",
        )
    parser.add_argument(
        "--lookback-hours",
        type=float,
        default=0,
        help="start this long before the mark",
    )


def _sync(args: argparse.Namespace) -> int:
    """Sync orders, then products. Exits with 1 if either fails."""
    policy_kwargs = {name: getattr(args, name) for name in _POLICY_CHOICES}
    policy = SyncPolicy(**policy_kwargs, lookback=timedelta(hours=args.lookback_hours))
    spark = build_session()
    target = _open_warehouse(args)
    rules = ShopRules(zone=args.zone)
    if args.source_database:
        return _report_runs(
            sync_all_from_database(
                DatabaseReader(spark, args.source_database), target, policy, rules
            )
        )
    shop = (
        open_validated_shop(spark, args.source)
        if args.source
        else open_snapshot(spark, args.source_snapshot)
    )
    return _report_runs(sync_all(shop, target, policy, rules))


def _reload(args: argparse.Namespace) -> int:
    """Reload the selected orders into the target, even if unchanged. Exits with 1 on failure."""
    spark = build_session()
    shop = open_validated_shop(spark, args.source)
    target = _open_warehouse(args)
    rules = ShopRules(zone=args.zone)
    if args.quarantined:
        run = reprocess_quarantine(shop, target, rules)
    elif args.changed is not None:
        run = sync_feeds(
            shop,
            get_change_feeds(shop, args.changed or CHANGE_FEED_TABLES),
            target,
            rules,
        )
    else:
        run = reload_orders(shop, target, spark.read.parquet(args.orders), rules=rules)
    return 0 if run.status == SUCCESS else 1


def _refresh(args: argparse.Namespace) -> int:
    """Apply retailer, distributor and style dimension changes to the stored orders. Exits with 1 on failure."""
    shop = open_validated_shop(build_session(), args.source)
    return (
        0
        if refresh_dimensions(
            shop, shop["dimension_change"], _open_warehouse(args)
        ).status
        == SUCCESS
        else 1
    )


def _compact(args: argparse.Namespace) -> None:
    """Compact the order table to speed up reads until the next sync."""
    FileWarehouse(build_session(), args.target).tables[ORDERS].compact()


def _snapshot(args: argparse.Namespace) -> None:
    """Write a validated snapshot of the source tables for syncs that need stable input, and show its manifest."""
    spark = build_session()
    land_snapshot(spark, open_validated_shop(spark, args.source), args.target)
    snapshot_manifest(spark, args.target).show()


def _state(args: argparse.Namespace) -> int:
    """Show each table's latest sync. Exits with 1 if any failed or nothing has been synced."""
    return _report_runs(get_sync_state(_open_warehouse(args).history()))


def _stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAM_JOBS[args.job](
        build_session(), args.source, args.target, ShopRules(zone=args.zone)
    )
    job.start(args.every).awaitTermination()


def _run(args: argparse.Namespace) -> None:
    """Run a report, audit, model or other query on a source directory."""
    result_df = args.query(build_session(), args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _list(_: argparse.Namespace) -> None:
    """List the available queries."""
    for package in QUERY_PACKAGES:
        print(package)
        for name, query in package_queries(package).items():
            print(f"  {name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    for queries in map(package_queries, QUERY_PACKAGES):
        if name in queries:
            return queries[name]
    raise argparse.ArgumentTypeError(f"there is no query called {name}")


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    if args.target_database:
        return DatabaseWarehouse(build_session(), args.target, args.target_database)
    return FileWarehouse(
        build_session(),
        args.target,
        ORDER_MONTH_PARTITIONING if args.by_month else None,
    )


def _report_runs(state_df: DataFrame) -> int:
    runs = sorted(state_df.collect())
    for run in runs:
        outcome = run.error.splitlines()[0] if run.error else f"{run.rows_synced} rows"
        print(f"{run.table_name}: {run.status} at {run.last_sync_at}, {outcome}")
    if not runs:
        print("nothing has been synced to this target")
    return 0 if {run.status for run in runs} == {SUCCESS} else 1
