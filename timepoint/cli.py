"""Copy, build, test, stream and analyse an archive of transit feeds."""

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from timepoint.catalog.feeds import list_agencies
from timepoint.enrichment.linked_tables import publish_tables
from timepoint.incremental.ledger import Delivery
from timepoint.incremental.locations import LocationsTable
from timepoint.incremental.repeats import deduplicate_partitions
from timepoint.incremental.summary import FeedSummaryTable
from timepoint.plans.build import (
    DEFAULT_WAREHOUSE,
    MODELS,
    build_models,
    describe_models,
)
from timepoint.plans.data_tests import DECLARED_TESTS, run_data_tests
from timepoint.registry import all_queries
from timepoint.schemas import FEED_TYPES, VEHICLE_POSITIONS
from timepoint.session import materialize, open_session, qualify_path
from timepoint.sources import files
from timepoint.sources.inventory import INVENTORY_FILE, read_inventory
from timepoint.streaming import alerts, delays, models, sessions, vehicles
from timepoint.sync import jobs
from timepoint.sync.copier import count_statuses
from timepoint.sync.serving import process_requests
from timepoint.sync.transports import ArchiveSource

Arguments = argparse.Namespace

STREAMING_TABLES = {
    "locations": models.Locations,
    "feed_summary": models.FeedSummary,
    "vehicle_activity": models.VehicleActivity,
    "latest_vehicle_state": vehicles.LatestVehicleState,
    "vehicle_sessions": sessions.VehicleSessions,
    "late_trip_episodes": delays.LateTripEpisodes,
    "alert_board": alerts.AlertBoard,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a data test fails and 2 if a request is refused."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("timepoint").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except jobs.RefusedRequest as refusal:
        print(refusal, file=sys.stderr)
        return 2


def agencies(args: Arguments) -> None:
    """List the source's agencies and systems."""
    _write_or_show(list_agencies(_load_inventory(args, args.source)), args)


def sync(args: Arguments) -> None:
    """Copy all feeds of an agency or system into the archive."""
    source = ArchiveSource(args.source)
    inventory = _load_inventory(args, args.source)
    request = jobs.build_agency_request(
        inventory, args.agency, args.date, args.all_dates
    )
    report = process_requests(
        source, request, inventory, args.archive, jobs.log_estimates
    )
    _archive_inventory(args)
    _write_or_show(report.drop("request_id"), args)


def serve(args: Arguments) -> None:
    """Work through a table of agency requests, copying each partition once."""
    source = ArchiveSource(args.source)
    inventory = _load_inventory(args, args.source)
    queue = open_session().read.parquet(args.requests)
    report = process_requests(
        source,
        queue,
        inventory,
        args.archive,
        lambda sizes: sizes.show(args.show, False),
    )
    _archive_inventory(args)
    _write_or_show(report, args)


def sync_feed(args: Arguments) -> None:
    """Copy a range of days of one feed into the archive."""
    feed = (
        args.feed_type,
        args.start_date,
        args.end_date,
        args.feed_url,
        args.feed_base64,
    )
    report = jobs.sync_feed(
        open_session(), ArchiveSource(args.source), *feed, destination=args.archive
    )
    _write_or_show(count_statuses(report), args)


def sync_day(args: Arguments) -> None:
    """Copy one day of every current feed, build on it, and report per agency."""
    source = ArchiveSource(args.source)
    inventory = _load_inventory(args, args.source)
    report = jobs.sync_and_build_day(source, inventory, args.date, args.archive)
    _archive_inventory(args)
    _write_or_show(report, args)


def build(args: Arguments) -> None:
    """Build the models, and describe them or answer SQL over them."""
    spark = open_session()
    build_models(
        spark,
        args.archive,
        args.inventory,
        args.warehouse,
        args.select,
        args.service_days,
    )
    _write_or_show(
        spark.sql(args.sql) if args.sql else describe_models(spark, args.select), args
    )


def test(args: Arguments) -> int:
    """Run the declared tests of the location models."""
    spark = open_session()
    tested = [declared.model for declared in DECLARED_TESTS]
    build_models(spark, args.archive, warehouse=args.warehouse, select=tested)
    outcomes = materialize(run_data_tests(spark.table))
    _write_or_show(outcomes, args)
    return 0 if outcomes.filter("NOT passed").isEmpty() else 1


def publish(args: Arguments) -> None:
    """Store the completed locations with their trips, stop visits and vehicles, and check their links."""
    _write_or_show(
        publish_tables(
            open_session(), args.archive, args.timetable or args.archive, args.warehouse
        ),
        args,
    )


def refresh(args: Arguments) -> None:
    """Merge the archive's new partitions into the stored locations and feed summary."""
    spark = open_session()
    positions = Delivery.of_archive(spark, args.archive, VEHICLE_POSITIONS, args.since)
    LocationsTable(spark, f"{args.warehouse}/locations").merge(positions)
    summary = FeedSummaryTable(spark, f"{args.warehouse}/feed_summary")
    _write_or_show(
        summary.changes(summary.refresh(positions)).filter("refresh_action != 'kept'"),
        args,
    )


def compact(args: Arguments) -> None:
    """Remove exactly repeated rows from the archive in place."""
    _write_or_show(
        deduplicate_partitions(open_session(), args.archive, args.feed_type).filter(
            "rewritten"
        ),
        args,
    )


def stream(args: Arguments) -> None:
    """Keep a live table up to date with the files that arrive in the archive."""
    spark = open_session()
    path = f"{args.warehouse}/live_{args.table}"
    if args.table in FEED_TYPES:
        table = models.StagedFeed(spark, path, args.table)
    elif args.table == "delays_at_stops":
        table = delays.DelaysAtStops(spark, path, _load_inventory(args, args.archive))
    else:
        table = STREAMING_TABLES[args.table](spark, path)
    table.start(args.archive, args.every, args.files_per_batch).awaitTermination()


def queries(args: Arguments) -> None:
    """List the queries that `run` knows."""
    for name, query in all_queries().items():
        print(f"{name:38}{inspect.getdoc(query).splitlines()[0]}")


def run(args: Arguments) -> None:
    """Run one query on an archive or extract."""
    _write_or_show(all_queries()[args.query](open_session(), args.archive), args)


def _load_inventory(args: Arguments, root: str) -> DataFrame:
    return read_inventory(open_session(), args.inventory or f"{root}/{INVENTORY_FILE}")


def _archive_inventory(args: Arguments) -> None:
    """Put the source's own inventory in the archive, where later commands look for it."""
    if not args.inventory:
        ours, theirs = (
            f"{qualify_path(open_session(), root)}/{INVENTORY_FILE}"
            for root in (args.archive, args.source)
        )
        files.write_text(ours, files.read_text(theirs))


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="timepoint", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    day = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
    shared = {
        "--source": {
            "required": True,
            "help": "path or web address of the archive to copy from",
        },
        "--archive": {
            "default": jobs.DEFAULT_DESTINATION,
            "help": "your archive (default: %(default)s)",
        },
        "--inventory": {
            "help": f"path or web address of the inventory (default: the archive's {INVENTORY_FILE})"
        },
        "--warehouse": {
            "default": DEFAULT_WAREHOUSE,
            "help": "folder of stored tables (default: %(default)s)",
        },
        "--feed-type": {"required": True, "choices": FEED_TYPES},
        "--output": {
            "help": "write the whole result to this new Parquet folder instead of showing it"
        },
        "--show": {
            "type": int,
            "default": 200,
            "help": "rows to show (default: %(default)s)",
        },
    }

    def add(
        command: Callable, *options: str, has_result: bool = True
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in (*options, "--output", "--show") if has_result else options:
            subparser.add_argument(option, **shared[option])
        return subparser

    add(agencies, "--source", "--inventory")

    options = add(sync, "--source", "--inventory", "--archive")
    options.add_argument(
        "--agency", help="agency or agency/system (default: the inventory's first)"
    )
    dates = options.add_mutually_exclusive_group()
    dates.add_argument("--date", help="default: the last day covered", **day)
    dates.add_argument("--all-dates", action="store_true")

    options = add(serve, "--source", "--inventory", "--archive")
    options.add_argument(
        "requests",
        help="Parquet table of request_id, selector, start_date and end_date",
    )

    options = add(sync_feed, "--source", "--archive", "--feed-type")
    feed = options.add_mutually_exclusive_group(required=True)
    feed.add_argument("--feed-url")
    feed.add_argument("--feed-base64")
    options.add_argument("--start-date", required=True, **day)
    options.add_argument("--end-date", required=True, **day)

    add(sync_day, "--source", "--inventory", "--archive").add_argument(
        "--date", required=True, **day
    )

    options = add(build, "--archive", "--inventory", "--warehouse")
    options.add_argument(
        "--select", nargs="+", choices=MODELS, default=MODELS, metavar="MODEL"
    )
    options.add_argument(
        "--service-days",
        nargs=2,
        help="only positions of these first and last dates",
        **day,
    )
    options.add_argument("--sql", help="a query over the built models")

    add(test, "--archive", "--warehouse")
    add(publish, "--archive", "--warehouse").add_argument(
        "--timetable", help="its folder (default: the archive)"
    )
    add(compact, "--archive", "--feed-type")

    options = add(refresh, "--archive", "--warehouse")
    options.add_argument(
        "--since",
        default=dt.date.min,
        help="look for new partitions only from this day",
        **day,
    )

    options = add(stream, "--archive", "--inventory", "--warehouse", has_result=False)
    options.add_argument(
        "table", choices=[*FEED_TYPES, *STREAMING_TABLES, "delays_at_stops"]
    )
    options.add_argument(
        "--every", help='keep running, e.g. "5 minutes" (default: catch up and stop)'
    )
    options.add_argument("--files-per-batch", type=int)

    add(queries, has_result=False)
    add(run, "--archive").add_argument("query", choices=all_queries(), metavar="QUERY")
    return parser
