"""The command line: ``python -m airledger COMMAND``, or ``spark-submit airledger/__main__.py COMMAND``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from airledger.models import arrival_delay, on_time
from airledger.models.additive import AdditiveModel
from airledger.plans import backfill as backfills
from airledger.plans import landing, serving
from airledger.plans import refresh as refreshes
from airledger.plans.corrections import CurrentFlightsTable
from airledger.plans.incremental import RouteTotals
from airledger.plans.ingestion import IngestionStore
from airledger.plans.publishing import Destination, register_active_pair
from airledger.plans.queries import TRIAL_DATABASE
from airledger.quality import files, records
from airledger.rules import ON_TIME_MINUTES, Rules
from airledger.session import create_cluster_session
from airledger.sources.catalog import DATABASE, CatalogError
from airledger.sources.csv_files import RawFeed, list_delivered_files, read_file_lines
from airledger.sources.listing import InputError
from airledger.sources.parquet import write_table
from airledger.sources.period_table import list_superseded_folders
from airledger.sources.tables import read_flights, read_lookups, read_table
from airledger.streaming import announcements, arrival, bursts, flights
from airledger.streaming.jobs import StreamJob, read_table_stream

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans",
    "steps",
    "quality",
    "reports",
    "network",
    "timetable",
    "estimates",
    "models",
)
_MODELS = {"on-time": on_time, "arrival-delay": arrival_delay}
# Each stream's function to start it and to read its table, and the landed tables that it watches.
_STREAMS = {
    "route-summary": (
        flights.start_route_summary,
        flights.read_route_summary,
        ["flights"],
    ),
    "named-flights": (
        flights.start_named_flights,
        flights.read_named_flights,
        ["flights"],
    ),
    "drop-resends": (
        flights.start_first_sightings,
        flights.read_first_sightings,
        ["flights"],
    ),
    "airport-alerts": (
        flights.start_airport_alerts,
        flights.read_airport_alerts,
        ["flights"],
    ),
    "upload-bursts": (bursts.start_bursts, bursts.read_bursts, ["upload_events"]),
    "unannounced": (
        announcements.start_unannounced,
        announcements.read_unannounced,
        ["flights", "upload_events"],
    ),
}


def discover_queries() -> dict[str, Query]:
    """Every query that runs over a folder of landed tables, by its function's name."""
    modules = (
        importlib.import_module(f"airledger.{package}.queries")
        for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild and publish both tables from all delivered CSV files."""
    refreshes.refresh(spark, _build_raw_feed(args), _destination(args), _rules(args))


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take in the CSV files that are new, publish the months that they touch, and report on those."""
    return IngestionStore(spark, args.store, _rules(args)).run(
        _build_raw_feed(args), _destination(args)
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh both tables whenever new CSV files land."""
    start = arrival.rebuild_on_arrival if args.rebuild else arrival.refresh_on_arrival
    start(
        spark,
        _build_raw_feed(args),
        _destination(args),
        StreamJob(args.job, args.interval),
        _rules(args),
    ).awaitTermination()


def check_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report each delivered CSV file's missing columns and ragged records."""
    return files.validate_files(
        read_file_lines(spark, list_delivered_files(spark, args.raw)), "source_file"
    )


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new CSV files to the landed tables, for the commands that read those."""
    landing.land(spark, _build_raw_feed(args), args.tables)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the landed deliveries that are new to the stored totals, and publish both tables."""
    route_totals = RouteTotals(spark, args.store, _rules(args))
    route_totals.add_landed(args.tables)
    route_totals.publish(read_lookups(spark, args.tables), _destination(args))


def backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild a range of months of the stored summary, or all of it."""
    table = backfills.get_summary_table(spark, args.store)
    if args.months:
        backfills.backfill(
            _read_raw_flights(spark, args), table, *args.months, _rules(args)
        )
    else:
        backfills.overwrite_summary(_read_raw_flights(spark, args), table, _rules(args))
    return table.read()


def upsert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert the landed deliveries that are new into the stored table of current flights."""
    current = CurrentFlightsTable(spark, args.store)
    current.upsert_landed(args.tables)
    return current.read()


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a stored table no longer uses, one per line, for a retention job to expire."""
    for folder in list_superseded_folders(spark, args.store):
        print(folder)


def quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split the landed flights into accepted and quarantined rows, in a new store."""
    return records.quarantine(_read_raw_flights(spark, args), args.store).quarantined


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on landed tables, which are folders that Parquet files appear in."""
    start, read, tables = _STREAMS[args.name]
    inputs = [
        read_table_stream(spark, args.tables, table, args.files_per_batch)
        for table in tables
    ]
    if start is flights.start_named_flights:
        inputs.append(read_lookups(spark, args.tables))
    job = StreamJob(args.job, args.interval)
    start(*inputs, job).awaitTermination()
    return read(spark, job)


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL that reads the published tables by name."""
    register_active_pair(spark, _destination(args))
    return serving.run_query(spark, args.text, args.database)


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard's data sets, taken from the published tables, to a new store."""
    register_active_pair(spark, _destination(args))
    serving.write_dashboard_extracts(spark, args.store, args.database)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model to the landed flights, and keep it in a new store."""
    _MODELS[args.name].train(read_flights(spark, args.tables), args.store)


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict the landed flights with a stored model."""
    return _MODELS[args.name].score(
        AdditiveModel.load(spark, args.store), read_flights(spark, args.tables)
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run an audit, a report or a model over the landed tables."""
    run = discover_queries()[args.name]
    apart = (
        {"database": TRIAL_DATABASE}
        if "database" in inspect.signature(run).parameters
        else {}
    )
    return run(spark, args.tables, **apart)


def main(argv: Sequence[str] | None = None) -> None:
    """Runs one command. One that has a result shows its first rows, or writes it to ``--out``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.run(create_cluster_session(), args)
        if result is not None and args.out:
            write_table(result, args.out)
        elif result is not None:
            result.show(truncate=False)
    except (
        AnalysisException,
        CatalogError,
        FileExistsError,
        FileNotFoundError,
        InputError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    raw, feed, gold, rules, tables, store, job, out = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    raw.add_argument("--raw", required=True, help="the folder of delivered CSV files")
    for lookup in ("origin", "dest", "carrier"):
        feed.add_argument(
            f"--{lookup}-lookup",
            required=True,
            help=f"the CSV file that names {lookup} codes",
        )
    feed.add_argument(
        "--uniform",
        action="store_true",
        help="all files share a header: a full refresh saves a pass",
    )
    gold.add_argument(
        "--gold", required=True, help="the folder of the published tables"
    )
    gold.add_argument(
        "--database",
        default=DATABASE,
        help="their catalog database (default: %(default)s)",
    )
    gold.add_argument(
        "--in-place",
        action="store_true",
        help="keep no standby pair for readers during the writes",
    )
    gold.add_argument(
        "--partition-by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="partition both folders",
    )
    rules.add_argument(
        "--on-time-minutes",
        type=float,
        default=ON_TIME_MINUTES,
        help="default: %(default)s",
    )
    rules.add_argument(
        "--whole-minutes",
        action="store_true",
        help="ignore a delay's fraction when judging it",
    )
    rules.add_argument(
        "--date-format", help="a pattern for dates that are not ISO, such as M/d/yyyy"
    )
    tables.add_argument("--tables", required=True, help="the folder of landed tables")
    store.add_argument(
        "--store", required=True, help="the folder that the command keeps its table in"
    )
    job.add_argument(
        "--job", required=True, help="the folder of the job's checkpoint and table"
    )
    job.add_argument(
        "--interval",
        help="keep running, and look for files this often, such as '1 minute'",
    )
    out.add_argument("--out", help="a new folder to write the result to, as Parquet")

    parser = argparse.ArgumentParser(
        prog="airledger", description="Flight operations analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable, *options: argparse.ArgumentParser, **settings
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        purpose = run.__doc__
        command = commands.add_parser(
            name, parents=options, help=purpose, description=purpose, **settings
        )
        command.set_defaults(run=run)
        return command

    add(refresh, raw, feed, gold, rules)
    add(ingest, raw, feed, store, gold, rules, out)
    add(watch, raw, feed, gold, rules, job).add_argument(
        "--rebuild", action="store_true", help="reread all files"
    )
    add(check_files, raw, out)
    add(land, raw, feed, tables)
    add(merge, tables, store, gold, rules)
    add(backfill, tables, store, rules, out).add_argument(
        "--months", nargs=2, type=_month, metavar="YYYY-MM"
    )
    add(upsert, tables, store, out)
    add(superseded, store)
    add(quarantine, tables, store, out)
    streams = add(stream, tables, job, out)
    streams.add_argument("name", choices=_STREAMS)
    streams.add_argument(
        "--files-per-batch",
        type=int,
        help="take in a backlog this many files at a time",
    )
    add(sql, gold, out).add_argument("text")
    add(dashboard, gold, store)
    add(train, tables, store).add_argument("name", choices=_MODELS)
    add(score, tables, store, out).add_argument("name", choices=_MODELS)
    queries = discover_queries()
    listing = "queries:\n" + "\n".join(
        f"  {name:28}{function.__doc__}" for name, function in queries.items()
    )
    command = add(
        query,
        tables,
        out,
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument("name", choices=queries, metavar="NAME")
    return parser


def _month(text: str) -> int:
    month = datetime.strptime(text, "%Y-%m")
    return month.year * 100 + month.month


def _build_raw_feed(args: argparse.Namespace) -> RawFeed:
    lookups = (args.origin_lookup, args.dest_lookup, args.carrier_lookup)
    return RawFeed(args.raw, *lookups, args.uniform)


def _destination(args: argparse.Namespace) -> Destination:
    return Destination(
        args.gold, args.database, not args.in_place, tuple(args.partition_by)
    )


def _rules(args: argparse.Namespace) -> Rules:
    return Rules(args.on_time_minutes, args.whole_minutes, args.date_format)


def _read_raw_flights(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_table(spark, args.tables, "flights")
