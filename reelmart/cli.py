"""Command-line interface with one subcommand per job, for use from a shell or scheduler.

Each command is a function whose keyword-only parameters become CLI options. The exit code is 1 on a failed
check or any error, and 75 if another run holds the warehouse lock.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans import maintenance, rating_totals
from reelmart.plans.extract import Delivery, extract
from reelmart.plans.history import record_history
from reelmart.plans.ingest import CSV_FEEDS, ingest_lines
from reelmart.plans.load import catch_up, load_files
from reelmart.plans.publish import (
    export_mart,
    publish_tables,
    publish_views,
    serve_views,
)
from reelmart.plans.refresh import rebuild, refresh
from reelmart.plans.transform import transform_files
from reelmart.plans.validate import (
    MANUAL_BATCH,
    ValidationFailedError,
    validate_with_retries,
)
from reelmart.queries.catalog import discover_queries
from reelmart.reports import REPORTS
from reelmart.schemas import MOVIE_UPDATES, RAW_CPI, RAW_FEED, RAW_MOVIES, RAW_RATINGS
from reelmart.session import build_session
from reelmart.sources.csv_files import InvalidHeaderError
from reelmart.sources.database import JdbcDatabase
from reelmart.sources.paths import AlreadyLockedError
from reelmart.sources.stand_ins import DEFAULT_MOVIE_COUNT
from reelmart.sources.store import TableStore
from reelmart.sources.tables import SingleBatchSource, ParquetFolder
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.jobs import STREAM_JOBS
from reelmart.streaming.replay import start, read_parquet_stream

log = logging.getLogger(__name__)

EXIT_FAILED = 1
EXIT_TEMPFAIL = 75

OPTION_HELP = {
    "batch": "the batch id",
    "every": "seconds between micro-batches; without it, process what has landed and stop",
    "inbox": "the folder in which Parquet files land",
    "keep": "how many of the latest commits must stay readable",
    "output": "the folder to write Parquet to",
    "pause": "seconds to wait before each retry",
    "processed": "the folder of the processed datasets",
    "raw": "the folder of the raw CSV files",
    "reports": "the folder for the reports; by default, inside the warehouse",
    "retries": "how often to try again after a failed check",
    "schema": "the schema of the catalog in which to create the views; by default, the current one",
    "source": "the folder that holds the input tables as <table>.parquet",
    "stand_in_movies": "how many stand-in movies to use if the source has none",
    "stand_ins": "make up any table that the source lacks; never use this on a warehouse of real data",
    "store": "the folder in which this job keeps its tables and its progress",
    "take_over": "break the lock of a run whose process was killed",
    "views": "copy the results of the dashboard's views instead of the tables",
    "warehouse": "the warehouse folder",
    "work": "the folder for raw files, processed datasets and the run's progress",
}

Command = Callable[..., None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(
    command_name: str, choices: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a subcommand. Its ``name`` parameter, if any, becomes a positional argument limited to ``choices``."""

    def register(handler: Command) -> Command:
        COMMANDS[command_name] = (handler, choices)
        return handler

    return register


@command("refresh")
def _refresh(
    spark: SparkSession,
    *,
    source: str,
    work: str,
    warehouse: str,
    batch: str,
    stand_ins: bool = False,
    take_over: bool = False,
):
    """Extract, transform, load and validate one batch, resuming an interrupted run."""
    refresh(
        _read_delivery(spark, source, stand_ins),
        work,
        Warehouse(spark, warehouse),
        batch,
        take_over=take_over,
    )


@command("rebuild")
def _rebuild(
    spark: SparkSession,
    *,
    source: str,
    work: str,
    warehouse: str,
    batch: str,
    stand_ins: bool = False,
    take_over: bool = False,
):
    """Truncate the warehouse, reload it from one delivery and validate it."""
    rebuild(
        _read_delivery(spark, source, stand_ins),
        work,
        Warehouse(spark, warehouse),
        batch,
        take_over,
    )


@command("extract")
def _extract(
    spark: SparkSession,
    *,
    source: str,
    raw: str,
    stand_ins: bool = False,
    stand_in_movies: int = DEFAULT_MOVIE_COUNT,
):
    """Extract a delivery to raw CSV files."""
    extract(_read_delivery(spark, source, stand_ins, stand_in_movies), raw)


@command("transform")
def _transform(spark: SparkSession, *, raw: str, processed: str):
    """Clean, aggregate and cluster the raw files into the processed datasets."""
    transform_files(spark, raw, processed)


@command("load")
def _load(
    spark: SparkSession,
    *,
    processed: str,
    warehouse: str,
    batch: str,
    take_over: bool = False,
):
    """Merge the processed datasets into the warehouse as one batch."""
    target = Warehouse(spark, warehouse)
    with target.run_lock(f"load of batch {batch}", take_over):
        load_files(processed, target, batch)


@command("validate")
def _validate(
    spark: SparkSession,
    *,
    warehouse: str,
    batch: str = MANUAL_BATCH,
    reports: str | None = None,
    retries: int = 0,
    pause: int = 180,
):
    """Run the data quality checks, then log and report the results."""
    validate_with_retries(
        _open_existing_warehouse(spark, warehouse), batch, reports, retries, pause
    )


@command("catch-up")
def _catch_up(
    spark: SparkSession, *, source: str, warehouse: str, take_over: bool = False
):
    """Backfill each day of source movie updates that has not been loaded yet."""
    target = Warehouse(spark, warehouse)
    with target.run_lock("catch-up", take_over):
        catch_up(
            *map(
                ParquetFolder(spark, source).read, (MOVIE_UPDATES, RAW_RATINGS, RAW_CPI)
            ),
            target,
        )


@command("ingest", list(CSV_FEEDS))
def _ingest(spark: SparkSession, *, name: str, source: str, output: str):
    """Parse one feed's raw lines into a typed dataset and quarantine malformed records."""
    ingest_lines(ParquetFolder(spark, source).read(RAW_FEED), CSV_FEEDS[name], output)


@command("add-votes")
def _add_votes(
    spark: SparkSession,
    *,
    source: str,
    store: str,
    batch: str,
    output: str | None = None,
):
    """Merge source ratings into the stored per-movie totals and output the mean ratings. Idempotent per batch id."""
    totals_store = TableStore(spark, store)
    rating_totals.merge_delivery(
        totals_store, ParquetFolder(spark, source).read(RAW_RATINGS), batch
    )
    _write_or_show(rating_totals.get_current_ratings(totals_store), output)


@command("adopt")
def _adopt(spark: SparkSession, *, source: str, warehouse: str):
    """Initialize a warehouse from seven plain Parquet tables without copying or modifying them."""
    Warehouse.clone(ParquetFolder(spark, source), warehouse)


@command("maintain", list(maintenance.REPAIRS))
def _maintain(
    spark: SparkSession, *, name: str, warehouse: str, output: str | None = None
):
    """Compact or repair the stored tables and output a report."""
    target = _open_existing_warehouse(spark, warehouse)
    with target.run_lock(name):
        _write_or_show(maintenance.REPAIRS[name](target), output)


@command("retire", list(maintenance.RETIREMENTS))
def _retire(
    spark: SparkSession,
    *,
    name: str,
    source: str,
    warehouse: str,
    output: str | None = None,
):
    """Delete movies or genres that are no longer in the source and output a report."""
    target = _open_existing_warehouse(spark, warehouse)
    with target.run_lock(f"retirement of {name}"):
        _write_or_show(
            maintenance.RETIREMENTS[name](
                target, ParquetFolder(spark, source).read(RAW_MOVIES)
            ),
            output,
        )


@command("history")
def _history(
    spark: SparkSession, *, source: str, warehouse: str, output: str | None = None
):
    """Apply source movie updates to the movie version history and output that history."""
    target = _open_existing_warehouse(spark, warehouse)
    with target.run_lock("history"):
        _write_or_show(
            record_history(target, ParquetFolder(spark, source).read(MOVIE_UPDATES)),
            output,
        )


@command("unused-folders")
def _unused_folders(spark: SparkSession, *, warehouse: str, keep: int = 7):
    """List the data folders referenced only by older commits. Nothing is deleted."""
    for folder in _open_existing_warehouse(spark, warehouse).unused_folders(keep):
        print(folder)


@command("report", list(REPORTS))
def _report(
    spark: SparkSession,
    *,
    name: str,
    warehouse: str,
    batch: str | None = None,
    output: str | None = None,
):
    """Show or write a dashboard view or other report, optionally filtering the facts to one batch."""
    star = _open_existing_warehouse(spark, warehouse).snapshot()
    _write_or_show(
        REPORTS[name](star if batch is None else SingleBatchSource(star, batch)), output
    )


@command("export-mart")
def _export_mart(spark: SparkSession, *, warehouse: str, output: str):
    """Overwrite the denormalized movie_mart table in the output folder."""
    export_mart(_open_existing_warehouse(spark, warehouse).snapshot(), output)


@command("serve")
def _serve(spark: SparkSession, *, warehouse: str, schema: str | None = None):
    """Create the four dashboard views in the catalog. They reflect all subsequent commits."""
    target = _open_existing_warehouse(spark, warehouse)
    with target.run_lock("serving the views"):
        serve_views(target, schema)


@command("publish")
def _publish(spark: SparkSession, *, warehouse: str, views: bool = False):
    """Copy all tables to the database at spark.reelmart.jdbc.url in a single transaction."""
    publish = publish_views if views else publish_tables
    publish(
        _open_existing_warehouse(spark, warehouse).snapshot(),
        JdbcDatabase.from_session(spark),
    )


@command("stream", list(STREAM_JOBS))
def _stream(
    spark: SparkSession,
    *,
    name: str,
    inbox: str,
    store: str,
    warehouse: str,
    every: int = 0,
):
    """Incrementally update a table as files arrive, reading dimensions from the warehouse."""
    job = STREAM_JOBS[name]
    stream_df = read_parquet_stream(spark, inbox, job.source.schema)
    writer = job.writer(
        stream_df,
        _open_existing_warehouse(spark, warehouse).snapshot(),
        TableStore(spark, store),
    )
    trigger = (
        {"processingTime": f"{every} seconds"} if every else {"availableNow": True}
    )
    start(spark, writer.trigger(**trigger)).awaitTermination()


@command("stream-result", list(STREAM_JOBS))
def _stream_result(
    spark: SparkSession, *, name: str, store: str, output: str | None = None
):
    """Show or write the current result of a streaming job."""
    _write_or_show(STREAM_JOBS[name].result(TableStore(spark, store)), output)


@command("query", list(discover_queries()))
def _query(spark: SparkSession, *, name: str, source: str, output: str | None = None):
    """Run a named query on a folder of plain tables without modifying it."""
    _write_or_show(discover_queries()[name](spark, source), output)


def _read_delivery(
    spark: SparkSession,
    source: str,
    stand_ins: bool,
    movie_count: int = DEFAULT_MOVIE_COUNT,
) -> Delivery:
    tables = ParquetFolder(spark, source)
    return (
        Delivery.with_stand_ins(tables, movie_count)
        if stand_ins
        else Delivery.read(tables)
    )


def _open_existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse at ``root``. Raise if none exists, so a mistyped path is not read as an empty warehouse."""
    warehouse = Warehouse(spark, root)
    if not warehouse.version():
        raise FileNotFoundError(f"{root} holds no warehouse")
    return warehouse


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmart", description="A movie star-schema warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command_name, (handler, choices) in COMMANDS.items():
        subparser = subparsers.add_parser(
            command_name, help=handler.__doc__, description=handler.__doc__
        )
        for param in inspect.signature(handler).parameters.values():
            if param.name == "name":
                subparser.add_argument(
                    "name", choices=choices, metavar="NAME", help="one of: %(choices)s"
                )
            elif param.kind is param.KEYWORD_ONLY:
                _add_option(subparser, param)
    return parser


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    desc = OPTION_HELP[param.name]
    default = param.default
    if default is param.empty:
        parser.add_argument(flag, required=True, help=desc)
    elif default is False:
        parser.add_argument(flag, action="store_true", help=desc)
    else:
        type_ = int if isinstance(default, int) else str
        parser.add_argument(
            flag,
            type=type_,
            default=default,
            help=f"{desc} (default {default})" if default else desc,
        )


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    handler, _ = COMMANDS[args.pop("command")]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    try:
        handler(SparkSession.getActiveSession() or build_session(), **args)
    except (
        ValidationFailedError,
        InvalidHeaderError,
        maintenance.EmptyDeliveryError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        log.error("%s", error)
        return EXIT_FAILED
    except AlreadyLockedError as error:
        log.error("%s", error)
        return EXIT_TEMPFAIL
    return 0
