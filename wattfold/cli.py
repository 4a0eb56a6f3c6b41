"""Command-line interface with one subcommand per query and streaming job."""

import inspect
from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wattfold.catalog import QUERIES, STREAMS, MAINTENANCE_JOBS
from wattfold.operators.sizing import stored_bytes
from wattfold.session import build_session, lend_settings, shuffle_settings
from wattfold.sources.files import Folder
from wattfold.sources.inputs import RECORD_NAMES, InputError, open_inputs
from wattfold.sources.meter_files import read_meter_lines
from wattfold.sources.tables import VersionedTable
from wattfold.streaming.costs import PriceMatch
from wattfold.streaming.ingest import MeterFileIngest
from wattfold.streaming.jobs import StreamJob, read_landed

BATCH_JOBS = QUERIES | MAINTENANCE_JOBS

# Maps query parameter types to argparse arguments. Parameters of other types can only be set from Python.
ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    str: {"type": str},
    str | None: {"type": str},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    timedelta: {"type": lambda days: timedelta(float(days)), "metavar": "DAYS"},
    tuple[date, date]
    | None: {"type": date.fromisoformat, "nargs": 2, "metavar": ("START", "END")},
}
# Required so that a command never falls back to a default month or a hard-to-find output directory.
REQUIRED_OPTIONS = ("year", "month", "output_dir")

SOURCE_HELP = "folder that holds the input tables as <table>.parquet"
RECORDS_HELP = (
    f"folder of own records that replace the defaults: {', '.join(RECORD_NAMES)}"
)
TABLE_HELP = "take one input from a table that another job stores, such as ingested meter_readings"


def _add_command(subparsers, name: str, target: Callable) -> ArgumentParser:
    description = inspect.getdoc(target)
    return subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser, deriving each query's options from its signature."""
    parser = ArgumentParser(
        prog="wattfold",
        description="Electricity settlement and cost allocation on PySpark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in BATCH_JOBS.items():
        subparser = _add_command(subparsers, name, query)
        subparser.add_argument("source", help=SOURCE_HELP)
        subparser.add_argument(
            "--table",
            nargs=2,
            action="append",
            metavar=("NAME", "PATH"),
            help=TABLE_HELP,
        )
        subparser.add_argument("--own-records", metavar="FOLDER", help=RECORDS_HELP)
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in inspect.signature(query).parameters.values():
            if parameter.name != "own_records" and (
                option_kwargs := ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)
            ):
                flag = "--" + parameter.name.replace("_", "-")
                if parameter.name in REQUIRED_OPTIONS:
                    subparser.add_argument(flag, **option_kwargs, required=True)
                else:
                    subparser.add_argument(
                        flag,
                        **option_kwargs,
                        default=SUPPRESS,
                        help=f"default: {parameter.default}",
                    )
    for name, job_class in STREAMS.items():
        subparser = _add_command(subparsers, name, job_class)
        subparser.add_argument("source", help=SOURCE_HELP)
        subparser.add_argument(
            "landing", help="folder in which files of readings arrive"
        )
        subparser.add_argument(
            "folder", help="shared folder for the job's tables and progress"
        )
        if job_class is PriceMatch:
            subparser.add_argument(
                "prices", help="folder in which files of day-ahead prices arrive"
            )
        subparser.add_argument("--own-records", metavar="FOLDER", help=RECORDS_HELP)
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        subparser.add_argument(
            "--every", help='keep running at this interval, such as "1 hour"'
        )
    return parser


def _show(df: DataFrame) -> None:
    df.show(50, truncate=40)


def _run_query(
    spark: SparkSession,
    query: Callable,
    source: str,
    table: list | None,
    own_records: str | None,
    save: str | None,
    **options,
) -> None:
    table_overrides = {
        name: VersionedTable(spark, path).read() for name, path in table or ()
    }
    inputs = open_inputs(spark, source, own_records).replace(**table_overrides)
    settings = {}
    if "meter_readings" in table_overrides or Folder(spark, source).has(
        "meter_readings.parquet"
    ):
        settings = shuffle_settings(
            stored_bytes(inputs.meter_readings), spark.sparkContext.defaultParallelism
        )
    with lend_settings(spark, settings):
        result_df = query(spark, inputs, **options)
        if save:
            result_df.write.parquet(save)
        else:
            _show(result_df)


def _run_stream(
    spark: SparkSession,
    job_class: type[StreamJob],
    source: str,
    landing: str,
    folder: str,
    own_records: str | None,
    files_per_batch: int | None,
    every: str | None,
    prices: str | None = None,
) -> None:
    if job_class is MeterFileIngest:
        streams = [read_meter_lines(spark, landing, files_per_batch)]
    else:
        streams = [read_landed(spark, landing, "meter_readings", files_per_batch)]
    if prices:
        streams.append(read_landed(spark, prices, "day_ahead_prices", files_per_batch))
    job = job_class(spark, folder, source, own_records)
    job.start(*streams, every=every).awaitTermination()
    _show(job.result())


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with an error message if its inputs are missing or invalid."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if command in BATCH_JOBS:
            _run_query(spark, BATCH_JOBS[command], **options)
        else:
            _run_stream(spark, STREAMS[command], **options)
    except (InputError, FileNotFoundError, AnalysisException) as error:
        raise SystemExit(f"wattfold: {error}") from error
