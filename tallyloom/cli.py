"""Command-line interface. Run with ``python -m tallyloom <command>`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import daily_run, maintenance
from tallyloom.plans.forecasts import jobs as forecasts
from tallyloom.plans.ingest import jobs as ingest
from tallyloom.plans.ingest import load
from tallyloom.plans.reports import jobs as reports
from tallyloom.plans.series import jobs as series
from tallyloom.plans.sketches import jobs as sketches
from tallyloom.plans.upkeep import jobs as upkeep
from tallyloom.session import session_builder
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming import feeds, files, messages

# Maps each streaming command to its (feed, job) pair.
STREAMS = {
    "stream_ingest_files": (feeds.file_feed, files.ingest_files),
    "stream_monthly_sales": (feeds.line_feed, files.keep_monthly_sales),
    "stream_ingest_messages": (feeds.message_feed, messages.ingest_messages),
    "stream_high_value_alerts": (feeds.message_feed, messages.alert_high_value),
    "stream_hourly_sales": (feeds.message_feed, messages.keep_hourly_sales),
    "stream_reject_rate_alerts": (feeds.message_feed, messages.keep_reject_rates),
    "stream_upsert_sales": (feeds.message_feed, messages.keep_current_sales),
    "stream_order_profitability": (
        feeds.message_feed,
        messages.keep_order_profitability,
    ),
}


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTION_TYPES = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime | None: _moment,
}

# Without a warehouse these jobs only modify a scratch copy, which is not useful from the CLI.
_JOBS_REQUIRING_WAREHOUSE = ("dedupe_sales_data", "upsert_sales_data")


def discover_jobs(module: ModuleType) -> list[Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` that take a SparkSession and return a DataFrame."""
    functions = (
        value
        for name, value in vars(module).items()
        if inspect.isfunction(value) and name[0] != "_"
    )
    return [
        job
        for job in functions
        if job.__module__ == module.__name__
        and job.__annotations__.get("spark") is SparkSession
        and job.__annotations__["return"] is DataFrame
    ]


# Each job is exposed as a subcommand, with its parameters as options.
BATCH_JOBS = {
    job.__name__: job
    for module in (
        daily_run,
        load,
        ingest,
        upkeep,
        reports,
        series,
        forecasts,
        sketches,
        maintenance,
    )
    for job in discover_jobs(module)
}


def _add_command(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(job).replace("``", "")
    return subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )


def _add_commands(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Callable],
    streams: Mapping[str, tuple],
) -> None:
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in jobs.items():
        command = _add_command(subparsers, name, job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation is bool:
                command.add_argument(option, action="store_true")
            elif parameter.default is parameter.empty or (
                option == "--warehouse" and name in _JOBS_REQUIRING_WAREHOUSE
            ):
                command.add_argument(option, required=True)
            else:
                option_type = _OPTION_TYPES.get(parameter.annotation, str)
                command.add_argument(
                    option,
                    type=option_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        command.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet, instead of a preview",
        )
    for name, (_, job) in streams.items():
        command = _add_command(subparsers, name, job)
        command.add_argument(
            "--input-path", required=True, help="the folder in which files arrive"
        )
        command.add_argument("--warehouse", required=True)
        command.add_argument(
            "--files-per-batch", type=int, default=feeds.FILES_PER_BATCH
        )
        command.add_argument(
            "--state-partitions", type=int, help="fixed at the stream's first start"
        )
        command.add_argument(
            "--interval",
            help="such as '1 minute'; without it the stream stops once caught up",
        )


def _run_stream(
    spark: SparkSession,
    feed: Callable,
    job: Callable,
    input_path: str,
    warehouse: str,
    interval: str | None,
    **options,
) -> int:
    job(
        feed(spark, input_path, **options), Warehouse(spark, warehouse), interval
    ).awaitTermination()
    return 0


def _run_batch_job(
    spark: SparkSession, job: Callable, output: str | None, **options
) -> int:
    try:
        result, exit_code = job(spark, **options), 0
    except daily_run.RunFailed as exc:
        logging.error("%s", exc)
        result, exit_code = exc.report, 1
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=120)
    return exit_code


def run_command(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Callable],
    streams: Mapping[str, tuple],
    argv: Sequence[str] | None,
) -> int:
    """Run the batch or streaming job selected by ``argv`` and return the process exit code."""
    _add_commands(parser, jobs, streams)
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"tallyloom {command}").getOrCreate()
    )
    if command in streams:
        return _run_stream(spark, *streams[command], **options)
    return _run_batch_job(spark, jobs[command], **options)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Load, report on and forecast retail sales."
    )
    return run_command(parser, BATCH_JOBS, STREAMS, argv)
