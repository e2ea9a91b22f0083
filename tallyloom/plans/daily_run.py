"""Daily pipeline: ingest the files, rebuild the derived tables, train the model and save the forecast.

Each step commits one table with the run ID as its batch name. A single rename both publishes the
output and marks the step as complete. Reruns with the same ID are therefore idempotent, from any
process: they skip exactly the completed steps and never load the files twice.
"""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass
from time import sleep, time_ns

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.forecasting.arima import forecast
from tallyloom.forecasting.total_sales import fit_sales_model
from tallyloom.functions.measures import money_sum
from tallyloom.operators import reports
from tallyloom.plans.ingest.load import load_csv
from tallyloom.sources.folders import validate_name
from tallyloom.sources.tables import Table
from tallyloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MAX_RETRIES = 1
RETRY_DELAY_SECONDS = 300.0

_REPORT_SCHEMA = (
    "step string, status string, attempts int, row_count bigint, total_sales double"
)


@dataclass(frozen=True)
class Step:
    """A pipeline step. ``write(warehouse, run_id)`` commits ``table`` once the ``source`` table is up to date."""

    name: str
    table: str
    source: str | None
    write: Callable[[Warehouse, str], object]


@dataclass(frozen=True)
class StepResult:
    """A step's final status ('success', 'already_done', 'failed' or 'upstream_failed') and output table metrics."""

    step: str
    status: str
    attempts: int
    row_count: int | None
    total_sales: float | None

    @property
    def done(self) -> bool:
        return self.status in ("success", "already_done")


class RunFailed(RuntimeError):
    """Raised when any step fails. ``report`` still contains a row for every step."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def _build_derived_step(
    table: str, source_table: str, transform: Callable[[DataFrame], DataFrame]
) -> Step:
    def write(warehouse: Warehouse, run_id: str) -> None:
        warehouse.table(table).replace(
            transform(warehouse.table(source_table).read()), run_id
        )

    return Step(table, table, source_table, write)


def build_daily_steps(input_path: str) -> list[Step]:
    """Return the daily pipeline's steps in dependency order."""

    def load(warehouse: Warehouse, run_id: str) -> None:
        load_csv(warehouse.spark, input_path, warehouse.root, "sales_data", run_id)

    return [
        Step("ingest_sales_csv", "sales_data", None, load),
        _build_derived_step("monthly_sales", "sales_data", reports.monthly_sales),
        _build_derived_step("yearly_sales", "sales_data", reports.yearly_sales),
        _build_derived_step("profit_analysis", "sales_data", reports.profit_analysis),
        _build_derived_step(
            "high_value_orders", "sales_data", reports.high_value_orders
        ),
        _build_derived_step(
            "sales_forecast_data", "sales_data", reports.sales_forecast_data
        ),
        _build_derived_step(
            "sales_forecast_model", "sales_forecast_data", fit_sales_model
        ),
        _build_derived_step("sales_forecast_results", "sales_forecast_model", forecast),
    ]


def _write_with_retries(
    step: Step, warehouse: Warehouse, run_id: str, retry_delay: float
) -> tuple[str, int]:
    for attempt in range(1, MAX_RETRIES + 2):
        if attempt > 1:
            sleep(retry_delay)
        try:
            step.write(warehouse, run_id)
        except Exception:
            logger.exception(
                "run %s: attempt %d of %s failed", run_id, attempt, step.name
            )
        else:
            return "success", attempt
    return "failed", MAX_RETRIES + 1


def _read_table_metrics(table: Table) -> tuple[int | None, float | None]:
    """Return the table's row count and total sales.

    Both are None if the table does not exist. Total sales is None if it has no sales column.
    """
    if not table.exists():
        return None, None
    df = table.read()
    sales_column = next(
        (name for name in ("sales", "total_sales") if name in df.columns), None
    )
    if sales_column is None:
        return df.count(), None
    row_count, total_sales = df.select(F.count("*"), money_sum(sales_column)).first()
    return row_count, total_sales or 0.0


def _run_step(
    step: Step,
    upstream: Future | None,
    warehouse: Warehouse,
    run_id: str,
    retry_delay: float,
) -> StepResult:
    table = warehouse.table(step.table)
    if upstream is not None and not upstream.result().done:
        status, attempts = "upstream_failed", 0
    elif table.has_batch(run_id):
        status, attempts = "already_done", 0
    else:
        status, attempts = _write_with_retries(step, warehouse, run_id, retry_delay)
    logger.info("run %s: %s ended as %s", run_id, step.name, status)
    return StepResult(step.name, status, attempts, *_read_table_metrics(table))


def _log_run(
    warehouse: Warehouse, run_id: str, results: Sequence[StepResult]
) -> DataFrame:
    results_df = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(list(map(asdict, results))), _REPORT_SCHEMA
    )
    report = results_df.select(
        F.lit(run_id).alias("run_id"), F.now().alias("ended_at"), "*"
    ).hint("rebalance")
    batch = f"{run_id}.{time_ns()}"
    return warehouse.table("daily_runs").append(report, batch).read_batch(batch)


def run_steps(
    warehouse: Warehouse,
    steps: Sequence[Step],
    run_id: str,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Run the steps, concurrently where independent, and append the report to the ``daily_runs`` table.

    A failed step is retried after ``retry_delay`` seconds and blocks only its downstream steps.
    """
    logger.info("run %s: started", validate_name(run_id))
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in steps:
            run_step = inheritable_thread_target(warehouse.spark)(_run_step)
            futures[step.table] = pool.submit(
                run_step, step, futures.get(step.source), warehouse, run_id, retry_delay
            )
    results = [future.result() for future in futures.values()]

    report = _log_run(warehouse, run_id, results)
    if failed_steps := [result.step for result in results if result.status == "failed"]:
        raise RunFailed(f"run {run_id} failed at {', '.join(failed_steps)}", report)
    logger.info("run %s: finished", run_id)
    return report


def run_day(
    spark: SparkSession,
    input_path: str,
    warehouse: str,
    run_id: str,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Run or resume the daily load, reports and forecast, and return a status report with one row per step.

    ``run_id`` identifies the day, such as ``2025-01-31``. A new ID appends the files again and overwrites
    the derived tables. Raises ``RunFailed`` if any step fails.
    """
    return run_steps(
        Warehouse(spark, warehouse), build_daily_steps(input_path), run_id, retry_delay
    )
