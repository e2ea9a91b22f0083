"""Tests that the daily run retries, skips only steps downstream of a failure, and resumes without duplicate loads."""

from dataclasses import replace

import pytest

from tallyloom.plans import daily_run
from tallyloom.plans.daily_run import (
    RunFailed,
    Step,
    build_daily_steps,
    run_day,
    run_steps,
)
from tests.building import HEADER, make_csv_line, month, write_csv
from tests.comparing import assert_same_rows


def make_failing_step(step: Step, num_failures: int) -> Step:
    pending_errors = [OSError("made-up fault")] * num_failures

    def flaky_write(warehouse, run_id) -> None:
        if pending_errors:
            raise pending_errors.pop()
        step.write(warehouse, run_id)

    return replace(step, write=flaky_write)


def test_failed_run_resumes_from_failed_step_and_new_run_appends(
    spark, tmp_path, warehouse
):
    lines = [
        make_csv_line(row_id=i, order_date=month(i), sales=100 * i) for i in range(1, 5)
    ]
    input_path = write_csv(tmp_path / "in" / "a.csv", HEADER, *lines)
    failure_counts = {"monthly_sales": 1, "sales_forecast_data": 2}
    with pytest.raises(RunFailed, match="sales_forecast_data") as exc_info:
        run_steps(
            warehouse,
            [
                make_failing_step(step, failure_counts.get(step.name, 0))
                for step in build_daily_steps(input_path)
            ],
            "monday",
            0,
        )
    assert_same_rows(
        exc_info.value.report.select("step", "status", "attempts", "row_count"),
        [
            ("ingest_sales_csv", "success", 1, 4),
            ("monthly_sales", "success", 2, 4),
            ("yearly_sales", "success", 1, 1),
            ("profit_analysis", "success", 1, 4),
            ("high_value_orders", "success", 1, 2),
            ("sales_forecast_data", "failed", 2, None),
            ("sales_forecast_model", "upstream_failed", 0, None),
            ("sales_forecast_results", "upstream_failed", 0, None),
        ],
    )

    resumed_report = {
        row.step: row
        for row in run_day(spark, input_path, warehouse.root, "monday").collect()
    }
    for name, row in resumed_report.items():
        assert (row.status, row.attempts) == (
            ("success", 1) if "forecast" in name else ("already_done", 0)
        )
    assert [
        resumed_report[name].row_count
        for name in ("ingest_sales_csv", "sales_forecast_results")
    ] == [4, 6]

    assert_same_rows(
        run_day(spark, input_path, warehouse.root, "tuesday").select(
            "step", "row_count", "total_sales"
        ),
        [
            ("ingest_sales_csv", 8, 2000.0),
            ("monthly_sales", 4, 2000.0),
            ("yearly_sales", 1, 2000.0),
            ("profit_analysis", 8, 2000.0),
            ("high_value_orders", 4, 1400.0),
            ("sales_forecast_data", 4, 2000.0),
            ("sales_forecast_model", 1, None),
            ("sales_forecast_results", 6, None),
        ],
    )
    assert warehouse.table("daily_runs").read().count() == 24


def test_missing_input_retries_after_five_minutes_then_skips_downstream_steps(
    spark, tmp_path, warehouse, monkeypatch
):
    retry_delays = []
    monkeypatch.setattr(daily_run, "sleep", retry_delays.append)
    with pytest.raises(RunFailed, match="ingest_sales_csv") as exc_info:
        run_day(spark, str(tmp_path / "nowhere"), warehouse.root, "monday")
    assert retry_delays == [300]
    assert_same_rows(
        exc_info.value.report.groupBy("status").count(),
        [("failed", 1), ("upstream_failed", 7)],
    )
