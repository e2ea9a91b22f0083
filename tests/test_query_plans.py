"""Tests that query plans include the optimizations that keep jobs fast on large tables."""

import re
from datetime import date

import pytest

from tallyloom.operators.audit import file_audit
from tallyloom.operators.cleaning import check_lines, clean_all_fields, clean_records
from tallyloom.operators.parsing import parse_records
from tallyloom.plans.ingest.load import load_csv
from tallyloom.plans.reports import jobs as reports
from tallyloom.session import clone_session
from tallyloom.sources.folders import Folder
from tallyloom.sources.inputs import read_table
from tests.building import HEADER, make_sale, write_csv, write_tables

# The JVM does not JIT-compile methods with more bytecode than this. They run interpreted, many times slower.
HUGE_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_load_avoids_shuffle_and_passes_no_text_to_python_udf(
    spark, tmp_path, warehouse, plan_of, monkeypatch
):
    plans, original_write = [], Folder.write_parquet

    def explain_and_write(folder: Folder, writer) -> None:
        plans.append(plan_of(writer._df))
        original_write(folder, writer)

    monkeypatch.setattr(Folder, "write_parquet", explain_and_write)
    load_csv(spark, write_csv(tmp_path / "in" / "a.csv", HEADER), warehouse.root)
    lines_plan, issues_plan = plans
    assert "Exchange" not in lines_plan + issues_plan
    assert lines_plan.count("regexp_extract_all") == 1
    assert len(re.findall(r"\) \w*Python", lines_plan)) == 1
    assert re.search(r"\[places\(xxhash64\([^()]*, 42\)\)#\d+L\]", lines_plan)


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (parse_records, "csv_lines"),
        (check_lines, "csv_lines"),
        (file_audit, "csv_lines"),
        (clean_records, "raw_records"),
        (clean_all_fields, "raw_records"),
    ],
)
def test_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, small_dir, plan_of, operator, table
):
    no_aqe_session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    code = plan_of(operator(read_table(no_aqe_session, small_dir, table)), "codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < HUGE_METHOD_BYTES
    )


def test_report_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(reports.monthly_trend(spark, small_dir))
    assert (
        "ReadSchema: struct<order_date:date,sales:double,quantity:bigint,profit:double>"
        in plan
    )


def test_top_lines_pushes_down_filter_and_limits_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(reports.high_value_top_lines(spark, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(sales,200.0\)", plan)
    assert "row_number(), 100, Partial" in plan


def test_date_range_prunes_partitions(spark, awkward_dir, plan_of):
    kpis_df = reports.date_range_daily_kpis(spark, awkward_dir)
    assert re.search(
        r"PartitionFilters: .*>= 2024-10-01.*<= 2024-12-31", plan_of(kpis_df)
    )
    assert kpis_df.inputFiles() and all(
        "/order_date=2024-1" in file for file in kpis_df.inputFiles()
    )


def test_date_range_across_year_boundary_lists_only_matching_months(spark, tmp_path):
    days = [date(2023, 6, 1), date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 1)]
    data_dir = write_tables(
        tmp_path, sales_data=[make_sale(order_date=day) for day in days]
    )
    assert (
        len(
            reports.date_range_daily_kpis(
                spark, data_dir, None, *days[1:3]
            ).inputFiles()
        )
        == 2
    )
