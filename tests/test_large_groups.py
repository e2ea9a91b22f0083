"""Tests that the data skew helpers match a plain join or window without sending a hot key to a single task."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.cli import BATCH_JOBS
from tallyloom.operators import large_groups
from tallyloom.operators.large_groups import (
    skew_aware_join,
    top_n_per_group,
    with_overall_rank,
    with_running_sums,
)
from tallyloom.plans.statements import load_statement
from tallyloom.session import clone_session
from tallyloom.sources.scratch import materialize
from tests.comparing import assert_matches_sql, assert_same_rows, run_concurrently


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Return a session that forces the large-table code paths, with broadcasting off and three lines per block."""
    monkeypatch.setattr(large_groups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(large_groups, "LINES_PER_BLOCK", 3)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return clone_session(spark, conf)


@pytest.fixture
def skewed(as_if_huge):
    return as_if_huge.range(6000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 1999) AS key", "hash(id) % 50 AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join(as_if_huge, skewed, how):
    lookup_df = materialize(
        as_if_huge.range(0, 2000, 3).selectExpr("id AS key", "-id AS found")
    )
    assert_same_rows(
        skew_aware_join(skewed, lookup_df, ["key"], how, spread_by=["id"]),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(as_if_huge, skewed):
    joined_df = skew_aware_join(
        skewed,
        materialize(as_if_huge.range(2000).toDF("key")),
        ["key"],
        "inner",
        spread_by=["id"],
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 6000 / 5
    )


def test_salted_join_replicates_only_hot_keys_and_handles_empty_input(
    as_if_huge, skewed
):
    bucket_counts = dict(
        skewed.select("key", large_groups._salt_bucket_count(skewed, ["key"])).collect()
    )
    assert bucket_counts.pop(0) in (64, 65) and set(bucket_counts.values()) == {1}
    assert skew_aware_join(
        skewed.limit(0),
        materialize(as_if_huge.range(3).toDF("key")),
        ["key"],
        "left",
        ["id"],
    ).isEmpty()


def test_running_sums_carry_across_blocks_and_gaps(skewed):
    lines_df = skewed.selectExpr("key % 3 AS file_name", "id AS line_no", "value")
    window_sum = F.sum("value").over(Window.partitionBy("file_name").orderBy("line_no"))
    columns = ("file_name", "line_no", "so_far")
    summed_df = with_running_sums(lines_df, so_far=F.col("value"))
    assert_same_rows(
        summed_df.select(*columns),
        lines_df.withColumn("so_far", window_sum).select(*columns),
    )


def test_top_n_per_group_matches_row_number_window(skewed):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    expected_df = skewed.withColumn("place", row_number).filter("place <= 2")
    assert_same_rows(
        top_n_per_group(skewed, ["key"], ["value", "id"], 2, "place"), expected_df
    )


def test_overall_rank_is_consecutive_across_range_partitions(skewed):
    sorted_rows = sorted(skewed.collect(), key=lambda row: (-row.value, row.id))
    expected = [(*row, rank, 6000) for rank, row in enumerate(sorted_rows, 1)]
    ranked_df = with_overall_rank(skewed, F.desc("value"), "id")
    assert_same_rows(
        ranked_df.select(*skewed.columns, "overall_rank", "row_total"), expected
    )


def test_jobs_match_reference_sql_on_large_table_paths(as_if_huge, awkward_dir):
    run_concurrently(
        lambda name: assert_matches_sql(
            BATCH_JOBS[name](as_if_huge, awkward_dir), load_statement(name), awkward_dir
        ),
        "multi_source_ingest",
        "new_and_returning_customers",
        "order_value_deciles",
        "recover_split_records",
        "repair_day_first_dates",
        "repeated_file_detection",
        "upsert_sales_data",
    )


def test_jobs_without_reference_sql_match_on_small_and_large_table_paths(
    spark, request, awkward_dir, tmp_path
):
    def run_jobs(session, warehouse_dir: str) -> list:
        job_names = ("ingest_new_files_only", "sales_line_history", "sales_star_schema")
        return run_concurrently(
            lambda name: BATCH_JOBS[name](
                session, awkward_dir, warehouse_dir
            ).collect(),
            *job_names,
        )

    baseline = run_jobs(spark, f"{tmp_path}/ordinary")
    for rows, expected in zip(
        run_jobs(request.getfixturevalue("as_if_huge"), f"{tmp_path}/huge"), baseline
    ):
        assert_same_rows(rows, expected)
