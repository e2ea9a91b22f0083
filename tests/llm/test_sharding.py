"""Test that shards are balanced, have contiguous slots and do not depend on input partitioning."""

import zlib
from collections import defaultdict

from tallyloom.llm import jobs, sharding
from tallyloom.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_corpus_rows,
    with_conflicting_columns,
)

# A third of the rows are duplicates of one text.
SKEWED_ROWS = [
    (
        doc_id,
        "copy " * 12 if doc_id % 3 == 0 else generate_text(doc_id, 1 + doc_id % 23),
    )
    for doc_id in range(9000)
]


def assert_balanced(rows: list, num_shards: int) -> None:
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    mean_size = sum(row.size for row in rows) / num_shards
    tolerance = max(
        [mean_size / sharding.RANGES_PER_SHARD, *(row.size for row in rows)]
    )
    assert rows_by_shard.keys() <= set(range(num_shards))
    for shard in range(num_shards):
        assert sorted(row.slot for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        assert (
            abs(sum(row.size for row in rows_by_shard[shard]) - mean_size) <= tolerance
        )


def test_job_assigns_every_document_without_python_udfs(spark, corpus_dir):
    result_df = jobs.shard_assignments(spark, corpus_dir)
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text, _ in read_corpus_rows(corpus_dir)
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows(result_df.drop("shard", "slot"), expected)
    assert_balanced(result_df.collect(), 24)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_hot_key_is_split_regardless_of_input_partitioning(spark):
    assignments = assign_shards(
        documents(spark, SKEWED_ROWS, partitions=2), 5
    ).collect()
    assert_balanced(assignments, 5)
    assert_same_rows(
        assign_shards(documents(spark, SKEWED_ROWS[::-1], partitions=7), 5), assignments
    )
    ordered_texts = [
        row.text for row in sorted(assignments, key=lambda row: (row.shard, row.slot))
    ]
    hot_key_start = ordered_texts.index(SKEWED_ROWS[0][1])
    assert set(ordered_texts[hot_key_start : hot_key_start + 3000]) == {
        SKEWED_ROWS[0][1]
    }


def test_other_columns_pass_through(spark):
    input_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert_same_rows(
        assign_shards(input_df, 2).drop("size", "shard", "slot"), input_df.drop("size")
    )


def test_writes_all_documents_partitioned_by_shard(spark, tmp_path):
    write_shards(
        documents(spark, SKEWED_ROWS[:300]), path := str(tmp_path / "shards"), 3
    )
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_same_rows(
        spark.read.parquet(path).select("doc_id", "text"), SKEWED_ROWS[:300]
    )
