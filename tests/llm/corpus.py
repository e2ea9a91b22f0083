"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "task",
    "piece",
    "one",
    "key",
    "size",
    "range",
    "place",
    "lines",
    "dropped",
    "content",
    "offset",
    "part",
    "node",
    "block",
    "kept",
    "score",
    "toxic",
    "spans",
    "start",
    "ids",
    "row_no",
    "name",
    "a.b",
)


def generate_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{int(vocab_size ** rng.random())}x" for _ in range(num_words))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.getrandbits(32)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, duplicate rows and ids, and extreme ids."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \n\t ", "a"),
        (4, generate_text("long", 60_000), "b"),
        (5, "The same row twice, with a line of some length.", "b"),
        (5, "The same row twice, with a line of some length.", "b"),
        (6, "One id, first text", "a"),
        (6, "One id, second text", "é"),
        (None, "No id at all", "a"),
        (None, "THE SAME ROW TWICE, with a line of some length.", "a"),
        (None, None, None),
        (-(2**63), "Ärger ÄRGER İ 漢字 🙂 \u00a0\x00 e\u0301", "Z"),
        (2**63 - 1, "  the same row twice, with a line of some length.\r\nEnd\n", "a"),
    ]


def to_arrow_table(rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows)).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map('k', doc_id) AS meta",
    )


def read_corpus_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=SCHEMA.names)
    return [tuple(row.values()) for row in table.to_pylist()]


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
