"""Builders for small input tables. All names, amounts and data errors are synthetic."""

import shutil
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.schemas import INPUT_TABLES, LABEL_FIELDS, RECORD_FIELDS
from tallyloom.sources.warehouse import Warehouse

HEADER = ",".join(RECORD_FIELDS)
NOON = datetime(2024, 10, 1, 12, tzinfo=UTC)

_TYPED_DEFAULTS = {
    "row_id": "1",
    "order_id": "A",
    "order_date": date(2024, 1, 15),
    "ship_date": date(2024, 1, 18),
    "sales": 100.0,
    "quantity": 2,
    "profit": 25.0,
}


def make_sale(**overrides) -> dict:
    """Build a ``sales_data`` row."""
    return _TYPED_DEFAULTS | {"profit_margin": 0.25} | overrides


def make_order_line(**overrides) -> dict:
    """Build an ``order_lines`` row."""
    return (
        _TYPED_DEFAULTS
        | {name: f"some {name}" for name in LABEL_FIELDS}
        | {"discount": 0.1}
        | overrides
    )


def make_raw_record(**overrides) -> dict:
    """Build a ``raw_records`` row."""
    return {name: str(make_order_line()[name]) for name in RECORD_FIELDS} | overrides


def make_csv_line(**overrides) -> str:
    """Build a CSV line. Overrides are written verbatim, without quoting or escaping."""
    return ",".join(map(str, make_raw_record(**overrides).values()))


def upload(
    file_name: str, lines: Iterable[str | None], uploaded_at: datetime = NOON
) -> list[dict]:
    """Build the ``csv_lines`` rows for one file. A None entry leaves a gap in the line numbers."""
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "uploaded_at": uploaded_at,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


def make_message(message_id: int, payload: str | None, **overrides) -> dict:
    """Build a ``sale_messages`` row."""
    defaults = {"published_at": NOON, "store_id": 1, "sold_at": NOON}
    return defaults | {"message_id": message_id, "payload": payload} | overrides


def month(offset: int) -> date:
    """Return the first day of the month that is ``offset`` months after January 2020."""
    return date(2020 + offset // 12, offset % 12 + 1, 1)


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame with the declared schema of an input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_inferred_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with a schema inferred from the rows."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_csv(path: Path, *lines: str, ending: str = "\n") -> str:
    """Write a CSV file and return its folder."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path.parent)


def copy_current_versions(warehouse: Warehouse, folder: Path) -> Warehouse:
    """Copy the warehouse without its superseded files, simulating a retention policy."""
    expired_paths = {path for log in warehouse.contents() for path in log.superseded()}

    def ignore_expired(parent: str, names: list[str]) -> list[str]:
        return [name for name in names if f"{parent}/{name}" in expired_paths]

    return Warehouse(
        warehouse.spark,
        shutil.copytree(warehouse.root, folder / "tidied", ignore=ignore_expired),
    )
