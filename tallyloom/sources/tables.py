"""Versioned Parquet tables with atomic commits and idempotent writes.

Spark's built-in overwrite deletes a table before writing the new rows, and its append duplicates rows
on retry. Here each batch is written to a new folder (a part), which is then committed in the next version::

    <warehouse>/<table>/write=<unique>/batch=<name>/[order_date=.../]part-*.parquet
    <warehouse>/<table>/version-0000000002.json

The current version records which batches have been applied, and writing one of them again is a no-op.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import LISTING_PARALLELISM_KEY, setting
from tallyloom.sources.folders import Folder, validate_name, escape_glob
from tallyloom.sources.versions import Version, VersionLog

TARGET_FILE_BYTES = 128 * 2**20

# File sizes come from metadata without reading the contents, so few tasks are needed.
_FILE_SIZE_TASKS = 256

# Placeholder folder names for writes that have no batch name.
_UNNAMED, _COMPACTED = "~unnamed", "~compacted"


@dataclass(frozen=True)
class StagedRows:
    """Unpartitioned Parquet files staged under ``batch=<name>`` in a table's ``draft`` folder, ready to commit.

    The files may contain extra columns, but the table exposes only those in ``dtypes``.
    """

    draft: Folder
    dtypes: list[tuple[str, str]]


Rows = DataFrame | StagedRows


def format_batch_name(series: str, sequence_number: int) -> str:
    """Format a batch name for a series written in ascending order. A table tracks only the latest batch per series."""
    return f"{series}~{sequence_number:019d}"


def _parse_batch_name(batch: str) -> tuple[str, int]:
    series, _, sequence_number = batch.partition("~")
    return validate_name(series), int(sequence_number or 0)


def _is_batch_applied(version: Version, batch: str | None) -> bool:
    if batch is None:
        return False
    series, sequence_number = _parse_batch_name(batch)
    return series in version.applied and sequence_number <= version.applied[series]


def _mark_batch_applied(version: Version, batch: str | None) -> Version:
    return (
        replace(
            version, applied=dict([*version.applied.items(), _parse_batch_name(batch)])
        )
        if batch
        else version
    )


def _relative_path_sql(version: Version) -> str:
    """Return a SQL expression for a row's file path relative to the table root."""
    return (
        f"substring_index(_metadata.file_path, '/', {-3 - len(version.partition_by)})"
    )


def _file_filter_sql(version: Version, files: Collection[str]) -> str:
    return (
        f"{_relative_path_sql(version)} IN ({', '.join(map(repr, files))})"
        if files
        else "false"
    )


def _get_part_path(file: str) -> str:
    return "/".join(file.split("/")[:2])


def _get_batch_name(part: str) -> str:
    return part.partition("/batch=")[2]


def _format_column_list(names: Iterable[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def _plan_compaction_groups(
    file_sizes: dict[str, int], file_bytes: int
) -> list[list[str]]:
    """Bin-pack each partition's files smaller than half the target size into groups of at most ``file_bytes``."""

    def get_partition(file: str) -> list[str]:
        return file.split("/")[2:-1]

    groups = []
    for _, files in groupby(
        sorted(
            (file for file in file_sizes if 2 * file_sizes[file] < file_bytes),
            key=get_partition,
        ),
        get_partition,
    ):
        small_files, remaining_bytes = list(files), 0
        first_part, *other_parts = set(map(_get_part_path, small_files))
        if len(small_files) == 1 or (
            not other_parts and _get_batch_name(first_part) == _COMPACTED
        ):
            continue
        for file in small_files:
            if file_sizes[file] > remaining_bytes:
                groups.append([])
                remaining_bytes = file_bytes
            groups[-1].append(file)
            remaining_bytes -= file_sizes[file]
    return groups


class Table(VersionLog):
    """A Parquet table with an explicit schema. Write methods return the table so that ``read`` can be chained."""

    key: Sequence[str] = ()
    view: str | None = None

    def has_batch(self, batch: str) -> bool:
        """Return whether the batch has been applied, even if its rows have since been rewritten."""
        return _is_batch_applied(self.current(), batch)

    def replace(
        self, rows: Rows, batch: str | None = None, partition_by: Sequence[str] = ()
    ) -> Self:
        """Create or overwrite the table, clearing its record of previously applied batches."""
        snapshot = self.current()
        if not _is_batch_applied(snapshot, batch):
            new_parts = self._write(rows, batch or _UNNAMED, partition_by)
            metadata = {
                "columns": dict(rows.dtypes),
                "partition_by": partition_by,
                "key": self.key,
                "view": self.view,
            }
            self.publish(
                _mark_batch_applied(
                    Version(snapshot.number, new_parts, **metadata), batch
                )
            )
        return self

    def append(
        self, rows: Rows, batch: str | None = None, partition_by: Sequence[str] = ()
    ) -> Self:
        """Append rows without modifying existing files. Falls back to ``replace`` if the table does not exist."""
        snapshot = self.current()
        if not snapshot.number:
            return self.replace(rows, batch, partition_by)
        if _is_batch_applied(snapshot, batch):
            return self
        if rows.dtypes != list(snapshot.shown.items()):
            raise ValueError(
                f"{self.folder.path} is declared as {snapshot.shown}, not {dict(rows.dtypes)}"
            )
        new_parts = self._write(rows, batch or _UNNAMED, snapshot.partition_by)
        latest = self.current()
        if (latest.applied, latest.shown, latest.partition_by) != (
            snapshot.applied,
            snapshot.shown,
            snapshot.partition_by,
        ):
            raise OSError(
                f"could not publish to {self.folder.path}: another writer got there first"
            )
        self.publish(
            _mark_batch_applied(
                replace(latest, parts=[*latest.parts, *new_parts]), batch
            )
        )
        return self

    def rewrite(
        self,
        rows: DataFrame,
        batch: str | None = None,
        notes: Sequence[str] = (),
        files: Collection[str] | None = None,
    ) -> Self:
        """Replace the table's data, or only the given ``files``, with rows derived from that data.

        Earlier batches remain marked as applied. ``notes`` lists extra audit columns that describe
        only this rewrite and that later appends do not need to supply.
        """
        snapshot = self.current()
        if not _is_batch_applied(snapshot, batch):
            retained_paths = set()
            if files is not None:
                affected_parts = set(map(_get_part_path, files))
                retained_paths = (set(snapshot.parts) - affected_parts) | (
                    self.file_sizes(affected_parts).keys() - files
                )
            new_parts = self._write(rows, batch or _UNNAMED, snapshot.partition_by)
            new_version = self._swapped(
                snapshot, new_parts, files or (), retained_paths
            )
            self.publish(
                _mark_batch_applied(
                    replace(new_version, columns=dict(rows.dtypes), notes=notes), batch
                )
            )
        return self

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> Self:
        """Compact each partition's small files. Other files are left as is, so a second compaction is a no-op."""
        snapshot = self.current()
        file_sizes = self.file_sizes()
        groups = _plan_compaction_groups(file_sizes, file_bytes)
        if groups:
            file_to_group = {
                file: group_id
                for group_id, group in enumerate(groups)
                for file in group
            }
            num_tasks = max(
                self.spark.sparkContext.defaultParallelism,
                2 * sum(map(file_sizes.get, file_to_group)) // file_bytes + 1,
            )
            groups_df = self.spark.createDataFrame(
                pa.table(
                    {"file": [*file_to_group], "merged_file": [*file_to_group.values()]}
                )
            )
            rows = self.read_files(file_to_group, "file").join(groups_df, "file")
            repartitioned_df = rows.repartitionById(
                min(num_tasks, len(groups)), F.col("merged_file").cast("int")
            )
            new_parts = self._write(
                repartitioned_df.select(*snapshot.shown),
                _COMPACTED,
                snapshot.partition_by,
                rebalance=False,
            )
            self.publish(
                self._swapped(
                    snapshot,
                    new_parts,
                    file_to_group,
                    file_sizes.keys() - file_to_group,
                )
            )
        return self

    def file_sizes(self, parts: Collection[str] | None = None) -> dict[str, int]:
        """Map active data file paths to sizes in bytes, optionally only for ``parts``. Lists no more than a scan does."""
        version = self.current()
        if not (paths := self._paths(version.parts if parts is None else parts)):
            return {}
        with setting(
            self.spark,
            LISTING_PARALLELISM_KEY,
            self.spark.sparkContext.defaultParallelism,
        ):
            files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        active_files = files.filter(
            f"NOT {_file_filter_sql(version, version.replaced_files)}"
        )
        return dict(
            active_files.selectExpr(_relative_path_sql(version), "length")
            .coalesce(_FILE_SIZE_TASKS)
            .collect()
        )

    def read(self, *extra_columns: str) -> DataFrame:
        """Read the current version. ``extra_columns`` can include stored ``notes`` columns, ``batch`` or ``file``."""
        version = self.current()
        return self._scan(version, self._paths(version.parts), *extra_columns)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows in the current version that were written by the given batch."""
        version = self.current()
        return self._scan(
            version,
            self._paths(
                part for part in version.parts if _get_batch_name(part) == batch
            ),
        )

    def read_files(self, files: Collection[str], *extra_columns: str) -> DataFrame:
        """Read the given data files without opening any others."""
        version = self.current()
        return self._scan(
            version,
            self._paths(set(map(_get_part_path, files))),
            *extra_columns,
            where=_file_filter_sql(version, files),
        )

    def read_partitions(self, pattern: str) -> DataFrame:
        """Read the partitions whose value matches a glob pattern, without listing files in other partitions."""
        version = self.current()
        partition_paths = [
            path
            for part in version.parts
            for path in self.folder.paths(f"{part}/*={pattern}")
        ]
        return self._scan(version, partition_paths)

    def select_statement(self) -> str:
        """Return a Spark SQL query that reads the current version without this library."""
        version = self.current()
        return f"SELECT * EXCEPT (batch) FROM {self._subquery(version, version.parts)}"

    def _subquery(self, version: Version, parts: Sequence[str]) -> str:
        cast_columns = ", ".join(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in version.shown.items()
        )
        root = escape_glob(self.folder.full_path())
        is_replaced = _file_filter_sql(version, version.replaced_files)
        part_queries = [
            f"SELECT {cast_columns}, '{_get_batch_name(part)}' AS batch FROM parquet.`{root}/{part}` WHERE NOT {is_replaced}"
            for part in parts
        ]
        null_columns = ", ".join(f"NULL AS `{name}`" for name in version.shown)
        empty_query = (
            f"SELECT {cast_columns}, '' AS batch FROM (SELECT {null_columns}) LIMIT 0"
        )
        return f"({' UNION ALL '.join(part_queries) or empty_query})"

    def _paths(self, parts: Iterable[str]) -> list[str]:
        return [escape_glob(f"{self.folder.path}/{part}") for part in parts]

    def _scan(
        self,
        version: Version,
        paths: list[str],
        *extra_columns: str,
        where: str = "true",
    ) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"nothing is stored at {self.folder.path}")
        schema = ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in version.columns.items()
        )
        reader = self.spark.read.schema(f"{schema}, write string, batch string").option(
            "basePath", self.folder.path
        )
        with setting(
            self.spark,
            LISTING_PARALLELISM_KEY,
            self.spark.sparkContext.defaultParallelism,
        ):
            rows = reader.parquet(*paths).filter(
                f"{where} AND NOT {_file_filter_sql(version, version.replaced_files)}"
            )
        extra_exprs = (
            F.expr(f"{_relative_path_sql(version)} AS file") if name == "file" else name
            for name in extra_columns
        )
        return rows.select(*version.shown, *extra_exprs)

    def _write(
        self,
        rows: Rows,
        batch: str,
        partition_by: Sequence[str],
        rebalance: bool = True,
    ) -> list[str]:
        """Stage the rows without committing them. Return a list with the new part, or an empty list if it has no files."""
        if isinstance(rows, StagedRows):
            staging_dir = rows.draft
        elif not partition_by:
            with self.draft() as staging_dir:
                (staging_dir / f"batch={batch}").write_parquet(rows.write)
        else:
            # Rebalancing writes one file per small partition and splits large partitions across tasks. Byte size
            # understates the cost of opening files, so small tasks are not coalesced below the core count.
            output_df = rows.hint("rebalance", *partition_by) if rebalance else rows
            min_partition_size_key = (
                "spark.sql.adaptive.coalescePartitions.minPartitionSize"
            )
            with self.draft() as staging_dir, setting(
                rows.sparkSession, min_partition_size_key, 1
            ):
                (staging_dir / f"batch={batch}").write_parquet(
                    output_df.write.partitionBy(*partition_by)
                )
        return (
            [f"{staging_dir.name}/batch={batch}"]
            if staging_dir.last_name(f"batch={batch}/[a-zA-Z]*")
            else []
        )

    def _swapped(
        self,
        snapshot: Version,
        new_parts: list[str],
        removed_files: Iterable[str],
        retained_paths: Collection[str],
    ) -> Version:
        """Return the current version with the data in ``snapshot`` replaced by ``new_parts``.

        The files and parts in ``retained_paths`` are preserved, as are appends committed since the snapshot.
        """
        latest = self.current()
        if (
            list(latest.parts[: len(snapshot.parts)]) != list(snapshot.parts)
            or latest.replaced_files != snapshot.replaced_files
        ):
            raise OSError(
                f"could not publish to {self.folder.path}: another writer got there first"
            )
        retained_parts = set(map(_get_part_path, retained_paths))
        return replace(
            latest,
            parts=[
                *(part for part in snapshot.parts if part in retained_parts),
                *new_parts,
                *latest.parts[len(snapshot.parts) :],
            ],
            replaced_files=[
                file
                for file in (*snapshot.replaced_files, *removed_files)
                if _get_part_path(file) in retained_parts
            ],
        )


class KeyedTable(Table):
    """A merge-on-read table for row-level changes, such as streaming upserts.

    Writes append only the changes. Reads merge the changes since the last compaction with the unchanged
    rows of the compacted base part. An optional ``view``, a SQL template over ``{rows}``, is applied to the result.
    """

    def __init__(self, folder: Folder, key: Sequence[str], view: str | None = None):
        super().__init__(folder)
        self.key, self.view = key, view

    def upsert(self, changes_df: DataFrame, batch: str) -> Self:
        """Upsert one row per key, deleting keys whose ``removed`` flag is true. Batch names must be ascending."""
        return self.append(_with_tombstone_flag(changes_df), batch)

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> Self:
        """Merge the changes into a single base part to keep reads cheap. Concurrent upserts are preserved."""
        snapshot = self.current()
        if len(snapshot.parts) > 1:
            rows = _with_tombstone_flag(self._resolved(snapshot, "{rows}")).hint(
                "rebalance"
            )
            with setting(
                self.spark,
                "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                file_bytes,
            ):
                new_parts = self._write(rows, _COMPACTED, ())
            self.publish(self._swapped(snapshot, new_parts, (), ()))
        return self

    def read(self) -> DataFrame:
        return self._resolved(self.current(), self.view or "{rows}")

    def select_statement(self) -> str:
        version = self.current()
        base_sql, changes_sql = (
            self._subquery(version, parts)
            for parts in (version.parts[:1], version.parts[1:])
        )
        return self._statement(version, self.view or "{rows}").format(
            base=base_sql, recent=changes_sql
        )

    def _resolved(self, version: Version, view: str) -> DataFrame:
        base_paths = self._paths(version.parts[:1])
        change_paths = self._paths(version.parts[1:])
        base_df = self._scan(version, base_paths)
        changes_df = self._scan(version, change_paths, "batch")
        return self.spark.sql(
            self._statement(version, view), base=base_df, recent=changes_df
        )

    def _statement(self, version: Version, view: str) -> str:
        columns = _format_column_list(version.shown)
        join_condition = " AND ".join(f"b.`{name}` <=> r.`{name}`" for name in self.key)
        unchanged_sql = f"SELECT {columns} FROM {{base}} b ANTI JOIN {{recent}} r ON {join_condition}"
        latest_sql = f"SELECT max_by(struct({columns}), batch) AS latest FROM {{recent}} GROUP BY {_format_column_list(self.key)}"
        merged_sql = f"{unchanged_sql} UNION ALL SELECT latest.* FROM ({latest_sql})"
        return view.replace(
            "{rows}",
            f"(SELECT * EXCEPT (removed) FROM ({merged_sql}) WHERE NOT removed)",
        )


def _with_tombstone_flag(rows: DataFrame) -> DataFrame:
    return (
        rows if "removed" in rows.columns else rows.withColumn("removed", F.lit(False))
    )
