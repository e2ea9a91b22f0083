"""Ingestion jobs for raw CSV lines (``csv_lines``) and parsed records (``raw_records``)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import audit, cleaning, parsing, repair
from tallyloom.plans.ingest.load import load_new_files
from tallyloom.sources.inputs import read_lines, read_table, repartition_for_parsing
from tallyloom.sources.warehouse import Warehouse, save_table


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.check_lines(parsing.skip_header_lines(read_lines(spark, data_dir)))


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data_dir, "raw_records"))


def parse_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV lines into records with 21 string fields."""
    return parsing.parse_records(read_lines(spark, data_dir))


def clean_sales_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw string records into typed sales rows."""
    return cleaning.clean_records(_read_raw_records(spark, data_dir))


def clean_records_all_fields(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild a wide table of cleaned records for reporting by customer, location and product."""
    return save_table(
        cleaning.clean_all_fields(_read_raw_records(spark, data_dir)),
        warehouse,
        "clean_records_all_fields",
    )


def ingest_rejected_lines(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the quarantine table of rejected lines, with the rejection stage and reason."""
    rejected = audit.get_rejected_lines(
        _read_validated_lines(spark, data_dir), "file_name", "line_no"
    )
    return save_table(rejected.hint("rebalance"), warehouse, "ingest_rejected_lines")


def ingest_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines and their source files by rejection reason."""
    return audit.count_rejects_by_reason(_read_validated_lines(spark, data_dir))


def ingest_date_warnings(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the log of unparseable dates, which are loaded as null."""
    warnings = audit.find_unparseable_dates(
        _read_validated_lines(spark, data_dir), "file_name", "line_no"
    )
    return save_table(warnings.hint("rebalance"), warehouse, "ingest_date_warnings")


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each file's line count into skipped, rejected and loaded lines."""
    return audit.file_audit(read_lines(spark, data_dir))


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's date formats and count its ambiguous dates."""
    return audit.profile_date_formats(read_lines(spark, data_dir))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 21 string fields before cleaning."""
    return audit.profile_fields(read_table(spark, data_dir, "raw_records"))


def repair_day_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the dates in files that use a day-first format."""
    return repair.repair_day_first(read_lines(spark, data_dir))


def recover_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover sales records that span multiple lines."""
    return repair.recover_multiline_records(read_table(spark, data_dir, "csv_lines"))


def repeated_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files uploaded under different names."""
    return repair.find_duplicate_files(read_table(spark, data_dir, "csv_lines"))


def ingest_new_files_only(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    uploaded_before: datetime | None = None,
) -> DataFrame:
    """Incrementally load unprocessed files, optionally only those that arrived before ``uploaded_before``."""
    lines = read_table(spark, data_dir, "csv_lines")
    return load_new_files(
        lines, Warehouse(spark, warehouse), uploaded_before=uploaded_before
    )
