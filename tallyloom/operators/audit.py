"""Load audit reports: rejected lines, rejection reasons and data profiles of the raw uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.csv_fields import unquote
from tallyloom.functions.dates import (
    clean_date_text,
    in_iso_order,
    detect_date_format,
    read_date,
    with_dashes,
)
from tallyloom.functions.measures import most_frequent, round_money, sum_if
from tallyloom.functions.rows import explode_entries
from tallyloom.functions.text import strip
from tallyloom.operators.cleaning import check_lines, reject_stage
from tallyloom.operators.parsing import skip_header_lines, get_raw_field, split_lines
from tallyloom.schemas import DATE_FIELDS


def get_rejected_lines(
    checked_lines: DataFrame, *id_cols: str, text: str = "line_text"
) -> DataFrame:
    """Return the ``id_cols``, stage, reason and full text of each rejected line."""
    return checked_lines.filter("reason IS NOT NULL").select(
        *id_cols, reject_stage(), "reason", text
    )


def count_rejects_by_reason(checked_lines: DataFrame) -> DataFrame:
    """Count rejected lines and affected files by stage and reason."""
    return (
        get_rejected_lines(checked_lines, "file_name")
        .groupBy("stage", "reason")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )


def find_unparseable_dates(checked_lines: DataFrame, *id_cols: str) -> DataFrame:
    """Return one row for each non-empty date field that failed to parse in a loaded line."""
    unparsed_dates = {
        name: F.when(F.isnull(name), F.col(f"{name}_text")) for name in DATE_FIELDS
    }
    return (
        checked_lines.filter("reason IS NULL")
        .select(
            *id_cols,
            "row_id",
            explode_entries(unparsed_dates).alias("field_name", "date_text"),
        )
        .filter("date_text IS NOT NULL")
        .select(*id_cols, "field_name", "row_id", "date_text")
    )


def build_load_issues(checked_lines: DataFrame) -> DataFrame:
    """Build a load's issue log: ``dropped`` lines with their text, and unparseable dates in loaded lines."""
    rejected_lines = get_rejected_lines(
        checked_lines, "file_name", "row_id"
    ).selectExpr(
        "file_name", "row_id", "true AS dropped", "reason", "line_text AS text"
    )
    date_issues = find_unparseable_dates(checked_lines, "file_name").selectExpr(
        "file_name",
        "row_id",
        "false AS dropped",
        "'unreadable_' || field_name AS reason",
        "date_text AS text",
    )
    return rejected_lines.unionByName(date_issues)


def file_audit(lines: DataFrame) -> DataFrame:
    """Count skipped, rejected and loaded lines per file, with the date range and total sales of the loaded rows."""
    outcome = (
        F.when(F.col("line_no") == 1, "skipped")
        .when(F.isnull("reason"), "loaded")
        .otherwise(reject_stage())
    )
    is_loaded = outcome == "loaded"
    loaded_order_date = F.when(is_loaded, F.col("order_date"))
    return (
        check_lines(lines)
        .groupBy("file_name")
        .agg(
            F.min("uploaded_at").alias("uploaded_at"),
            F.count("*").alias("total_lines"),
            F.count_if(outcome == "skipped").alias("skipped_lines"),
            F.count_if(outcome == "parse").alias("parse_rejects"),
            F.count_if(outcome == "clean").alias("clean_rejects"),
            F.count_if(is_loaded).alias("loaded_rows"),
            F.count_if(is_loaded & F.isnull("order_date")).alias("undated_rows"),
            F.min(loaded_order_date).alias("first_order_date"),
            F.max(loaded_order_date).alias("last_order_date"),
            round_money(sum_if(is_loaded, "sales")).alias("total_sales"),
        )
    )


def profile_date_formats(lines: DataFrame) -> DataFrame:
    """Count dates by file, field and format, including how many have an ambiguous day/month order.

    Date strings have low cardinality within a file, so they are aggregated before parsing.
    """
    text = F.col("text")
    date_format = (
        F.when(text == "", "blank")
        .when(F.isnull("date"), "unreadable")
        .otherwise(detect_date_format(text))
    )
    is_ambiguous = F.expr(
        "startswith(layout, 'm') AND day(date) <= 12 AND day(date) != month(date)"
    )
    date_entries = explode_entries({name: get_raw_field(name) for name in DATE_FIELDS})
    return (
        split_lines(skip_header_lines(lines))
        .filter("reason IS NULL")
        .select("file_name", date_entries.alias("field_name", "text"))
        .groupBy("file_name", "field_name", "text")
        .count()
        .withColumn("text", unquote(text))
        .withColumns({"date": with_dashes(text), "text": clean_date_text(text)})
        .withColumn("date", read_date(in_iso_order(F.col("date"))))
        .withColumn("layout", date_format)
        .groupBy("file_name", "field_name", "layout")
        .agg(
            F.sum("count").alias("value_count"),
            sum_if(is_ambiguous, "count").alias("ambiguous_count"),
        )
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile each string column: null, blank, padded and distinct counts, maximum length and most frequent value."""
    value, trimmed = F.col("value"), F.col("trimmed")
    count_exprs = {
        "total_rows": F.sum("count"),
        "null_count": sum_if(value.isNull(), "count"),
        "blank_count": sum_if(trimmed == "", "count"),
        "padded_count": sum_if((trimmed != "") & (trimmed != value), "count"),
        "distinct_count": F.count(value),
    }
    profile = (
        records.select(F.posexplode(F.array(*records.columns)).alias("place", "value"))
        .groupBy("place", "value")
        .count()
        .withColumn("trimmed", strip(value))
        .groupBy("place")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max(F.length(value)).cast("long").alias("max_length"),
            most_frequent("value", "count").alias("top_value"),
            F.max(F.when(value.isNotNull(), F.col("count"))).alias("top_count"),
        )
    )
    all_fields = records.sparkSession.sql(
        "SELECT posexplode(?) AS (place, field_name)", [records.columns]
    )
    return (
        all_fields.join(profile, "place", "left")
        .fillna(0, list(count_exprs))
        .drop("place")
    )
