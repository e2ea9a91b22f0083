"""Handle issues that can only be detected across lines: day-first dates, multiline records and duplicate files.

One file can hold a large share of all lines, so to avoid skew, lines are never partitioned by file name alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.arrays import collect_in_order
from tallyloom.functions.csv_fields import (
    ends_in_open_quote,
    has_fields,
    has_odd_quotes,
)
from tallyloom.functions.dates import is_year_last
from tallyloom.operators.cleaning import select_valid_sales, check_lines
from tallyloom.operators.large_groups import (
    FILE_BLOCK_KEYS,
    line_block_id,
    skew_aware_join,
    sum_preceding_blocks,
    with_running_sums,
)
from tallyloom.operators.parsing import (
    MAX_FIELD_LENGTH,
    skip_header_lines,
    get_field_text,
)
from tallyloom.schemas import DATE_FIELDS, RECORD_FIELDS
from tallyloom.sources.scratch import materialize

# Upper bound on a loadable record: 21 maximum-length fields of escaped quotes, plus enclosing quotes and delimiters.
_MAX_RECORD_LENGTH = len(RECORD_FIELDS) * (2 * MAX_FIELD_LENGTH + 3)


def _day_first_vote(date_col: str) -> Column:
    """Return 1 if a year-last date is day-first, -1 if month-first, 0 if ambiguous; otherwise null."""
    text = F.col(f"{date_col}_text")
    day = F.day(date_col)
    vote = (
        F.when(day <= 12, 0)
        .when(text.startswith(day.cast("string")), 1)
        .when(day > 12, -1)
    )
    return F.when(is_year_last(text), vote)


def repair_day_first(lines: DataFrame) -> DataFrame:
    """Return the dates of every valid line, corrected in files inferred to use a day-first format.

    A date whose day is above 12 is unambiguous, and each file's format is inferred by majority vote
    of those dates. ``changed`` flags the lines whose dates a regular load would have parsed incorrectly.
    """
    votes = (_day_first_vote(name).alias(f"{name}_vote") for name in DATE_FIELDS)
    valid_lines = check_lines(skip_header_lines(lines)).filter("reason IS NULL")
    line_dates = materialize(
        valid_lines.select("file_name", "line_no", "row_id", *DATE_FIELDS, *votes)
    )
    net_votes = F.sum(
        F.expr("coalesce(order_date_vote, 0) + coalesce(ship_date_vote, 0)")
    )
    date_formats = materialize(
        line_dates.groupBy("file_name").agg((net_votes > 0).alias("day_first"))
    )
    repaired_dates = []
    for name in DATE_FIELDS:
        swapped = F.make_date(F.year(name), F.day(name), F.month(name))
        needs_swap = F.col("day_first") & (F.col(f"{name}_vote") == 0)
        repaired_dates.append(
            F.when(needs_swap, swapped).otherwise(F.col(name)).alias(name)
        )
    changed = (F.struct(*repaired_dates) != F.struct(*DATE_FIELDS)).alias("changed")
    dates_with_format = skew_aware_join(
        line_dates, date_formats, ["file_name"], "inner", spread_by=["line_no"]
    )
    return dates_with_format.select(
        "file_name", "line_no", "row_id", "day_first", *repaired_dates, changed
    )


def _find_multiline_spans(fragments: DataFrame) -> DataFrame:
    """Find spans of consecutive fragments from an open quote to the next line with an odd number of quotes.

    Spans are measured from differences of running sums before any text is collected. A span is dropped
    if it is too long to be a record or has more quote-opening lines than a record has fields (each such
    line adds a field). This bounds both the text size of a span and the number of spans sharing a line.
    """
    text = F.col("line_text")
    fragment_stats = fragments.withColumns(
        {
            "opens": ends_in_open_quote(text),
            "odd": has_odd_quotes(text),
            "size": F.length(text),
        }
    )
    running_sums = with_running_sums(
        fragment_stats.drop("line_text"),
        lines_seen=F.lit(1),
        odd_seen=F.col("odd").cast("int"),
        opens_seen=F.col("opens").cast("int"),
        text_seen=F.col("size") + 1,
    )
    boundaries = materialize(
        running_sums.filter("opens OR odd").selectExpr("file_name", "struct(*) AS mark")
    )
    span_starts = boundaries.filter("mark.opens").selectExpr(
        "file_name", "mark.odd_seen + 1 AS closer", "mark AS head"
    )
    span_ends = boundaries.filter("mark.odd").selectExpr(
        "file_name", "mark.odd_seen AS closer", "mark AS tail"
    )
    return (
        span_starts.join(span_ends, ["file_name", "closer"])
        .filter("tail.line_no - head.line_no = tail.lines_seen - head.lines_seen")
        .filter(F.expr("tail.opens_seen - head.opens_seen") <= len(RECORD_FIELDS))
        .filter(
            F.expr("head.size + tail.text_seen - head.text_seen") <= _MAX_RECORD_LENGTH
        )
        .selectExpr(
            "file_name", "head.line_no AS first_line", "tail.line_no AS last_line"
        )
    )


def recover_multiline_records(lines: DataFrame) -> DataFrame:
    """Recover sales records that a load rejects because a quoted field contains a line break."""
    short_lines = skip_header_lines(lines).filter(
        ~has_fields(F.col("line_text"), len(RECORD_FIELDS))
    )
    fragments = materialize(short_lines.select("file_name", "line_no", "line_text"))
    joined_text = F.array_join(collect_in_order("line_text", "line_no"), "\n")
    candidates = (
        _find_multiline_spans(fragments)
        .withColumn("line_no", F.explode(F.sequence("first_line", "last_line")))
        .join(fragments, ["file_name", "line_no"])
        .groupBy("file_name", "first_line")
        .agg(F.count("*").alias("line_count"), joined_text.alias("line_text"))
        .withColumnRenamed("first_line", "line_no")
    )
    records = check_lines(candidates).filter(F.size("fields") == len(RECORD_FIELDS))
    return select_valid_sales(
        records,
        "file_name",
        "line_no",
        "line_count",
        get_field_text("product_name").alias("product_name"),
    )


def _compute_file_digests(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute a 240-bit digest per file in ``blocks`` by XORing SHA-256 hashes of each line and its position."""
    offsets = materialize(
        blocks.select(
            *FILE_BLOCK_KEYS, sum_preceding_blocks("line_count").alias("lines_before")
        )
    )
    position = F.col("lines_before") + F.row_number().over(
        Window.partitionBy(*FILE_BLOCK_KEYS).orderBy("line_no")
    )
    hash_chunks = (
        F.conv(F.substring("placed_hash", start, 15), 16, 10).cast("long")
        for start in (1, 16, 31, 46)
    )
    return (
        lines.select("*", line_block_id())
        .join(offsets, FILE_BLOCK_KEYS)
        .withColumn("text_hash", F.sha2("line_text", 256))
        .withColumn(
            "placed_hash", F.sha2(F.concat("text_hash", position.cast("string")), 256)
        )
        .groupBy("file_name")
        .agg(
            F.array(*map(F.bit_xor, hash_chunks)).alias("digest"),
            F.min("uploaded_at").alias("uploaded_at"),
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Match each file to the earliest upload with the same lines in the same order.

    An order-independent checksum rules out most files without shuffling lines. Only files with
    matching checksums are read again and compared by an order-sensitive 240-bit digest.
    """
    aggregates = (
        F.sum("line_count").alias("line_count"),
        F.bit_xor("checksum").alias("checksum"),
    )
    hashed_lines = lines.withColumns(
        {"line_count": F.lit(1), "checksum": F.xxhash64("line_text")}
    )
    blocks = materialize(
        hashed_lines.groupBy("file_name", line_block_id()).agg(*aggregates)
    )
    files = blocks.groupBy("file_name").agg(*aggregates)
    duplicate_checksums = (
        files.groupBy("line_count", "checksum").count().filter("count > 1")
    )
    candidates = files.join(
        duplicate_checksums, ["line_count", "checksum"], "left_semi"
    )

    digests = materialize(
        _compute_file_digests(lines, blocks.join(candidates, "file_name", "left_semi"))
    )
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("uploaded_at", "file_name")).alias("original")
    )
    return (
        files.join(digests.join(originals, "digest"), "file_name", "left")
        .select(
            "file_name",
            "line_count",
            F.coalesce("original.file_name", "file_name").alias("original_file"),
        )
        .withColumn("is_repeat", F.col("original_file") != F.col("file_name"))
    )
