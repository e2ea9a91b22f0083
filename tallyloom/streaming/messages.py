"""Streaming jobs for queue messages. Each takes a ``feeds.message_feed`` and returns the started query.

No job uses a watermark, because dropping late rows would make results depend on delivery order.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyloom.functions.measures import (
    HIGH_VALUE_THRESHOLD,
    round_money,
    profit_status,
    sum_if,
)
from tallyloom.functions.periods import MICROS_PER_HOUR, utc_date, utc_hour
from tallyloom.operators.audit import get_rejected_lines
from tallyloom.operators.cleaning import select_valid_sales, check_lines, clean_payloads
from tallyloom.operators.merging import get_latest_versions
from tallyloom.schemas import SALES_COLUMNS
from tallyloom.sources.scratch import cached
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming.sinks import start_upsert_stream, start

LATE_AFTER_HOURS = 24

# Alert when a store has at least ALERT_MIN_REJECTS rejects in a day and a reject rate above 1 / ALERT_ONE_IN.
ALERT_MIN_REJECTS = 2
ALERT_ONE_IN = 5

_ENVELOPE_COLUMNS = ("message_id", "published_at", "store_id")

_ORDER_TOTALS_SQL = """
SELECT order_id, sum(lines) AS line_count, round(sum(sales), 2) AS total_sales, round(sum(profit), 2) AS total_profit,
       max(published_at) AS last_published_at, if(total_profit > 0, 'Profitable', 'Loss') AS profit_status
FROM {rows}
GROUP BY order_id
"""


def _deduplicate_arrow_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep only the latest row per key within each Arrow batch.

    Keyed stateful operators do no map-side combine, so a hot key, such as a message that is repeatedly
    redelivered or a line that is repeatedly corrected, would overload one task.
    """

    def keep_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(
                [("published_at", "descending"), ("message_id", "descending")]
            )
            yield sorted_batch.take(
                np.unique(
                    sorted_batch[key].dictionary_encode().indices, return_index=True
                )[1]
            )

    return df.mapInArrow(keep_latest, df.schema)


def _deduplicate_messages(parsed_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns from each message's first delivery. Payloads are parsed upstream to avoid shuffling them."""
    return _deduplicate_arrow_batches(
        parsed_df.select(*_ENVELOPE_COLUMNS, *columns), "message_id"
    ).dropDuplicates(["message_id"])


def ingest_messages(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each message exactly once to ``message_sales``, or to ``rejected_messages`` with its reject reason."""
    sales_table = warehouse.table("message_sales")
    quarantine_table = warehouse.table("rejected_messages")
    validated_df = check_lines(messages, "payload")
    rejected_payload = F.when(F.isnotnull("reason"), F.col("payload")).alias("payload")
    deduplicated_df = _deduplicate_messages(
        validated_df, *SALES_COLUMNS, "reason", rejected_payload
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df) as cached_df:
            quarantine_table.append(
                get_rejected_lines(cached_df, *_ENVELOPE_COLUMNS, text="payload"),
                batch_name,
            )
            sales_table.append(
                select_valid_sales(cached_df, *_ENVELOPE_COLUMNS), batch_name
            )

    return start(deduplicated_df, "append", sales_table, write_batch, interval)


def alert_high_value(
    messages: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> StreamingQuery:
    """Append an alert to ``high_value_alerts`` for each high-value message, including its profit status."""
    high_value_df = clean_payloads(messages, *_ENVELOPE_COLUMNS).where(
        F.col("sales") > threshold
    )
    alerts_df = _deduplicate_messages(
        high_value_df,
        "order_id",
        "order_date",
        "sales",
        "profit",
        "quantity",
        profit_status("profit"),
    )
    table = warehouse.table("high_value_alerts")
    return start(alerts_df, "append", table, table.append, interval)


def keep_hourly_sales(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_sales`` per store and UTC sale hour, counting messages published over a day late separately."""
    sold_at = F.coalesce("sold_at", "published_at")
    late = F.col("late")
    is_late = (
        F.unix_micros("published_at") - F.unix_micros(sold_at)
        > LATE_AFTER_HOURS * MICROS_PER_HOUR
    )
    sales_df = clean_payloads(messages, *_ENVELOPE_COLUMNS, "sold_at")
    key_columns = ["store_id", "hour_start"]
    hourly_df = (
        _deduplicate_messages(
            sales_df,
            "sales",
            "profit",
            utc_hour(sold_at).alias("hour_start"),
            is_late.alias("late"),
        )
        .groupBy(*key_columns)
        .agg(
            F.count_if(~late).alias("line_count"),
            round_money(sum_if(~late, "sales")).alias("total_sales"),
            round_money(sum_if(~late, "profit")).alias("total_profit"),
            F.count_if(late).alias("late_count"),
        )
    )
    return start_upsert_stream(
        hourly_df, warehouse.keyed_table("hourly_sales", key_columns), interval
    )


def keep_reject_rates(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``reject_rates`` per store and UTC day, setting ``alert`` when the reject thresholds are met."""
    rejected_count = F.col("rejected_count")
    message_count = F.col("message_count")
    rates_df = (
        _deduplicate_messages(check_lines(messages, "payload"), "reason", "order_date")
        .groupBy("store_id", utc_date(F.col("published_at")).alias("publish_date"))
        .agg(
            F.count("*").alias("message_count"),
            F.count("reason").alias("rejected_count"),
            F.count_if(F.isnull("reason") & F.isnull("order_date")).alias(
                "undated_count"
            ),
        )
        .withColumn("reject_share", rejected_count / message_count)
        .withColumn(
            "alert",
            (rejected_count >= ALERT_MIN_REJECTS)
            & (ALERT_ONE_IN * rejected_count > message_count),
        )
    )
    return start_upsert_stream(
        rates_df,
        warehouse.keyed_table("reject_rates", ["store_id", "publish_date"]),
        interval,
    )


def _get_latest_lines(messages: DataFrame) -> DataFrame:
    """Return the latest version of each line. Redeliveries cannot change a maximum, so no deduplication is needed."""
    versions_df = clean_payloads(messages, *_ENVELOPE_COLUMNS).select(
        *SALES_COLUMNS, "message_id", "published_at"
    )
    return get_latest_versions(versions_df, ["published_at", "message_id"])


def keep_current_sales(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``current_sales`` by upserting the latest version of each order line."""
    return start_upsert_stream(
        _get_latest_lines(messages),
        warehouse.keyed_table("current_sales", ["row_id"]),
        interval,
    )


def _build_line_changelog(messages: DataFrame) -> DataFrame:
    """Emit each new line version with ``sign`` 1, and retract the version it supersedes with ``sign`` -1.

    The state holds the latest version of each line. Row ids that differ only in their last two characters
    share a state key, so one function call handles a range of consecutive lines.
    """
    column_types = {
        "published_at": "long",
        "message_id": "long",
        "row_id": "string",
        "order_id": "string",
    }
    column_types |= {"sales": "double", "profit": "double"}

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = {line[2]: line for line in zip(*state.get)} if state.exists else {}
        latest = dict(previous)
        for pdf in batches:
            for line in zip(*(pdf[name].tolist() for name in column_types)):
                latest[line[2]] = max(line, latest.get(line[2], line))
        if added := [
            line for row_id, line in latest.items() if line != previous.get(row_id)
        ]:
            state.update(tuple(map(list, zip(*latest.values()))))
            retracted = [
                (*previous[line[2]], -1) for line in added if line[2] in previous
            ]
            yield pd.DataFrame(
                [(*line, 1) for line in added] + retracted,
                columns=[*column_types, "sign"],
            )

    versions_df = clean_payloads(messages, *_ENVELOPE_COLUMNS).withColumn(
        "published_at", F.unix_micros("published_at")
    )
    output_schema = ", ".join(
        f"{name} {sql_type}"
        for name, sql_type in (column_types | {"sign": "long"}).items()
    )
    state_schema = ", ".join(
        f"{name} array<{sql_type}>" for name, sql_type in column_types.items()
    )
    return (
        _deduplicate_arrow_batches(versions_df.select(*column_types), "row_id")
        .withColumn("id_range", F.expr("left(row_id, length(row_id) - 2)"))
        .groupBy("id_range")
        .applyInPandasWithState(
            update_state,
            output_schema,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("published_at", F.timestamp_micros("published_at"))
    )


def keep_order_profitability(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``current_orders`` with each order's totals and profit status, based on its latest line versions.

    A micro-batch touches only the state of its own lines. Each order is stored as one partial aggregate per
    publish timestamp (usually just one), and these are summed on read. This spreads a standing order
    across tasks and lets a correction retract an order's latest timestamp.
    """
    # Spark's correctness check for chained stateful operators concerns watermarks, which this query does not use.
    messages.sparkSession.conf.set(
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled", "false"
    )
    # Aggregate extreme amounts separately: adding and retracting one would lose the others' cents to float rounding.
    magnitude = F.expr(
        "int(log(1e9, greatest(abs(sales), abs(profit), 1))) AS magnitude"
    )
    partial_totals_df = (
        _build_line_changelog(messages)
        .groupBy("order_id", "published_at", magnitude)
        .agg(
            F.sum("sign").alias("lines"),
            *(F.expr(f"sum(sign * {name}) AS {name}") for name in ("sales", "profit")),
        )
        .withColumn("removed", F.col("lines") == 0)
    )
    table = warehouse.keyed_table(
        "current_orders", ["order_id", "published_at", "magnitude"], _ORDER_TOTALS_SQL
    )
    return start_upsert_stream(partial_totals_df, table, interval)
