"""Exactly-once streaming writes to warehouse tables.

After a restart, Spark replays a micro-batch with the same batch id. The table's batch name combines
the query id and the batch id, which makes replayed writes idempotent.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.sources.tables import KeyedTable, Table, format_batch_name

_PROGRESS, _WRITER = "_stream", "stream."


def _validate_writer(table: Table) -> str:
    """Return the stream's writer id, raising an error if another stream has written to the table."""
    writer_id = (
        _WRITER + json.loads(table.folder.read_text(f"{_PROGRESS}/metadata"))["id"]
    )
    if any(
        name.startswith(_WRITER) and name != writer_id
        for name in table.current().applied
    ):
        raise RuntimeError(
            f"{table.folder.path} was written with another checkpoint: restore it or use a new table"
        )
    return writer_id


def start(
    rows: DataFrame,
    output_mode: str,
    table: Table,
    write: Callable[[DataFrame, str], object],
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a stream into ``table``, calling ``write(batch_df, batch_name)`` for each micro-batch.

    ``write`` must write to ``table`` last. The checkpoint is stored in the table's folder, as neither
    is valid without the other. With an ``interval`` such as '1 minute', the query keeps running;
    otherwise it stops after processing all available data.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = format_batch_name(_validate_writer(table), batch_id)
        if table.has_batch(batch_name):
            # A replayed batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch_df, batch_name)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{table.folder.path}/{_PROGRESS}")
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    aggregates_df: DataFrame, table: KeyedTable, interval: str | None
) -> StreamingQuery:
    """Start or resume a stream that upserts each micro-batch's updated groups into the table."""
    return start(aggregates_df, "update", table, table.upsert, interval)
