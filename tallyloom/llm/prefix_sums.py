"""Two-pass distributed prefix sums that compute each row's global offset without shuffling the rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.ragged import lengths_to_offsets
from tallyloom.sources.scratch import Materializer

LOCAL_OFFSETS_SCHEMA = "part int, offset long"


def add_local_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First pass, run in a task: add the partition id (``part``) and the exclusive prefix sum of ``size`` (``offset``)."""
    partition_id = TaskContext.get().partitionId()
    running_total = 0
    for batch in batches:
        offsets = running_total + lengths_to_offsets(batch["size"].to_numpy())
        running_total = offsets[-1]
        partition_ids = pa.array(np.full(len(batch), partition_id, np.int32))
        yield batch.append_column("part", partition_ids).append_column(
            "offset", pa.array(offsets[:-1])
        )


def with_global_offsets(local_offsets: DataFrame) -> DataFrame:
    """Second pass: add the total size of all preceding partitions to each ``offset``.

    The first pass must be materialized so that a recomputed task cannot assign different offsets.
    The single-task window and the broadcast handle only one row per partition.
    """
    partition_sizes = local_offsets.groupBy("part").agg(F.sum("size").alias("size"))
    base_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    return (
        local_offsets.join(
            F.broadcast(partition_sizes.select("part", base_offset.alias("earlier"))),
            "part",
        )
        .withColumn("offset", F.col("earlier") + F.col("offset"))
        .drop("part", "earlier")
    )


def with_offsets_by(
    df: DataFrame, order_by: list[Column | str], store: Materializer
) -> DataFrame:
    """Add ``offset``, the total ``size`` of all preceding rows in the given sort order."""
    local_offsets = df.orderBy(*order_by).mapInArrow(
        add_local_offsets, f"{df.schema.toDDL()}, {LOCAL_OFFSETS_SCHEMA}"
    )
    return with_global_offsets(store(local_offsets))
