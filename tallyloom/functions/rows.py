"""Column expressions that generate or number rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_entries(entries: Mapping[str, Column]) -> Column:
    """Unpivot the mapping into label and value columns, with one row per entry."""
    stack_args = (
        arg for label, value in entries.items() for arg in (F.lit(label), value)
    )
    return F.stack(F.lit(len(entries)), *stack_args)


def pushdown_barrier(value: Column) -> Column:
    """Return the value unchanged, exploding a single-element array to block predicate pushdown.

    Catalyst inlines a column's definition into every filter that references it, which recomputes
    expensive expressions such as splitting a line.
    """
    return F.explode(F.array(value))


def row_number_in_partition() -> Column:
    """Return the 1-based row number within the partition, from the lower 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1
