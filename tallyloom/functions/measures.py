"""Business metric definitions shared by loads, reports and streams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An order line is high-value if its sales are strictly above this amount.
HIGH_VALUE_THRESHOLD = 200.0


def round_money(amount: Column | str) -> Column:
    """Round the amount to cents, with ties rounded away from zero."""
    return F.round(amount, 2)


def money_sum(amount: Column | str) -> Column:
    """Sum the amount and round the total to cents."""
    return round_money(F.sum(amount))


def sum_if(condition: Column, amount_col: str) -> Column:
    """Sum the column over rows that match the condition, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(amount_col)).otherwise(0))


def sum_quantity() -> Column:
    """Sum ``quantity`` as a decimal wide enough that valid order lines cannot overflow it."""
    return F.sum(F.col("quantity").cast("decimal(38, 0)"))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name. The sums are not rounded, so they can be re-aggregated."""
    return [
        (sum_quantity() if name == "quantity" else F.sum(name)).alias(name)
        for name in names
    ]


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the group's non-null value with the highest count, breaking ties by smallest value."""
    return F.min(
        F.when(F.isnotnull(value_col), F.struct(-F.col(count_col), value_col))
    )[value_col]


def money_totals() -> list[Column]:
    """Return the ``total_sales`` and ``total_profit`` aggregates."""
    return [
        money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
    ]


def totals() -> list[Column]:
    """Return the ``total_sales``, ``total_profit`` and ``total_quantity`` (null on 64-bit overflow) aggregates."""
    return [*money_totals(), sum_quantity().try_cast("long").alias("total_quantity")]


def mean_margin() -> Column:
    """Return ``avg_profit_margin``, the unweighted mean of line margins rather than total profit over total sales."""
    return F.round(F.avg("profit_margin"), 4).alias("avg_profit_margin")


def zero_if_negligible(tolerance: float, value: Column) -> Column:
    """Replace values with a magnitude below ``tolerance`` with 0 to suppress floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def margin(profit: Column, sales: Column) -> Column:
    """Return profit divided by sales, or 0 when sales are 0."""
    return F.when(sales == 0, 0.0).otherwise(profit / sales)


def share(part: Column, total: Column) -> Column:
    """Return ``part / total``, or null if the total is not positive."""
    return F.when(total > 0, part / total)


def profit_status(profit_col: str) -> Column:
    """Return ``profit_status`` as 'Profitable' or 'Loss'. Breaking even counts as a loss."""
    return (
        F.when(F.col(profit_col) > 0, "Profitable")
        .otherwise("Loss")
        .alias("profit_status")
    )
