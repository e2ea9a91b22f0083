"""Column expressions for small arrays, such as the monthly values of one series."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_in_order(value_col: str, order_col: str) -> Column:
    """Collect a group's non-null values into an array sorted by ``order_col``. Use only on groups of bounded size."""
    return F.array_compact(
        F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]
    )


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays, truncating to the shorter one."""
    products = F.array_compact(F.zip_with(left, right, lambda x, y: x * y))
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle elements if its size is even."""
    size = F.size(values)
    return (values[F.shiftright(size - 1, 1)] + values[F.shiftright(size, 1)]) / 2
