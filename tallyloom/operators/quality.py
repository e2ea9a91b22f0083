"""Post-load data quality checks for the sales table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import share, sum_if
from tallyloom.functions.text import is_blank
from tallyloom.operators.merging import deduplicate_with_counts


def _row_checks() -> dict[str, Column]:
    """Map each row-level check name to its failure condition."""
    return {
        "no_order_date": F.isnull("order_date"),
        "no_ship_date": F.isnull("ship_date"),
        "ship_before_order": F.col("ship_date") < F.col("order_date"),
        "blank_order_id": is_blank(F.col("order_id")),
        "zero_sales": F.col("sales") == 0,
        "negative_sales": F.col("sales") < 0,
        "quantity_not_positive": F.col("quantity") <= 0,
    }


def run_quality_checks(sales: DataFrame) -> DataFrame:
    """Count failing rows per check: implausible values, exact duplicates beyond the first, and row id conflicts."""
    row_count = F.sum("copies")
    version_count = F.count("*")
    failures_per_id = {
        **{
            name: sum_if(condition, "copies")
            for name, condition in _row_checks().items()
        },
        "exact_copy": row_count - version_count,
        "conflicting_row_id": F.when(version_count > 1, row_count),
    }
    check_names = list(failures_per_id)
    return (
        deduplicate_with_counts(sales)
        .groupBy("row_id")
        .agg(
            row_count.alias("total_rows"),
            *(
                failure_count.alias(name)
                for name, failure_count in failures_per_id.items()
            )
        )
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("total_rows", *check_names)
            )
        )
        .unpivot("total_rows", check_names, "check_name", "failed_rows")
        .withColumn("failed_share", share(F.col("failed_rows"), F.col("total_rows")))
        .select("check_name", "failed_rows", "total_rows", "failed_share")
    )
