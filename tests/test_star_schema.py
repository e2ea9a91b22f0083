"""Tests for surrogate key uniqueness, stability across rebuilds and referential integrity."""

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import star_schema
from tallyloom.operators.star_schema import DIMENSIONS, check_referential_integrity
from tallyloom.plans.upkeep.jobs import sales_star_schema
from tests.building import make_order_line, write_tables


def build_customer_keys(
    spark, input_dir, customer_ids: list[str], warehouse_dir: str | None = None
) -> dict[str, int]:
    data_dir = write_tables(
        input_dir,
        order_lines=[
            make_order_line(customer_id=customer_id) for customer_id in customer_ids
        ],
    )
    return dict(
        sales_star_schema(spark, data_dir, warehouse_dir)
        .select("customer_id", "customer_key")
        .collect()
    )


def test_surrogate_keys_map_one_to_one_to_natural_keys(spark, awkward_dir):
    facts = sales_star_schema(spark, awkward_dir).collect()
    assert (
        len(facts) == spark.read.parquet(f"{awkward_dir}/order_lines.parquet").count()
    )
    for dimension in DIMENSIONS:
        pairs = {
            (fact[dimension.key], tuple(fact[name] for name in dimension.identity))
            for fact in facts
        }
        assert len(pairs) == len(dict(pairs)) == len(
            {natural_key for _, natural_key in pairs}
        ) and None not in dict(pairs)


def test_surrogate_keys_are_stable_across_warehouses_when_rows_are_added(
    spark, tmp_path
):
    assert (
        build_customer_keys(spark, tmp_path / "few", ["b"]).items()
        < build_customer_keys(spark, tmp_path, ["a", "b"]).items()
    )


def test_new_member_gets_distinct_key_on_hash_collision(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(
        star_schema, "_usual_key", lambda: F.length("member").cast("long")
    )
    keys_before = build_customer_keys(spark, tmp_path / "few", ["b"], warehouse.root)
    keys_after = build_customer_keys(
        spark, tmp_path / "more", ["a", "b"], warehouse.root
    )
    assert keys_after["a"] != keys_after["b"] == keys_before["b"]


@pytest.mark.parametrize("stored_keys", [[2], [1, 1]])
def test_referential_integrity_check_raises_on_missing_or_duplicate_dimension_key(
    spark, stored_keys
):
    facts_df, customers_df = (
        spark.createDataFrame(zip(keys), "customer_key long")
        for keys in ([1], stored_keys)
    )
    with pytest.raises(ValueError, match="customer key 1 has"):
        check_referential_integrity(facts_df, {DIMENSIONS[0]: customers_df})
