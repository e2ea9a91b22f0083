"""Star schema: customer, product and place dimensions with stable surrogate keys, and a sales fact table.

A surrogate key is a hash of the natural key, so it is stable across rebuilds and can be added to facts without a
shuffle. On a hash collision, the member stored first keeps its key and the other is rehashed.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.measures import most_frequent
from tallyloom.functions.rows import explode_entries
from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.schemas import RECORD_FIELDS
from tallyloom.sources.scratch import Materializer

_SALT_COLUMNS = ["row_id", "order_id", "sales"]


def _usual_key() -> Column:
    return F.xxhash64("member")


@dataclass(frozen=True)
class Dimension:
    name: str
    identity: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def fields(self) -> tuple[str, ...]:
        return self.identity + self.attributes

    def _identified(self) -> list[Column]:
        """Return the natural key columns, normalizing '' to null so that both map to the unknown member.

        Dimensions without attributes treat null and '' as ordinary, distinct values.
        """
        return [
            F.nullif(name, F.lit("")).alias(name) if self.attributes else F.col(name)
            for name in self.identity
        ]

    def _member(self) -> Column:
        return F.to_json(F.struct(*self._identified())).alias("member")

    def _described(self, order_lines: DataFrame) -> DataFrame:
        """Return one row per member with each attribute's most frequent value (null for the unknown member)."""
        variant_counts = order_lines.groupBy(
            *self._identified(), *self.attributes
        ).count()
        if not self.attributes:
            return variant_counts.drop("count")
        is_known = F.isnotnull(self.identity[0])
        attribute_values = {
            name: F.when(is_known, F.nullif(name, F.lit("")))
            for name in self.attributes
        }
        return (
            variant_counts.select(
                *self.identity,
                "count",
                explode_entries(attribute_values).alias("attribute", "value"),
            )
            .groupBy(*self.identity, "attribute", "value")
            .agg(F.sum("count").alias("count"))
            .withColumns(
                {
                    name: F.when(F.col("attribute") == name, F.col("value"))
                    for name in self.attributes
                }
            )
            .groupBy(*self.identity)
            .agg(
                *(most_frequent(name, "count").alias(name) for name in self.attributes)
            )
        )

    def members(
        self, order_lines: DataFrame, existing_members: DataFrame | None = None
    ) -> DataFrame:
        """Build one row per member with its surrogate key, preserving the keys in ``existing_members``."""
        members = self._described(order_lines).select("*", self._member())
        if existing_members is None:
            members = members.withColumn("earlier_key", F.lit(None).cast("long"))
        else:
            existing_keys = existing_members.select(
                self._member(), F.col(self.key).alias("earlier_key")
            )
            members = members.join(existing_keys, "member", "left")
        preferred_key = F.coalesce("earlier_key", _usual_key())
        collision_rank = F.row_number().over(
            Window.partitionBy(preferred_key).orderBy(F.isnull("earlier_key"), "member")
        )
        surrogate_key = F.when(F.col("claim") == 1, preferred_key).otherwise(
            F.xxhash64("member", "claim")
        )
        return members.withColumn("claim", collision_rank).select(
            surrogate_key.alias(self.key), *self.fields
        )

    def referred_to(
        self, facts: DataFrame, members: DataFrame, materializer: Materializer
    ) -> DataFrame:
        """Replace this dimension's columns in ``facts`` with its surrogate key."""
        key_overrides = materializer(
            members.select(self._member(), self.key).filter(
                F.col(self.key) != _usual_key()
            )
        )
        joined = skew_aware_join(
            facts.select("*", self._member()),
            key_overrides,
            ["member"],
            "left",
            _SALT_COLUMNS,
        )
        return joined.withColumn(self.key, F.coalesce(self.key, _usual_key())).drop(
            "member", *self.fields
        )


DIMENSIONS = (
    Dimension("customer", ("customer_id",), ("customer_name", "segment")),
    Dimension("product", ("product_id",), ("category", "sub_category", "product_name")),
    Dimension("place", ("country", "city", "state", "postal_code", "region")),
)


def sales_facts(
    order_lines: DataFrame,
    dim_tables: Mapping[Dimension, DataFrame],
    materializer: Materializer,
) -> DataFrame:
    """Build the fact table: one row per order line, with foreign keys to the stored dimension tables."""
    for dimension, members in dim_tables.items():
        order_lines = dimension.referred_to(order_lines, members, materializer)
    return order_lines


def check_referential_integrity(
    facts: DataFrame, dim_tables: Mapping[Dimension, DataFrame]
) -> None:
    """Raise ``ValueError`` unless every fact row matches exactly one row in each dimension table."""
    keys = facts.select(
        explode_entries({dim.name: F.col(dim.key) for dim in dim_tables}).alias(
            "dimension", "key"
        ),
        F.lit(0),
    )
    for dimension, members in dim_tables.items():
        keys = keys.union(
            members.select(F.lit(dimension.name), dimension.key, F.lit(1))
        )
    key_counts = (
        keys.toDF("dimension", "key", "rows")
        .groupBy("dimension", "key")
        .agg(F.sum("rows").alias("rows"))
    )
    if violation := key_counts.filter("rows != 1").first():
        raise ValueError(
            f"{violation.dimension} key {violation.key} has {violation.rows} rows instead of one"
        )


def join_dimensions(
    facts: DataFrame, dim_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Denormalize the facts by joining the stored dimension tables, keeping the surrogate keys."""
    for dimension, members in dim_tables.items():
        facts = skew_aware_join(facts, members, [dimension.key], "inner", _SALT_COLUMNS)
    return facts.select(*(dimension.key for dimension in dim_tables), *RECORD_FIELDS)
