"""Logistic regression that predicts which order lines will make a loss before their profit is known.

A line makes a loss when its discount exceeds the typical margin for its product type, and a
return reverses that outcome. The features therefore include the sign of the line's sales.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.scratch import scratch_tables

_HASH_BUCKETS = 4096
_RIDGE = 1e-4

# Training stops when the relative decrease in loss falls below this. Spark also requires an iteration limit.
_TOLERANCE = 1e-6
_NO_LIMIT = 2**31 - 1


def _feature_columns() -> dict[str, Column]:
    sales_sign = F.expr("int(coalesce(sign(sales), sign(quantity), 1))")
    return {
        "direction": sales_sign.cast("string"),
        "product_group": F.concat_ws(
            "|", sales_sign < 0, F.expr("lower(trim(category))")
        ),
        "product_kind": F.concat_ws(
            "|", sales_sign < 0, F.expr("lower(trim(sub_category))")
        ),
        "signed_discount": sales_sign
        * F.expr("round(least(greatest(discount, 0D), 1D), 2)"),
        "discount_unknown": F.isnull("discount").cast("double"),
    }


def _hash_features(df: DataFrame) -> DataFrame:
    """Add a hashed ``features`` vector. Hashing needs no vocabulary and keeps rows with null or unseen values."""
    hasher = FeatureHasher(
        inputCols=list(_feature_columns()),
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    return hasher.transform(df)


def _is_loss() -> Column:
    return F.col("profit") <= 0


def split_by_date(
    order_lines: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (lines before the cutoff with a known profit) and a scoring set (all others)."""
    is_training = (
        F.isnotnull("profit")
        & F.isnotnull("order_date")
        & (F.col("order_date") < cutoff_date)
    )
    return order_lines.filter(is_training), order_lines.filter(~is_training)


def train(order_lines: DataFrame) -> LogisticRegressionModel:
    """Fit the model. Identical examples are pre-aggregated into weights, so iterations never rescan the order lines."""
    training_columns = {**_feature_columns(), "label": _is_loss().cast("double")}
    examples = (
        order_lines.withColumns(training_columns).groupBy(*training_columns).count()
    )
    # Laplace smoothing: one featureless pseudo-count per class keeps the model defined without training data.
    prior = order_lines.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_RIDGE,
        tol=_TOLERANCE,
        maxIter=_NO_LIMIT,
        family="binomial",
    )
    with scratch_tables(order_lines.sparkSession) as materialize:
        return regression.fit(
            materialize(
                _hash_features(examples.unionByName(prior, allowMissingColumns=True))
            )
        )


def score(model: LogisticRegressionModel, order_lines: DataFrame) -> DataFrame:
    """Predict each line's ``loss_probability``, including the actual ``is_loss`` where the profit is known."""
    return (
        model.transform(_hash_features(order_lines.withColumns(_feature_columns())))
        .withColumns(
            {
                "is_loss": _is_loss(),
                "loss_probability": vector_to_array(F.col("probability"))[1],
            }
        )
        .select(
            "row_id",
            "order_date",
            "product_id",
            "sales",
            "discount",
            "is_loss",
            "loss_probability",
        )
    )
