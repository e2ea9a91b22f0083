"""Decompose monthly series into trend and yearly seasonality by least squares, using window functions.

Both components are shrunk according to their signal-to-noise ratio, so a flat, non-seasonal series
gets neither and a noise-free series keeps both in full. Below, ``y`` is the value, ``t`` is the month
index, and the ``like_*`` columns are means over months at the same position in the seasonal cycle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import finite

SEASON_MIN_MONTHS = 24
TREND_MIN_MONTHS = 6

# Seasonal amplitude usually grows with the level, so prefer the multiplicative form unless it fits clearly worse.
_MULTIPLICATIVE_TOLERANCE = 1.25


def _signal_fraction(explained_ss: Column, noise_ss: Column) -> Column:
    """Return the fraction of an explained sum of squares that is not attributable to noise."""
    return F.greatest(F.lit(0.0), finite(1 - F.try_divide(noise_ss, explained_ss)))


def _with_trend(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``trend``, its ``slope`` and the ``noise`` variance, estimated from within-season variation."""
    series_window = Window.partitionBy(*keys)
    season_window = Window.partitionBy(*keys, F.expr("month(month_start) % seasons"))
    explained_ss = F.expr("try_divide(co_spread * co_spread, time_spread)")
    noise = F.try_divide(
        F.greatest(F.col("spread") - explained_ss, F.lit(0.0)),
        F.expr("months - seasons - 1"),
    )
    slope = _signal_fraction(explained_ss, noise) * F.expr(
        "coalesce(try_divide(co_spread, time_spread), 0)"
    )
    return (
        series.withColumns(
            {
                "like_y": F.avg("y").over(season_window),
                "like_t": F.avg("seen_t").over(season_window),
            }
        )
        .withColumns(
            {
                "mean_y": F.avg("y").over(series_window),
                "mean_t": F.avg("seen_t").over(series_window),
                "spread": F.expr("sum(pow(y - like_y, 2))").over(series_window),
                "time_spread": F.expr("sum(pow(seen_t - like_t, 2))").over(
                    series_window
                ),
                "co_spread": F.expr("sum((y - like_y) * (t - like_t))").over(
                    series_window
                ),
            }
        )
        .withColumns(
            {
                "slope": F.when(F.col("months") >= TREND_MIN_MONTHS, slope).otherwise(
                    0.0
                ),
                "noise": noise,
            }
        )
        .withColumn("trend", F.expr("mean_y + slope * (t - mean_t)"))
    )


def _with_seasonality(trend_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the seasonal effect (``swing``), its shrinkage factor (``kept``) and whether it is multiplicative."""
    series_window = Window.partitionBy(*keys)
    additive_sse = F.expr("sum(pow(y - trend - swing, 2))").over(series_window)
    multiplicative_sse = F.expr("sum(pow(y - trend - relative_swing * trend, 2))").over(
        series_window
    )
    is_positive = (
        F.expr("min(if(isnull(y), NULL, least(y, trend)))").over(series_window) > 0
    )
    explained_ss = F.expr("sum(if(isnull(y), 0, swing * swing))").over(series_window)
    shrinkage_factor = _signal_fraction(explained_ss, F.expr("(seasons - 1) * noise"))
    return (
        trend_df.withColumn(
            "swing", F.expr("coalesce(like_y - mean_y - slope * (like_t - mean_t), 0)")
        )
        .withColumn(
            "relative_swing",
            F.expr("if(isnull(like_y), 0, try_divide(swing, like_y - swing))"),
        )
        .withColumns(
            {
                "kept": F.when(F.col("seasons") > 1, shrinkage_factor).otherwise(0.0),
                "is_proportional": is_positive
                & (multiplicative_sse < _MULTIPLICATIVE_TOLERANCE * additive_sse),
            }
        )
    )


def with_trend_and_season(
    series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Decompose a gap-filled series as ``value = (trend + deviation) * season_factor + season_offset``.

    ``slope`` is the trend's change per month. It is estimated within each calendar month so that
    seasonality cannot bias it. ``shape_parameters`` counts the degrees of freedom used by the decomposition.
    A month with a null value keeps its position but is excluded from the fit and has a null deviation.
    """
    months = F.count(value_col).over(Window.partitionBy(*keys))
    t = F.expr("12D * year(month_start) + month(month_start)")
    indexed = series.withColumns(
        {
            "y": F.col(value_col).cast("double"),
            "t": t,
            "seen_t": F.when(F.isnotnull(value_col), t),
            "months": months,
            "seasons": F.when(months >= SEASON_MIN_MONTHS, 12).otherwise(1),
        }
    )
    return _with_seasonality(_with_trend(indexed, keys), keys).selectExpr(
        *series.columns,
        "slope",
        "trend",
        "IF(is_proportional, 1 + kept * relative_swing, 1D) AS season_factor",
        "IF(is_proportional, 0D, kept * swing) AS season_offset",
        "if(isnull(y), NULL, coalesce(try_divide(y - season_offset, season_factor) - trend, 0D)) AS deviation",
        "1 + int(slope != 0) + kept * (seasons - 1) AS shape_parameters",
    )
