"""Horizon and prediction interval helpers shared by all forecasts."""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

HORIZON_MONTHS = 6
CONFIDENCE_LEVEL = 0.8


def horizon_steps(horizon: int) -> Column:
    """Return an array column of the steps from 1 to ``horizon``."""
    if horizon < 1:
        raise ValueError(f"the horizon must be at least 1, not {horizon}")
    return F.sequence(F.lit(1), F.lit(horizon))


def tail_probabilities(confidence_level: float) -> tuple[float, float]:
    """Return the cumulative probabilities at the lower and upper bounds of a two-sided interval."""
    if not 0 < confidence_level < 1:
        raise ValueError(
            f"the confidence level must lie between 0 and 1, not {confidence_level}"
        )
    return (1 - confidence_level) / 2, (1 + confidence_level) / 2


def z_score(confidence_level: float) -> float:
    """Return the standard normal critical value for a two-sided interval."""
    return NormalDist().inv_cdf(tail_probabilities(confidence_level)[1])
