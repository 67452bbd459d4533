"""Engagement scores and aggregate expressions used by the reports."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from feedpulse.defaults import POST_WEIGHTS, VIDEO_WEIGHTS


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum over a group, optionally filtered by ``where``. Returns 0 if there is nothing to sum."""
    value = col(value) if isinstance(value, str) else value
    return coalesce_zero(F.sum(value if where is None else when(where, value)))


def strict_mean(column: str) -> Column:
    """Return the group mean, or null if any value is null, so that missing data is not hidden."""
    return when(count(column) == count("*"), avg(column))


def video_engagement(weights: Mapping[str, int] = VIDEO_WEIGHTS) -> Column:
    """Compute a channel video's engagement as the weighted sum of its five interaction counts."""
    return _weighted_sum(weights)


def post_engagement(weights: Mapping[str, int] = POST_WEIGHTS) -> Column:
    """Compute a post's engagement as the weighted sum of its four counters. Nulls count as 0."""
    return _weighted_sum(weights)


def _weighted_sum(weights: Mapping[str, int]) -> Column:
    return reduce(
        operator.add, (coalesce_zero(name) * weight for name, weight in weights.items())
    )
