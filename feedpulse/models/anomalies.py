"""Detect anomalies in each tag's daily post count and engagement."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    percentile,
    row_number,
    sqrt,
    try_divide,
    when,
)

from feedpulse.defaults import FIRST_DAY, LAST_DAY
from feedpulse.periods import days_between
from feedpulse.plans.tags import daily_tag_performance
from feedpulse.sources.tables import Tables

_BASELINE_DAYS = 7

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normal noise.
_MAD_TO_STDDEV = 1.4826

# Noise floors: the spread expected by chance for a post count and for a sum of skewed post scores.
_LEAST_POST_SPREAD = 1.0
_LEAST_ENGAGEMENT_SPREAD = 2.0


def detect_daily_anomalies(
    posts: DataFrame,
    bots: DataFrame,
    tag_names: DataFrame,
    first_day: date,
    last_day: date,
    threshold: float = 4.0,
) -> DataFrame:
    """Return each tag's daily post count and engagement with expected values and anomaly scores.

    The expected value is the median of the previous seven days, times the tag's median growth over
    that baseline. The score is a robust z-score of the residual, negative for a drop. Medians are
    used throughout so that an outlier neither masks itself nor distorts later days. ``is_anomaly``
    is true if either absolute score reaches ``threshold``. The first seven days are not scored.
    """
    metrics = daily_tag_performance(
        posts, bots, tag_names, days_between(first_day, last_day)
    )
    engagement_per_post = try_divide("engagement", "n_posts")
    metrics = metrics.withColumn(
        "typical_post", greatest(_tag_median(engagement_per_post), lit(1.0))
    )
    metrics = _with_anomaly_score(
        metrics, "n_posts", "posts", lit(1.0), _LEAST_POST_SPREAD
    )
    metrics = _with_anomaly_score(
        metrics,
        "engagement",
        "engagement",
        col("typical_post"),
        _LEAST_ENGAGEMENT_SPREAD,
    )
    max_abs_score = greatest(F.abs("posts_score"), F.abs("engagement_score"), lit(0.0))
    return metrics.select(
        "report_date",
        "tag_id",
        "tag_name",
        "n_posts",
        "expected_posts",
        "posts_score",
        "engagement",
        "expected_engagement",
        "engagement_score",
        (max_abs_score >= threshold).alias("is_anomaly"),
    )


def _with_anomaly_score(
    metrics: DataFrame, value_col: str, name: str, scale: Column, min_spread: float
) -> DataFrame:
    """Add ``expected_<name>`` and ``<name>_score``. Each tag's window has only one row per day."""
    tag_window = Window.partitionBy("tag_id").orderBy("report_date")
    baseline_window = tag_window.rowsBetween(-_BASELINE_DAYS, -1)
    level = col("level")
    baseline = col("baseline")
    expected = col("expected")
    has_history = row_number().over(tag_window) > _BASELINE_DAYS
    forecast = (baseline + 1) * _tag_median((level + 1) / (baseline + 1)) - 1
    spread = greatest(_tag_median(F.abs("departure")) * _MAD_TO_STDDEV, lit(min_spread))
    return (
        metrics.withColumn("level", greatest(col(value_col) / scale, lit(0.0)))
        .withColumn(
            "baseline", when(has_history, percentile(level, 0.5).over(baseline_window))
        )
        .withColumn(
            "expected", when(baseline.isNotNull(), greatest(forecast, lit(0.0)))
        )
        .withColumn(
            "departure", _anscombe_transform(level) - _anscombe_transform(expected)
        )
        .withColumn(f"{name}_score", col("departure") / spread)
        .withColumn(f"expected_{name}", expected * scale)
    )


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which stabilizes the variance of a Poisson count at about 1."""
    return 2 * sqrt(count + 3 / 8)


def _tag_median(value: Column) -> Column:
    return percentile(value, 0.5).over(Window.partitionBy("tag_id"))


def daily_figure_anomalies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's actual and expected daily posts and engagement, with anomalies flagged."""
    tables = Tables(spark, data_dir)
    return detect_daily_anomalies(
        tables.posts, tables.bots, tables.tag_names, FIRST_DAY, LAST_DAY
    )
