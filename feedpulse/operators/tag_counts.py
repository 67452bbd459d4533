"""Aggregate row counts and measures by tag.

Parsing a tag list costs far more than hashing its raw string, and popular lists repeat heavily.
Rows are therefore pre-aggregated by raw string, so each distinct string is parsed once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, explode, posexplode

from feedpulse.functions.evaluation import evaluate_once
from feedpulse.functions.measures import total
from feedpulse.functions.tags import distinct_tags, parse_json_tags, parse_literal_tags
from feedpulse.operators.accounts import drop_null_users, exclude_users
from feedpulse.scratch import materialize


def explode_tags(df: DataFrame, tags: Column, *keep_cols: Column | str) -> DataFrame:
    """Explode ``tags`` into one row per non-null ``tag_id``, retaining ``keep_cols``."""
    return df.select(*keep_cols, explode(tags).alias("tag_id")).where(
        col("tag_id").isNotNull()
    )


def post_tag_totals(
    posts: DataFrame, by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Count tag occurrences as ``n_posts`` and sum each measure, per group and tag.

    A post's measures count in full towards each of its tags, and twice for a tag listed twice.
    """
    tag_list_totals = posts.groupBy(*by, "tags_json").agg(
        count("*").alias("n_posts"),
        *(total(value).alias(name) for name, value in measures.items())
    )
    sum_cols = ["n_posts", *measures]
    exploded = explode_tags(tag_list_totals, parse_json_tags(), *by, *sum_cols)
    return exploded.groupBy(*by, "tag_id").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def video_tag_totals(daily_views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total ``views`` and ``n_videos`` per group and tag, skipping null video IDs and counts."""
    valid_views = daily_views.where(
        col("video_id").isNotNull() & col("metric_count").isNotNull()
    )
    exploded = explode_tags(valid_views, col("tags"), *by, "metric_count")
    return exploded.groupBy(*by, "tag_id").agg(
        F.sum("metric_count").alias("views"), count("*").alias("n_videos")
    )


def explode_interest_tags(interests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode user interests into tags. Each row represents ``n_choices`` occurrences of its tag."""
    tag_list_counts = interests.groupBy(*by, "tags_text").agg(
        count("*").alias("n_choices")
    )
    return explode_tags(tag_list_counts, parse_literal_tags(), *by, "n_choices")


def creator_tag_totals(
    posts: DataFrame, bots: DataFrame, **measures: Column
) -> DataFrame:
    """Compute the same totals as :func:`post_tag_totals`, per organic creator.

    Skips pre-aggregation because a single creator rarely repeats an entire tag list.
    """
    measure_cols = [value.alias(name) for name, value in measures.items()]
    exploded = explode_tags(
        drop_null_users(posts), parse_json_tags(), "user_id", *measure_cols
    )
    creator_totals = exploded.groupBy("user_id", "tag_id").agg(
        count("*").alias("n_posts"), *(total(name).alias(name) for name in measures)
    )
    return exclude_users(creator_totals, bots, per_user=True)


def post_baskets(posts: DataFrame) -> DataFrame:
    """Count posts per distinct non-empty set of ``tags``, as ``n_rows``."""
    return _count_baskets(posts, "tags_json", parse_json_tags())


def interest_baskets(interests: DataFrame) -> DataFrame:
    """Count interest rows per distinct non-empty set of ``tags``, as ``n_rows``."""
    return _count_baskets(interests, "tags_text", parse_literal_tags())


def tag_pairs(baskets: DataFrame) -> DataFrame:
    """Count co-occurrences for each pair ``tag_a < tag_b`` that shares a basket.

    ``n_both`` counts rows with both tags, ``n_a`` and ``n_b`` rows with each tag, and ``n_any``
    rows with any tag. Pairs are generated once within each distinct basket and feed a partial
    aggregation, so shuffle size scales with the tags in use rather than the row count.
    """
    baskets = materialize(baskets)
    exploded = baskets.select(
        "tags", "n_rows", posexplode("tags").alias("place", "tag_a")
    )
    remaining_tags = F.slice("tags", col("place") + 2, array_size("tags"))
    tag_counts = exploded.groupBy("tag_a").agg(F.sum("n_rows").alias("n_a"))
    return (
        exploded.select("tag_a", explode(remaining_tags).alias("tag_b"), "n_rows")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("n_rows").alias("n_both"))
        .join(tag_counts, "tag_a")
        .join(tag_counts.toDF("tag_b", "n_b"), "tag_b")
        .withColumn("n_any", baskets.agg(F.sum("n_rows")).scalar())
    )


def _count_baskets(df: DataFrame, text_col: str, tags: Column) -> DataFrame:
    tag_set = evaluate_once(distinct_tags(tags)).alias("tags")
    baskets = (
        df.groupBy(text_col)
        .count()
        .select(tag_set, "count")
        .where(array_size("tags") > 0)
    )
    return baskets.groupBy("tags").agg(F.sum("count").alias("n_rows"))
