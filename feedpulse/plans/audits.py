"""Data quality audits for records that the reports would silently drop, duplicate or misread."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    lit,
    min_by,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from feedpulse.functions.measures import coalesce_zero, total
from feedpulse.functions.tags import parse_json_tags, parse_literal_tags
from feedpulse.functions.times import parse_date
from feedpulse.operators.frames import union_by_name, union_with_label
from feedpulse.operators.tag_counts import (
    explode_interest_tags,
    explode_tags,
    post_tag_totals,
)
from feedpulse.sources.tables import Tables

_TABLES_KEYED_BY_USER = (
    "posts",
    "bot_accounts",
    "uninstalled_users",
    "user_followers",
    "user_following",
)


def audit_video_feeds(video_metrics: DataFrame) -> DataFrame:
    """Find videos with duplicate feed rows, no unique publish time, or multiple titles or channels.

    Titles are compared by SHA-256 digest to avoid shuffling the full text. Rows are pre-aggregated
    by value, which avoids skew by spreading a video with many distinct values across all tasks.
    """
    view_publish_time = when(col("metric") == "VIEW", col("publish_ms").cast("string"))
    video_fields = video_metrics.where(col("video_id").isNotNull()).select(
        "video_id",
        col("metric").cast("binary").alias("feed"),
        view_publish_time.cast("binary").alias("time"),
        unhex(sha2("title", 256)).alias("title"),
        col("channel_name").cast("binary").alias("channel"),
    )
    feed, publish_time, title, channel = (
        when(col("field") == name, col("value")) for name in video_fields.columns[1:]
    )
    # Row counts come from the feed field, so it is the only field whose null values are kept.
    is_feed = col("field") == "feed"
    per_video = (
        video_fields.unpivot("video_id", None, "field", "value")
        .where(is_feed | col("value").isNotNull())
        .groupBy("video_id", "field", "value")
        .agg(count("*").alias("n"))
        .groupBy("video_id")
        .agg(
            count(feed).alias("n_feeds"),
            (total("n", where=is_feed) - count(feed)).alias("n_extra_rows"),
            bool_or(feed.cast("string") == "VIEW").alias("has_view"),
            count(publish_time).alias("n_publish_times"),
            count(title).alias("n_titles"),
            count(channel).alias("n_channels"),
        )
    )
    return per_video.where(
        "n_extra_rows > 0 OR n_publish_times <> 1 OR n_titles > 1 OR n_channels > 1"
    )


def audit_user_keys(
    tables: Mapping[str, DataFrame], user_names: DataFrame
) -> DataFrame:
    """Profile ``user_id`` in each table for nulls, duplicates, unknown ids and max rows per user.

    Returns one row per table, including empty tables.
    """
    ids = union_with_label(
        "table_name", {name: df.select("user_id") for name, df in tables.items()}
    )
    known_users = user_names.select("user_id", lit(True).alias("has_name"))
    has_user_id = col("user_id").isNotNull()
    key_stats = (
        ids.groupBy("table_name", "user_id")
        .agg(count("*").alias("n"))
        .join(known_users, "user_id", "left")
        .groupBy("table_name")
        .agg(
            total("n").alias("n_rows"),
            total("n", where=~has_user_id).alias("n_null_ids"),
            count("user_id").alias("n_users"),
            count_if(has_user_id & (col("n") > 1)).alias("n_repeated_users"),
            count_if(has_user_id & col("has_name").isNull()).alias("n_unknown_users"),
            F.max(when(has_user_id, col("n"))).alias("max_rows_per_user"),
        )
    )
    table_names = user_names.sparkSession.tvf.explode(lit(list(tables))).toDF(
        "table_name"
    )
    return table_names.join(key_stats, "table_name", "left").fillna(0)


def unknown_tag_usage(
    posts: DataFrame, daily_views: DataFrame, interests: DataFrame, tag_names: DataFrame
) -> DataFrame:
    """Return tags missing from the tag dictionary, with their usage count in each input."""
    usage_dfs = [
        post_tag_totals(posts).withColumnRenamed("n_posts", "post_uses"),
        explode_tags(daily_views, col("tags"), lit(1).alias("video_uses")),
        explode_interest_tags(interests).withColumnRenamed(
            "n_choices", "interest_uses"
        ),
    ]
    counts = [
        total(name).alias(name) for name in ("post_uses", "video_uses", "interest_uses")
    ]
    return (
        union_by_name(usage_dfs)
        .groupBy("tag_id")
        .agg(*counts)
        .join(tag_names, "tag_id", "left_anti")
    )


def shared_tag_names(posts: DataFrame, tag_names: DataFrame) -> DataFrame:
    """Find dictionary tags with duplicate names, which split one topic across ids in the reports.

    ``preferred_tag_id`` is the name's most used id in posts, with ties broken by the lowest id.
    """
    name_window = Window.partitionBy("tag_name")
    most_used_first = struct(-col("n_posts"), "tag_id")
    name_stats = {
        "n_ids": count("*").over(name_window),
        "n_name_posts": F.sum("n_posts").over(name_window),
        "preferred_tag_id": min_by("tag_id", most_used_first).over(name_window),
    }
    named_tags = tag_names.where(col("tag_name").isNotNull())
    tag_usage = named_tags.join(post_tag_totals(posts), "tag_id", "left").fillna(0)
    return tag_usage.withColumns(name_stats).where(col("n_ids") > 1)


def tag_list_lengths(
    posts: DataFrame, daily_views: DataFrame, interests: DataFrame
) -> DataFrame:
    """Count rows by input table and number of tags, to expose untagged and over-tagged rows."""
    lengths_by_table = {
        "posts": _tag_list_lengths(
            posts.groupBy("tags_json").count(), parse_json_tags()
        ),
        "daily_views": _tag_list_lengths(
            daily_views.withColumn("count", lit(1)), col("tags")
        ),
        "interests": _tag_list_lengths(
            interests.groupBy("tags_text").count(), parse_literal_tags()
        ),
    }
    lengths = union_with_label("table_name", lengths_by_table)
    return lengths.groupBy("table_name", "n_tags").agg(F.sum("count").alias("n_rows"))


def export_files_by_date(export_lines: DataFrame) -> DataFrame:
    """Count files and lines per export kind and date folder, grouping unparseable dates as null."""
    per_file = export_lines.groupBy("export_kind", "file_name").agg(
        count("*").alias("lines"), count_if(col("line_text") == "").alias("blanks")
    )
    export_date = parse_date(substring_index("file_name", "/", 1))
    return per_file.groupBy("export_kind", export_date.alias("export_date")).agg(
        count("*").alias("n_files"),
        F.sum("lines").alias("n_lines"),
        F.sum("blanks").alias("n_blank_lines"),
    )


def _tag_list_lengths(row_counts: DataFrame, tags: Column) -> DataFrame:
    n_tags = coalesce_zero(array_size(array_compact(tags))).cast("bigint")
    return row_counts.select(n_tags.alias("n_tags"), "count")


def audit_video_feeds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that the video report would drop, double-count or describe inconsistently."""
    return audit_video_feeds(Tables(spark, data_dir).video_metrics)


def audit_user_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ``user_id`` join key in each input table keyed by user."""
    tables = Tables(spark, data_dir)
    tables_to_audit = {name: getattr(tables, name) for name in _TABLES_KEYED_BY_USER}
    return audit_user_keys(tables_to_audit, tables.user_names)


def unknown_tag_usage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags that are in use but missing from the tag dictionary."""
    tables = Tables(spark, data_dir)
    return unknown_tag_usage(
        tables.posts, tables.daily_views, tables.interests, tables.tag_names
    )


def shared_tag_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags with duplicate names and the id to merge them into."""
    tables = Tables(spark, data_dir)
    return shared_tag_names(tables.posts, tables.tag_names)


def tag_list_lengths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of tag list lengths for posts, videos and interests."""
    tables = Tables(spark, data_dir)
    return tag_list_lengths(tables.posts, tables.daily_views, tables.interests)


def export_files_by_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the export files received for each date."""
    return export_files_by_date(Tables(spark, data_dir).export_lines)
