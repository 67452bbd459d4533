"""Incremental merges into the stored post, name, tag and audience tables."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct, when

from feedpulse.defaults import LOOKBACK_START, POST_PERIOD
from feedpulse.operators.accounts import max_per_user, drop_null_users
from feedpulse.operators.frames import union_by_name
from feedpulse.plans.deliveries import latest_deliveries
from feedpulse.scratch import materialize, new_scratch_path
from feedpulse.sinks.keyed import KeyedTable
from feedpulse.sinks.tables import append_new_rows
from feedpulse.sources.exports import (
    find_rejected_lines,
    parse_tag_name_lines,
    parse_user_name_lines,
)
from feedpulse.sources.responses import parse_list_records
from feedpulse.sources.tables import MERGED_TABLES, SCHEMAS, Tables

# Ids in the same range share this many leading bits. Each range spans at least 2**16 ids.
_RANGE_BITS = 8


def current_posts(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table holding the latest version of each post, partitioned by id range."""
    key_ddl, _, values_ddl = SCHEMAS["posts"].partition(", ")
    values_ddl = f"{values_ddl}, first_fetched_at timestamp_ntz"
    path = f"{output}/{MERGED_TABLES['posts']}"
    return KeyedTable(
        spark, path, f"id_range bigint, {key_ddl}", values_ddl, partition_by="id_range"
    )


def merge_posts(
    deliveries: DataFrame, output: str, batch: int | None = None
) -> DataFrame:
    """Upsert post records into ``current_posts`` as a single batch.

    An older record never overwrites a newer one, so the merge is idempotent and independent of
    batch order. A ``batch`` number that has already been applied is skipped. Ids increase over
    time, so a batch touches few id-range partitions, and only those are read.
    """
    table = current_posts(deliveries.sparkSession, output)
    id_range = _id_range_start()
    updates = deliveries.dropna(subset="video_id").withColumns(
        {"first_fetched_at": col("fetched_at"), "id_range": id_range}
    )

    def deduplicate(combined: DataFrame) -> DataFrame:
        latest = latest_deliveries(
            combined, F.min("first_fetched_at").alias("first_fetched_at")
        )
        return latest.withColumn("id_range", id_range)

    table.merge(updates, table.next_batch if batch is None else batch, deduplicate)
    return table.read().drop("id_range")


def merge_post_history(
    posts: DataFrame, output: str, split_dates: Sequence[date]
) -> DataFrame:
    """Backfill post history in batches, split by ``fetched_at`` at the start of each given date.

    A rerun with the same ``split_dates`` skips completed batches and resumes from the next one.
    """
    bounds = [lit(day).cast("timestamp_ntz") for day in sorted(split_dates)]
    for batch, (start, end) in enumerate(pairwise([None, *bounds, None])):
        deliveries = posts if start is None else posts.where(col("fetched_at") >= start)
        if end is not None:
            deliveries = deliveries.where(col("fetched_at") < end)
        merge_posts(deliveries, output, batch)
    return current_posts(posts.sparkSession, output).read().drop("id_range")


def merge_user_names(
    user_names: DataFrame, export_lines: DataFrame, output: str
) -> DataFrame:
    """Upsert name exports into ``current_names``, which is initialized from ``user_names``.

    Each user's latest line overwrites both names, regardless of processing order. Lines without
    a valid id are quarantined. Returns every user with the merge ``action`` taken.
    """
    return _upsert_export_lines(
        "user_names", user_names, parse_user_name_lines(export_lines), output
    )


def merge_tag_names(
    tag_names: DataFrame, export_lines: DataFrame, output: str
) -> DataFrame:
    """Upsert dictionary exports into ``current_tags``, which is initialized from ``tag_names``.

    Follows the same rules as :func:`merge_user_names`.
    """
    return _upsert_export_lines(
        "tag_names", tag_names, parse_tag_name_lines(export_lines), output
    )


def merge_uninstalls(
    uninstalled_users: DataFrame, responses: DataFrame, output: str
) -> DataFrame:
    """Append the given users and the uninstall feed to ``uninstalled_users``, deduplicated."""
    combined = uninstalled_users.union(
        parse_list_records(responses, "uninstalls").select("user_id")
    )
    return append_new_rows(
        drop_null_users(combined).distinct(), output, "uninstalled_users", ["user_id"]
    )


def merge_follower_counts(
    user_followers: DataFrame, responses: DataFrame, output: str
) -> DataFrame:
    """Upsert fetched follower counts into ``current_followers``.

    The table is initialized from ``user_followers``. Users without a new count keep their existing
    one. Returns every user with their ``gain`` and merge ``action``.
    """
    columns = ("user_id", "follower_count")
    initial = user_followers.select(*columns)
    table = _open_merged_table("user_followers", initial, output)
    batch = table.next_batch
    existing = table.read() if batch else initial
    old_counts = existing.toDF("user_id", "old_count").withColumn("is_known", lit(True))
    new_counts = parse_list_records(responses, "followers").select(*columns)
    merged = materialize(
        max_per_user(
            union_by_name([old_counts, new_counts]),
            "old_count",
            "follower_count",
            "is_known",
        )
        .withColumn("follower_count", coalesce("follower_count", "old_count"))
        .select(
            "user_id",
            "old_count",
            "follower_count",
            (col("follower_count") - col("old_count")).alias("gain"),
            _classify_merge_action(
                col("is_known").isNull(), "old_count", "follower_count"
            ),
        )
    )
    # Write a new table as one full snapshot, so readers have no deltas to apply.
    table.upsert(merged.where(col("action") != "unchanged") if batch else merged, batch)
    return merged


def _id_range_start() -> Column:
    """Return the first id in a post's range. Any id distribution yields under 13,000 ranges."""
    shift_bits = f"int(log2(abs(double(video_id)) + 1)) + 1 - {_RANGE_BITS}"
    return expr(f"video_id & shiftleft(-1L, greatest({shift_bits}, 16))")


def _upsert_export_lines(
    name: str, initial: DataFrame, lines: DataFrame, output: str
) -> DataFrame:
    """Upsert export lines into a lookup table that tracks each row's source ``line_id``."""
    key, *value_columns = initial.columns
    append_new_rows(
        find_rejected_lines(lines, key), output, f"{name}_quarantine", ["line_id"]
    )
    table = _get_or_init_merged_table(
        name, initial.withColumn("line_id", lit(None).cast("bigint")), output
    )
    version = struct("line_id", struct(*value_columns).alias("names"))
    existing = table.read().select(key, version.alias("old"))
    latest = lines.dropna(subset=key).groupBy(key).agg(F.max(version).alias("new"))
    merged = materialize(
        existing.join(latest, key, "full").withColumn("new", greatest("old", "new"))
    )
    changed = merged.where(~col("new").eqNullSafe(col("old")))
    table.upsert(changed.select(key, "new.line_id", "new.names.*"), table.next_batch)
    return merged.select(
        key,
        "new.names.*",
        _classify_merge_action(col("old").isNull(), "old.names", "new.names"),
    )


def _get_or_init_merged_table(name: str, initial: DataFrame, output: str) -> KeyedTable:
    """Open a merged table keyed by its first column, loading ``initial`` only if it is new."""
    table = _open_merged_table(name, initial, output)
    table.upsert(initial, batch=0)
    return table


def _open_merged_table(name: str, initial: DataFrame, output: str) -> KeyedTable:
    key_ddl, *value_ddls = (f"{column} {dtype}" for column, dtype in initial.dtypes)
    return KeyedTable(
        initial.sparkSession,
        f"{output}/{MERGED_TABLES[name]}",
        key_ddl,
        ", ".join(value_ddls),
    )


def _classify_merge_action(is_new: Column, old_column: str, new_column: str) -> Column:
    is_unchanged = col(old_column).eqNullSafe(col(new_column))
    action = (
        when(is_new, "inserted").when(is_unchanged, "unchanged").otherwise("updated")
    )
    return action.alias("action")


def posts_upsert_latest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the post history in three batches and return the latest version of each post."""
    posts = Tables(spark, data_dir).posts
    split_dates = [LOOKBACK_START, POST_PERIOD.start]
    return merge_post_history(posts, new_scratch_path(spark, "merge"), split_dates)


def user_names_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the name exports and return the lookup table with each user's merge action."""
    tables = Tables(spark, data_dir)
    return merge_user_names(
        tables.user_names, tables.export_lines, new_scratch_path(spark, "merge")
    )


def follower_counts_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest follower counts and return them with each user's gain or loss."""
    tables = Tables(spark, data_dir)
    output = new_scratch_path(spark, "merge")
    return merge_follower_counts(tables.user_followers, tables.api_responses, output)
