"""Idempotent ingestion of raw API responses and CSV exports into typed tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bit_xor,
    bool_or,
    col,
    count,
    lit,
    shiftleft,
    xxhash64,
)

from feedpulse.functions.tags import parse_literal_tags
from feedpulse.functions.times import to_utc_date, to_utc_timestamp
from feedpulse.operators.accounts import drop_null_users
from feedpulse.operators.frames import union_with_label
from feedpulse.operators.skew import join_lookup
from feedpulse.scratch import ScratchSpace, new_scratch_path
from feedpulse.sinks.csv import serialize_array_columns
from feedpulse.sinks.tables import (
    append,
    append_new_rows,
    table_exists,
    read_table,
    replace_table,
)
from feedpulse.sources.exports import (
    parse_interest_lines,
    find_rejected_lines,
    parse_tag_name_lines,
)
from feedpulse.sources.responses import (
    DAILY_VIEW_FEED,
    parse_list_records,
    video_records,
    with_status,
)
from feedpulse.sources.tables import Tables


def ingest_video_feeds(responses: DataFrame, output: str) -> DataFrame:
    """Append records from the five weekly feeds to ``video_metrics``."""
    return _ingest_new_responses(
        responses, video_records, output, "video_metrics", ["metric", "record_no"]
    )


def ingest_daily_views(responses: DataFrame, output: str) -> DataFrame:
    """Append records from the daily view feed to ``daily_views``."""
    parse_records = partial(video_records, feeds=DAILY_VIEW_FEED)
    return _ingest_new_responses(
        responses, parse_records, output, "daily_views", ["record_no"]
    )


def ingest_post_feed(responses: DataFrame, output: str) -> DataFrame:
    """Append post records to ``posts``, partitioned by publish date (null for undated rows)."""

    def parse_posts(new_responses: DataFrame) -> DataFrame:
        time_columns = {"publish_ts": to_utc_timestamp(), "publish_date": to_utc_date()}
        return parse_list_records(new_responses, "posts").withColumns(time_columns)

    return _ingest_new_responses(
        responses, parse_posts, output, "posts", ["record_no"], "publish_date"
    )


def quarantine_failed_responses(responses: DataFrame, output: str) -> DataFrame:
    """Append responses that contain no record list to ``failed_responses``, with their status."""

    def filter_failed(new_responses: DataFrame) -> DataFrame:
        return (
            with_status(new_responses)
            .where("failed")
            .drop("failed", "n_records", "is_large")
        )

    return _ingest_new_responses(
        responses, filter_failed, output, "failed_responses", []
    )


def ingest_export_files(landed_lines: DataFrame, output: str) -> DataFrame:
    """Append the lines of newly landed CSV files to ``export_lines``.

    Files are identified by name and content digest. ``export_files`` numbers them in arrival
    order. Each ``line_id`` holds the file number in its high bits and the line number in its low
    32 bits.
    """
    landed_files = landed_lines.groupBy("file_name", "landed_at").agg(
        bit_xor(xxhash64("line_no", "line_text")).alias("digest")
    )
    file_key = ["file_name", "digest"]
    schema = landed_files.withColumn("file_no", lit(0).cast("bigint")).schema
    existing_files = read_table(
        landed_files.sparkSession, output, "export_files", schema
    )
    # The unpartitioned window runs in a single task, but sees only one row per file, not per line.
    row_number = (
        F.row_number().over(Window.orderBy("landed_at", "file_name")).cast("bigint")
    )
    file_no = row_number + (existing_files.agg(F.max("file_no")).first()[0] or 0)
    new_files = landed_files.join(existing_files, file_key, "left_anti").withColumn(
        "file_no", file_no
    )
    file_numbers = append(new_files.select(*schema.names), output, "export_files").join(
        landed_files, file_key
    )
    lines = join_lookup(
        landed_lines, file_numbers.select("file_name", "file_no"), "file_name"
    ).select(
        (shiftleft("file_no", 32) + col("line_no")).alias("line_id"),
        *landed_lines.drop("landed_at").columns,
    )
    return append_new_rows(lines, output, "export_lines", ["line_id"])


def ingest_audience_feeds(responses: DataFrame, output: str) -> DataFrame:
    """Overwrite ``users`` with one row per user in the follower, following and uninstall feeds."""
    endpoints = ("followers", "following", "uninstalls")
    feeds = {name: parse_list_records(responses, name) for name in endpoints}
    users = (
        drop_null_users(union_with_label("feed", feeds))
        .groupBy("user_id")
        .agg(
            F.max("follower_count").alias("follower_count"),
            F.max("following_count").alias("following_count"),
            bool_or(col("feed") == "uninstalls").alias("uninstalled"),
            count("*").alias("n_records"),
        )
    )
    return replace_table(users, output, "users")


def ingest_tag_dictionary(export_lines: DataFrame, output: str) -> DataFrame:
    """Append tag dictionary lines to ``tag_exports`` and quarantine those without an id."""
    lines = parse_tag_name_lines(export_lines)
    append_new_rows(
        find_rejected_lines(lines, "tag_id"),
        output,
        "tag_exports_quarantine",
        ["line_id"],
    )
    valid_lines = lines.where(col("tag_id").isNotNull()).select(
        "line_id", "tag_id", "tag_name"
    )
    return append_new_rows(valid_lines, output, "tag_exports", ["line_id"])


def ingest_interests(export_lines: DataFrame, output: str) -> DataFrame:
    """Append lines from both interest exports to ``interests``, with tags parsed into an array."""
    tags = array_compact(parse_literal_tags()).alias("tags")
    interests = parse_interest_lines(export_lines).select(
        "line_id", "audience", "tags_text", tags
    )
    return append_new_rows(interests, output, "interests", ["line_id"])


def _ingest_new_responses(
    responses: DataFrame,
    parse_records: Callable[[DataFrame], DataFrame],
    output: str,
    name: str,
    record_key: Sequence[str],
    folders_by: str | None = None,
) -> DataFrame:
    """Parse the responses not yet loaded into a table, append their records and return the table.

    Response ids are logged when their load starts and again when it completes. Records are
    deduplicated against the table, on ``response_id`` and ``record_key``, only after an
    interrupted load.
    """
    spark = responses.sparkSession
    response_ids = responses.select("response_id")
    started_ids, loaded_ids = (
        read_table(spark, output, f"{name}_{suffix}", response_ids.schema)
        for suffix in ("begun", "loaded")
    )
    with ScratchSpace(spark) as scratch:
        new_ids = scratch.store(
            response_ids.join(loaded_ids, "response_id", "left_anti")
        )
        records = parse_records(responses.join(new_ids, "response_id", "left_semi"))
        if table_exists(spark, output, name) and new_ids.isEmpty():
            return read_table(spark, output, name, records.schema)
        if table_exists(spark, output, f"{name}_loaded"):
            is_first_attempt = started_ids.join(
                new_ids, "response_id", "left_semi"
            ).isEmpty()
        else:
            is_first_attempt = not table_exists(spark, output, name)
        append(new_ids, output, f"{name}_begun")
        if is_first_attempt:
            table = append(records, output, name, folders_by)
        else:
            table = append_new_rows(
                records, output, name, ["response_id", *record_key], folders_by
            )
        append(new_ids, output, f"{name}_loaded")
        return table


def ingest_video_feeds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five weekly video feeds and return the stored records."""
    responses = Tables(spark, data_dir).api_responses
    return serialize_array_columns(
        ingest_video_feeds(responses, new_scratch_path(spark, "ingest"))
    )


def ingest_post_feed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the post feed and return the stored records."""
    responses = Tables(spark, data_dir).api_responses
    return ingest_post_feed(responses, new_scratch_path(spark, "ingest")).select(
        "response_id",
        "record_no",
        "video_id",
        "user_id",
        "publish_ts",
        "publish_date",
        "tags_json",
        "view_count",
        "like_count",
        "share_count",
        "comment_count",
    )


def ingest_audience_feeds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three audience feeds and return the stored users."""
    responses = Tables(spark, data_dir).api_responses
    return ingest_audience_feeds(responses, new_scratch_path(spark, "ingest"))


def ingest_tag_dictionary_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tag dictionary exports and return the valid lines."""
    lines = Tables(spark, data_dir).export_lines
    return ingest_tag_dictionary(lines, new_scratch_path(spark, "ingest"))


def ingest_interest_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the interest exports and return each line's tags."""
    interests = ingest_interests(
        Tables(spark, data_dir).export_lines, new_scratch_path(spark, "ingest")
    )
    n_tags = array_size("tags").cast("bigint").alias("n_tags")
    return serialize_array_columns(
        interests.select("line_id", "audience", "tags", n_tags)
    )
