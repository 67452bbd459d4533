"""Parse records from raw API responses, which are JSON of the form ``{"data": {key: [records]}}``.

Only declared fields are read. A field that is missing or has the wrong JSON type becomes null
without invalidating its record or page. For duplicate keys, the last value is used. Invalid JSON
payloads yield no records. Pages are split into records before the fields are parsed, so they can
be of any size.
"""

from collections.abc import Mapping, Sequence
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    explode,
    inline,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    struct,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, LongType, StringType

from feedpulse import files
from feedpulse.functions import json_text
from feedpulse.functions.evaluation import evaluate_once
from feedpulse.functions.times import to_utc_timestamp
from feedpulse.operators.skew import has_fewer_splits_than_cores, repartition_by_key

# Above this size, it is worth shuffling a page's records to parse them in parallel.
_LARGE_PAGE_BYTES = 8 << 20


class Field(NamedTuple):
    """A record field: its JSON key, output column name and data type."""

    key: str
    column: str
    data_type: DataType = LongType()


VIDEO_FIELDS = (
    Field("videoId", "video_id"),
    Field("publishDate", "publish_ms"),
    Field("title", "title", StringType()),
    Field("channelName", "channel_name", StringType()),
    Field("tags", "tags", ArrayType(LongType())),
    Field("count", "metric_count"),
)

# Maps each video feed endpoint to the JSON key of its weekly list.
VIDEO_FEEDS = {
    "VIEW": "weeklyVideoView",
    "LIKE": "weeklyVideoLike",
    "SHARE": "weeklyVideoShare",
    "DOWNLOAD": "weeklyVideoDownload",
    "WATCH_LATER": "weeklyVideoWatchLater",
}
DAILY_VIEW_FEED = {"VIEW": "dailyVideoView"}

# Fields of the endpoints that return their records under the "list" key.
LIST_FIELDS = {
    "posts": (
        Field("videoId", "video_id"),
        Field("userId", "user_id"),
        Field("publishDate", "publish_ms"),
        Field("tags", "tags_json", StringType()),
        Field("viewCount", "view_count"),
        Field("likeCount", "like_count"),
        Field("shareCount", "share_count"),
        Field("commentCount", "comment_count"),
    ),
    "followers": (Field("userId", "user_id"), Field("followers", "follower_count")),
    "following": (Field("userId", "user_id"), Field("following", "following_count")),
    "uninstalls": (Field("id", "user_id"),),
}


def read_response_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<folder>/<endpoint>/<name>.json`` files as an ``api_responses`` table.

    Other directories, such as a fetch date, may appear above or below the endpoint directory. The
    ID is a hash of the payload and the path relative to ``folder``, so it is stable if the folder
    moves and distinguishes fetches with the same file name. ``fetched_at`` is the file's
    modification time. If ``files_per_batch`` is set, the result is a streaming DataFrame.
    """
    reader = spark.read
    if files_per_batch:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    raw_df = reader.text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    endpoint_pattern = "|".join([*VIDEO_FEEDS, *LIST_FIELDS])
    path = col("_metadata.file_path")
    # Use the innermost directory named after a known endpoint, else the innermost non-date one.
    endpoint = coalesce(
        nullif(regexp_extract("path", f"^(?:.*/)?({endpoint_pattern})/", 1), lit("")),
        regexp_extract(path, ".*/([A-Za-z][^/=]*)/", 1),
    )
    written_ms = unix_millis("_metadata.file_modification_time")
    metadata_columns = {
        "written_ms": written_ms,
        "path": files.relative_path(spark, folder),
    }
    return raw_df.withColumns(metadata_columns).select(
        xxhash64("path", "value").alias("response_id"),
        endpoint.alias("endpoint"),
        to_utc_timestamp("written_ms").alias("fetched_at"),
        col("value").alias("payload"),
    )


def flag_large_pages(responses: DataFrame) -> DataFrame:
    """Add ``is_large`` to responses that will be read for multiple feeds. Triggers one scan.

    Each feed needs one scan for regular pages and another for large pages. If no page is large,
    the flag is a literal, so Spark optimizes away the large-page scans.
    """
    is_large = _is_large(responses)
    any_large = responses.agg(bool_or(is_large)).first()[0]
    return responses.withColumn("is_large", is_large if any_large else lit(False))


def video_records(
    responses: DataFrame, feeds: Mapping[str, str] = VIDEO_FEEDS
) -> DataFrame:
    """Parse all ``feeds`` into one table with a ``metric`` column, splitting each payload once."""
    # Only parse payloads that could contain a feed key, either literally or Unicode-escaped.
    payload = col("payload")
    may_contain_feed = payload.contains(
        commonprefix(list(feeds.values()))
    ) | payload.contains("\\u00")
    return _parse_records(
        responses.where(may_contain_feed), feeds, VIDEO_FIELDS, "response_id", "metric"
    )


def parse_list_records(responses: DataFrame, endpoint: str) -> DataFrame:
    """Parse the records of the posts endpoint or one audience endpoint."""
    pages = responses.where(col("endpoint") == endpoint)
    return _parse_records(
        pages, {endpoint: "list"}, LIST_FIELDS[endpoint], "response_id", "fetched_at"
    )


def extract_undeclared_records(responses: DataFrame) -> DataFrame:
    """Extract each ``record`` as a string from endpoints that have no declared fields."""
    pages = responses.where(~col("endpoint").isin(*VIDEO_FEEDS, *LIST_FIELDS))
    records = json_text.parse_strict_json(
        _valid_payload(pages), "data struct<list: array<string>>"
    ).data.list
    indexed_records = posexplode(records).alias("record_no", "record")
    return pages.select("endpoint", "response_id", "fetched_at", indexed_records)


def extract_marked_records(responses: DataFrame) -> DataFrame:
    """Extract each object in any array under ``data`` as a marked ``record`` with its ``list_key``."""
    list_entries = inline(json_text.get_object_entries(col("data"))).alias(
        "list_key", "list"
    )
    return (
        responses.select("endpoint", "fetched_at", _data(responses, "string"))
        .select("endpoint", "fetched_at", list_entries)
        .withColumn("record", explode(json_text.get_array_elements(col("list"))))
        .where(col("record").startswith("{"))
        .drop("list")
    )


def with_status(responses: DataFrame) -> DataFrame:
    """Validate each response and add ``status``, ``n_records`` and ``failed`` columns.

    The failure statuses are ``no_payload``, ``invalid_json`` and ``no_list`` (the endpoint's list
    is missing). Other responses are ``empty`` or ``ok``, and the record parsers skip revalidation.
    """
    data, payload = col("data"), col("payload")
    expected_list = json_text.field(data, "list")
    for endpoint, key in VIDEO_FEEDS.items():
        feed_list = json_text.field(data, key)
        expected_list = when(col("endpoint") == endpoint, feed_list).otherwise(
            expected_list
        )
    status = (
        when(col("n_records") > 0, "ok")
        .when(col("n_records") == 0, "empty")
        .when(payload.isNull() | (payload == ""), "no_payload")
        .when(json_text.is_json(payload), "no_list")
        .otherwise("invalid_json")
    )
    return (
        responses.select(
            "*", _extract_lists(responses, ["list", *VIDEO_FEEDS.values()])
        )
        .withColumn("n_records", array_size(expected_list).cast("bigint"))
        .withColumns({"status": status, "failed": col("n_records").isNull()})
        .drop("data")
    )


def _is_large(pages: DataFrame) -> Column:
    if "is_large" in pages.columns:
        return col("is_large")
    return octet_length("payload") > _LARGE_PAGE_BYTES


def _valid_payload(pages: DataFrame) -> Column:
    is_valid = json_text.is_json(col("payload"))
    if "failed" in pages.columns:
        is_valid = ~col("failed") | is_valid
    return when(is_valid, col("payload"))


def _data(pages: DataFrame, schema: str) -> Column:
    """Extract the ``data`` field from a valid payload, with its JSON strings marked."""
    marked_payload = json_text.mark_json_strings(_valid_payload(pages))
    fields = json_text.parse_strict_json(
        marked_payload, json_text.build_marked_schema(["data"], schema)
    )
    return evaluate_once(json_text.field(fields, "data")).alias("data")


def _extract_lists(pages: DataFrame, keys: Sequence[str]) -> Column:
    return _data(pages, json_text.build_marked_schema(keys, "array<string>"))


def _parse_records(
    pages: DataFrame,
    list_keys: Mapping[str, str],
    fields: Sequence[Field],
    *keep_columns: str,
) -> DataFrame:
    """Parse typed records from the lists in ``list_keys``, which maps ``metric`` to JSON key."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"), json_text.field(col("data"), key).alias("list")
        )
        for metric, key in list_keys.items()
    ]
    data = _extract_lists(pages, list(list_keys.values()))
    exploded_lists = inline(array(*metric_structs))
    indexed_records = posexplode("list").alias("record_no", "record")
    is_large = _is_large(pages)
    regular_df = pages.where(~is_large)
    if has_fewer_splits_than_cores(pages):
        regular_df = repartition_by_key(regular_df, "response_id")
    regular_df, large_df = (
        df.select("*", data)
        .select("*", exploded_lists)
        .select(*keep_columns, indexed_records)
        for df in (regular_df, pages.where(is_large))
    )
    record = col("record")
    schema = json_text.build_marked_schema([field.key for field in fields])
    values = (
        json_text.cast_marked_value(
            json_text.field(record, field.key), field.data_type
        ).alias(field.column)
        for field in fields
    )
    return (
        regular_df.union(repartition_by_key(large_df, "response_id", "record_no"))
        .withColumn(
            "record",
            json_text.parse_strict_json(when(record.startswith("{"), record), schema),
        )
        .select(
            *keep_columns,
            col("record_no").cast("bigint"),
            evaluate_once(record).alias("record"),
        )
        .select(*keep_columns, "record_no", *values)
    )
