"""Schemas and readers for the typed input tables."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from feedpulse import files
from feedpulse.defaults import FIXED_BOT_IDS
from feedpulse.operators.accounts import get_bot_ids
from feedpulse.sinks.keyed import KeyedTable

SCHEMAS = {
    "posts": (
        "video_id bigint, user_id bigint, publish_ms bigint, tags_json string, view_count bigint, "
        "like_count bigint, share_count bigint, comment_count bigint, fetched_at timestamp_ntz"
    ),
    "video_metrics": (
        "video_id bigint, metric string, publish_ms bigint, title string, channel_name string, "
        "tags array<bigint>, metric_count bigint"
    ),
    "daily_views": "video_id bigint, publish_ms bigint, tags array<bigint>, metric_count bigint",
    "interests": "audience string, tags_text string",
    "bot_accounts": "user_id bigint",
    "uninstalled_users": "user_id bigint",
    "user_names": "user_id bigint, first_name string, last_name string",
    "user_followers": "user_id bigint, follower_count bigint",
    "user_following": "user_id bigint, following_count bigint",
    "tag_names": "tag_id bigint, tag_name string",
    "api_responses": (
        "response_id bigint, endpoint string, fetched_at timestamp_ntz, payload string"
    ),
    "export_lines": (
        "line_id bigint, export_kind string, file_name string, line_no bigint, line_text string"
    ),
}

# Maps each table to the directory where its merge job stores the merged version.
MERGED_TABLES = {
    "posts": "current_posts",
    "user_names": "current_names",
    "user_followers": "current_followers",
    "tag_names": "current_tags",
}

# Tables that the ingest jobs store with a different schema, as (source table, transform).
_INGESTED_TABLES = {
    "user_followers": ("users", lambda users: users.dropna(subset="follower_count")),
    "user_following": ("users", lambda users: users.dropna(subset="following_count")),
    "uninstalled_users": ("users", lambda users: users.where("uninstalled")),
    "tag_names": (
        "tag_exports",
        lambda lines: lines.groupBy("tag_id").agg(
            expr("max_by(tag_name, line_id) AS tag_name")
        ),
    ),
}

FILES_PER_BATCH = 1000


class Tables:
    """The input tables in one directory, each a Parquet file or directory ``<table>.parquet``.

    Every name in ``SCHEMAS`` is an attribute, such as ``tables.posts``, and only the tables that
    are accessed have to exist. A version written to the directory by a merge job takes precedence,
    and a missing table is derived from the ingest jobs' output in the same directory.

    Keyword arguments override individual tables, for example
    ``Tables(spark, folder, bot_accounts=spark.table("staff.accounts"))``. ``seeded_ids`` are
    treated as bots whether or not they appear in the account table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        seeded_ids: Sequence[int] = FIXED_BOT_IDS,
        **overrides: DataFrame,
    ):
        if unknown := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
        self.spark = spark
        self.seeded_ids = seeded_ids
        self._folder = folder
        self._supplied = overrides

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no table called {name!r}")
        if name in self._supplied:
            return self._supplied[name]
        path = self._path(name)
        columns = StructType.fromDDL(SCHEMAS[name]).names
        if name in MERGED_TABLES:
            with suppress(FileNotFoundError):
                merged_table = KeyedTable.open(
                    self.spark, f"{self._folder}/{MERGED_TABLES[name]}"
                )
                return merged_table.read().select(*columns)
        if name in _INGESTED_TABLES and not files.exists(self.spark, path):
            source, transform = _INGESTED_TABLES[name]
            if files.exists(self.spark, self._path(source)):
                return transform(self.spark.read.parquet(self._path(source))).select(
                    *columns
                )
        return _read_with_schema(self.spark.read, path, name)

    @property
    def bots(self) -> DataFrame:
        """All bot accounts: the union of ``bot_accounts`` and ``seeded_ids``."""
        return get_bot_ids(self.bot_accounts, self.seeded_ids)

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a file stream, with at most ``files_per_batch`` files per micro-batch."""
        if name in self._supplied:
            if not self._supplied[name].isStreaming:
                raise ValueError(f"the supplied table {name} is not a stream")
            return self._supplied[name]
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        path = self._path(name)
        if files.is_file(self.spark, path):
            # The streaming file source accepts a directory or a glob, but not a single file path.
            path = f"{self._folder}/{{{name}}}.parquet"
        return _read_with_schema(reader, path, name)

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise ValueError(
                f"the table {name} is needed: supply it or name an input folder"
            )
        return f"{self._folder}/{name}.parquet"


def _read_with_schema(
    reader: DataFrameReader | DataStreamReader, path: str, name: str
) -> DataFrame:
    """Read a table with its declared schema, regardless of its partition columns."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return reader.schema(schema).parquet(path).select(*schema.names)
