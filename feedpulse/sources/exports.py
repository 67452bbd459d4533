"""Readers for the tag dictionary, user name and interest CSV exports, from files or a line table.

Fields are read by position. Quotes inside quoted fields are escaped by doubling, and multiline
records are not supported. Empty, missing and ``NULL`` fields become null, extra fields are
ignored, and all other text is preserved exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_csv,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from feedpulse import files
from feedpulse.functions.evaluation import evaluate_once
from feedpulse.operators.frames import union_with_label
from feedpulse.operators.skew import join_lookup
from feedpulse.scratch import materialize

EXPORT_KINDS = ("tag_names", "user_names", "login_interests", "anonymous_interests")

_CSV_OPTIONS = {"escape": '"', "nullValue": "NULL", "mode": "PERMISSIVE"}

_TAG_FIELDS = ("tag_id", "tag_name")
_NAME_FIELDS = ("user_id", "first_name", "last_name")
_INTEREST_FIELDS = ("tags_text",)


def read_tag_names_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``tag_names`` table from CSV files with a header."""
    return _deduplicate_lookup(
        _read_csv_files(spark, path, _TAG_FIELDS, header=True), *_TAG_FIELDS
    )


def read_user_names_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``user_names`` table from headerless CSV files."""
    return _deduplicate_lookup(
        _read_csv_files(spark, path, _NAME_FIELDS, header=False), *_NAME_FIELDS
    )


def read_interests_csv(
    spark: SparkSession, login_path: str, anonymous_path: str
) -> DataFrame:
    """Read an ``interests`` table from the headerless CSV files of both audiences."""
    paths = {"login": login_path, "anonymous": anonymous_path}
    audience_dfs = {
        a: _read_csv_files(spark, p, _INTEREST_FIELDS, header=False)
        for a, p in paths.items()
    }
    return union_with_label("audience", audience_dfs).where(
        col("tags_text").isNotNull()
    )


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the CSV files under ``folder``, with its file and 1-based line number.

    File names must start with their ``export_kind``, as in ``2018-11-26/user_names_1.csv``; other
    files are skipped. Large files are read in parallel, and line numbers are derived from the line
    count of each split.
    """
    pattern = "{" + ",".join(EXPORT_KINDS) + "}*.csv"
    raw_df = spark.read.text(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    lines = materialize(
        raw_df.select(
            files.relative_path(spark, folder).alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            col("_metadata.file_modification_time").alias("landed_at"),
            monotonically_increasing_id().alias("row"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("n_lines"), F.max("row").alias("last_row"))
        .select(
            "file_name", "split", (cumulative_lines - col("last_row")).alias("shift")
        )
    )
    export_kind = regexp_extract("file_name", f"({'|'.join(EXPORT_KINDS)})[^/]*$", 1)
    return join_lookup(lines, materialize(split_offsets), "file_name", "split").select(
        export_kind.alias("export_kind"),
        "file_name",
        "landed_at",
        (col("row") + col("shift")).alias("line_no"),
        "line_text",
    )


def parse_tag_name_lines(export_lines: DataFrame) -> DataFrame:
    """Parse non-header tag dictionary lines into ``tag_id`` (null if invalid) and ``tag_name``."""
    is_record = (col("export_kind") == "tag_names") & (col("line_no") != 1)
    return _parse_csv_lines(export_lines.where(is_record), _TAG_FIELDS)


def parse_user_name_lines(export_lines: DataFrame) -> DataFrame:
    """Parse user name lines into ``user_id`` (null if invalid), first name and last name."""
    return _parse_csv_lines(
        export_lines.where(col("export_kind") == "user_names"), _NAME_FIELDS
    )


def parse_interest_lines(export_lines: DataFrame) -> DataFrame:
    """Parse interest lines, drop those with a null ``tags_text`` and add ``audience``."""
    lines = export_lines.where(
        col("export_kind").isin("login_interests", "anonymous_interests")
    )
    return (
        _parse_csv_lines(lines, _INTEREST_FIELDS)
        .where(col("tags_text").isNotNull())
        .withColumn("audience", substring_index("export_kind", "_", 1))
    )


def find_rejected_lines(lines: DataFrame, id_column: str) -> DataFrame:
    """Return non-empty lines that have no valid ID, with their file name and line number."""
    is_rejected = col(id_column).isNull() & (col("line_text") != "")
    return lines.where(is_rejected).select(
        "line_id", "file_name", "line_no", "line_text"
    )


def _read_csv_files(
    spark: SparkSession, path: str, fields: Sequence[str], header: bool
) -> DataFrame:
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, _string_schema(fields), header=header
    )
    return raw_df.select(*(_clean_field(col(name), name) for name in fields))


def _parse_csv_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    record = evaluate_once(from_csv("line_text", _string_schema(fields), _CSV_OPTIONS))
    values = (_clean_field(col("record")[name], name) for name in fields)
    return lines.withColumn("record", record).select(*lines.columns, *values)


def _string_schema(fields: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in fields)


def _clean_field(field: Column, name: str) -> Column:
    if name.endswith("_id"):
        return when(field.rlike(r"^[0-9]{1,18}\z"), field.try_cast("bigint")).alias(
            name
        )
    return when(field != "", field).alias(name)


def _deduplicate_lookup(df: DataFrame, key: str, *value_columns: str) -> DataFrame:
    """Keep one row per non-null key, since duplicate keys would fan out downstream joins."""
    valid_df = df.where(col(key).isNotNull())
    return (
        valid_df.groupBy(key)
        .agg(F.max(struct(*value_columns)).alias("kept"))
        .select(key, "kept.*")
    )
