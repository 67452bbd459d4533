"""Data quality checks that quarantine invalid records with a reason instead of dropping them."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, least, lit, sha2, when

from feedpulse.defaults import EARLIEST_PLAUSIBLE_MS, POST_WEIGHTS
from feedpulse.functions.tags import is_json_array
from feedpulse.functions.times import to_epoch_ms
from feedpulse.operators.skew import with_group_minimum
from feedpulse.scratch import materialize, new_scratch_path
from feedpulse.sinks.tables import replace_table
from feedpulse.sources.responses import with_status
from feedpulse.sources.tables import Tables
from feedpulse.threads import run_concurrently


def validate_responses(responses: DataFrame, output: str) -> DataFrame:
    """Write all statuses to ``response_statuses`` and failed responses to ``responses_quarantine``.

    ``first_response_id`` links a retried call to the first response with the same endpoint and
    payload. Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    # Fall back to the response id so that null payloads are never treated as duplicates.
    dedup_key = coalesce(sha2("payload", 256), col("response_id").cast("string"))
    validated = materialize(
        with_status(responses).withColumns(
            {"content": dedup_key, "payload": when(col("failed"), col("payload"))}
        )
    )
    failed = validated.where("failed").select(*responses.columns, "status")
    replace_table(failed, output, "responses_quarantine")
    statuses = with_group_minimum(
        validated, ["endpoint", "content"], "response_id", "first_response_id"
    ).select("response_id", "endpoint", "status", "n_records", "first_response_id")
    return replace_table(statuses, output, "response_statuses")


def post_validation_errors() -> Column:
    """Return the comma-separated rules a post record violates, or an empty string if valid."""
    publish_ms = col("publish_ms")
    min_counter = least(*(coalesce(counter, lit(-1)) for counter in POST_WEIGHTS))
    rules = {
        "no_video_id": col("video_id").isNull(),
        "no_user_id": col("user_id").isNull(),
        "no_publish_time": publish_ms.isNull(),
        "early_publish_time": publish_ms < EARLIEST_PLAUSIBLE_MS,
        "future_publish_time": publish_ms > to_epoch_ms("fetched_at"),
        "bad_counter": min_counter < 0,
        "bad_tags": ~is_json_array(),
    }
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )


def validate_posts(posts: DataFrame, output: str) -> DataFrame:
    """Split post records into ``clean_posts`` and ``posts_quarantine``, and return the latter.

    Raises ``RuntimeError`` if the written row counts do not add up to the input row count.
    """
    validated = posts.withColumn("reasons", post_validation_errors())
    output_tables = {
        "clean_posts": validated.where(col("reasons") == "").drop("reasons"),
        "posts_quarantine": validated.where(col("reasons") != ""),
    }
    spark = posts.sparkSession
    write_tasks = [
        partial(replace_table, df, output, name) for name, df in output_tables.items()
    ]
    clean, quarantine = run_concurrently(spark, write_tasks)
    n_read, n_clean, n_invalid = run_concurrently(
        spark, [posts.count, clean.count, quarantine.count]
    )
    if n_clean + n_invalid != n_read:
        raise RuntimeError(
            f"read {n_read} posts, but wrote {n_clean} clean and {n_invalid} faulty"
        )
    return quarantine


def validate_api_responses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every landed response, with retries linked to the first response."""
    responses = Tables(spark, data_dir).api_responses
    return validate_responses(responses, new_scratch_path(spark, "validation"))


def validate_posts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid post records with all of their validation errors."""
    quarantine = validate_posts(
        Tables(spark, data_dir).posts, new_scratch_path(spark, "validation")
    )
    return quarantine.select(
        "video_id", "user_id", "publish_ms", "fetched_at", "reasons"
    )
