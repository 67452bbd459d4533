"""Streaming ingestion of API responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window

from feedpulse.functions.measures import total
from feedpulse.scratch import cached, new_scratch_path
from feedpulse.sinks.keyed import KeyedTable
from feedpulse.sinks.tables import append_batch
from feedpulse.sources.responses import (
    DAILY_VIEW_FEED,
    LIST_FIELDS,
    VIDEO_FEEDS,
    flag_large_pages,
    parse_list_records,
    extract_undeclared_records,
    video_records,
    with_status,
)
from feedpulse.sources.tables import Tables
from feedpulse.streaming.runner import run_stream
from feedpulse.threads import run_concurrently

# Target table for each post and audience endpoint.
_LIST_TABLES = {
    "posts": "posts",
    "followers": "user_followers",
    "following": "user_following",
    "uninstalls": "uninstalled_users",
}


def stream_response_ingest(
    responses: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append records to their endpoint's typed table and quarantine failed responses.

    Tables are written to ``<output>/streamed``, separate from the batch loads, and that directory
    can be used as report input. Records from unknown endpoints go to ``other_records`` as strings.
    Returns cumulative load metrics: response, failure and record counts per endpoint and 10-minute
    ``fetched_at`` window.
    """
    spark = responses.sparkSession
    metrics_table = KeyedTable(
        spark,
        f"{output}/load_ledger",
        key="endpoint string, window_start timestamp_ntz",
        values="n_responses bigint, n_failed bigint, n_records bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # This also populates the cache, so the concurrent writes don't each revalidate payloads.
            pages = flag_large_pages(batch_df)
            write_actions = [
                partial(append_batch, df, f"{output}/streamed", name, batch_id)
                for name, df in _split_by_table(pages).items()
            ]
            run_concurrently(spark, write_actions)
            metrics_table.add(_aggregate_load_metrics(batch_df), batch_id)

    run_stream(with_status(responses), output, "response_ingest", process_batch, every)
    return metrics_table.read()


def _split_by_table(responses: DataFrame) -> dict[str, DataFrame]:
    valid_df = responses.where(~col("failed"))
    endpoint = col("endpoint")
    return {
        "video_metrics": video_records(valid_df.where(endpoint.isin(*VIDEO_FEEDS))),
        "daily_views": video_records(
            valid_df.where(endpoint.isin(*DAILY_VIEW_FEED)), DAILY_VIEW_FEED
        ),
        **{
            _LIST_TABLES[name]: parse_list_records(valid_df, name)
            for name in LIST_FIELDS
        },
        "other_records": extract_undeclared_records(valid_df),
        "failed_responses": responses.where("failed").drop(
            "failed", "n_records", "is_large"
        ),
    }


def _aggregate_load_metrics(responses: DataFrame) -> DataFrame:
    return (
        responses.groupBy("endpoint", window("fetched_at", "10 minutes"))
        .agg(
            count("*").alias("n_responses"),
            count_if("failed").alias("n_failed"),
            total("n_records").alias("n_records"),
        )
        .withColumn("window_start", col("window.start"))
    )


def stream_response_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API responses as a stream and return the cumulative load metrics."""
    responses = Tables(spark, data_dir).stream("api_responses")
    return stream_response_ingest(responses, new_scratch_path(spark, "stream"))
