"""CSV exports for downstream users and tools."""

from pyspark.sql import DataFrame, SparkSession

from feedpulse.scratch import new_scratch_path
from feedpulse.sinks.csv import serialize_array_columns, csv_reader, csv_writer
from feedpulse.sources.tables import Tables


def export_video_feeds(video_metrics: DataFrame, output: str) -> DataFrame:
    """Export the video feeds to ``video_feeds`` as CSV and read them back.

    Most CSV readers cannot distinguish empty strings from nulls, so both are written as null.
    """
    export_df = serialize_array_columns(video_metrics).replace("", None)
    path = f"{output}/video_feeds"
    csv_writer(export_df).mode("overwrite").save(path)
    return csv_reader(export_df.sparkSession, export_df.schema).load(path)


def video_feed_csv_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the video feeds as CSV and read them back."""
    video_metrics = Tables(spark, data_dir).video_metrics
    return export_video_feeds(video_metrics, new_scratch_path(spark, "handover"))
