"""Schema drift detection: the fields and types in the raw feeds, regardless of loader schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, inline, lit

from feedpulse.functions.json_text import get_object_entries, json_type
from feedpulse.operators.skew import join_lookup
from feedpulse.scratch import materialize
from feedpulse.sources.responses import extract_marked_records
from feedpulse.sources.tables import Tables


def feed_schema_drift(responses: DataFrame) -> DataFrame:
    """Return each field and JSON type observed per record list, with first and last seen times.

    ``share`` is the fraction of the list's records that contain the field with that type. Added
    fields, removed fields and type changes all appear as rows with a share below 1. If an object
    has duplicate keys, the last value is used.
    """
    group_cols = ["endpoint", "list_key"]
    # Append a null sentinel entry to each record, so the same pass also counts the records.
    fields = inline(array_append(get_object_entries(col("record")), lit(None)))
    field_stats = materialize(
        extract_marked_records(responses)
        .select(*group_cols, "fetched_at", fields.alias("field_name", "value"))
        .groupBy(*group_cols, "field_name", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("n_records"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
    totals = field_stats.where("field_name IS NULL").select(
        *group_cols, col("n_records").alias("n_all")
    )
    return join_lookup(
        field_stats.where("field_name IS NOT NULL"), totals, *group_cols
    ).select(
        *group_cols,
        "field_name",
        "json_type",
        "n_records",
        (col("n_records") / col("n_all")).alias("share"),
        "first_seen_at",
        "last_seen_at",
    )


def feed_schema_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types observed in each raw feed, with their frequencies."""
    return feed_schema_drift(Tables(spark, data_dir).api_responses)
