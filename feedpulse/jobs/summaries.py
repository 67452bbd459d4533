"""Daily aggregates for estimating distinct creators over any period without rescanning posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
)

from feedpulse.functions.times import is_valid_epoch_ms, to_utc_date
from feedpulse.operators.accounts import drop_null_users, exclude_users
from feedpulse.plans.estimates import creator_sketch
from feedpulse.scratch import cached, new_scratch_path
from feedpulse.sinks.keyed import KeyedTable
from feedpulse.sources.tables import Tables


def store_daily_summaries(
    posts: DataFrame, bots: DataFrame, output: str, batch: int, rebuild: bool = False
) -> DataFrame:
    """Merge a batch's daily organic post counts and creator HLL sketches into ``daily_creators``.

    Late-arriving posts are added to their publish day, even if its earlier posts have been
    archived. Batch numbers must increase, and replaying an applied batch is a no-op. With
    ``rebuild``, the days present in ``posts`` are overwritten instead.
    """
    table = KeyedTable(
        posts.sparkSession,
        f"{output}/daily_creators",
        key="day date",
        values="n_posts bigint, creators binary",
    )
    summaries = (
        exclude_users(drop_null_users(posts.where(is_valid_epoch_ms())), bots)
        .groupBy(to_utc_date().alias("day"))
        .agg(count("*").alias("n_posts"), creator_sketch().alias("creators"))
    )
    if rebuild:
        table.upsert(summaries, batch)
    else:
        aggregations = F.sum("n_posts").alias("n_posts"), hll_union_agg(
            "creators"
        ).alias("creators")
        with cached(summaries):
            table.merge(
                summaries,
                batch,
                lambda combined: combined.groupBy("day").agg(*aggregations),
            )
    return table.read()


def active_creators_rollup(summaries: DataFrame) -> DataFrame:
    """Roll up exact post counts and approximate distinct creators by day, week and month."""
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        summaries.select(inline(array(*periods)), "n_posts", "creators")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            hll_sketch_estimate(hll_union_agg("creators")).alias("approx_creators"),
        )
    )


def approx_active_creators_rollup_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate active creators per day, week and month using only the stored daily summaries."""
    tables = Tables(spark, data_dir)
    output = new_scratch_path(spark, "summaries")
    return active_creators_rollup(
        store_daily_summaries(tables.posts, tables.bots, output, batch=0)
    )
