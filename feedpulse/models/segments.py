"""Cluster users into audience segments by their selected master tags."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, array_size, col, lit

from feedpulse.defaults import MASTER_TAGS
from feedpulse.functions.tags import format_tag_set, intersect_tags
from feedpulse.operators.tag_counts import interest_baskets
from feedpulse.scratch import materialize
from feedpulse.sources.tables import Tables
from feedpulse.threads import run_concurrently

# K-means often converges to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 6


def interest_segments(
    interests: DataFrame, n_segments: int = 6, master_tags: Sequence[int] = MASTER_TAGS
) -> DataFrame:
    """Assign each selected set of master tags to a segment using k-means on multi-hot vectors.

    Users with the same set are aggregated into one weighted point, so the clustering cost is
    independent of the user count. With fewer sets than segments, some segments stay empty.
    """
    tag_sets = materialize(
        interest_baskets(interests)
        .groupBy(intersect_tags(col("tags"), master_tags).alias("chosen"))
        .agg(F.sum("n_rows").alias("n_rows"))
        .where(array_size("chosen") > 0)
    )
    multi_hot = array(
        *(array_contains("chosen", tag).cast("double") for tag in master_tags)
    )
    points = tag_sets.withColumn("features", array_to_vector(multi_hot))
    if tag_sets.isEmpty():
        assigned = tag_sets.withColumn("prediction", lit(0))
    else:
        # The default solver fails when there are fewer points than centroids.
        k_means = partial(KMeans, k=n_segments, weightCol="n_rows", solver="row")
        estimators = [k_means(seed=seed) for seed in range(_NUM_RESTARTS)]
        models = run_concurrently(
            interests.sparkSession, [partial(e.fit, points) for e in estimators]
        )
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )
    return assigned.select(
        format_tag_set(col("chosen")).alias("tag_set"),
        "n_rows",
        col("prediction").cast("bigint").alias("segment_id"),
    )


def interest_segments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each selected set of master tags to one of six audience segments."""
    return interest_segments(Tables(spark, data_dir).interests)
