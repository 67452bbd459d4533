"""Predict post engagement to identify posts that outperform expectations."""

from math import log

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    floor,
    lit,
    xxhash64,
)

from feedpulse.functions.measures import post_engagement
from feedpulse.functions.tags import parse_json_tags
from feedpulse.functions.times import to_utc_date, to_utc_hour
from feedpulse.models.training import is_held_out, log_count
from feedpulse.operators.accounts import max_per_user, exclude_users
from feedpulse.operators.skew import join_lookup
from feedpulse.scratch import materialize_with_metric
from feedpulse.sources.tables import Tables

# Feature hashing dimension, small enough to solve the normal equations in a single pass.
_NUM_HASHED_FEATURES = 1024


def post_engagement_model(
    posts: DataFrame, bots: DataFrame, user_followers: DataFrame
) -> DataFrame:
    """Return the actual ``log_engagement`` and the ``predicted`` value for each organic post.

    The model is a ridge regression on the post's tags, hour and date, and its author's follower
    count. Engagement counters are used only as targets, and held-out posts are not trained on.
    """
    examples, n_training = materialize_with_metric(
        _build_training_examples(exclude_users(posts, bots), user_followers),
        count_if(~col("held_out")),
    )
    output_cols = ["video_id", "held_out", "log_engagement"]
    if n_training == 0:
        return examples.select(*output_cols, lit(0.0).alias("predicted"))
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    featurized = hashing_tf.transform(examples)
    regression = LinearRegression(
        labelCol="log_engagement",
        predictionCol="predicted",
        solver="normal",
        regParam=0.001,
        standardization=False,
    )
    model = regression.fit(featurized.where(~col("held_out")))
    return model.transform(featurized).select(*output_cols, "predicted")


def _build_training_examples(posts: DataFrame, user_followers: DataFrame) -> DataFrame:
    """Build one example per post, merging duplicate rows' features independently of the target."""
    follower_counts = max_per_user(user_followers, "follower_count")
    posts_with_id = posts.where(col("video_id").isNotNull())
    per_post = (
        join_lookup(posts_with_id, follower_counts, "user_id", how="left")
        .groupBy("video_id")
        .agg(
            log_count(F.max(post_engagement())).alias("log_engagement"),
            *(
                F.max(name).alias(name)
                for name in ("follower_count", "publish_ms", "tags_json")
            ),
        )
    )
    log2_followers = log_count("follower_count") / log(2)
    # Use both coarse and fine follower buckets, so rare sizes share weights with nearby ones.
    context_features = [
        to_utc_hour(),
        to_utc_date(),
        *(floor(log2_followers / step) for step in (4, 2, 0.5)),
    ]
    context_hashes = array(
        *(xxhash64(lit(i), value) for i, value in enumerate(context_features))
    )
    return per_post.select(
        "video_id",
        is_held_out("video_id").alias("held_out"),
        "log_engagement",
        concat(coalesce(parse_json_tags(), array()), context_hashes).alias("traits"),
    )


def post_engagement_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted engagement of each organic post."""
    tables = Tables(spark, data_dir)
    return post_engagement_model(tables.posts, tables.bots, tables.user_followers)
