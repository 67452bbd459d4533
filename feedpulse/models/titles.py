"""Predict a master tag from a video's title, so that reports can include untagged videos."""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract_all,
    struct,
    translate,
)

from feedpulse.defaults import MASTER_TAGS
from feedpulse.functions.measures import coalesce_zero
from feedpulse.functions.tags import intersect_tags
from feedpulse.models.training import is_held_out
from feedpulse.operators.skew import join_lookup
from feedpulse.plans.videos import filter_view_feed
from feedpulse.scratch import materialize
from feedpulse.sources.tables import Tables

# Devanagari letters with a nukta can be precomposed or stored as a letter plus a combining mark.
# Both forms are normalized to the base letter; the nukta and zero-width (non-)joiners are dropped.
_NUKTA_LETTERS = "\u0929\u0931\u0934\u0958\u0959\u095a\u095b\u095c\u095d\u095e\u095f"
_BASE_LETTERS = "नरळकखगजडढफय"
_IGNORED_CHARS = "\u093c\u200c\u200d"

# Additive smoothing, so that a word never seen with a tag does not give that tag zero probability.
_SMOOTHING = 0.5


def tokenize_title(title: Column) -> Column:
    """Split the full title into lowercase words, keeping vowel signs attached to their letters."""
    normalized = translate(lower(title), _NUKTA_LETTERS + _IGNORED_CHARS, _BASE_LETTERS)
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def video_master_tag_from_title(
    video_metrics: DataFrame, master_tags: Sequence[int] = MASTER_TAGS
) -> DataFrame:
    """Return each viewed video's lowest master tag id, if any, and the one its titles predict.

    The model is naive Bayes on distinct words, stored as a table and applied with a join, so
    neither the vocabulary nor one video's titles have to fit in memory. A video with no known
    words gets the most common tag.
    """
    views = filter_view_feed(video_metrics)
    videos = materialize(
        views.groupBy("video_id")
        .agg(
            F.min(array_min(intersect_tags(col("tags"), master_tags))).alias(
                "master_tag_id"
            )
        )
        .withColumn("held_out", is_held_out("video_id"))
    )
    words = views.select(
        "video_id", explode(tokenize_title(col("title"))).alias("word")
    )
    words = materialize(words.distinct())

    tag_cols = {tag: f"tag_{tag}" for tag in sorted(master_tags)}
    count_exprs = [
        count_if(col("master_tag_id") == t).alias(name) for t, name in tag_cols.items()
    ]
    training = videos.where(~col("held_out") & col("master_tag_id").isNotNull())
    word_counts = materialize(
        join_lookup(words, training, "video_id").groupBy("word").agg(*count_exprs)
    )
    n_videos = training.agg(*count_exprs).first()
    n_words = word_counts.agg(
        *(F.sum(col(c) + _SMOOTHING).alias(c) for c in tag_cols.values())
    ).first()

    log_likelihoods = [
        F.sum(F.log((col(name) + _SMOOTHING) / n_words[name])).alias(name)
        for name in tag_cols.values()
    ]
    video_scores = (
        join_lookup(words, word_counts, "word")
        .groupBy("video_id")
        .agg(*log_likelihoods)
    )
    costs = [
        struct(
            (-coalesce_zero(name) - log(n_videos[name] + _SMOOTHING)).alias("cost"),
            lit(tag).cast("bigint").alias("tag"),
        )
        for tag, name in tag_cols.items()
    ]
    return videos.join(video_scores, "video_id", "left").select(
        *videos.columns, array_min(array(*costs))["tag"].alias("predicted_tag_id")
    )


def video_master_tag_from_title_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted master tag of each viewed video."""
    return video_master_tag_from_title(Tables(spark, data_dir).video_metrics)
