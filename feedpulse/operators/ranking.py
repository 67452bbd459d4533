"""Ranking operators that avoid numbering an unbounded DataFrame in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank as ``place``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles ``k`` rows
    per task rather than all of its rows.
    """
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.where(col("place") <= k).withColumn(
        "place", col("place").cast("bigint")
    )


def exclude_top_rows(df: DataFrame, top_rows: DataFrame, *key_cols: str) -> DataFrame:
    """Drop a bounded set of ``top_rows`` without using an offset, which runs in a single task.

    Uses an outer join, which Spark leaves in place. An anti join would be pushed below the
    aggregation that ``df`` and ``top_rows`` share, causing it to be computed twice.
    """
    top_keys = broadcast(top_rows.select(*key_cols, lit(True).alias("leads")))
    return (
        df.join(top_keys, list(key_cols), "left")
        .where(col("leads").isNull())
        .drop("leads")
    )


def assign_indices(
    df: DataFrame, column: str, index_col: str, order: Sequence[Column] = ()
) -> DataFrame:
    """Index the values of ``column`` from 0. They are collected into one array, so must be bounded."""
    sorted_values = sort_array(collect_list(struct(*order, column)))[column]
    return df.agg(sorted_values.alias("values")).select(
        posexplode("values").alias(index_col, column)
    )
