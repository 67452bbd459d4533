"""Skew-resistant joins and aggregations for data with hot keys."""

from collections.abc import Sequence
from math import ceil

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Keys with at least this share of the rows are salted, each across this many buckets.
_HOT_KEY_SHARE = 0.002
_SALT_BUCKETS = 512

# Per-task sketches are merged in this many groups first, so that no task has to merge them all.
_MERGE_GROUPS = 256


def fits_in_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return _estimated_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def has_fewer_splits_than_cores(df: DataFrame) -> bool:
    """Return whether ``df`` is too small for Spark to create an input split for every core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        _estimated_size_bytes(df) < n_cores * _get_sql_conf(df).filesOpenCostInBytes()
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table that has no hot keys.

    Supports inner and all left join types. A small lookup table is broadcast; otherwise this falls
    back to :func:`join_salted`.
    """
    if fits_in_broadcast(lookup):
        return rows.join(broadcast(lookup), list(key), how)
    return join_salted(rows, lookup, *key, how=how)


def join_salted(
    rows: DataFrame, lookup: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts hot keys, detected in one extra pass over the join keys.

    The salt comes from the input partition ID, which spreads even exact duplicates and is stable
    across task retries. Only the lookup rows for hot keys are replicated for every salt.
    """
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(name).cast(dtypes[name]) for name in key))
    hot_hashes = [
        row.item for row in heavy_hitters(rows, key_hash, _HOT_KEY_SHARE).collect()
    ]
    n_salts = when(key_hash.isin(hot_hashes), _SALT_BUCKETS).otherwise(1)
    salted = rows.withColumn("salt", spark_partition_id() % n_salts)
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*key, "salt"], how).drop("salt")


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by key with an explicit partition count ahead of a compute-heavy step.

    Otherwise, adaptive query execution coalesces partitions by byte size, ignoring per-row cost.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def heavy_hitters(rows: DataFrame, value: Column, share: float) -> DataFrame:
    """Find every non-null ``item`` with at least ``share`` of the rows, and its estimated ``count``.

    A frequent-items sketch that tracks ``12 / share`` values has an error below ``share / 4``. A
    threshold of ``0.75 * share`` therefore keeps every such value and none below ``share / 2``, so
    the result has at most ``2 / share`` rows.
    """
    max_tracked = ceil(12 / share)
    max_results = ceil(2 / share)
    partial_sketches = (
        rows.select(value.alias("value"))
        .dropna()
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(value, {max_tracked}) sketch"),
        )
    )
    # Group by a constant: without a grouping key, Spark fails to combine sketches in an empty task.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        F.sum("n").alias("n"),
        expr(f"approx_top_k_combine(sketch, {max_tracked}) sketch"),
    )
    estimates = merged_sketch.select(
        "n", inline(expr(f"approx_top_k_estimate(sketch, {max_results})"))
    )
    return estimates.where(col("count") >= col("n") * (0.75 * share)).drop("n")


def with_group_minimum(
    rows: DataFrame, by: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the per-group minimum of ``column`` as ``name``. Grouping columns must not be null.

    A window over the group, or a join on the group key, would send a skewed group to one task.
    Instead, each group is salted by a hash of ``column``. Only the per-salt minima are combined,
    and the result is joined back on the salted key.
    """
    salted = rows.withColumn("salt", pmod(xxhash64(column), lit(_SALT_BUCKETS)))
    minima = (
        salted.groupBy(*by, "salt")
        .agg(F.min(column).alias(name))
        .withColumn(name, F.min(name).over(Window.partitionBy(*by)))
    )
    return salted.join(minima, [*by, "salt"]).select(*rows.columns, name)


def _estimated_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()
