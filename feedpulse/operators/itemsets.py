"""Frequent itemset mining over tags."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    posexplode,
    try_divide,
)

from feedpulse.functions.measures import total
from feedpulse.operators.frames import union_by_name
from feedpulse.operators.skew import join_lookup
from feedpulse.scratch import ScratchSpace, materialize_with_metric

# Each pass recomputes all earlier passes since the candidates were last checkpointed.
_PASSES_PER_CHECKPOINT = 3


def find_frequent_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Find all sets of ``tags`` with at least ``min_support``, weighting baskets by ``n_rows``.

    Returns the itemsets with their ``n_rows`` and ``support``. As in Apriori, each pass extends
    only the frequent itemsets, by one tag. A pass is a partial aggregation over evenly partitioned
    baskets, whereas FP-growth would send all baskets containing a popular tag to one task.
    """
    if not 0 < min_support <= 1:
        raise ValueError(f"min_support must lie in (0, 1], not {min_support}")
    with ScratchSpace(baskets.sparkSession) as scratch:
        return _mine_itemsets(scratch, scratch.store(baskets), min_support)


def _mine_itemsets(
    scratch: ScratchSpace, baskets: DataFrame, min_support: float
) -> DataFrame:
    total_rows = baskets.agg(total("n_rows")).first()[0]
    min_count = ceil(Fraction(str(min_support)) * total_rows)

    def filter_frequent(df: DataFrame) -> tuple[DataFrame, int]:
        counts = df.groupBy("tags").agg(F.sum("n_rows").alias("n_rows"))
        return materialize_with_metric(
            counts.where(col("n_rows") >= min_count), count("*")
        )

    single_tags = baskets.select(explode("tags").alias("tag"), "n_rows")
    itemsets, n_itemsets = filter_frequent(single_tags.withColumn("tags", array("tag")))
    levels = [itemsets]
    # At most (mean basket size / min_support) tags are frequent, regardless of the basket count.
    frequent_tags = itemsets.agg(flatten(collect_list("tags"))).scalar()
    candidates = baskets.select(
        array_intersect("tags", frequent_tags).alias("rest"), "n_rows"
    )
    candidates = _extend_itemsets(
        candidates.withColumn("tags", array().cast("array<bigint>"))
    )
    while n_itemsets:
        candidates = join_lookup(
            candidates.where(array_size("rest") > 0), itemsets, "tags", how="left_semi"
        )
        if len(levels) % _PASSES_PER_CHECKPOINT == 0:
            candidates = scratch.store(
                candidates.groupBy("tags", "rest").agg(F.sum("n_rows").alias("n_rows"))
            )
        candidates = _extend_itemsets(candidates)
        itemsets, n_itemsets = filter_frequent(candidates)
        levels.append(itemsets)
    return union_by_name(levels).withColumn(
        "support", try_divide("n_rows", lit(total_rows))
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend each itemset with each of its basket's remaining tags (``rest``), one per row."""
    return candidates.select("*", posexplode("rest").alias("place", "tag")).select(
        array_append("tags", col("tag")).alias("tags"),
        F.slice("rest", col("place") + 2, array_size("rest")).alias("rest"),
        "n_rows",
    )
