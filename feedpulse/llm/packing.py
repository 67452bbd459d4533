"""Build training batches using length buckets whose boundaries minimize padding.

Documents are split into sequences of at most ``max_length`` tokens, so the length histogram has at
most that many rows regardless of corpus size. Dynamic programming over the histogram finds the
optimal boundaries. Each sequence is padded to its bucket's upper boundary, and each batch holds as
many sequences from one bucket as fit in the token budget.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from feedpulse.functions.evaluation import evaluate_once
from feedpulse.scratch import materialize

# Duplicates of a row are numbered in runs of this size, which are distributed across tasks.
_COPIES_PER_RUN = 65_536


def plan_batches(
    lengths: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Split documents (``doc_id``, ``n_tokens``) into sequences and assign each to a batch.

    Returns one row per sequence: ``doc_id``, ``token_start`` and ``n_tokens`` identify its token
    range, ``padded_length`` is its bucket, and ``batch_id`` and ``slot`` give its zero-based
    position. Only the last batch of a bucket can be partially filled. Sequences are shuffled by a
    hash of their identifying columns, which breaks ties between equal lengths and makes the result
    deterministic.

    Long documents are split, never truncated. Documents with a null or non-positive length produce
    no rows. Duplicate rows are each assigned, ids may be null or duplicated, other columns are
    ignored, and empty input returns no rows.
    """
    if n_buckets < 1 or not 0 < max_length <= token_budget:
        raise ValueError(
            "there must be a bucket, and the longest sequence must fit the budget"
        )
    n_tokens = col("n_tokens").cast("bigint")
    start = col("token_start")
    starts = explode(sequence(lit(0), n_tokens - 1, lit(max_length))).alias(
        "token_start"
    )
    shuffle_key = xxhash64("doc_id", "n_tokens", "copy", start).alias("draw")
    sequence_length = least(n_tokens - start, lit(max_length)).alias("n_tokens")
    # Materialize before filtering so the lengths, which may need tokenizing, aren't computed twice.
    sequences = (
        materialize(_with_copy_number(lengths.select("doc_id", "n_tokens")))
        .where(n_tokens > 0)
        .select("*", starts)
        .select("doc_id", start, shuffle_key, sequence_length)
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, n_buckets) or [max_length]

    buckets, first_batch_id = [], 0
    for low, high in zip([0, *boundaries], boundaries):
        batch_size = token_budget // high
        fields = {
            "padded_length": high,
            "per_batch": batch_size,
            "first_batch": first_batch_id,
        }
        buckets.append(
            struct(*(lit(v).cast("bigint").alias(k) for k, v in fields.items()))
        )
        n_sequences = sum(
            count for length, count in histogram.items() if low < length <= high
        )
        first_batch_id += -(-n_sequences // batch_size)
    bucket = F.filter(array(*buckets), lambda b: b.padded_length >= n_tokens)[0]
    bucketed = sequences.withColumn("bucket", bucket).select(
        *sequences.columns, "bucket.*"
    )
    return _with_rank(bucketed, "padded_length", sum(histogram.values())).select(
        "doc_id",
        "token_start",
        "n_tokens",
        "padded_length",
        expr("first_batch + rank div per_batch").alias("batch_id"),
        expr("rank % per_batch").alias("slot"),
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the ascending upper bounds of at most ``n_buckets`` buckets that minimize padding.

    ``histogram`` maps each length to its sequence count. Ties resolve to the lower boundary.
    """
    lengths = sorted(histogram)
    prefix_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=float
    )
    # cost[j] is the minimum padded size of the j shortest lengths, using the buckets added so far.
    cost = np.where(prefix_counts == 0, 0, np.inf)
    backpointers = []
    for _ in range(min(n_buckets, len(lengths))):
        prev_cost, cost, best_split = cost, cost.copy(), np.zeros(len(cost), int)
        for j, length in enumerate(lengths, 1):
            split_costs = (
                prev_cost[:j] + (prefix_counts[j] - prefix_counts[:j]) * length
            )
            best_split[j] = split_costs.argmin()
            cost[j] = split_costs[best_split[j]]
        backpointers.append(best_split)

    boundaries, j = [], len(lengths)
    while j:
        boundaries.append(lengths[j - 1])
        j = backpointers.pop()[j]
    return boundaries[::-1]


def fill_batches(plan: DataFrame, tokens: DataFrame, pad_id: int = 0) -> DataFrame:
    """Build a padded ``input_ids`` matrix for each ``batch_id`` in a :func:`plan_batches` plan.

    ``tokens`` holds the ``doc_id`` and ``piece_ids`` of each document in the plan. Ids may be null
    or duplicated: sequences with the same id, start and length are matched one-to-one with their
    planned slots. Rows with null or empty ``piece_ids`` are skipped, other columns are ignored, and
    an empty plan returns no rows.
    """
    n_sequences, max_length = plan.agg(
        F.count("*"), coalesce(F.max("n_tokens"), lit(1))
    ).first()
    sequence_key = struct("doc_id", "token_start", "n_tokens").alias("sequence")
    starts = sequence(lit(0), size("piece_ids").cast("bigint") - 1, lit(max_length))
    sequences = materialize(
        tokens.select("doc_id", evaluate_once(col("piece_ids")).alias("piece_ids"))
        .where(size("piece_ids") > 0)
        .withColumn("token_start", explode(starts))
        .withColumn("ids", F.slice("piece_ids", col("token_start") + 1, max_length))
        .withColumn("n_tokens", size("ids").cast("bigint"))
        .select(sequence_key, "ids", monotonically_increasing_id().alias("row"))
    )
    # Rank only the sequence keys to avoid extra shuffles of the token ids.
    keys = sequences.select("sequence", "row", xxhash64("row").alias("draw"))
    slots = plan.select(
        sequence_key,
        "padded_length",
        "batch_id",
        "slot",
        xxhash64("batch_id", "slot").alias("draw"),
    )
    keys, slots = (_with_rank(df, "sequence", n_sequences) for df in (keys, slots))
    assigned = keys.join(slots, ["sequence", "rank"]).join(
        sequences.select("row", "ids"), "row"
    )

    padding = array_repeat(
        lit(pad_id), (col("padded_length") - size("ids")).cast("int")
    )
    padded = struct("slot", concat("ids", padding).alias("ids"))
    sorted_by_slot = sort_array(collect_list(padded))
    return assigned.groupBy("batch_id").agg(sorted_by_slot.ids.alias("input_ids"))


def _with_copy_number(rows: DataFrame) -> DataFrame:
    """Add a ``copy`` index that distinguishes duplicate rows.

    Duplicates are counted and re-expanded, rather than shuffled to a single task, to avoid skew.
    """
    run_start = col("first")
    count = col("count")
    run_size = lit(_COPIES_PER_RUN)
    return (
        rows.groupBy(*rows.columns)
        .count()
        .withColumn("first", explode(sequence(lit(0), count - 1, run_size)))
        .repartition(*rows.columns, "first")
        .withColumn(
            "copy", explode(sequence(run_start, least(run_start + run_size, count) - 1))
        )
        .select(*rows.columns, "copy")
    )


def _sliced(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a ``salt`` column with about sqrt(``n_rows``) values, derived from the ``draw`` hash."""
    return rows.withColumn("salt", pmod("draw", lit(int(n_rows**0.5) + 1)))


def _with_rank(rows: DataFrame, group_col: str, n_rows: int) -> DataFrame:
    """Add a zero-based ``rank`` within each group.

    Groups are salted to avoid skew; only the per-salt counts are windowed over a whole group.
    """
    salted = _sliced(rows, n_rows)
    offset_window = Window.partitionBy(group_col).orderBy("salt")
    offsets = (
        salted.groupBy(group_col, "salt")
        .count()
        .withColumn("offset", F.sum("count").over(offset_window) - col("count"))
    )
    rank_window = Window.partitionBy(group_col, "salt").orderBy("draw")
    rank = col("offset") + row_number().over(rank_window) - 1
    return salted.join(offsets, [group_col, "salt"]).select(
        *rows.columns, rank.alias("rank")
    )
