"""Set similarity join that finds up to k matches per set without comparing all pairs.

A sorted-neighbourhood pass over a few MinHash orderings first handles sets with many
near-duplicates. Sets that still need matches are then compared within *buckets*. An oversized
bucket is split into finer ones when that reduces the cost. No setting depends on the number of
sets.

Small sets use exact prefix filtering. With items sorted rarest first, two similar sets can skip
only a few items each before their first common item, their second, and so on. A bucket contains
the sets that could share a given sequence of first common items, so popular items never drive
candidate generation. The smaller set of a pair can skip even fewer items: sets that could be the
smaller one form the bucket's *core*, and two non-core sets need not be compared. Pairs of large
sets have too many such sequences, so they use MinHash locality-sensitive hashing (LSH) instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from feedpulse.functions.evaluation import evaluate_once
from feedpulse.operators.frames import union_by_name
from feedpulse.operators.ranking import assign_indices
from feedpulse.operators.skew import join_lookup, repartition_by_key
from feedpulse.scratch import ScratchSpace, materialize

# Two sets that both have at least this many items are bucketed by MinHash.
_LARGE_SET_SIZE = 12

# LSH (bands, MinHash values per band) for the initial buckets and for each split. Regardless of
# the number of splits, sets with a similarity of 0.5 share a bucket in 95% of cases.
_FIRST_BANDS, _FINER_BANDS = (30, 3), (7, 2)

# Sorted-neighbourhood settings: number of orderings, sets per bucket, and sets sorted per task.
_ORDERS, _NEIGHBOURS, _LANE_SIZE = 4, 32, 1 << 15

# Buckets are sharded and processed in rounds, so a set with enough matches stops probing early.
_NUM_SHARDS = 16
_ROUND_SHARD_RANGES = ((0, 0), (1, 3), (4, 9), (10, _NUM_SHARDS - 1))

# Buckets are partitioned into cells of at most about this many members. Joins run per cell.
_CELL_SIZE = 1024

# The number of cells a set initially probes in a bucket, and its growth factor per round.
_FIRST_REACH = 64
_REACH_GROWTH = 32

# Approximate cost of creating, storing and shuffling one entry, measured in comparisons.
_ENTRY_COST = 2048

# The most frequent items get one bit each in this bitmap, so their overlap is a popcount.
_BITMAP_COLUMNS = tuple(f"bits_{n}" for n in range(8))

# Every item flips one sketch bit, so Hamming distance is a lower bound on the differing items.
_SKETCH_COLUMNS = ("sketch_0", "sketch_1")
_SIGNATURE_COLUMNS = ("id", "size", *_SKETCH_COLUMNS, "rare_items", *_BITMAP_COLUMNS)

# Prevents floating-point error from rounding a bound up to the next integer.
_EPSILON = 1e-9


def find_similar_sets(
    set_items: DataFrame, min_jaccard: float, k: int, min_size: int = 1
) -> DataFrame:
    """Find up to ``k`` matches for each set of at least ``min_size`` items.

    ``set_items`` has one row per ``id`` and ``item``. Returns ``id``, ``other_id``, ``n_shared``
    and the exact ``jaccard``. A set with more than ``k`` matches gets the most similar of those it
    was compared with. The only possible error is a false negative for a pair of large sets, which
    is rare at a similarity of 0.5 or higher.
    """
    if not 0 < min_jaccard < 1:
        raise ValueError(f"min_jaccard must lie in (0, 1), not {min_jaccard}")
    with ScratchSpace(set_items.sparkSession) as scratch:
        sets = scratch.store(
            _build_set_signatures(scratch, scratch.store(set_items)).where(
                col("size") >= min_size
            )
        )
        neighbours = scratch.store(_sorted_neighborhood_buckets(scratch, sets))
        matches = scratch.store(
            _top_k_matches(_filter_similar_pairs(meetings(neighbours), min_jaccard), k)
        )
        scratch.release(neighbours)

        shard_ranges, deferred = list(_ROUND_SHARD_RANGES), []
        while shard_ranges or deferred:
            entry_dfs, to_release = [*deferred], [*deferred, matches]
            if shard_ranges:
                to_release.append(
                    flagged_sets := scratch.store(
                        _flag_needs_matches(sets.drop("places"), matches, k)
                    )
                )
                initial_entries = _initial_bucket_entries(
                    flagged_sets, min_jaccard, min_size
                )
                entry_dfs.append(
                    initial_entries.where(
                        pmod("bucket", lit(_NUM_SHARDS)).between(*shard_ranges.pop(0))
                    )
                )
            entries, deferred = union_by_name(entry_dfs), []
            to_release.append(
                oversized := scratch.store(_find_oversized_buckets(entries))
            )
            cell_entries = unsplit = _assign_cells(entries, oversized)
            if has_more_work := not oversized.where(
                "is_promising OR is_unfinished"
            ).isEmpty():
                to_release.append(
                    split_buckets := scratch.store(_find_buckets_to_split(cell_entries))
                )
                unsplit = join_lookup(
                    cell_entries, split_buckets, "bucket", how="left_anti"
                )
            matches = scratch.store(
                _top_k_matches(
                    _filter_similar_pairs(meetings(unsplit), min_jaccard).union(
                        matches
                    ),
                    k,
                )
            )

            if has_more_work:
                unfinished = unsplit.where("is_unfinished").withColumns(
                    {"visited": col("reach"), "reach": col("reach") * _REACH_GROWTH}
                )
                refined = _refine_buckets(
                    join_lookup(cell_entries, split_buckets, "bucket", how="left_semi")
                )
                remaining = _flag_needs_matches(
                    unfinished.unionByName(refined), matches, k
                )
                remaining = scratch.store(remaining.select(*entries.columns))
                (to_release if remaining.isEmpty() else deferred).append(remaining)
            scratch.release(*to_release)
        return materialize(matches)


def meetings(entries: DataFrame) -> DataFrame:
    """Generate candidate pairs ``a``, ``b`` by probing the unvisited cells within ``reach``.

    Only entries that still need matches (``seeks``) are on the probe side.
    """
    n_open = col("n_open")
    cell_offsets = sequence("visited", least("reach", n_open) - 1)
    active_entries = entries.where("seeks AND visited < n_open").withColumn(
        "step", explode(cell_offsets)
    )
    probes = active_entries.withColumn("cell", (col("cell") + col("step")) % n_open)
    # Spark sorts by a single numeric key much faster than by two.
    join_key = xxhash64("bucket", col("cell").cast("bigint")).alias("venue")
    probes, members = (
        repartition_by_key(side.select(join_key, *_SIGNATURE_COLUMNS), "venue")
        for side in (probes, entries)
    )
    # The optimizer cannot estimate the join's output size, and might run it in a single task.
    return (
        probes.alias("a")
        .join(members.alias("b").hint("merge"), "venue")
        .where("a.id != b.id")
    )


def _build_set_signatures(scratch: ScratchSpace, set_items: DataFrame) -> DataFrame:
    """Build one row per set with its size, ``items`` (rarest first), bitmap, sketch and hashes."""
    item_counts = scratch.store(set_items.groupBy("item").count())
    most_common = item_counts.orderBy(desc("count"), "item").limit(
        64 * len(_BITMAP_COLUMNS)
    )
    bitmap_exprs = [
        expr(f"bit_or(if(bit div 64 = {n}, shiftleft(1L, bit % 64), 0L))").alias(column)
        for n, column in enumerate(_BITMAP_COLUMNS)
    ]
    sketch_exprs = [
        expr(f"bit_xor(if(flip div 64 = {n}, shiftleft(1L, flip % 64), 0L))").alias(
            column
        )
        for n, column in enumerate(_SKETCH_COLUMNS)
    ]
    bit_indices = assign_indices(most_common, "item", "bit", order=[col("count")])
    return (
        repartition_by_key(join_lookup(set_items, item_counts, "item"), "id")
        .join(broadcast(bit_indices), "item", "left")
        .withColumn(
            "flip",
            pmod(coalesce("bit", F.hash("item")), lit(64 * len(_SKETCH_COLUMNS))),
        )
        .groupBy("id")
        .agg(
            count("*").alias("size"),
            sort_array(collect_list(struct("count", "item"))).item.alias("items"),
            collect_list(when(col("bit").isNull(), col("item"))).alias("rare_items"),
            *sketch_exprs,
            *bitmap_exprs,
        )
        .join(_compute_minhashes(set_items).hint("merge"), "id")
    )


def _compute_minhashes(set_items: DataFrame) -> DataFrame:
    """Compute each set's LSH ``bands`` and sort keys (``places``).

    This is a separate aggregation because ``min`` is much slower alongside ``collect_list``.
    """
    n_bands, band_size = _FIRST_BANDS
    minhash_cols = [f"least_{n}" for n in range(n_bands * band_size)]
    minhash_exprs = [
        expr(f"min(xxhash64(item, {n})) AS {name}")
        for n, name in enumerate(minhash_cols)
    ]
    bands_sql = ", ".join(
        f"xxhash64({', '.join(minhash_cols[n::n_bands])})" for n in range(n_bands)
    )
    sort_keys_sql = ", ".join(
        _minhash_sort_key(minhash_cols[n::_ORDERS]) for n in range(_ORDERS)
    )
    return (
        repartition_by_key(set_items.where("item IS NOT NULL"), "id")
        .groupBy("id")
        .agg((count("*") >= _LARGE_SET_SIZE).alias("is_large"), *minhash_exprs)
        .selectExpr(
            "id",
            f"if(is_large, array({bands_sql}), NULL) bands",
            f"array({sort_keys_sql}) places",
        )
    )


def _minhash_sort_key(minhash_cols: list[str]) -> str:
    """Build the SQL for a set's sort key in one ordering.

    The first MinHash is the blocking key (``line``). ``rank`` packs the low bytes of the next eight.
    """
    rank_sql = " | ".join(
        f"shiftleft({column} & 255, {8 * n})"
        for n, column in enumerate(minhash_cols[1:9])
    )
    return f"struct({minhash_cols[0]} AS line, {rank_sql} AS rank)"


def _sorted_neighborhood_buckets(scratch: ScratchSpace, sets: DataFrame) -> DataFrame:
    """Group sets that are adjacent in sort order into single-cell buckets.

    A large block (``line``) is salted into several window partitions (``lane``).
    """
    keyed_sets = sets.select(*_SIGNATURE_COLUMNS, inline("places"))
    large_blocks = scratch.store(
        keyed_sets.groupBy("line").count().where(col("count") > _LANE_SIZE)
    )
    n_salts = coalesce(ceil(col("count") / _LANE_SIZE), lit(1))
    salted = join_lookup(keyed_sets, large_blocks, "line", how="left").withColumn(
        "lane", xxhash64("line", pmod(xxhash64("id", "line"), n_salts))
    )
    row_number = F.row_number().over(Window.partitionBy("lane").orderBy("rank", "id"))
    bucket = xxhash64("lane", ceil(row_number / _NEIGHBOURS)).alias("bucket")
    return (
        repartition_by_key(salted, "lane")
        .select(*_SIGNATURE_COLUMNS, bucket)
        .selectExpr(
            "*",
            "true AS seeks",
            "0 AS cell",
            "1 AS n_open",
            "0 AS visited",
            "1 AS reach",
        )
    )


def _flag_needs_matches(df: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Set ``seeks`` to whether the row's set has fewer than ``k`` matches."""
    completed_sets = matches.groupBy("id").count().where(col("count") >= k)
    flagged = df.join(completed_sets, "id", "left").withColumn(
        "seeks", col("count").isNull()
    )
    return flagged.drop("count")


def _initial_bucket_entries(
    sets: DataFrame, min_jaccard: float, min_size: int
) -> DataFrame:
    """Assign sets to LSH buckets, and to two-item prefix buckets if they may match a small set.

    From index ``start``, a set may skip ``spare`` items, or ``core_spare`` as the smaller of a pair.
    """

    def max_skips(other_size: Column) -> Column:
        min_overlap = ceil(
            (size + other_size) * (min_jaccard / (1 + min_jaccard)) - _EPSILON
        )
        return (size - min_overlap).cast("int")

    size = col("size")
    min_other_size = greatest(ceil(size * min_jaccard - _EPSILON), lit(min_size))
    prefix_entries = sets.where(min_other_size < _LARGE_SET_SIZE).withColumns(
        {
            "bucket": lit(0),
            "is_hashed": lit(False),
            "start": lit(0),
            "spare": max_skips(min_other_size),
            "core_spare": when(size < _LARGE_SET_SIZE, max_skips(size)).otherwise(-1),
        }
    )
    lsh_entries = sets.selectExpr(
        "*", "explode(bands) bucket", "true is_hashed", "true in_core"
    )
    return _init_search_state(
        union_by_name(
            [_split_by_next_item(_split_by_next_item(prefix_entries)), lsh_entries]
        )
    ).drop("bands")


def _init_search_state(entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {"visited": expr("0L"), "reach": expr(f"{_FIRST_REACH}L")}
    )


def _lsh_band_hashes(seed: Column, n_bands: int, band_size: int) -> Column:
    """Return one bucket ID per LSH band, each hashed from ``band_size`` MinHash values."""

    def minhash(band: Column, index: int) -> Column:
        hash_seed = xxhash64(seed, band, lit(index))
        return array_min(transform("items", lambda item: xxhash64(hash_seed, item)))

    bands = sequence(lit(1), lit(n_bands))
    return transform(
        bands, lambda band: xxhash64(*(minhash(band, n) for n in range(band_size)))
    )


def _n_prefix_items() -> Column:
    """Count the candidates for a set's next common item. An exhausted set counts as one."""
    return expr("greatest(least(spare, size - start), 0) + 1").cast("int")


def _split_by_next_item(entries: DataFrame) -> DataFrame:
    n_skipped = col("passed")
    item_index = col("start") + col("passed")
    exploded = entries.withColumn(
        "passed", explode(sequence(lit(0), _n_prefix_items() - 1))
    )
    return exploded.withColumns(
        {
            "bucket": xxhash64("bucket", get("items", item_index)),
            "start": item_index + 1,
            "spare": col("spare") - n_skipped,
            "core_spare": col("core_spare") - n_skipped,
            "in_core": col("core_spare") >= n_skipped,
        }
    ).drop("passed")


def _refine_buckets(entries: DataFrame) -> DataFrame:
    """Split each bucket one level further and return the entries of its sub-buckets."""
    bands = explode(_lsh_band_hashes(col("bucket"), *_FINER_BANDS))
    lsh_entries = entries.where("is_hashed").withColumn("bucket", bands)
    return _init_search_state(
        _split_by_next_item(entries.where("NOT is_hashed")).unionByName(lsh_entries)
    )


def _n_comparisons() -> Column:
    non_core_comparisons = count_if(expr("seeks AND NOT in_core")) * count_if("in_core")
    return non_core_comparisons + count_if(expr("seeks AND in_core")) * (count("*") - 1)


def _find_oversized_buckets(entries: DataFrame) -> DataFrame:
    """Find buckets too large for one cell or round, with their cell and comparison (``work``) counts."""
    in_core = col("in_core")
    n_core, n_non_core = (
        ceil(count_if(condition) / _CELL_SIZE) for condition in (in_core, ~in_core)
    )
    n_refined_entries = F.sum(
        when(col("is_hashed"), _FINER_BANDS[0]).otherwise(_n_prefix_items())
    )
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("crowd"),
        n_core.alias("n_core_cells"),
        (n_core + n_non_core).alias("n_cells"),
        _n_comparisons().alias("work"),
        (_n_comparisons() > _ENTRY_COST * n_refined_entries).alias("is_promising"),
        (n_core + n_non_core > F.max("reach")).alias("is_unfinished"),
    )
    return bucket_stats.where(f"crowd > {_CELL_SIZE} OR is_unfinished").drop("crowd")


def _assign_cells(entries: DataFrame, oversized: DataFrame) -> DataFrame:
    """Assign each entry a ``cell``. It may probe the first ``n_open`` cells; core cells come first."""
    in_core = col("in_core")
    n_core = coalesce("n_core_cells", lit(1))
    n_cells = coalesce("n_cells", when(col("is_hashed"), 1).otherwise(2))
    with_stats = join_lookup(entries, oversized, "bucket", how="left").where(
        "work IS NULL OR work > 0"
    )
    return with_stats.withColumns(
        {
            "cell": when(in_core, _hash_to_cell(n_core)).otherwise(
                n_core + _hash_to_cell(n_cells - n_core)
            ),
            "n_open": when(in_core, n_cells).otherwise(n_core),
        }
    )


def _hash_to_cell(n_cells: Column) -> Column:
    return pmod(xxhash64("id", "bucket"), n_cells)


def _find_buckets_to_split(entries: DataFrame) -> DataFrame:
    """Find buckets where a split costs less than the comparisons and more than halves them."""
    return (
        _refine_buckets(
            entries.where("is_promising").withColumn("parent", col("bucket"))
        )
        .groupBy("parent", "work", "bucket")
        .agg(_n_comparisons().alias("finer_work"))
        .groupBy("parent", "work")
        .agg(F.sum("finer_work").alias("finer_work"))
        .where("2 * finer_work < work")
        .select(col("parent").alias("bucket"))
    )


def _filter_similar_pairs(pairs: DataFrame, min_jaccard: float) -> DataFrame:
    """Keep pairs that reach ``min_jaccard``. Sketches prune most others before the exact check."""
    size_sum = col("a.size") + col("b.size")
    hamming_distance = expr(
        " + ".join(f"bit_count(a.{column} ^ b.{column})" for column in _SKETCH_COLUMNS)
    )
    candidates = pairs.where(
        hamming_distance
        <= size_sum * ((1 - min_jaccard) / (1 + min_jaccard) + _EPSILON)
    )
    shared_bits_sql = " + ".join(
        f"bit_count(a.{column} & b.{column})" for column in _BITMAP_COLUMNS
    )
    shared_rare_sql = "if(size(a.rare_items) = 0, 0, size(array_intersect(a.rare_items, b.rare_items)))"
    n_shared = evaluate_once(
        expr(f"{shared_bits_sql} + {shared_rare_sql}").cast("bigint")
    )
    jaccard = col("n_shared") / (size_sum - col("n_shared"))
    similar = candidates.withColumn("n_shared", n_shared).where(jaccard >= min_jaccard)
    similar = similar.select("a.id", "b.id", "n_shared", jaccard)
    return similar.toDF("id", "other_id", "n_shared", "jaccard")


def _top_k_matches(pairs: DataFrame, k: int) -> DataFrame:
    """Keep each set's top ``k`` matches. Duplicates share a rank, so the limit applies pre-shuffle."""
    similarity_window = Window.partitionBy("id").orderBy(desc("jaccard"), "other_id")
    ranked = pairs.withColumn("rank", dense_rank().over(similarity_window))
    return ranked.where(col("rank") <= k).drop("rank").distinct()
