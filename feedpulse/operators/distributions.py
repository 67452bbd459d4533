"""Exact distributions. Rows are pre-aggregated to one per distinct value to avoid skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    log2,
    signum,
    struct,
    when,
)

from feedpulse.functions.bins import bins_from_edges

_BLOCKS_PER_DOUBLING = 256


def count_by_value(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count the rows for each non-null value of ``column``, as ``count_col``."""
    return (
        df.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_col))
    )


def compute_histogram(
    df: DataFrame, column: str, edges: Sequence[int], count_col: str
) -> DataFrame:
    """Count the rows per bin, including empty bins. Values outside the edges are ignored."""
    bin_structs = [
        struct(
            lit(bin_spec.low).cast("bigint").alias("bin_lo"),
            lit(bin_spec.high).cast("bigint").alias("bin_hi"),
            lit(bin_spec.label).alias("bin_label"),
            count_if(bin_spec.holds(col(column))).alias(count_col),
        )
        for bin_spec in bins_from_edges(edges)
    ]
    return df.agg(array(*bin_structs).alias("bins")).select(inline("bins"))


def with_cumulative_counts(
    value_counts: DataFrame, column: str, count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_at_most`` (cumulative count) and ``n_all`` (group total) to a frequency table.

    A single window per group would sort all its values in one task. Instead, values are bucketed
    into log-scale blocks (fewer than 33,000 for 64-bit numbers). Blocks are summed in parallel
    and only their totals are combined. Null values are counted separately from non-null values.
    """
    value = col(column)
    magnitude = floor(log2(F.abs(value.cast("double")) + 1) * _BLOCKS_PER_DOUBLING)
    bucketed = value_counts.withColumns(
        {
            "series": struct(*by, value.isNull().alias("is_missing")),
            "block": coalesce((signum(value) * magnitude).cast("int"), lit(0)),
        }
    )
    series_window = Window.partitionBy("series")
    block_offsets = (
        bucketed.groupBy("series", "block")
        .agg(F.sum(count_col).alias("n"))
        .select(
            "series",
            "block",
            (F.sum("n").over(series_window.orderBy("block")) - col("n")).alias(
                "n_before"
            ),
            F.sum("n").over(series_window).alias("n_all"),
        )
    )
    block_cumsum = F.sum(count_col).over(
        Window.partitionBy("series", "block").orderBy(column)
    )
    return bucketed.join(block_offsets, ["series", "block"]).select(
        *value_counts.columns,
        (col("n_before") + block_cumsum).alias("n_at_most"),
        "n_all"
    )


def exact_median(column: str) -> Column:
    """Return an exact median aggregate for the output of :func:`with_cumulative_counts`.

    For an even count, the median is the mean of the two middle values.
    """
    value = col(column).cast("double")
    twice_cumulative = col("n_at_most") * 2
    lower = F.min(when(twice_cumulative >= col("n_all"), value))
    upper = F.min(when(twice_cumulative > col("n_all"), value))
    return (lower + upper) / 2
