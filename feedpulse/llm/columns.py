"""Column expressions on texts and arrays, for the operators that stay inside the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Fields are nullable, as in a stored table. Joining unlike types would cost a cast and a shuffle.
ROW_KEY_TYPE = "struct<is_anonymous: boolean, doc_id: bigint, text_hash: bigint>"


def text_or_empty(name: str = "text") -> Column:
    """A text column in which null reads as the empty text."""
    return coalesce(col(name), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """The words of a text: its stretches without ASCII white space."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """A text with A to Z in lower case, and all other characters as they are."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body reads it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums, maxima or the like of an array.

    Appending to an array copies it, so a plain fold would take quadratic time. This takes a
    logarithmic number of passes, each combining elements twice as far apart as the last.
    """

    def next_pass(partial: Column, power: Column) -> Column:
        gap = F.pow(lit(2), power).cast("int")
        return transform(
            partial,
            lambda x, i: when(i >= gap, combine(partial[i - gap], x)).otherwise(x),
        )

    def all_passes(array: Column) -> Column:
        powers = sequence(lit(0), floor(log2(size(array) + 1)))
        return aggregate(powers, array, next_pass)

    return bind_once(values, all_passes)


def merge_spans(spans: Column) -> Column:
    """The maximal runs that spans cover. Each run is its first span, with the ``end`` moved out.

    The spans are structs with ``start`` and ``end``, sorted by start. Touching spans merge.
    """

    def merged(spans: Column, reach: Column) -> Column:
        firsts = F.filter(
            spans, lambda span, i: (i == 0) | (span.start > get(reach, i - 1))
        )
        ends = F.filter(
            reach, lambda end, i: ~(get(spans, i + 1).start <= end).eqNullSafe(True)
        )
        return zip_with(firsts, ends, lambda span, end: span.withField("end", end))

    return bind_once(
        spans,
        lambda s: bind_once(
            prefix_scan(s["end"], greatest), lambda reach: merged(s, reach)
        ),
    )


def row_key() -> Column:
    """Tells documents apart even where ids repeat or are null. Sorts by id, with nulls last."""
    return struct(col("doc_id").isNull(), "doc_id", xxhash64(text_or_empty())).cast(
        ROW_KEY_TYPE
    )
