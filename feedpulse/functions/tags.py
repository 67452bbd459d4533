"""Parsing and normalization of tag lists given as arrays, JSON or hand-written list literals."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    btrim,
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    try_parse_json,
    when,
)

from feedpulse.functions.json_text import is_json, parse_strict_json

# Fast path: nearly every list looks like ["3","41"] or [3,41] and needs no JSON parser.
_PLAIN_ID_PATTERN = r'(?:"\d{1,18}+"|[1-9]\d{0,17}+)'
_PLAIN_ARRAY_PATTERN = rf"^\[ ?{_PLAIN_ID_PATTERN}(?:, ?{_PLAIN_ID_PATTERN})*+ ?\]\z"


def parse_json_tags(column: str = "tags_json") -> Column:
    """Parse a JSON array of quoted or unquoted numbers, truncating them to integers.

    Non-numeric elements become null in place. Returns null if the text is not a JSON array.
    """
    text = col(column)
    id_strings = split(replace(btrim(text, lit("[]")), lit('"')), ",")
    return when(
        text.rlike(_PLAIN_ARRAY_PATTERN), id_strings.try_cast("array<bigint>")
    ).otherwise(_truncate_to_integers(_json_elements(text)))


def is_json_array(column: str = "tags_json") -> Column:
    """Return whether the text is a valid JSON array of any element type. Never returns null."""
    text = col(column)
    return when(text.rlike(_PLAIN_ARRAY_PATTERN), True).otherwise(_is_array(text))


def parse_literal_tags(column: str = "tags_text") -> Column:
    """Parse comma-separated numbers from text like ``[1, 2]``, ``('1', '2')`` or ``1,2``.

    Brackets and quotes are replaced with spaces, not removed, so ``[1][2]`` is never read as 12.
    Non-numeric tokens become null.
    """
    tokens = split(regexp_replace(column, r"""[()\[\]{}'"]""", " "), ",")
    return _truncate_to_integers(tokens)


def distinct_tags(tags: Column) -> Column:
    """Deduplicate a tag array, drop nulls and sort it in ascending order."""
    return sort_array(array_except(tags, array(lit(None).cast("bigint"))))


def intersect_tags(tags: Column, allowed_tags: Sequence[int]) -> Column:
    """Return the distinct tags that are also in ``allowed_tags``, in ascending order."""
    return sort_array(
        array_intersect(tags, lit(list(allowed_tags)).cast("array<bigint>"))
    )


def format_tag_set(tags: Column) -> Column:
    """Format tag ids as a comma-separated string, such as ``3,8,161``."""
    return array_join(tags.cast("array<string>"), ",")


def _is_array(text: Column) -> Column:
    return text.rlike(r"^\s*\[") & is_json(text)


def _json_elements(text: Column) -> Column:
    """Parse a JSON array into an array of strings.

    Only VARIANT preserves full decimal precision, but it rejects objects with duplicate keys, so
    ``from_json`` is used as a fallback.
    """
    variant_elements = try_parse_json(text).try_cast("array<string>")
    return when(
        _is_array(text),
        coalesce(variant_elements, parse_strict_json(text, "array<string>")),
    )


def _truncate_to_integers(numbers: Column) -> Column:
    """Cast to bigint via decimal, which losslessly parses non-integer text such as ``5.0``."""
    return numbers.try_cast("array<decimal(38,19)>").try_cast("array<bigint>")
