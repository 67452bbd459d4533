"""Strict, typed parsing of JSON text of any size, one nesting level at a time.

Spark's streaming parser has no size limit and accepts duplicate keys, but it returns the same text
for the string "12" and the number 12. To tell them apart, strings are *marked* with a leading space
before parsing. Every value can then be read as text whose first character identifies its JSON type.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    concat,
    from_json,
    lit,
    map_entries,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

_TYPE_BY_FIRST_CHARACTER = {
    " ": "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse JSON with the given schema. String-typed fields accept any JSON value, as text."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON value. Never returns null.

    Spark ignores anything after the first complete value. To detect trailing content, the text is
    wrapped in an array whose second and last element must be a sentinel. The sentinel is a hash of
    the text, so the input cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    elements = parse_strict_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")), "array<string>"
    )
    return F.slice(elements, 2, 2).eqNullSafe(array(sentinel))


def mark_json_strings(text: Column) -> Column:
    """Insert a space after every quote, after converting escaped quotes to Unicode escapes."""
    for old, new in (("\\\\", "\\u005c"), ('\\"', "\\u0022"), ('"', '" ')):
        text = replace(text, lit(old), lit(new))
    return text


def build_marked_schema(keys: Sequence[str], value_type: str = "string") -> str:
    """Build the schema of a marked object with these keys. Access its fields with :func:`field`."""
    return "struct<{}>".format(", ".join(f"` {key}`: {value_type}" for key in keys))


def field(struct_col: Column, key: str) -> Column:
    """Return a field of a parsed, marked object."""
    return struct_col[f" {key}"]


def get_object_entries(value: Column) -> Column:
    """Return a marked object's entries as (``name``, ``value``) structs, or null for other types.

    Values stay marked. For duplicate keys, the last value is kept.
    """

    def deduplicate_keys(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~array_contains(
                F.slice(entries.key, i + 2, size(entries)), entry.key
            ),
        )

    entries = map_entries(
        parse_strict_json(when(value.startswith("{"), value), "map<string, string>")
    )
    return transform(
        transform(array(entries), deduplicate_keys)[0],
        lambda entry: struct(
            _strip_string_marker(entry.key).alias("name"), entry["value"].alias("value")
        ),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name of a marked value."""
    type_expr = when(value.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(value.startswith(first_char), type_name)
    return type_expr.otherwise("number")


def get_array_elements(value: Column) -> Column:
    """Return the marked elements of a marked array, or null for other types."""
    return parse_strict_json(when(value.startswith("["), value), "array<string>")


def cast_marked_value(value: Column, data_type: DataType) -> Column:
    """Cast a marked value to a string, integer or array of those. Type mismatches return null."""
    if isinstance(data_type, ArrayType):
        return transform(
            get_array_elements(value),
            lambda x: cast_marked_value(x, data_type.elementType),
        )
    if data_type == StringType():
        return when(value.startswith(" "), _strip_string_marker(value))
    return when(~value.startswith(" "), value.try_cast(data_type))


def _strip_string_marker(marked_string: Column) -> Column:
    return substr(marked_string, lit(2))
