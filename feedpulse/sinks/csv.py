"""Spreadsheet-compatible CSV reader and writer that round-trip without data loss."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, StructType

from feedpulse.files import SUCCESS_MARKER_OPTIONS

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}

# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only if
# nullValue is set to something else, so use a sentinel delimited by Unicode noncharacters.
_NULL_SENTINEL = "\uffffnull\uffff"


def serialize_array_columns(df: DataFrame) -> DataFrame:
    """Serialize array columns to compact JSON strings, since CSV does not support arrays."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: to_json(name) for name in array_cols})


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a UTF-8 CSV writer with a header, doubled-quote escaping and no whitespace trimming."""
    return (
        serialize_array_columns(df)
        .write.format("csv")
        .options(**_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS)
    )


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader for :func:`csv_writer` output that fails fast on malformed records."""
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": _NULL_SENTINEL,
        "mode": "FAILFAST",
    }
    return spark.read.format("csv").schema(schema).options(**options)
