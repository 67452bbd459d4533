"""Parquet tables that jobs store in their output directory.

Tables use the same ``<name>.parquet`` layout as the inputs, so one job's output directory can be
the next job's input directory.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedpulse import files
from feedpulse.operators.frames import create_empty_df


def table_exists(spark: SparkSession, output: str, name: str) -> bool:
    """Return whether the table ``name`` exists."""
    return files.exists(spark, _path(output, name))


def read_table(
    spark: SparkSession, output: str, name: str, schema: StructType
) -> DataFrame:
    """Read the table ``name`` with ``schema``, or return an empty DataFrame if it doesn't exist."""
    if not table_exists(spark, output, name):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(_path(output, name)).select(*schema.names)


def replace_table(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` and read it back."""
    rows.write.parquet(_path(output, name), mode="overwrite")
    return read_table(rows.sparkSession, output, name, rows.schema)


def append_new_rows(
    rows: DataFrame,
    output: str,
    name: str,
    key: Sequence[str],
    folders_by: str | None = None,
) -> DataFrame:
    """Append rows whose ``key`` is not yet in the table ``name``, and return the full table.

    The load is idempotent: reloading the same input adds nothing, and rerunning an interrupted
    load completes it. Concurrent writes to the same table are not supported.
    """
    spark, schema = rows.sparkSession, rows.schema
    if table_exists(spark, output, name):
        rows = rows.join(
            read_table(spark, output, name, schema), list(key), "left_anti"
        )
    return append(rows.select(*schema.names), output, name, folders_by)


def append(
    rows: DataFrame, output: str, name: str, folders_by: str | None = None
) -> DataFrame:
    """Append all rows to the table ``name``, and return the full table."""
    if folders_by:
        # Rebalance to avoid small files and to split skewed partitions across tasks.
        rows = rows.hint("rebalance", folders_by)
    # Writes with the same attempt ID share a staging directory. Use a random ID so this write does
    # not also commit output left behind by the completed tasks of a killed load.
    staging_options = {
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)
    }
    rows.write.options(**staging_options).parquet(
        _path(output, name), "append", folders_by
    )
    return read_table(rows.sparkSession, output, name, rows.schema)


def append_batch(rows: DataFrame, output: str, name: str, batch: int) -> None:
    """Append a micro-batch to the table ``name``. A replayed batch overwrites its own partition."""
    rows.write.parquet(f"{_path(output, name)}/batch={batch}", mode="overwrite")


def _path(output: str, name: str) -> str:
    return f"{output}/{name}.parquet"
