"""Scratch tables on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession

from feedpulse import files
from feedpulse.session import unless_configured

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchSpace:
    """Context manager that tracks a computation's scratch tables and deletes any left on exit.

    Use :func:`materialize` for results that must outlive the ``with`` block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, files.TemporaryDirectory] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a scratch table."""
        temp_dir = files.TemporaryDirectory(
            self._spark, _shared_scratch_root(self._spark)
        )
        table = written(rows, f"{temp_dir.path}/rows")
        self._folders[table] = temp_dir
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables from this scratch space. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{_shared_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table that is deleted when the application exits.

    This truncates the lineage and gives the optimizer accurate size statistics, so downstream
    joins broadcast the result only if it is actually small.
    """
    spark = rows.sparkSession
    return written(
        rows,
        f"{files.TemporaryDirectory(spark, _shared_scratch_root(spark)).path}/rows",
    )


def materialize_with_metric(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the result with the value of ``agg_expr`` over it."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.agg(agg_expr).first()[0]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table at ``path``, free shuffle files and read it back."""
    spark = rows.sparkSession
    with unless_configured(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def _shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="feedpulse-")
