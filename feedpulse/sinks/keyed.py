"""Merge-on-read upserts on plain Parquet."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from feedpulse import files
from feedpulse.operators.frames import create_empty_df, union_by_name
from feedpulse.scratch import cached


class KeyedTable:
    """A merge-on-read table with one row per key, updated in numbered batches.

    Each batch writes only its changed rows to its own directory, and readers take each key from
    the latest committed directory that contains it. An interrupted write therefore leaves the
    previous state readable, and a replayed batch is detected by its ID. After ``compact_after``
    batches the table is compacted into a new snapshot to keep reads fast. Older directories are
    no longer read, and their cleanup is left to the storage retention policy.

    ``partition_by`` names a low-cardinality date or numeric key column. When it is set, a batch
    reads and compacts only the partitions it affects.

    ``key`` and ``values`` declare the columns as DDL strings. Keys must not be null, and
    concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        values: str,
        compact_after: int = 20,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._key = StructType.fromDDL(key).names
        self._schema = StructType.fromDDL(f"{key}, {values}")
        self._stored_columns = f"{key}, {values}, batch bigint"
        self._compact_after = compact_after
        self._partition_by = partition_by

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table, reading its key, schema and partition column from its files."""
        batches = _list_committed_batches(spark, path)
        if not batches:
            raise FileNotFoundError(f"no finished batch has been written to {path}")
        schema_dir = (
            "columns" if files.exists(spark, f"{path}/columns") else batches[-1]
        )
        schema = spark.read.parquet(f"{path}/{schema_dir}").drop("batch").schema
        key_schema = StructType([field for field in schema if field.metadata["is_key"]])
        value_schema = StructType(
            [field for field in schema if not field.metadata["is_key"]]
        )
        partition_by = next(
            (field.name for field in key_schema if field.metadata.get("partitions")),
            None,
        )
        return cls(
            spark,
            path,
            key_schema.toDDL(),
            value_schema.toDDL(),
            partition_by=partition_by,
        )

    @property
    def next_batch(self) -> int:
        """The last committed batch ID plus one, or 0 for a new table."""
        batches = _list_committed_batches(self._spark, self._path)
        return int(batches[-1].partition("-")[0]) + 1 if batches else 0

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to the key columns in ``matching``."""
        histories = self._histories()
        if (
            histories
            and matching is not None
            and self._partition_by in matching.columns
        ):
            partition_values = (
                matching.select(col(self._partition_by).cast("string"))
                .distinct()
                .collect()
            )
            matched_partitions = {f"part={value}" for [value] in partition_values}
            histories = {
                name: histories[name] for name in histories.keys() & matched_partitions
            }
        return self._current_rows(list(histories.values()), matching)

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert ``df``, which must have one row per key. Skip batches already committed."""
        next_batch = self.next_batch
        if batch < next_batch:
            return
        self._write(df, batch, "changes" if next_batch else "snapshot")
        if to_compact := [
            history
            for history in self._histories().values()
            if len(history) > self._compact_after
        ]:
            self._write(self._current_rows(to_compact), batch, "snapshot")

    def merge(
        self,
        df: DataFrame,
        batch: int,
        combine: Callable[[DataFrame], DataFrame],
        on: Sequence[str] = (),
    ) -> None:
        """Apply ``combine`` to the union of ``df`` and matching stored rows, and upsert the result.

        Rows are matched on the full key, or on the subset of key columns given in ``on``.
        """
        if batch >= self.next_batch:
            existing_df = self.read(matching=df.select(*(on or self._key)).distinct())
            self.upsert(combine(union_by_name([df, existing_df])), batch)

    def add(self, df: DataFrame, batch: int) -> None:
        """Increment the stored values for each key by the values in ``df``."""
        sums = [
            F.sum(name).alias(name)
            for name in self._schema.names
            if name not in self._key
        ]
        with cached(df):
            self.merge(
                df, batch, lambda union_df: union_df.groupBy(*self._key).agg(*sums)
            )

    def _histories(self) -> dict[str, list[str]]:
        """Map each partition to its latest snapshot directory and subsequent change directories."""
        dirs = _list_committed_batches(self._spark, self._path)
        if self._partition_by:
            committed = set(dirs)
            partition_dirs = files.list_nested_dirs(self._spark, self._path, "part=*")
            dirs = [
                subdir
                for subdir in partition_dirs
                if subdir.partition("/")[0] in committed
            ]
        histories = {}
        for subdir in dirs:
            batch_dir, _, partition = subdir.partition("/")
            previous_dirs = (
                [] if batch_dir.endswith("-snapshot") else histories.get(partition, [])
            )
            histories[partition] = [*previous_dirs, subdir]
        return histories

    def _current_rows(
        self, histories: Sequence[Sequence[str]], matching: DataFrame | None = None
    ) -> DataFrame:
        if not histories:
            return create_empty_df(self._spark, self._schema)
        snapshot = self._scan([history[0] for history in histories], matching).drop(
            "batch"
        )
        change_dirs = [subdir for history in histories for subdir in history[1:]]
        if not change_dirs:
            return snapshot
        changes = self._scan(change_dirs, matching)
        latest_row = max_by(struct(*self._schema.names), "batch").alias("newest")
        latest_changes = changes.groupBy(*self._key).agg(latest_row).select("newest.*")
        return latest_changes.unionByName(
            snapshot.join(changes, self._key, "left_anti")
        )

    def _scan(self, dirs: Sequence[str], matching: DataFrame | None) -> DataFrame:
        reader = self._spark.read.schema(self._stored_columns)
        df = reader.parquet(*(f"{self._path}/{subdir}" for subdir in dirs))
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        return df.select(*self._schema.names, "batch")

    def _write(self, df: DataFrame, batch: int, batch_type: str) -> None:
        columns = [
            col(name).alias(
                name,
                metadata={
                    "is_key": name in self._key,
                    "partitions": name == self._partition_by,
                },
            )
            for name in self._schema.names
        ]
        df = df.select(*columns, lit(batch).cast("bigint").alias("batch"))
        partition_col = None
        if self._partition_by:
            # An empty partitioned write produces no data files, so store the schema separately.
            if not files.exists(
                self._spark, f"{self._path}/columns/{files.SUCCESS_MARKER}"
            ):
                self._save(
                    create_empty_df(self._spark, self._schema).select(*columns),
                    "columns",
                )
            df = df.withColumn("part", col(self._partition_by)).hint(
                "rebalance", "part"
            )
            partition_col = "part"
        self._save(df, f"{batch:012}-{batch_type}", partition_col)

    def _save(
        self, df: DataFrame, subdir: str, partition_col: str | None = None
    ) -> None:
        writer = df.write.options(**files.SUCCESS_MARKER_OPTIONS)
        writer.parquet(f"{self._path}/{subdir}", "overwrite", partition_col)


def _list_committed_batches(spark: SparkSession, path: str) -> list[str]:
    return [
        name for name in files.list_completed_dirs(spark, path) if name[0].isdigit()
    ]
