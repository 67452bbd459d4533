"""Published reports: one CSV output per report and period."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from feedpulse import files
from feedpulse.sinks.csv import serialize_array_columns, csv_reader, csv_writer
from feedpulse.threads import run_concurrently

PeriodLabel = date | str


class ReportFolder:
    """The partitioned output of one report, stored at ``<output>/<report>/period=<label>``.

    Writing a period overwrites only that partition. A partition is complete only once its success
    marker exists. Reading its part files in name order preserves the row order.
    """

    def __init__(self, spark: SparkSession, output: str, report: str):
        self._spark = spark
        self._root = f"{output}/{report}"

    def path(self, label: PeriodLabel) -> str:
        """Return the partition path for a period."""
        return f"{self._root}/period={label}"

    def is_finished(self, label: PeriodLabel) -> bool:
        """Return whether the period's partition has a success marker."""
        return files.exists(self._spark, f"{self.path(label)}/{files.SUCCESS_MARKER}")

    def unfinished(self, labels: Sequence[PeriodLabel]) -> list[PeriodLabel]:
        """Return the periods whose output is missing or incomplete."""
        return [label for label in labels if not self.is_finished(label)]

    def write(self, df: DataFrame, label: PeriodLabel) -> None:
        """Overwrite one period. An empty DataFrame produces a header-only file."""
        csv_writer(df).mode("overwrite").save(self.path(label))

    def write_periods(
        self,
        df: DataFrame,
        labels: Sequence[PeriodLabel],
        order: Sequence[Column | str] = (),
    ) -> None:
        """Overwrite the periods in ``labels`` in one pass, partitioning by ``period``."""
        previous_files = {
            str(label): files.get_first_part_file(self._spark, self.path(label))
            for label in labels
        }
        if not previous_files:
            return
        filtered_df = df.where(col("period").cast("string").isin(*previous_files))
        writer = csv_writer(filtered_df.orderBy("period", *order)).partitionBy("period")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(
            self._root
        )

        def finalize_partition(label: str) -> None:
            # Dynamic overwrite skips empty partitions, which would leave stale rows from a prior run.
            if (
                files.get_first_part_file(self._spark, self.path(label))
                == previous_files[label]
            ):
                self.write(df.drop("period").limit(0), label)
            else:
                files.write_success_marker(self._spark, self.path(label))

        run_concurrently(
            self._spark,
            [partial(finalize_partition, label) for label in previous_files],
        )

    def read(self, label: PeriodLabel, schema: StructType) -> DataFrame:
        """Read one completed period."""
        return self.read_periods([label], schema).drop("period")

    def read_periods(
        self, labels: Sequence[PeriodLabel], schema: StructType
    ) -> DataFrame:
        """Read completed periods, with each row's label in the string column ``period``."""
        if missing := self.unfinished(labels):
            raise FileNotFoundError(f"{self.path(missing[0])} is not a finished output")
        fields = [field for field in schema if field.name != "period"]
        reader = csv_reader(
            self._spark, StructType([*fields, StructField("period", StringType())])
        )
        return reader.option("basePath", self._root).load(
            [self.path(label) for label in labels]
        )

    def publish(self, df: DataFrame, label: PeriodLabel) -> DataFrame:
        """Overwrite one period and read back the written rows."""
        self.write(df, label)
        return self.read(label, serialize_array_columns(df).schema)


def with_start_date(df: DataFrame, name: str) -> DataFrame:
    """Replace ``period`` with a leading start date column, parsed from the label's prefix."""
    start_date = substring_index("period", "_", 1).cast("date")
    return df.select(start_date.alias(name), *df.drop("period").columns)
