"""File utilities that work on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_replace

SUCCESS_MARKER = "_SUCCESS"

# Writer options that force a _SUCCESS marker, even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def relative_path(spark: SparkSession, base_dir: str) -> Column:
    """Return each row's source file path relative to ``base_dir``, for data read from there."""
    fs, hadoop_path = _resolve_hadoop_path(spark, base_dir)
    depth = fs.makeQualified(hadoop_path).depth()
    return regexp_replace(
        "_metadata.file_path", f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/?", ""
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_completed_dirs(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent`` that have a success marker."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{parent}/*/{SUCCESS_MARKER}")
    markers = fs.globStatus(glob_path) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def list_nested_dirs(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """List directories two levels below ``parent`` that match a glob, as ``outer/inner``."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{parent}/*/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(glob_path) or [])
    return sorted("/".join(path.split("/")[-2:]) for path in paths)


def get_first_part_file(spark: SparkSession, directory: str) -> str | None:
    """Return the name of the first part file in ``directory``, if any. It is unique per write."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{directory}/part-*")
    part_files = fs.globStatus(glob_path)
    return part_files[0].getPath().getName() if part_files else None


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Write a success marker to flag the output in ``directory`` as complete."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{SUCCESS_MARKER}")
    fs.create(hadoop_path).close()


class TemporaryDirectory:
    """A temporary directory under ``parent``, deleted on application exit if not removed sooner."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/work-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
