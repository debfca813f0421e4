"""File and folder operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which appears atomically even on object stores."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


@dataclass(frozen=True)
class ManagedFolder:
    """A uniquely named folder created by this run. The library never deletes any other folder."""

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, spark: SparkSession, parent: str, purpose: str) -> ManagedFolder:
        """Create a folder under ``parent`` that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/routegraph-{purpose}-{uuid.uuid4().hex}"
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return cls(spark, path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
