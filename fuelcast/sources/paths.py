"""Path utilities for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path segments onto a folder."""
    return "/".join([str(folder).rstrip("/"), *parts])


def is_parquet(location: str) -> bool:
    """Return whether a location names a Parquet table rather than a folder of raw files."""
    return location.rstrip("/").endswith(".parquet")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark's file sources report it."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    file_system, hadoop_path = resolve(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in a folder that match a glob, or [] if the folder does not exist."""
    file_system, hadoop_path = resolve(spark, join_path(escape_glob(folder), pattern))
    if not (statuses := file_system.globStatus(hadoop_path)):
        return []
    # Fetching the paths as one string saves two JVM calls per path.
    matches = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(matches).mkString("\0")
    )
    return sorted(joined_paths.split("\0"))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
