"""File and directory operations for any Hadoop-compatible file system."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

# Markers written by a committed batch write and by a streaming file sink.
_COMMIT_MARKERS = ("_SUCCESS", "_spark_metadata")
_HIDDEN_PREFIXES = ("_", ".")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _list_entry_names(spark: SparkSession, location: str) -> Iterator[str]:
    filesystem, path = _resolve_hadoop_path(spark, location)
    if filesystem.exists(path):
        entries = filesystem.listStatusIterator(path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def make_folder(spark: SparkSession, location: str) -> str:
    """Create the directory if it doesn't exist and return its fully qualified URI."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a scratch directory. Use only on directories created by this run."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.delete(path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to an unused path on the same file system, creating parent directories."""
    filesystem, path = _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(path.getParent())
    if filesystem.exists(path) or not filesystem.rename(
        _resolve_hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"cannot move {source} to {target}")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.isFile(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def has_data(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a file or a directory with a non-hidden entry."""
    return any(
        not name.startswith(_HIDDEN_PREFIXES)
        for name in _list_entry_names(spark, location)
    )


def list_data_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the relative paths of non-hidden files under `folder`."""
    for name in _list_entry_names(spark, folder):
        if name.startswith(_HIDDEN_PREFIXES):
            continue
        if is_file(spark, f"{folder}/{name}"):
            yield name
        else:
            yield from (
                f"{name}/{file}" for file in list_data_files(spark, f"{folder}/{name}")
            )


def is_complete(spark: SparkSession, location: str) -> bool:
    """Return whether `location` contains complete output from Spark or another tool.

    An interrupted Spark write leaves a directory that is empty or contains `_temporary`.
    """
    if is_file(spark, location):
        return True
    if any(exists(spark, f"{location}/{marker}") for marker in _COMMIT_MARKERS):
        return True
    return has_data(spark, location) and not exists(spark, f"{location}/_temporary")
