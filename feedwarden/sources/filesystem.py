"""File system helpers for any Hadoop-compatible storage."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def move_if_absent(spark: SparkSession, location: str, target: str) -> bool:
    """Rename a folder to ``target``. Return False if another writer created the target first."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    # FileContext fails if the target exists, whereas FileSystem would move the folder into it.
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        file_context.rename(hadoop.Path(location), target_path, rename_options)
    except Py4JJavaError:
        if fs.exists(target_path):
            return False
        raise
    # Check-and-rename is not atomic on local disk, so a race can nest the source inside the target.
    return not fs.exists(hadoop.Path(target_path, hadoop.Path(location).getName()))


def create_temp_folder(spark: SparkSession, location: str) -> None:
    """Create a folder that is deleted on application exit. Do nothing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path) and fs.mkdirs(path):
        fs.deleteOnExit(path)


@contextmanager
def temporary_folder(spark: SparkSession, location: str) -> Iterator[str]:
    """Create a folder that is deleted on context exit. It must not already exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    if fs.exists(path) or not fs.mkdirs(path):
        raise FileExistsError(location)
    try:
        yield location
    finally:
        fs.delete(path, True)
