"""Small-file utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isDirectory(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return a location's local file system path, or ``None`` if its scheme is not ``file``."""
    fs, path = _resolve_hadoop_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def uri_path(spark: SparkSession, location: str) -> str:
    """Return the absolute, percent-encoded path of a location, without scheme and host."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().getRawPath()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder in ``parent`` and delete it on exit."""
    folder = f"{parent}/temporary-{uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)
