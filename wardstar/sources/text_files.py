"""Read a folder of text files, one row per file.

Spark's file sources hold the full file listing in one JVM and assign only a few dozen small files
to each task. Folders on a mounted file system are therefore listed and read on the executors.
"""

import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.frames import create_literal_df, union_frames
from wardstar.sources import files
from wardstar.sources.scratch import stage

FILES_PER_TASK = 20_000

_MAX_BATCH_PATHS = 10_000
_MAX_BATCH_BYTES = 1 << 22


def read_text_files(
    spark: SparkSession, folder: str, extensions: Sequence[str]
) -> DataFrame:
    """Read ``folder`` recursively, returning each file's relative ``file_path`` and UTF-8 ``text``.

    CRLF and CR are normalized to LF. Following Spark's convention, names that begin with a dot or
    an underscore are skipped. Raises ``FileNotFoundError`` if the folder does not exist.
    """
    if not files.is_folder(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    if root := files.mounted_path(spark, folder):
        files_df = _read_files_on_executors(
            _list_files_on_executors(spark, root, extensions), root
        )
    else:
        files_df = _read_with_file_source(spark, folder, extensions)
    text = F.regexp_replace(F.col("content").cast("string"), r"\r\n?", "\n")
    return files_df.select("file_path", F.coalesce(text, F.lit("")).alias("text"))


def _list_files_on_executors(
    spark: SparkSession, root: str, extensions: Sequence[str]
) -> DataFrame:
    """List the ``file_path`` of each non-hidden file with a matching extension, breadth-first."""
    suffixes = tuple(f".{extension}" for extension in extensions)

    def is_hidden(name: str) -> bool:
        return (
            name[0] == "."
            or (name[0] == "_" and "=" not in name)
            or name.endswith("._COPYING_")
        )

    def scan_folder(folder: str) -> Iterator[dict]:
        with os.scandir(os.path.join(root, folder)) as entries:
            for entry in entries:
                if not is_hidden(entry.name) and (
                    entry.is_dir() or entry.name.endswith(suffixes)
                ):
                    yield {
                        "file_path": os.path.join(folder, entry.name),
                        "is_dir": entry.is_dir(),
                    }

    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["file_path"].to_pylist())
        entries = (entry for folder in paths for entry in scan_folder(folder))
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(entries, _MAX_BATCH_PATHS)
        )

    folders = create_literal_df(spark, [("",)], "file_path string")
    files_by_level = []
    while True:
        level_entries = stage(
            folders.mapInArrow(list_folders, "file_path string, is_dir boolean")
        )
        files_by_level.append(level_entries.filter("NOT is_dir").select("file_path"))
        if level_entries.filter("is_dir").isEmpty():
            return union_frames(files_by_level)
        folders = _repartition_by_path(level_entries.filter("is_dir"))


def _read_files_on_executors(paths_df: DataFrame, root: str) -> DataFrame:
    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            with open(os.path.join(root, path), "rb", buffering=0) as file:
                content = file.read()
            rows.append({"file_path": path, "content": content})
            batch_bytes += len(content)
            if batch_bytes >= _MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return _repartition_by_path(paths_df).mapInArrow(
        read_files, "file_path string, content binary"
    )


def _repartition_by_path(paths_df: DataFrame) -> DataFrame:
    parallelism = paths_df.sparkSession.sparkContext.defaultParallelism
    return paths_df.repartition(
        max(parallelism, paths_df.count() // FILES_PER_TASK), "file_path"
    )


def _read_with_file_source(
    spark: SparkSession, folder: str, extensions: Sequence[str]
) -> DataFrame:
    files_df = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter=f"*.{{{','.join(extensions)}}}",
        recursiveFileLookup=True,
    )
    file_path = relative_path(spark, folder, F.col("uri")).alias("file_path")
    contents_df = files_df.withColumn("uri", F.col("_metadata.file_path")).select(
        file_path, "content"
    )
    # The scan skips empty files, so recover them from Spark's file listing.
    paths_df = create_literal_df(
        spark, [(uri,) for uri in files_df.inputFiles()], "uri string"
    ).select(file_path)
    return paths_df.join(contents_df, "file_path", "full")


def relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Return the path of the file at ``uri`` relative to ``folder``."""

    def decode_path(path: Column) -> Column:
        return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))

    root = decode_path(F.lit(files.uri_path(spark, folder).rstrip("/")))
    path = decode_path(F.regexp_replace(uri, r"\A[^:/]++:(//[^/]*+)?", ""))
    return F.substr(path, F.length(root) + 2)
