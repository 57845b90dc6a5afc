"""File-based table store with atomic multi-table commits.

Spark writes every table to a new folder. A versioned manifest then lists the folders that make up
each table, and readers use the latest manifest::

    <root>/_versions/0000000002.json
    <root>/<table>/<random name>/part-*.parquet

A table may be partitioned by an integer expression. Each partition then has its own folders,
so a job can read or replace some partitions without touching the others.

Files are never overwritten or deleted, so a job may read the table it replaces, and a job that
fails partway through leaves the published tables unchanged.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Mapping
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.operators.frames import create_literal_df
from wardstar.schema import Table
from wardstar.session import map_concurrently
from wardstar.sources import files
from wardstar.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "part_no"


class TablesExistError(RuntimeError):
    """Raised when the target contains tables that the job is not allowed to replace."""

    def __init__(self, root: str, names: Iterable[str]):
        self.names = sorted(names)
        super().__init__(f"{root} already holds the tables {', '.join(self.names)}")


class TableStore:
    """A folder of versioned tables. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at ``root``, or a new one in the shared scratch space."""
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "tables")

    def latest(self) -> Snapshot:
        """Return the latest published snapshot, which is empty for a new store."""
        return Snapshot(self, *self._manifest(self._last_version()))

    def as_of(self, version: int) -> Snapshot:
        """Return the snapshot at ``version``. Versions start at 1."""
        return Snapshot(self, *self._manifest(version))

    def begin(self) -> Draft:
        """Start a draft based on the latest published snapshot."""
        return Draft(self, *self._manifest(self._last_version()))

    def unused_folders(self) -> list[str]:
        """List data folders of replaced tables and aborted runs, for a retention job to expire."""
        snapshot = self.latest()
        folders = (folder for name in snapshot for folder in snapshot.folders(name))
        referenced_folders = {
            folder.rsplit(f"/{_PARTITION_COLUMN}=", 1)[0] for folder in folders
        }
        table_names = [
            name for name in files.list_names(self.spark, self.root) if name[0] != "_"
        ]
        all_folders = (
            f"{self.root}/{name}/{folder}"
            for name in table_names
            for folder in files.list_names(self.spark, f"{self.root}/{name}")
        )
        return [folder for folder in all_folders if folder not in referenced_folders]

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _last_version(self) -> int:
        """Find the latest version by exponential search, relying on versions having no gaps."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self.manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _manifest(self, version: int) -> tuple[int, dict, dict]:
        if version == 0:
            return version, {}, {}
        manifest = json.loads(files.read_text(self.spark, self.manifest_path(version)))
        return version, manifest["tables"], manifest["notes"]


class Snapshot(Mapping[str, DataFrame]):
    """The tables of one store version, keyed by name, with commit metadata in ``notes``."""

    def __init__(
        self, store: TableStore, version: int, entries: dict, notes: dict[str, Any]
    ):
        self.store = store
        self.version = version
        self.notes = notes
        self._entries = entries

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.folders(name))

    def __contains__(self, name: object) -> bool:
        return name in self._entries

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._entries))

    def __len__(self) -> int:
        return len(self._entries)

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, for tools that read the files directly."""
        return [
            f"{self.store.root}/{folder}" for folder in self._entries[name]["folders"]
        ]

    def row_count(self, name: str) -> int:
        """Return a table's row count as recorded at write time."""
        return self._entries[name]["rows"]

    def parts_of(self, name: str, df: DataFrame) -> set[int]:
        """Return the partitions that ``df`` maps to. Unpartitioned tables use partition 0."""
        return {
            partition
            for (partition,) in df.select(self._part_no(name)).distinct().collect()
        }

    def read_parts(self, name: str, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions of a table without listing the files of the others."""
        return self._read(
            name,
            [
                path
                for path in self.folders(name)
                if _parse_partition_number(path) in partitions
            ],
        )

    def _part_no(self, name: str) -> Column:
        return F.zeroifnull(F.expr(self._entries[name].get("divided_by") or "0"))

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        entry = self._entries[name]
        schema = StructType.fromJson(entry["schema"])
        if not folders:
            return create_literal_df(self.store.spark, [], schema)
        return self.store.spark.read.load(folders, entry["format"], schema)


class Draft(Snapshot):
    """An uncommitted version. It reads its own writes; others see them after :meth:`publish`.

    Different tables of a draft may be written from different threads.
    """

    def create(
        self,
        tables: Iterable[Table],
        if_exists: Literal["keep", "refuse", "reset"] = "keep",
    ) -> None:
        """Create empty tables. Existing ones are kept, rejected or truncated per ``if_exists``."""
        tables = list(tables)
        existing_names = [table.name for table in tables if table.name in self]
        if existing_names and if_exists == "refuse":
            raise TablesExistError(self.store.root, existing_names)
        for table in tables:
            if table.name not in existing_names or if_exists == "reset":
                self.clear(table.name, table.schema, table.divided_by)

    def clear(
        self, name: str, schema: StructType, divided_by: str | None = None
    ) -> None:
        """Create or truncate a table (metadata only). Appends are partitioned by ``divided_by``."""
        self._entries[name] = {
            **_empty_manifest_entry(schema, "parquet"),
            "divided_by": divided_by,
        }

    def drop(self, *names: str) -> None:
        """Drop tables from this version. Their files remain for readers of earlier versions."""
        for name in names:
            del self._entries[name]

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> int:
        """Replace the table with ``df`` and return the number of rows written."""
        self._entries[name] = _empty_manifest_entry(df.schema, file_format)
        return self._write(name, df)

    def replace_parts(
        self, name: str, partitions: Collection[int], df: DataFrame
    ) -> None:
        """Drop the given partitions from a table, then append ``df``."""
        entry = self._entries[name]
        retained_folders = [
            path
            for path in entry["folders"]
            if _parse_partition_number(path) not in partitions
        ]
        retained_count = entry["rows"] if retained_folders else 0
        if retained_folders and partitions:
            retained_count -= self.read_parts(name, partitions).count()
        self._entries[name] = entry | {
            "folders": retained_folders,
            "rows": retained_count,
        }
        self.append(name, df)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables concurrently."""
        map_concurrently(
            self.store.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(self, name: str, df: DataFrame, file_format: str = "parquet") -> int:
        """Append ``df`` by column name and return its row count. Creates the table if missing."""
        if name not in self:
            return self.replace(name, df, file_format)
        schema = StructType.fromJson(self._entries[name]["schema"])
        return self._write(name, df.select(*schema.names).to(schema))

    def publish(self, **notes: Any) -> Snapshot:
        """Commit all changes atomically. Fails if another job has published in the meantime."""
        version = self.version + 1
        notes = {**self.notes, **notes}
        manifest = json.dumps({"tables": self._entries, "notes": notes}, indent=1)
        files.create_text_file(
            self.store.spark, self.store.manifest_path(version), manifest
        )
        row_counts = {name: self.row_count(name) for name in self}
        log.info(
            "Published version %d of %s with rows %s",
            version,
            self.store.root,
            row_counts,
        )
        return Snapshot(self.store, version, dict(self._entries), notes)

    def _write(self, name: str, df: DataFrame) -> int:
        entry = self._entries[name]
        folder = f"{name}/{uuid4().hex}"
        path = f"{self.store.root}/{folder}"
        is_partitioned = bool(entry.get("divided_by"))
        if is_partitioned:
            df = df.withColumn(_PARTITION_COLUMN, self._part_no(name)).hint(
                "rebalance", _PARTITION_COLUMN
            )
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.save(
            path,
            entry["format"],
            partitionBy=_PARTITION_COLUMN if is_partitioned else None,
        )
        if count := observation.get["rows"]:
            children = (
                files.list_names(self.store.spark, path) if is_partitioned else []
            )
            new_folders = [
                f"{folder}/{child}"
                for child in children
                if child.startswith(_PARTITION_COLUMN)
            ] or [folder]
            updates = {
                "folders": [*entry["folders"], *new_folders],
                "rows": entry["rows"] + count,
            }
            self._entries[name] = entry | updates
        return count


def _parse_partition_number(folder: str) -> int:
    column, _, value = folder.rpartition("/")[2].partition("=")
    return int(value) if column == _PARTITION_COLUMN else 0


def _empty_manifest_entry(schema: StructType, file_format: str) -> dict:
    return {
        "schema": schema.toNullable().jsonValue(),
        "format": file_format,
        "folders": [],
        "rows": 0,
    }
