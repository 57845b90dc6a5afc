"""Merge-on-read tables that support streaming upserts without a full rewrite per batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardstar.operators import sieve
from wardstar.operators.changes import latest, upsert
from wardstar.operators.skew import join_lookup
from wardstar.sources.store import Draft, Snapshot


@dataclass(frozen=True)
class LiveTable:
    """A keyed table stored as ``<name>_base`` plus newer rows appended to ``<name>_recent``.

    A batch writes only its own rows. Recent rows are compacted into the base once they exceed both
    ``fold_rows`` and the fraction ``fold_share`` of the base, which keeps the amortized cost per
    changed row constant. They are compacted on their own when they span more than ``max_folders``.

    The base is hash-partitioned on the first key column, with more partitions as it grows, so a
    lookup reads only the partitions for its keys.
    """

    name: str
    key: tuple[str, ...]
    version: tuple[str, ...]
    fold_rows: int = 1_000_000
    fold_share: float = 0.1
    max_folders: int = 32
    min_parts: int = 8
    part_rows: int = 2_000_000

    @property
    def base(self) -> str:
        return f"{self.name}_base"

    @property
    def recent(self) -> str:
        return f"{self.name}_recent"

    def reset(
        self, draft: Draft, df: DataFrame, estimated_rows: int | None = None
    ) -> None:
        """Replace the table with ``df``. Pass ``estimated_rows`` to avoid computing it twice."""
        num_partitions = max(
            self.min_parts,
            (df.count() if estimated_rows is None else estimated_rows)
            // self.part_rows,
        )
        draft.clear(
            self.base,
            df.schema,
            divided_by=f"pmod(xxhash64({self.key[0]}), {num_partitions})",
        )
        draft.append(self.base, df)
        draft.clear(self.recent, df.schema)

    def clear(self, draft: Draft, schema: StructType) -> None:
        """Create or truncate the table."""
        draft.clear(self.base, schema)
        draft.clear(self.recent, schema)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row for each key."""
        recent_df = snapshot[self.recent]
        recent_count = snapshot.row_count(self.recent)
        candidate_df, unchanged_df = sieve.split_by_bloom_filter(
            snapshot[self.base], recent_df, self.key, recent_count
        )
        latest_df = latest(recent_df, self.key, self.version)
        return upsert(candidate_df, latest_df, self.key).unionByName(unchanged_df)

    def look_up(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows that match ``keys_df`` on the first key column."""
        return latest(self.versions_of(snapshot, keys_df), self.key, self.version)

    def versions_of(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return the rows of :meth:`look_up` plus any older versions not yet compacted away."""
        distinct_keys = keys_df.select(self.key[0]).distinct()
        partitions = (
            snapshot.parts_of(self.base, keys_df)
            if snapshot.row_count(self.base)
            else ()
        )
        versions = snapshot.read_parts(self.base, partitions).unionByName(
            snapshot[self.recent]
        )
        if snapshot.row_count(self.base) > sieve.FEW_KEYS:
            versions = sieve.apply_bloom_filter(versions, keys_df, self.key[:1])
        return join_lookup(versions, distinct_keys, self.key[0], how="left_semi")

    def put(self, draft: Draft, df: DataFrame) -> None:
        """Upsert rows. Each must have a higher ``version`` than the row stored for its key."""
        draft.append(self.recent, df)
        compaction_threshold = max(
            self.fold_rows, self.fold_share * draft.row_count(self.base)
        )
        if draft.row_count(self.recent) > compaction_threshold:
            estimated_rows = draft.row_count(self.base) + draft.row_count(self.recent)
            self.reset(draft, self.read(draft), estimated_rows)
        elif len(draft.folders(self.recent)) > self.max_folders:
            draft.replace(
                self.recent, latest(draft[self.recent], self.key, self.version)
            )
