"""Change data capture for keyed tables: deduplication, inserts, upserts and surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.rules import validation_errors, is_valid_row
from wardstar.operators.numbering import with_row_number
from wardstar.schema import Table

MESSAGE_ORDER = ("changed_at", "message_id")


def latest(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str] = MESSAGE_ORDER
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Uses an aggregate rather than a window so keys with many versions are partially aggregated
    before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_values = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    grouped = df.groupBy(*key_cols).agg(latest_values.alias("_newest"))
    return grouped.select(
        *(name if name in key_cols else f"_newest.{name}" for name in df.columns)
    )


def get_latest_valid_messages(messages: DataFrame, feed: Table) -> DataFrame:
    """Return the latest message per key, ignoring those with missing values or oversized text."""
    return latest(messages.filter(is_valid_row(feed)), feed.key)


def get_invalid_messages(messages: DataFrame, feed: Table) -> DataFrame:
    """Return the distinct invalid messages, with their validation errors in ``reasons``."""
    return (
        messages.filter(~is_valid_row(feed))
        .distinct()
        .withColumn("reasons", validation_errors(feed))
    )


def get_new_rows(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the ``source`` rows whose key is not in ``target``."""
    return source.join(target.select(*key_cols), list(key_cols), "left_anti").select(
        *source.columns
    )


def upsert(target: DataFrame, source: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target``, replacing rows with matching keys and inserting the rest.

    Source keys must be unique. When the source is small, Spark broadcasts its keys and avoids
    shuffling ``target``, which a full outer join wouldn't allow.
    """
    return get_new_rows(target, source, key_cols).unionByName(
        source.select(*target.columns)
    )


def assign_surrogate_keys(
    new_rows: DataFrame, table: Table, target: DataFrame | None = None
) -> DataFrame:
    """Project new rows to the columns of ``table``, assigning a surrogate key if it defines one.

    Keys are consecutive in natural-key order, starting at 1 or after the maximum key in ``target``.
    """
    new_rows = new_rows.select(
        *(name for name in table.columns if name != table.surrogate)
    )
    if not table.surrogate:
        return new_rows
    max_key = None if target is None else target.agg(F.max(table.surrogate)).first()[0]
    return with_row_number(
        new_rows, table.key, table.surrogate, start=(max_key or 0) + 1
    )


def classify_changes(
    source: DataFrame,
    target: DataFrame,
    table: Table,
    before_image_col: str | None = None,
) -> DataFrame:
    """Add ``change_kind`` and any existing surrogate key to each ``source`` row.

    The kind is 'inserted', 'updated' or 'unchanged', based on a null-safe comparison. If
    ``before_image_col`` is set, the existing target values are added as a struct with that name.
    """
    surrogate_cols = [table.surrogate] if table.surrogate else []
    values = F.struct(
        *(name for name in table.columns if name not in (*table.key, *surrogate_cols))
    )
    change_kind = (
        F.when(F.isnull("_stored"), "inserted")
        .when(F.col("_stored") == values, "unchanged")
        .otherwise("updated")
    )
    existing = target.select(*table.key, *surrogate_cols, values.alias("_stored"))
    before_image = (
        [F.col("_stored").alias(before_image_col)] if before_image_col else []
    )
    return source.join(existing, list(table.key), "left").select(
        *surrogate_cols,
        *source.columns,
        change_kind.alias("change_kind"),
        *before_image,
    )


def apply_changes(target: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Apply classified changes and return the full table, preserving existing surrogate keys."""
    updated = changes.filter(F.col("change_kind") == "updated")
    inserted = changes.filter(F.col("change_kind") == "inserted")
    return upsert(target, updated, table.key).unionByName(
        assign_surrogate_keys(inserted, table, target)
    )
