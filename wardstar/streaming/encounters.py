"""Maintain the current state of each encounter from the encounter feed.

An encounter's state is its latest valid message. Messages are ordered by event time rather than
arrival time, so late data, duplicates and batch boundaries do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.catalog import ENCOUNTER_FEED
from wardstar.operators.changes import (
    MESSAGE_ORDER,
    get_latest_valid_messages,
    get_new_rows,
    get_invalid_messages,
)
from wardstar.session import run_concurrently
from wardstar.sources.store import Draft, TableStore
from wardstar.streaming.batches import Stage, start_micro_batch_query
from wardstar.streaming.live_table import LiveTable

ENCOUNTER_STATES = LiveTable("encounters", ENCOUNTER_FEED.key, MESSAGE_ORDER)


def start_encounter_upsert(
    messages: DataFrame,
    encounters: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the feed into ``ENCOUNTER_STATES``, which is initialized from ``encounters``.

    Invalid messages are deduplicated and appended to the ``quarantine`` table.
    """

    def create_tables(draft: Draft) -> None:
        ENCOUNTER_STATES.reset(draft, to_initial_states(encounters))
        draft.clear("quarantine", get_invalid_messages(messages, ENCOUNTER_FEED).schema)

    def apply_batch(draft: Draft, batch: DataFrame, stage: Stage) -> None:
        invalid_messages = get_new_rows(
            get_invalid_messages(batch, ENCOUNTER_FEED),
            draft["quarantine"],
            ["message_id"],
        )
        run_concurrently(
            store.spark,
            lambda: draft.append("quarantine", invalid_messages),
            lambda: ENCOUNTER_STATES.put(draft, get_state_updates(draft, batch, stage)),
        )

    return start_micro_batch_query(
        messages, store, create_tables, apply_batch, interval
    )


def to_initial_states(df: DataFrame) -> DataFrame:
    """Add null version columns so that source rows sort before any message."""
    null_version_columns = {
        field.name: F.lit(None).cast(field.dtype)
        for field in ENCOUNTER_FEED.pick(*MESSAGE_ORDER)
    }
    return df.withColumns(null_version_columns)


def get_state_updates(draft: Draft, batch: DataFrame, stage: Stage) -> DataFrame:
    """Return the messages that insert or update a state, with the stored state as ``previous``."""
    latest_messages = stage(get_latest_valid_messages(batch, ENCOUNTER_FEED))
    stored_states = ENCOUNTER_STATES.look_up(draft, latest_messages)
    stored_version = F.struct(*(f"previous.{name}" for name in MESSAGE_ORDER))
    return latest_messages.join(
        stored_states.select("encounter_id", F.struct("*").alias("previous")),
        "encounter_id",
        "left",
    ).filter(F.struct(*MESSAGE_ORDER) > stored_version)
