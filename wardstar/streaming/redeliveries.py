"""Deduplicate redelivered messages in a stream."""

from pyspark.sql import DataFrame

from wardstar.operators.changes import get_new_rows
from wardstar.sources.store import Draft
from wardstar.streaming.batches import Stage
from wardstar.streaming.live_table import LiveTable


def deduplicate_messages(
    draft: Draft, message_log: LiveTable, batch: DataFrame, stage: Stage
) -> DataFrame:
    """Record the batch's distinct, previously unseen messages in ``message_log`` and return them.

    The log stores one row per message, regardless of the session's state store provider. Partial
    aggregation reduces heavily duplicated messages before the shuffle.
    """
    new_messages = stage(batch.distinct())
    if draft.row_count(message_log.base) or draft.row_count(message_log.recent):
        new_messages = stage(
            get_new_rows(
                new_messages, message_log.look_up(draft, new_messages), message_log.key
            )
        )
    message_log.put(draft, new_messages)
    return new_messages
