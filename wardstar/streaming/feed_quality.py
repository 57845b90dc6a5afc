"""Daily data quality metrics for a feed's duplicate, late and invalid messages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.catalog import ENCOUNTER_FEED
from wardstar.functions.rules import is_valid_row
from wardstar.schema import BIGINT, DATE, Field, Table
from wardstar.sources.store import Draft, TableStore
from wardstar.streaming.batches import Stage, start_micro_batch_query
from wardstar.streaming.live_table import LiveTable
from wardstar.streaming.redeliveries import deduplicate_messages

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

_COUNT_COLUMNS = ("row_count", "message_count", "late_messages", "unsound_messages")

FEED_QUALITY = Table(
    "feed_quality",
    (Field("change_date", DATE), *(Field(name, BIGINT) for name in _COUNT_COLUMNS)),
    key=("change_date",),
)
SEEN_MESSAGES = LiveTable("messages", key=("message_id",), version=("change_date",))


def start_feed_quality(
    messages: DataFrame,
    store: TableStore,
    interval: str | None = None,
    feed: Table = ENCOUNTER_FEED,
    late_after: timedelta = LATE_ARRIVAL_THRESHOLD,
) -> StreamingQuery:
    """Maintain ``FEED_QUALITY``: counts of rows and of distinct messages (total, late, invalid).

    There is no watermark, so late data is kept.
    """
    is_late = F.col("received_at") > F.col("changed_at") + late_after
    message_metrics = messages.select(
        "message_id",
        F.to_date("changed_at").alias("change_date"),
        F.lit(1).alias("message_count"),
        is_late.cast("int").alias("late_messages"),
        (~is_valid_row(feed)).cast("int").alias("unsound_messages"),
    )

    def create_tables(draft: Draft) -> None:
        SEEN_MESSAGES.clear(
            draft, message_metrics.select("message_id", "change_date").schema
        )
        draft.create([FEED_QUALITY])

    def apply_batch(draft: Draft, batch: DataFrame, stage: Stage) -> None:
        row_counts = batch.select("change_date", F.lit(1).alias("row_count"))
        totals = (
            deduplicate_messages(draft, SEEN_MESSAGES, batch, stage)
            .unionByName(row_counts, allowMissingColumns=True)
            .unionByName(draft[FEED_QUALITY.name], allowMissingColumns=True)
            .groupBy("change_date")
            .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
        )
        draft.replace(FEED_QUALITY.name, totals)

    return start_micro_batch_query(
        message_metrics, store, create_tables, apply_batch, interval
    )
