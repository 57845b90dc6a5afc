"""Join discharge messages to the primary diagnoses coded within a time window of them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardstar.operators.diagnoses import filter_primary_diagnoses
from wardstar.operators.skew import salted_join
from wardstar.operators.stays import filter_discharged
from wardstar.sources.store import Draft, TableStore
from wardstar.streaming.batches import (
    Stage,
    start_micro_batch_query,
    multiplex_streams,
    select_stream_rows,
)
from wardstar.streaming.live_table import LiveTable
from wardstar.streaming.redeliveries import deduplicate_messages

JOIN_WINDOW_DAYS = 14

DISCHARGES = LiveTable(
    "discharges", ("encounter_id", "encounter_message_id"), ("discharged_at",)
)
CODINGS = LiveTable("codings", ("encounter_id", "diagnosis_message_id"), ("coded_at",))

_PAIR_SCHEMA = (
    "encounter_message_id bigint, diagnosis_message_id bigint, encounter_id string,"
    " icd10_code string, coding_delay_days int"
)


def join_discharges_to_codings(
    discharges: DataFrame, codings: DataFrame, days: int = JOIN_WINDOW_DAYS
) -> DataFrame:
    """Join each discharge to its encounter's codings at most ``days`` days before or after it.

    The join key includes a time bucket, so only messages close in time are compared. Salting
    spreads the discharges of a frequently updated encounter across many tasks.
    """
    max_gap = timedelta(days=days)

    def to_time_bucket(timestamp: Column) -> Column:
        return F.floor(F.unix_date(F.to_date(timestamp)) / (2 * days + 1))

    discharged_at = F.col("discharged_at")
    coded_at = F.col("coded_at")
    buckets = F.sequence(
        to_time_bucket(coded_at - max_gap), to_time_bucket(coded_at + max_gap)
    )
    discharges = discharges.withColumn("period", to_time_bucket(discharged_at))
    codings = codings.withColumn("period", F.explode(buckets))
    return (
        salted_join(discharges, codings, "encounter_id", "period")
        .filter(discharged_at.between(coded_at - max_gap, coded_at + max_gap))
        .select(
            "encounter_message_id",
            "diagnosis_message_id",
            "encounter_id",
            "icd10_code",
            F.datediff(coded_at, discharged_at).alias("coding_delay_days"),
        )
    )


def start_coding_delay(
    encounter_messages: DataFrame,
    diagnosis_messages: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each pair once to ``coding_pairs``. There is no watermark, so late data is kept."""
    columns = ("encounter_id", "message_id", "changed_at")
    discharges = filter_discharged(encounter_messages).select(*columns)
    discharges = discharges.toDF(*DISCHARGES.key, *DISCHARGES.version)
    codings = filter_primary_diagnoses(diagnosis_messages).select(
        *columns, "icd10_code"
    )
    codings = codings.toDF(*CODINGS.key, *CODINGS.version, "icd10_code")

    def create_tables(draft: Draft) -> None:
        DISCHARGES.clear(draft, discharges.schema)
        CODINGS.clear(draft, codings.schema)
        draft.clear("coding_pairs", StructType.fromDDL(_PAIR_SCHEMA))

    def apply_batch(draft: Draft, batch: DataFrame, stage: Stage) -> None:
        def record_new_messages(message_log: LiveTable) -> DataFrame:
            messages = select_stream_rows(batch, message_log.name).dropna(
                subset="encounter_id"
            )
            return deduplicate_messages(draft, message_log, messages, stage)

        # Each pair is emitted exactly once, when the second of its two messages is recorded.
        new_codings = record_new_messages(CODINGS)
        pairs_from_codings = join_discharges_to_codings(
            DISCHARGES.look_up(draft, new_codings), new_codings
        )
        new_discharges = record_new_messages(DISCHARGES)
        pairs_from_discharges = join_discharges_to_codings(
            new_discharges, CODINGS.look_up(draft, new_discharges)
        )
        draft.append("coding_pairs", pairs_from_codings.union(pairs_from_discharges))

    stream = multiplex_streams(discharges=discharges, codings=codings)
    return start_micro_batch_query(stream, store, create_tables, apply_batch, interval)
