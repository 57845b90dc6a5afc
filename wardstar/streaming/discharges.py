"""Streaming discharge counts and mean length of stay per facility and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.catalog import ENCOUNTERS
from wardstar.functions.dates import length_of_stay
from wardstar.operators.changes import MESSAGE_ORDER
from wardstar.operators.frames import union_frames
from wardstar.operators.stays import filter_discharged
from wardstar.schema import BIGINT, Field, Table
from wardstar.session import run_concurrently
from wardstar.sources.store import Draft, Snapshot, TableStore
from wardstar.streaming.batches import Stage, start_micro_batch_query
from wardstar.streaming.encounters import ENCOUNTER_STATES, get_state_updates

DAILY_TOTALS = Table(
    "daily_discharges",
    (
        *ENCOUNTERS.pick("facility_id", "discharge_date"),
        Field("discharge_count", BIGINT),
        Field("total_days", BIGINT),
    ),
    key=("facility_id", "discharge_date"),
)

_STATE_COLUMNS = (
    "encounter_id",
    "facility_id",
    "admit_date",
    "discharge_date",
    *MESSAGE_ORDER,
)


def start_daily_discharges(
    messages: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_TOTALS`` by adding each new state and retracting the one it replaces."""

    def create_tables(draft: Draft) -> None:
        ENCOUNTER_STATES.clear(draft, messages.select(*_STATE_COLUMNS).schema)
        draft.create([DAILY_TOTALS])

    def apply_batch(draft: Draft, batch: DataFrame, stage: Stage) -> None:
        state_updates = stage(get_state_updates(draft, batch, stage))
        deltas = [
            _daily_total_deltas(state_updates, sign=1),
            _daily_total_deltas(state_updates.select("previous.*"), sign=-1),
        ]
        totals = (
            union_frames([draft[DAILY_TOTALS.name], *deltas])
            .groupBy(*DAILY_TOTALS.key)
            .agg(
                *(F.sum(name).alias(name) for name in ("discharge_count", "total_days"))
            )
            .filter(F.col("discharge_count") > 0)
        )
        run_concurrently(
            store.spark,
            lambda: draft.replace(DAILY_TOTALS.name, totals),
            lambda: ENCOUNTER_STATES.put(draft, state_updates),
        )

    return start_micro_batch_query(
        messages, store, create_tables, apply_batch, interval
    )


def daily_discharges(snapshot: Snapshot) -> DataFrame:
    """Return the ``discharge_count`` and ``average_length_of_stay`` per facility and day."""
    average = (F.col("total_days") / F.col("discharge_count")).alias(
        "average_length_of_stay"
    )
    return snapshot[DAILY_TOTALS.name].select(
        *DAILY_TOTALS.key, "discharge_count", average
    )


def _daily_total_deltas(states: DataFrame, sign: int) -> DataFrame:
    return DAILY_TOTALS.conform(
        filter_discharged(states),
        {"discharge_count": F.lit(sign), "total_days": sign * length_of_stay()},
    )
