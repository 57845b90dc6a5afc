"""Apply streaming micro-batches to a table store with exactly-once semantics."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.sources.files import temporary_folder
from wardstar.sources.scratch import get_scratch_root, stage
from wardstar.sources.store import Draft, TableStore

# Materializes a DataFrame for reuse within a batch. Its files are deleted when the batch ends.
Stage = Callable[[DataFrame], DataFrame]


def start_micro_batch_query(
    stream: DataFrame,
    store: TableStore,
    create_tables: Callable[[Draft], object],
    apply_batch: Callable[[Draft, DataFrame, Stage], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Create the tables if the store is new, then publish one store version per micro-batch.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is
    skipped. All state is in the store's tables, with the checkpoint saved alongside them. The
    query stops once it has caught up, unless a trigger ``interval`` such as '1 minute' is given.
    """
    if not (initial_draft := store.begin()):
        create_tables(initial_draft)
        initial_draft.publish()

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        draft = store.begin()
        if batch_id > draft.notes.get("batch_id", -1):
            with temporary_folder(
                store.spark, get_scratch_root(store.spark)
            ) as scratch_path:
                apply_batch(draft, batch, partial(stage, within=scratch_path))
            draft.publish(batch_id=batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", f"{store.root}/_progress")
        .trigger(**trigger)
        .start()
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams. Each row has one non-null struct, named after its source stream."""
    struct_dfs = (df.select(F.struct("*").alias(name)) for name, df in streams.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        struct_dfs,
    )


def select_stream_rows(batch: DataFrame, stream_name: str) -> DataFrame:
    """Extract one stream's rows from a multiplexed batch."""
    return batch.filter(F.isnotnull(stream_name)).select(f"{stream_name}.*")
