"""Write a stream's micro-batches to keyed tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from balancete.sinks.keyed import KeyedTable
from balancete.sinks.run import Run
from balancete.storage import scratch_scope

# Batch 0 is reserved for a table's initial load.
FIRST_BATCH = 1


def run_stream(
    run: Run,
    stream: DataFrame,
    table: KeyedTable,
    apply_batch: Callable[[DataFrame, int], None] | None = None,
    every: str | None = None,
) -> None:
    """Upsert each micro-batch into `table`, or pass it to `apply_batch`, which must write `table` last.

    On restart, Spark replays the uncommitted batch with the same ID and rows.
    Writes are idempotent: tables that have already committed the batch skip it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = FIRST_BATCH + batch_id
        if batch >= table.next_batch():
            with scratch_scope():
                (apply_batch or table.upsert)(batch_df, batch)
        else:
            # Stateful aggregations commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", run.path(f"{run.name}_checkpoint")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
