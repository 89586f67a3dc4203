"""Loading staged files continuously: a micro-batch may hold any lines of any staging."""

from __future__ import annotations

from pyspark.sql import DataFrame

from memberlens.plans.stage_load import process_stagings


def stage_sink(state_dir: str):
    """Load the stagings of each micro-batch into the typed tables, skipping identical re-stagings.

    Each batch is logged under its number, so a replayed one is a no-op, and lines of
    a staging that arrive in several batches add up.  Lines are dealt evenly to all
    cores, as a large file would otherwise be parsed by one.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.repartition(2 * batch.sparkSession.sparkContext.defaultParallelism).persist()
        process_stagings(batch.sparkSession, lines, state_dir, part=f"batch-{batch_id}")
        lines.unpersist()
    return handle


def start_stage_stream(landing_stream: DataFrame, checkpoint: str, state_dir: str,
                       trigger_available_now: bool = True):
    writer = (landing_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(stage_sink(state_dir)))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
