"""Streams that stop at a record they cannot process and go on after its repair."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from logfold.operators.records import BadRecordError, before_bad, first_bad
from logfold.streaming.changelog import kept
from logfold.streaming.replay import raise_failures, run_together

#: What describes a partition's first bad record.
STOPS = "partition int, stop_offset bigint, reason string"


def stream_or_stop(
    log: DataFrame,
    update: Callable[[DataFrame, int], None],
    rejects: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    skip: DataFrame | None = None,
) -> None:
    """Hands the batches of the streaming DataFrame ``log`` to ``update`` until a bad record comes.

    ``rejects`` gives the records of a batch that cannot be processed. Of a
    batch with such records, ``update`` gets what comes before the first of
    them in each partition. Then ``BadRecordError`` tells where and why the
    stream stopped, and the batch stays uncommitted. The next call with the
    same ``checkpoint`` runs it again, so ``update`` must replace what it
    wrote for a batch that it gets again, as the sinks and tables here do.

    Repair the record where it is stored, or name it in ``skip`` (partition
    and offset) to pass over it.
    """
    stopped: list[BadRecordError] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        if skip is not None:
            batch = batch.join(skip.select("partition", "offset"), ["partition", "offset"], "left_anti").select(*batch.columns)
        with kept(batch) as records:
            stops = sorted(tuple(r) for r in first_bad(rejects(records)).collect())  # one row per log partition
            update(before_bad(records, batch.sparkSession.createDataFrame(stops, STOPS)), batch_id)
        if stops:
            partition, offset, reason = stops[0]
            stopped.append(BadRecordError(f"partition {partition}, offset {offset}: {reason}"))
            raise stopped[0]

    queries = run_together([(log.writeStream.foreachBatch(run), checkpoint)])
    if stopped:
        raise stopped[0]
    raise_failures(queries)
