"""Per-record changelogs and totals of a stream, without state functions and without hot tasks.

A micro-batch goes through the same bucketed running aggregate as a stored
log. Each key's totals so far join it as one more record that stands before
all others, so a key that holds most of a batch is still spread over its
buckets. Totals live in keyed tables, of which a batch reads only the buckets
its keys fall in. A batch that runs again starts from the totals before it and
replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logfold.operators.regroup import regroup_table
from logfold.operators.scan import Running, running_aggregate
from logfold.streaming.sinks import BatchSink
from logfold.streaming.tables import KeyedTable


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, computed once while it is used several times."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _after_stored(rows: DataFrame, stored: KeyedTable, order: list[str], batch_id: int) -> DataFrame:
    """``rows`` and, as a record before them, what is stored of each of their keys; its ``order`` columns are -1."""
    schema = StructType([f for f in rows.schema if f.name not in order])
    before = stored.read(rows.sparkSession, schema, batch_id - 1, keys=rows)
    return rows.unionByName(before.select(*[F.lit(-1).cast(rows.schema[c].dataType).alias(c) for c in order], *schema.names))


class RunningTotals:
    """``foreachBatch`` function that adds each batch to the totals of its keys.

    ``totals`` maps columns of the stream, which hold what a record adds, to
    ``sum`` or ``max``. ``table`` may hold totals from elsewhere already, as
    batch ``SEED``: the stream then goes on from them.
    """

    def __init__(self, table: KeyedTable, totals: dict[str, str]) -> None:
        self.table = table
        self.aggs = [getattr(F, kind)(name).cast("bigint").alias(name) for name, kind in totals.items()]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with kept(batch.groupBy(self.table.key).agg(*self.aggs)) as added:
            stored = self.table.read(batch.sparkSession, added.schema, batch_id - 1, keys=added)
            self.table(added.unionByName(stored).groupBy(self.table.key).agg(*self.aggs), batch_id)


class RunningChangelog:
    """``foreachBatch`` function that writes each record with its key's totals after it to the table ``path``.

    ``totals`` is as for ``RunningTotals``; they are kept in ``state``. ``order``
    starts with the log partition and is unique within a key and batch;
    batches follow each other as they arrive.
    """

    def __init__(self, path: str, state: str, key: str, order: list[str], totals: dict[str, str]) -> None:
        self.changes = BatchSink(path)
        self.totals = KeyedTable(state, key)
        self.key, self.order = key, order
        self.aggs = {name: Running(kind, name) for name, kind in totals.items()}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with kept(batch.select(*self.order, self.key, *[F.col(c).cast("bigint").alias(c) for c in self.aggs])) as rows:
            after = _after_stored(rows, self.totals, self.order, batch_id)
            run = running_aggregate(after, [self.key], self.order, self.aggs).filter(F.col(self.order[0]) >= 0)
            self.changes(run, batch_id)
        newest = F.max_by(F.struct(*self.aggs), F.struct(*self.order)).alias("newest")
        self.totals(self.changes.written(run, batch_id).groupBy(self.key).agg(newest).select(self.key, "newest.*"), batch_id)


class RegroupChangelog:
    """``foreachBatch`` function that writes the retraction and addition rows of a keyed table's updates to ``path``.

    The streaming form of ``regroup_table``: a key's first update of a batch
    retracts the group that the batches before left it in, which ``state``
    holds. ``then`` gets the rows of each batch, for example to count the groups.
    """

    def __init__(self, path: str, state: str, key: str, group: str, order: list[str], then: RunningChangelog | None = None) -> None:
        self.deltas = BatchSink(path)
        self.groups = KeyedTable(state, key)
        self.key, self.group, self.order, self.then = key, group, order, then

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with kept(batch.select(self.key, self.group, *self.order)) as updates:
            rows = _after_stored(updates, self.groups, self.order, batch_id)
            deltas = regroup_table(rows, self.key, self.group, tuple(self.order)).filter(F.col(self.order[0]) >= 0)
            self.deltas(deltas, batch_id)
            newest = F.max_by(self.group, F.struct(*self.order)).alias(self.group)
            self.groups(updates.groupBy(self.key).agg(newest), batch_id)
        if self.then:
            self.then(self.deltas.written(deltas, batch_id), batch_id)
