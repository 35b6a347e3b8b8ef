"""What streams remember between batches beyond totals: ordered folds and seen deliveries.

Both keep it in keyed tables, of which a batch reads only the buckets that
its keys fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logfold.operators.fold import RUN, RUN_WIDTH, KeyedFold, combine_states, partial_states
from logfold.streaming.changelog import kept
from logfold.streaming.tables import KeyedTable


class RunningFold:
    """``foreachBatch`` function that continues an ordered fold per key.

    A batch is folded bucket by bucket, so a key that holds most of it is
    spread over many tasks; only the partial states are brought together,
    behind the state that ``table`` holds of their key.
    ``finish_states(table.read(...))`` gives the results.
    """

    def __init__(self, table: KeyedTable, order: list[str], fold: KeyedFold, bucket_width: int = RUN_WIDTH) -> None:
        self.table, self.order, self.fold, self.bucket_width = table, order, fold, bucket_width

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key = self.table.key
        with kept(partial_states(batch, key, self.order, self.fold, self.bucket_width)) as partial:
            schema = StructType([f for f in partial.schema if f.name not in RUN])
            stored = self.table.read(batch.sparkSession, schema, batch_id - 1, keys=partial)
            stored = stored.select("*", *[F.lit(-1).cast(partial.schema[c].dataType).alias(c) for c in RUN])
            self.table(combine_states(partial.unionByName(stored), key, self.fold), batch_id)


class FirstCopies:
    """``foreachBatch`` function that keeps the first copy of every delivery, however late others arrive.

    ``seen`` remembers of each delivery id only where its first copy stands
    (``order``); the record itself goes to the output table ``first``. If a
    copy with a lower position arrives later, it takes the other's place.
    """

    def __init__(self, seen: KeyedTable, first: KeyedTable, order: tuple[str, ...] = ("offset", "partition")) -> None:
        self.seen, self.first, self.order = seen, first, order

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key = self.seen.key
        position = F.struct(*self.order)
        with kept(batch.groupBy(key).agg(F.min(position).alias("position"))) as new:
            stored = self.seen.read(batch.sparkSession, new.schema, batch_id - 1, keys=new).withColumnRenamed("position", "before")
            better = new.join(stored, key, "left").filter("before IS NULL OR position < before").drop("before")
            places = self.seen.update(better, batch_id)
        here = batch.withColumn("position", position).join(places, [key, "position"], "left_semi")
        self.first(here.select(*batch.columns), batch_id)


def first_copies_within(records: DataFrame, delivery_id: str, time: str, delay: str) -> DataFrame:
    """Streaming first copy per delivery id that forgets ids after a time.

    What is remembered is bounded: a resend is dropped if its ``time`` is
    within ``delay`` of the first copy's, and may count again after that. Of
    copies in one batch any may stay.
    """
    return records.withWatermark(time, delay).dropDuplicatesWithinWatermark([delivery_id])
