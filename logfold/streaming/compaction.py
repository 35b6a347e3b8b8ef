"""Compaction of a growing log, continued from where it last ended."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.operators.keyed import compact_log
from logfold.streaming.changelog import kept
from logfold.streaming.tables import KeyedTable

#: Where compaction ended in each partition of the log.
CLEAN = "partition int, clean bigint"


class CompactedLog:
    """The newest record of each key of a log, under ``path``, brought up to date run by run.

    A run reads only what was appended since the last one and writes only to
    the segments (hash buckets) of the keys found there; other segments stay
    as they are. If a run dies, the next one does the same work again.
    """

    def __init__(self, path: str, key: str = "key", segments: int = 8) -> None:
        self.records = KeyedTable(f"{path}/records", key, buckets=segments)
        self.clean = KeyedTable(f"{path}/clean", "partition", buckets=1)

    def compact(self, log: DataFrame) -> None:
        """Takes in the records of ``log`` behind the last run's; offsets rise in each partition."""
        spark = log.sparkSession
        clean = self.clean.read(spark, spark.createDataFrame([], CLEAN).schema).collect()  # one row per log partition
        seen = [(F.col("partition") == r.partition) & (F.col("offset") <= r.clean) for r in clean]
        new = log.filter(~reduce(lambda a, b: a | b, seen)) if seen else log
        ends = [tuple(r) for r in new.groupBy("partition").agg(F.max("offset")).collect()]
        if not ends:
            return
        run = self.clean.last_batch(spark) + 1
        upto = reduce(lambda a, b: a | b, [(F.col("partition") == p) & (F.col("offset") <= end) for p, end in ends])
        with kept(compact_log(new.filter(upto), self.records.key)) as newest:
            stored = self.records.read(spark, log.schema, run - 1, keys=newest)
            self.records(compact_log(newest.unionByName(stored), self.records.key), run)
        self.clean(spark.createDataFrame(ends, CLEAN), run)

    def read(self, log: DataFrame, drop_deletes: bool = False) -> DataFrame:
        """The compacted log, with the columns of ``log``; delete markers are kept unless ``drop_deletes``."""
        records = self.records.read(log.sparkSession, log.schema)
        return records.filter("value IS NOT NULL") if drop_deletes else records
