"""Exactly-once output of streaming batches.

A micro-batch is committed only after its sink write returns. If the job
dies between the write and the commit, the restarted query runs the same
batch again, with the same input. Each batch is therefore written to its own
folder ``batch_id=N``, which a repeated batch overwrites: it replaces its
earlier output and never adds to it. This suits output that grows with the
input, such as changelogs; ``tables`` holds the sink for keyed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchSink:
    """``foreachBatch`` function that adds each batch's rows to the table ``path`` once."""

    def __init__(self, path: str) -> None:
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def written(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """What this sink wrote for a batch; reading it does not run the batch again."""
        return batch.sparkSession.read.schema(batch.schema).parquet(f"{self.path}/batch_id={batch_id}")


def append_updates(records: DataFrame, path: str, batch_id: int) -> None:
    """Appends a batch's records to the log folder ``path``.

    Offsets rise from batch to batch: the batch id is followed by 16 bits for
    the writing task and 24 for the row in it. A batch that runs again
    replaces its records, so the newest record of a key is always right.
    """
    place = F.monotonically_increasing_id()
    offset = F.shiftleft(F.lit(batch_id).cast("bigint"), 40) + F.shiftleft(F.shiftright(place, 33), 24) + place.bitwiseAND((1 << 33) - 1)
    records.withColumn("offset", offset).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def discard(spark: SparkSession, folder: str) -> None:
    """Deletes a folder that the calling job made in the same run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
