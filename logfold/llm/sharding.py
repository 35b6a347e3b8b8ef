"""Consistent placement of rows on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table. Shards take turns claiming the first free slot of their order until the
table is full, so each owns nearly the same number of slots, and when a shard
leaves or joins, few slots change their owner. A row is placed by hashing its
key to a slot: one lookup in a broadcast table whose size is fixed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.common import read_table

TABLE_SIZE = 65537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for every slot of a table of ``size`` slots.

    ``size`` must be a prime of at least the number of shards, so that every
    preference order (a start and a step, both from the shard's name) visits
    all slots.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ")
    if size < len(shards) or not _is_prime(size):
        raise ValueError("the table size must be a prime of at least the number of shards")
    at, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % size)
        step.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1 if size > 2 else 1)
    owner = [-1] * size
    free = size
    while free:
        for i in range(len(shards)):
            if not free:
                break
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            owner[at[i]] = i
            free -= 1
    return owner


def slot_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The lookup table as rows ``slot``, ``shard``."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.get(names, F.col("owner").cast("int")).alias("shard")
    )


def place(df: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE, spare_keys: list[str] = ()) -> DataFrame:
    """``key``, ``slot`` and ``shard`` for every row of ``df``.

    Rows with equal keys share a shard, so repeated rows stay together. A
    row with a null key is placed by its ``spare_keys``, so that such rows
    do not gather in one shard. An empty table gives an empty result.
    """
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key)))
    hashed = hashed.otherwise(F.xxhash64(*[F.col(c) for c in spare_keys]) if spare_keys else F.lit(0))
    rows = df.select(F.col(key), F.pmod(hashed, F.lit(size)).cast("int").alias("slot"))
    return rows.join(F.broadcast(slot_table(df.sparkSession, shards, size)), "slot").select(key, "slot", "shard")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places every document on one of 64 training shards."""
    shards = [f"shard-{i:03d}" for i in range(64)]
    return place(read_table(spark, data_dir, "documents"), "doc_id", shards, spare_keys=["source", "lang", "n_chars"])
