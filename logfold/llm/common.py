"""Reading tables, cutting lineage and the word pattern shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.session import prepare_session, run_folder

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``; its path is only opened by Spark."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` to a new folder under ``spark.checkpoint.dir`` and reads it back.

    The result survives lost executors and is computed once, however often
    it is read. Spark also knows its size, so a small one is broadcast and a
    large one is not, without a hint.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def n_words(text: Column) -> Column:
    """Words of a text as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_share(key: Column, parts: int, part: int) -> Column:
    """Whether ``crc32(key as text) mod parts`` is ``part``; false for a null key."""
    crc = F.crc32(key.cast("string").cast("binary"))
    return F.coalesce(crc % F.lit(parts) == F.lit(part), F.lit(False))
