"""Keyed tables that streaming jobs keep current, batch by batch.

A table lies in hash buckets of its key. Each micro-batch writes its changed
rows as one small run of files, and a reader takes the newest row per key. A job
that needs the stored rows of a batch's keys reads only the buckets these fall
in. Whenever ``fan_in`` runs of one level have gathered, they are merged into one
run of the next level, so a row is rewritten a few times over the table's life
and a reader meets few runs, however many batches there were.

Which runs make up the table is written last, to a small version file per batch.
A job that dies before that, even during a merge, leaves the previous version as
it was; the batch then runs again from it. Versions and the places of runs are
used in turn: a run that none of the last ``kept`` versions holds is overwritten
by a later one. Files therefore do not pile up, and a reader keeps seeing the
version it opened until ``kept`` more batches have been written.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from logfold.streaming.sinks import append_updates

#: Where a table's rows are before its stream's first batch, which is number 0.
SEED = -1


@dataclass(frozen=True)
class Run:
    """Rows written together: their place, how often they were merged, and the buckets they fall in."""

    place: int
    level: int
    buckets: tuple[int, ...]


def newest_rows(rows: DataFrame, key: str, by: str) -> DataFrame:
    """The row with the highest ``by`` per key."""
    newest = F.max_by(F.struct(*rows.columns), F.col(by)).alias("newest")
    return rows.groupBy(key).agg(newest).select("newest.*")


class KeyedTable:
    """A table with one row per ``key`` under ``path``; a ``foreachBatch`` function that updates it.

    A batch holds at most one row per key, which replaces the stored one. A
    batch that runs again replaces its own updates. The number of buckets is
    fixed by the first write; choose it so that a bucket of the full table
    suits one task. ``as_log`` turns a batch's updated rows into keyed
    records, which are appended to the log ``log``. With
    ``crash_after_batch`` the first run of that batch fails after its write,
    before the stream commits it: a recovery drill.
    """

    def __init__(
        self,
        path: str,
        key: str,
        buckets: int = 8,
        fan_in: int = 8,
        kept: int = 8,
        as_log: Callable[[DataFrame], DataFrame] | None = None,
        log: str | None = None,
        crash_after_batch: int | None = None,
    ) -> None:
        self.path, self.key, self.buckets, self.fan_in, self.kept = path, key, buckets, fan_in, kept
        self.as_log, self.log = as_log, log
        self.crash_after_batch, self.crashed = crash_after_batch, False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.update(batch, batch_id)
        if self.crash_after_batch == batch_id and not self.crashed:
            self.crashed = True
            raise RuntimeError(f"injected failure after writing batch {batch_id}")

    def update(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Writes a batch's rows and returns them as written; reading them does not run the batch again."""
        spark = batch.sparkSession
        versions = self._versions(spark)
        earlier = [b for b in versions if b < batch_id]
        runs = list(versions[max(earlier)]) if earlier else []
        taken = {run.place for version in versions.values() for run in version}
        run = self._write(batch.withColumn("_batch", F.lit(batch_id).cast("long")), 0, taken)
        runs.append(run)
        while len(runs) >= self.fan_in and len({r.level for r in runs[-self.fan_in :]}) == 1:
            merged = self._newest(spark, batch.schema, runs[-self.fan_in :])
            runs[-self.fan_in :] = [self._write(merged, runs[-1].level + 1, taken)]
        self._save(spark, batch_id, runs)
        rows = self._rows(spark, batch.schema, [run]).drop("_batch")
        if self.as_log:
            append_updates(self.as_log(rows), self.log, batch_id)
        return rows

    def last_batch(self, spark: SparkSession) -> int:
        """The newest batch in the table; below ``SEED`` if there is none."""
        return max(self._versions(spark), default=SEED - 1)

    def read(self, spark: SparkSession, schema: StructType, upto: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The table after batch ``upto`` (default: the newest), or its rows for the ``keys`` in a column of that name.

        With ``keys`` only the buckets that they fall in are read. Reads before
        the first batch give an empty table.
        """
        versions = {b: runs for b, runs in self._versions(spark).items() if upto is None or b <= upto}
        runs = versions[max(versions)] if versions else []
        if keys is None:
            return self._newest(spark, schema, runs).drop("_batch")
        touched = {r[0] for r in keys.select(self._bucket()).distinct().collect()} if runs else set()
        rows = self._newest(spark, schema, [Run(r.place, r.level, tuple(touched.intersection(r.buckets))) for r in runs])
        return rows.drop("_batch").join(keys.select(self.key).distinct(), self.key, "left_semi")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("_bucket")

    def _write(self, rows: DataFrame, level: int, taken: set[int]) -> Run:
        place = next(p for p in range(len(taken) + 1) if p not in taken)
        taken.add(place)
        folder = f"{self.path}/_run={place}"
        bucketed = rows.select("*", self._bucket()).repartition("_bucket")
        bucketed.write.mode("overwrite").partitionBy("_bucket").parquet(folder)
        names = [name for name in _names(rows.sparkSession, folder) if name.startswith("_bucket=")]
        return Run(place, level, tuple(sorted(int(name.removeprefix("_bucket=")) for name in names)))

    def _rows(self, spark: SparkSession, schema: StructType, runs: list[Run]) -> DataFrame:
        """All rows of ``runs`` with the batch that wrote them."""
        places = [StructField(name, IntegerType()) for name in ("_run", "_bucket")]
        full = StructType([*schema.fields, StructField("_batch", LongType()), *places])
        paths = [f"{self.path}/_run={r.place}/_bucket={b}" for r in runs for b in r.buckets]
        rows = spark.read.schema(full).option("basePath", self.path).parquet(*paths) if paths else spark.createDataFrame([], full)
        return rows.drop("_run", "_bucket")

    def _newest(self, spark: SparkSession, schema: StructType, runs: list[Run]) -> DataFrame:
        rows = self._rows(spark, schema, runs)
        return newest_rows(rows, self.key, "_batch") if len(runs) > 1 else rows

    def _versions(self, spark: SparkSession) -> dict[int, list[Run]]:
        """The runs of each version at hand, by batch."""
        found = {}
        for name in _names(spark, f"{self.path}/_versions"):
            if name.isdigit():
                version = json.loads(_read(spark, f"{self.path}/_versions/{name}"))
                self.buckets = version["buckets"]
                found[version["batch"]] = [Run(r["place"], r["level"], tuple(r["buckets"])) for r in version["runs"]]
        return found

    def _save(self, spark: SparkSession, batch_id: int, runs: list[Run]) -> None:
        version = {"batch": batch_id, "buckets": self.buckets, "runs": [asdict(r) for r in runs]}
        _replace(spark, f"{self.path}/_versions/{batch_id % self.kept}", json.dumps(version))


def _file(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as its own type."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, where = _file(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(where)] if fs.exists(where) else []


def _read(spark: SparkSession, path: str) -> str:
    fs, where = _file(spark, path)
    stream = fs.open(where)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _replace(spark: SparkSession, path: str, text: str) -> None:
    """Puts a small file in place in one step, so that readers see the old text or the new one."""
    fs, where = _file(spark, path)
    fs, new = _file(spark, f"{path}.new")
    stream = fs.create(new, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(new, where, options)
