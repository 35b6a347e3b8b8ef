"""Landing a log table for streaming, and running queries to the end.

In production the streaming jobs read a topic (Spark's Kafka source gives
the same envelope columns) or a folder that producers append files to. To
run a stream over a stored log, ``LogReplay`` appends the log to a landing
folder in order-preserving chunks: chunk ``i`` holds, for every partition,
the records between two quantiles of its offsets. Each chunk is one append
job, so the file source sees the chunks arrive in order.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class LogReplay:
    """Appends a table to ``folder`` in ``chunks`` ordered slices.

    ``order`` is the column records arrive in; ``group`` (optional) a
    column with independent orders, such as a log's partition. A record at
    a bound belongs to the later chunk: with two chunks the first one holds
    what lies below the median. Chunk bounds are approximate quantiles of ``order`` per group; computing them
    reads one small row per group.
    """

    def __init__(
        self,
        source: DataFrame,
        folder: str,
        chunks: int,
        order: str = "offset",
        group: str | None = "partition",
    ) -> None:
        self.source = source
        self.folder = folder
        self.chunks = chunks
        self.order = order
        self.group = group
        self._chunk: Column | None = None

    def chunk_column(self) -> Column:
        if self._chunk is not None:
            return self._chunk
        if self.chunks <= 1:
            self._chunk = F.lit(0)
            return self._chunk
        qs = [i / self.chunks for i in range(1, self.chunks)]
        found = [F.percentile_approx(self.order, qs, 1_000_000).alias("b"), F.count(self.order).alias("n")]

        def limits(row: Row) -> Column:
            # The value found is the last one below the cut if the cut falls between two records.
            return F.array(*[F.lit(v + (row["n"] * i % self.chunks == 0)) for i, v in enumerate(row["b"] or [], 1)])

        if self.group is None:
            bounds = limits(self.source.agg(*found).first())
        else:
            rows = self.source.groupBy(self.group).agg(*found).collect()
            pairs = [x for r in rows for x in (F.lit(r[self.group]), limits(r))]
            bounds = F.element_at(F.create_map(*pairs), F.col(self.group))
        self._chunk = F.size(F.filter(bounds, lambda b: F.col(self.order) >= b))
        return self._chunk

    def land(self, chunk: int) -> None:
        """Appends chunk ``chunk`` (0-based) to the landing folder."""
        part = self.source.filter(self.chunk_column() == F.lit(chunk))
        part.write.mode("append").parquet(self.folder)

    def arrivals(self) -> Iterator[DataFrame]:
        """Lands one chunk after the other, each time giving the stream to run to its end."""
        for chunk in range(self.chunks):
            self.land(chunk)
            yield self.stream(self.source.sparkSession)

    def stream(self, spark: SparkSession, files_per_batch: int | None = None) -> DataFrame:
        """The landing folder as a streaming DataFrame with the source schema.

        Without ``files_per_batch`` each run takes everything that arrived
        since the last one as one micro-batch. The files of one arrival are
        not ordered among themselves, so order-sensitive jobs should not
        split an arrival across batches.
        """
        reader = spark.readStream.schema(self.source.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.folder)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Runs a query over everything available now, then stops.

    Restarting with the same checkpoint continues after the last committed
    micro-batch: only input that arrived since is processed. A failed query
    is returned too; its ``exception()`` tells why.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        pass
    return query


def run_together(jobs: list[tuple[DataStreamWriter, str]]) -> list[StreamingQuery]:
    """Starts several queries over what is available now and waits for all.

    Each ``(writer, checkpoint)`` pair runs as its own query, concurrently
    with the others, so jobs reading the same arrival share the wait.
    """
    queries = [w.option("checkpointLocation", ck).trigger(availableNow=True).start() for w, ck in jobs]
    for q in queries:
        try:
            q.awaitTermination()
        except StreamingQueryException:
            pass
    return queries


def raise_failures(queries: list[StreamingQuery]) -> None:
    """Raises the first failure among finished queries."""
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
