"""Word count: a running count of every lower-cased token of a text log.

The job decodes each line as UTF-8, lower-cases it, splits it into tokens
(see ``logfold.functions.tokens``) and counts tokens per word over the
whole log. Records with a null value cannot be processed and go to a
rejects table instead of failing the job. Keys and partitions play no part
in the counts, so any record order gives the same table.

Plan: scan (value, partition, offset) -> project/generate -> partial
count per task -> one shuffle by word -> final count. A word that is a few
percent of all tokens costs one partial row per task. Changelogs, whose
running counts depend on order, use the bucketed running aggregate so that
no task holds all occurrences of a common word.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logfold.functions import decode_utf8, long_to_be8, lower_text, tokens, utf8_bytes
from logfold.operators.records import BadRecordError, flat_map_values, map_values, split_rejects
from logfold.operators.scan import Running, running_aggregate
from logfold.operators.sketches import approx_distinct, heavy_hitters
from logfold.plans.common import start, text_log, text_stream, topic_configs, topic_setting
from logfold.sources import assign_log_positions, read_count_log, read_log, read_log_table, write_log
from logfold.streaming import SEED, KeyedTable, LogReplay, discard, raise_failures, run_together
from logfold.streaming.changelog import RunningChangelog, RunningTotals
from logfold.streaming.stopping import stream_or_stop

logger = logging.getLogger(__name__)

ORDER = ["partition", "offset", "pos"]


# --- building blocks -------------------------------------------------------

def lowered(log: DataFrame) -> DataFrame:
    """Records with their value decoded and lower-cased (null stays null)."""
    return map_values(log.select("partition", "offset", "key", "value"), lower_text(decode_utf8(F.col("value"))))


def line_rejects(log: DataFrame) -> DataFrame:
    """Records the word count cannot process: a null value."""
    _, bad = split_rejects(
        log.select("partition", "offset", "key", "value"),
        F.when(F.col("value").isNull(), F.lit("null_value")),
    )
    return bad.select("partition", "offset", "key", "reason")


def word_tokens(log: DataFrame) -> DataFrame:
    """One row per token: partition, offset, pos and word, in line order."""
    lines = lowered(log.filter(F.col("value").isNotNull())).select("partition", "offset", "value")
    return flat_map_values(lines, tokens(F.col("value")), name="word").select(*ORDER, "word")


def count_words(toks: DataFrame) -> DataFrame:
    """The word count table: word and n, its occurrences."""
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_changelog(toks: DataFrame) -> DataFrame:
    """One row per occurrence with the word's count after it.

    Occurrences are taken in (partition, offset, pos) order.
    """
    return running_aggregate(toks, ["word"], ORDER, {"n": Running("count")}).select(*ORDER, "word", "n")


def windowed_word_counts(log: DataFrame, width: str = "1 hour") -> DataFrame:
    """Word counts per tumbling window of record timestamp.

    Same tokens as the word count; windows are aligned to the epoch. One
    partial count per (window, word) per task, then one shuffle, so a
    common word in a busy hour is no hot task.
    """
    lines = log.filter(F.col("value").isNotNull()).select(
        "timestamp", lower_text(decode_utf8(F.col("value"))).alias("value")
    )
    toks = flat_map_values(lines, tokens(F.col("value")), name="word")
    counts = toks.groupBy(F.window("timestamp", width).alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n")


def counts_as_log(counts: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Counts as log records: the word as UTF-8 key, n as an 8-byte big-endian value."""
    rec = counts.select(utf8_bytes(F.col("word")).alias("key"), long_to_be8(F.col("n")).alias("value"))
    return assign_log_positions(rec, topic, partitions)


# --- the job -----------------------------------------------------------------

def word_count_job(log: DataFrame, out: str, changelog: bool = False) -> dict[str, str]:
    """Writes the rejects and the count table (and optionally the changelog)."""
    paths = {"rejects": f"{out}/rejects", "counts": f"{out}/counts"}
    line_rejects(log).write.parquet(paths["rejects"])
    toks = word_tokens(log)
    if changelog:
        paths["changelog"] = f"{out}/changelog"
        word_changelog(toks).write.parquet(paths["changelog"])
        spark = log.sparkSession
        # The final table is the newest count per word of the changelog.
        cl = spark.read.parquet(paths["changelog"])
        cl.groupBy("word").agg(F.max("n").alias("n")).write.parquet(paths["counts"])
    else:
        count_words(toks).write.parquet(paths["counts"])
    return paths


# --- streaming ---------------------------------------------------------------

def stream_word_counts(log: DataFrame, out: str, as_log: Callable[[DataFrame], DataFrame] | None = None) -> dict[str, str]:
    """Counts what the streaming DataFrame ``log`` has available, then stops.

    A further call with the same ``out`` continues from its checkpoint. Each
    micro-batch's updated counts go to an exactly-once table and, turned into
    records by ``as_log``, to the log ``out/log``; rejects go to a file sink.
    """
    paths = {k: f"{out}/{k}" for k in ("counts", "rejects", "checkpoint", "log")}
    sink = KeyedTable(paths["counts"], "word", as_log=as_log, log=paths["log"])
    raise_failures(run_together([
        (count_words(word_tokens(log)).writeStream.outputMode("update").foreachBatch(sink), f"{paths['checkpoint']}/counts"),
        (line_rejects(log).writeStream.format("parquet").option("path", paths["rejects"]), f"{paths['checkpoint']}/rejects"),
    ]))
    return paths


def running_counts(path: str) -> RunningTotals:
    """Counts of streamed words kept in the table ``path``, which may start from counts made elsewhere."""
    return RunningTotals(KeyedTable(path, "word"), {"n": "sum"})


def counted_once(log: DataFrame) -> DataFrame:
    """The words of a log, each as a count of one."""
    return word_tokens(log).select("word", F.lit(1).cast("long").alias("n"))


def final_counts(spark: SparkSession, path: str) -> DataFrame:
    return KeyedTable(path, "word").read(spark, count_words_schema())


def count_words_schema() -> StructType:
    return StructType([StructField("word", StringType()), StructField("n", LongType(), False)])


# --- named queries -------------------------------------------------------------

def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final word count table (word, n) over the whole text log."""
    out = start(spark, "word_count")
    paths = word_count_job(text_log(spark, data_dir), out)
    return spark.read.parquet(paths["counts"])


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the word count: (partition, offset, pos, word, n)."""
    out = start(spark, "word_count_changelog")
    paths = word_count_job(text_log(spark, data_dir), out, changelog=True)
    return spark.read.parquet(paths["changelog"])


def text_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text records the word count cannot process, with a reason."""
    out = start(spark, "text_line_rejects")
    line_rejects(text_log(spark, data_dir)).write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def read_text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text log as (partition, offset, timestamp, key, value) strings."""
    start(spark, "read_log")
    return read_log(text_log(spark, data_dir))


def map_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text record with its value lower-cased, key and position kept."""
    start(spark, "map_values")
    return lowered(text_log(spark, data_dir)).select("partition", "offset", "key", "value")


def flat_map_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of each text line: (partition, offset, pos, word)."""
    start(spark, "flat_map_values")
    return word_tokens(text_log(spark, data_dir))


def write_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the count table as a log of (UTF-8 word, 8-byte count) records."""
    out = start(spark, "write_counts")
    paths = word_count_job(text_log(spark, data_dir), out)
    counts = spark.read.parquet(paths["counts"])
    write_log(counts_as_log(counts, "word-tally", 2), f"{out}/word-tally")
    return read_log_table(spark, f"{out}/word-tally").select("key", "value")


def read_word_count_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the counts to the word-tally log, then scans it back by its declared format."""
    out = start(spark, "read_results_counts")
    configs = topic_configs(spark, data_dir)
    partitions = int(topic_setting(configs, "word-tally", "partitions"))
    value_format = topic_setting(configs, "word-tally", "value_format")
    paths = word_count_job(text_log(spark, data_dir), out)
    counts = spark.read.parquet(paths["counts"])
    write_log(counts_as_log(counts, "word-tally", partitions), f"{out}/word-tally")
    return read_count_log(read_log_table(spark, f"{out}/word-tally"), value_format)


def word_count_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per hour of record timestamp: (window_start, window_end, word, n)."""
    out = start(spark, "word_count_by_window")
    windowed_word_counts(text_log(spark, data_dir)).write.parquet(f"{out}/hourly")
    return spark.read.parquet(f"{out}/hourly")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct tokens."""
    start(spark, "approx_distinct_words")
    return approx_distinct(word_tokens(text_log(spark, data_dir)), "word", 0.01, "distinct_words")


def heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with at least 0.1% of all occurrences, counts within 0.01% of the total."""
    start(spark, "heavy_hitter_words")
    return heavy_hitters(word_tokens(text_log(spark, data_dir)), "word", 0.001, 0.0001, "n_est")


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming word count over the text log; final table."""
    out = start(spark, "word_count_stream")
    return final_counts(spark, stream_word_counts(text_stream(spark, data_dir), out)["counts"])


def word_count_resume(spark: SparkSession, data_dir: str, chunks: int = 2) -> DataFrame:
    """Run 1 counts each partition's offsets below its median; run 2 resumes on the rest."""
    out = start(spark, "word_count_resume")
    for arrived in LogReplay(text_log(spark, data_dir), f"{out}/landing", chunks).arrivals():
        paths = stream_word_counts(arrived, out)
    return final_counts(spark, paths["counts"])


def word_count_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the streaming word count, then reads its saved per-word state."""
    out = start(spark, "word_count_state")
    paths = stream_word_counts(text_stream(spark, data_dir), out)
    state = spark.read.format("statestore").load(f"{paths['checkpoint']}/counts")
    return state.select(F.col("key.word").alias("word"), F.col("value.count").alias("n"))


def word_count_changelog_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """Per-occurrence word count updates from a streaming run."""
    out = start(spark, "word_count_changelog_stream")
    replay = LogReplay(text_log(spark, data_dir), f"{out}/landing", chunks)
    ck = f"{out}/checkpoint"
    changelog = RunningChangelog(f"{out}/changelog", f"{ck}/totals", "word", ORDER, {"n": "sum"})
    for i in range(chunks):
        replay.land(i)
        src = replay.stream(spark)
        raise_failures(run_together([
            (
                word_tokens(src).withColumn("n", F.lit(1).cast("long")).writeStream.foreachBatch(changelog), f"{ck}/changelog",
            ),
            (
                line_rejects(src).writeStream.format("parquet").option("path", f"{out}/rejects"), f"{ck}/rejects",
            ),
        ]))
    return spark.read.parquet(changelog.changes.path).drop("batch_id")


def word_count_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts carry on after the running state is lost and rebuilt from the saved changelog.

    Run 1 streams each partition's records below its median offset and
    publishes every update (word, n) to a changelog. Its checkpoint, which
    holds the state, is deleted. The newest n per word of the changelog
    becomes the state that run 2 starts from; run 3 resumes it.
    """
    out = start(spark, "word_count_restore")
    log = text_log(spark, data_dir)
    earlier, later = (LogReplay(log, f"{out}/{name}", chunks) for name, chunks in (("earlier", 2), ("later", 4)))
    earlier.land(0)
    first = stream_word_counts(earlier.stream(spark), f"{out}/first", as_log=lambda counts: counts)
    discard(spark, first["checkpoint"])
    restored = f"{out}/checkpoint/counts"
    restore_counts(spark.read.parquet(first["log"]), restored)
    for chunk in (2, 3):
        later.land(chunk)
        follow_restored(later.stream(spark), restored, f"{out}/checkpoint/words")
    return final_counts(spark, restored)


def restore_counts(changelog: DataFrame, path: str) -> None:
    """Makes the newest count per word of a changelog (word, n, offset) the state of ``running_counts(path)``."""
    newest = changelog.groupBy("word").agg(F.max_by("n", "offset").alias("n"))
    KeyedTable(path, "word")(newest, SEED)


def follow_restored(log: DataFrame, path: str, checkpoint: str) -> None:
    """Adds what the streaming DataFrame ``log`` has available to restored counts, then stops."""
    raise_failures(run_together([(counted_once(log).writeStream.foreachBatch(running_counts(path)), checkpoint)]))


def word_count_stop_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """A streaming word count that stops at the first bad record and goes on once all bad ones may be passed over."""
    out = start(spark, "word_count_stop_resume")
    counts = running_counts(f"{out}/checkpoint/counts")
    update = lambda batch, batch_id: counts(counted_once(batch), batch_id)
    run = partial(stream_or_stop, text_stream(spark, data_dir), update, line_rejects, f"{out}/checkpoint/lines")
    try:
        run()
    except BadRecordError as stopped:
        logger.warning("word count stopped at %s", stopped)
        run(skip=line_rejects(text_log(spark, data_dir)))
    return final_counts(spark, counts.table.path)


# Text records with a null value.
TEXT_LINE_REJECTS_SQL = """
SELECT "partition", "offset", key, 'null_value' AS reason
FROM text_lines
WHERE value IS NULL
"""


# Word counts in DuckDB. Casting bytes to text there escapes every non-ASCII
# byte as \xHH; each escape becomes a space, which is a token boundary just
# as every non-ASCII character (and U+FFFD) is.
WORD_TOKENS_SQL = r"""
WITH lines AS (
  SELECT "partition", "offset",
         lower(regexp_replace(CAST(value AS VARCHAR), '\\x[0-9A-F]{2}', ' ', 'g')) AS v
  FROM text_lines WHERE value IS NOT NULL),
arrays AS (
  SELECT "partition", "offset",
         CASE WHEN v = '' THEN ['']
              ELSE regexp_split_to_array(regexp_replace(v, '[^a-z0-9_]+$', ''), '[^a-z0-9_]+') END AS words
  FROM lines WHERE v = '' OR regexp_matches(v, '[a-z0-9_]'))
SELECT "partition", "offset", CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos, unnest(words) AS word
FROM arrays
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM ({WORD_TOKENS_SQL}) GROUP BY word
"""

# Every update of the word counts, occurrences taken in (partition, offset, pos) order.
WORD_COUNT_CHANGELOG_SQL = f"""
SELECT "partition", "offset", pos, word,
       row_number() OVER (PARTITION BY word ORDER BY "partition", "offset", pos) AS n
FROM ({WORD_TOKENS_SQL})
"""

# The count table as published records: UTF-8 word, 8-byte big-endian count.
WRITE_COUNTS_SQL = f"""
SELECT encode(word) AS key, from_hex(lpad(to_hex(n), 16, '0')) AS value FROM ({WORD_COUNT_SQL})
"""

# Word counts per hour of record timestamp, hours aligned to the epoch.
HOURLY_WORD_COUNT_SQL = r"""
WITH lines AS (
  SELECT "timestamp",
         lower(regexp_replace(CAST(value AS VARCHAR), '\\x[0-9A-F]{2}', ' ', 'g')) AS v
  FROM text_lines WHERE value IS NOT NULL),
words AS (
  SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS window_start,
         unnest(CASE WHEN v = '' THEN ['']
                     ELSE regexp_split_to_array(regexp_replace(v, '[^a-z0-9_]+$', ''), '[^a-z0-9_]+') END) AS word
  FROM lines WHERE v = '' OR regexp_matches(v, '[a-z0-9_]'))
SELECT window_start, window_start + INTERVAL 1 hour AS window_end, word, count(*) AS n
FROM words GROUP BY window_start, word
"""
