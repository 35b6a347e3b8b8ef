"""Favourite colour: how many users currently choose each colour.

Each record's value is ``user,colour``; a user changes their choice by
sending a new record, so counts can fall as well as rise, and a colour
left by everyone stays at 0. Values are decoded as UTF-8 and split at
every comma without trimming or unquoting (trailing empty fields
dropped); user and colour are lower-cased. A null value, or a comma with
fewer than two fields, is a bad record and goes to the rejects table; a
value with no comma is simply dropped.

Final-table plan (no sort of the log): reduce to the newest position per
``(user, colour)`` with a partial aggregate, pick each user's newest pair,
count per colour, and keep every named colour with a left join on the
distinct colours (both sides are already partitioned by colour). A user
who sends a large share of all records is reduced per task before any
shuffle. Changelogs use bucketed running aggregates for the user's
previous colour and for the running count of each colour, since a handful
of colours receive every update.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from logfold.functions import decode_utf8, long_to_be8, parse_choice, utf8_bytes
from logfold.operators.keyed import compact_log
from logfold.operators.records import filter_records
from logfold.operators.regroup import count_table_groups, regroup_table
from logfold.operators.scan import Running, running_aggregate
from logfold.operators.sketches import approx_distinct_by
from logfold.plans.common import choice_log, choice_stream, start
from logfold.sources import assign_log_positions, read_log_table, write_log
from logfold.streaming import KeyedTable, LogReplay, raise_failures, run_together
from logfold.streaming.changelog import RegroupChangelog, RunningChangelog, RunningTotals, kept

ORDER = ("partition", "offset")


# --- building blocks -------------------------------------------------------

def parsed_choices(log: DataFrame) -> DataFrame:
    v = decode_utf8(F.col("value"))
    p = parse_choice(v)
    return log.select(
        "partition", "offset", "timestamp", "key", F.col("value").alias("raw"), v.alias("value"),
        p["valid"].alias("valid"), p["user"].alias("user"), p["colour"].alias("colour"), p["reason"].alias("reason"),
    )


def choice_rejects(log: DataFrame) -> DataFrame:
    """Bad choice records: offset, value as stored and reason."""
    return parsed_choices(log).filter(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("raw").alias("value"), "reason"
    )


def valid_choices(log: DataFrame) -> DataFrame:
    """Valid choices: partition, offset, user, colour and the decoded value."""
    return parsed_choices(log).filter("valid").select("partition", "offset", "user", "colour", "value")


def user_colour_pairs(valid: DataFrame) -> DataFrame:
    """Newest position of every (user, colour) pair."""
    return valid.groupBy("user", "colour").agg(F.max(F.struct(*ORDER)).alias("pos"))


def user_table(pairs: DataFrame) -> DataFrame:
    """Each user's current colour: the colour of their newest valid record."""
    return pairs.groupBy("user").agg(F.max_by("colour", "pos").alias("colour"))


def colour_counts(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Users per colour, every colour ever named included (0 when nobody holds it)."""
    colours = pairs.select("colour").distinct()
    held = users.groupBy("colour").agg(F.count(F.lit(1)).alias("n"))
    return colours.join(held, "colour", "left").select("colour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def colour_deltas(valid: DataFrame) -> DataFrame:
    """Retraction and addition rows: (partition, offset, step, colour, delta)."""
    return regroup_table(valid, "user", "colour", ORDER)


def colour_changelog(deltas: DataFrame) -> DataFrame:
    """The count of the touched colour after each retraction or addition."""
    run = running_aggregate(deltas, ["colour"], ["partition", "offset", "step"], {"n": Running("sum", "delta")})
    return run.select("offset", "step", "colour", F.col("n").cast("bigint").alias("n"))


def colour_churn(valid: DataFrame) -> DataFrame:
    """Per colour: users who joined it, users who left it, choices that kept it, and n.

    A choice whose colour differs from the user's previous one (or is the
    user's first) joins the new colour and, when there was one, leaves the
    old; a choice repeating the current colour is kept. ``n = joined -
    left`` is the colour's current count, so the table explains how each
    count got where it is. The previous colour comes from the bucketed
    running aggregate and the per-colour sums have a partial step, so
    neither a busy user nor a popular colour makes a hot task.
    """
    prev = running_aggregate(
        valid.select("user", "colour", *ORDER), ["user"], list(ORDER), {"_prev": Running("previous", "colour")}
    )
    moved = (F.col("_prev").isNull() | (F.col("_prev") != F.col("colour"))).cast("long")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = F.filter(
        F.array(
            F.struct(F.col("colour").alias("colour"), moved.alias("joined"), zero.alias("left"), (one - moved).alias("kept")),
            F.struct(F.col("_prev").alias("colour"), zero.alias("joined"), moved.alias("left"), zero.alias("kept")),
        ),
        lambda r: r["colour"].isNotNull() & ((r["joined"] + r["left"] + r["kept"]) > 0),
    )
    churn = prev.select(F.inline(rows)).groupBy("colour").agg(
        F.sum("joined").alias("joined"), F.sum("left").alias("left"), F.sum("kept").alias("kept")
    )
    return churn.select("colour", "joined", "left", "kept", (F.col("joined") - F.col("left")).alias("n"))


def counts_as_log(counts: DataFrame, topic: str, partitions: int) -> DataFrame:
    rec = counts.select(utf8_bytes(F.col("colour")).alias("key"), long_to_be8(F.col("n")).alias("value"))
    return assign_log_positions(rec, topic, partitions)


def users_as_log(users: DataFrame, topic: str, partitions: int) -> DataFrame:
    """The user table as log records: user and colour as UTF-8."""
    rec = users.select(utf8_bytes(F.col("user")).alias("key"), utf8_bytes(F.col("colour")).alias("value"))
    return assign_log_positions(rec, topic, partitions)


def user_keyed_log(valid: DataFrame) -> DataFrame:
    """Valid choices re-keyed by user, value the colour, with their order columns."""
    return valid.select(
        "partition", "offset", utf8_bytes(F.col("user")).alias("key"), utf8_bytes(F.col("colour")).alias("value")
    )


# --- the job -----------------------------------------------------------------

def favourite_colour_job(log: DataFrame, out: str) -> dict[str, str]:
    """Writes the rejects, the user table and the colour count table."""
    spark = log.sparkSession
    paths = {k: f"{out}/{k}" for k in ("rejects", "pairs", "users", "counts")}
    choice_rejects(log).write.parquet(paths["rejects"])
    user_colour_pairs(valid_choices(log)).write.parquet(paths["pairs"])
    pairs = spark.read.parquet(paths["pairs"])
    user_table(pairs).write.parquet(paths["users"])
    colour_counts(pairs, spark.read.parquet(paths["users"])).write.parquet(paths["counts"])
    return paths


COUNTS = StructType([StructField("colour", StringType()), StructField("n", LongType())])
#: Each user's current colour, the position of the record that chose it, and the colour before the last update.
USERS = StructType(
    [
        StructField("user", StringType()),
        StructField("colour", StringType()),
        StructField("pos", StructType([StructField("partition", IntegerType()), StructField("offset", LongType())])),
        StructField("previous", StringType()),
    ]
)


class ColourTables:
    """``foreachBatch`` function that keeps the user table and the colour counts current.

    A batch is reduced to the newest position per (user, colour), so a user
    with most of its records costs one row per colour and task. Of the stored
    users only the buckets that the batch's users fall in are read. Users
    whose colour is newer than the stored one are moved, and each colour
    named or left gets its new count. Everything derives from the tables as
    they stood after the batch before, so a batch that runs again gives the same.
    """

    def __init__(self, users: KeyedTable, counts: KeyedTable) -> None:
        self.users, self.counts = users, RunningTotals(counts, {"n": "sum"})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with kept(user_colour_pairs(batch)) as pairs:
            newest = pairs.groupBy("user").agg(F.max_by("colour", "pos").alias("colour"), F.max("pos").alias("pos"))
            stored = self.users.read(spark, USERS, batch_id - 1, keys=pairs)
            stored = stored.select("user", F.col("colour").alias("previous"), F.col("pos").alias("stored"))
            moved = newest.join(stored, "user", "left").filter("stored IS NULL OR pos > stored").select(*USERS.names)
            moved = self.users.update(moved, batch_id)
            rows = F.array(
                F.struct("colour", F.lit(1).alias("delta")), F.struct(F.col("previous").alias("colour"), F.lit(-1).alias("delta"))
            )
            deltas = moved.select(F.inline(rows)).filter("colour IS NOT NULL").unionByName(pairs.select("colour", F.lit(0).alias("delta")))
            self.counts(count_table_groups(deltas, "colour"), batch_id)


def stream_colour_counts(
    log: DataFrame,
    out: str,
    users_as_log: Callable[[DataFrame], DataFrame] | None = None,
    counts_as_log: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[str, str]:
    """Follows the streaming DataFrame ``log`` to what is available now, then stops.

    A further call with the same ``out`` continues where the last one ended.
    Both tables are the job's state too and lie with its checkpoint. With
    ``users_as_log`` and ``counts_as_log`` each batch's updated rows are also
    appended as records to ``out/users-log`` and ``out/counts-log``.
    """
    paths = {k: f"{out}/{k}" for k in ("rejects", "checkpoint", "users-log", "counts-log")}
    paths |= {k: f"{out}/checkpoint/tables/{k}" for k in ("users", "counts")}
    tables = ColourTables(
        KeyedTable(paths["users"], "user", as_log=users_as_log, log=paths["users-log"]),
        KeyedTable(paths["counts"], "colour", as_log=counts_as_log, log=paths["counts-log"]),
    )
    raise_failures(run_together([
        (valid_choices(log).writeStream.foreachBatch(tables), f"{paths['checkpoint']}/counts"),
        (choice_rejects(log).writeStream.format("parquet").option("path", paths["rejects"]), f"{paths['checkpoint']}/rejects"),
    ]))
    return paths


def final_counts(spark: SparkSession, path: str) -> DataFrame:
    return KeyedTable(path, "colour").read(spark, COUNTS)


# --- named queries -------------------------------------------------------------

def favourite_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users currently holding each colour, zero rows included."""
    out = start(spark, "favourite_colour")
    return spark.read.parquet(favourite_colour_job(choice_log(spark, data_dir), out)["counts"])


def favourite_colour_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current colour."""
    out = start(spark, "favourite_colour_user_table")
    return spark.read.parquet(favourite_colour_job(choice_log(spark, data_dir), out)["users"])


def colour_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choice records that cannot be parsed: (offset, value, reason)."""
    out = start(spark, "colour_rejects")
    choice_rejects(choice_log(spark, data_dir)).write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects").select("offset", "value", "reason")


def favourite_colour_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the colour counts: (offset, step, colour, n)."""
    out = start(spark, "favourite_colour_changelog")
    log = choice_log(spark, data_dir)
    choice_rejects(log).write.parquet(f"{out}/rejects")
    colour_changelog(colour_deltas(valid_choices(log))).write.parquet(f"{out}/changelog")
    return spark.read.parquet(f"{out}/changelog")


def regroup_colour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retraction and addition rows of the user table: (offset, step, colour, delta)."""
    start(spark, "regroup_table")
    return colour_deltas(valid_choices(choice_log(spark, data_dir))).select("offset", "step", "colour", "delta")


def filter_choice_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choice records whose value contains a comma, as stored."""
    start(spark, "filter_records")
    log = choice_log(spark, data_dir)
    return filter_records(log, decode_utf8(F.col("value")).contains(",")).select(
        "key", "value", "partition", "offset", "timestamp"
    )


def select_choice_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid choices re-keyed by lower-cased user, value unchanged."""
    start(spark, "select_key")
    return valid_choices(choice_log(spark, data_dir)).select(
        "partition", "offset", F.col("user").alias("key"), "value"
    )


def write_user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persists the user-keyed choice log and reads it back."""
    out = start(spark, "write_log")
    log = choice_log(spark, data_dir)
    choice_rejects(log).write.parquet(f"{out}/rejects")
    write_log(user_keyed_log(valid_choices(log)), f"{out}/user-colour")
    return spark.read.parquet(f"{out}/user-colour").select("partition", "offset", "key", "value")


def compact_user_colour_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the user-keyed log, then compacts it to each user's newest choice."""
    out = start(spark, "compact_user_colour_log")
    write_log(user_keyed_log(valid_choices(choice_log(spark, data_dir))), f"{out}/user-colour")
    written = spark.read.parquet(f"{out}/user-colour")
    write_log(compact_log(written), f"{out}/user-colour-compacted")
    return spark.read.parquet(f"{out}/user-colour-compacted").select("partition", "offset", "key", "value")


def favourite_colour_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the colour counts as (UTF-8 colour, 8-byte count) records."""
    out = start(spark, "favourite_colour_published")
    paths = favourite_colour_job(choice_log(spark, data_dir), out)
    write_log(counts_as_log(spark.read.parquet(paths["counts"]), "colour-tally", 1), f"{out}/colour-tally")
    return read_log_table(spark, f"{out}/colour-tally").select("key", "value")


def colour_churn_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per colour, users who joined and left it over the log: (colour, joined, left, kept, n)."""
    out = start(spark, "colour_churn")
    colour_churn(valid_choices(choice_log(spark, data_dir))).write.parquet(f"{out}/churn")
    return spark.read.parquet(f"{out}/churn")


def approx_users_per_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct users that ever chose each colour."""
    start(spark, "approx_users_per_colour")
    return approx_distinct_by(valid_choices(choice_log(spark, data_dir)), "colour", "user", 0.01, "users")


def favourite_colour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming favourite colour over the choice log; final table."""
    out = start(spark, "favourite_colour_stream")
    return final_counts(spark, stream_colour_counts(choice_stream(spark, data_dir), out)["counts"])


def favourite_colour_resume(spark: SparkSession, data_dir: str, chunks: int = 2) -> DataFrame:
    """Run 1 takes offsets below the median; run 2 resumes from its saved state."""
    out = start(spark, "favourite_colour_resume")
    for arrived in LogReplay(choice_log(spark, data_dir), f"{out}/landing", chunks).arrivals():
        paths = stream_colour_counts(arrived, out)
    return final_counts(spark, paths["counts"])


def _stream_moves(spark: SparkSession, data_dir: str, out: str, chunks: int, counts: RunningChangelog | None = None) -> RegroupChangelog:
    """Streams the choices to their end; ``counts`` also gets every move between colours."""
    moves = RegroupChangelog(f"{out}/moves", f"{out}/checkpoint/users", "user", "colour", list(ORDER), then=counts)
    for src in LogReplay(choice_log(spark, data_dir), f"{out}/landing", chunks).arrivals():
        raise_failures(run_together([
            (valid_choices(src).writeStream.foreachBatch(moves), f"{out}/checkpoint/moves"),
            (choice_rejects(src).writeStream.format("parquet").option("path", f"{out}/rejects"), f"{out}/checkpoint/rejects"),
        ]))
    return moves


def favourite_colour_changelog_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """Per-record colour count updates from a streaming run."""
    out = start(spark, "favourite_colour_changelog_stream")
    counts = RunningChangelog(f"{out}/counts", f"{out}/checkpoint/totals", "colour", [*ORDER, "step"], {"delta": "sum"})
    _stream_moves(spark, data_dir, out, chunks, counts)
    return spark.read.parquet(counts.changes.path).select("offset", "step", "colour", F.col("delta").cast("bigint").alias("n"))


def regroup_table_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """Retraction and addition rows from a streaming run that continues each user's colour."""
    moves = _stream_moves(spark, data_dir, start(spark, "regroup_table_stream"), chunks)
    return spark.read.parquet(moves.deltas.path).select("offset", "step", "colour", "delta")


# Choice records whose value holds a comma.
FILTER_RECORDS_SQL = """
SELECT key, value, "partition", "offset", "timestamp"
FROM colour_choices
WHERE value IS NOT NULL AND position(',' IN CAST(value AS VARCHAR)) > 0
"""


# Choice records in DuckDB. A value that is not valid UTF-8 is read from
# DuckDB's escaped text, each non-ASCII byte becoming U+FFFD; this equals
# the job's repair when the invalid value's other characters are ASCII.
CHOICES_SQL = r"""
WITH decoded AS (
  SELECT "partition", "offset", value AS raw,
         coalesce(try(decode(value)),
                  replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�'::VARCHAR, 'g'),
                          '\x5C', '\')) AS v
  FROM colour_choices)
SELECT "partition", "offset", raw, v,
       coalesce(position(',' IN v) > 0 AND regexp_matches(v, '^[^,]*,+[^,]'), false) AS valid,
       lower(split_part(v, ',', 1)) AS "user", lower(split_part(v, ',', 2)) AS colour,
       CASE WHEN v IS NULL THEN 'null_value'
            WHEN position(',' IN v) > 0 AND NOT regexp_matches(v, '^[^,]*,+[^,]') THEN 'missing_field' END AS reason
FROM decoded
"""

USER_TABLE_SQL = f"""
SELECT "user", colour FROM (
  SELECT "user", colour, row_number() OVER (PARTITION BY "user" ORDER BY "partition" DESC, "offset" DESC) AS rn
  FROM ({CHOICES_SQL}) WHERE valid)
WHERE rn = 1
"""

FAVOURITE_COLOUR_SQL = f"""
SELECT c.colour, CAST(coalesce(h.n, 0) AS BIGINT) AS n
FROM (SELECT DISTINCT colour FROM ({CHOICES_SQL}) WHERE valid) c
LEFT JOIN (SELECT colour, count(*) AS n FROM ({USER_TABLE_SQL}) GROUP BY colour) h USING (colour)
"""

COLOUR_DELTAS_SQL = f"""
WITH u AS (
  SELECT "partition", "offset", colour,
         lag(colour) OVER (PARTITION BY "user" ORDER BY "partition", "offset") AS prev
  FROM ({CHOICES_SQL}) WHERE valid)
SELECT "partition", "offset", 0 AS step, prev AS colour, -1 AS delta FROM u WHERE prev IS NOT NULL
UNION ALL
SELECT "partition", "offset", 1, colour, 1 FROM u
"""

REGROUP_TABLE_SQL = f"""
SELECT "offset", CAST(step AS INTEGER) AS step, colour, CAST(delta AS INTEGER) AS delta FROM ({COLOUR_DELTAS_SQL})
"""

FAVOURITE_COLOUR_CHANGELOG_SQL = f"""
SELECT "offset", CAST(step AS INTEGER) AS step, colour,
       CAST(sum(delta) OVER (PARTITION BY colour ORDER BY "partition", "offset", step ROWS UNBOUNDED PRECEDING) AS BIGINT) AS n
FROM ({COLOUR_DELTAS_SQL})
"""

COLOUR_CHURN_SQL = f"""
WITH u AS (
  SELECT colour, lag(colour) OVER (PARTITION BY "user" ORDER BY "partition", "offset") AS prev
  FROM ({CHOICES_SQL}) WHERE valid),
r AS (
  SELECT colour, CASE WHEN prev IS DISTINCT FROM colour THEN 1 ELSE 0 END AS joined, 0 AS "left",
         CASE WHEN prev = colour THEN 1 ELSE 0 END AS kept FROM u
  UNION ALL
  SELECT prev, 0, 1, 0 FROM u WHERE prev IS NOT NULL AND prev <> colour)
SELECT colour, CAST(sum(joined) AS BIGINT) AS joined, CAST(sum("left") AS BIGINT) AS "left",
       CAST(sum(kept) AS BIGINT) AS kept, CAST(sum(joined) - sum("left") AS BIGINT) AS n
FROM r GROUP BY colour
"""

COLOUR_REJECTS_SQL = f"""
SELECT "offset", raw AS value, reason FROM ({CHOICES_SQL}) WHERE reason IS NOT NULL
"""

SELECT_KEY_SQL = f"""
SELECT "partition", "offset", "user" AS key, v AS value FROM ({CHOICES_SQL}) WHERE valid
"""

# The colour counts as published records: UTF-8 colour, 8-byte big-endian count.
FAVOURITE_COLOUR_PUBLISHED_SQL = f"""
SELECT encode(colour) AS key, from_hex(lpad(to_hex(n), 16, '0')) AS value FROM ({FAVOURITE_COLOUR_SQL})
"""

# Valid choices re-keyed by user, value the colour, with their positions.
WRITE_LOG_SQL = f"""
SELECT "partition", "offset", encode("user") AS key, encode(colour) AS value FROM ({CHOICES_SQL}) WHERE valid
"""

COMPACT_USER_COLOUR_LOG_SQL = f"""
SELECT "partition", "offset", key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) AS rn
  FROM ({WRITE_LOG_SQL}))
WHERE rn = 1
"""
