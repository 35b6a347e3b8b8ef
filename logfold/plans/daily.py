"""Daily reports from the three logs: trending words, colour counts and account statements.

Each report first reduces its log to one row per key and day with a partial
aggregate. What follows works on those rows: a word, user, colour or account
has at most one a day, so a window over one of them stays as short as the
calendar, however many records it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.operators.keyed import dedupe_deliveries
from logfold.plans.bank_balance import DEDUPE_DELIVERIES_SQL, TXNS_SQL, parse_outcomes, txn_rejects, typed_txns, with_delivery_ids
from logfold.plans.common import choice_log, start, text_log, txn_log
from logfold.plans.favourite_colour import CHOICES_SQL, choice_rejects, parsed_choices
from logfold.plans.word_count import HOURLY_WORD_COUNT_SQL, windowed_word_counts


def rising_words(counts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` words of each day whose count rose most against the calendar day before.

    ``counts`` has day, word and n. The earliest day has nothing to compare
    with and is left out. Spark keeps only the best ``top`` of each task
    before it ranks a day's words together.
    """
    earliest = counts.agg(F.min("day")).first()[0]
    by_word = Window.partitionBy("word").orderBy("day")
    before = F.when(F.lag("day").over(by_word) == F.date_sub("day", 1), F.lag("n").over(by_word))
    rises = counts.withColumn("n_before", F.coalesce(before, F.lit(0).cast("long")))
    rises = rises.filter((F.col("n") > F.col("n_before")) & (F.col("day") > F.lit(earliest).cast("date")))
    best = Window.partitionBy("day").orderBy(F.desc(F.col("n") - F.col("n_before")), "word")
    return rises.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select("day", "rank", "word", "n", "n_before")


def dated_pairs(log: DataFrame) -> DataFrame:
    """Newest position of every (user, colour) pair of each day."""
    valid = parsed_choices(log).filter("valid").withColumn("day", F.to_date("timestamp"))
    return valid.groupBy("day", "user", "colour").agg(F.max(F.struct("partition", "offset")).alias("pos"))


def daily_colour_counts(pairs: DataFrame) -> DataFrame:
    """How many users held each colour at the end of each day with records.

    A user's colour is that of the newest record dated on or before the day.
    Users who changed colour add to one count and take from another; a count
    then stays until its next change. Colours named so far but held by
    nobody count 0.
    """
    by_user, by_colour = (Window.partitionBy(c).orderBy("day") for c in ("user", "colour"))
    newest = pairs.groupBy("user", "day").agg(F.max(F.struct("pos", "colour")).alias("newest"))
    held = newest.select("user", "day", F.max("newest").over(by_user)["colour"].alias("colour"))
    moved = held.withColumn("previous", F.lag("colour").over(by_user)).filter("previous IS NULL OR previous != colour")
    rows = F.array(F.struct("colour", F.lit(1).alias("delta")), F.struct(F.col("previous").alias("colour"), F.lit(-1).alias("delta")))
    deltas = moved.select("day", F.inline(rows)).filter("colour IS NOT NULL")
    deltas = deltas.unionByName(pairs.select("day", "colour", F.lit(0).alias("delta")))
    changes = deltas.groupBy("day", "colour").agg(F.sum("delta").alias("change"))
    last = pairs.agg(F.max("day")).first()[0]
    until = F.coalesce(F.date_sub(F.lead("day").over(by_colour), 1), F.lit(last).cast("date"))
    counts = changes.select("colour", F.sum("change").over(by_colour).alias("n"), F.sequence("day", until).alias("days"))
    counts = counts.select(F.explode("days").alias("day"), "colour", "n")
    return counts.join(pairs.select("day").distinct(), "day", "left_semi")


def statements(valid: DataFrame) -> DataFrame:
    """Per account and day of transaction time: records, money in and out, and the closing balance.

    A late transaction is booked on its own day, so the order of records does not matter.
    """
    day = F.to_date(F.timestamp_millis("time_ms")).alias("day")
    part = lambda sign: F.sum(F.when(F.col("amount") * sign > 0, F.col("amount")).otherwise(0))
    days = valid.groupBy("account", day).agg(F.count("*").alias("n"), part(1).alias("money_in"), part(-1).alias("money_out"))
    so_far = Window.partitionBy("account").orderBy("day")
    return days.withColumn("closing", F.sum(F.col("money_in") + F.col("money_out")).over(so_far))


# --- named queries -------------------------------------------------------------

def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words of every day that rose most: (day, rank, word, n, n_before)."""
    out = start(spark, "trending_words")
    counts = windowed_word_counts(text_log(spark, data_dir), "1 day")
    counts.select(F.to_date("window_start").alias("day"), "word", "n").write.parquet(f"{out}/daily")
    return rising_words(spark.read.parquet(f"{out}/daily"))


def colour_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per colour at the end of every day: (day, colour, n)."""
    out = start(spark, "colour_counts_daily")
    log = choice_log(spark, data_dir)
    choice_rejects(log).write.parquet(f"{out}/rejects")
    dated_pairs(log).write.parquet(f"{out}/pairs")
    daily_colour_counts(spark.read.parquet(f"{out}/pairs")).write.parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statement of every account, a resent transaction counted once."""
    out = start(spark, "account_statements")
    log = dedupe_deliveries(with_delivery_ids(txn_log(spark, data_dir)))
    parse_outcomes(typed_txns(log)).write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    txn_rejects(parsed).write.parquet(f"{out}/rejects")
    statements(parsed.filter("valid")).write.parquet(f"{out}/statements")
    return spark.read.parquet(f"{out}/statements")


# --- what the reports return, as DuckDB SQL --------------------------------------

TRENDING_WORDS_SQL = f"""
WITH daily AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch(window_start) / 86400) AS INTEGER) AS day, word, sum(n) AS n
  FROM ({HOURLY_WORD_COUNT_SQL}) GROUP BY ALL)
SELECT a.day, row_number() OVER (PARTITION BY a.day ORDER BY a.n - coalesce(b.n, 0) DESC, a.word) AS rank,
       a.word, CAST(a.n AS BIGINT) AS n, CAST(coalesce(b.n, 0) AS BIGINT) AS n_before
FROM daily a LEFT JOIN daily b ON b.word = a.word AND b.day = a.day - 1
WHERE a.n > coalesce(b.n, 0) AND a.day > (SELECT min(day) FROM daily)
QUALIFY rank <= 10
"""

COLOUR_COUNTS_DAILY_SQL = f"""
WITH choices AS (
  SELECT c."user", c.colour, c."partition" AS p, c."offset" AS o,
         DATE '1970-01-01' + CAST(floor(epoch(l."timestamp") / 86400) AS INTEGER) AS day
  FROM ({CHOICES_SQL}) c JOIN colour_choices l USING ("partition", "offset") WHERE c.valid),
so_far AS (SELECT d.day, c.* EXCLUDE (day) FROM (SELECT DISTINCT day FROM choices) d JOIN choices c ON c.day <= d.day),
held AS (
  SELECT day, "user", colour FROM so_far
  QUALIFY row_number() OVER (PARTITION BY day, "user" ORDER BY p DESC, o DESC) = 1)
SELECT day, colour, count("user") AS n
FROM (SELECT DISTINCT day, colour FROM so_far) LEFT JOIN held USING (day, colour) GROUP BY day, colour
"""

ACCOUNT_STATEMENTS_SQL = f"""
WITH days AS (
  SELECT account, DATE '1970-01-01' + CAST(floor(time_ms / 86400000) AS INTEGER) AS day, count(*) AS n,
         CAST(sum(greatest(amount, 0)) AS BIGINT) AS money_in, CAST(sum(least(amount, 0)) AS BIGINT) AS money_out
  FROM ({TXNS_SQL})
  WHERE reason IS NULL AND ("partition", "offset") IN (SELECT ("partition", "offset") FROM ({DEDUPE_DELIVERIES_SQL}))
  GROUP BY ALL)
SELECT *, CAST(sum(money_in + money_out) OVER (PARTITION BY account ORDER BY day) AS BIGINT) AS closing FROM days
"""
