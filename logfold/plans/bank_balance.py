"""Bank balance: count, balance and latest time per account.

The input is a keyed log of JSON transactions ``{"name", "amount",
"time"}``. Records are grouped by their **record key** (the account); the
payload's name is never used for grouping. Records with a null key or
value are skipped; a value that is not one JSON object without repeated
names, lacks an amount, or lacks a strict UTC time string is a bad record
and goes to the rejects table with a reason. Amounts are read leniently
(see ``logfold.functions.parse_txn``) and summed in 64 bits. The latest
time never moves back, so late transactions count without lowering it.

Plan: one scan that parses each payload once and keeps two fields; a
partial aggregate per task (an account holding a tenth of the log costs
one partial row per task); one shuffle by account. The streaming job keeps
the same aggregate as state under a checkpoint and writes every batch's
updated rows to an exactly-once table sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logfold.functions import delivery_id, instant_text, utf8_bytes
from logfold.operators.fold import LOWEST_BALANCE, finish_states, fold_by_key
from logfold.operators.keyed import (
    aggregate_by_key,
    compact_log,
    count_by_key,
    dedupe_deliveries,
    group_by_key,
    latest_by_key,
)
from logfold.operators.scan import Running, running_aggregate
from logfold.plans.common import start, topic_configs, topic_setting, txn_log, txn_stream
from logfold.sources import assign_log_positions, read_json_balance_log, read_json_log, read_log_table, write_log
from logfold.streaming import KeyedTable, LogReplay, raise_failures, run_together
from logfold.streaming.changelog import RunningChangelog
from logfold.streaming.compaction import CompactedLog
from logfold.streaming.state import FirstCopies, RunningFold

ORDER = ["partition", "offset"]

BALANCES = StructType(
    [
        StructField("account", StringType()),
        StructField("n", LongType()),
        StructField("balance", LongType()),
        StructField("time_ms", LongType()),
    ]
)


# --- building blocks -------------------------------------------------------

def typed_txns(log: DataFrame) -> DataFrame:
    """The log with parsed transaction columns (see ``read_json_log``)."""
    return read_json_log(log)


def parse_outcomes(typed: DataFrame) -> DataFrame:
    """One narrow row per present record: what the parse made of it.

    Order columns, account, amount, time_ms, valid and reason. The stored
    key and value are kept only for rejected records, which the rejects
    table shows as they were; for the rest they are null and cost next to
    nothing in Parquet.
    """
    present = F.col("key").isNotNull() & F.col("value").isNotNull()
    rejected = F.col("reason").isNotNull()
    return typed.filter(present).select(
        *ORDER, "account", "amount", "time_ms", "valid", "reason",
        F.when(rejected, F.col("key")).alias("key"), F.when(rejected, F.col("value")).alias("value"),
    )


def txn_rejects(typed: DataFrame) -> DataFrame:
    """Present records that cannot be folded: partition, offset, key, value, reason."""
    present = F.col("key").isNotNull() & F.col("value").isNotNull()
    return typed.filter(present & F.col("reason").isNotNull()).select("partition", "offset", "key", "value", "reason")


def valid_txns(typed: DataFrame) -> DataFrame:
    return typed.filter("valid").select("partition", "offset", "account", "amount", "time_ms")


def balances(valid: DataFrame) -> DataFrame:
    """One row per account: n, balance (64-bit) and time_ms (at least 0)."""
    return aggregate_by_key(valid, "account", F.col("amount"), F.col("time_ms"))


def balance_changelog(valid: DataFrame) -> DataFrame:
    """The account's count, balance and latest time after each valid record."""
    run = running_aggregate(
        valid, ["account"], ORDER,
        {"n": Running("count"), "balance": Running("sum", "amount"), "time_ms": Running("max", "time_ms")},
    )
    return run.select(
        *ORDER, "account", F.col("n").cast("bigint").alias("n"), F.col("balance").cast("bigint").alias("balance"),
        F.greatest(F.col("time_ms"), F.lit(0)).cast("bigint").alias("time_ms"),
    )


def overdrafts(valid: DataFrame) -> DataFrame:
    """Accounts whose running balance went below zero.

    Per such account: the first record (in partition, offset order) after
    which the balance was negative, its amount and the balance after it,
    and how many records in all left the balance negative. The running
    balance is the bucketed running aggregate of the changelog; the first
    record is a ``min`` of a struct with a partial step, so an account with
    many overdrawn records is reduced per task.
    """
    run = running_aggregate(valid, ["account"], ORDER, {"_balance": Running("sum", "amount")})
    below = run.filter(F.col("_balance") < 0)
    first = F.min(F.struct(*ORDER, "amount", "_balance")).alias("first")
    per_account = below.groupBy("account").agg(first, F.count(F.lit(1)).alias("records_below_zero"))
    return per_account.select(
        "account", "first.partition", "first.offset",
        F.col("first.amount").cast("bigint").alias("amount"),
        F.col("first._balance").cast("bigint").alias("balance"),
        "records_below_zero",
    )


def balances_as_log(bal: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Balances as keyed JSON records ``{"count":n,"balance":b,"time":"T"}``."""
    value = F.to_json(
        F.struct(
            F.col("n").alias("count"),
            F.col("balance").alias("balance"),
            instant_text(F.timestamp_millis(F.col("time_ms"))).alias("time"),
        )
    )
    rec = bal.select(utf8_bytes(F.col("account")).alias("key"), utf8_bytes(value).alias("value"))
    return assign_log_positions(rec, topic, partitions)


def with_delivery_ids(log: DataFrame) -> DataFrame:
    return log.withColumn("delivery_id", delivery_id(F.col("headers")))


def late_txns(valid: DataFrame) -> DataFrame:
    """Records whose time is below the greatest time of the account's earlier records."""
    run = running_aggregate(valid, ["account"], ORDER, {"latest_before_ms": Running("max", "time_ms", inclusive=False)})
    return run.filter(F.col("time_ms") < F.col("latest_before_ms")).select(
        *ORDER, "account", "time_ms", F.col("latest_before_ms").cast("bigint").alias("latest_before_ms")
    )


# --- the job -----------------------------------------------------------------

def bank_balance_job(log: DataFrame, out: str, changelog: bool = False) -> dict[str, str]:
    """Writes the rejects and the balance table (and optionally the changelog).

    Every payload is parsed once: the outcome of the parse is written as a
    narrow table under ``out/parsed`` (which also cuts the lineage back to
    the log), and the rejects, the changelog and the balances are read
    from it.
    """
    paths = {"parsed": f"{out}/parsed", "rejects": f"{out}/rejects", "balances": f"{out}/balances"}
    parse_outcomes(typed_txns(log)).write.parquet(paths["parsed"])
    parsed = log.sparkSession.read.parquet(paths["parsed"])
    txn_rejects(parsed).write.parquet(paths["rejects"])
    if changelog:
        paths["changelog"] = f"{out}/changelog"
        balance_changelog(valid_txns(parsed)).write.parquet(paths["changelog"])
    balances(valid_txns(parsed)).write.parquet(paths["balances"])
    return paths


def stream_balances(
    log: DataFrame,
    out: str,
    crash_after_batch: int | None = None,
    as_log: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[str, str]:
    """Adds what the streaming DataFrame ``log`` has available to the balances, then stops.

    A further call with the same ``out`` continues from its checkpoint. With
    ``crash_after_batch`` the sink fails once after writing that batch; the
    query is then restarted, runs the batch again and overwrites its output.
    With ``as_log`` each batch's updated rows are also appended as records
    to the log ``out/log``.
    """
    paths = {k: f"{out}/{k}" for k in ("balances", "rejects", "checkpoint", "log")}
    sink = KeyedTable(paths["balances"], "account", as_log=as_log, log=paths["log"], crash_after_batch=crash_after_batch)
    typed = typed_txns(log)
    main = (
        balances(valid_txns(typed)).writeStream.outputMode("update").foreachBatch(sink), f"{paths['checkpoint']}/balances",
    )
    rejects = (
        txn_rejects(typed).writeStream.format("parquet").option("path", paths["rejects"]), f"{paths['checkpoint']}/rejects",
    )
    q_main, q_rejects = run_together([main, rejects])
    raise_failures([q_rejects] if sink.crashed else [q_main, q_rejects])
    if sink.crashed:
        raise_failures(run_together([main]))
    return paths


def final_balances(spark: SparkSession, path: str) -> DataFrame:
    return KeyedTable(path, "account").read(spark, BALANCES)


# --- named queries -------------------------------------------------------------

def bank_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance table (account, n, balance, time_ms)."""
    out = start(spark, "bank_balance")
    return spark.read.parquet(bank_balance_job(txn_log(spark, data_dir), out)["balances"])


def bank_balance_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the balance table, one per valid record."""
    out = start(spark, "bank_balance_changelog")
    return spark.read.parquet(bank_balance_job(txn_log(spark, data_dir), out, changelog=True)["changelog"])


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that cannot be folded, with the first reason that applies."""
    out = start(spark, "transaction_rejects")
    txn_rejects(typed_txns(txn_log(spark, data_dir))).write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def read_txn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction log as a typed table, marking usable records."""
    start(spark, "read_json_log")
    return typed_txns(txn_log(spark, data_dir)).select(
        "partition", "offset", "timestamp", "account", "name", "amount", "time", "valid"
    )


def write_balance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the balance table as keyed compact JSON and reads it back."""
    out = start(spark, "write_json_log")
    paths = bank_balance_job(txn_log(spark, data_dir), out)
    write_log(balances_as_log(spark.read.parquet(paths["balances"]), "balances", 4), f"{out}/balance-log")
    return read_log_table(spark, f"{out}/balance-log").select("key", "value")


def read_balance_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the balances to their log, then scans it back into a table."""
    out = start(spark, "read_results_balances")
    configs = topic_configs(spark, data_dir)
    partitions = int(topic_setting(configs, "balances", "partitions"))
    if topic_setting(configs, "balances", "value_format") != "json":
        raise ValueError("the balances topic must hold JSON values")
    paths = bank_balance_job(txn_log(spark, data_dir), out)
    write_log(balances_as_log(spark.read.parquet(paths["balances"]), "balances", partitions), f"{out}/balance-log")
    return read_json_balance_log(read_log_table(spark, f"{out}/balance-log"))


def bank_balance_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances counting a retried send once, by its delivery id."""
    out = start(spark, "bank_balance_dedup")
    log = dedupe_deliveries(with_delivery_ids(txn_log(spark, data_dir)))
    return spark.read.parquet(bank_balance_job(log, out)["balances"])


def dedupe_txn_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction log without resent copies (first copy by offset, partition)."""
    out = start(spark, "dedupe_deliveries")
    log = with_delivery_ids(txn_log(spark, data_dir))
    dedupe_deliveries(log).select("key", "value", "partition", "offset", "timestamp", "delivery_id").write.parquet(
        f"{out}/deduped"
    )
    return spark.read.parquet(f"{out}/deduped")


def latest_txn_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction log as an upsert table: newest value per key."""
    start(spark, "latest_by_key")
    return latest_by_key(txn_log(spark, data_dir).drop("headers")).select(
        "key", "value", "partition", "offset", "timestamp"
    )


def compact_txn_log(spark: SparkSession, data_dir: str, drop_deletes: bool = False) -> DataFrame:
    """Compacts the transaction log to each key's newest record, still a log."""
    out = start(spark, "compact_log")
    write_log(compact_log(txn_log(spark, data_dir), drop_deletes=drop_deletes), f"{out}/compacted")
    return read_log_table(spark, f"{out}/compacted", headers=True)


def compact_txn_log_in_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacts the transaction log in two runs, the second of which takes in only what the first had not seen."""
    out = start(spark, "compact_log_in_runs")
    replay = LogReplay(txn_log(spark, data_dir), f"{out}/log", 2)
    compacted = CompactedLog(f"{out}/compacted")
    for run in range(2):
        replay.land(run)
        log = read_log_table(spark, f"{out}/log", headers=True)
        compacted.compact(log)
    return compacted.read(log)


def compact_txn_log_drop_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacts the transaction log and drops keys deleted last."""
    return compact_txn_log(spark, data_dir, drop_deletes=True)


def count_txns_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time record count per key (null keys and values skipped)."""
    start(spark, "count_by_key")
    log = txn_log(spark, data_dir).select(F.make_valid_utf8(F.col("key").cast("string")).alias("key"), "value")
    return count_by_key(log)


def group_txns_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records grouped by key: per key, record count and offset range."""
    start(spark, "group_by_key")
    log = txn_log(spark, data_dir).select(
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"), "value", "partition", "offset"
    )
    return group_by_key(log).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("partition").alias("partition"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def lowest_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the lowest running balance reached (at most 0) and the final balance."""
    start(spark, "fold_by_key")
    valid = valid_txns(typed_txns(txn_log(spark, data_dir)))
    return fold_by_key(valid, "account", ORDER, LOWEST_BALANCE).select("account", "lowest_balance", "final_balance")


def balance_overdrafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdrawn accounts with the first record that overdrew them.

    (account, partition, offset, amount, balance, records_below_zero).
    """
    out = start(spark, "balance_overdrafts")
    overdrafts(valid_txns(typed_txns(txn_log(spark, data_dir)))).write.parquet(f"{out}/overdrafts")
    return spark.read.parquet(f"{out}/overdrafts")


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions dated before an earlier transaction of the same account."""
    start(spark, "late_records")
    return late_txns(valid_txns(typed_txns(txn_log(spark, data_dir))))


def key_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions whose payload name (a string) differs from the key."""
    start(spark, "key_name_mismatch")
    typed = typed_txns(txn_log(spark, data_dir))
    return typed.filter(F.col("valid") & F.col("name_is_text") & (F.col("name") != F.col("account"))).select(
        *ORDER, "account", "name"
    )


def bank_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming bank balance with exactly-once table output; final table."""
    out = start(spark, "bank_balance_stream")
    return final_balances(spark, stream_balances(txn_stream(spark, data_dir), out)["balances"])


def bank_balance_batch_updates(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """The update rows each micro-batch of the streaming bank balance wrote."""
    out = start(spark, "bank_balance_batch_updates")
    for arrived in LogReplay(txn_log(spark, data_dir), f"{out}/landing", chunks).arrivals():
        paths = stream_balances(arrived, out, as_log=lambda updates: updates)
    schema = StructType([*BALANCES.fields, StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(paths["log"])


def bank_balance_exactly_once(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """Streaming bank balance that fails once between a batch's write and its commit."""
    out = start(spark, "bank_balance_exactly_once")
    for arrived in LogReplay(txn_log(spark, data_dir), f"{out}/landing", chunks).arrivals():
        paths = stream_balances(arrived, out, crash_after_batch=1)
    return final_balances(spark, paths["balances"])


def bank_balance_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 1 takes each partition's offsets below its median; run 2 resumes."""
    out = start(spark, "bank_balance_resume")
    for arrived in LogReplay(txn_log(spark, data_dir), f"{out}/landing", 2).arrivals():
        paths = stream_balances(arrived, out)
    return final_balances(spark, paths["balances"])


def bank_balance_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the streaming bank balance, then reads its saved per-account state."""
    out = start(spark, "bank_balance_state")
    paths = stream_balances(txn_stream(spark, data_dir), out)
    state = spark.read.format("statestore").load(f"{paths['checkpoint']}/balances")
    return state.select(
        F.col("key.account").alias("account"),
        F.col("value.count").alias("n"),
        F.coalesce(F.col("value.sum"), F.lit(0)).cast("bigint").alias("balance"),
        F.greatest(F.col("value.max"), F.lit(0)).cast("bigint").alias("time_ms"),
    )


def bank_balance_changelog_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """Per-transaction balance updates from a streaming run that continues each account's totals."""
    out = start(spark, "bank_balance_changelog_stream")
    replay = LogReplay(txn_log(spark, data_dir), f"{out}/landing", chunks)
    ck = f"{out}/checkpoint"
    totals = {"n": "sum", "balance": "sum", "time_ms": "max"}
    changelog = RunningChangelog(f"{out}/changelog", f"{ck}/totals", "account", ORDER, totals)
    for src in replay.arrivals():
        typed = typed_txns(src)
        adds = valid_txns(typed).select(
            *ORDER, "account", F.lit(1).cast("long").alias("n"), F.col("amount").alias("balance"),
            F.greatest("time_ms", F.lit(0)).alias("time_ms"),
        )
        raise_failures(run_together([
            (adds.writeStream.foreachBatch(changelog), f"{ck}/changelog"),
            (txn_rejects(typed).writeStream.format("parquet").option("path", f"{out}/rejects"), f"{ck}/rejects"),
        ]))
    return spark.read.parquet(changelog.changes.path).drop("batch_id")


def _stream_table(spark: SparkSession, out: str, replay: LogReplay, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table of a streaming aggregate per ``key`` once all of ``replay`` has arrived."""
    table = KeyedTable(f"{out}/rows", "key")
    for src in replay.arrivals():
        rows = build(src)
        raise_failures(run_together([(rows.writeStream.outputMode("update").foreachBatch(table), f"{out}/checkpoint")]))
    return table.read(spark, rows.schema)


def count_by_key_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """All-time record count per key, kept by a streaming run; final table."""
    out = start(spark, "count_by_key_stream")
    replay = LogReplay(txn_log(spark, data_dir), f"{out}/landing", chunks)

    def build(src: DataFrame) -> DataFrame:
        return count_by_key(src.select(F.make_valid_utf8(F.col("key").cast("string")).alias("key"), "value"))

    return _stream_table(spark, out, replay, build).select("key", "n")


def latest_by_key_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """The upsert table kept current by a streaming run, deletes passed on."""
    out = start(spark, "latest_by_key_stream")
    replay = LogReplay(txn_log(spark, data_dir).drop("headers"), f"{out}/landing", chunks)

    def build(src: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct("value", "partition", "offset", "timestamp"), F.struct("partition", "offset"))
        return src.filter(F.col("key").isNotNull()).groupBy("key").agg(newest.alias("r")).select("key", "r.*")

    table = _stream_table(spark, out, replay, build)
    return table.filter(F.col("value").isNotNull()).select("key", "value", "partition", "offset", "timestamp")


def lowest_balances_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """Lowest running balance and final balance per account, kept by a streaming run.

    Each micro-batch continues the ordered fold of ``lowest_balances`` from
    the accounts' partial states (balance so far, lowest so far).
    """
    out = start(spark, "fold_by_key_stream")
    states = KeyedTable(f"{out}/checkpoint/states", "account")
    fold = RunningFold(states, ORDER, LOWEST_BALANCE)
    for src in LogReplay(txn_log(spark, data_dir), f"{out}/landing", chunks).arrivals():
        valid = valid_txns(typed_txns(src)).select("account", *ORDER, "amount")
        raise_failures(run_together([(valid.writeStream.foreachBatch(fold), f"{out}/checkpoint/fold")]))
    schema = StructType([StructField("account", StringType()), *StructType.fromDDL(LOWEST_BALANCE.partial_schema).fields])
    return finish_states(states.read(spark, schema), "account", LOWEST_BALANCE)


def dedupe_deliveries_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """Streaming de-duplication by delivery id with no time bound.

    Of records with an id the first copies land in an exactly-once table;
    between batches only ids and positions are remembered. Records without
    an id are appended as they are.
    """
    out = start(spark, "dedupe_deliveries_stream")
    replay = LogReplay(txn_log(spark, data_dir), f"{out}/landing", chunks)
    ck = f"{out}/checkpoint"
    cols = ["key", "value", "partition", "offset", "timestamp", "delivery_id"]
    copies = FirstCopies(KeyedTable(f"{ck}/seen", "delivery_id"), KeyedTable(f"{out}/first", "delivery_id"))
    for src in replay.arrivals():
        recs = with_delivery_ids(src).select(*cols)
        with_id, without_id = recs.filter("delivery_id IS NOT NULL"), recs.filter("delivery_id IS NULL")
        raise_failures(run_together([
            (with_id.writeStream.foreachBatch(copies), f"{ck}/first"),
            (without_id.writeStream.format("parquet").option("path", f"{out}/no-id"), f"{ck}/no-id"),
        ]))
    return copies.first.read(spark, recs.schema).unionByName(spark.read.schema(recs.schema).parquet(f"{out}/no-id"))


# Newest record per non-null key of the transaction log, deletes applied.
LATEST_BY_KEY_SQL = """
SELECT key, value, "partition", "offset", "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) AS rn
      FROM bank_transactions WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""


# Transactions in DuckDB: a value is usable when it is one JSON object with
# no repeated top-level names, an amount and a strict UTC time string.
# Amounts read leniently; times in epoch milliseconds, rounded down.
TXNS_SQL = r"""
WITH recs AS (
  SELECT "partition", "offset", "timestamp", key, value, headers, decode(key) AS account, try(decode(value)) AS txt
  FROM bank_transactions WHERE key IS NOT NULL AND value IS NOT NULL),
parsed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                      AND len(json_keys(txt)) = len(list_distinct(json_keys(txt))) THEN txt END AS j
  FROM recs),
fields AS (
  SELECT *, json_type(j, '$.amount') AS amount_type, json_extract_string(j, '$.amount') AS amount_text,
         CASE WHEN json_type(j, '$.time') = 'VARCHAR' THEN json_extract_string(j, '$.time') END AS t
  FROM parsed),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                 THEN try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS second
  FROM fields)
SELECT "partition", "offset", "timestamp", key, value, headers, account,
  CASE WHEN j IS NULL THEN 'not_json' WHEN amount_type IS NULL THEN 'no_amount'
       WHEN second IS NULL THEN 'bad_time' END AS reason,
  CASE WHEN amount_type IN ('BIGINT', 'UBIGINT') THEN coalesce(TRY_CAST(amount_text AS BIGINT), 0)
       WHEN amount_type = 'DOUBLE' THEN coalesce(TRY_CAST(trunc(CAST(amount_text AS DOUBLE)) AS BIGINT), 0)
       WHEN amount_type = 'BOOLEAN' THEN CASE WHEN amount_text = 'true' THEN 1 ELSE 0 END
       WHEN amount_type = 'VARCHAR' THEN coalesce(
            CASE WHEN regexp_full_match(trim(amount_text), '[+-]?\d+') THEN TRY_CAST(trim(amount_text) AS BIGINT) END,
            TRY_CAST(trunc(TRY_CAST(trim(amount_text) AS DOUBLE)) AS BIGINT), 0)
       ELSE 0 END AS amount,
  epoch_ms(second) + CASE WHEN length(t) > 20 THEN CAST(rpad(substr(t, 21, 3), 3, '0') AS BIGINT) ELSE 0 END AS time_ms,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name_text
FROM timed
"""

BANK_BALANCE_SQL = f"""
SELECT account, count(*) AS n, CAST(sum(amount) AS BIGINT) AS balance,
       CAST(greatest(max(time_ms), 0) AS BIGINT) AS time_ms
FROM ({TXNS_SQL}) WHERE reason IS NULL GROUP BY account
"""

BANK_BALANCE_CHANGELOG_SQL = f"""
SELECT "partition", "offset", account,
       count(*) OVER w AS n, CAST(sum(amount) OVER w AS BIGINT) AS balance,
       CAST(greatest(max(time_ms) OVER w, 0) AS BIGINT) AS time_ms
FROM ({TXNS_SQL}) WHERE reason IS NULL
WINDOW w AS (PARTITION BY account ORDER BY "partition", "offset" ROWS UNBOUNDED PRECEDING)
"""

TRANSACTION_REJECTS_SQL = f"""
SELECT "partition", "offset", key, value, reason FROM ({TXNS_SQL}) WHERE reason IS NOT NULL
"""

LATE_RECORDS_SQL = f"""
SELECT "partition", "offset", account, time_ms, latest_before_ms FROM (
  SELECT *, max(time_ms) OVER (PARTITION BY account ORDER BY "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before_ms
  FROM ({TXNS_SQL}) WHERE reason IS NULL)
WHERE time_ms < latest_before_ms
"""

LOWEST_BALANCE_SQL = f"""
SELECT account, CAST(least(min(running), 0) AS BIGINT) AS lowest_balance,
       CAST(sum(amount) AS BIGINT) AS final_balance
FROM (SELECT account, amount,
             sum(amount) OVER (PARTITION BY account ORDER BY "partition", "offset" ROWS UNBOUNDED PRECEDING) AS running
      FROM ({TXNS_SQL}) WHERE reason IS NULL)
GROUP BY account
"""

BALANCE_OVERDRAFTS_SQL = f"""
WITH run AS (
  SELECT account, "partition", "offset", amount,
         sum(amount) OVER (PARTITION BY account ORDER BY "partition", "offset" ROWS UNBOUNDED PRECEDING) AS running
  FROM ({TXNS_SQL}) WHERE reason IS NULL),
below AS (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY account) AS records_below_zero
  FROM run WHERE running < 0)
SELECT account, "partition", "offset", CAST(amount AS BIGINT) AS amount, CAST(running AS BIGINT) AS balance,
       records_below_zero
FROM below WHERE rn = 1
"""

KEY_NAME_MISMATCH_SQL = f"""
SELECT "partition", "offset", account, name_text AS name
FROM ({TXNS_SQL}) WHERE reason IS NULL AND name_text IS NOT NULL AND name_text <> account
"""

COUNT_BY_KEY_SQL = """
SELECT decode(key) AS key, count(*) AS n
FROM bank_transactions WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

# First copy of each send by (offset, partition); records without a
# delivery-id header are all kept.
DEDUPE_DELIVERIES_SQL = """
WITH ids AS (
  SELECT key, value, "partition", "offset", "timestamp",
         decode(list_filter(headers, lambda h: h.key = 'delivery-id')[1].value) AS delivery_id
  FROM bank_transactions)
SELECT key, value, "partition", "offset", "timestamp", delivery_id FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY "offset", "partition") AS rn
  FROM ids WHERE delivery_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT key, value, "partition", "offset", "timestamp", delivery_id FROM ids WHERE delivery_id IS NULL
"""

BANK_BALANCE_DEDUP_SQL = f"""
SELECT account, count(*) AS n, CAST(sum(amount) AS BIGINT) AS balance,
       CAST(greatest(max(time_ms), 0) AS BIGINT) AS time_ms
FROM ({TXNS_SQL}) t
WHERE reason IS NULL AND ("partition", "offset") IN (SELECT ("partition", "offset") FROM ({DEDUPE_DELIVERIES_SQL}))
GROUP BY account
"""

# The balance table as published records: UTF-8 account and compact JSON
# {"count","balance","time"} with the time in ISO-8601 UTC, '.000' left out.
WRITE_JSON_LOG_SQL = f"""
SELECT encode(account) AS key,
       encode('{{"count":' || n || ',"balance":' || balance || ',"time":"'
              || regexp_replace(strftime(epoch_ms(time_ms), '%Y-%m-%dT%H:%M:%S.%gZ'), '\\.000Z$', 'Z') || '"}}') AS value
FROM ({BANK_BALANCE_SQL})
"""

# Newest record per non-null key, every column kept (delete markers too).
COMPACT_LOG_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", headers FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) AS rn
  FROM bank_transactions WHERE key IS NOT NULL)
WHERE rn = 1
"""

COMPACT_LOG_DROP_DELETES_SQL = f"""
SELECT * FROM ({COMPACT_LOG_SQL}) WHERE value IS NOT NULL
"""

# Records grouped by key (null keys and values skipped): count and offset range.
GROUP_BY_KEY_SQL = """
SELECT decode(key) AS key, count(*) AS records, min("partition") AS "partition",
       min("offset") AS first_offset, max("offset") AS last_offset
FROM bank_transactions WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""
