"""Rule-based quality filtering with thresholds whose error is controlled.

A rule rejects a document when a statistic of its text exceeds a cutoff. How
strict a cutoff may be is decided from labelled documents: among the good ones
of a stratum, the share that the rule rejects must be below ``max_rejected``,
shown by an exact binomial test. With so many tests, each may err only with its
part of ``risk``; then, with probability 1 - risk, no rule of any stratum
rejects more good documents than allowed. A stratum with too few labelled
documents to show this gets no cutoff and loses no document to the rules.

Everything runs as Spark SQL expressions over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.llm.common import WORD, let, n_words, read_table, written

#: Statistics that rules test, as shares from 0 to 1, from the columns of ``text_stats``.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "shouting": "n_shouts / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}

#: Cutoffs that each rule may get. They are fixed beforehand: cutoffs chosen from the labels would void the test.
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)


#: A word with two capitals in a row and an exclamation mark somewhere after them. Each word is tried once, from its start.
SHOUT = r"(?<![^\x20\x09-\x0D])(?>[^\x20\x09-\x0D]*?\p{Lu}{2})[^\x20\x09-\x0D!]*+!"


def repeated_words(text: Column) -> Column:
    """Words inside a window of three words that occurs twice or more in ``text``.

    Windows are compared by 64-bit hashes. Sorted with their positions,
    equal ones lie side by side; each found position adds the words that the
    one before it has not covered.
    """
    hashes = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def found(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - 3)
        windows = F.transform(
            starts, lambda i: F.struct(F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)).alias("w"), i.alias("i"))
        )
        return F.when(F.size(h) >= 4, F.array_sort(windows))

    def covered(s: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(s, i)["w"] == F.get(s, j)["w"], F.lit(False))
        twice = F.filter(s, lambda x, i: same(i, i - 1) | same(i, i + 1))
        spots = F.array_sort(F.transform(twice, lambda x: x["i"]))
        step = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(
            spots,
            step,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    return let(let(hashes, found), covered)


def text_stats(docs: DataFrame, keep: list[str], text: str) -> DataFrame:
    """``keep`` and counts of the words, characters and lines of every whole text."""
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n", -1), lambda x: F.regexp_count(x, F.lit(WORD)) > 0)
    counts = let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own")))
    return (
        docs.select(
            *keep,
            n_words(t).alias("n_words"),
            F.length(F.regexp_replace(t, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.when(t.rlike(r"\p{Lu}{2}"), F.regexp_count(t, F.lit(SHOUT))).otherwise(0).cast("long").alias("n_shouts"),
            counts.alias("_lines"),
            F.coalesce(repeated_words(t), F.lit(0)).cast("long").alias("n_repeat_words"),
        )
        .withColumn("n_lines", F.col("_lines.all").cast("long"))
        .withColumn("n_dup_lines", (F.col("_lines.all") - F.col("_lines.own")).cast("long"))
        .drop("_lines")
    )


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series from n + 1, exact to about 1e-10."""
    x = n.cast("double") + 8
    product = F.log((x - 1) * (x - 2) * (x - 3) * (x - 4) * (x - 5) * (x - 6) * (x - 7))
    series = 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5)))
    return (x - 0.5) * F.log(x) - x + 0.9189385332046727 + series - product


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial with ``n`` trials of probability ``p``.

    The terms are summed from k downwards. Below the mean they fall so fast
    that those further away than 40 standard deviations add nothing.
    """
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    top = top + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    reach = F.least(k, F.ceil(40 * F.sqrt(n * p)) + 50)
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(a: Column, j: Column) -> Column:
        i = k - j + 1
        term = a["term"] * i * (1 - p) / ((n - i + 1) * p)
        return F.struct(term.alias("term"), (a["sum"] + term).alias("sum"))

    steps = F.when(reach >= 1, F.sequence(F.lit(1).cast("long"), reach.cast("long"))).otherwise(F.array().cast("array<long>"))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(top) * F.aggregate(steps, start, add, lambda a: a["sum"]))


def safe_cutoffs(good: DataFrame, stratum: str, max_rejected: float = 0.01, risk: float = 0.05) -> DataFrame:
    """The strictest proven cutoff of every rule: ``stratum``, ``rule``, ``cutoff``.

    ``good`` holds the statistics of documents labelled good. For each
    stratum, rule and cutoff, the test asks whether so few rejected ones
    would be likely if the true share were ``max_rejected``.
    """
    test = lambda name, c: F.struct(F.lit(name).alias("rule"), F.lit(c).alias("cutoff"), (F.expr(RULES[name]) > c).alias("hit"))
    tests = F.array(*[test(name, c) for name in RULES for c in CUTOFFS])
    counts = (
        good.select(F.col(stratum).alias("stratum"), F.explode(tests).alias("t"))
        .groupBy("stratum", "t.rule", "t.cutoff")
        .agg(F.count("*").alias("n"), F.sum(F.col("t.hit").cast("long")).alias("k"))
    )
    n_tests = F.count("*").over(Window.partitionBy())
    return (
        counts.withColumn("allowed", F.lit(risk) / n_tests)
        .filter(binomial_tail(F.col("k"), F.col("n"), max_rejected) <= F.col("allowed"))
        .groupBy("stratum", "rule")
        .agg(F.min("cutoff").alias("cutoff"))
    )


def apply_rules(
    docs: DataFrame, labels: DataFrame, key: str, text: str, stratum: str, max_rejected: float = 0.01, risk: float = 0.05
) -> DataFrame:
    """The statistics of every document and ``rejected_by``: the rules whose cutoff it exceeds.

    ``labels`` has ``key`` and ``good`` (boolean); of contradicting labels of
    one key, "not good" holds. Repeated rows are judged alike, and copies of
    a good text are one trial of the test; a null text
    counts as empty and is rejected by no rule; a null stratum is a stratum
    of its own; without labels nothing is rejected.
    """
    docs = docs.select(key, F.col(stratum).alias("stratum"), text, F.xxhash64(text).alias("_text"))
    stats = written(text_stats(docs, [key, "stratum", "_text"], text), "rules")
    good = labels.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.col("good").cast("int")).alias("good"))
    good = stats.join(good.filter("good = 1"), key, "left_semi")
    cutoffs = safe_cutoffs(good.dropDuplicates(["stratum", "_text"]), "stratum", max_rejected, risk)
    limits = cutoffs.groupBy(F.col("stratum").alias("of")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    broken = [F.when(F.expr(share) > F.try_element_at("limits", F.lit(name)), F.lit(name)) for name, share in RULES.items()]
    return (
        stats.join(written(limits, "rules"), F.col("stratum").eqNullSafe(F.col("of")), "left")
        .withColumn("rejected_by", F.array_compact(F.array(*broken)))
        .drop("of", "limits", "_text")
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic checks and the controlled rules over every document, per language."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    judged = apply_rules(read_table(spark, data_dir, "documents"), labels, "doc_id", "text", "lang")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.size("rejected_by") == 0)).alias("kept"),
        "rejected_by",
    )
