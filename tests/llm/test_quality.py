"""Quality classifier and controlled rules."""

import math
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from logfold.llm import neighbour_quality, quality_rules


def corpus(spark, n=400):
    """Sentences made up for the tests; every fourth has a symbol glued to each word."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(list("abcdeilnorst"), rng.integers(2, 8))) for _ in range(80)]
        rows.append((i, " ".join(w + "$" * (3 * (i % 4 == 0)) for w in words) + ".", "en", int(i % 4 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_held_out_texts_are_told_apart(spark):
    docs = corpus(spark)
    model = neighbour_quality.fit_quality(docs, docs.filter("doc_id % 3 = 0"))
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "x" * 200_000)], "doc_id long, text string")
    scored = docs.select("quality", neighbour_quality.score(spark, model, F.col("text")).alias("score")).collect()
    assert all((r.score >= 0.7) == (r.quality == 1) for r in scored)
    scores = [r[0] for r in odd.select(neighbour_quality.score(spark, model, F.col("text"))).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)
    none = neighbour_quality.fit_quality(docs, docs.limit(0))
    assert {r[0] for r in odd.select(neighbour_quality.score(spark, none, F.col("text"))).collect()} == {0.5}


def test_texts_that_differ_in_wording_alone_are_told_apart(spark):
    # Words made up for the tests: both kinds of text have the same lengths and characters.
    rng = np.random.default_rng(5)
    wording = np.array(["".join(rng.choice(list("abcdeilnorst"), 5)) for _ in range(200)]).reshape(2, 100)
    docs = spark.createDataFrame([(i, " ".join(rng.choice(wording[i % 2], 60)), i % 2) for i in range(400)], "doc_id long, text string, quality int")
    model = neighbour_quality.fit_quality(docs, docs.filter("doc_id % 3 = 0"))
    scored = docs.select("quality", neighbour_quality.score(spark, model, F.col("text")).alias("score")).collect()
    assert all((r.score >= 0.7) == (r.quality == 1) for r in scored)


def test_fitting_takes_little_memory_of_the_driver(spark):
    docs = corpus(spark, 4000)
    neighbour_quality.fit_quality(docs, docs.filter("doc_id < 100"))
    tracemalloc.start()
    try:
        model = neighbour_quality.fit_quality(docs, docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.labels) > 2500 and peak < 50e6


def test_texts_without_words_say_nothing(spark):
    docs = spark.createDataFrame([(i, "", i % 2) for i in range(1, 9)], "doc_id long, text string, quality int")
    model = neighbour_quality.fit_quality(docs, docs)
    scores = docs.select(neighbour_quality.score(spark, model, F.lit("a few words"))).collect()
    assert {r[0] for r in scores} == {float(model.labels.mean())}


def test_documents_are_kept_if_no_label_is_usable(spark, tmp_path):
    docs = corpus(spark, 40)
    for name, labels in (("empty", docs.limit(0)), ("unlabelled", docs.withColumn("quality", F.lit(None).cast("int")))):
        labels.select("doc_id", "quality").write.parquet(str(tmp_path / name / "labels.parquet"))
        assert corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path / name)).count() == 40


def test_text_statistics(spark):
    rows = [("a b c a b c",), ("a b c\na b c\n\n \nd",), ("x x x x",), ("",), (None,), ("#1 <b> |",), ("one two",)]
    stats = quality_rules.text_stats(spark.createDataFrame(rows, "text string").coalesce(1), [], "text").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in stats] == [
        (6, 6, 0, 0, 6), (7, 7, 0, 1, 6), (4, 4, 0, 0, 4), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (3, 6, 4, 0, 0), (2, 6, 0, 0, 0),
    ]


def test_shouted_words_are_counted_in_linear_time(spark):
    texts = ["WOW! so GOOD!! aBC!d! AB ! aB! no!", "ACGT" * 250_000, "AB" * 200_000 + "!", "Ab" * 300_000, "!" * 100_000 + "ÄÖ!"]
    stats = quality_rules.text_stats(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), [], "text")
    assert [r.n_shouts for r in stats.collect()] == [3, 0, 1, 0, 1]


def test_cutoffs_equal_plain_binomial_tests(spark):
    """Shares of words that are repeated, made up for two languages; copies of a text are one trial."""
    rng = np.random.default_rng(5)
    rows = [(lang, int(rng.choice([0, 0, 0, 30, 60, 300])) if rng.random() < rare else 0, 1000 + i) for lang, rare in (("a", 0.01), ("b", 0.1)) for i in range(3000)]
    zero = {c: F.lit(0) for c in ("n_symbols", "n_shouts", "n_dup_lines", "n_lines", "word_chars")}
    good = spark.createDataFrame(rows, "lang string, n_repeat_words long, n_words long").withColumns(zero)
    got = {(r.stratum, r.rule): r.cutoff for r in quality_rules.safe_cutoffs(good, "lang").collect()}
    tests = 2 * len(quality_rules.RULES) * len(quality_rules.CUTOFFS)
    for lang in "ab":
        shares = [k / n for own, k, n in rows if own == lang]
        tail = lambda k: sum(math.comb(len(shares), i) * 0.01**i * 0.99 ** (len(shares) - i) for i in range(k + 1))
        safe = [c for c in quality_rules.CUTOFFS if tail(sum(s > c for s in shares)) <= 0.05 / tests]
        assert got.get((lang, "repeated_words")) == min(safe, default=None)
        assert got[lang, "symbols"] == min(quality_rules.CUTOFFS)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 50), (3, 400), (0, 1), (20, 3000), (900, 100_000), (5, 10)]
    tail = quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.01)
    for r in spark.createDataFrame(cases, "k long, n long").select("k", "n", tail.alias("p")).collect():
        term = lambda i: math.exp(math.lgamma(r.n + 1) - math.lgamma(i + 1) - math.lgamma(r.n - i + 1) + i * math.log(0.01) + (r.n - i) * math.log(0.99))
        exact = 1.0 if r.k >= 0.01 * r.n else sum(map(term, range(r.k + 1)))
        assert abs(r.p - exact) <= 1e-6 * exact


def test_rules_reject_only_what_labels_prove(spark):
    docs = corpus(spark, 3000)
    labels = docs.select("doc_id", (F.col("quality") == 1).alias("good"))
    judged = quality_rules.apply_rules(docs, labels, "doc_id", "text", "lang").join(docs.select("doc_id", "quality"), "doc_id")
    assert judged.filter("(size(rejected_by) = 0) != (quality = 1)").count() == 0
    unproven = quality_rules.apply_rules(docs, labels.filter("doc_id < 200"), "doc_id", "text", "lang")
    assert unproven.filter("size(rejected_by) > 0").count() == 0
