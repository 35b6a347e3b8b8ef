"""Personal data, page text and language model."""

import math
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logfold.llm import markov_model, page_text, personal_data


def test_personal_data_is_found_and_masked(spark):
    # Addresses and numbers made up for the tests.
    rows = [
        (1, "mail ann@shop.example, call +44 20 7946 0000."), (2, "😀 10.0.0.7 and 10.0.0.700"), (3, "4111 1111 1111 1111, 4111 1111 1111 1112"),
        (4, None), (5, ""), (6, "nothing here, 12 34"), (7, "a@b.co" * 2), (7, "a@b.co" * 2),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    found = personal_data.personal_spans(df, ["doc_id", "text"], "text").orderBy("doc_id")
    got = found.select("doc_id", personal_data.masked(F.col("text"), F.col("spans")).alias("t")).collect()
    assert [r.t for r in got] == [
        "mail <EMAIL>, call <PHONE>.", "😀 <IP> and 10.0.0.700", "<CARD>, 4111 1111 1111 1112", None, "", "nothing here, 12 34", "<EMAIL>@b.co", "<EMAIL>@b.co",
    ]
    (first,) = found.filter("doc_id = 2").collect()
    assert [(s.start, s.end, s.kind) for s in first.spans] == [(2, 10, "ip")]


def test_agreeing_labelers_add_spans(spark):
    # Numbers made up for the tests: proposals with cues before them, and others after words that speak against them.
    sure = [(i, f"call +1 (2{i:02d}) 555-0123 or mail x{i}@shop.example.com") for i in range(40)]
    loose = [(100 + i, f"phone: 415-555-26{i:02d}") for i in range(30)] + [(200 + i, f"invoice 000-000-00{i % 2}0") for i in range(30)]
    spans = personal_data.personal_spans(spark.createDataFrame(sure + loose, "doc_id long, text string"), ["doc_id"], "text")
    kept = {r.doc_id: len(r.spans) for r in spans.collect()}
    assert all(kept[100 + i] == 1 and kept[200 + i] == 0 for i in range(30))


def test_certain_spans_equal_plain_patterns(spark):
    """Texts made up of pieces that look like personal data or nearly do."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, hit):
        digits = [int(c) for c in hit if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return {
            "email": True,
            "ip": kind == "ip" and all(int(p) <= 255 for p in hit.split(".")),
            "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }[kind]

    rng = np.random.default_rng(3)
    pieces = ["a@b.co", "x@y", "@", ".", "-", " ", "+", "1", "4111 1111 1111 1111", "4111", "10.0.0.7", "999.1", "é", "😀", "+44 (20) 7946", "0000", ",", "\n"]
    texts = ["".join(rng.choice(pieces, rng.integers(1, 14))) for _ in range(1500)] + ["a@b.co " * 1300]
    found = personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), ["id"], "text")
    for r in found.collect():
        expected = [(m.start(), m.end(), kind) for kind, p in patterns.items() for m in re.finditer(p, texts[r.id]) if holds(kind, m[0])]
        assert sorted((s.start, s.end, s.kind) for s in r.spans if s.strict) == sorted(expected), texts[r.id]


def test_very_many_addresses_are_found_and_masked_in_seconds(spark):
    docs = spark.range(1).select(F.repeat(F.lit("é a@b.co, "), 100_000).alias("text"))
    began = time.monotonic()
    found = personal_data.personal_spans(docs, ["text"], "text")
    out = found.select(F.size("spans"), personal_data.masked(F.col("text"), F.col("spans")) == F.repeat(F.lit("é <EMAIL>, "), 100_000)).first()
    assert tuple(out) == (100_000, True) and time.monotonic() - began < 60


def page(i, body, extra=""):
    return f"<html><head><title>T{i}</title></head><body><div class=menu>Home</div><div>Our shop is open daily</div>{body}{extra}<footer>Imprint {i}</footer></body></html>"


def test_template_text_is_dropped_and_content_kept(spark):
    # Pages made up for the tests, without an element that names the content.
    words = [[f"w{i}x{j}" for j in range(12)] for i in range(12)]
    rows = [(i, "http://h.example/a", page(i, f"<div><p>{' '.join(w[:6])}<p>{' '.join(w[6:])} &amp; <b>b</b>old</div>")) for i, w in enumerate(words)]
    rows += [(50, "http://h.example/b", None), (51, None, ""), (None, "no address", "<article>a<script>x</script> b<br>c</article><p>d"), (0, *rows[0][1:])]
    rows += [(52, "http://one.example", "<div>" * 3000 + "deep"), (53, "http://two.example", "<main>" + "<p>p</p>" * 3000 + "<div id=comments>no</div></main>")]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html").collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert all(texts[i] == " ".join(w) + " & bold" for i, w in enumerate(words))
    assert (texts[50], texts[51], texts[None], texts[52], texts[53]) == ("", "", "a b c", "deep", " ".join(["p"] * 3000))


def words(i, n=12):
    return " ".join(f"w{i}x{j}" for j in range(n))


def test_names_do_not_remove_the_element_that_holds_the_content():
    # Pages made up for the tests; a single page has no wrapper, so names are looked at.
    assert page_text.extract([f'<div class="site-content no-sidebar"><p>{words(1)}</div><div class=sidebar>Tags</div>']) == [words(1)]
    assert page_text.extract([f'<article class="post has-comments"><p>{words(1)}</article><div class=comments>{words(2, 40)}</div>']) == [words(1)]
    many = [f'<div class="site-content no-sidebar"><p>{words(i)}</div><div class=ad>Buy {i}</div>' for i in range(8)]
    assert page_text.extract(many) == [words(i) for i in range(8)]


def test_content_outside_the_longest_article_is_kept():
    # Pages made up for the tests.
    split = lambda i: f"<div>Shop</div><p>{words(i)}</p><article>{words(100 + i)}</article><article>{words(200 + i, 20)}</article>"
    assert page_text.extract([split(i) for i in range(8)]) == [f"{words(i)} {words(100 + i)} {words(200 + i, 20)}" for i in range(8)]
    assert page_text.extract([split(1)]) == [f"{words(101)} {words(201, 20)}"]


def test_template_of_some_pages_only_is_found():
    # Pages made up for the tests: a notice on a third of them, and two layouts.
    notice = [f"<div>{words(i)}</div>" + "<div>Closed on Monday</div>" * (i % 3 == 2) for i in range(24)]
    layouts = [f"<p>Our first shop</p><p>{words(i)}</p>" if i % 2 else f"<p>{words(i)}</p><p>Our second shop</p>" for i in range(24)]
    for pages in (notice, layouts):
        assert page_text.extract(pages) == [words(i) for i in range(24)]
    # A phrase that turns up anywhere in the content is no template.
    texts = [[words(10 * i + j) for j in range(5)] for i in range(24)]
    for i in range(0, 24, 3):
        texts[i][i // 3 % 5] = "As they say."
    assert page_text.extract(["".join(f"<p>{t}</p>" for t in own) for own in texts]) == [" ".join(own) for own in texts]


def test_template_after_long_articles_is_found():
    # Pages made up for the tests, with very different numbers of paragraphs.
    bodies = [[f"w{i}x{j}" for j in range(n)] for i, n in enumerate([900, 5, 450, 1300, 12, 700, 40, 401])]
    pages = ["<p>Welcome</p>" + "".join(f"<p>{w}</p>" for w in own) + "<p>Write to us</p>" + "<p>Closed on Monday</p>" * (i % 2) for i, own in enumerate(bodies)]
    assert page_text.extract(pages) == [" ".join(own) for own in bodies]


@pytest.mark.parametrize("least", [10, 25, 100])
def test_template_between_runs_of_any_length_is_found(least):
    # Pages made up for the tests: one constant paragraph between two runs of others.
    rng = np.random.default_rng(least)
    runs = [[[f"w{i}x{part}x{j}" for j in range(rng.integers(least, 2 * least))] for part in "ab"] for i in range(12)]
    pages = ["".join(f"<p>{w}</p>" for w in [*a, "Read this first", *b]) for a, b in runs]
    assert page_text.extract(pages) == [" ".join([*a, *b]) for a, b in runs]


def test_named_elements_are_left_out_with_and_without_a_wrapper():
    # Pages made up for the tests; all that surrounds the articles differs from page to page.
    beside = lambda i: (
        f"<div class=sidebar>{words(1000 + i)}</div><form>{words(2000 + i)}</form><div class=cookie-notice>{words(3000 + i)}</div>"
        f"<div class=ad>{words(4000 + i)}</div>"
    )
    pages = [f"<article><p>{words(i)}</p><section class=comments>{words(5000 + i, 90)}</section></article>{beside(i)}" for i in range(12)]
    assert page_text.extract(pages) == [words(i) for i in range(12)]
    assert page_text.extract(pages[:1]) == [words(0)]


def test_hidden_elements_at_any_depth_are_left_out():
    deep = "deep<script>var x=1</script><nav>Menu</nav> <b>text</b><style>p{}</style>"
    for depth in (3, 200, 20000):
        assert page_text.extract(["<div>" * depth + deep + "</div>" * depth + "<p>after"]) == ["deep text after"]


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(8)
    table = lambda *shape: (x := rng.random(shape)) / x.sum(axis=-1, keepdims=True)
    model = markov_model.MarkovModel(table(markov_model.STATES), table(markov_model.STATES, markov_model.STATES), table(markov_model.STATES, 5))
    sequences = [np.array(s) for s in ([3], [0, 4, 4], [1, 2], [])]
    sums = []
    for s in sequences[:3]:
        paths = np.zeros(1)
        states = np.indices([markov_model.STATES] * len(s)).reshape(len(s), -1)
        paths = model.start[states[0]] * model.emits[states[0], s[0]]
        for t in range(1, len(s)):
            paths = paths * model.moves[states[t - 1], states[t]] * model.emits[states[t], s[t]]
        sums.append(math.log10(paths.sum()))
    assert np.allclose(model.log10_likelihood(sequences[:3], np.ones(5)), sums)


def test_starts_are_learned_from_the_beginnings_of_texts(spark):
    # Long texts whose first token occurs nowhere else.
    rows = [(True, (np.array([0] + [1 + (i + j) % 3 for j in range(1000)] + [4], "<i2").tobytes(),)) for i in range(40)]
    encoded = spark.createDataFrame(rows, "known boolean, tokens struct<classes binary>")
    model = markov_model.train(encoded, np.array([1, 333, 333, 334, 1]) / 1002, passes=12)
    assert model.start @ model.emits[:, 0] > 0.5 * model.emits[:, 0].max()


def test_words_with_a_class_of_their_own_grow_with_the_vocabulary(spark):
    counts = spark.range(1, 3001).selectExpr("id AS word", "cast(id % 7 AS int) AS ending", "10L AS n")
    vocabulary = markov_model.Vocabulary.of(counts)
    assert len(set(vocabulary.classes)) == 3000 and math.isclose((vocabulary.spread - 1).sum(), 33_001)


def test_scores_beat_counts_on_held_out_texts(spark):
    rng = np.random.default_rng(9)
    speak = lambda letters: " ".join("".join(rng.choice(list(letters), 2)) for _ in range(60))
    rows = [(i, speak("abcde" if i % 2 else "vwxyz")) for i in range(300)] + [(900, None), (901, "Unseen WORDS"), (None, "ab")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")
    known = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))
    scored = markov_model.score(docs, ["doc_id"], "text", known).collect()
    counts = Counter()
    for i, t in rows:
        if i is None or i % 5:
            counts.update([*(t or "").lower().split(), 0])
    total = sum(counts.values())
    for r in scored:
        tokens = [*(dict(rows)[r.doc_id] or "").lower().split(), 0]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in scored if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)
    assert all(r.score <= 0 for r in markov_model.score(docs, ["doc_id"], "text", F.lit(False)).collect())
