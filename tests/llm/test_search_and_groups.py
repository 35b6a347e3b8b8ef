"""Top-k search, near-duplicates and components against brute force."""

import numpy as np
from pyspark.sql import functions as F

from logfold.llm import components as graph
from logfold.llm import near_duplicates, topk_search
from logfold.llm.components import components


def test_top_k_equals_a_full_search(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(0, 1, 8) * (1 + i % 3)).round(2).tolist(), "x") for i in range(900)]
    rows += [rows[100], (7, rows[9][1], "x"), (2000, None, "x"), (2100, [1.0, None] * 4, "x"), (2200, [float("nan")] * 8, "x"), (None, [0.0] * 8, "x"), (2300, [1.0, 2.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>, score string")
    got = topk_search.top_k(df, "vec_id", "v", F.col("vec_id") % 100 == 0, k=5).collect()
    whole = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v, _ in rows if i is not None and v and len(v) == 8 and None not in v and np.isfinite(v).all()]
    expected = []
    for at, (q, x) in enumerate(whole):
        if q % 100 == 0:
            others = sorted((-int(x @ y), i) for j, (i, y) in enumerate(whole) if j != at)[:5]
            expected += [(q, n, i, -s) for n, (s, i) in enumerate(others, 1)]
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert topk_search.top_k(df.limit(0), "vec_id", "v", F.lit(True)).count() == 0


def test_queries_skip_regions_out_of_reach(spark, monkeypatch):
    """Vectors made up in 16 tight clusters: results equal a full search though most regions are skipped."""
    monkeypatch.setattr(topk_search, "PART", 100)
    sent = []
    monkeypatch.setattr(topk_search, "_reached", lambda *a, find=topk_search._reached: sent.append(find(*a)) or sent[0])
    rng = np.random.default_rng(8)
    centres = np.linalg.qr(rng.normal(0, 1, (16, 16)))[0]
    x = centres[np.arange(1600) % 16] + rng.normal(0, 0.01, (1600, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, v array<double>")
    got = topk_search.top_k(df, "vec_id", "v", F.col("vec_id") % 50 == 0, k=5).collect()
    whole = np.floor(1024 * x).astype(int)
    expected = [(q, n, i, int(whole[q] @ whole[i])) for q in range(0, 1600, 50) for n, i in enumerate(sorted((i for i in range(1600) if i != q), key=lambda i: (-(whole[q] @ whole[i]), i))[:5], 1)]
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert sent[0].count() < 0.3 * 32 * 16


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(4).permutation(200).tolist()
    links = [(a, b) for a, b in zip(order, order[1:])] + [(500, 501), (501, 500), (502, 502)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(200)}, 500: 500, 501: 500}


def test_a_rising_chain_takes_few_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(graph, "written", lambda df, job, write=graph.written: steps.append(job) or write(df, job))
    links = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    assert components(links).filter("component = 0").count() == 1001
    assert len(steps) <= 16


def test_texts_meet_only_where_sketches_are_alike(spark, monkeypatch):
    """Texts that share a fifth of their words: they meet in bands by chance, but no text is moved."""
    monkeypatch.setattr(near_duplicates, "band_rows", lambda share: 1)
    moved = []
    monkeypatch.setattr(near_duplicates, "_links", lambda m, p, words=None, find=near_duplicates._links: (words and moved.append(m.count())) or find(m, p, words))
    texts = [" ".join([*(f"common{j}" for j in range(40)), *(f"own{i}x{j}" for j in range(160))]) for i in range(60)]
    df = spark.createDataFrame([*enumerate(texts), (99, texts[7] + " more")], "doc_id long, text string")
    groups = near_duplicates.near_duplicates(df, "doc_id", "text").collect()
    assert {r.doc_id for r in groups if not r.kept} == {99} and moved == [2]


def test_groups_equal_pairwise_comparison(spark):
    rng = np.random.default_rng(6)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    base = [[word() for _ in range(120)] for _ in range(5)]
    rows = []
    for i in range(400):
        words = list(base[i % 5])
        for _ in range(i % 12):
            words[rng.integers(len(words))] = word()
        rows.append((i, " ".join(words)))
    rows += [(900, None), (901, ""), (902, "Two Words"), (903, "two\twords"), (904, "two"), (3, rows[3][1]), (None, rows[8][1])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    got = near_duplicates.near_duplicates(df, "doc_id", "text", words=3, percent=85).collect()
    shingles = []
    for _, text in rows:
        w = (text or "").lower().split()
        shingles.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    low = list(range(len(rows)))
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if a and low[i] != low[j] and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(low[i], low[j]), min(low[i], low[j])
                low = [new if x == old else x for x in low]
    smallest = {g: min((k for (k, _), x in zip(rows, low) if x == g and k is not None), default=None) for g in low}
    expected = [(k, len(s), smallest[g], k == smallest[g]) for (k, _), s, g in zip(rows, shingles, low)]
    assert sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got), key=repr) == sorted(expected, key=repr)
    assert near_duplicates.near_duplicates(df.limit(0), "doc_id", "text").count() == 0


def test_tables_of_documents_are_never_broadcast(spark, monkeypatch, capsys):
    for module in (graph, near_duplicates):
        monkeypatch.setattr(module, "written", lambda df, job, write=module.written: df.explain() or write(df, job))
    texts = [" ".join(f"word{i // 3}x{j}" for j in range(50)) + f" {i}" for i in range(30)]
    groups = near_duplicates.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), "doc_id", "text")
    groups.explain()
    plans = capsys.readouterr().out
    assert groups.filter("kept").count() == 10
    assert plans.count("SortMergeJoin") > 5 and "Broadcast" not in plans
