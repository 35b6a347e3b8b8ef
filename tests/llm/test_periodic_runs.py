"""Periodic runs against a search over all periods."""

import hashlib
import random

from logfold.llm.periodic_runs import collapse_runs, digest_runs, runs_of, suspects


def all_runs(words, exponent, shortest):
    """Every period is tried at every place; runs that a shorter period explains are left out."""
    found = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                run = words[start:i]
                least = next((q for q in range(1, period) if run[q:] == run[:-q]), period)
                if len(run) >= max(shortest, exponent * period) and least == period:
                    found.append((start, len(run), period))
                start = i - period + 1
    return sorted(found)


def made_up_words(rng):
    words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(70))]
    if words and rng.random() < 0.6:
        start = rng.randrange(len(words))
        period = 1 + (len(words) - start) // rng.randrange(3, 11)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(3)
    for _ in range(1500):
        words = made_up_words(rng)
        for exponent, shortest in ((4, 6), (2, 2)):
            expected = all_runs(words, exponent, shortest)
            assert runs_of(words, exponent, shortest) == expected
            stretches = suspects(words, exponent, shortest)
            assert all(sum(a <= s and s + n <= b for a, b in stretches) == 1 for s, n, _ in expected)


def test_texts_lose_their_repetitions(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "one", "a " * 6, "a " * 5, "x y z\n" * 9, "Ärger 😀 " * 40, "ab " * 20000]
    texts += [" ".join(made_up_words(rng) + made_up_words(rng)) for _ in range(150)]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(3, "one", "clash", 1), (None, "b " * 9, "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    found = collapse_runs(docs, ["doc_id", "runs"], "text").collect()
    digests = digest_runs(docs, "doc_id", "text").collect()
    assert len(found) == len(digests) == len(rows)
    for (key, text, *_), row, digest in zip(rows, found, digests):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words, 4, 6) if len(words) < 1000 else [(0, len(words), 1)]
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert (row.row.doc_id, row.n_words, [tuple(r) for r in row.runs], row.collapsed) == (key, len(words), runs, left)
        start, length, period = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(digest) == (
            key, len(runs), start, length, period, period and 1000 * length // period,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest(),
        )
    assert collapse_runs(docs.limit(0), ["doc_id"], "text").count() == 0
