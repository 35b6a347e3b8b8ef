"""Sequences, source shares and shard placement, against round trips and brute force."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logfold.llm import mixing, packing, sharding

DOCS = "doc_id long, text string, source string, size string"


def texts():
    """Texts made up for the tests, some of them null, blank, repeated or long."""
    made = [None, "", " \n ", "one", "one", "Ärger 😀 it's 42!\n\n  tail  ", "a <|endoftext|> b"]
    return [*made, *["word " * n for n in (3, 300, 1100, 2100, 9000)], *[f"text {i} " * (i % 90) for i in range(300)]]


def test_every_token_lies_in_one_piece_and_little_is_padded(spark):
    rows = [(i if i != 4 else 3, t, "s", "clash") for i, t in enumerate(texts())] + [(None, "no key", None, None)]
    pieces = packing.pack(spark.createDataFrame(rows, DOCS).coalesce(1), "doc_id", "text", packing.default_vocabulary(), 256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter((k, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (1,)) for k, t, *_ in rows)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for key, own in by_doc.items():
        if sum(k == key for k, _ in expected.elements()) == 1:
            own.sort(key=lambda p: p.start)
            ids = tuple(np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist())
            assert expected[key, ids] == 1 and all(p.doc_tokens == len(ids) for p in own)
            assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert sum(p.length for p in pieces) == sum(len(ids) * n for (_, ids), n in expected.items())
    assert sum(p.length for p in pieces) >= 0.97 * 256 * len(by_sequence)


def water_fill(sizes, weights, cap):
    """Shares out all sizes by weight, again and again, until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(cap * sizes[s] for s in full)
        target = {s: cap * sizes[s] if s in full else rest * w[s] / sum(w[x] for x in names if x not in full) for s in names}
        over = {s for s in names if s not in full and target[s] > cap * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def test_sources_reach_their_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "w", s, str(rng.integers(0, 200))) for s, n in (("a", 700), ("b", 12), ("é", 90), (None, 40), ("Z", 5)) for i in range(n)]
    rows += [(None, "w", "a", "7"), (None, "w", "a", "7")]
    docs = spark.createDataFrame(rows, DOCS)
    run = lambda: sorted(mixing.mix(docs, "doc_id", "source", F.col("size").cast("long")).select("doc.source", "size", "target", "copies", "partial").collect(), key=repr)
    mixed = run()
    assert mixed == run() and len(mixed) == len(rows)
    sizes = Counter()
    for _, _, s, n in rows:
        sizes[s] += int(n)
    target = water_fill(sizes, (1, 2, 3), 3)
    taken = Counter()
    for r in mixed:
        assert r.target == pytest.approx(target[r.source]) and r.size * r.copies + r.partial <= 3 * r.size
        taken[r.source] += r.size * r.copies + r.partial
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert mixing.mix(docs.limit(0), "doc_id", "source", F.lit(1)).count() == 0


def test_shards_are_even_and_few_rows_move(spark):
    names = [f"s{i}" for i in range(10)]
    full, less = sharding.fill_table(names, 5003), sharding.fill_table(names[:-1], 5003)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    assert sum(a != b for a, b in zip(full, less) if a != 9) < 0.1 * 5003
    rows = [(i, "t", "s", str(i)) for i in range(500)] + [(1, "t", "s", "1")] + [(None, "t", "s", str(i)) for i in range(500)]
    placed = sharding.place(spark.createDataFrame(rows, DOCS), "doc_id", names, 5003, spare_keys=["size"]).collect()
    assert len(placed) == len(rows) and len({r.shard for r in placed if r.doc_id == 1}) == 1
    assert len({r.shard for r in placed if r.doc_id is None}) == 10
    with pytest.raises(ValueError):
        sharding.fill_table(names, 5000)
