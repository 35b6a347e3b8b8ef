"""Groups of equal texts against a comparison of whole texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logfold.llm import exact_duplicates as exact


@pytest.mark.parametrize("collide", [False, True])
def test_groups_equal_a_comparison_of_texts(spark, monkeypatch, collide):
    monkeypatch.setattr(exact, "BLOCK", 8)
    strong, attempts = exact.digest, []
    if collide:  # the first digests stand for several blocks each

        def weak(block, attempt):
            attempts.append(attempt)
            return F.substring(strong(block, attempt), 1, 1 if attempt == 0 else 32)

        monkeypatch.setattr(exact, "digest", weak)
    rng = random.Random(1)
    base = ["".join(rng.choice("ab é😀") for _ in range(rng.randrange(90))) for _ in range(60)]
    texts = [None, "", " \n", " ", "abcdefgh", "abcdefg", "abcdefgh" * 9, "abcdefgh" * 10, "a" * 64]
    texts += [re.sub("b", lambda m: rng.choice(["b", "b ", "\tb"]), rng.choice(base)) for _ in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, "abcdefgh", "clash")] * 2 + [(None, "a" * 64, "c"), (None, "alone", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string")
    got = exact.exact_duplicates(docs, "doc_id", "text").collect()

    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = defaultdict(list)
    for key, text, _ in rows:
        groups[bare(text)].append((-len(text or ""), key is None, key))
    expected = []
    for text, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        sha = hashlib.sha256(text.encode()).hexdigest()
        expected += [(m[2], members[0][2], len(members), i == 0, sha) for i, m in enumerate(members)]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert exact.exact_duplicates(docs.limit(0), "doc_id", "text").count() == 0
    assert not collide or set(attempts) == {0, 1}
