"""The pipeline's stages on small tables with null, empty and repeated rows."""

from collections import Counter

import pytest

import corpus_pipeline as stages

DOCS = "doc_id long, source string, lang string, text string, n_chars int, note string"


def documents(spark, texts):
    """Documents with the given (doc_id, source, text) and a column that the stages do not know."""
    rows = [(i, source, None, text, len(text or ""), f"note {i}") for i, source, text in texts]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture
def odd(spark):
    """Texts made up for the tests: null, empty, blank and repeated ones, and a row without any value."""
    long = " ".join(f"word{i}" for i in range(300))
    return documents(
        spark,
        [(1, "a", long), (2, "a", long.upper()), (3, "b", long + " end"), (4, "b", None), (5, None, ""), (6, "b", " \n"), (7, "a", "another text"), (7, "a", "another text"), (None, None, None)],
    )


def test_one_document_of_each_group_stays(spark, odd):
    kept = stages.drop_near_duplicates(spark, odd, "")
    assert kept.columns == odd.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, 6, 7, None])


def test_personal_data_is_masked_and_lengths_follow(spark, odd):
    found = documents(spark, [(10, "a", "Write to ann.lee@example.org or 192.0.2.7 today."), (11, "a", None), (12, "a", "Nothing to hide.")])
    rows = {r.doc_id: r for r in stages.mask_personal_data(spark, found.union(odd), "").collect()}
    assert "ann.lee" not in rows[10].text and "192.0.2.7" not in rows[10].text
    assert rows[10].text.startswith("Write to ") and rows[10].text.endswith(" today.") and rows[10].note == "note 10"
    assert rows[12].text == "Nothing to hide." and len(rows[1].text.split()) == 300
    assert all(r.n_chars == len(r.text) for r in rows.values() if r.text)
    bare = stages.mask_personal_data(spark, found.select("doc_id", "text"), "")
    assert bare.columns == ["doc_id", "text"] and bare.count() == 3


def test_sources_are_mixed_in_whole_documents(spark, odd):
    docs = documents(spark, [(i, "ab"[i % 2], "five words in this text") for i in range(400)]).union(odd.filter("text IS NULL OR text = ''"))
    mixed = stages.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    shares = Counter(r.source for r in mixed.collect())
    assert set(shares) == {"a", "b"} and shares["a"] + shares["b"] == pytest.approx(400, abs=2)
    assert shares["b"] == pytest.approx(2 * shares["a"], abs=4)


def test_every_document_is_packed(spark, odd):
    pieces = stages.pack_sequences(spark, odd, "").collect()
    assert {p.doc_id for p in pieces} == {1, 2, 3, 4, 5, 6, 7, None}
    assert sum(p.length for p in pieces if p.doc_id == 7) == 2 * next(p.doc_tokens for p in pieces if p.doc_id == 7)


def test_stages_take_empty_tables(spark, odd):
    for _, stage in stages.STAGES[1:]:
        assert stage(spark, odd.limit(0), "").count() == 0


def test_kept_documents_are_not_broadcast(spark, odd, capsys):
    stages.drop_near_duplicates(spark, odd, "").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
