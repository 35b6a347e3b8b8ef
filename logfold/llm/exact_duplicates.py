"""Exact duplicates through names for blocks that no two contents share.

Texts are cut into blocks of a fixed size. The distinct blocks are sorted and
numbered, then the distinct pairs of neighbouring numbers, and so on until one
number stands for each whole text. Texts of one length have the same number if
and only if they are equal: no step relies on a hash being unique.

Each block's content is shuffled once, to be numbered. Afterwards blocks are
known by short digests, whose uniqueness among the numbered blocks is checked.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.common import read_table, written

#: Bytes per block.
BLOCK = 4096


def without_space(text: Column) -> Column:
    """The text without ASCII white space; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\v\f\r", "")


def digest(block: Column, attempt: int) -> Column:
    """A short stand-in for a block, another one in each attempt."""
    return F.md5(block if attempt == 0 else F.concat(F.lit(f"{attempt}:").cast("binary"), block))


def _cut(content: Column, change) -> Column:
    """``change`` applied to each block of a binary column, in order."""
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(content), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda at: change(F.substring(content, at, F.lit(BLOCK))))


def _numbered(things: DataFrame) -> DataFrame:
    """The distinct rows of ``things`` with a number ``name`` each, rising with their order inside a partition."""
    return things.distinct().sortWithinPartitions(*things.columns).withColumn("name", F.monotonically_increasing_id())


def whole_names(docs: DataFrame, keep: list[str], content: Column) -> DataFrame:
    """``keep`` as one struct ``doc`` per row, a ``row`` number, and ``size`` and ``name`` that only equal contents share."""
    for attempt in count():
        contents = docs.select(content.alias("content"))
        blocks = contents.select(F.explode(_cut(F.col("content"), lambda b: F.struct(digest(b, attempt).alias("digest"), b.alias("block")))).alias("b"))
        names = written(_numbered(blocks.select("b.*")).select("digest", "name"), "exact_duplicates")
        if names.groupBy("digest").count().filter("count > 1").isEmpty():
            break
    cut = docs.select(F.struct(*keep).alias("doc"), content.alias("content"))
    digests = _cut(F.col("content"), lambda b: digest(b, attempt))
    texts = cut.select("doc", F.monotonically_increasing_id().alias("row"), F.octet_length("content").alias("size"), digests.alias("digests"))
    texts = written(texts, "exact_duplicates")

    parts = texts.select("row", F.size("digests").alias("n"), F.posexplode("digests").alias("at", "digest"))
    parts = parts.join(names, "digest").select("row", "n", "at", "name")
    done, left = parts.filter("n = 1"), texts.agg(F.max(F.size("digests"))).first()[0] or 0
    parts = parts.filter("n > 1")
    while left > 1:
        half = lambda i: F.max(F.when(F.col("at") % 2 == i, F.col("name")))
        pairs = parts.groupBy("row", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.floor(F.col("at") / 2).cast("int").alias("at"))
        pairs = written(pairs.agg(half(0).alias("a"), F.coalesce(half(1), F.lit(-1)).alias("b")), "exact_duplicates")
        parts = pairs.join(written(_numbered(pairs.select("a", "b")), "exact_duplicates"), ["a", "b"]).select("row", "n", "at", "name")
        done, left = done.union(parts.filter("n = 1")), (left + 1) // 2
        parts = parts.filter("n > 1")
    return texts.drop("digests").join(done.select("row", "name"), "row")


def exact_duplicates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The groups of documents whose texts are equal apart from ASCII white space.

    Of each group the row with the longest original text stays, then the one
    with the smallest key; of fully repeated rows, one. Returns one row per
    row of ``docs``: ``key``, ``keep_id`` (the key of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white
    space).

    Null texts count as empty, and all empty texts are one group. Rows
    without a key take part and stay only if no longer or equally long text
    of their group has a key. An empty table gives an empty result.
    """
    content = without_space(F.col(text)).cast("binary")
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.length(text), F.lit(0)).alias("length"), content.alias("content"))
    docs = docs.withColumn("sha256", F.sha2("content", 256))
    rows = whole_names(docs, ["key", "length", "sha256"], F.col("content"))
    order = F.struct((-F.col("doc.length")).alias("length"), F.col("doc.key").isNull().alias("nameless"), F.col("doc.key").alias("key"), "row")
    groups = rows.groupBy("size", "name").agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
    return rows.join(groups, ["size", "name"]).select(
        F.col("doc.key").alias(key),
        F.col("first.key").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.col("doc.sha256").alias("text_sha256"),
    )


def drop_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text")
