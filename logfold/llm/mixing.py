"""Mixing the sources of a corpus to target weights without over-repeating any.

Every source has a weight. The size of the mix is shared out by weight, but no
source may be repeated more than ``max_epochs`` times: what a small source
cannot give goes to the others, again by weight, until none is above its cap.
A source whose target is 2.4 times its size is then taken twice as a whole, and
a seeded choice of its documents, holding 0.4 of its words, a third time. The
last document of that choice is repeated in part, so that the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.llm.common import n_words, read_table, written

#: The seeded order of a source is cut into this many ranges to find where its last, partial pass ends.
RANGES = 1 << 16
#: Ranges are searched in two steps, first by groups of 2 ** GROUP_BITS ranges, so that no task orders all ranges of a source.
GROUP_BITS = 8


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row ``source``, ``source_size`` per source.

    Sources in code-point order (null last) get ``weights`` in turn. With
    the sources ordered by cap / weight, those that reach their cap are the
    first ones, and the level that the others share is the highest level
    any such split gives; so the repeated resharing needs no loop.
    """
    everything = Window.partitionBy()
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    rows = Window.orderBy("full_at", "place")
    w = F.get(F.array(*[F.lit(float(x)) for x in weights]), (F.col("place") % len(weights)).cast("int"))
    return (
        sizes.withColumn("place", F.row_number().over(by_source) - 1)
        .withColumn("w", w)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("cap") / F.col("w"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("given", F.coalesce(F.sum("cap").over(rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open_w", F.sum("w").over(rows.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max((F.col("total") - F.col("given")) / F.col("open_w")).over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("w")).alias("target"))
    )


def _range_with_end(sizes: DataFrame, spot: str, size: Column, start: Column) -> DataFrame:
    """Per source, ``end``: the last range ``spot`` that begins before the quota is filled, and the words ``before`` it."""
    before = start + F.sum(size).over(Window.partitionBy("of").orderBy(spot)) - size
    last = F.max(F.when(F.col("before") < F.col("quota"), F.struct(spot, "before"))).alias("end")
    return sizes.withColumn("before", before).groupBy("of", "source_size", "target", "whole", "quota").agg(last)


def mix(
    docs: DataFrame,
    key: str,
    source: str,
    size: Column,
    weights: tuple[float, ...] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes every document.

    Returns one row per row of ``docs``: ``doc`` (a struct of all its
    columns), ``size``, ``source_size``, ``target`` (its source's),
    ``copies`` (whole repetitions, 0 to ``max_epochs``) and ``partial``
    (leading words of one more repetition, 0 for all but one document of a
    source at most). Reruns agree, since the choice depends on ``seed``, the
    key and the size only. Documents without words are never taken; an empty
    table gives an empty result; a null source is a source of its own.

    The end of a source's partial pass is found from word counts per range
    of the seeded order, and only the documents of that one range are
    sorted, so a source with a third of all rows makes no large task and
    texts are not moved.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), size.alias("size"), F.col(key).alias("key"))
    rows = rows.withColumn("spot", F.xxhash64(F.lit(seed), "key", "size"))
    rows = rows.withColumn("part", F.pmod(F.shiftrightunsigned("spot", 48), F.lit(RANGES)).cast("int"))
    parts = written(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "mixing")
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (
        targets.withColumn("whole", F.floor(rate + F.lit(1e-12)).cast("int"))
        .withColumn("quota", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
        .select(F.col("source").alias("of"), "source_size", "target", "whole", "quota")
    )
    groups = parts.groupBy("source", F.shiftright("part", GROUP_BITS).alias("group")).agg(F.sum("part_size").alias("group_size"))
    groups = groups.join(targets, F.col("source").eqNullSafe(F.col("of")))
    groups = _range_with_end(groups, "group", F.col("group_size"), F.lit(0)).withColumnsRenamed({"end": "group_end"})
    inside = F.col("of").eqNullSafe(F.col("source")) & (F.shiftright("part", GROUP_BITS) == F.col("group_end.group"))
    ends = _range_with_end(groups.join(parts, inside, "left"), "part", F.col("part_size"), F.col("group_end.before"))
    ends = ends.select("of", "source_size", "target", "whole", "quota", F.coalesce("end.part", F.lit(-1)).alias("end_part"), "end.before")
    rows = rows.join(written(ends, "mixing"), F.col("source").eqNullSafe(F.col("of")))
    inner = Window.partitionBy("of").orderBy("spot", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    left = F.round("quota").cast("long") - F.col("before") - F.sum("size").over(inner) + F.col("size")
    passed = F.when(F.col("part") < F.col("end_part"), F.col("size")).otherwise(F.lit(0))
    settled = rows.filter(F.col("part") != F.col("end_part")).withColumn("more", passed.cast("long"))
    last = rows.filter(F.col("part") == F.col("end_part")).withColumn("more", F.greatest(F.lit(0), F.least(left, "size")))
    full = (F.col("size") > 0) & (F.col("more") == F.col("size"))
    return settled.unionByName(last).select(
        "doc",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, F.col("whole") + full.cast("int")).otherwise(0).alias("copies"),
        F.when(full, F.lit(0)).otherwise(F.col("more")).cast("long").alias("partial"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    docs = read_table(spark, data_dir, "documents")
    sizes = written(docs.select("doc_id", "source", n_words(F.col("text")).alias("words")), "mixing")
    taken = (F.col("size") * F.col("copies") + F.col("partial")).alias("taken")
    return mix(sizes, "doc_id", "source", F.col("words")).select("doc.doc_id", "size", "source_size", "target", taken)
