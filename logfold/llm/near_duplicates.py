"""Near-duplicate documents through MinHash bands, odd sketches and exact checks.

A document is the set of its word shingles. Equal sets are one node. Every node
carries an odd sketch: its MinHash values folded into a bitmap of parities, so
that the population count of two XORed bitmaps tells precisely how many values
differ. Nodes that share a band of MinHash values are compared by their sketches
alone, and those that could be alike form families. Only within a family are
texts brought together, to confirm links on their full sets.

Large bands and families are cut into blocks that meet in pairs, each pair a
task of its own, and a node already linked to a group is not compared again, so
near copies cost about one comparison per member, not one per pair.

All joins merge sorted rows. Every table here grows with the documents, and the
driver, through which a broadcast would go, need not hold any of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.common import read_table, written
from logfold.llm.components import components

#: MinHash values per set and bits of its odd sketch.
SAMPLES, BITS = 160, 512
#: Members up to which a band (of sketches) and a family (of texts) are one block.
BAND_BLOCK, FAMILY_BLOCK = 4096, 128

_RANDOM = np.random.default_rng(5)
_FLIPS = _RANDOM.integers(0, 2**32, SAMPLES, np.uint32)
_FACTORS = _RANDOM.integers(0, 2**31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)
_SALTS = _RANDOM.integers(0, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)


def band_rows(share: float) -> int:
    """The longest bands that lose a pair of similarity ``share`` with a chance of at most 1 in 100,000."""
    fits = [r for r in range(1, 11) if (1 - share**r) ** (SAMPLES // r) <= 1e-5]
    return max(fits, default=1)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The sorted 64-bit hashes of the distinct runs of ``words`` words; a shorter text is one run."""
    split = text.lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    flat = np.empty(len(split), object)
    flat[:] = split
    h = pd.util.hash_array(flat, categorize=False)
    runs = max(1, len(h) - words + 1)
    width = min(words, len(h))
    mixed = np.full(runs, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ h[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """SAMPLES MinHash values of a set that is not empty."""
    low = np.full(SAMPLES, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):
        low = np.minimum(low, ((short[i : i + 4096, None] ^ _FLIPS) * _FACTORS).min(axis=0))
    return low


def odd_sketch(values: np.ndarray) -> np.ndarray:
    """MinHash values folded into BITS parities: each value flips one bit."""
    spots = ((values.astype(np.uint64) + np.uint64(1)) * _SALTS >> np.uint64(40)) % np.uint64(BITS)
    return np.packbits(np.bincount(spots.astype(np.int64), minlength=BITS) & 1)


def sketch_distance(share: float) -> float:
    """The bits in which the sketches of two sets of similarity ``share`` differ on average."""
    return BITS / 2 * (1 - (1 - 2 / BITS) ** (2 * SAMPLES * (1 - share)))


def link(sizes: np.ndarray, sketches: np.ndarray, percent: int, sets: list[np.ndarray] | None = None) -> np.ndarray:
    """For every set the first one that it is linked with, over any number of links.

    Sets are linked if 100 * intersection >= ``percent`` * union. A sketch
    rules a pair out only when it differs by what is typical of a similarity
    lower by 0.25, about six standard deviations from the limit. Without the
    ``sets``, all pairs that are not ruled out by sketch and size are linked.
    """
    limit = sketch_distance(percent / 100 - 0.25)
    roots, waiting = np.arange(len(sizes)), np.arange(len(sizes))
    if sets:
        codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
        inside = np.zeros(max(c.max() for c in codes) + 1, bool)
    while len(waiting):
        root, queue, waiting = waiting[0], [waiting[0]], waiting[1:]
        while queue and len(waiting):
            node = queue.pop()
            apart = np.bitwise_count(sketches[waiting] ^ sketches[node]).sum(axis=1)
            ratio = 100 * np.minimum(sizes[waiting], sizes[node]) >= percent * np.maximum(sizes[waiting], sizes[node])
            linked = (apart <= limit) & ratio
            if sets:
                inside[codes[node]] = True
                for i in np.flatnonzero(linked):
                    other = waiting[i]
                    shared = int(inside[codes[other]].sum())
                    linked[i] = 100 * shared >= percent * (sizes[node] + sizes[other] - shared)
                inside[codes[node]] = False
            roots[waiting[linked]] = root
            queue += waiting[linked].tolist()
            waiting = waiting[~linked]
    return roots


def _signatures(docs: DataFrame, words: int, rows: int) -> DataFrame:
    """``key``, ``mark`` (of its text) and per set: size, digest, band hashes and odd sketch."""

    @F.pandas_udf("n long, digest binary, bands array<long>, sketch binary")
    def sign(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            shingles = shingle_set(text, words)
            if not len(shingles):
                out.append((0, None, None, None))
                continue
            values = min_hashes(shingles)
            bands = values[: SAMPLES // rows * rows].reshape(-1, rows).astype(np.uint64)
            mixed = np.arange(len(bands), dtype=np.uint64)
            for i in range(rows):
                mixed = (mixed ^ bands[:, i]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
            out.append((len(shingles), digest, mixed.view(np.int64), odd_sketch(values).tobytes()))
        return pd.DataFrame(out, columns=["n", "digest", "bands", "sketch"])

    return docs.select("key", F.xxhash64("text").alias("mark"), F.monotonically_increasing_id().alias("row"), sign("text").alias("s")).select("key", "mark", "row", "s.*")


def _in_pairs(members: DataFrame, group: str, block: int, spread: float) -> DataFrame:
    """Adds ``pair``: the pairs of blocks of its ``group`` in which a row of ``members`` takes part.

    The column ``members`` holds the size of the group. Up to ``block``
    members are one block; more are cut into ``spread`` times the square root
    of their number, so that both the blocks and their number grow slowly.
    """
    blocks = F.when(F.col("members") <= block, 1).otherwise(F.ceil(F.sqrt("members") * spread)).cast("int")
    cut = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: (j != F.col("block")) | (F.col("blocks") == 1))
    pair = F.least("block", "other").cast("long") * F.col("blocks") + F.greatest("block", "other")
    return cut.withColumn("other", F.explode(others)).withColumn("pair", pair).withColumnRenamed(group, "group")


def _links(members: DataFrame, percent: int, words: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of each ``pair`` of blocks, enough to connect all that are linked.

    With ``words`` links are confirmed on the shingle sets of ``text``,
    without it they are all that sketches and sizes do not rule out.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple] = {}
        current, out = None, []

        def close() -> None:
            if len(held) > 1:
                nodes, (sizes, sketches, sets) = list(held), zip(*held.values())
                bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(nodes), -1)
                roots = link(np.array(sizes), bits, percent, list(sets) if words else None)
                out.extend((nodes[i], nodes[r]) for i, r in enumerate(roots) if i != r)
            held.clear()

        for batch in batches:
            texts = batch["text"] if words else batch["node"]
            for group, node, n, sketch, text in zip(zip(batch["group"], batch["pair"]), batch["node"], batch["n"], batch["sketch"], texts):
                if group != current:
                    close()
                    current = group
                if node not in held:
                    held[node] = (n, sketch, shingle_set(text, words) if words else None)
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")
            out.clear()
        close()
        yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    rows = members.select("group", "pair", "node", "n", "sketch", *["text"] * bool(words))
    return rows.repartition("group", "pair").sortWithinPartitions("group", "pair", "node").mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, key: str, text: str, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every document.

    Two documents are linked if their shingle sets have a Jaccard similarity
    of at least ``percent`` / 100. Words are split at ASCII white space, and
    A-Z count as a-z. Returns one row per row of ``docs``: ``key``,
    ``n_shingles``, ``component_id`` (the smallest key reachable over links,
    its own included), ``kept`` (whether that is its own key) and ``mark``
    (the xxhash64 of its text, to tell rows with one key apart).

    A text that is null or has no words has an empty set and is linked with
    nothing. Repeated rows fall into one group and are marked alike. A row
    without a key links others, but is never the kept one of a group that
    has a key. An empty table gives an empty result.
    """
    rows = band_rows(percent / 100)
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    signed = written(_signatures(docs, words, rows), "near_duplicates")
    sets = signed.filter("n > 0").groupBy("digest").agg(
        F.min(F.struct("row", "key", "mark", "n", "sketch", "bands")).alias("first"), F.min("key").alias("low")
    )
    sets = written(sets.select("digest", "low", "first.*").withColumnRenamed("row", "node"), "near_duplicates")
    banded = sets.select("node", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    met = banded.join(crowded.hint("merge"), "band").join(sets.select("node", "n", "sketch").hint("merge"), "node")
    families = components(_links(_in_pairs(met, "band", BAND_BLOCK, BAND_BLOCK**-0.5), percent))

    sizes = families.groupBy("component").agg(F.count("*").alias("members"))
    members = sets.select("node", F.col("key").alias("of"), F.col("mark").alias("text_mark"), "n", "sketch")
    members = members.join(families.hint("merge"), "node").join(sizes.hint("merge"), "component")
    texts = docs.join(members.hint("merge"), F.col("key").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("text_mark")))
    groups = components(_links(_in_pairs(texts, "component", FAMILY_BLOCK, 0.4), percent, words))

    lows = sets.select("node", "low").join(groups.hint("merge"), "node").groupBy("component").agg(F.min("low").alias("group_low"))
    joined = groups.join(lows.hint("merge"), "component").select("node", "group_low")
    found = sets.join(joined.hint("merge"), "node", "left").select("digest", F.coalesce("group_low", "low").alias("component_id"))
    own = signed.select("key", "n", "digest", "mark").join(found.hint("merge"), "digest", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key"))
    return own.select(
        F.col("key").alias(key),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"),
        "mark",
    )


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word shingles of 85% similarity."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text", words=3, percent=85)
    return groups.drop("mark")
