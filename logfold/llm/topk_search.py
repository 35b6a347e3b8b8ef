"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are kept in blocks of neighbours. A block knows the highest and lowest
value of each dimension, so the sum of the best products per dimension bounds
every score in it. A query visits blocks from the highest bound down, scores a
whole block at once from its stored rows, and stops when the next bound is
below its k-th best score. No block that could matter is left out.

The same bounds work across tasks. The whole table is cut into regions of near
vectors; a query is first searched where its bound is highest, and then sent
only to regions whose bound reaches the k-th best score found there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.llm.common import read_table, written

#: Vectors per block, and per group of blocks and of queries that meet in one task.
BLOCK, PART, QUERIES = 128, 8192, 16384
#: Regions are 2**LEVELS at most; their borders are learned from at most SAMPLE vector components, their bounds from all vectors.
LEVELS, SAMPLE = 10, 2**20


def _near_order(x: np.ndarray) -> np.ndarray:
    """An order in which close rows stand together: halves by the widest dimension, again and again."""
    done, todo = [], [np.arange(len(x))]
    while todo:
        rows = todo.pop()
        if len(rows) <= BLOCK:
            done.append(rows)
            continue
        widest = np.argmax(np.var(x[rows].astype(np.float64), axis=0))
        rows = rows[np.argsort(x[rows, widest], kind="stable")]
        half = (len(rows) // 2 + BLOCK - 1) // BLOCK * BLOCK
        todo += [rows[half:], rows[:half]] if half < len(rows) else [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return np.concatenate(done)


def search_block_wise(x: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best scores and ids per query, best first, ties to the smaller id; short lists end in -inf."""
    order = _near_order(x)
    x, ids = x[order], ids[order]
    starts = np.arange(0, len(x), BLOCK)
    highest, lowest = np.maximum.reduceat(x, starts), np.minimum.reduceat(x, starts)
    zero = queries.dtype.type(0) if queries.dtype != object else 0
    bounds = np.maximum(queries, zero) @ highest.T + np.minimum(queries, zero) @ lowest.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf, bounds.dtype)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    for turn in range(len(starts)):
        block = visits[:, turn]
        open_ = np.flatnonzero(bounds[np.arange(len(queries)), block] >= best[:, -1])
        if not len(open_):
            break
        for b in np.unique(block[open_]):
            q = open_[block[open_] == b]
            rows = slice(starts[b], starts[b] + BLOCK)
            scores = np.concatenate([best[q], queries[q] @ x[rows].T], axis=1)
            names = np.concatenate([found[q], np.broadcast_to(ids[rows], (len(q), len(ids[rows])))], axis=1)
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best[q], found[q] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    return best, found


def _whole(vectors: pd.Series, scale: float) -> np.ndarray:
    return np.floor(np.stack(vectors.to_list()).astype(np.float64) * scale)


def _cut(x: np.ndarray) -> tuple[int, float]:
    """The dimension and value at which two parts of ``x``, each a quarter of it or more, are most alike inside.

    Looks at the four dimensions that vary most. Without such a cut all rows stay together.
    """
    best, found = -1.0, (0, np.inf)
    left = np.arange(1, len(x))[:, None]
    for dim in np.argsort(-x.var(axis=0), kind="stable")[:4] if len(x) > 3 else []:
        ordered = x[np.argsort(x[:, dim], kind="stable")]
        sums = ordered.cumsum(axis=0)
        alike = (sums[:-1] ** 2 / left + (sums[-1] - sums[:-1]) ** 2 / (len(x) - left)).sum(axis=1)
        alike[(ordered[1:, dim] == ordered[:-1, dim]) | (np.minimum(left, len(x) - left)[:, 0] < len(x) / 4)] = -1.0
        if alike.max() > best:
            best, found = alike.max(), (dim, ordered[alike.argmax(), dim])
    return found


class Regions:
    """A binary tree of cuts over vectors of one length, with the bounds of each region.

    Vectors of another length lie in region -1, which has no bounds.
    """

    def __init__(self, sample: np.ndarray, levels: int, length: int):
        self.levels, self.length = levels, length
        self.dims, self.cuts = np.zeros(2**levels, int), np.zeros(2**levels)
        inside = {0: sample}
        for node in range(2**levels - 1):
            x = inside.pop(node)
            self.dims[node], self.cuts[node] = _cut(x)
            right = x[:, self.dims[node]] > self.cuts[node]
            inside[2 * node + 1], inside[2 * node + 2] = x[~right], x[right]

    def of(self, x: np.ndarray) -> np.ndarray:
        """The region of every row of ``x``."""
        if x.shape[1] != self.length:
            return np.full(len(x), -1)
        node = np.zeros(len(x), int)
        for _ in range(self.levels):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.dims[node]] > self.cuts[node])
        return node - (2**self.levels - 1)

    def measure(self, rows: DataFrame, scale: float) -> None:
        """Takes the number of vectors, and the highest and lowest value of each dimension, from all ``rows``."""
        schema = "region int, members long, highest array<double>, lowest array<double>"

        def boxes(batches):
            for batch in batches:
                for _, same in batch.groupby("n"):
                    x = _whole(same["x"], scale)
                    at = self.of(x)
                    for region in np.unique(at):
                        own = x[at == region]
                        box = (own.max(axis=0), own.min(axis=0)) if region >= 0 else ([], [])
                        yield pd.DataFrame([(region, len(own), *box)], columns=["region", "members", "highest", "lowest"])

        def merge(parts: pd.DataFrame) -> pd.DataFrame:
            highest, lowest = np.stack(parts["highest"]).max(axis=0), np.stack(parts["lowest"]).min(axis=0)
            return pd.DataFrame([(parts["region"][0], parts["members"].sum(), highest, lowest)], columns=parts.columns)

        found = rows.select("x", "n").mapInPandas(boxes, schema).groupBy("region").applyInPandas(merge, schema).collect()
        self.parts = {r.region: -(-r.members // PART) for r in found}
        bounded = sorted((r for r in found if r.region >= 0), key=lambda r: r.region)
        self.names = np.array([r.region for r in bounded], int)
        self.highest = np.array([r.highest for r in bounded]).reshape(-1, self.length)
        self.lowest = np.array([r.lowest for r in bounded]).reshape(-1, self.length)

    def bounds(self, q: np.ndarray) -> np.ndarray:
        """No score of a query with a vector of a region (in the order of ``names``) is above these, rounding included."""
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        size = np.abs(q) @ np.maximum(np.abs(self.highest), np.abs(self.lowest)).T
        return up @ self.highest.T + down @ self.lowest.T + 1e-9 * size


def _best_in_parts(rows: DataFrame, sent: DataFrame, search) -> DataFrame:
    """Searches each query of ``sent`` in the one ``part`` of ``rows`` it is sent to."""
    loads = sent.groupBy("part").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("groups"))
    near = rows.join(loads, "part").select("id", "x", "n", "part", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("g"))
    far = sent.join(loads, "part").select("id", "copy", "x", "n", "part", F.pmod(F.xxhash64("id", "copy"), "groups").cast("int").alias("g"))
    by = ["part", "g", "n"]
    return near.groupBy(*by).cogroup(far.groupBy(*by)).applyInPandas(search, "query_id long, copy long, own long, id long, score long")


def _reached(asked: DataFrame, regions: Regions, scale: float) -> DataFrame:
    """Sends every query to the parts, but its first, of all regions that could hold one of its best scores."""

    @F.pandas_udf("array<int>")
    def reach(vectors: pd.Series, least: pd.Series) -> pd.Series:
        out = []
        for x, limit in zip(vectors, least):
            if len(x) != regions.length:
                out.append([-1])
                continue
            bounds = regions.bounds(np.floor(np.asarray(x, float) * scale)[None])[0]
            enough = -np.inf if pd.isna(limit) else limit - 1e-9 * abs(limit)
            out.append(regions.names[np.maximum(bounds, -(2.0**63)) >= enough].tolist())
        return pd.Series(out)

    parts = asked.sparkSession.createDataFrame(list(regions.parts.items()), "region int, parts int")
    sent = asked.withColumn("region", F.explode(reach("x", F.col("least").cast("double")))).join(F.broadcast(parts), "region")
    sent = sent.withColumn("sub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    sent = sent.withColumn("to", F.shiftleft(F.col("region").cast("long"), 32) + F.col("sub")).filter("to != part")
    return sent.select("id", "copy", "x", "n", F.col("to").alias("part"))


def top_k(vectors: DataFrame, key: str, vector: str, is_query, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` other rows of highest inner product.

    Components are turned into ``floor(scale * x)`` and scores are exact
    integers, held within the range of a long. Returns ``query_id``,
    ``rank`` (from 1), ``key`` and ``score``; equal scores go to the smaller
    key. Null vectors, vectors with null or non-finite components and rows
    without a key take no part, and only vectors of equal length are
    compared. A query does not find its own row but does find copies of it;
    a repeated query row gives its list again. Fewer rows give shorter lists.

    Queries and vectors are cut into groups of bounded size; a task searches
    one group of vectors for one group of queries and returns only the best
    of each query. Queries skip regions whose bounds rule them out.
    """
    is_bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("x"), is_query.alias("asked"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("x").isNotNull() & ~F.exists("x", is_bad)).withColumn("n", F.size("x")).filter("n > 0")
    lengths = rows.groupBy("n").count().orderBy(F.desc("count"), "n").first() or (1, 0)
    sample = rows.filter(F.col("n") == lengths[0]).select("x").orderBy(F.xxhash64("id", "x")).limit(max(1, SAMPLE // lengths[0])).collect()
    levels = min(LEVELS, max(0, int(lengths[1]) // PART).bit_length())
    regions = Regions(np.floor(np.array([r.x for r in sample]).reshape(-1, lengths[0]) * scale), levels, lengths[0])
    regions.measure(rows, scale)

    def part(vectors: pd.Series, marks: pd.Series, place) -> pd.Series:
        out = np.zeros(len(vectors), np.int64)
        lengths = vectors.map(len).to_numpy()
        for n in np.unique(lengths):
            at = place(_whole(vectors[lengths == n], scale))
            out[lengths == n] = at * 2**32 + marks[lengths == n].to_numpy() % np.array([regions.parts[r] for r in at])
        return pd.Series(out)

    @F.pandas_udf("long")
    def own_part(vectors: pd.Series, marks: pd.Series) -> pd.Series:
        return part(vectors, marks, regions.of)

    @F.pandas_udf("long")
    def best_part(vectors: pd.Series, marks: pd.Series) -> pd.Series:
        highest = lambda q: regions.names[regions.bounds(q).argmax(axis=1)] if q.shape[1] == regions.length else regions.of(q)
        return part(vectors, marks, highest)

    asked = rows.filter("asked").select("id", "x", "n")
    asked = asked.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("x")))
    asked = written(asked.withColumn("part", best_part("x", F.xxhash64("id", "x"))), "top_k")
    rows = rows.withColumn("part", own_part("x", F.xxhash64("id", "x")))

    def search(data: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "copy", "own", "id", "score"]
        if not len(data) or not len(wanted):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
        x, q = _whole(data["x"], scale), _whole(wanted["x"], scale)
        if x.shape[1] * np.abs(x).max() * np.abs(q).max() >= 2**53:  # doubles would round: use integers of any size
            x, q = (np.array([[int(v) for v in r] for r in a], dtype=object) for a in (x, q))
        scores, ids = search_block_wise(x, data["id"].to_numpy(), q, k + 1)
        own = (q * q).sum(axis=1)
        at, _ = np.nonzero(scores > -np.inf)
        whole = lambda values: [max(-(2**63), min(2**63 - 1, int(v))) for v in values]
        return pd.DataFrame(
            {
                "query_id": wanted["id"].to_numpy()[at],
                "copy": wanted["copy"].to_numpy()[at],
                "own": whole(own[at]),
                "id": ids[scores > -np.inf],
                "score": whole(scores[scores > -np.inf]),
            }
        )

    first = written(_best_in_parts(rows, asked, search), "top_k")
    least = first.groupBy(F.col("query_id").alias("id"), "copy").agg(F.when(F.count("*") > k, F.min("score")).alias("least"))
    sent = written(_reached(asked.join(least, ["id", "copy"], "left"), regions, scale), "top_k")
    found = first.union(_best_in_parts(rows, sent, search))
    ranked = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "id")
    own_row = (F.col("id") == F.col("query_id")) & (F.col("score") == F.col("own"))
    best = found.withColumn("at", F.row_number().over(ranked)).filter(F.col("at") <= k + 1)
    before = Window.partitionBy("query_id", "copy")
    best = best.withColumn("self_at", F.min(F.when(own_row, F.col("at"))).over(before)).filter("self_at IS NULL OR at != self_at")
    best = best.withColumn("rank", F.col("at") - F.coalesce((F.col("self_at") < F.col("at")).cast("int"), F.lit(0)))
    return best.filter(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar vectors for every hundredth embedding, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors, "vec_id", "embedding", F.col("vec_id") % 100 == 0)
