"""Hard negatives: rows of another label that score close below an anchor's positives.

Every vector is stored with its norm and its angles to a few reference
directions. By the triangle inequality two vectors' angle lies between the
difference and the sum of their angles to any reference, so stored angles and
norms bound an inner product without computing it. Rows are kept in cells, by
their nearest reference. An anchor visits only cells and blocks of a cell whose
bounds overlap the scores it looks for; only their rows are scored, in whole
numbers.

The scores looked for are known early: an anchor's own cell gives a lower bound
for its best positives, and these give the window of its negatives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfold.llm.common import written

#: Reference directions, and rows from which they are chosen.
REFERENCES, SAMPLE = 32, 2000
#: Rows per block, rows of a cell and anchors that meet in one task, and anchors scored together.
BLOCK, PART, ANCHORS, TOGETHER = 512, 16384, 16384, 256
#: What rounding may add to an angle, in radians, and to a score, as a share of the norms.
ANGLE_SLACK, SCORE_SLACK = 1e-6, 1e-9
LEAST, MOST = -(2**63), 2**63 - 1


def fitted(direction: np.ndarray, size: int) -> np.ndarray:
    """Directions cut or filled with zeros to ``size`` components."""
    return np.pad(direction, ((0, 0), (0, max(0, size - direction.shape[1]))))[:, :size]


def norms_and_angles(x: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms of the rows of ``x`` and their angles to the references; a right angle where one is zero."""
    largest = np.maximum(np.abs(x).max(axis=1, initial=0), 1e-300)
    unit = x / largest[:, None]
    norms = np.sqrt((unit**2).sum(axis=1))
    directions = fitted(references, x.shape[1])
    lengths = np.outer(norms, np.sqrt((directions**2).sum(axis=1)))
    cosines = np.divide(unit @ directions.T, lengths, out=np.zeros_like(lengths), where=lengths > 0)
    return norms * largest, np.arccos(np.clip(cosines, -1, 1))


def score_bounds(norm, angles, low_norm, high_norm, low, high) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner products of vectors with others of which only ranges are known.

    ``angles`` are those of the vectors to the references (on the last axis),
    ``low`` and ``high`` the ranges of the others' angles.
    """
    nearest = np.maximum(low - angles, angles - high).max(axis=-1) - ANGLE_SLACK
    farthest = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=-1) + ANGLE_SLACK
    most, least = np.cos(np.clip(nearest, 0, np.pi)), np.cos(np.clip(farthest, 0, np.pi))
    slack = SCORE_SLACK * norm * high_norm + 1
    highest = norm * np.where(most > 0, high_norm, low_norm) * most + slack
    lowest = norm * np.where(least > 0, low_norm, high_norm) * least - slack
    return np.clip(lowest, LEAST, MOST), np.clip(highest, LEAST, MOST)


def references_of(rows: DataFrame) -> np.ndarray:
    """Directions that lie far apart, chosen one after another from a sample of at most SAMPLE rows."""
    sample = rows.orderBy(F.xxhash64("key", "x"), "row").limit(SAMPLE).select("x").toPandas()["x"]
    size = max((len(x) for x in sample), default=1)
    x = np.array([np.pad(v, (0, size - len(v))) for v in sample]).reshape(-1, size)
    x = x[np.abs(x).max(axis=1, initial=0) > 0]
    chosen = [0]
    if len(x):
        near = np.full(len(x), np.pi)
        while len(chosen) < REFERENCES:
            near = np.minimum(near, norms_and_angles(x, x[chosen[-1:]])[1][:, 0])
            if near.max() < ANGLE_SLACK:
                break
            chosen.append(int(near.argmax()))
        return x[chosen]
    return np.ones((1, size))


class Cells:
    """For each reference's cell the ranges of its rows' norms and angles, and the parts that it is cut into."""

    def __init__(self, index: DataFrame, n_references: int):
        angle = [F.col("angles")[i] for i in range(n_references)]
        ranges = F.array(*[F.min(a) for a in angle]), F.array(*[F.max(a) for a in angle])
        rows = index.groupBy("cell").agg(F.count("*").alias("n"), F.min("norm"), F.max("norm"), *ranges).orderBy("cell").collect()
        self.cells = np.array([r[0] for r in rows])
        self.parts = np.array([-(-r[1] // PART) for r in rows])
        self.first = np.cumsum(self.parts) - self.parts
        self.low_norm, self.high_norm = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
        self.low, self.high = (np.array([r[i] for r in rows]).reshape(-1, n_references) for i in (4, 5))

    def part_of(self, cell: Column, row: Column) -> Column:
        """The part that holds a row."""
        parts = [F.when(cell == int(c), int(f) + F.pmod(F.xxhash64(row), F.lit(int(n)))) for c, f, n in zip(self.cells, self.first, self.parts)]
        return F.coalesce(*parts, F.lit(0)).cast("int")

    def within(self, norm, angles, least, most) -> np.ndarray:
        """For each vector (down) the cells (across) that may hold scores with it between ``least`` and ``most``."""
        low, high = score_bounds(norm[:, None], angles[:, None], self.low_norm, self.high_norm, self.low, self.high)
        return (high >= least[:, None]) & (low <= most[:, None])


def whole_products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, held within the range of a long."""
    largest = q.shape[1] * np.abs(q).max(initial=0) * np.abs(x).max(initial=0)
    if largest < 2**24:
        return (q.astype(np.float32) @ x.T.astype(np.float32)).astype(np.int64)
    if largest < 2**53:
        return (q @ x.T).astype(np.int64)
    exact = np.array([[int(v) for v in row] for row in q], object).dot(np.array([[int(v) for v in row] for row in x], object).T)
    return np.clip(exact, LEAST, MOST).astype(np.int64)


def search_part(data: pd.DataFrame, asked: pd.DataFrame, same: bool, k: int) -> list[tuple]:
    """For each wish (a range of scores) of each anchor its ``k`` best rows of the same label, or of other labels.

    Where a block's bounds reach a wish, all its rows are scored: that costs
    less than bounds for single rows.
    """
    x, angles, norm, rows, keys, labels = (np.stack(data[c].to_list()) for c in ("x", "angles", "norm", "row", "key", "code"))
    all_q, all_angles, all_norms, all_anchors, all_labels = (np.stack(asked[c].to_list()) for c in ("x", "angles", "norm", "row", "code"))
    wishes = list(zip(asked["low"], asked["high"]))
    ties = np.empty(len(x), np.int64)
    ties[np.lexsort((rows, keys))] = np.arange(len(x))
    starts = np.arange(0, len(x), BLOCK)
    ranges = [f.reduceat(of, starts, axis=0) for of in (norm, angles) for f in (np.minimum, np.maximum)]
    out = []
    for first in range(0, len(all_q), TOGETHER):
        some = slice(first, first + TOGETHER)
        q, anchors, q_labels = all_q[some], all_anchors[some], all_labels[some]
        least, most = (np.array([f(w[i]) for w in wishes[some]])[:, None] for i, f in enumerate((min, max)))
        low, high = score_bounds(all_norms[some, None], all_angles[some, None], *ranges)
        reached = (high >= least) & (low <= most)
        scores, fits = np.zeros((len(q), len(x)), np.int64), np.zeros((len(q), len(x)), bool)
        for start, near in zip(starts, reached.T):
            if near.any():
                b = slice(start, start + BLOCK)
                found = whole_products(q[near], x[b])
                scores[near, b] = found
                fits[near, b] = (found >= least[near]) & (found <= most[near]) & ((q_labels[near, None] == labels[b]) == same)
        for i, (lows, highs) in enumerate(wishes[some]):
            at = np.flatnonzero(fits[i])
            at = at[rows[at] != anchors[i]]
            at = at[np.lexsort((ties[at], ~scores[i, at]))]
            falling = ~scores[i, at]
            for wish, (low, high) in enumerate(zip(lows, highs)):
                begin, end = np.searchsorted(falling, ~np.int64(high)), np.searchsorted(falling, ~np.int64(low), "right")
                out += [(anchors[i], wish, rows[t], keys[t], scores[i, t]) for t in at[begin : min(end, begin + k)]]
    return out


class Index:
    """Vectors stored with norms and angles, in parts of bounded size."""

    def __init__(self, rows: DataFrame):
        self.references = references = references_of(rows)

        @F.pandas_udf("norm double, angles array<double>, cell int")
        def place(vectors: pd.Series) -> pd.DataFrame:
            norms, angles = np.zeros(len(vectors)), np.zeros((len(vectors), len(references)))
            sizes = vectors.map(len).to_numpy()
            for size in np.unique(sizes):
                norms[sizes == size], angles[sizes == size] = norms_and_angles(np.stack(vectors[sizes == size].to_list()), references)
            return pd.DataFrame({"norm": norms, "angles": list(angles), "cell": angles.argmin(axis=1)})

        placed = rows.withColumn("place", place("x")).select(*rows.columns, "place.*")
        placed = written(placed, "hard_negatives")
        self.cells = Cells(placed, len(references))
        self.rows = placed.withColumn("part", self.cells.part_of(F.col("cell"), F.col("row")))
        anchors = self.rows.filter("asked").count()
        self.groups = max(1, -(-anchors // ANCHORS))

    def search(self, anchors: DataFrame, own: bool | None, same: bool, k: int) -> DataFrame:
        """The best ``k`` rows for each wish of ``anchors``: in their own cells, in all others, or (None) in all.

        ``anchors`` are rows of the index with ``low`` and ``high``, the limits
        of the scores of each wish. Only parts whose bounds reach a wish are
        sent to the task that searches for a group of neighbouring anchors.
        """
        cells = self.cells

        @F.pandas_udf("array<int>")
        def reached(norm: pd.Series, angles: pd.Series, cell: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
            wanted = cells.within(norm.to_numpy(), np.stack(angles.to_list()), low.map(min).to_numpy(), high.map(max).to_numpy())
            if own is not None:
                wanted &= (cell.to_numpy()[:, None] == cells.cells) == own
            return pd.Series([np.flatnonzero(np.repeat(w, cells.parts)) for w in wanted])

        def run(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            out: list[tuple] = []
            if len(data) and len(asked):
                codes = pd.factorize(pd.concat([data["label"], asked["label"]]))[0]
                data, asked = data.assign(code=codes[: len(data)]), asked.assign(code=codes[len(data) :])
                data = data.iloc[np.argsort(data["angles"].map(min), kind="stable")]
                out = search_part(data, asked, same, k)
            return pd.DataFrame(out, columns=["anchor", "wish", "row", "key", "score"])

        group = F.floor(F.col("part") * self.groups / max(1, int(cells.parts.sum()))).cast("int")
        asked = anchors.withColumn("group", group).withColumn("part", F.explode(reached("norm", "angles", "cell", "low", "high")))
        wanted = asked.select("part", "group", "size").distinct()
        data = self.rows.toDF(*self.rows.columns).join(wanted.toDF(*wanted.columns), ["part", "size"])
        by = ["part", "group", "size"]
        found = data.groupBy(*by).cogroup(asked.groupBy(*by)).applyInPandas(run, "anchor long, wish int, row long, key long, score long")
        return written(found, "hard_negatives")


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each wish with their ``rank``; ties go to the smaller key."""
    order = Window.partitionBy("anchor", "wish").orderBy(F.desc("score"), "key", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, key: str, label: str, vector: str, is_anchor: Column,
    positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: float = 256.0,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score well below the positive.

    Components are turned into ``floor(scale * x)``; scores are exact inner
    products, held within the range of a long. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores; each has up
    to ``negatives`` rows of other labels whose scores are ``low`` to ``high``
    per cent of its own. Returns ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score`` and ``negative_score``; equal
    scores go to the smaller key.

    Rows with a null key or label, and vectors that are null, empty or hold a
    null or non-finite component, take no part. Only vectors of equal length
    are compared. Repeated rows are rows of their own: each copy can be found,
    and a repeated anchor gives its lists again. An empty table gives an empty
    result.
    """
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: x * F.lit(scale))
    whole = lambda x: x - x % 1 - (x % 1 < 0).cast("int")
    is_bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).cast("long").alias("key"),
        F.col(label).cast("string").alias("label"),
        scaled.alias("x"),
        F.coalesce(is_anchor, F.lit(False)).alias("asked"),
    ).filter(F.col("key").isNotNull() & F.col("label").isNotNull() & (F.size("x") > 0) & ~F.exists("x", is_bad))
    rows = written(rows.withColumn("x", F.transform("x", whole)).withColumn("size", F.size("x")), "hard_negatives")
    index = Index(rows)
    anchors = index.rows.filter("asked")

    wish = lambda low, high: {"low": F.array(low), "high": F.array(high)}
    near = index.search(anchors.withColumns(wish(F.lit(LEAST), F.lit(MOST))), own=True, same=True, k=positives)
    known = best(near, positives).groupBy("anchor").agg(F.count("*").alias("n"), F.min("score").alias("score"))
    known = known.select(F.col("anchor").alias("row"), F.when(F.col("n") == positives, F.col("score")).alias("score"))
    missing = anchors.join(known, "row", "left").withColumns(wish(F.coalesce("score", F.lit(LEAST)), F.lit(MOST))).drop("score")
    far = index.search(missing, own=False, same=True, k=positives)
    found = written(best(near.union(far), positives), "hard_negatives").select("anchor", "rank", "key", "score")

    share = lambda part, up: f"score div 100 * {part} + (score % 100 * {part} + {up}) div 100"
    limits = F.struct("rank", F.expr(share(low, 99)).alias("low"), F.expr(share(high, 0)).alias("high"))
    windows = found.filter("score >= 0").groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(limits)).alias("limits"))
    asked = anchors.join(windows, "row").withColumn("low", F.col("limits.low")).withColumn("high", F.col("limits.high")).drop("limits")
    others = best(index.search(asked, own=None, same=False, k=negatives), negatives)

    found = found.select("anchor", (F.col("rank") - 1).alias("wish"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score"))
    names = anchors.select(F.col("row").alias("anchor"), F.col("key").alias("anchor_id"))
    return others.join(found, ["anchor", "wish"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mine_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth embedding."""
    return hard_negatives(vectors, "vec_id", "label", "embedding", F.col("vec_id") % 50 == 0)
