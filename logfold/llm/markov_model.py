"""A hidden Markov language model trained and applied over a whole corpus.

The model walks through latent states; each state prefers some classes of
words, and a class shares its probability among its words by their counts. The
more frequent words, whose number grows with the vocabulary, are classes of
their own, all others are classed by their ending, so the learned tables stay
small while every word of the corpus, and one not seen before, has a probability
of its own.

Training is Baum-Welch: every task runs the forward and backward recursions over
its texts and returns expected counts, which Spark adds up. Scoring runs the
scaled forward recursion over each whole text, so it is its exact likelihood.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.common import in_share, read_table, written

#: Latent states, words with a class each at least, classes of word endings, and passes of Baum-Welch.
STATES, FREQUENT, ENDINGS, PASSES = 8, 1000, 509, 5
#: Every word with at least this share of all tokens has a class of its own: at most 50,000, which 16 bits can number.
FREQUENT_SHARE = 2e-5
#: Texts are trained on in stretches of so many moves between tokens, many at a time.
STRETCH = 128
#: Words with at least this share of all tokens are looked up in each task: at most one million.
COMMON = 1e-6
#: Bytes of text taken apart at a time.
CHUNK = 4_000_000
#: Stands for the end of a text among the hashes of words.
END = 0


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of many texts: words per text, each word's place among the distinct ones, their hashes and endings."""
    split = [t.lower().split() for t in texts]
    lengths = np.array([len(w) for w in split], np.int64)
    flat = np.empty(int(lengths.sum()), object)
    flat[:] = [w for words in split for w in words]
    places, own = pd.factorize(flat)
    hashes = pd.util.hash_array(own, categorize=False).view(np.int64) if len(own) else np.zeros(0, np.int64)
    ends = np.empty(len(own), object)
    ends[:] = [w[-3:] for w in own]
    endings = pd.util.hash_array(ends, categorize=False) % ENDINGS if len(own) else np.zeros(0)
    return lengths, places, hashes, endings.astype(np.int64)


def _chunks(texts: list[bytes]) -> Iterator[slice]:
    """Slices of ``texts`` of about CHUNK bytes each, or one longer text."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > CHUNK:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def count_tokens(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` of every distinct token of the column ``text`` (binary)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["text"].tolist()
            for part in _chunks(rows):
                lengths, places, hashes, endings = _words(rows[part])
                counts = np.bincount(places, minlength=len(hashes))
                ends = {"word": [END], "ending": [-1], "n": [len(lengths)]}
                yield pd.concat([pd.DataFrame({"word": hashes, "ending": endings, "n": counts}), pd.DataFrame(ends)])

    return texts.mapInPandas(run, "word long, ending int, n long").groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Common words with counts and classes, and the size of each class."""

    words: np.ndarray  # sorted hashes of the common words
    counts: np.ndarray
    classes: np.ndarray
    spread: np.ndarray  # per class: its tokens + its distinct words + 1
    tokens: int
    distinct: int
    frequent: int  # words with a class of their own, whose classes come first

    @staticmethod
    def of(counts: DataFrame) -> Vocabulary:
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        common = counts.filter((F.col("n") >= max(2, COMMON * total[0])) | (F.col("word") == END)).toPandas()
        common = common.sort_values(["n", "word"], ascending=[False, True])
        own = (common["word"] != END) & (common["n"] >= max(2, FREQUENT_SHARE * total[0]))
        frequent = max(FREQUENT, int(own.sum()))
        by_ending = counts.filter(F.col("word") != END).groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
        spread = np.ones(frequent + ENDINGS + 1)
        for ending, n, words in by_ending:
            spread[frequent + ending] += n + words
        word, n = common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
        classes = frequent + common["ending"].to_numpy(np.int64)
        classes[word == END] = len(spread) - 1
        top = np.flatnonzero(word != END)[:frequent]
        np.subtract.at(spread, classes[top], n[top] + 1)
        classes[top] = np.arange(len(top))
        spread[classes[top]] += n[top] + 1
        spread[-1] += n[word == END].sum() + 1
        order = np.argsort(word)
        return Vocabulary(word[order], n[order], classes[order], spread, int(total[0]), int(total[1]), frequent)

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (0: not a common word) and classes of words."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), self.frequent + endings
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        here = self.words[at] == hashes
        return np.where(here, self.counts[at], 0), np.where(here, self.classes[at], self.frequent + endings)


def encode(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """Every text (binary) as the classes of its tokens, a struct of:

    ``n_tokens``, ``classes`` (16-bit), ``log_counts`` (the sum of log10(count
    + 1) over common words), ``n_common``, and the hashes of ``rare`` words
    with ``times``, whose counts are too many to send to every task.
    """
    shared = spark.sparkContext.broadcast(tuple(vars(vocabulary).values()))

    @F.pandas_udf("n_tokens long, classes binary, log_counts double, n_common long, rare array<long>, times array<long>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(*shared.value)
        end_count = vocabulary.look_up(np.array([END]), np.array([0]))[0][0]
        last = np.array([len(vocabulary.spread) - 1], "<u2")
        for batch in batches:
            texts, out = batch.tolist(), []
            for part in _chunks(texts):
                lengths, places, hashes, endings = _words(texts[part])
                counts, classes = vocabulary.look_up(hashes, endings)
                counts, classes, hashes = counts[places], classes[places].astype("<u2"), hashes[places]
                start = 0
                for n in lengths:
                    own = slice(start, start + n)
                    c = counts[own]
                    rare, times = np.unique(hashes[own][c == 0], return_counts=True)
                    logs = np.log10(c + 1.0).sum() + math.log10(end_count + 1)
                    known = int((c > 0).sum()) + int(end_count > 0)
                    out.append((n + 1, np.append(classes[own], last).tobytes(), logs, known, rare, times))
                    start += n
            yield pd.DataFrame(out, columns=["n_tokens", "classes", "log_counts", "n_common", "rare", "times"])

    return run(text)


@dataclass
class MarkovModel:
    """Start and transition probabilities, and those of each class in each state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @staticmethod
    def seeded(weights: np.ndarray, seed: int = 11) -> MarkovModel:
        """States that differ by chance in the classes they prefer and tend to stay."""
        emits = weights * np.exp(np.random.default_rng(seed).normal(0, 1, (STATES, len(weights))))
        moves = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
        return MarkovModel(np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=1, keepdims=True))

    def expected_counts(self, x: np.ndarray, lengths: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions over stretches ``x`` (rows, longest first; time by column).

        Where a row does not begin a text, its first token is the last one of
        the stretch before: it is in a state as usual within texts, and
        neither a start nor counted again.
        """
        steps = x.shape[1]
        first = np.where(begins[:, None], self.start, np.linalg.matrix_power(self.moves, 256)[0])
        active = [int((lengths > t).sum()) for t in range(steps)]
        alpha, seen, scale = [], [], []
        for t in range(steps):
            e = self.emits.T[x[: active[t], t]]
            a = e * (first if t == 0 else alpha[-1][: active[t]] @ self.moves)
            s = a.sum(axis=1, keepdims=True)
            alpha.append(a / s)
            seen.append(e)
            scale.append(s)
        moves, gammas = np.zeros_like(self.moves), [None] * steps
        beta = np.ones_like(alpha[-1])
        for t in range(steps - 1, -1, -1):
            if len(beta) < active[t]:
                beta = np.concatenate([beta, np.ones((active[t] - len(beta), STATES))])
            gammas[t] = alpha[t] * beta
            if t:
                ahead = seen[t] * beta / scale[t]
                moves += alpha[t - 1][: active[t]].T @ ahead
                beta = ahead @ self.moves.T
        gammas[0] = gammas[0] * begins[:, None]
        gamma = np.concatenate(gammas)
        classes = np.concatenate([x[: active[t], t] for t in range(steps)])
        emits = np.stack([np.bincount(classes, gamma[:, k], self.emits.shape[1]) for k in range(STATES)])
        return gammas[0].sum(axis=0), moves * self.moves, emits

    def log10_likelihood(self, sequences: list[np.ndarray], spread: np.ndarray) -> np.ndarray:
        """The log10 probability of whole sequences; a class's is shared out by ``spread``."""
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        lengths = np.array([len(sequences[i]) for i in order])
        flat = np.concatenate([sequences[i] for i in order])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        emits, total = (self.emits / spread).T, np.zeros(len(sequences))
        a, n = None, len(order)
        for t in range(lengths[0]):
            while lengths[n - 1] <= t:
                n -= 1
            a = (self.start if t == 0 else a[:n] @ self.moves) * emits[flat[starts[:n] + t]]
            s = a.sum(axis=1)
            total[:n] += np.log10(s)
            a = a / s[:, None]
        out = np.empty(len(sequences))
        out[order] = total
        return out


def train(encoded: DataFrame, weights: np.ndarray, passes: int = PASSES) -> MarkovModel:
    """Baum-Welch over the rows of ``encoded`` with ``known``.

    Each pass adds the expected counts of all tasks per cell of the model's
    tables, so what reaches the driver has the size of the model. A little
    of ``weights``, the overall frequency of the classes, keeps every
    probability above 0.
    """
    model = MarkovModel.seeded(weights)
    sequences = encoded.filter("known").select("tokens.classes")
    size = len(weights)
    for _ in range(passes):
        shared = encoded.sparkSession.sparkContext.broadcast((model.start, model.moves, model.emits))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model = MarkovModel(*shared.value)
            sums = [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, size))]

            def add(held: list[tuple[np.ndarray, bool]]) -> None:
                held.sort(key=lambda s: len(s[0]), reverse=True)
                stretches = [s for s, _ in held]
                lengths = np.array([len(s) for s in stretches])
                x = np.zeros((len(stretches), lengths[0]), np.int64)
                x[np.arange(lengths[0]) < lengths[:, None]] = np.concatenate(stretches)
                for total, more in zip(sums, model.expected_counts(x, lengths, np.array([b for _, b in held]))):
                    total += more

            held: list[tuple[np.ndarray, bool]] = []
            for batch in batches:
                for row in batch["classes"]:
                    sequence = np.frombuffer(row, "<u2")
                    held += [(sequence[i : i + STRETCH + 1], i == 0) for i in range(0, max(1, len(sequence) - 1), STRETCH)]
                    if len(held) >= 4096:
                        add(held)
                        held = []
            if held:
                add(held)
            cells = np.concatenate([s.ravel() for s in sums])
            yield pd.DataFrame({"cell": np.arange(len(cells)), "n": cells})

        cells = np.zeros(STATES * (1 + STATES + size))
        for cell, n in sequences.mapInPandas(run, "cell int, n double").groupBy("cell").agg(F.sum("n")).collect():
            cells[cell] = n
        start, moves, emits = np.split(cells, [STATES, STATES + STATES**2])
        start, moves, emits = start + 1e-3, moves.reshape(STATES, STATES) + 1e-3, emits.reshape(STATES, size) + weights
        model = MarkovModel(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(1, keepdims=True))
    return model


def score(docs: DataFrame, keep: list[str], text: str, known: Column) -> DataFrame:
    """The likelihood of every whole text under a model of the texts where ``known`` holds.

    Returns ``keep`` with ``n_tokens`` (words and one end), ``n_known``
    (tokens that training has), ``train_tokens``, ``base_score`` (each token
    by its smoothed count alone) and ``score`` (the hidden Markov model's),
    both log10. A null text counts as empty: an end alone. Repeated rows are
    scored alike. Without training texts all classes are equally likely.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    counts = written(count_tokens(docs.filter(known).select(content)), "markov")
    vocabulary = Vocabulary.of(counts)
    rows = docs.select(
        F.struct(*keep).alias("kept"),
        F.monotonically_increasing_id().alias("row"),
        known.alias("known"),
        encode(docs.sparkSession, vocabulary, content).alias("tokens"),
    )
    encoded = written(rows, "markov")
    weights = np.maximum(vocabulary.spread - 1, 0.01)
    model = train(encoded, weights / weights.sum())
    shared = docs.sparkSession.sparkContext.broadcast((model.start, model.moves, model.emits, vocabulary.spread))

    @F.pandas_udf("double")
    def forward(classes: pd.Series) -> pd.Series:
        *tables, spread = shared.value
        return pd.Series(MarkovModel(*tables).log10_likelihood([np.frombuffer(c, "<u2") for c in classes], spread))

    rare = encoded.select("row", F.explode(F.arrays_zip("tokens.rare", "tokens.times")).alias("w"))
    rare = rare.select("row", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    found = rare.join(counts.select("word", "n"), "word").groupBy("row")
    found = found.agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"), F.sum("times").alias("n"))
    found = found.withColumnsRenamed({"row": "found_row", "logs": "rare_logs", "n": "n_rare"})
    logs = F.col("tokens.log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    n_tokens = F.col("tokens.n_tokens")
    each = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    return encoded.join(found, encoded["row"] == found["found_row"], "left").select(
        "kept.*",
        n_tokens.alias("n_tokens"),
        (F.col("tokens.n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (logs - n_tokens * F.lit(each)).alias("base_score"),
        (logs + forward("tokens.classes")).alias("score"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document; a seventh of them is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", in_share(F.col("doc_id"), 7, 2))
    return score(docs, ["doc_id", "held_out"], "text", ~F.col("held_out"))
