"""Periodic runs of words: stretches in which a text repeats itself again and again.

A suffix automaton holds all strings of a text; its suffix links form a tree.
Reading the text once more, every word accesses the path from its prefix to the
root, as in a link-cut tree: the path is recoloured with the word's number, and
its old pieces of one colour tell where each suffix ended last. If that end lies
no further back than the piece is long, the suffix and its earlier copy touch,
which is a square; the longest such suffix gives the whole run up to this word.

Only stretches whose words all come back soon can hold a run, so most of a
normal text never enters an automaton.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Run = tuple[int, int, int]


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Per state its suffix link and longest string; and the state of every prefix of ``words``."""
    moves, links, lengths, prefixes = [{}], [-1], [0], [0]
    for word in words:
        state, at = len(moves), prefixes[-1]
        moves.append({})
        lengths.append(lengths[at] + 1)
        while at >= 0 and word not in moves[at]:
            moves[at][word] = state
            at = links[at]
        link = 0
        if at >= 0:
            link = moves[at][word]
            if lengths[link] > lengths[at] + 1:  # only the shorter strings of this state end here too: they get their own
                whole, link = link, state + 1
                moves.append(moves[whole].copy())
                lengths.append(lengths[at] + 1)
                links += [link, links[whole]]
                links[whole] = link
                while at >= 0 and moves[at].get(word) == whole:
                    moves[at][word] = link
                    at = links[at]
        if len(links) == state:
            links.append(link)
        prefixes.append(state)
    return links, lengths, prefixes[1:]


class Paths:
    """The suffix-link tree cut into paths, each with the number of the word that coloured it last.

    A path is a splay tree ordered by depth. ``up`` leads to the parent in
    that tree, or from its root to the node above the path.
    """

    def __init__(self, links: list[int]):
        self.none = none = len(links)
        self.up = [none if p < 0 else p for p in links] + [none]
        self.left, self.right, self.colour = [none] * (none + 1), [none] * (none + 1), [-1] * (none + 1)

    def _rotate(self, node: int, top: int) -> None:
        """Puts ``node`` in the place of ``top``, its parent in the same path."""
        up, left, right = self.up, self.left, self.right
        above = up[top]
        if left[top] == node:
            left[top] = inner = right[node]
            right[node] = top
        else:
            right[top] = inner = left[node]
            left[node] = top
        up[inner], up[top], up[node] = top, node, above
        if left[above] == top:
            left[above] = node
        elif right[above] == top:
            right[above] = node
        else:
            self.colour[node] = self.colour[top]

    def _splay(self, node: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (top := up[node]) != self.none and (left[top] == node or right[top] == node):
            above = up[top]
            if above != self.none and (left[above] == top or right[above] == top):
                self._rotate(top if (left[above] == top) == (left[top] == node) else node, above if (left[above] == top) == (left[top] == node) else top)
            self._rotate(node, up[node])

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colours the path from ``node`` to the root; returns the lowest node and old colour of each piece it had."""
        pieces, below = [], self.none
        while node != self.none:
            self._splay(node)
            old = self.colour[node]
            pieces.append((node, old))
            self.colour[self.right[node]] = old
            self.right[node] = below
            below, node = node, self.up[node]
        self.colour[below] = colour
        return pieces


def runs_of(words: list, exponent: int, shortest: int) -> list[Run]:
    """All runs as (start, length, smallest period), at least ``exponent`` periods and ``shortest`` words long."""
    links, lengths, prefixes = suffix_automaton(words)
    paths, ends = Paths(links), {}
    for i, state in enumerate(prefixes):
        for node, last in paths.access(state, i):
            period = i - last
            length = lengths[node] + period
            if last >= 0 and length >= exponent * period and length >= shortest:
                ends[i + 1 - length, period] = i + 1
    return [(start, end - start, period) for (start, period), end in sorted(ends.items())]


def suspects(words: list, exponent: int, shortest: int) -> list[tuple[int, int]]:
    """Separate stretches (start, end) that together hold every run, each run whole in one of them.

    After its first period, a run of period q holds only words that were seen
    at most q words ago, for at least ``exponent`` - 1 periods. Such spells
    are looked for with limits on q that double.
    """
    seen: dict = {}
    gaps = np.full(len(words), len(words))
    for i, word in enumerate(words):
        if word in seen:
            gaps[i] = i - seen[word]
        seen[word] = i
    found, limit = [], 1
    while limit // 2 < len(words) // exponent:
        near = np.flatnonzero(np.diff(np.concatenate([[False], gaps <= limit, [False]])))
        starts, ends = near[::2], near[1::2]
        long = ends - starts >= max((exponent - 1) * (limit // 2 + 1), shortest - limit)
        found += zip(np.maximum(starts[long] - limit, 0).tolist(), ends[long].tolist())
        limit *= 2
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def text_runs(text: bytes, exponent: int, shortest: int) -> tuple[int, list[Run], bytes]:
    """A text's number of words, its runs, and its words without the repetitions in them."""
    words = text.split()
    runs = []
    for start, end in suspects(words, exponent, shortest):
        runs += [(start + at, length, period) for at, length, period in runs_of(words[start:end], exponent, shortest)]
    if not runs:
        return len(words), runs, b" ".join(words)
    repeated = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        repeated[start + period] += 1
        repeated[start + length] -= 1
    kept = np.cumsum(repeated[:-1]) == 0
    return len(words), runs, b" ".join([w for w, k in zip(words, kept.tolist()) if k])


def collapse_runs(docs: DataFrame, keep: list[str], text: str, exponent: int = 4, shortest: int = 6) -> DataFrame:
    """Finds the periodic runs of every text and drops their repetitions.

    A run is a longest stretch of words with one smallest period that it
    holds at least ``exponent`` (2 or more) times, and at least ``shortest``
    words. Words are split at ASCII white space. Returns, for every row, the
    columns ``keep`` as one struct ``row``, ``n_words``, ``runs`` (start,
    length and period of each, by start and then period; starts count words
    from 0) and ``collapsed``: the words left when of each run only the first
    period stays, joined by one space.

    A null text counts as empty: no words, no runs, an empty text. Repeated
    rows give repeated results, an empty table an empty one. Every text is
    handled on its own, so nothing is shuffled.
    """

    @F.pandas_udf("n_words long, start array<long>, length array<long>, period array<long>, collapsed binary")
    def search(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            n, runs, collapsed = text_runs(text, exponent, shortest)
            out.append((n, *([r[i] for r in runs] for i in range(3)), collapsed))
        return pd.DataFrame(out, columns=["n_words", "start", "length", "period", "collapsed"])

    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    found = docs.select(F.struct(*keep).alias("row"), search(content).alias("found"))
    runs = F.arrays_zip("found.start", "found.length", "found.period")
    return found.select("row", "found.n_words", runs.alias("runs"), F.col("found.collapsed").cast("string").alias("collapsed"))


def digest_runs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document its strongest run, and digests that tell whether two versions of a corpus repeat themselves alike.

    The strongest run has the most periods; ties go to the smaller start,
    then the smaller period. Without runs its columns are null.
    """
    found = collapse_runs(docs, [key], text)
    order = lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"])
    best = F.array_min(F.transform("runs", order))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.withColumn("best", best).select(
        F.col("row")[key].alias(key),
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
