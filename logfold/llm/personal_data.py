"""Finding personal data by weak supervision, in Spark SQL expressions alone.

Strict patterns find what is certainly personal: e-mail and IP addresses,
payment card and phone numbers. Looser patterns propose further spans, such as
phone numbers without a country code or addresses written with "at" and "dot".
Several labelers vote on each proposal: its form, a gazetteer of endings,
ranges and prefixes, and the words before it. Nobody labels any data:
expectation-maximisation estimates from the agreement of the votes how reliable
each labeler is, and a span classifier is trained on the outcome.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.common import let, read_table, written

KINDS = ("email", "ip", "card", "phone")

#: Patterns of certain spans. Lookbehinds keep a search from starting anew inside a run it has already tried.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Patterns of proposals.
LOOSE = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[a-z0-9._%+-]{2,64}+ ?[\[(]at[\])] ?[a-z0-9-]{2,63}+ ?(?:[\[(]dot[\])]|\.) ?[a-z]{2,24}\b",
    "ip": r"(?i)(?<![0-9a-f:.])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![0-9a-f:.])",
    "card": r"(?<![0-9.])[0-9]{4}\.[0-9]{4}\.[0-9]{4}\.[0-9]{4}(?![0-9.])",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
}
#: Gazetteer: endings of addresses, and prefixes of card and phone numbers, that are in use.
IN_USE = {
    "email": r"(?i)(?:\.|dot[\])] ?)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl|ch|at)$",
    "ip": r"(?i)^(?:2[0-9a-f]{3}:|3[0-9a-f]{3}:|[1-9][0-9]{0,2}\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^[+(]?[1-9]",
}
#: Words before a span that speak for its kind, and words that speak against any.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|address|reach)\b",
    "ip": r"(?i)\b(?:ip|host|server|client|address|login|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment|pay)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|ring|contact)\b",
}
AGAINST = r"(?i)\b(?:isbn|issn|version|release|invoice|order|article|item|part|page|section|serial)\b"
LABELERS = ("form", "gazetteer", "context", "variety")

_SPAN = "array<struct<start:bigint,order:int,end:bigint,kind:string,strict:boolean,votes:array<int>>>"


#: Values that are summed up at a time.
CHUNK = 512


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array of longs, the result of ``combine`` over 0 and all elements before it.

    An array that grows by one element is copied each time, so that is done in
    chunks, and for whole chunks: the work stays in proportion to the array.
    """
    zero = F.lit(0).cast("bigint")

    def grown(part: Column) -> Column:
        start = F.struct(zero.alias("last"), F.array().cast("array<bigint>").alias("all"))
        add = lambda a, x: F.struct(combine(a["last"], x).alias("last"), F.concat(a["all"], F.array(a["last"])).alias("all"))
        return F.aggregate(part, start, add, lambda a: a["all"])

    def cut(whole: Column) -> Column:
        n_chunks = F.ceil(F.size(whole) / CHUNK).cast("int")
        return F.transform(F.sequence(F.lit(1), F.greatest(n_chunks, F.lit(1))), lambda i: F.slice(whole, (i - 1) * CHUNK + 1, F.lit(CHUNK)))

    def join(chunks: Column) -> Column:
        ahead = grown(F.transform(chunks, lambda part: F.aggregate(part, zero, combine)))
        inside = lambda before: F.transform(chunks, lambda part, i: F.transform(grown(part), lambda x: combine(F.get(before, i), x)))
        return F.flatten(let(ahead, inside))

    return let(let(values, cut), join)


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":

        def add(total: Column, i: Column) -> Column:
            digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
            return total + F.when(digit > 9, digit - 9).otherwise(digit)

        luhn = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
        return F.when(F.length(digits).between(14, 19), luhn % 10 == 0).otherwise(False)
    return F.lit(True)


def _votes(kind: str, strict: bool, hit: Column, before: Column) -> Column:
    """One vote per labeler: 1 for personal data, -1 against, 0 for none."""
    digits = F.split(F.regexp_replace(hit, "[^0-9]", ""), "")
    context = F.when(F.regexp_like(before, F.lit(AGAINST)), -1).when(F.regexp_like(before, F.lit(CUES[kind])), 1).otherwise(0)
    variety = F.lit(0) if kind in ("email", "ip") else F.when(F.size(F.array_distinct(digits)) >= 4, 1).otherwise(-1)
    return F.array(F.lit(int(strict)), F.when(F.regexp_like(hit, F.lit(IN_USE[kind])), 1).otherwise(-1), context, variety)


def _find(text: Column, kind: str, strict: bool) -> Column:
    """The leftmost non-overlapping matches of one pattern, with positions in code points (end exclusive)."""
    pattern = (STRICT if strict else LOOSE)[kind]

    def span(item: Column) -> Column:
        start = item["before"] + F.length(item["gap"])
        return F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("order"),
            (start + F.length(item["hit"])).alias("end"),
            F.lit(kind).alias("kind"),
            F.lit(strict).alias("strict"),
            _votes(kind, strict, item["hit"], F.substring(item["gap"], -40, 40)).alias("votes"),
        )

    def place(hits: Column) -> Column:
        def items(gaps: Column) -> Column:
            lengths = F.transform(hits, lambda hit, i: (F.length(F.get(gaps, i)) + F.length(hit)).cast("bigint"))
            item = lambda before: lambda hit, i: F.struct(hit.alias("hit"), F.get(gaps, i).alias("gap"), F.get(before, i).alias("before"))
            return let(running(lengths, lambda a, b: a + b), lambda before: F.transform(hits, item(before)))

        found = let(F.split(text, pattern, -1), items)
        valid = F.filter(found, lambda item: _valid(kind, item["hit"])) if strict else found
        return F.when(F.size(hits) > 0, F.transform(valid, span)).otherwise(F.array().cast(_SPAN))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def proposals(text: Column) -> Column:
    """All certain spans of a text and the proposals that touch none of them, each with its votes."""
    text = F.coalesce(text, F.lit(""))
    certain = F.concat(*[_find(text, kind, True) for kind in KINDS])

    def add_loose(sure: Column) -> Column:
        free = lambda x: ~F.exists(sure, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
        return F.concat(sure, F.filter(F.concat(*[_find(text, kind, False) for kind in KINDS]), free))

    return F.array_sort(let(certain, add_loose))


@dataclass
class SpanClassifier:
    """Evidence per kind and per vote of each labeler; a span is personal if its sum is above 0."""

    kinds: dict[str, float]
    votes: list[dict[int, float]]

    def accepts(self, span: Column) -> Column:
        total = F.lit(0.0)
        for kind, weight in self.kinds.items():
            total = total + F.when(span["kind"] == kind, weight).otherwise(0.0)
        for i, weights in enumerate(self.votes):
            for vote, weight in weights.items():
                total = total + F.when(F.get(span["votes"], F.lit(i)) == vote, weight).otherwise(0.0)
        return span["strict"] | (total > 0)


def train(found: DataFrame, column: str, rounds: int = 25) -> SpanClassifier:
    """Estimates the labelers' reliability and trains the classifier from the spans in ``column``.

    Spark counts how often each combination of kind and votes occurs. There
    are at most a few hundred combinations, so the estimation itself works on
    a table of fixed size. Certain spans count as personal throughout; a
    proposal starts from the balance of its votes.
    """
    spans = found.select(F.explode(column).alias("s"))
    rows = spans.groupBy("s.kind", "s.strict", "s.votes").agg(F.count("*").alias("n")).collect()
    rows = sorted((r["kind"], r["strict"], tuple(r["votes"]), r["n"]) for r in rows)
    belief = [1.0 if strict else 1 / (1 + math.exp(0.5 - sum(votes))) for _, strict, votes, _ in rows]
    for _ in range(rounds):
        mass = {True: 2.0, False: 2.0}
        kinds = {(k, y): 1.0 for k in KINDS for y in mass}
        votes_of = [{(v, y): 1.0 for v in (-1, 0, 1) for y in mass} for _ in LABELERS]
        for (kind, _, votes, n), p in zip(rows, belief):
            for y, share in ((True, n * p), (False, n * (1 - p))):
                mass[y] += share
                kinds[kind, y] += share
                for table, vote in zip(votes_of, votes):
                    table[vote, y] += share
        ratio = lambda table, value, size: math.log(table[value, True] / (mass[True] + size)) - math.log(table[value, False] / (mass[False] + size))
        model = SpanClassifier({k: ratio(kinds, k, 2) for k in KINDS}, [{v: ratio(t, v, 1) for v in (-1, 0, 1)} for t in votes_of[1:]])
        model.votes.insert(0, {})  # the form alone tells certain spans from proposals, so it can't judge proposals
        score = lambda kind, votes: model.kinds[kind] + sum(t.get(v, 0.0) for t, v in zip(model.votes, votes))
        belief = [1.0 if strict else 1 / (1 + math.exp(-max(-30, min(30, score(kind, votes))))) for kind, strict, votes, _ in rows]
    return model


def personal_spans(docs: DataFrame, keep: list[str], text: str) -> DataFrame:
    """``keep`` and ``spans``: the personal data of every whole text, in order of start.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``
    and ``strict`` (found by a certain pattern). A null or empty text has
    none; repeated rows give equal results; an empty table an empty one.
    """
    found = written(docs.select(F.struct(*keep).alias("kept"), proposals(F.col(text)).alias("spans")), "personal_data")
    model = train(found, "spans")
    return found.select("kept.*", F.filter("spans", model.accepts).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping ones, by that of the first.

    Four bytes a character let each piece be cut out without counting from
    the start of the text.
    """
    width = 4
    piece = lambda wide, start, end: F.decode(F.substring(wide, (start * width + 1).cast("int"), ((end - start) * width).cast("int")), "UTF-32")

    def replaced(wide: Column) -> Column:
        ends = F.transform(spans, lambda s: s["end"])

        def parts(covered: Column) -> Column:
            name = lambda s, i: F.concat(piece(wide, F.get(covered, i), s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
            part = lambda s, i: F.when(s["start"] >= F.get(covered, i), name(s, i)).otherwise("")
            return F.array_join(F.transform(spans, part), "")

        tail = piece(wide, F.array_max(ends), F.octet_length(wide) / width)
        return F.concat(let(running(ends, lambda a, b: F.greatest(a, b)), parts), tail)

    return F.when(F.size(spans) > 0, let(F.encode(text, "UTF-32"), replaced)).otherwise(text)


def find_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = personal_spans(read_table(spark, data_dir, "documents"), ["doc_id"], "text")
    certain = F.filter("spans", lambda s: s["strict"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
