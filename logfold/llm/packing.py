"""Packing tokenized documents into fixed-length training sequences.

Harmonic packing: a piece of length n belongs to class k if k pieces of its
class are sure to fit a sequence, that is if capacity/(k+1) < n <= capacity/k.
Each class fills sequences of its own with exactly k pieces, so a worker needs
one open sequence per class, never looks at other workers and never searches.

Documents are cut so that little is left empty: full sequences first, then
pieces of exactly capacity/k while the rest is long, so only short tails fall
between two class lengths. What is open when a worker has read all its rows is
joined end to end, which leaves one padded sequence per worker.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.common import read_table

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

#: A document's tail is cut no further once this many such pieces fit a sequence.
FINE = 16


def load_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: lines of a base64 token and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def special_tokens(path: str) -> dict[str, int]:
    """The tokens with fixed ids that a tokenizer file adds to its vocabulary."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def cut(length: int, capacity: int) -> list[int]:
    """The piece lengths that a document of ``length`` tokens is cut into."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        piece = rest if k >= FINE or rest == capacity // k else capacity // (k + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


class _Packer:
    """The open sequences of one worker, one per class, and its closed pieces."""

    def __init__(self, worker: int, capacity: int):
        self.capacity, self.next_id = capacity, worker << 33
        self.open: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total in pieces:
            self.done.append((key, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, key, ids: np.ndarray) -> None:
        start = 0
        for length in cut(len(ids), self.capacity):
            k = self.capacity // length
            held = self.open.setdefault(k, [])
            held.append((key, start, ids[start : start + length], len(ids)))
            start += length
            if len(held) == k:
                self.close(self.open.pop(k))

    def finish(self) -> None:
        """Joins what is still open end to end, cutting pieces at sequence ends."""
        room, held = self.capacity, []
        for k in sorted(self.open):
            for key, start, ids, total in self.open[k]:
                while len(ids):
                    held.append((key, start, ids[:room], total))
                    start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                    if not room:
                        self.close(held)
                        room, held = self.capacity, []
        if held:
            self.close(held)
        self.open = {}


def pack(
    docs: DataFrame, key: str, text: str, vocabulary: str, capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenizes every text, ends it with ``end_id`` and packs all ids into sequences.

    ``vocabulary`` is the path of a tokenizer file without its ending: the
    ranks are read from ``.tiktoken``, special tokens from ``.json``. A special
    token in a text becomes its own id.

    Returns one row per piece: ``key``, ``start`` (ids of its document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (its document's ids), ``sequence_id`` and ``offset`` in that sequence.
    Every id lies in exactly one piece. A null text counts as empty and
    gives a piece with the end id alone; repeated rows and null keys are
    packed like any other row; an empty table gives an empty result.

    Workers pack their own splits of the input without a shuffle. The
    vocabulary is sent to them once, as a broadcast of fixed size.
    """
    ranks = docs.sparkSession.sparkContext.broadcast((load_ranks(f"{vocabulary}.tiktoken"), special_tokens(f"{vocabulary}.json")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ordinary, special = ranks.value
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ordinary, special_tokens=special)
        packer = None
        columns = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def flush() -> pd.DataFrame:
            out, packer.done = pd.DataFrame(packer.done, columns=columns), []
            return out

        for batch in batches:
            packer = packer or _Packer(int(batch["worker"].iloc[0]), capacity)
            for k, t in zip(batch["key"], batch["text"]):
                ids = encoding.encode(t, allowed_special="all") if t else []
                ids.append(end_id)
                packer.add(k, np.array(ids, dtype="<u4"))
                if len(packer.done) >= 2000:
                    yield flush()
        if packer:
            packer.finish()
            yield flush()

    schema = "key string, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    rows = docs.select(F.spark_partition_id().alias("worker"), F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(run, schema).withColumn("key", F.col("key").cast(docs.schema[key].dataType)).withColumnRenamed("key", key)


def default_vocabulary() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def pack_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of every piece's ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), "doc_id", "text", vocabulary or default_vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
