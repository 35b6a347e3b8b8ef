"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the
last return the columns of ``docs``; ``run`` writes what a stage returns and
reads it again as the next one's input.

An empty table gives an empty result in every stage. Documents with a null or
empty text are linked with no other, have nothing to mask and weigh nothing in
the mix, which leaves them out; packed on their own they are one closing token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.common import n_words, read_table, written
from logfold.llm.mixing import mix
from logfold.llm.near_duplicates import near_duplicates
from logfold.llm.neighbour_quality import fit_quality, score
from logfold.llm.packing import default_vocabulary, pack
from logfold.llm.personal_data import masked, proposals, train


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier scores below 0.7; without usable labels nothing speaks against any."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    if not len(model.labels):
        return docs
    return docs.filter(score(spark, model, F.col("text")) >= 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, and one of repeated rows."""
    kept = near_duplicates(docs, "doc_id", "text").filter("kept").select(F.col("doc_id").alias("id"), F.col("mark").alias("of")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit("")).cast("binary")).alias("of"))
    same = rows["id"].eqNullSafe(kept["id"]) & (rows["of"] == kept["of"])
    return rows.join(kept.hint("merge"), same, "left_semi").dropDuplicates(["id", "of"]).select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind and brings ``n_chars``, where there is one, up to date."""
    found = written(docs.select(F.struct(*docs.columns).alias("doc"), proposals(F.col("text")).alias("spans")), "personal_data")
    text = masked(F.col("doc.text"), F.filter("spans", train(found, "spans").accepts))
    hidden = found.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or drops whole documents so that each source reaches its target share of words."""
    taken = mix(docs, "doc_id", "source", n_words(F.col("text")))
    times = F.col("copies") + F.when(F.col("partial") * 2 >= F.col("size"), 1).otherwise(0)
    return taken.filter("size > 0").select("doc", F.explode(F.array_repeat(F.lit(0), times)).alias("copy")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 2048 tokens."""
    return pack(docs, "doc_id", "text", default_vocabulary())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), "pipeline")
    return STAGES[-1][1](spark, docs, data_dir)
