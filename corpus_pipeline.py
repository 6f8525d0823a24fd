"""Prepare a corpus for training: drop toxic documents, keep one of near-duplicates, cut repeated passages, mix the
sources to target weights, and pack the result into sequences of tokens."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.llm import minhash, mixing, packing, repeats, toxicity
from eventtally.llm.tables import stored, unused, word_count

#: Toxicity from which a document is rejected.
TOXIC = 0.7
#: Shortest repeated passage in bytes: below what 50 words take.
PASSAGE = 200
SEQUENCE_TOKENS = 4096


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier, trained on the corpus's labels, finds toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit_labelled(docs, labels)
    score = unused(docs, "_toxicity")
    return toxicity.score_toxicity(docs, model, name=score).where(F.col(score) < TOXIC).select(docs.columns)


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """Keep one of the rows that have the same id and text. Rows without an id all stay."""
    several = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    several = stored(several, "repeated-ids")
    once = docs.join(several, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(several, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group that shares at least 80% of its five-word shingles, and one of repeated rows."""
    docs = without_repeated_rows(docs)
    copies = minhash.near_duplicates(docs, words=5, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(stored(copies, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the passages that occur more than once in the corpus. Documents stay, if with less text."""
    # Different texts may share an id, so rows are told apart by both.
    row, left = unused(docs, "_row"), unused(docs, "_shorter")
    keyed = docs.withColumn(row, F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    cut = repeats.cut_repeats(keyed, length=PASSAGE, key=row, whole_characters=True).where(F.size("removed") > 0)
    shorter = cut.select(F.col("doc_id").alias(row), F.col("kept").cast("string").alias(left)).dropDuplicates([row])
    return keyed.join(shorter, row, "left").withColumns(
        {"text": F.coalesce(left, "text"), "n_chars": F.when(F.col(left).isNull(), F.col("n_chars")).otherwise(F.char_length(left))}
    ).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents so that sources weigh 5, 2 and 1 in turn and make one and a half times the corpus."""
    # The mix adds columns of its own, so the document travels as one.
    whole = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"), F.struct(*docs.columns).alias("document"))
    return mixing.mixed_by_cycle(whole, F.col("words"), (5.0, 2.0, 1.0), share=1.5, most_repeats=2).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode all documents and pack them into sequences: one row per piece of a document, with its token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, tokenizer, end_id=2, capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS, ("doc_id", "start"), rows=docs.count())


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each to what the one before wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
