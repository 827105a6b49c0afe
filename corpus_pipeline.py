"""Prepare a corpus for training: known languages, no near copies, no repeated strings, a
mix of sources, and packed sequences.

Each stage works on all documents that the one before it kept, and its result is written to
the shared work folder before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language_id, ngram_join, packing, source_mixing, suffix_dedup
from tidemark.llm.storage import RunTables
from tidemark.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised."""
    judged = language_id.identify_languages(docs, language_id.learn_dictionaries(docs))
    return judged.where("not rejected").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    first = ngram_join.similarity_classes(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove strings that earlier documents have; documents of which nothing is left go."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    cleaned = suffix_dedup.remove_repeats(docs, carry=others).where("n_removed = 0 or n_removed < n_bytes")
    # a doc_id is meant to be unique; each row of a repeated one is kept once for every row that has it
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("times")).where("times > 1")
    return (cleaned.withColumnRenamed("kept", "text").join(F.broadcast(repeated), "doc_id", "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.coalesce("times", F.lit(1)).cast("int")))).select(docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as often as the mix of sources takes it."""
    taken = source_mixing.mix_sources(docs).where("taken > 0").select("doc_id", F.expr("int(taken / size)").alias("copies"))
    return (docs.join(taken, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", known_languages),
    ("n-gram Jaccard join", distinct_documents),
    ("suffix-array dedup", without_repeats),
    ("mixing sources to target weights", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, stored = read_table(spark, sf_dir, "documents"), RunTables(spark, "corpus-pipeline").store
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), str(number))
    return docs
