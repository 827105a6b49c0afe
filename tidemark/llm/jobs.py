"""Corpus jobs over the tables of a data folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (forest_search, html_extraction, language_id, lm_scoring, ngram_join, packing, paragraph_dedup,
                          quality_rules, source_mixing, suffix_dedup, vector_search)
from tidemark.sources.tables import read_table


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    return language_id.predict_languages(read_table(spark, data_dir, "documents"))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of documents that word 5-grams link it to."""
    return ngram_join.similarity_classes(read_table(spark, data_dir, "documents"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.judge_quality(docs, quality_rules.learn_references(docs))


def score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under models of six sevenths of them."""
    return lm_scoring.score_documents(read_table(spark, data_dir, "documents"))


def mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return source_mixing.mix_sources(read_table(spark, data_dir, "documents"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by inner product."""
    return vector_search.nearest_vectors(read_table(spark, data_dir, "embeddings"))


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth vector, by inner product."""
    return forest_search.search_forest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def repeated_paragraphs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that several documents share, with the first document of each group."""
    return paragraph_dedup.repeated_paragraphs(read_table(spark, data_dir, "documents"))


def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier documents already have, and a digest of the rest."""
    return suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")
