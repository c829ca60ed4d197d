"""Corpus jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import (exact_dedup, filter_audit, main_text, mixing, order_minhash, packing, passages,
                           pseudo_likelihood, quality, simhash, toxicity)
from roadwatch.llm.tables import read_table

#: Corpus tree: curated sites against the open crawl, then language, then source.
LEVELS = {"domain": "CASE WHEN source = 'src0' THEN 'crawl' ELSE 'curated' END", "lang": "lang", "source": "source"}
WEIGHTS = {("curated",): 0.7, ("crawl",): 0.3, ("curated", "en"): 0.5, ("curated", "de"): 0.2,
           ("curated", "fr"): 0.2, ("curated", "es"): 0.1}


def word_tokenizer() -> str:
    """Path of the word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    return simhash.near_copies(read_table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents stay when texts that differ only in white space are merged."""
    return exact_dedup.match_copies(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096 tokens."""
    pieces = packing.tokenize(read_table(spark, root, "documents"), word_tokenizer())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """A token budget of half the corpus, spread over domains, languages and sources by weight."""
    mixed = mixing.mix(read_table(spark, root, "documents"), LEVELS, WEIGHTS, share=0.5, max_epochs=3)
    return mixed.select("doc.doc_id", F.col("path")[0].alias("domain"), F.col("path")[1].alias("lang"),
                        F.col("path")[2].alias("source"), "epoch", "n_tokens")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels; the last fifth is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train(docs, read_table(spark, root, "labels").filter(~held_out))
    return quality.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract(read_table(spark, root, "pages"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the 50-word passages it shares with earlier ones."""
    return passages.passage_report(read_table(spark, root, "documents"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order-sensitive fingerprints of all documents, compared with edited and neighbouring texts."""
    return order_minhash.compare_with_edits(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well each document's words follow from the words around them."""
    return pseudo_likelihood.score_documents(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels; the last third is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    lexicon = toxicity.train(docs, read_table(spark, root, "labels").filter(~held_out))
    return toxicity.score_documents(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in every order, per language, and each filter's fair share."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
