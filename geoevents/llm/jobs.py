"""Corpus jobs over a folder of tables, one function per result.

Every job takes a SparkSession and the folder that holds ``documents``,
``pages`` and ``benchmark`` as Parquet, and covers the whole table.
"""

from __future__ import annotations

from secrets import token_bytes

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.llm import (credentials, decontamination, extraction, language, minhash, packing, paragraphs,
                           pseudonyms, quality, simhash, warc)
from geoevents.sources.tables import read_table

#: Words of a shingle and bits that may differ between near-duplicates.
SHINGLE_WORDS = 4
MAX_BITS = 4
PSEUDONYM_KEY = "spark.corpus.pseudonymKey"


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, from which no language model learns."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def language_model(documents: DataFrame) -> language.LanguageModel:
    """The model learned from labelled documents outside the held-out fifth."""
    return language.train(documents.where(~held_out(F.col("doc_id"))).where("text is not null and lang is not null")
                          .select("text", "lang"))


def archive_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page into web archives, read them back and return one row per record."""
    record = r"^urn:page:(-?\d+)$"
    return warc.archive_pages(read_table(spark, tables_dir, "pages")).select(
        F.regexp_extract("id", record, 1).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"),
        F.regexp_extract("refers_to", record, 1).try_cast("long").alias("refers_to"))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return language.identify_languages(documents.select("doc_id", "text"), language_model(documents)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extraction.extract_text(pages).select("page_id", "url", "text", "n_chars")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and places by kind."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = credentials.find_secrets(documents, credentials.learn_formats(documents)).select("doc_id", "secrets")
    ranks = {k: i for i, k in enumerate(credentials.KINDS)}
    rank = F.transform("secrets", lambda s: s["rank"])
    count = [(F.size(rank) - F.size(F.array_remove(rank, ranks[k]))).cast("long").alias(f"n_{k}")
             for k in ("assign", "access", "hex")]
    base = F.filter("secrets", lambda s: s["rank"] < ranks["format"])
    return found.select("doc_id", *count, F.sha2(credentials.span_list(base), 256).alias("base_sha256"),
                        credentials.span_list(F.col("secrets")).alias("spans"))


def mark_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of a benchmark item."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    return quality.judge(read_table(spark, tables_dir, "documents"))


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that other documents repeat."""
    return paragraphs.repeated_passages(read_table(spark, tables_dir, "documents"))


def pseudonymise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal values.

    The key is the session setting PSEUDONYM_KEY; without one a new key is
    drawn, so that values are linked within this result only.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(documents, key.encode() if key else token_bytes(32))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents with mostly the same word pairs that each document belongs to."""
    return minhash.similar_documents(read_table(spark, tables_dir, "documents"), words=2)
