"""From raw documents to training sequences, stage by stage.

Each stage takes what its predecessor kept and is written before the next
one starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.llm import credentials, decontamination, jobs, language, packing, simhash
from geoevents.llm.frames import written
from geoevents.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MASK = "[secret]"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language; the others carry the predicted one."""
    found = language.identify_languages(docs.select(COLUMNS), jobs.language_model(docs))
    return found.where(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates.

    Rows are told apart by a number of their own, since ids may be repeated
    or null; it is stored, so that a lost executor cannot change it.
    """
    rows = written(docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), jobs.SHINGLE_WORDS, jobs.MAX_BITS)
    dropped = written(groups.where("doc_id != component_id").select(F.col("doc_id").alias("row")), "near-duplicates")
    return rows.join(dropped, "row", "left_anti").select(COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    found = decontamination.find_benchmark_passages(docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark"))
    return found.where("n_hit = 0").select(COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    found = credentials.find_secrets(docs.select(COLUMNS), credentials.learn_formats(docs), MASK)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
