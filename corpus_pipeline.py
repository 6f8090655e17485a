"""From raw documents to packed training sequences.

Toxic documents go, then lines that many documents share, then near copies. What is left is mixed to the
wanted weights of the languages and packed. Each stage takes the documents that the one before it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.llm.common import load, stored
from martspark.llm.line_dedup import drop_shared_lines
from martspark.llm.mixing import LANGUAGE_TARGETS, mix
from martspark.llm.near_duplicates import one_per_group
from martspark.llm.packing import pack_documents
from martspark.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are more likely harmless than toxic."""
    machine = fit_toxicity(docs, load(spark, sf_dir, "labels"))
    return score_toxicity(docs, machine).where("score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that another one keeps."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        *docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_per_group(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, some repeated, so that each language has its share of the words."""
    return mix(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS, least=1.0)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of the documents in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written before the next stage reads it."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
