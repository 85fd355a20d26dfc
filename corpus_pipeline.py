"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept; all but the last return them
with their columns. ``run`` writes every stage's result to the shared work folder and
reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlens.llm import language_id, toxicity
from readlens.llm.exact_dedup import drop_exact_duplicates
from readlens.llm.near_dedup import drop_near_duplicates
from readlens.llm.packing import pack_documents
from readlens.llm.queries import END_ID, TOXIC, toxicity_model, vocabulary
from readlens.llm.tables import documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose expected toxicity grade is that of a toxic text."""
    model = toxicity_model(spark, docs, sf_dir)
    return docs.where(toxicity.severity(model)(F.col("text")) < TOXIC)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that are long enough to be told from every language of the corpus."""
    return docs.where(language_id.is_language(language_id.learn(docs))(F.col("text")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into sequences."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
