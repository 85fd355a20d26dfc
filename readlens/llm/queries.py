"""The corpus operators applied to the tables of a folder, with their usual settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readlens.llm import language_id, toxicity
from readlens.llm.bpe import encode_documents
from readlens.llm.collocations import collocations
from readlens.llm.exact_dedup import exact_duplicates
from readlens.llm.fingerprints import fingerprint_edits
from readlens.llm.license_scan import scan_licenses
from readlens.llm.near_dedup import near_duplicates
from readlens.llm.outliers import judge_quality
from readlens.llm.packing import pack_documents
from readlens.llm.sharding import mixture_shards
from readlens.llm.tables import documents
from readlens.llm.url_filter import ALLOW, BLOCK, host_of, judge_urls, path_of
from readlens.sources.tables import read_table

SITE_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
SHARDS = 24
TOXIC = 0.5
END_ID = 2


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file in ``folder`` (default: the environment's ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates(documents(spark, base_dir))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked.

    A URL's last number is the document that the page shows; a page is labelled bad when
    that document is toxic or of low quality.
    """
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    labels = read_table(spark, base_dir, "labels")
    shown = F.regexp_extract(path_of(F.col("url")), r"(\d+)\D*$", 1)
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labelled = pages.withColumn("doc_id", shown.try_cast("long"))
    return judge_urls(pages, labelled.join(labels, "doc_id").select("url", bad.alias("bad")), SITE_RULES)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, base_dir).select("doc_id", "text", "lang")
    prototypes = language_id.learn(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.detector(prototypes)(F.col("text"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licenses(documents(spark, base_dir))


def toxicity_model(spark: SparkSession, docs: DataFrame, base_dir: str) -> toxicity.Severity:
    """A model of toxicity, learned from the labelled ones of ``docs``."""
    return toxicity.learn(docs, read_table(spark, base_dir, "labels"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's expected toxicity grade (0 to 2), and whether it is toxic."""
    docs = documents(spark, base_dir)
    model = toxicity_model(spark, docs, base_dir)
    graded = docs.select("doc_id", toxicity.severity(model)(F.col("text")).alias("severity"))
    return graded.select("doc_id", "severity", (F.col("severity") >= TOXIC).alias("toxic"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(documents(spark, base_dir)).drop("text_hash")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and place, all shards with the same mixture of sources."""
    dealt = mixture_shards(documents(spark, base_dir), SHARDS)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def document_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    return encode_documents(documents(spark, base_dir), vocabulary("word_bpe_49k.json"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit."""
    return fingerprint_edits(documents(spark, base_dir))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 1024 tokens."""
    return pack_documents(documents(spark, base_dir), vocabulary("byte_bpe_50k.json"), END_ID)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's counts, and whether it passes the fixed limits and is no outlier of its language and source."""
    return judge_quality(documents(spark, base_dir))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations(documents(spark, base_dir))
