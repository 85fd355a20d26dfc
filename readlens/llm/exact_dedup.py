"""Exact deduplication through chunk recipes.

A text is cut where its content says so (at the first sentence end after a
minimum length), so equal passages give equal chunks wherever they stand. Chunks
are deduplicated to identifiers, and two texts are equal when their ordered
identifier lists, the recipes, are equal. Long texts are read once and never
shuffled: what moves is about 50 bytes a chunk.

An identifier is the chunk's 64-bit hash, verified against its SHA-256 digest:
chunks that share a hash but not a digest get different ordinals.

Texts count as equal when they are the same after every run of ASCII white space
is replaced by one space. Defined cases: a null text counts as empty; all empty
texts form one group; rows that repeat both id and text are one document; a null
id never stands for a group that has another id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readlens.llm.tables import join_groups, rows_that_stay, stored

# Every white-space run that isn't already a single space.
SPACE_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# From MIN to MAX characters up to a sentence end; failing that, MAX characters or the rest.
MIN_CHUNK, MAX_CHUNK = 1024, 8192
CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?[.!?] |.{{1,{MAX_CHUNK}}}"


def normalized(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUNS, " ")


def chunk_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text_sha256, chunks`` with each chunk's hash and digest in order."""
    text = docs.select(F.col(id_col).alias("doc_id"), normalized(F.col(text_col)).alias("text"))
    chunks = F.transform(
        F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)),
        lambda c: F.struct(F.xxhash64(c).alias("hash"), F.unhex(F.sha2(c, 256)).alias("digest")),
    )
    return text.select("doc_id", F.sha2("text", 256).alias("text_sha256"), chunks.alias("chunks"))


def recipes(chunked: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, recipe``: each document's ordered list of verified chunk identifiers."""
    placed = chunked.select("doc_id", "text_sha256", F.posexplode_outer("chunks").alias("position", "chunk")).select(
        "doc_id", "text_sha256", "position", "chunk.hash", "chunk.digest"
    )
    distinct = placed.where(F.col("hash").isNotNull()).select("hash", "digest").distinct()
    ordinal = F.row_number().over(Window.partitionBy("hash").orderBy("digest"))
    identified = distinct.withColumn("ordinal", ordinal)
    entry = F.struct("position", "hash", "ordinal")
    return (
        placed.join(identified, ["hash", "digest"], "left")
        .groupBy("doc_id", "text_sha256")
        .agg(F.sort_array(F.collect_set(F.when(F.col("hash").isNotNull(), entry))).alias("recipe"))
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts and keep the document with the smallest id of each group.

    Returns one row per document: ``doc_id``, ``keep_id`` (the id that stays),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.
    """
    listed = stored(recipes(stored(chunk_table(docs, id_col, text_col), "chunks")), "recipes")
    groups = listed.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return join_groups(listed, groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; a repeated row stays once."""
    judged = exact_duplicates(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text_sha256"))
    return rows_that_stay(docs, judged, id_col, F.xxhash64(F.sha2(normalized(F.col(text_col)), 256)))
