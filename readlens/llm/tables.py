"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readlens.plans.storage import stored
from readlens.sources.tables import read_table

__all__ = ["documents", "if_few", "join_groups", "rows_that_stay", "runs", "stored"]

BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``rows`` with a table of one row per ``key`` when some keys hold a large share of the rows.

    ``groups`` usually comes from an aggregate and so is already partitioned by
    ``key``; Spark can't split a skewed partition that such a join reuses.
    Joining on the key and one bit of its hash makes both sides shuffle for the join,
    and adaptive execution then splits the large partitions.
    """
    bit = F.xxhash64(F.col(key)).bitwiseAND(F.lit(1))
    return rows.withColumn("_bit", bit).join(groups.withColumn("_bit", bit), [key, "_bit"], how).drop("_bit")


def if_few(rows: DataFrame) -> DataFrame:
    """``rows`` marked to be sent to every executor if there are at most ``BROADCAST_ROWS`` of them.

    For tables of a few numbers a row, so at most some 30 MB; larger ones are joined by
    shuffling both sides.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def rows_that_stay(docs: DataFrame, judged: DataFrame, id_col: str, text_hash: Column) -> DataFrame:
    """The rows of ``docs`` that ``judged`` (``doc_id, text_hash, kept``) keeps, with all their columns.

    Rows are told apart by id and text, since ids may be null or repeated; of rows equal in
    both, one stays. What moves is the list of dropped rows, which goes to every executor if it is
    short, and otherwise the texts once.
    """
    keys = ["_doc_id", "_text_hash"]
    keyed = docs.withColumns({"_doc_id": F.col(id_col), "_text_hash": text_hash})

    def listed(rows: DataFrame, name: str) -> tuple[DataFrame, Column]:
        found = stored(rows.toDF("_id", "_hash"), name)
        return if_few(found), F.col("_doc_id").eqNullSafe(F.col("_id")) & F.col("_text_hash").eqNullSafe(F.col("_hash"))

    stay = keyed.join(*listed(judged.where("NOT kept").select("doc_id", "text_hash").distinct(), "dropped"), "left_anti")
    repeated, same = listed(keyed.groupBy(*keys).count().where("count > 1").select(*keys), "repeated")
    if not repeated.isEmpty():
        once = stay.join(repeated, same, "left_semi").dropDuplicates(keys)
        stay = stay.join(repeated, same, "left_anti").unionByName(once)
    return stay.drop(*keys)


def runs(texts: list[str], chars: int) -> Iterator[list[str]]:
    """``texts`` in order, in runs of about ``chars`` characters; a longer text is a run of its own."""
    run: list[str] = []
    size = 0
    for text in texts:
        if run and size + len(text) > chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run
