"""Shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and numbered; a row's
fractional rank is its place in its source as a share of that source. Sorting all
rows by fractional rank interleaves the sources in proportion, and cutting the
order into equal runs gives shards whose sizes differ by one row at most and whose
mixtures match the whole.

No source and no shard passes through one task: both numberings count rows per
slice of the hash or rank range first, and number rows within a slice from the
count of the slices before it.

Defined cases: a null source is a source of its own; null texts have size
``ROW_OVERHEAD``; repeated rows each take a place; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readlens.llm.tables import stored

ROW_OVERHEAD = 8
ROWS_PER_SLICE = 20_000


def numbered(rows: DataFrame, by: list[str], place: Column, order: list[str], slices: int, name: str) -> DataFrame:
    """Number rows from 0 within ``by`` by ``place`` (0 to 1, increasing with ``order``), slice by slice."""
    rows = rows.withColumn("_slice", F.least(F.floor(place * slices), F.lit(slices - 1)))
    counts = rows.groupBy(*by, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*by, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*by, "_slice").orderBy(*order)) - 1
    placed = rows.withColumn("_within", within).alias("r")
    same = F.lit(True)
    for column in [*by, "_slice"]:
        same = same & F.col(f"r.{column}").eqNullSafe(F.col(f"s.{column}"))
    return placed.join(starts.alias("s"), same).select(
        *[F.col(f"r.{c}") for c in rows.columns if c != "_slice"], (F.col("_start") + F.col("_within")).alias(name)
    )


def mixture_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Deal ``docs`` into ``shards`` shards that each match the mixture of sources.

    Returns ``doc_id, source, size, text_crc32, shard, slot``: shards are numbered
    from 0 and a row's slot is its place in its shard, without gaps.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        ).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")),
        "shard-rows",
    )
    total = rows.count()
    slices = max(1, -(-total // ROWS_PER_SLICE))
    in_source = rows.groupBy("source").agg(F.count(F.lit(1)).alias("in_source"))
    draw_place = F.col("draw").cast("double") / 2.0**64 + 0.5
    order = ["draw", "doc_id", "text_crc32", "size"]
    ranked = numbered(rows, ["source"], draw_place, order, slices, "rank")
    sized = ranked.alias("r").join(in_source.alias("n"), F.col("r.source").eqNullSafe(F.col("n.source"))).select(
        "r.*", ((F.col("rank") + 0.5) / F.col("in_source")).alias("fraction")
    )
    dealt = numbered(sized.withColumn("whole", F.lit(0)), ["whole"], F.col("fraction"), ["fraction", *order], slices, "place")
    return dealt.withColumns(cut(F.col("place"), total, shards)).select(
        "doc_id", "source", "size", "text_crc32", "shard", "slot"
    )


def cut(place: Column, total: int, shards: int) -> dict[str, Column]:
    """Shard and slot of each place when ``total`` places are cut into runs that differ by one at most."""
    short, longer = divmod(total, shards)
    head = longer * (short + 1)  # places in the shards that have one row more
    in_head = place < head
    tail = max(short, 1)
    return {
        "shard": F.when(in_head, F.floor(place / (short + 1))).otherwise(longer + F.floor((place - head) / tail)).cast("int"),
        "slot": F.when(in_head, place % (short + 1)).otherwise((place - head) % tail).cast("long"),
    }
