"""Rankings: top-k labels per export and the paginated reader list.

A ranking first counts per ``(export, label)`` (partial aggregation map-side),
then numbers the much smaller count table with ``row_number`` inside each
export. Ties are broken by label in code-point order, so results are
deterministic; ``row_number <= k`` lets Spark apply a per-group limit before
the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readlens.config import DEFAULT, LABEL_WIDTHS, CleanConfig
from readlens.functions.labels import truncate_label
from readlens.functions.numbers import count_if
from readlens.operators.metrics import is_email, is_open, is_portal
from readlens.plans.storage import ensure_checkpoint_dir


def with_rank(df: DataFrame, order: list[Column], by: str | list[str] = "export_id", name: str = "rank") -> DataFrame:
    """Number rows 1..n inside each group; ties get distinct numbers."""
    by = [by] if isinstance(by, str) else by
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def rank_large_groups(df: DataFrame, by: str, order: list[Column]) -> DataFrame:
    """``row_number()`` within each ``by`` group, without sending a whole group to one task.

    Rows are range-partitioned and sorted on ``(by, *order)`` so that a large
    group spans several tasks, each holding a contiguous run. Every row gets
    its partition and a position that increases by one inside the partition;
    the rows are checkpointed to keep those fixed. A group's rows in a
    partition are then numbered from the count of its rows in earlier
    partitions (a window over one row per partition and group).
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = (
        df.repartitionByRange(n, F.col(by), *order)
        .sortWithinPartitions(F.col(by), *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    runs = ordered.groupBy(by, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = ordered.join(runs.select(by, "_pid", "_offset", "_first"), [by, "_pid"])
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return ranked.withColumn("rank", rank).drop("_pid", "_pos", "_offset", "_first")


def top_values(df: DataFrame, label: Column, k: int | None, by: str | list[str] = "export_id") -> DataFrame:
    """``by..., rank, label, opens``: the k most frequent non-null labels of each group."""
    by = [by] if isinstance(by, str) else by
    counted = (
        df.select(*by, label.alias("label"))
        .where(F.col("label").isNotNull())
        .groupBy(*by, "label")
        .agg(F.count(F.lit(1)).cast("bigint").alias("opens"))
    )
    ranked = with_rank(counted, [F.desc("opens"), F.asc("label")], by)
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "label", "opens")


def email_opens(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    return clean.where(is_open(cfg) & is_email(cfg))


def top_products(clean: DataFrame, cfg: CleanConfig = DEFAULT, k: int | None = None) -> DataFrame:
    """Product lines by email opens; 8 per export by default."""
    return top_values(email_opens(clean, cfg), F.col("leaf_product"), k or cfg.top_products_k)


def top_reports(clean: DataFrame, cfg: CleanConfig = DEFAULT, k: int | None = None) -> DataFrame:
    """Report titles by email opens; 5 per export by default."""
    return top_values(email_opens(clean, cfg), F.col("report_title"), k or cfg.top_reports_k)


def top_authors(clean: DataFrame, cfg: CleanConfig = DEFAULT, k: int | None = None) -> DataFrame:
    """Whole author cells (never split) by email opens; 5 per export by default."""
    return top_values(email_opens(clean, cfg), F.col("authors"), k or cfg.top_authors_k)


def product_share(products: DataFrame, k: int = DEFAULT.product_share_k) -> DataFrame:
    """The first k ranked products with each one's share of those k products' opens."""
    first = products.where(F.col("rank") <= k)
    total = F.sum("opens").over(Window.partitionBy("export_id"))
    return first.withColumn("share", F.col("opens").cast("double") / total.cast("double")).select(
        "export_id", "rank", "label", "opens", "share"
    )


def reader_breakdown(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Email and portal opens per reader name; readers with neither are absent."""
    agg = (
        clean.where(is_open(cfg))
        .groupBy("export_id", "contact_name")
        .agg(count_if(is_email(cfg)).alias("email_opens"), count_if(is_portal(cfg)).alias("portal_opens"))
    )
    total = (F.col("email_opens") + F.col("portal_opens")).alias("total")
    return agg.select("export_id", "contact_name", "email_opens", "portal_opens", total).where(F.col("total") > 0)


def reader_list(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Every reader ranked by total opens, split into report pages.

    ``page`` starts at 2 because page 1 of the report is the summary. The full
    list of a very large export is ranked across several tasks.
    """
    ranked = rank_large_groups(reader_breakdown(clean, cfg), "export_id", [F.desc("total"), F.asc("contact_name")])
    r = F.col("rank") - 1
    return ranked.select(
        "export_id",
        "contact_name",
        "email_opens",
        "portal_opens",
        "total",
        F.col("rank").cast("int").alias("rank"),
        (F.lit(2) + F.floor(r / cfg.page_size)).cast("int").alias("page"),
        (F.pmod(r, F.lit(cfg.page_size)) + 1).cast("int").alias("row_on_page"),
    )


def top_readers(clean: DataFrame, cfg: CleanConfig = DEFAULT, k: int | None = None) -> DataFrame:
    """The k most active readers per export with their channel split."""
    ranked = with_rank(reader_breakdown(clean, cfg), [F.desc("total"), F.asc("contact_name")])
    return ranked.where(F.col("rank") <= (k or cfg.top_readers_k)).select(
        "export_id",
        F.col("rank").cast("int").alias("rank"),
        "contact_name",
        "email_opens",
        "portal_opens",
        "total",
    )


def reader_page_count(readers: DataFrame, exports: DataFrame, page_size: int = DEFAULT.page_size) -> DataFrame:
    """Pages of the PDF report: one summary page plus at least one reader page."""
    n = readers.groupBy("export_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_readers"))
    full = exports.select("export_id").join(n, "export_id", "left").fillna(0, subset=["n_readers"])
    pages = F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("n_readers") / page_size).cast("bigint"))
    return full.select("export_id", "n_readers", pages.alias("reader_pages"), (pages + 1).alias("total_pages"))


def display_labels(tables: dict[str, DataFrame]) -> DataFrame:
    """Printed labels of each ranking table, cut to the width that table allows.

    ``tables`` maps a table name to its ranking rows; reader tables are
    labelled by ``contact_name``, the others by ``label``.
    """
    parts = []
    for name, df in tables.items():
        src = F.col("contact_name") if "contact_name" in df.columns else F.col("label")
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                "export_id",
                F.col("rank").cast("int").alias("rank"),
                src.alias("source_label"),
                truncate_label(src, LABEL_WIDTHS[name]).alias("display_label"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
