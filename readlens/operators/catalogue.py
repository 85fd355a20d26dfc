"""The catalogue of reports: one author list and product line for each title, settled from the events.

Cells of one title differ between exports: some are empty, some name other authors. The most
frequent value counts, and fills the events that have none. Values are counted per title before
the shuffle, so a title with very many events costs no more than one with few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readlens.functions.numbers import count_if
from readlens.operators.engagement import author_list


def report_catalogue(clean: DataFrame) -> DataFrame:
    """``report_title, authors, leaf_product, events, authors_filled, products_filled``.

    Author lists are compared as lists, so spacing doesn't matter. Ties go to the value that comes first.
    """
    listed = author_list("authors")
    named = F.when(F.size(listed) > 0, F.array_join(listed, "; "))  # null for an empty or missing list
    rows = clean.select("report_title", named.alias("authors"), "leaf_product")
    settled = rows.groupBy("report_title").agg(
        F.mode("authors", True).alias("_authors"),
        F.mode("leaf_product", True).alias("leaf_product"),
        F.count(F.lit(1)).alias("events"),
        count_if(F.col("authors").isNull()).alias("_no_authors"),
        count_if(F.col("leaf_product").isNull()).alias("_no_product"),
    )
    return settled.select(
        "report_title",
        F.split("_authors", "; ?").alias("authors"),
        "leaf_product",
        "events",
        F.when(F.col("_authors").isNotNull(), F.col("_no_authors")).otherwise(F.lit(0)).cast("bigint").alias("authors_filled"),
        F.when(F.col("leaf_product").isNotNull(), F.col("_no_product")).otherwise(F.lit(0)).cast("bigint").alias("products_filled"),
    )


def fill_from_catalogue(clean: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``clean`` with missing authors and product lines taken from the catalogue; no other cell changes."""
    known = catalogue.select("report_title", F.array_join("authors", "; ").alias("_authors"), F.col("leaf_product").alias("_product"))
    joined = clean.join(known, "report_title", "left")
    none_named = F.coalesce(F.size(author_list("authors")), F.lit(0)) <= 0
    filled = joined.withColumns(
        {
            "authors": F.when(none_named, F.coalesce("_authors", "authors")).otherwise(F.col("authors")),
            "leaf_product": F.coalesce("leaf_product", "_product"),
        }
    )
    return filled.select(*clean.columns)
