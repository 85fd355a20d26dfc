"""Header binding: map each export's header cells onto the canonical columns.

A header is an ``array<string>`` per export. All work is done with per-row
higher-order functions (``transform``, ``filter``, ``array_contains``), so the
check is a narrow projection: no shuffle, whatever the number of exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readlens.config import ALIASES, CANONICAL, REQUIRED
from readlens.functions.text import with_computed, ws_trim

OK = "ok"
MISSING = "missing"
AMBIGUOUS = "ambiguous"


def _alias_map() -> Column:
    pairs = []
    for alias, canonical in ALIASES.items():
        pairs += [F.lit(alias), F.lit(canonical)]
    return F.create_map(*pairs)


def trimmed_cells(header: Column) -> Column:
    """The header's cells without padding; a blank cell (null in workbooks) becomes empty text.

    ``array_contains`` answers null, not false, over an array that holds a null.
    """
    return F.transform(header, lambda c: ws_trim(F.coalesce(c, F.lit(""))))


def _bind(trimmed: Column) -> Column:
    aliases = _alias_map()

    def bind(t: Column) -> Column:
        target = F.try_element_at(aliases, F.lower(t))
        rename = target.isNotNull() & ~F.array_contains(trimmed, target)
        return F.when(rename, target).otherwise(t)

    return F.transform(trimmed, bind)


def missing_names(bound: Column) -> Column:
    """Required canonical names absent from the bound header, in canonical order."""
    required = F.array(*[F.lit(c) for c in REQUIRED])
    return F.filter(required, lambda r: ~F.array_contains(bound, r))


def is_ambiguous(bound: Column) -> Column:
    """True when two cells bind to one canonical name."""
    canon = F.array(*[F.lit(c) for c in CANONICAL])
    hits = F.filter(bound, lambda b: F.array_contains(canon, b))
    return F.size(hits) != F.size(F.array_distinct(hits))


def status_of(bound: Column) -> Column:
    """``'missing'``, ``'ambiguous'`` or ``'ok'`` of an already bound header."""
    return (
        F.when(F.size(missing_names(bound)) > 0, F.lit(MISSING))
        .when(is_ambiguous(bound), F.lit(AMBIGUOUS))
        .otherwise(F.lit(OK))
    )


def renamed_cells(trimmed: Column, bound: Column) -> Column:
    """The header cells that binding renamed, as written but for padding."""
    pairs = F.arrays_zip(trimmed.alias("t"), bound.alias("b"))
    return F.transform(F.filter(pairs, lambda p: p["t"] != p["b"]), lambda p: p["t"])


def bind_headers(files: DataFrame) -> DataFrame:
    """``files`` with their header cells ``trimmed``, and ``bound`` after alias renaming (same length).

    Both are looked up once for every name or cell, so each array must be computed only once.
    """
    trimmed = with_computed(files, trimmed=trimmed_cells(F.col("header")))
    return with_computed(trimmed, bound=_bind(F.col("trimmed")))


def check_headers(files: DataFrame) -> DataFrame:
    """Validate each export's header.

    Returns ``export_id, status, renamed, missing`` with one row per input row.
    """
    bound = bind_headers(files)
    return bound.select(
        "export_id",
        status_of(F.col("bound")).alias("status"),
        renamed_cells(F.col("trimmed"), F.col("bound")).alias("renamed"),
        missing_names(F.col("bound")).alias("missing"),
    )


def ok_exports(files: DataFrame) -> DataFrame:
    """``export_id`` of every export whose header validates."""
    bound = bind_headers(files)
    return bound.where(status_of(F.col("bound")) == OK).select("export_id")


def header_layouts(files: DataFrame) -> DataFrame:
    """Distinct header layouts as written, with their export counts and status."""
    layouts = files.groupBy("header").agg(F.count(F.lit(1)).alias("n_exports"))
    return bind_headers(layouts).select("header", "n_exports", status_of(F.col("bound")).alias("status"))
