"""Text cleaning expressions: Unicode trimming, token scrubbing, null markers."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readlens.config import READER_NULL_TOKENS, SCRUB_TOKENS, WHITESPACE


def ws_trim(c: Column | str) -> Column:
    """Trim every Unicode white-space character from both ends.

    Spark's ``trim`` removes only U+0020; the explicit set matches what a
    Python ``str.strip()`` removes, tabs and no-break spaces included. Few cells need
    trimming, and looking at the first and last character is much cheaper.
    """
    c = _col(c)
    last = F.substring(c, -1, 1)
    # From "!" to "~": printed ASCII characters other than the space.
    printed = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(printed, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def null_tokens(c: Column | str, tokens: Iterable[str] = SCRUB_TOKENS) -> Column:
    """Turn placeholder tokens (``''``, ``'none'``...) into null."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def scrub(c: Column | str, tokens: Iterable[str] = SCRUB_TOKENS) -> Column:
    """Trim, then turn placeholder tokens into null."""
    return null_tokens(ws_trim(c), tokens)


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` added or replaced, each computed once per row.

    A filter moves below a projection and computes the projected columns that it
    names again, with everything they are made from. It can't move below a generator.
    """
    kept = [c for c in df.columns if c not in columns]
    return df.select(*kept, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def reader_nulls(c: Column | str, tokens: Iterable[str] = READER_NULL_TOKENS) -> Column:
    """Null a cell that is exactly a file reader's null marker (no trimming)."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def is_in(c: Column, values: Iterable[str]) -> Column:
    """``c IN values`` where a null ``c`` is false rather than null."""
    return F.coalesce(c.isin(*values), F.lit(False))


def folded(c: Column | str) -> Column:
    """Text in composed Unicode form (NFC) and lower case, every run of white space as one space.

    Spark has no function for Unicode forms, so this runs in Python: apply it to distinct values.
    """

    @F.pandas_udf("string")
    def fold(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: " ".join(unicodedata.normalize("NFC", t).lower().split()), na_action="ignore")

    return fold(_col(c))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
