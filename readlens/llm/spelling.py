"""Spelling variants: words that differ by one letter, found in sorted rotations.

Each word gets a terminator and is written in all its rotations, like ``word|``, ``ord|w`` and
``rd|wo``. A rotation that starts just after a letter ends with that letter, so without its
last letter it stands for every word that differs there:

* words of one length that agree in all but one place share a rotation without its last letter;
* a word with one letter more shares, without that letter, a whole rotation of the shorter word.

All rotations are sorted once, and equal ones are a group of at most one word for each letter of
the alphabet and the shorter word. Each word learns from a group how many neighbours it has there and
the most frequent one, so no pairs are written out. Where a letter is doubled, taking out either gives
the same word; only the first counts.

A word's form is its most frequent neighbour, if that is at least ``RATIO`` times as frequent
as the word itself. Forms of forms are followed to the root, in steps that double in length.

Defined cases: null and short words are left out; ties go to the word first in code-point
order; without words there are no rows; a very long word gives rows as long as itself, one for
each of its letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readlens.llm.tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "\0"  # in no word
LEAST_LENGTH = 5
LEAST_COUNT = 3
RATIO = 2


def letter_runs(text: Column) -> Column:
    """The words of a text: runs of letters, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(LETTERS), F.lit(0))


def count_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    """``word, n`` of the words that are long and frequent enough, from a row for each occurrence."""
    word = F.col(word_col)
    return words.where(F.length(word) >= LEAST_LENGTH).groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


def rotations(counted: DataFrame) -> DataFrame:
    """``place, whole, longer, word, n``: every rotation of every word, with and without its last letter.

    ``whole`` marks a whole rotation; ``longer`` marks the rotations that stand for taking a letter out.
    """
    word, size = F.col("word"), F.length("word")
    start = F.col("start")
    # The last letter of the rotation that begins at ``start`` is the one before ``start``.
    after, before = F.substring(word, start + 1, size), F.substring(word, F.lit(1), start)
    cut = F.concat(after, F.lit(END), F.substring(word, F.lit(1), start - 1))
    doubled = (start > 1) & (F.substring(word, start, F.lit(1)) == F.substring(word, start - 1, F.lit(1)))
    both = F.array(
        F.struct(F.concat(after, F.lit(END), before).alias("place"), F.lit(True).alias("whole"), F.lit(False).alias("longer")),
        F.struct(cut.alias("place"), F.lit(False).alias("whole"), (~doubled).alias("longer")),
    )
    spread = counted.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("start"))
    # No letter stands before the first one; its rotation without the terminator is no edit.
    return spread.select("word", "n", "start", F.inline(both)).where("whole OR start > 0").drop("start")


def neighbours(counted: DataFrame) -> DataFrame:
    """``word, n_near, nearest, nearest_n``: how many neighbours each word has, and the most frequent one."""
    place = Window.partitionBy("place").orderBy("less", "word")
    place = place.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    row = F.struct("less", "word")

    def nth(which: Column, k: int) -> Column:
        return F.nth_value(F.when(which, row), k, ignoreNulls=True).over(place)

    def number(which: Column) -> Column:
        return F.count(F.when(which, F.lit(1))).over(place)

    whole, longer = F.col("whole"), F.col("longer")
    rows = stored(rotations(counted), "rotations").withColumn("less", -F.col("n"))
    grouped = rows.repartitionByRange("place").select(
        "word",
        "whole",
        nth(~whole, 1).alias("first"),
        nth(~whole, 2).alias("second"),
        nth(longer, 1).alias("longest"),
        F.when(longer, nth(whole, 1)).alias("shorter"),
        number(~whole).alias("n_cut"),
        number(longer).alias("n_longer"),
    )
    replaced = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    near = F.when(whole, F.col("n_longer")).otherwise(F.col("n_cut") - 1 + F.col("shorter").isNotNull().cast("long"))
    # The smallest is the most frequent, ties going to the first word; nulls don't count.
    best = F.when(whole, F.col("longest")).otherwise(F.array_min(F.array(replaced, "shorter")))
    return (
        grouped.select("word", near.alias("near"), best.alias("best"))
        .where("near > 0")
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
        .select("word", "n_near", F.col("best.word").alias("nearest"), (-F.col("best.less")).alias("nearest_n"))
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``, where a form may have a form of its own but never leads back."""
    found = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = stored(found.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        if found.where(F.col("further").isNotNull()).isEmpty():
            return found.drop("further")
        found = found.drop("further")


def spelling_variants(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Every frequent word with the more usual spelling it stands for.

    ``words`` has a row for each occurrence. Returns ``word, n, form, form_n, root, n_near``: its
    count, its form and that one's count (null if none), the root (the word itself if it has no form)
    and the number of its neighbours.
    """
    counted = stored(count_words(words, word_col), "words")
    usual = F.col("nearest_n") >= RATIO * F.col("n")
    near = counted.join(neighbours(counted), "word", "left").select(
        "word",
        "n",
        F.when(usual, F.col("nearest")).alias("form"),
        F.when(usual, F.col("nearest_n")).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
    )
    near = stored(near, "neighbours")
    rooted = near.join(roots(near.where(F.col("form").isNotNull())), "word", "left")
    return rooted.select("word", "n", "form", "form_n", F.coalesce("root", "word").alias("root"), "n_near")
