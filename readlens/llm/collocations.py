"""Phrase collocations: word sequences that occur far more often than their parts suggest.

Counts of phrases of one to ``LONGEST`` words are kept as sorted streams, and each question is a
merge join of two of them:

* *left* counts: a phrase's first words, with the stream in prefix order;
* *right* counts: its last words, with the stream in suffix order;
* *extensions*: phrases of one more word at either end.

Only phrases that occur ``LEAST`` times matter, and all parts of such a phrase occur as often.
So a first pass counts word pairs by 64-bit hashes and marks the frequent ones in a bitmap of fixed size.
The second pass takes one window at every word, as long as its pairs are marked; a phrase's
count is the sum of the windows that begin with it. A pair that is marked by chance costs a
longer window but changes no count. If the bitmap fills up, on very large corpora, windows are simply
longer.

A phrase may be cut in several places; the cut that makes it least surprising gives its score,
``1000 * a * n / (l * r)`` rounded down, with ``a``, ``l``, ``r`` the counts of the phrase and its two parts, and ``n``
all words of the language. A phrase that is always part of the same longer one is left out.

Defined cases: null and empty texts have no words; a null language is ``und``; ties in the score
go to the more frequent phrase, then to the first by bytes; a very long text counts like many short
ones; without frequent phrases there are no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readlens.llm.tables import runs, stored

LONGEST = 5
LEAST = 100
TOP = 2000

BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"."  # what stands for all of them
MIX = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio, odd

BITS = 27  # a bitmap of 16 MB
CHARS = 200_000  # texts taken at a time
HELD_PAIRS = 4_000_000
HELD_PHRASES = 400_000


class WordHashes(dict):
    """A hash for every word, 0 for a break; filled as words are met."""

    def __missing__(self, token: bytes) -> int:
        if len(self) > HELD_PHRASES:
            self.clear()
        self[token] = 0 if token == BREAK else xxhash.xxh3_64_intdigest(token) | 1
        return self[token]


def words_and_breaks(text: str) -> list[bytes]:
    """The words of ``text`` with A-Z in lower case, and ``BREAK`` for each break."""
    changed = text.encode().lower()
    for byte in BREAKS:
        changed = changed.replace(bytes([byte]), b" . ")
    return changed.split()


def pair_hashes(lang: str, tokens: list[bytes], hashes: WordHashes) -> np.ndarray:
    """A hash of each token with the next one, 0 where a break parts them or ends the text."""
    each = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    following = np.append(each[1:], np.uint64(0))
    seed = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
    mixed = ((each ^ seed) * MIX) ^ (following >> np.uint64(7))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX
    mixed ^= mixed >> np.uint64(32)
    return np.where((each != 0) & (following != 0), mixed, np.uint64(0))


def tokens_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words and breaks of all texts, several texts of one language at a time."""
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            texts.setdefault(lang, []).append(text)
        for lang, same in texts.items():
            for some in runs(same, CHARS):
                yield lang, words_and_breaks("\n".join(some))


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``pair, n``: hashes of word pairs, counted within some texts."""
    hashes = WordHashes()
    held: list[np.ndarray] = []

    def emptied() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
        held.clear()
        return pa.record_batch({"pair": pairs.view(np.int64), "n": n})

    for lang, tokens in tokens_by_language(batches):
        pairs = pair_hashes(lang, tokens, hashes)
        held.append(pairs[pairs != 0])
        if sum(map(len, held)) > HELD_PAIRS:
            yield emptied()
    yield emptied()


def window_sizes(marked: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """How many words to take at each token: on through marked pairs, ``LONGEST`` at most."""
    bit = pairs >> np.uint64(64 - BITS)
    on = (marked[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) & (pairs != 0)
    sizes = np.ones(len(pairs), np.int64)
    going = on.astype(np.int64)
    for ahead in range(1, LONGEST):
        sizes += going
        going = going * np.append(on[ahead:], np.zeros(min(ahead, len(on)), np.uint64)).astype(np.int64)
    return sizes


def count_windows(marked: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, phrase, n``: one window for every word, counted while they fit in memory."""
    hashes = WordHashes()
    held: dict[str, Counter[bytes]] = {}

    def emptied() -> Iterator[pa.RecordBatch]:
        for lang, counted in held.items():
            columns = [lang] * len(counted), list(counted), list(counted.values())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["lang", "phrase", "n"])
        held.clear()

    for lang, tokens in tokens_by_language(batches):
        sizes = window_sizes(marked, pair_hashes(lang, tokens, hashes)).tolist()
        counted = held.setdefault(lang, Counter())
        counted.update(t if size == 1 else b" ".join(tokens[i : i + size]) for i, (t, size) in enumerate(zip(tokens, sizes, strict=True)))
        counted.pop(BREAK, None)
        if sum(map(len, held.values())) > HELD_PHRASES:
            yield from emptied()
    yield from emptied()


def mark_frequent(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the word pairs that occur at least ``least`` times."""
    frequent = texts.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.shiftrightunsigned("pair", 64 - BITS)
    words = frequent.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(pair, {64 - BITS}) & 63))")).alias("bits"))
    found = words.toArrow()
    marked = np.zeros(2 ** (BITS - 6), np.uint64)
    marked[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marked


def phrase_counts(docs: DataFrame, least: int, text_col: str, lang_col: str) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, n`` of the frequent phrases, and ``lang, total``, all words of each language."""
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text")
    ).where("text IS NOT NULL")
    marked = docs.sparkSession.sparkContext.broadcast(mark_frequent(texts, least))
    windows = texts.mapInArrow(lambda batches: count_windows(marked.value, batches), "lang string, phrase string, n long")
    size = F.col("size")
    first_words = F.explode(F.sequence(F.lit(1), F.regexp_count("phrase", F.lit(" ")) + 1)).alias("size")
    counted = (
        windows.select("lang", "phrase", "n", first_words)
        .select("lang", F.expr("substring_index(phrase, ' ', size)").alias("phrase"), size, "n")
        .groupBy("lang", "phrase", "size")
        .agg(F.sum("n").alias("n"))
    )
    counted = stored(counted.where((F.col("n") >= least) | (size == 1)), "phrases")
    return counted.where(F.col("n") >= least), counted.where(size == 1).groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``."""
    counts, totals = phrase_counts(docs, least, text_col, lang_col)
    phrases = counts.where("size > 1")
    cuts = phrases.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "*", F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - size)").alias("right")
    )
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right"))
    parts = cuts.join(left.hint("merge"), ["lang", "left"]).join(right.hint("merge"), ["lang", "right"]).join(totals, "lang")
    # Products may pass 64 bits, so they are decimals.
    exact = "1000 * CAST(a AS DECIMAL(20, 0)) * CAST(total AS DECIMAL(17, 0)) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"
    scored = parts.select("lang", "phrase", "a", "total", "cut", "l", "r", F.expr(exact).alias("score"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "total")).alias("cut"))
    longer = phrases.where("size > 2").select(
        "lang", "n", F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase")
    )
    extended = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
    whole = lowest.join(extended.hint("merge"), ["lang", "phrase"], "left").where("longest IS NULL OR longest < cut.a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase"))
    return (
        whole.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")
    )
