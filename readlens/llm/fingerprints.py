"""Document fingerprints that can be added and taken apart: a homomorphic multiset hash.

A document is the multiset of its paragraphs (its lines). Every paragraph is hashed to a
wide vector, and the fingerprint is the sum of these vectors, each lane modulo 2^32. So
order doesn't matter, and a paragraph is inserted or deleted by adding or subtracting
its vector, without reading the rest of the document.

A vector has two parts. Equality lanes are drawn from a cryptographic hash of the whole
paragraph: equal sums mean equal multisets. Likeness lanes count the paragraph's runs of
three words, each run in the lane and with the sign that its hash gives; the cosine of
two documents' lanes estimates how much of their text they share.

Defined cases: a null text counts as empty; an empty text has one empty paragraph; texts
without words are alike only if they are equal; rows that repeat an id follow one
another as documents of their own; null ids come first. Lanes are wide enough for the
longest text that a row can hold, however often it repeats a line.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from readlens.llm.shingles import shingle_hashes

EQUALITY_LANES, LIKENESS_LANES, RUN_WORDS = 32, 256, 3
EDITS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


@lru_cache(maxsize=4096)
def paragraph_vector(paragraph: str) -> np.ndarray:
    drawn = hashlib.shake_128(paragraph.encode()).digest(4 * EQUALITY_LANES)
    runs = shingle_hashes(paragraph, RUN_WORDS)
    signs = np.where(runs >> np.uint64(63), 1.0, -1.0)
    lanes = np.bincount((runs % np.uint64(LIKENESS_LANES)).astype(np.int64), signs, LIKENESS_LANES)
    return np.concatenate([np.frombuffer(drawn, "<u4"), lanes.astype(np.int64).astype("<u4")])


def fingerprint(text: str) -> np.ndarray:
    """The sum of the vectors of the text's paragraphs."""
    total = np.zeros(EQUALITY_LANES + LIKENESS_LANES, "<u4")
    for paragraph in text.split("\n"):
        total += paragraph_vector(paragraph)
    return total


def written(vector: np.ndarray) -> str:
    return base64.b64encode(vector.tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two fingerprinted documents are, from 0 to 1; 1 if they are equal."""
    if np.array_equal(a, b):
        return 1.0
    x, y = (v[EQUALITY_LANES:].astype("<i4").astype(float) for v in (a, b))
    size = np.sqrt((x @ x) * (y @ y))
    return float(np.clip(x @ y / size, 0, 1)) if size else 0.0


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``, or all of it."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def in_ranges(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in ranges of ids, one range a partition, each followed by the document after it.

    Returns ``range, borrowed, doc_id, text``, sorted; ``borrowed`` marks the copy of the
    next range's first document (for the last range, of the very first one). Only one
    id for each range passes through the driver.
    """
    spark = docs.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("_place", place)
    shares = [i / count for i in range(1, count)] or [0.5]
    cuts = rows.select(F.percentile_approx("_place", shares, 10 * count)).first()[0] or []
    splits = [float("-inf"), *sorted({c for c in cuts if c > float("-inf")}), float("inf")]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    ranged = Bucketizer(splits=splits, inputCol="_place", outputCol="_range").transform(rows)
    ranged = ranged.withColumn("range", F.col("_range").cast("int"))
    first = {r["range"]: r["first"] for r in ranged.groupBy("range").agg(F.min("_place").alias("first")).collect()}
    present = sorted(first)
    before = {first[r]: present[i - 1] for i, r in enumerate(present)}
    lender = F.create_map(*[F.lit(x) for pair in (before or {0.0: 0}).items() for x in pair])
    own = F.struct("range", F.lit(False).alias("borrowed"))
    lent = F.struct(F.try_element_at(lender, F.col("_place")).alias("range"), F.lit(True).alias("borrowed"))
    copies = F.when(F.col("_place").isin(list(before)), F.array(own, lent)).otherwise(F.array(own))
    return (
        ranged.select(F.explode(copies).alias("in"), "doc_id", "text", "_place")
        .select("in.range", "in.borrowed", "doc_id", "text", "_place")
        .repartitionById(len(splits) - 1, F.col("range"))
        .sortWithinPartitions("range", "borrowed", "_place", "doc_id", "text")
        .select("range", "borrowed", "doc_id", "text")
    )


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None  # the document whose follower comes next
    for batch in batches:
        rows = []
        for of, borrowed, doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            own = fingerprint(text)
            if held and held[0] == of:
                _, held_id, held_text, held_print = held
                edited = half_replaced(held_text, text)
                changed = fingerprint(edited)
                rows.append(
                    (
                        held_id,
                        len(held_text),
                        hashlib.sha256(edited.encode()).hexdigest(),
                        written(held_print),
                        written(changed),
                        likeness(held_print, changed),
                        likeness(held_print, own),
                    )
                )
            held = None if borrowed else (of, doc_id, text, own)
        columns = list(zip(*rows, strict=True)) or [[]] * len(EDITS)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, EDITS, strict=True)], schema=EDITS)


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, and the text it becomes when the next one replaces its last half.

    The next document is the one with the next larger id; after the last comes the
    first. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint``
    and the likeness of the fingerprint to the edited text's and to the next document's.
    """
    return in_ranges(docs, id_col, text_col).mapInArrow(compare_neighbours, from_arrow_schema(EDITS))
