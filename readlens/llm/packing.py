"""Vector best-fit packing of tokenised documents into training sequences.

Every document becomes ids plus an end id. A document longer than a sequence is cut
into full sequences, and only its first piece may be shorter; everything else stays
whole. A sequence has three capacities: tokens, documents, and attention cost (the
sum of squared piece lengths). Pieces are placed in descending length, each in the
open sequence that it fits under every capacity and that scores best:

* ``norm``: the smallest weighted norm of what would be left of the capacities;
* ``dot``: the largest weighted dot product of the piece's needs and what is left.

Only lengths move, not ids. Pieces are dealt at random into groups of about
``group_pieces`` that are packed side by side; a group wastes less than one sequence
more than packing everything at once would, whatever the number of groups.

Defined cases: a null or empty text is a document of one token, the end id; rows
that repeat an id are packed as documents of their own; an empty table gives no rows;
texts of any length are cut whole, also if they are one run of white space.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from readlens.llm.byte_tokens import byte_encoding, encode
from readlens.llm.tables import stored

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
    ]
)


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each capacity weighs in the choice of a sequence."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    choice: str = "norm"


def pieces(docs: DataFrame, vocabulary: str, end_id: int, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of at most ``size`` tokens: its place in its document and a checksum of its ids."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(encoding, text.as_py() or ""), end_id).astype("<u4")
                first = len(ids) % size or size
                starts = [0, *range(first, len(ids), size)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = list(zip(*rows, strict=True)) or [[]] * len(PIECES)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(cut, from_arrow_schema(PIECES))


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece; ``lengths`` are in descending order."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)[:, None]
    smallest = lengths[-1] if len(lengths) else 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((3, max(len(lengths), 1)))  # of open sequences
    number = np.empty(max(len(lengths), 1), np.int64)
    n_open = made = 0
    for i, length in enumerate(lengths.tolist()):
        needs = np.array([[length], [1.0], [float(length) * length]])
        after = left[:, :n_open] - needs
        fits = np.flatnonzero((after >= 0).all(axis=0))
        if len(fits):
            if capacity.choice == "dot":
                score = -(weights * (needs / limits[:, None]) * (left[:, fits] / limits[:, None])).sum(axis=0)
            else:
                score = (weights * (after[:, fits] / limits[:, None]) ** 2).sum(axis=0)
            at = fits[score.argmin()]
        else:
            at, n_open = n_open, n_open + 1
            left[:, at], number[at], made = limits, made, made + 1
        sequence[i], offset[i] = number[at], capacity.tokens - left[0, at]
        left[:, at] -= needs[:, 0]
        if left[0, at] < smallest or left[1, at] < 1:  # nothing more fits: the last open one takes its place
            n_open -= 1
            left[:, at], number[at] = left[:, n_open], number[n_open]
    return sequence, offset


def packed(cut: DataFrame, capacity: Capacity | None = None, group_pieces: int = 20_000) -> DataFrame:
    """``cut`` (one row per piece, see :func:`pieces`) with each piece's ``sequence_id`` and ``offset``."""
    capacity = capacity or Capacity()
    groups = max(1, -(-cut.count() // group_pieces))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group.drop(columns="pack_group").assign(sequence_id=sequence * groups + key[0], offset=offset)

    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return (
        cut.withColumn("pack_group", dealt)
        .groupBy("pack_group")
        .applyInPandas(pack, from_arrow_schema(PIECES).add("sequence_id", "long").add("offset", "long"))
    )


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: Capacity | None = None) -> DataFrame:
    """Tokenise ``docs`` with the JSON text ``vocabulary`` and pack the pieces."""
    capacity = capacity or Capacity()
    return packed(stored(pieces(docs, vocabulary, end_id, capacity.tokens), "pieces"), capacity)
