"""BPE encoding by an index of pair occurrences, and decoding.

Texts are encoded a batch at a time. The batch's distinct words stand side by side in
one array of symbols, and an index maps every mergeable pair to all positions where
it occurs. The merges that occur are applied in ascending rank, each to all its
positions at once; a merge removes the pairs around it from play and adds the new
neighbours' positions to the index. So the work follows the distinct words of a batch
and the merges among them, not the words of the corpus.

The vocabulary is the JSON of a tokenizer that lower-cases, drops white space and marks
the end of a word; ids equal ``Tokenizer.encode(text, add_special_tokens=False)`` and
decoded texts equal ``Tokenizer.decode(ids, skip_special_tokens=False)``.

Defined cases: a null text is an empty one, without ids; special tokens written in a
text become their ids; repeated rows are encoded alike.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Regex
from tokenizers.normalizers import Lowercase, Replace

from readlens.llm import byte_tokens
from readlens.llm.byte_tokens import byte_symbols
from readlens.llm.tables import runs

WORD_END = "</w>"
# str.split() also splits at these four, which are not white space to the tokenizer.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
WHITE_SPACE = re.compile(f"[{byte_tokens.WHITE_SPACE}]+")

GAP, MERGED = -1, -2  # what stands between words, and in place of a symbol that joined its left neighbour

# Texts encoded together: enough to share words, and few enough for a small worker.
RUN_CHARS = 16_000_000

CODES = pa.schema(
    [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
)


class Letters(NamedTuple):
    """What depends on the version of Unicode, as the tokenizers library has it."""

    words: str  # the pattern of words
    lower: dict[int, str]  # small letters that Python doesn't know


@lru_cache(maxsize=1)
def library_letters() -> Letters:
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))

    def ranges(others: str) -> str:
        found = Replace(Regex(others), " ").normalize_str(every).split(" ")
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in found if run)

    letters, digits, rest = ranges(r"[^\p{L}]+"), ranges(r"[^\p{N}]+"), ranges(r"[\s\p{L}\p{N}]+")
    small = [c for c in every[:0x20000] if c == c.lower() and not c.isspace()]  # no later letter has a capital
    lowered = Lowercase().normalize_str(" ".join(small)).split(" ")
    return Letters(
        f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[{rest}]+",
        {ord(c): low for c, low in zip(small, lowered, strict=True) if c != low},
    )


class WordBpe:
    def __init__(self, vocabulary: str, letters: Letters):
        self.words, self.lower = re.compile(letters.words), letters.lower
        spec = json.loads(vocabulary)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.strings = {i: token for token, i in (vocab | self.special).items()}
        bytes_in_order = sorted(byte_symbols().items(), key=lambda s: s[1])
        self.inner = np.array([vocab[c] for c, _ in bytes_in_order])
        self.final = np.array([vocab[c + WORD_END] for c, _ in bytes_in_order])
        self.pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges])
        self.base = len(self.strings)
        keys = self.pairs[:, 0] * self.base + self.pairs[:, 1]
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; -1 if there is none."""
        key = np.where((left < 0) | (right < 0), -1, left * self.base + right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.by_key[at], -1)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(lengths + 1)  # each word is followed by a gap
        data = np.frombuffer(b"\0" + b"\0".join(raw) + b"\0", np.uint8)
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        symbols[0] = GAP
        symbols[ends] = GAP
        self.merge(symbols)
        alive = symbols >= 0
        cuts = np.cumsum(alive)[ends] * 4
        ids = symbols[alive].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True)]

    def merge(self, symbols: np.ndarray) -> None:
        """Apply every merge that occurs in ``symbols``, in ascending rank, in place."""
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(positions: np.ndarray, ranks: np.ndarray) -> None:
            found = ranks >= 0
            if not found.any():
                return
            positions, ranks = positions[found], ranks[found]
            order = ranks.argsort(kind="stable")
            positions, ranks = positions[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)], strict=True):
                if rank not in index:
                    heapq.heappush(active, rank)
                index[rank].append(positions[start:end])

        add(np.arange(len(symbols) - 1), self.ranks(symbols[:-1], symbols[1:]))
        while active:
            rank = heapq.heappop(active)
            left, right, joined = self.pairs[rank].tolist()
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[symbols[at] == left]
            other = after[at]
            holds = symbols[other] == right
            at, other = at[holds], other[holds]
            if left == right and len(at) > 1:  # of a run, join the first two, the next two, and so on
                starts_run = np.append(True, at[1:] != other[:-1])
                place = np.arange(len(at))
                even = (place - np.maximum.accumulate(np.where(starts_run, place, 0))) % 2 == 0
                at, other = at[even], other[even]
            if not len(at):
                continue
            following = after[other]
            symbols[at], symbols[other] = joined, MERGED
            after[at], before[following] = following, at
            previous = before[at]
            places = np.concatenate([previous, at])
            add(places, self.ranks(symbols[places], symbols[after[places]]))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        numbers: dict[str, int] = defaultdict(count().__next__)
        coded = [np.fromiter(map(numbers.__getitem__, self.split(text)), np.int32) for text in texts]
        words: dict[str, int] = defaultdict(count().__next__)
        parts = [[~self.special[s]] if s in self.special else [words[w] for w in self.words.findall(s if s.isascii() else s.translate(self.lower))] for s in numbers]
        ids = self.encode_words(list(words)) if words else []
        known = [
            ids[p[0]] if len(p) == 1 and p[0] >= 0 else b"".join(ids[i] if i >= 0 else (~i).to_bytes(4, "little") for i in p)
            for p in parts
        ]
        for codes in coded:
            yield b"".join(map(known.__getitem__, codes.tolist()))

    def split(self, text: str) -> list[str]:
        """The normalised text's runs without white space, and special tokens as they are."""
        if not self.special_pattern.search(text):
            return spaced(normalize(text))
        return [
            s for p in self.special_pattern.split(text) for s in ([p] if p in self.special else spaced(normalize(p)))
        ]

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def normalize(text: str) -> str:
    """Composed and lower-cased letter by letter, so that a capital sigma never becomes a final one."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def spaced(text: str) -> list[str]:
    return [s for s in WHITE_SPACE.split(text) if s] if SEPARATORS.search(text) else text.split()


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text with the JSON text ``vocabulary``.

    Returns ``doc_id, n_tokens`` and the SHA-256 digests of the ids (little-endian
    unsigned 32-bit integers) and of the decoded text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, library_letters()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(*shared.value)
        for batch in batches:
            sizes, ids_digests, text_digests = [], [], []
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for ids in (ids for run in runs(texts, RUN_CHARS) for ids in bpe.encode(run)):
                sizes.append(len(ids) // 4)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            columns = [batch.column(0), sizes, ids_digests, text_digests]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, CODES, strict=True)], schema=CODES)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(encode, from_arrow_schema(CODES))
