"""BPE codes, fingerprints and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from readlens.llm.bpe import WordBpe, encode_documents, library_letters
from readlens.llm.byte_tokens import byte_encoding, encode
from readlens.llm.fingerprints import EQUALITY_LANES, fingerprint, fingerprint_edits, half_replaced, likeness
from readlens.llm.packing import Capacity, best_fit, pack_documents
from readlens.llm.queries import vocabulary

SCHEMA = "doc_id long, text string, length int, range int"  # two columns clash with names the operators use
END = 2


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    letters = " \n\tab'sé1½. \r\x1cΣİaa"
    texts: list[str | None] = [None, "", " ", "aaaaaaa aaaa", "<|endoftext|> and <|startoftext|>x", "It's ΑΣ É é"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 30))) for _ in range(300)]
    texts += [" ".join(rng.choice(["the", "rain", "kept", "falling.", "On", "42"]) for _ in range(n)) for n in (900, 5000)]
    return [(i * 3, t, None, None) for i, t in enumerate([*texts, texts[-1]])]


def library_ids(name: str, text: str | None) -> np.ndarray:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = library_ids.known.setdefault(name, Tokenizer.from_file(path))
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")


library_ids.known = {}


def test_codes_equal_the_library(spark, rows):
    found = {r["doc_id"]: r for r in encode_documents(spark.createDataFrame(rows, SCHEMA), vocabulary("word_bpe_49k.json")).collect()}
    for i, text, *_ in rows:
        ids = library_ids("word_bpe_49k.json", text)
        decoded = library_ids.known["word_bpe_49k.json"].decode(ids.tolist(), skip_special_tokens=False)
        want = (i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        assert tuple(found[i]) == want


def test_every_letter_is_split_as_in_the_library():
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c}{c}. " for c in letters[i : i + 100]) for i in range(0, len(letters), 100)]
    library_ids("word_bpe_49k.json", "")
    want = library_ids.known["word_bpe_49k.json"].encode_batch(texts, add_special_tokens=False)
    found = WordBpe(vocabulary("word_bpe_49k.json"), library_letters()).encode(texts)
    assert all(np.frombuffer(ids, "<u4").tolist() == w.ids for ids, w in zip(found, want, strict=True))


@pytest.mark.parametrize("space", [" ", "\n", " \u3000"])
@pytest.mark.parametrize("following", ["", "word", " <|endoftext|> x", "."])
def test_long_white_space_has_the_ids_of_the_library(space, following):
    encoding = byte_encoding(vocabulary("byte_bpe_50k.json"))
    text = "before" + space * 1_100_000 + following + space * 3
    assert (encode(encoding, text) == library_ids("byte_bpe_50k.json", text)).all()


def test_packing_is_complete_and_tight(spark, rows):
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA), vocabulary("byte_bpe_50k.json"), END).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    total = 0
    for i, text, *_ in rows:
        ids = np.append(library_ids("byte_bpe_50k.json", text), END).astype("<u4")
        total += len(ids)
        start = 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (n, start)
            assert r["ids_crc32"] == zlib.crc32(ids[start : start + r["length"]].tobytes())
            assert n == 0 or r["length"] == 1024
            start += r["length"]
        assert start == len(ids)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= -(-total // 1024) + 1


@pytest.mark.parametrize("choice", ["norm", "dot"])
def test_every_capacity_holds(choice):
    lengths = np.sort(np.random.default_rng(1).integers(1, 1025, 3000))[::-1]
    sequence, _ = best_fit(lengths, Capacity(documents=3, attention=700_000 * 2, weights=(1, 0.1, 0.1), choice=choice))
    assert np.bincount(sequence, lengths).max() <= 1024
    assert np.bincount(sequence).max() <= 3
    assert np.bincount(sequence, lengths.astype(float) ** 2).max() <= 1_400_000


def test_fingerprints_add_and_ignore_order():
    parts = ["the first paragraph", "a second one", "and a third"]
    whole = fingerprint("\n".join(parts))
    assert (whole == fingerprint("\n".join(reversed(parts)))).all()
    assert (whole - fingerprint(parts[1]) == fingerprint("\n".join([parts[0], parts[2]]))).all()
    assert (fingerprint(parts[0]) + fingerprint(parts[1]) + fingerprint(parts[2]) == whole).all()
    assert not (whole[:EQUALITY_LANES] == fingerprint("\n".join([*parts, parts[0]]))[:EQUALITY_LANES]).all()


def test_edits_follow_the_order_of_ids(spark, rows):
    shuffled = random.Random(2).sample(rows, len(rows))
    found = {r["doc_id"]: r for r in fingerprint_edits(spark.createDataFrame(shuffled, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for (i, text, *_), (_, following, *_) in zip(rows, [*rows[1:], rows[0]], strict=True):
        text, following = text or "", following or ""
        edited = half_replaced(text, following)
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["near_next"] == likeness(fingerprint(text), fingerprint(following))
        assert found[i]["near_edited"] == likeness(fingerprint(text), fingerprint(edited))


def test_likeness_follows_shared_text():
    rng = random.Random(9)
    a, b = ([f"w{rng.randrange(10**6)}" for _ in range(2000)] for _ in range(2))
    text, other = ("\n".join(" ".join(w[i : i + 100]) for i in range(0, 2000, 100)) for w in (a, b))
    assert likeness(fingerprint(text), fingerprint(half_replaced(text, other))) == pytest.approx(0.5, abs=0.15)
    assert likeness(fingerprint(text), fingerprint(other)) < 0.2


def test_likeness_of_lines_repeated_very_often():
    often, more, most = (fingerprint("the same line again\n" * n) for n in (20_000, 30_000, 70_000))
    assert likeness(often, more) > 0.99 and likeness(more, most) > 0.99


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert encode_documents(none, vocabulary("word_bpe_49k.json")).count() == 0
    assert pack_documents(none, vocabulary("byte_bpe_50k.json"), END).count() == 0
    assert fingerprint_edits(none).count() == 0


def test_a_single_document_follows_itself(spark):
    row = fingerprint_edits(spark.createDataFrame([(4, "abcd", None, None)], SCHEMA)).collect()[0]
    assert row["edited_sha256"] == hashlib.sha256(b"abab").hexdigest()
    assert row["near_next"] == 1.0
