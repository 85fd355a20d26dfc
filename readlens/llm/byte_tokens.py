"""Byte-level BPE ids of whole texts.

The vocabulary is the JSON of a byte-level BPE tokenizer. Ids are those of
``Tokenizer.encode(text, add_special_tokens=False)`` with that file, found several
times faster through the same ranks in ``tiktoken``.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

# The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What tokenizers take for white space: the characters of Unicode's property of that name.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split pattern gives up on much longer runs of white space.
LONG_SPACE = 100_000
LONG_SPACES = re.compile(f"(?<![{WHITE_SPACE}])[{WHITE_SPACE}]{{{LONG_SPACE},}}")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: itself, or the next free one from U+0100."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoding for the JSON text ``vocabulary``; encode with ``allowed_special="all"``."""
    spec = json.loads(vocabulary)
    symbols = byte_symbols()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of ``text``, special tokens included, whatever its runs of white space."""
    if len(text) < LONG_SPACE:
        return encoding.encode_to_numpy(text, allowed_special="all")
    parts, done = [], 0
    for run in LONG_SPACES.finditer(text):
        # A word takes the last blank before it; at the end or before a special token the run stays whole.
        whole = run.end() == len(text) or text.startswith(tuple(encoding.special_tokens_set), run.end())
        end = run.end() if whole else run.end() - 1
        parts.append(encoding.encode_to_numpy(text[done : run.start()], allowed_special="all"))
        parts.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        done = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[done:], allowed_special="all")])
