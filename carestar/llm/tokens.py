"""Byte-level BPE vocabularies from public tokenizer files."""

from __future__ import annotations

import base64
import json
from functools import lru_cache

import tiktoken

# How byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _printable_bytes() -> dict[str, int]:
    """Byte-level files write each byte as a printable character: bytes that
    print stand for themselves, the others follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """An encoding from a rank file or a byte-level BPE ``tokenizer.json``.

    In a JSON file ids must rise in the order of the merges, which makes them
    ranks; its added tokens keep their meaning in a text.
    """
    special = {}
    if path.endswith(".tiktoken"):
        ranks = read_ranks(path)
    else:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = _printable_bytes()
        vocabulary = spec["model"]["vocab"]
        ranks = {bytes(to_byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        merged = [vocabulary[a + b] for a, b in pairs]
        if merged != sorted(merged):
            raise ValueError(f"the ids in {path} do not follow its merges")
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
