"""Naive reference implementations used to verify the operators."""

import re
import struct
from collections.abc import Iterable
from functools import cache

import xxhash
from tokenizers import Encoding, Tokenizer

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


@cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode(path: str, text: str | None) -> Encoding:
    return _tokenizer(path).encode(text or "", add_special_tokens=False)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def simhash(text: str | None, size: int = 4) -> int:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    shingles = [
        tokens[i : i + size] for i in range(max(len(tokens) - size + 1, 1)) if tokens
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of the graph defined by ``edges``."""
    components = {}
    for a, b in edges:
        component_a = components.setdefault(a, {a})
        component_b = components.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            components |= dict.fromkeys(component_b, component_a)
    return set(map(frozenset, components.values()))


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for a in source:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]
