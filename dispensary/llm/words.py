"""Word hashing for whole Arrow batches of text, with numpy instead of a loop over words.

Texts are read as UTF-8 bytes. Every ASCII separator is one byte and no byte of a longer
character looks like one, so splitting bytes gives the same words as splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; a longer text is hashed alone.
BLOCK_BYTES = 1 << 20


def _class(separators: list[int]) -> np.ndarray:
    inside = np.ones(256, bool)
    inside[separators] = False
    return inside


#: Words end at white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACED = _class([0x20, *range(0x09, 0x0E)])
#: Words of letters and digits: after lower-casing, every other ASCII character separates.
ALNUM = _class([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_RANDOM = np.random.default_rng(20260101)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[0x41:0x5B] = _BYTE_CODES[0x61:0x7B]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any bits of them can be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """The words of consecutive texts: text i has those from bounds[i] to bounds[i + 1]."""

    first: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column and where each text begins; null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def hash_words(texts: pa.Array, inside: np.ndarray) -> Iterator[Words]:
    """Hash every word of every text, A-Z lower-cased, in blocks of whole texts.

    starts and ends are byte positions in data, where text i of the block begins at offsets[i].
    """
    data, at = text_buffers(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1)
        block, offsets = data[at[row] : at[last]], at[row : last + 1] - at[row]
        n = len(block)
        up, down = _powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[block] * up[:n], out=sums[1:])
        word = inside[block]
        begins = np.zeros(n + 1, bool)
        begins[offsets] = True
        starts = np.flatnonzero(word & (begins[:-1] | ~np.concatenate(([False], word[:-1])))) if n else np.zeros(0, np.int64)
        ends = np.flatnonzero(word & (begins[1:] | ~np.concatenate((word[1:], [False])))) + 1 if n else starts
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield Words(row, hashes, starts, ends, np.searchsorted(starts, offsets), offsets, block)
        row = last


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of size words of one text, or of its whole sequence if that is shorter."""
    if len(hashes) == 0:
        return hashes
    size = min(size, len(hashes))
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : len(hashes) - size + 1 + k]
    return mix(out)
