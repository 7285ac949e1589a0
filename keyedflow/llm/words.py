"""Words, word hashes and n-gram hashes of a whole Arrow column of texts at once.

Every function works on the UTF-8 bytes of many texts laid end to end, so the cost per word is a
few numpy operations and no Python object is made for a word.  Words never span two texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
BLOCK_BYTES = 2 << 20
#: Words longer than this are hashed one by one.
_LONG_WORD = 512

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Everything but ASCII white space.
NON_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: ASCII letters and digits, and all other characters beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_KEEP = np.array([(1 << (8 * i)) - 1 for i in range(8)] + [2**64 - 1], np.uint64)
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Texts ``first`` to ``first + len(text_starts) - 1`` of a batch, as bytes."""

    first: int
    data: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray


@dataclass
class Words:
    """Words of a block: byte offsets, 64-bit hashes, and per text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def text_of(self) -> np.ndarray:
        """Index within the block of each word's text."""
        return np.repeat(np.arange(len(self.first)), self.last - self.first)

    def left(self) -> np.ndarray:
        """For each word, how many words of its text follow from it on, itself included."""
        return np.repeat(self.last, self.last - self.first) - np.arange(len(self.starts))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES, most: int = 1 << 62) -> Iterator[Block]:
    """The texts of an Arrow string column in blocks of about ``limit`` bytes and at most ``most`` texts.

    Null counts as empty.
    """
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, len(texts), at + most)
        base = offsets[at]
        yield Block(at, raw[base : offsets[to]], offsets[at:to] - base, offsets[at + 1 : to + 1] - base)
        at = to


def split_words(block: Block, kind: np.ndarray = NON_SPACE, lower: bool = False) -> Words:
    """Runs of bytes of one kind; with ``lower``, A-Z hash as a-z."""
    n = len(block.data)
    inside = np.zeros(n + 1, np.int8)
    inside[:n] = kind[block.data]
    edge = np.diff(inside, prepend=np.int8(0))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    cuts = block.text_starts[(block.text_starts > 0) & (block.text_starts < n)]
    cuts = np.unique(cuts[(inside[cuts] == 1) & (inside[cuts - 1] == 1)]) if len(cuts) else cuts
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    data = _LOWER[block.data] if lower else block.data
    first = np.searchsorted(starts, block.text_starts)
    last = np.searchsorted(starts, block.text_ends)
    return Words(starts, ends, hash_spans(data, starts, ends), first, np.maximum(first, last))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes give equal hashes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    size = ends - starts
    out = mix(size.astype(np.uint64) * _M1 ^ (lanes[starts] & _KEEP[np.minimum(size, 8)]))
    live = np.flatnonzero((size > 8) & (size <= _LONG_WORD))
    at = 8
    while len(live):
        lane = lanes[starts[live] + at] & _KEEP[np.minimum(size[live] - at, 8)]
        out[live] = mix((out[live] ^ lane) + _M1)
        at += 8
        live = live[size[live] > at]
    for i in np.flatnonzero(size > _LONG_WORD):
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on (the last ``size - 1`` have none)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    factor = 1
    for i in range(size):
        factor = factor * 0xD1342543DE82EF95 % 2**64
        out += hashes[i : i + n] * np.uint64(factor)
    return mix(out)


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (``np.minimum`` or ``np.maximum``) of each run of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = best(values[: len(values) - step], values[step:])
        have += step
    return values


def winnow(values: np.ndarray, covered: np.ndarray, width: int) -> np.ndarray:
    """Positions of values that are the smallest of some run of ``width`` values.

    ``covered`` tells for each run whether it lies within one text.  Which values are chosen
    within a run depends on nothing outside it, so equal runs share a chosen value.
    """
    if len(values) < width:
        return np.zeros(0, np.int64)
    values = np.maximum(values, np.uint64(1))
    least = np.where(covered[: len(values) - width + 1], sliding(values, width, np.minimum), np.uint64(0))
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == values)


def text_column(table: pa.RecordBatch, name: str = "text") -> pa.Array:
    """A column of a record batch, by its exact name."""
    return table.column(table.schema.get_field_index(name))
