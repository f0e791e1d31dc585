"""Split runs of texts into words without a Python step per word.

All separators are ASCII, so texts are split as UTF-8 bytes and no word is cut
inside a character.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD, GAP, BREAK = 0, 1, 2

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_kinds(gaps: bytes, breaks: bytes = b"") -> np.ndarray:
    """What each byte is: part of a word, a gap between words, or the end of a piece."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(gaps)] = GAP
    kinds[list(breaks)] = BREAK
    return kinds


class WordRun(NamedTuple):
    """Words of some texts in order."""
    distinct: pa.Array
    """Each distinct word once, as bytes."""
    codes: np.ndarray
    """Each word's place in ``distinct``."""
    text: np.ndarray
    """Number of the text that holds the word."""
    fresh: np.ndarray
    """Whether a word begins a text or a piece; one more value, true, follows the last word."""


def _translated(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table.tobytes()), np.uint8)


def split_words(texts: pa.Array, kinds: np.ndarray) -> WordRun:
    """The words of ``texts`` (large strings without nulls), with A-Z in lower case."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if len(texts) and data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    kind = _translated(data, kinds)
    inside = kind == WORD
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    start[first] = inside[first]
    letters = _translated(data[inside], LOWER)
    at = np.flatnonzero(start)
    ends = np.append(np.flatnonzero(start[inside]), len(letters))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    bounds = np.searchsorted(at, offsets)
    fresh = np.zeros(len(at) + 1, bool)
    fresh[bounds] = True
    fresh[np.searchsorted(at, np.flatnonzero(kind == BREAK))] = True
    fresh[-1] = True
    return WordRun(coded.dictionary, coded.indices.to_numpy().astype(np.int64),
                   np.repeat(np.arange(len(texts)), np.diff(bounds)), fresh)


def text_runs(texts: pa.Array, size: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Slices of ``texts`` of about ``size`` bytes, nulls as empty texts, each with the
    number of its first text. A longer text is a slice of its own."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    run = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    for a, b in itertools.pairwise(cuts):
        if b > a:
            yield a, texts.slice(a, b - a)


def groups(*columns: pa.Array) -> Iterator[tuple[tuple, pa.Array]]:
    """Each distinct combination of the columns' values with the numbers of its rows."""
    table = pa.table([*columns, np.arange(len(columns[0]))], names=[*map(str, range(len(columns))), "row"])
    keys = [str(i) for i in range(len(columns))]
    for group in table.group_by(keys).aggregate([("row", "list")]).to_pylist():
        yield tuple(group[k] for k in keys), pa.array(group["row_list"])


def hashes(words: pa.Array, seed: int) -> np.ndarray:
    """A 64-bit hash of each of ``words`` (large binary, none empty)."""
    if not len(words):
        return np.zeros(0, np.uint64)
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64)
    starts, lengths = offsets[:-1] - offsets[0], np.diff(offsets)
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    found = np.add.reduceat((data + np.uint64(seed + 1)) * powers[place], starts)
    for shift in (32, 29):
        found = (found ^ (found >> np.uint64(shift))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def prefixes(words: pa.Array, length: int) -> pa.Array:
    """The first ``length`` bytes of each of ``words`` (large binary)."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    lengths = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1] - offsets[0], lengths)
    ends = np.concatenate([[0], np.cumsum(np.minimum(lengths, length))])
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(data[place < length])])


class PlaceSet:
    """A set of numbers below ``size``, one bit each: a table of fixed size however large
    the corpus. Numbers are hashes, so a set may hold some that nobody added."""

    def __init__(self, size: int) -> None:
        self.bits = np.zeros(size >> 3, np.uint8)

    @classmethod
    def of(cls, rows: DataFrame, size: int) -> PlaceSet:
        """The values of the column ``slot``, joined into bit maps before they are fetched."""
        found = cls(size)
        maps = (rows.groupBy(F.shiftright("slot", 15).alias("block"))
                .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(32767)).alias("bits")))
        for block, bits in maps.collect():
            found.bits[block << 12:(block + 1) << 12] = np.frombuffer(bits, np.uint8)
        return found

    def holds(self, places: np.ndarray) -> np.ndarray:
        return (self.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)

    def all(self) -> np.ndarray:
        """For each number below ``size``, whether it is held."""
        return np.unpackbits(self.bits, bitorder="little").astype(bool)
