"""Words of many texts at once, as 64-bit hashes.

Operators that compare runs of words don't need the words themselves. These
functions work on the bytes of a whole Arrow string column with NumPy, so a
word costs nanoseconds instead of a Python call.

A word's hash is a polynomial over its bytes, taken from running sums over the
column and mixed afterwards. Equal words have equal hashes in every process;
different words collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: Texts are handled in groups of about so many bytes, which bounds memory at
#: some 60 times this figure (a longer text is a group of its own).
GROUP_BYTES = 2_000_000

_byte_values = np.random.default_rng(20_240_501).integers(0, 1 << 63, 256, dtype=np.uint64) * U64(2) + U64(1)
_folded = np.arange(256)
_folded[ord("A") : ord("Z") + 1] += 32

#: Bytes that separate words: the space and the control characters 9 to 13.
BLANKS = np.zeros(256, bool)
BLANKS[[32, *range(9, 14)]] = True

#: Bytes that are neither a letter, a digit nor part of a character outside ASCII.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:128] = [not chr(code).isalnum() for code in range(128)]

_powers: dict[str, np.ndarray] = {}


class Texts(NamedTuple):
    """Some neighbouring texts of a column: their bytes, and where each starts
    (with the end of the last one)."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


class Words(NamedTuple):
    """Words in order: hash, number of the text, first byte, byte after the last."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U64(27))) * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[Texts]:
    """Split a string column into groups of whole texts. Null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(starts, starts[first] + group_bytes, "right")) - 1)
        yield Texts(first, data[starts[first] : starts[end]], starts[first : end + 1] - starts[first])
        first = end


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, kept for later calls."""
    if length > len(_powers.get("up", ())):
        for name, base in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(length, base, U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool) -> np.ndarray:
    """Hash of each span of bytes; ``fold_case`` reads A-Z as a-z."""
    up, down = _power_tables(len(data) + 1)
    values = (_byte_values[_folded] if fold_case else _byte_values)[data]
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(values * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(U64))


def find_words(texts: Texts, fold_case: bool = True, separators: np.ndarray = BLANKS) -> Words:
    """All words of a group: longest runs of bytes that are not separators."""
    inside = ~separators[texts.data]
    starts_text = np.zeros(len(inside) + 1, bool)
    starts_text[texts.starts] = True
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    start = np.flatnonzero(inside & (~before | starts_text[:-1]))
    end = np.flatnonzero(inside & (~after | starts_text[1:])) + 1
    text = np.searchsorted(texts.starts, start, "right") - 1
    return Words(span_hashes(texts.data, start, end, fold_case), text, start, end)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring hashes, whatever text they are in."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, U64)
    for place in range(width):
        total = mix(total * U64(BASE) + hashes[place : place + count])
    return total


def shingles(words: Words, texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text as (hash, text), in that order inside a text.

    A text of fewer than ``width`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    hashes = window_hashes(words.hash, width)
    text = words.text[: len(hashes)]
    whole = text == words.text[width - 1 :][: len(hashes)]
    hashes, text = hashes[whole], text[whole]
    counts = np.bincount(words.text, minlength=texts)
    begins = np.cumsum(counts) - counts
    for length in range(1, width):
        short = np.flatnonzero(counts == length)
        total = np.full(len(short), length, U64)
        for place in range(length):
            total = mix(total * U64(BASE) + words.hash[begins[short] + place])
        hashes, text = np.concatenate([hashes, total]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]
