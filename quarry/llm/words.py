"""Hash every word of a batch of texts with numpy, without a Python loop over words.

Text-heavy operators read Arrow batches. The UTF-8 bytes of a whole batch are
one buffer, so word borders and word hashes come from a few array operations.
A word's hash is a polynomial over its bytes modulo 2**64, mixed at the end;
equal words have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
SLICE_BYTES = 1 << 17


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the byte each one counts as."""
    in_word: np.ndarray
    folded: np.ndarray


def _alphabet(in_word) -> Alphabet:
    codes = np.arange(256)
    upper = (codes >= 65) & (codes <= 90)
    return Alphabet(np.array([in_word(c) for c in range(256)]), np.where(upper, codes + 32, codes).astype(np.uint64) + np.uint64(1))


#: Words are runs of anything but ASCII white space.
BETWEEN_SPACES = _alphabet(lambda c: c != 32 and not 9 <= c <= 13)
#: Words are runs of ASCII letters, digits and all non-ASCII characters; see :func:`plain_words`.
ALPHANUMERIC = _alphabet(lambda c: c >= 128 or chr(c).isalnum())


class Words(NamedTuple):
    """All words of a batch in order: hash, index of the text, and a number for the last two bytes."""
    hash: np.ndarray
    text: np.ndarray
    ending: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finishing steps of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most_bytes`` of ``column``, or a single row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def large_batches(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Join batches in order as long as they hold at most ``most_bytes`` together."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if held and size + batch.nbytes > most_bytes:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.concat_batches(held)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts and ends; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, BASE_INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def split_words(column: pa.Array, alphabet: Alphabet) -> Words:
    """Every word of every text. Works in slices that fit a core's cache, cut between words."""
    data, offsets = text_bytes(column)
    parts, low = [], 0
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    while low < len(data):
        high, size = len(data), SLICE_BYTES
        while low + size < len(data):
            inside = alphabet.in_word[data[low + 1:low + size + 1]] & ~first[low + 1:low + size + 1]
            cuts = np.flatnonzero(~inside)
            if len(cuts):
                high = low + 1 + int(cuts[-1])
                break
            size *= 2
        chunk = data[low:high]
        word = alphabet.in_word[chunk]
        before = np.empty(len(word), bool)
        before[:1] = False
        before[1:] = word[:-1]
        begins = np.flatnonzero(word & (~before | first[low:high]))
        after = np.zeros(len(word), bool)
        after[:-1] = word[1:] & ~first[low + 1:high]
        ends = np.flatnonzero(word & ~after) + 1
        values = alphabet.folded[chunk]
        power, inverse = _power_tables(len(chunk) + 1)
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(values * power[:len(chunk)], out=sums[1:])
        hashes = mix((sums[ends] - sums[begins]) * inverse[begins])
        last = values[ends - 1] * np.uint64(257) + np.where(ends - begins > 1, values[np.maximum(ends - 2, 0)], 0).astype(np.uint64)
        parts.append((hashes, np.searchsorted(offsets, begins + low, "right") - 1, last.astype(np.int64)))
        low = high
    if not parts:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Words(*map(np.concatenate, zip(*parts, strict=True)))


def plain_words(column: pa.Array) -> Words:
    """Words without punctuation, whatever their letter case."""
    return split_words(pc.utf8_lower(column), ALPHANUMERIC)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of every text, as hashes sorted within each text.

    Returns all hashes and the offsets of each text's own. A text with fewer
    words has one shingle made of all of them; a text without words has none.
    """
    words = plain_words(column)
    n_words = np.bincount(words.text, minlength=len(column))
    starts = np.cumsum(n_words) - n_words
    place = np.arange(len(words.hash)) - starts[words.text]
    # Words after the end of a text count as zero, so that short texts work like long ones.
    total = np.zeros(len(words.hash), np.uint64)
    for k in range(size):
        shifted = np.zeros(len(words.hash), np.uint64)
        shifted[:len(shifted) - k or None] = words.hash[k:]
        total = total * BASE + np.where(place + k < n_words[words.text], shifted, np.uint64(0))
    keep = (place + size <= n_words[words.text]) | (place == 0)
    text, value = words.text[keep], mix(total[keep])
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    text, value = text[new], value[new]
    return value, np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(column))))).astype(np.int64)
