"""Encode whole texts with a tokenizer, each distinct word of a batch once.

Most of a corpus is words that occur many times, and looking up their ids is much
faster than encoding them again. This gives the ids of the whole text only if no
token spans the place where a word ends and white space or punctuation begins. That
holds for byte-level tokenizers with the plain byte-level split; texts for any other
are encoded whole. Nothing is kept from one batch to the next.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from quarry.llm.words import text_bytes

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Words that are encoded as one text.
JOINED = 10_000

_BYTES = np.arange(256)
SPACE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)
ALPHANUMERIC = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
PUNCTUATION = (_BYTES > 32) & (_BYTES < 127) & ~ALPHANUMERIC
#: The UTF-8 bytes of white space beyond ASCII, as numbers.
WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def words_stand_alone(tokenizer_json: str) -> bool:
    """Whether the ids of a text are those of its words, one after another."""
    spec = json.loads(tokenizer_json)
    split = spec.get("pre_tokenizer") or {}
    added = all(not t["lstrip"] and not t["rstrip"] and not t["single_word"] and not re.search(r"\s", t["content"]) for t in spec.get("added_tokens") or [])
    plain = not any(spec.get(k) for k in ("normalizer", "truncation", "padding"))
    return added and plain and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def token_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """How many bytes of text each id of a byte-level tokenizer stands for. Its alphabet has one character for each byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values(), default=-1) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for i, token in tokenizer.get_added_tokens_decoder().items():
        lengths[i] = len(token.content.encode())
    return lengths


def encode_each(tokenizer: Tokenizer, texts: list[str], kind: str) -> list[bytes]:
    """The ids of each text, as integers of ``kind``."""
    return [np.array(c.ids, kind).tobytes() for c in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def follows_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place in UTF-8 text is white space. No place is 0."""
    found = SPACE[data[at - 1]]
    wide = np.flatnonzero(data[at - 1] >= 128)
    last = at[wide]
    two = data[last - 2].astype(np.int64) << 8 | data[last - 1]
    found[wide] = np.isin(two, WIDE_SPACES) | np.isin(data[last - 3].astype(np.int64) << 16 | two, WIDE_SPACES)
    return found


def word_borders(data: np.ndarray, offsets: np.ndarray, whole: Sequence[bytes] = ()) -> np.ndarray:
    """Where words begin in texts that start at ``offsets``, and the end: at white space after anything else, and at
    punctuation after letters and digits, but not inside the strings ``whole``."""
    border = np.zeros(len(data) + 1, bool)
    border[1:-1] = PUNCTUATION[data[1:]] & ALPHANUMERIC[data[:-1]]
    spaces = np.flatnonzero(SPACE[data[1:]]) + 1
    border[spaces[~follows_space(data, spaces)]] = True
    text = data.tobytes() if whole else b""
    for string in whole:
        at = text.find(string)
        while at >= 0:
            border[at + 1:at + len(string)] = False
            at = text.find(string, at + 1)
    border[offsets] = True
    return np.flatnonzero(border)


def encode_distinct(tokenizer: Tokenizer, words: pa.LargeBinaryArray, lengths: np.ndarray, kind: str) -> pa.LargeBinaryArray:
    """The ids of each word by a tokenizer whose tokens end where white space begins.

    Words that begin with white space and don't end with it are encoded many at a time, as one text. The tokens'
    ``lengths`` tell where each word ends in it.
    """
    data, ends = binary_parts(words)
    together = np.diff(ends) > 0
    filled = np.flatnonzero(together)
    together[filled] = SPACE[data[ends[filled]]] & ~follows_space(data, ends[filled + 1])
    joined = np.flatnonzero(together)
    data, ends = binary_parts(words.take(pa.array(joined)))
    found, order, alone = [], [], [np.flatnonzero(~together)]
    for start in range(0, len(joined), JOINED):
        part = joined[start:start + JOINED]
        first, stops = ends[start], ends[start + 1:start + 1 + len(part)]
        ids = np.array(tokenizer.encode_batch_fast([data[first:stops[-1]].tobytes().decode()], add_special_tokens=False)[0].ids, kind)
        token_ends = np.cumsum(lengths[ids]) + first
        if not len(ids) or token_ends[-1] != stops[-1]:
            # The tokenizer has no token for some byte.
            alone.append(part)
            continue
        cuts = np.concatenate(([0], np.searchsorted(token_ends, stops) + 1)) * ids.itemsize
        found.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(cuts), pa.py_buffer(ids)]))
        order.append(part)
    rest = np.concatenate(alone)
    found.append(pa.array(encode_each(tokenizer, words.take(pa.array(rest)).cast(pa.large_string()).to_pylist(), kind), pa.large_binary()))
    return pa.concat_arrays(found).take(pa.array(np.argsort(np.concatenate([*order, rest]))))


def binary_parts(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values, and where each one starts and the last one ends."""
    offsets, data = values.buffers()[1:]
    offsets = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def encode_words(tokenizer: Tokenizer, words: list[str], lengths: np.ndarray, kind: str) -> dict[str, bytes]:
    """The ids of each word; see :func:`encode_distinct`."""
    ids = encode_distinct(tokenizer, pa.array(words, pa.large_string()).cast(pa.large_binary()), lengths, kind)
    return dict(zip(words, ids.to_pylist(), strict=True))


class TextEncoder:
    def __init__(self, tokenizer_json: str):
        # Spark runs one process for each core, so the tokenizer shouldn't start threads.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kind = id_type(self.tokenizer.get_vocab_size())
        self.by_word = words_stand_alone(tokenizer_json)
        self.lengths = token_lengths(self.tokenizer)
        self.whole = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The little-endian ids of each text; null counts as empty."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        if not self.by_word:
            return encode_each(self.tokenizer, [t or "" for t in column.to_pylist()], self.kind)
        data, offsets = text_bytes(column)
        if not len(data):
            return [b""] * len(column)
        borders = word_borders(data, offsets, self.whole)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(borders), pa.py_buffer(data)]).dictionary_encode()
        ids, ends = binary_parts(encode_distinct(self.tokenizer, words.dictionary, self.lengths, self.kind).take(words.indices))
        stops = ends[np.searchsorted(borders, offsets)].tolist()
        raw = ids.tobytes()
        return [raw[i:j] for i, j in zip(stops, stops[1:], strict=False)]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python process, which later tasks use again."""
    return TextEncoder(tokenizer_json)
