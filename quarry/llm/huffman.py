"""Canonical, length-limited Huffman codes over token ids, coded and decoded with numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LONGEST_CODE = 20
CHECKPOINT_TOKENS = 512


class Code(NamedTuple):
    """Codes by token id; a length of 0 marks an id that never occurs."""
    lengths: np.ndarray
    codes: np.ndarray


def code_lengths(counts: np.ndarray, limit: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for symbols with these counts (package-merge)."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = merged = counts[order].astype(np.float64)
    levels = [np.ones(len(order), bool)]
    for _ in range(limit - 1):
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate((weights, packages))
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        levels.append(rank < len(order))
    take = 2 * len(order) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        lengths[order[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical(lengths: np.ndarray) -> Code:
    """Codes in order of length, then id, so that the lengths alone describe the code."""
    codes = np.zeros(len(lengths), np.uint64)
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    if len(order):
        top = int(lengths.max())
        widths = np.uint64(1) << (top - lengths[order].astype(np.int64)).astype(np.uint64)
        codes[order] = (np.cumsum(widths) - widths) >> (top - lengths[order].astype(np.int64)).astype(np.uint64)
    return Code(lengths, codes)


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Id and code length for every possible next ``top`` bits."""
    top = max(1, int(lengths.max(initial=0)))
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    repeats = 1 << (top - lengths[order].astype(np.int64))
    symbols, sizes = np.zeros(1 << top, np.uint32), np.ones(1 << top, np.int64)
    filled = int(repeats.sum())
    symbols[:filled] = np.repeat(order, repeats)
    sizes[:filled] = np.repeat(lengths[order], repeats)
    return symbols, sizes, top


def encode(ids: np.ndarray, code: Code) -> tuple[bytes, np.ndarray]:
    """Pack ids into one bit string; also the bit offset of every ``CHECKPOINT_TOKENS``-th id."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    sizes = code.lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    word, room = starts >> 6, 64 - (starts & 63) - sizes
    bits = code.codes[ids]
    packed = np.zeros(int(ends[-1] + 63 >> 6) + 1, np.uint64)
    # Codes never overlap, so the sum of the shifted codes of a 64-bit word is the word.
    head = np.where(room >= 0, bits << np.maximum(room, 0).astype(np.uint64), bits >> np.maximum(-room, 0).astype(np.uint64))
    first = np.flatnonzero(np.diff(word, prepend=-1))
    packed[word[first]] = np.add.reduceat(head, first)
    over = np.flatnonzero(room < 0)
    packed[word[over] + 1] += bits[over] << (64 + room[over]).astype(np.uint64)
    return packed.astype(">u8").tobytes(), starts[::CHECKPOINT_TOKENS]


def decode(data: bytes, checkpoints: np.ndarray, n_tokens: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ids of one block. All stretches between checkpoints are decoded side by side, one id each per step."""
    symbols, sizes, top = table
    if not n_tokens:
        return np.zeros(0, np.uint32)
    words = np.concatenate((np.frombuffer(data, ">u8").astype(np.uint64), np.zeros(2, np.uint64)))
    at = np.array(checkpoints, np.int64)
    out = np.zeros((CHECKPOINT_TOKENS, len(at)), np.uint32)
    last = n_tokens - (len(at) - 1) * CHECKPOINT_TOKENS
    shift = np.uint64(64 - top)
    for step in range(min(CHECKPOINT_TOKENS, n_tokens)):
        if step == last:
            at = at[:-1]
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        # Shifting by 64 is undefined, so the next word is moved in two steps.
        window = (words[word] << bit | words[word + 1] >> np.uint64(1) >> (np.uint64(63) - bit)) >> shift
        out[step, :len(at)] = symbols[window]
        at = at + sizes[window]
    return out.T.reshape(-1)[:n_tokens]
