"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cut a text's bytes. Where both cut, the text falls into
independent groups. :func:`shared_cuts` finds these by divide and conquer: it
looks up the cut nearest to an interval's middle by bisection in the other
tokenizer's cuts, widens the search until a cut is shared, and goes on with both
halves. An interval without a shared cut is a group. All intervals of a batch
take each step together.

:func:`align_documents` returns each document's groups as a checksum, counts its
links (pairs of tokens that overlap), and rates them by how many documents of the
corpus link the same two ids. The ids' counts are looked up in slices of bounded
size, one after another, so tasks need the same memory for any corpus.

A text that is null or empty has no tokens. Nor has one that the second tokenizer
can't give back byte for byte, which is the case for texts with U+2581.
Repeated rows are documents of their own. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import written
from quarry.llm.text_encoder import encode_words, token_lengths
from quarry.llm.words import small_batches
from quarry.session import prepare
from quarry.sources.tables import table_path

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPACE = "▁"
#: Neither tokenizer has a token that goes on from a word into the space after it.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= )")
#: Distinct words that a Python process remembers with their ids, about 300 bytes each.
REMEMBERED = 1 << 20
#: Pairs of ids whose counts tasks hold at a time.
SLICE_PAIRS = 4 << 20
COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``count`` numbers long, all in one array."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def shared_cuts(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of the ascending positions ``a`` also are in ``b``.

    ``a[low[i]:high[i]]`` are the cuts of one text; the last one is shared.
    """
    shared = np.zeros(len(a), bool)
    full = high > low
    low, high = low[full], high[full] - 1
    shared[high] = True
    while len(low):
        # Cuts low to high - 1 lie inside the interval; high is its end.
        middle, found = (low + high) // 2, np.full(len(low), -1)
        open_, reach = np.flatnonzero(high > low), 0
        while len(open_):
            first = np.maximum(low[open_], middle[open_] - reach)
            count = np.minimum(high[open_] - 1, middle[open_] + reach) - first + 1
            tried = ranges(first, count)
            hits = b[np.minimum(np.searchsorted(b, a[tried]), len(b) - 1)] == a[tried]
            owner, at = np.unique(np.repeat(open_, count)[hits], return_index=True)
            found[owner] = tried[hits][at]
            left = (found[open_] < 0) & (count < high[open_] - low[open_])
            open_, reach = open_[left], 2 * reach + 1
        cut = found >= 0
        shared[found[cut]] = True
        low, high = np.concatenate((low[cut], found[cut] + 1)), np.concatenate((found[cut], high[cut]))
    return shared


class TokenizerPair:
    """Encodes texts with both tokenizers, each distinct word once."""

    def __init__(self, folder: str):
        # Spark runs one process for each core, so the tokenizers shouldn't start threads.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.bytes_ = Tokenizer.from_file(os.path.join(folder, BYTE_TOKENIZER))
        self.bytes_.encode_special_tokens = True  # their strings in a text are ordinary text
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
        self.a_bytes = token_lengths(self.bytes_)
        self.a_size, self.b_size = len(self.a_bytes), self.pieces.vocab_size()
        names = [self.pieces.id_to_piece(i) for i in range(self.b_size)]
        self.b_text = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.b_bytes = np.array([len(t) for t in self.b_text])
        self.a, self.b, self.lossy = {}, {}, set()

    def _learn(self, words: list[str]) -> None:
        """Words begin with a space, which the second tokenizer puts there by itself."""
        if len(self.a) > REMEMBERED:
            self.a, self.b, self.lossy = {}, {}, set()
        new = [w for w in words if w not in self.a]
        if not new:
            return
        self.a |= encode_words(self.bytes_, new, self.a_bytes, "<u4")
        space = [self.pieces.piece_to_id(SPACE)]
        pieces = [b or space for b in self.pieces.encode([w[1:] for w in new], num_threads=1)]
        ids = np.fromiter(chain.from_iterable(pieces), "<u4")
        stops = np.cumsum([len(b) for b in pieces])
        ids_raw, text = ids.tobytes(), b"".join(map(self.b_text.__getitem__, ids.tolist()))
        text_stops = np.cumsum(self.b_bytes[ids])[stops - 1].tolist()
        stops = (stops * ids.itemsize).tolist()
        self.b.update(zip(new, [ids_raw[i:j] for i, j in zip([0, *stops], stops, strict=False)], strict=True))
        a_lengths = self._a_lengths([self.a[w] for w in new])
        for word, i, j, n in zip(new, [0, *text_stops], text_stops, a_lengths, strict=False):
            raw = word.encode()
            if text[i:j] != raw or n != len(raw):
                self.lossy.add(word)

    def _a_lengths(self, words: list[bytes]) -> list[int]:
        """How many bytes the first tokenizer's ids of each word stand for."""
        sums = np.concatenate(([0], np.cumsum(self.a_bytes[np.frombuffer(b"".join(words), "<u4")])))
        return np.diff(sums[np.concatenate(([0], np.cumsum([len(ids) // 4 for ids in words])))]).tolist()

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """The ids of a space and each text by both tokenizers; none for texts that don't come back from them."""
        split = [BETWEEN_WORDS.split(" " + t) if t else [] for t in texts]
        self._learn(list(set().union(*split)))
        if self.lossy:
            split = [w if self.lossy.isdisjoint(w) else [] for w in split]
        return tuple([b"".join(map(known.__getitem__, words)) for words in split] for known in (self.a, self.b))


@lru_cache(maxsize=1)
def tokenizer_pair(folder: str) -> TokenizerPair:
    """The tokenizers of this Python process; later tasks find the words of earlier ones."""
    return TokenizerPair(folder)


class Numbers:
    """Writes ids with the sign that follows each as text."""

    def __init__(self, size: int):
        text = [f"{i}{sign}".encode() for i in range(size) for sign in ",|;"]
        self.length = np.array([len(t) for t in text])
        self.table = np.array(text, f"S{self.length.max()}").view(np.uint8).reshape(len(text), -1)

    def write(self, ids: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All text, and the length of each part."""
        rows = ids * 3 + signs
        length = self.length[rows]
        return self.table[rows][np.arange(self.table.shape[1]) < length[:, None]], length


class Alignment:
    """Groups and links of a batch of texts, given the ids and byte lengths of their tokens."""

    def __init__(self, a_ids: list[bytes], b_ids: list[bytes], pair: TokenizerPair):
        self.n_a, self.n_b = (np.array([len(t) // 4 for t in ids], np.int64) for ids in (a_ids, b_ids))
        self.a, self.b = (np.frombuffer(b"".join(ids), "<u4").astype(np.int64) for ids in (a_ids, b_ids))
        self.a_ends, self.b_ends = np.cumsum(pair.a_bytes[self.a]), np.cumsum(pair.b_bytes[self.b])
        self.stop = np.cumsum(self.n_a)
        self.a_shared = shared_cuts(self.a_ends, self.b_ends, self.stop - self.n_a, self.stop)
        self.text_of_a = np.repeat(np.arange(len(a_ids)), self.n_a)
        self.n_groups = np.bincount(self.text_of_a[self.a_shared], minlength=len(a_ids))

    def group_texts(self, numbers: Numbers) -> list[memoryview]:
        """Each text's groups: ids of the first tokenizer, a bar, ids of the second; semicolons between groups."""
        b_shared = np.zeros(len(self.b), bool)
        b_shared[np.searchsorted(self.b_ends, self.a_ends[self.a_shared])] = True
        # In each group, all tokens of the first tokenizer come before those of the second.
        groups = [np.cumsum(s) - s for s in (self.a_shared, b_shared)]
        order = np.argsort(np.concatenate((groups[0] * 2, groups[1] * 2 + 1)), kind="stable")
        ids = np.concatenate((self.a, self.b))[order]
        signs = np.concatenate((self.a_shared * 1, b_shared * 2))[order]
        text, length = numbers.write(ids, signs)
        ends = np.concatenate(([0], np.cumsum(length)))[np.concatenate(([0], np.cumsum(self.n_a + self.n_b)))]
        view = memoryview(text)
        return [view[i:max(i, j - 1)] for i, j in zip(ends[:-1], ends[1:], strict=True)]

    def links(self, b_size: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the pair of ids of each link; two tokens overlap between one cut of either kind and the next."""
        # Both are in order already, so a stable sort only merges them.
        ends = np.concatenate((self.a_ends, self.b_ends))
        order = np.argsort(ends, kind="stable")
        ends, of_a = ends[order], order < len(self.a_ends)
        first = np.flatnonzero(np.concatenate(([True], ends[1:] != ends[:-1]))[:len(ends)])
        i = (np.cumsum(of_a) - of_a)[first]
        j = first - i
        return self.text_of_a[i], self.a[i] * b_size + self.b[j]


def aligned(docs: DataFrame, folder: str) -> DataFrame:
    """Counts and groups of each document, its distinct linked ``pairs`` in ascending order and their ``times``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, pack = tokenizer_pair(folder), zstandard.ZstdCompressor(level=1)
        numbers = Numbers(max(pair.a_size, pair.b_size))
        for batch in small_batches(batches, "text", 1 << 20):
            found = Alignment(*pair.encode(batch.column("text").to_pylist()), pair)
            text, links = found.links(pair.b_size)
            order = np.lexsort((links, text))
            text, links = text[order], links[order]
            new = np.flatnonzero(np.concatenate(([True], (links[1:] != links[:-1]) | (text[1:] != text[:-1])))[:len(links)])
            times, n_links = np.diff(np.append(new, len(links))), np.bincount(text, minlength=batch.num_rows)
            at = np.searchsorted(text[new], np.arange(batch.num_rows + 1))
            spans = list(zip(at[:-1], at[1:], strict=True))
            digests = [hashlib.sha256(t).hexdigest() if n else "" for t, n in zip(found.group_texts(numbers), found.n_a, strict=True)]
            links, times = links[new], times.astype("<u4")
            yield pa.record_batch([
                batch.column("doc_id"), found.n_a, found.n_b, found.n_groups, n_links, pa.array(digests, pa.string()),
                pa.array([pack.compress(links[i:j]) for i, j in spans], pa.binary()), pa.array([pack.compress(times[i:j]) for i, j in spans], pa.binary())],
                ["doc_id", *[c.split()[0] for c in COUNTS.split(", ")], "pairs", "times"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(align, f"doc_id long, {COUNTS}, pairs binary, times binary")


def pair_counts(documents: DataFrame) -> DataFrame:
    """``pair`` and ``n``, the number of documents that link its two ids; tasks add up what they read first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, waiting, size = zstandard.ZstdDecompressor(), [], 0

        def total() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
            return pa.record_batch([pairs, n], ["pair", "n"])

        for batch in batches:
            for packed in batch.column("pairs"):
                waiting.append(np.frombuffer(unpack.decompress(packed.as_py()), np.int64))
                size += len(waiting[-1])
                if size > SLICE_PAIRS:
                    yield total()
                    waiting, size = [], 0
        yield total()

    return documents.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def rated(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` and what the links in ``counts`` (``pair``, ``n``, ``best``) add to ``n_best`` and ``count_sum``."""
    table = counts.select("pair", "n", "best").orderBy("pair").toArrow()
    known = documents.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "n", "best")])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (pairs, n, best), unpack = known.value, zstandard.ZstdDecompressor()
        for batch in batches:
            results = []
            for packed, times in zip(batch.column("pairs"), batch.column("times"), strict=True):
                links = np.frombuffer(unpack.decompress(packed.as_py()), np.int64)
                times = np.frombuffer(unpack.decompress(times.as_py()), "<u4").astype(np.int64)
                inside = slice(*np.searchsorted(links, [pairs[0], pairs[-1] + 1])) if len(pairs) else slice(0)
                at = np.searchsorted(pairs, links[inside])
                results.append((int(times[inside][best[at]].sum()), int((times[inside] * n[at]).sum())))
            kept = batch.drop_columns(["pairs", "times"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array([r[i] for r in results], pa.int64()) for i in (0, 1))],
                                             [*kept.schema.names, "n_best", "count_sum"])

    return documents.mapInArrow(rate, f"doc_id long, {COUNTS}, row long, n_best long, count_sum long")


def slices(counts: DataFrame, b_size: int) -> list[tuple[int, int]]:
    """Ranges of first ids with at most ``SLICE_PAIRS`` pairs each, or a single id."""
    sizes = counts.groupBy(F.expr(f"pair div {b_size}").alias("a")).agg(F.count("*").alias("n")).orderBy("a").collect()
    found, size = [], SLICE_PAIRS
    for row in sizes:  # at most one row for each id of the first tokenizer
        if size + row.n > SLICE_PAIRS:
            found.append((row.a, row.a))
            size = 0
        found[-1], size = (found[-1][0], row.a), size + row.n
    return found


def align_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Groups and rated links of every document, with the tokenizers in ``folder``."""
    b_size = tokenizer_pair(folder).b_size
    documents = written(aligned(docs, folder).withColumn("row", F.monotonically_increasing_id()), "aligned", "none")
    counts = pair_counts(documents).withColumn("a", F.expr(f"pair div {b_size}"))
    counts = written(counts, "pair_counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = written(counts.join(most, "a").withColumn("best", F.col("n") == F.col("most")), "rated_pairs")
    parts = [rated(documents, counts.where(F.col("a").between(*part))) for part in slices(counts, b_size) or [(0, 0)]]
    if len(parts) == 1:
        return parts[0].drop("row")
    keys = [c for c in parts[0].columns if c not in ("n_best", "count_sum")]
    return reduce(DataFrame.union, parts).groupBy(keys).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")).drop("row")


def corpus_alignment(spark: SparkSession, data: str) -> DataFrame:
    """Aligned tokens of the whole ``documents`` table."""
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return align_documents(prepare(spark).read.parquet(table_path(data, "documents")), os.environ["TOKENIZER_DIR"]).select(columns)
