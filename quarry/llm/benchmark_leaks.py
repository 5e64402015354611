"""Find passages of a benchmark in a corpus, copied or paraphrased, by latent semantic retrieval.

1. Benchmark passages become TF-IDF vectors over their own words, weighted by
   how many corpus documents hold each word. Long ones are cut into overlapping
   pieces as long as a window of text, each with a vector of its own. A
   randomised singular value decomposition, summed up over Spark tasks, gives a
   latent space.
2. Overlapping windows of every corpus text are projected into it. A window
   whose cosine with a passage is high enough is a candidate. So is one that
   shares a run of words with a passage: a copy is compared however common its
   words are, even if most documents hold it.
3. A candidate is a leak if the longest common subsequence of words covers
   most of the passage, or a good part of it and its answer: its last words.

A benchmark is handled in blocks of about ``PIECES`` pieces, each with a scan of
the corpus, so that what tasks receive has a fixed bound. Null and empty texts
and passages match nothing. Repeated rows are found alike and give one result.
Other columns are ignored; an empty table on either side gives no leaks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import BASE, Words, plain_words, small_batches
from quarry.session import prepare
from quarry.sources.tables import table_path

PIECES = 10_000
RANK, POWER_STEPS = 128, 2
WINDOW, STRIDE = 32, 16
#: A candidate is close to a piece of a passage, and its own vector isn't much shorter than the piece's.
LEAST_COSINE, LEAST_WEIGHT, LEAST_TERMS = 0.5, 0.4, 2
#: Words in a larger share of documents hardly tell passages apart and count only for pieces that have fewer than ``RAREST`` rarer ones.
COMMON, RAREST = 0.1, 8
#: So many words in a row that a text shares with a passage make it a candidate; shorter passages count as a whole.
RUN = 5
NEARLY_ALL, PARAPHRASE, ANSWER_WORDS = 0.8, 0.6, 5


class Runs(NamedTuple):
    """Hashes in order of all runs of ``size`` words, and the passage of each."""
    size: int
    hash: np.ndarray
    item: np.ndarray


class Space(NamedTuple):
    """Terms in order with their weighted latent vectors and weights; pieces' latent vectors, lengths and passages; passages' ids, words and runs."""
    terms: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    owner: np.ndarray
    ids: list
    words: list[np.ndarray]
    runs: list[Runs]


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many texts each of ``terms`` occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(terms) + 1, np.int64), 0
        for batch in small_batches(batches, "text"):
            words = plain_words(batch.column("text"))
            at, known = find(terms, words.hash)
            pairs = np.unique(words.text[known] * len(terms) + at[known])
            total[:-1] += np.bincount(pairs % len(terms), minlength=len(terms))
            total[-1] += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["term", "n"])

    out = np.zeros(len(terms) + 1, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row.term] = row.n
    return out[:-1], int(out[-1])


def find(terms: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each word in the sorted ``terms``, and whether it is there."""
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    return at, terms[at] == words


def term_matrix(words: Words, rows: int, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """TF-IDF entries (row, term, value) with rows of length one."""
    at, known = find(terms, words.hash)
    pairs, n = np.unique(words.text[known] * len(terms) + at[known], return_counts=True)
    row, term = pairs // len(terms), pairs % len(terms)
    value = n * weights[term]
    length = np.sqrt(np.bincount(row, weights=value**2, minlength=rows))
    return row, term, value / np.maximum(length[row], 1e-12)


def pieces(words: Words, rows: int) -> tuple[Words, np.ndarray]:
    """The words of every passage's overlapping pieces of at most ``WINDOW`` words, and the passage of each piece."""
    lengths = np.bincount(words.text, minlength=rows)
    n = np.maximum(-(-(lengths - WINDOW) // STRIDE), 0) + 1
    owner = np.repeat(np.arange(rows), n)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    size = np.minimum(lengths, WINDOW)[owner]
    # The last piece ends with the passage.
    first = (np.cumsum(lengths) - lengths)[owner] + np.minimum(place * STRIDE, lengths[owner] - size)
    at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
    return Words(words.hash[at], np.repeat(np.arange(len(owner)), size), words.ending[at]), owner


def latent_vectors(items: DataFrame, terms: np.ndarray, weights: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis of the leading right singular vectors of the pieces' TF-IDF matrix A.

    Starts from random directions and multiplies by A'A; each task adds up
    its own passages' part of the product.
    """
    basis = np.linalg.qr(np.random.default_rng(5).standard_normal((len(terms), min(rank, len(terms)))))[0]
    for _ in range(POWER_STEPS):
        current = basis

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(current)
            for batch in small_batches(batches, "text"):
                words, owner = pieces(plain_words(batch.column("text")), batch.num_rows)
                row, term, value = term_matrix(words, len(owner), terms, weights)
                projected = np.zeros((len(owner), current.shape[1]))
                np.add.at(projected, row, current[term] * value[:, None])
                np.add.at(total, term, projected[row] * value[:, None])
            yield pa.record_batch([pa.array([total.astype(np.float32).tobytes()])], ["part"])

        total = np.zeros_like(basis)
        for part in items.select("text").mapInArrow(multiply, "part binary").toLocalIterator():
            total += np.frombuffer(part.part, np.float32).reshape(total.shape)
        basis = np.linalg.qr(total)[0]
    return basis.astype(np.float32)


def run_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``size`` words from each place on, and whether they belong to one text."""
    n = max(len(words.hash) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * BASE + words.hash[k:k + n]
    return total, words.text[:n] == words.text[size - 1:size - 1 + n]


def passage_runs(words: Words, rows: int) -> list[Runs]:
    """The runs of ``RUN`` words of all passages, and every shorter passage as one run."""
    sizes = np.minimum(np.bincount(words.text, minlength=rows), RUN)
    out = []
    for size in np.unique(sizes[sizes > 0]).tolist():
        hashes, whole = run_hashes(words, size)
        places = np.flatnonzero(whole & (sizes[words.text[:len(whole)]] == size))
        pairs = np.unique(np.array([hashes[places], words.text[places].astype(np.uint64)]), axis=1)
        out.append(Runs(size, pairs[0], pairs[1].astype(np.int64)))
    return out


def term_weights(words: Words, terms: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """Inverse document frequencies; zero for common words, unless they are among the rarest of some piece."""
    pairs = np.unique(words.text * len(terms) + np.searchsorted(terms, words.hash))
    piece, term = pairs // len(terms), pairs % len(terms)
    order = np.lexsort((counts[term], piece))
    place = np.arange(len(order)) - np.searchsorted(piece, piece)
    kept = counts <= max(COMMON * n, 5)
    kept[term[order[place < RAREST]]] = True
    return np.where(kept, np.log((n + 1) / (counts + 1)) + 1, 0)


def build_space(items: DataFrame, docs: DataFrame) -> Space | None:
    """The latent space of one block of passages; none if they hold no words."""
    rows = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).orderBy("item_id", "text").collect()
    words = plain_words(pa.array([r.text for r in rows], pa.string()))
    terms = np.unique(words.hash)
    if not len(terms):
        return None
    counts, n = document_frequencies(docs, terms)
    parts, owner = pieces(words, len(rows))
    weights = term_weights(parts, terms, counts, n)
    vectors = latent_vectors(items, terms, weights, RANK)
    row, term, value = term_matrix(parts, len(owner), terms, weights)
    latent = np.zeros((len(owner), vectors.shape[1]), np.float32)
    np.add.at(latent, row, vectors[term] * value[:, None].astype(np.float32))
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-6)
    lengths = np.sqrt(np.bincount(row, weights=weights[term] ** 2, minlength=len(owner)))
    return Space(terms, vectors * weights[:, None].astype(np.float32), weights.astype(np.float32), latent, lengths, owner,
                 [r.item_id for r in rows], [words.hash[words.text == i] for i in range(len(rows))], passage_runs(words, len(rows)))


def common_length(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence; a bit of a whole number stands for each word of the item."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full = state = (1 << len(item)) - 1
    for word in text.tolist():
        both = state & masks.get(word, 0)
        state = (state + both | state - both) & full
    return len(item) - state.bit_count()


def is_leak(item: np.ndarray, text: np.ndarray) -> tuple[bool, float]:
    """Whether ``text`` gives the passage away, and the share of the passage that it has in order."""
    share = common_length(item, text) / len(item)
    if share >= NEARLY_ALL or share < PARAPHRASE:
        return share >= NEARLY_ALL, share
    answer = item[-ANSWER_WORDS:]
    return any((text[i:i + len(answer)] == answer).all() for i in range(len(text) - len(answer) + 1)), share


def shared_runs(words: Words, starts: np.ndarray, known: np.ndarray, space: Space) -> Iterator[tuple[int, int, int]]:
    """Text, first word of the window and passage wherever a text has a run of words of a passage."""
    for runs in space.runs:
        hashes, whole = run_hashes(words, runs.size)
        places = np.flatnonzero(whole & known[:len(whole)] & known[runs.size - 1:])
        low, high = (np.searchsorted(runs.hash, hashes[places], side) for side in ("left", "right"))
        n = high - low
        text = np.repeat(words.text[places], n)
        window = np.repeat(places, n) - starts[text]
        item = runs.item[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        for found in np.unique(np.array([text, window // STRIDE * STRIDE, item]), axis=1).T.tolist():
            yield tuple(found)


def cosine_of(part: np.ndarray, item: int, space: Space) -> float:
    """The cosine of some words with a passage in the latent space."""
    at, known = find(space.terms, part)
    latent = space.vectors[np.unique(at[known])].sum(0)
    return float((space.pieces[space.owner == item] @ latent).max() / max(np.linalg.norm(latent), 1e-6))


def candidates(words: Words, starts: np.ndarray, space: Space) -> Iterator[tuple[int, int, int, float]]:
    """Text, first word of the window, passage and cosine of all windows that are close to a passage or share a run of words with it."""
    at, known = find(space.terms, words.hash)
    places = np.flatnonzero(known & (space.weights[at] > 0))
    text = words.text[places]
    step = (places - starts[text]) // STRIDE
    # A window starts at every step and covers two of them; an empty step follows each text.
    steps = np.diff(starts, append=len(words.hash)) // STRIDE + 2
    before = np.cumsum(steps) - steps
    window = before[text] + step
    # Repeated words count every time here, so no window is taken for lighter than it is.
    weight = np.bincount(window, weights=space.weights[at[places]] ** 2, minlength=int(steps.sum()) + 1)
    least = LEAST_WEIGHT * space.lengths[space.lengths > 0].min()
    heavy = weight[:-1] + weight[1:] >= 0.999 * least**2
    key, term = np.concatenate((window, window - (step > 0))), np.tile(at[places], 2)
    pairs = np.unique(key[heavy[key]] * len(space.terms) + term[heavy[key]])
    terms = pairs % len(space.terms)
    windows, first, n = np.unique(pairs // len(space.terms), return_index=True, return_counts=True)
    weight = np.sqrt(np.add.reduceat(space.weights[terms] ** 2, first)) if len(first) else np.zeros(0)
    usable = np.flatnonzero((n >= LEAST_TERMS) & (weight >= least))
    # Windows with equally many terms are summed together, as many as keep the table of cosines small.
    most = max(min(4096, (1 << 25) // len(space.pieces)), 1)
    usable = usable[np.argsort(n[usable], kind="stable")]
    cuts = np.flatnonzero(np.diff(n[usable])) + 1
    for chosen in (part[i:i + 4096] for part in np.split(usable, cuts) for i in range(0, len(part), most)):
        latent = space.vectors[terms[first[chosen, None] + np.arange(n[chosen[0]])]].sum(1)
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-6)
        cosine = latent @ space.pieces.T
        close = (cosine >= LEAST_COSINE) & (weight[chosen, None] >= LEAST_WEIGHT * space.lengths)
        w, piece = np.nonzero(close)
        order = np.lexsort((-cosine[w, piece], space.owner[piece], w))
        w, piece = w[order], piece[order]
        # Of several pieces of a passage the closest one counts.
        best = np.unique(w * len(space.ids) + space.owner[piece], return_index=True)[1]
        w, piece = w[best], piece[best]
        window = windows[chosen[w]]
        text = np.searchsorted(before, window, "right") - 1
        yield from zip(text.tolist(), ((window - before[text]) * STRIDE).tolist(), space.owner[piece].tolist(), cosine[w, piece].tolist(), strict=True)
    for text, first, item in shared_runs(words, starts, known, space):
        begin = int(starts[text]) + first
        end = int(starts[text + 1]) if text + 1 < len(starts) else len(words.hash)
        yield text, first, item, cosine_of(words.hash[begin:min(begin + WINDOW, end)], item, space)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, the best ``cosine`` and the ``share`` of the passage found, for every leak."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # A word and the space after it take about six characters.
    size = benchmark.select(F.sum(1 + F.coalesce(F.length("text"), F.lit(0)) / (6 * STRIDE))).first()[0] or 0
    blocks = math.ceil(size / PIECES)
    schema = "doc_id long, item_id long, cosine double, share double"
    out = spark.createDataFrame([], schema)
    for block in range(blocks):
        space = build_space(benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), docs)
        if space is None:
            continue
        shared = spark.sparkContext.broadcast(space)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            space = shared.value
            passages = [np.searchsorted(space.terms, w) for w in space.words]
            present = np.zeros(len(space.terms) + 1, bool)
            for batch in small_batches(batches, "text"):
                words = plain_words(batch.column("text"))
                ends = np.cumsum(np.bincount(words.text, minlength=batch.num_rows))
                starts = np.concatenate(([0], ends[:-1]))
                at, known = find(space.terms, words.hash)
                at = np.where(known, at, len(space.terms))
                found, ids = {}, batch.column("doc_id").to_pylist()
                for text, first, item, cosine in candidates(words, starts, space):
                    if (text, item) in found:
                        continue
                    around = len(space.words[item])
                    begin = int(starts[text]) + first
                    part = slice(max(int(starts[text]), begin - around), min(int(ends[text]), begin + WINDOW + around))
                    # Without regard to order, no fewer words are shared than in order.
                    present[at[part]] = True
                    most = np.count_nonzero(present[passages[item]]) / around
                    present[at[part]] = False
                    if most < PARAPHRASE:
                        continue
                    leak, share = is_leak(space.words[item], words.hash[part])
                    if leak:
                        found[text, item] = {"doc_id": ids[text], "item_id": space.ids[item], "cosine": cosine, "share": share}
                yield pa.RecordBatch.from_pylist(list(found.values()), schema=LEAK)

        out = out.union(docs.mapInArrow(search, schema))
    return out.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("share").alias("share"))


LEAK = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("cosine", pa.float64()), ("share", pa.float64())])


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def corpus_leaks(spark: SparkSession, data: str) -> DataFrame:
    """Every leak of the ``benchmark`` into ``documents``."""
    read = prepare(spark).read
    return find_leaks(read.parquet(table_path(data, "documents")), read.parquet(table_path(data, "benchmark")))
