"""Remove passages that occurred before, down to single bytes.

A byte is removed when it lies in a string of ``SPAN`` bytes that also starts
earlier in the corpus. Strings are compared by sorting suffixes, which is shared out
like this:

1. Each string of ``SPAN`` bytes is filed under the smallest hash among the
   shorter strings in it. Neighbours mostly share it, so a text falls into runs.
   Hashes that occur once in the corpus can't belong to a repeated string.
2. Runs whose hash occurs again are sent with their text to the task of that
   hash. There all suffixes are sorted by the difference-cover algorithm
   (:mod:`quarry.llm.suffixes`), and suffixes next to each other are compared.
3. Every string but the earliest of equal ones marks its bytes.

A passage in much of the corpus doesn't crowd a task. Each task sends a run it has
seen before only once. At the ends of such a passage, where every document goes on
differently, strings are filed one by one under a hash of their own.

Null texts count as empty. Texts shorter than ``SPAN`` bytes keep everything.
Earlier means a smaller ``doc_id`` (null first), or an earlier place in the same
text. Different texts of one ``doc_id`` are ordered by a checksum; equal rows are one
document, each with its result. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.near_duplicates import possibly_among
from quarry.llm.suffixes import sorted_suffixes
from quarry.llm.tables import written
from quarry.llm.words import BASE, mix, small_batches, text_bytes
from quarry.session import prepare
from quarry.sources.sinks import cluster_for_write
from quarry.sources.tables import table_path

SPAN = 100
#: Length of the strings whose hashes are compared; a power of two.
GRAM = 32
GRAMS = SPAN - GRAM + 1
#: Text bytes whose hashes are counted in one task, and hashes that a task gathers before it sends them.
BUCKET_BYTES = 32 << 20
GATHERED = 1 << 19
#: A hash is frequent if it occurs more often than this and than once in 2**25 bytes, so there are at most a million.
FREQUENT = 1000
#: Text that a task sorts at a time, and that it remembers to send equal runs once.
SORTED_BYTES = 1 << 20
REMEMBERED_BYTES = 64 << 20
KEY = ["place", "version"]


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``place`` and ``version``, which tell documents apart and put them in order, and the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"),
                       F.crc32(text).alias("version"), text.alias("text"))


def _packed(texts: DataFrame) -> DataFrame:
    """``texts`` with each text compressed by itself, which halves what the joins move."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = pa.array([compress(t.as_buffer()) for t in batch.column("text")], pa.binary())
            yield batch.drop_columns("text").append_column("packed", packed)

    return texts.select(*KEY, "text").mapInArrow(pack, "place long, version long, packed binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with ``text`` in place of ``packed``."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        text = pa.array([decompress(p.as_buffer()) for p in batch.column("packed")], pa.binary()).cast(pa.string())
        yield batch.drop_columns("packed").append_column("text", text)


def _united(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Spans (place, version, start, stop) with those that overlap or touch made one."""
    found: list[tuple[int, int, int, int]] = []
    for span in sorted(spans):
        if found and found[-1][:2] == span[:2] and span[2] <= found[-1][3]:
            found[-1] = (*found[-1][:3], max(span[3], found[-1][3]))
        else:
            found.append(span)
    return found


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


class Strings(NamedTuple):
    """All strings of ``SPAN`` bytes in a batch of texts: hashes of short strings, the least one in each, and which lie in one text."""
    data: np.ndarray
    offsets: np.ndarray
    grams: np.ndarray
    least: np.ndarray
    whole: np.ndarray


def strings(column: pa.Array) -> Strings:
    data, offsets = text_bytes(column)
    if len(data) < SPAN:
        none = np.zeros(0, np.uint64)
        return Strings(data, offsets, none, none, np.zeros(0, bool))
    grams, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        grams, size = grams[:-size] * np.uint64(pow(int(BASE), size, 1 << 64)) + grams[size:], 2 * size
    grams = mix(grams) | np.uint64(1)
    least = _slide(grams, GRAMS, np.minimum)
    whole = np.ones(len(least), bool)
    for end in offsets[1:-1]:
        whole[max(0, end - SPAN + 1):end] = False
    return Strings(data, offsets, grams, least, whole)


def _places_of_least(found: Strings) -> np.ndarray:
    """Where the short strings begin that have the least hash of some string."""
    if not len(found.least):
        return np.zeros(0, np.int64)
    edge = np.zeros(GRAMS - 1, np.uint64)
    reached = _slide(np.concatenate((edge, np.where(found.whole, found.least, np.uint64(0)), edge)), GRAMS, np.maximum)
    return np.flatnonzero(found.grams == reached)


def _pack(columns: list[np.ndarray]) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.stack(columns).tobytes())


def repeated_hashes(docs: DataFrame, buckets: int, frequent: int) -> DataFrame:
    """``place``, ``version``, ``hash`` and whether it is ``frequent``, for hashes that occur more than once in the corpus."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def send() -> pa.RecordBatch:
            rows = np.concatenate([np.zeros((3, 0), np.uint64), *waiting], axis=1)
            value, place, version = rows[:, np.argsort(rows[0], kind="stable")]
            first = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1]))[:len(value)])
            # The first of equal hashes carries their number; the others are known to be repeated.
            times = np.zeros(len(value), np.uint64)
            times[first] = np.diff(np.append(first, len(value)))
            bucket = np.where(times > 0, value, mix(place + value)) % np.uint64(buckets)
            order = np.lexsort((version, place, bucket))
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            packed = [_pack([value[o], np.diff(place[o], prepend=np.uint64(0)), version[o], times[o]]) for o in np.split(order, ends[1:-1])]
            return pa.record_batch([pa.array(np.arange(buckets, dtype=np.int32)), pa.array(packed, pa.binary())], ["bucket", "packed"])

        for batch in batches:
            for part in small_batches(iter([batch]), "text", 1 << 18):
                found = strings(part.column("text"))
                at = _places_of_least(found)
                text = np.searchsorted(found.offsets, at, "right") - 1
                place, version = (part.column(c).to_numpy().view(np.uint64) for c in KEY)
                waiting.append(np.stack((found.grams[at], place[text], version[text])))
                size += len(at)
                if size >= GATHERED:
                    yield send()
                    waiting, size = [], 0
        if size:
            yield send()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, current, waiting = zstandard.ZstdDecompressor(), None, []

        def repeated() -> pa.RecordBatch:
            value, place, version, times = np.concatenate([np.zeros((4, 0), np.uint64), *waiting], axis=1)
            asked = np.flatnonzero(times)
            values, at = np.unique(value[asked], return_inverse=True)
            total = np.bincount(at, times[asked], len(values))[at]
            often = np.zeros(len(value), bool)
            often[asked[total > frequent]] = True
            keep = times == 0
            keep[asked[total > 1]] = True
            return pa.record_batch([place[keep].view(np.int64), version[keep].view(np.int64), value[keep].view(np.int64), often[keep]],
                                   [*KEY, "hash", "frequent"])

        for batch in batches:
            for bucket, packed in zip(batch.column("bucket").to_pylist(), batch.column("packed"), strict=True):
                if bucket != current and waiting:
                    yield repeated()
                    waiting = []
                rows = np.frombuffer(unpack.decompress(packed.as_py()), np.uint64).reshape(4, -1).copy()
                rows[1] = np.cumsum(rows[1])
                current = bucket
                waiting.append(rows)
        if waiting:
            yield repeated()

    sent = docs.select(*KEY, "text").mapInArrow(gather, "bucket int, packed binary")
    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, "place long, version long, hash long, frequent boolean")


class Seen:
    """Runs of one task: equal ones are sent with their text once, for the earliest of their places."""

    def __init__(self, often: set[int]):
        self.often, self.earliest, self.known, self.size = often, {}, [], 0

    def add(self, key: int, piece: bytes, at: tuple[int, int, int]) -> None:
        """A run at ``at`` (place, version, start), filed under ``key``."""
        before = self.earliest.setdefault((key, piece), at)
        if before is at:
            self.size += len(piece) + 300
        elif at != before:
            self.earliest[key, piece] = min(at, before)
            self._starts_earlier(max(at, before), len(piece))

    def _starts_earlier(self, at: tuple[int, int, int], length: int) -> None:
        self.known.append((*at, at[2] + length))

    def rows(self) -> pa.RecordBatch:
        """All that was added since the last call."""
        rows, strings_ = [], {}
        for (key, piece), at in sorted(self.earliest.items(), key=lambda run: run[1]):
            if key not in self.often:
                rows.append((key, *at, at[2] + len(piece), piece))
                continue
            begin = None
            for i in range(len(piece) - SPAN + 2):
                string = piece[i:i + SPAN]
                known = len(string) == SPAN and string in strings_
                if known and begin is None:
                    begin = i
                elif not known and begin is not None:
                    self._starts_earlier((*at[:2], at[2] + begin), i - begin + SPAN - 1)
                    begin = None
                if not known and len(string) == SPAN:
                    strings_[string] = (*at[:2], at[2] + i)
        rows += [(xxhash.xxh64_intdigest(string) - (1 << 63), *at, at[2] + SPAN, string) for string, at in strings_.items()]
        # These need no comparison, so any key will do that spreads them out.
        rows += [(hash(span), *span, None) for span in _united(self.known)]
        self.earliest, self.known, self.size = {}, [], 0
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(RUN.types)], schema=RUN)


def runs_to_compare(texts: DataFrame, often: set[int]) -> DataFrame:
    """Runs of strings that may be repeated, from ``place``, ``version``, the ``packed`` text and its repeated ``hashes``.

    ``start`` and ``stop`` are bytes. Runs whose strings all start earlier come without their ``piece`` of text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Seen(often)
        for batch in _unpacked(batches):
            for part in small_batches(iter([batch]), "text", 1 << 18):
                found = strings(part.column("text"))
                if not len(found.least):
                    continue
                repeated = np.unique(part.column("hashes").flatten().to_numpy().view(np.uint64))
                wanted = found.whole & _among(found.least, repeated)
                text = np.searchsorted(found.offsets, np.arange(len(wanted)), "right") - 1
                gap = (found.least[1:] != found.least[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(wanted & np.concatenate(([True], gap | ~wanted[:-1])))
                last = np.flatnonzero(wanted & np.concatenate((gap | ~wanted[1:], [True])))
                places, versions = (part.column(c).to_pylist() for c in KEY)
                whole = found.data.tobytes()
                begins = found.offsets[text[first]]
                for i, j, key, t, b in zip(first.tolist(), last.tolist(), found.least[first].view(np.int64).tolist(), text[first].tolist(),
                                           begins.tolist(), strict=True):
                    seen.add(key, whole[i:j + SPAN], (places[t], versions[t], i - b))
            if seen.size > REMEMBERED_BYTES:
                yield seen.rows()
        yield seen.rows()

    return texts.mapInArrow(find, RUNS)


RUNS = "key long, place long, version long, start long, stop long, piece binary"
RUN = pa.schema([*((c, pa.int64()) for c in ("key", "place", "version", "start", "stop")), ("piece", pa.binary())])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def repeats_itself(piece: bytes) -> bool:
    """Whether a run may hold a string of ``SPAN`` bytes twice.

    All its strings share the bytes in the middle, which then occur again further on.
    """
    middle = piece[len(piece) - SPAN:SPAN]
    return not middle or piece.find(middle, len(piece) - SPAN + 1) >= 0


def repeated_strings(pieces: list[bytes], places: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece and place in it of each string of ``SPAN`` bytes that is equal to an earlier one.

    ``places`` puts the pieces' documents in order; ``starts`` are the pieces' own places in them.
    """
    length = np.array([len(p) + 1 for p in pieces])
    data = np.frombuffer(b"\0".join(pieces) + bytes(SPAN), np.uint8)
    piece = np.repeat(np.arange(len(pieces)), length)
    begins = np.cumsum(length) - length
    inside = np.arange(len(piece)) - begins[piece]
    symbols = data[:len(piece)].astype(np.int64) + 2
    symbols[begins + length - 1] = 1
    order = sorted_suffixes(symbols)
    order = order[inside[order] + SPAN < length[piece[order]]]
    # Eight bytes at a time, neighbours in order are equal or not.
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)[:len(piece) + SPAN - 8].copy().view(np.uint64).ravel()
    equal = np.ones(max(len(order) - 1, 0), bool)
    for step in [*range(0, SPAN - 8, 8), SPAN - 8]:
        at = np.flatnonzero(equal)
        equal[at] = eight[order[at] + step] == eight[order[at + 1] + step]
    group = np.concatenate(([0], np.cumsum(~equal)))[:len(order)]
    place, start = places[piece[order]], starts[piece[order]] + inside[order]
    by_place = np.lexsort((start, place, group))
    group, place, start, order = group[by_place], place[by_place], start[by_place], order[by_place]
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))[:len(group)])
    first = np.repeat(first, np.diff(np.append(first, len(group))))
    later = order[(place != place[first]) | (start != start[first])]
    return piece[later], inside[later]


def removed_spans(runs: DataFrame) -> DataFrame:
    """``place``, ``version``, ``start`` and ``stop`` of bytes in strings that start earlier; spans may overlap."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Equal runs of different tasks are also sorted once only.
        seen, current = Seen(set()), None

        def spans() -> pa.RecordBatch:
            alone = Counter(key for key, _ in seen.earliest)
            runs = [(piece, *at) for (key, piece), at in seen.earliest.items() if alone[key] > 1 or repeats_itself(piece)]
            runs = runs or [(b"", 0, 0, 0)]
            pieces, *at = zip(*runs, strict=True)
            places, versions, starts = map(np.array, at)
            order = np.unique(np.stack((places, versions)), axis=1, return_inverse=True)[1].ravel()
            piece, inside = repeated_strings(list(pieces), order, starts)
            by_place = np.lexsort((inside, piece))
            piece, inside = piece[by_place], inside[by_place]
            gap = (piece[1:] != piece[:-1]) | (inside[1:] != inside[:-1] + 1)
            first = np.flatnonzero(np.concatenate(([True], gap))[:len(piece)])
            last = np.flatnonzero(np.concatenate((gap, [True]))[:len(piece)])
            found = [places[piece[first]], versions[piece[first]], starts[piece[first]] + inside[first], starts[piece[last]] + inside[last] + SPAN]
            united = _united([*seen.known, *zip(*(c.tolist() for c in found), strict=True)])
            return pa.record_batch(list(np.array(united, np.int64).reshape(-1, 4).T.copy()), [*KEY, "start", "stop"])

        for batch in batches:
            known = batch.filter(batch.column("piece").is_null())
            if known.num_rows:
                yield known.select([*KEY, "start", "stop"])
            batch = batch.filter(batch.column("piece").is_valid())
            for key, piece, *at in zip(*(batch.column(c).to_pylist() for c in ("key", "piece", *KEY, "start")), strict=True):
                if key != current and seen.size > SORTED_BYTES:
                    yield spans()
                    seen = Seen(set())
                current = key
                seen.add(key, piece, tuple(at))
        if seen.earliest:
            yield spans()

    return runs.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "place long, version long, start long, stop long")


def _cut(texts: DataFrame) -> DataFrame:
    """What is left of each ``packed`` text without its ``spans``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unpacked(batches):
            results = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                raw, kept, at, n = memoryview(text.as_buffer()), [], 0, 0
                for span in spans:
                    if span["start"] > at or not n:
                        kept.append(raw[at:span["start"]])
                        n += 1
                    at = max(at, span["stop"])
                kept.append(raw[at:])
                results.append((len(raw) - sum(map(len, kept)), n, b"".join(kept)))
            yield pa.record_batch([*(batch.column(c) for c in KEY), *(pa.array([r[i] for r in results], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary())))],
                                  [*KEY, "n_removed", "n_spans", "kept"])

    return texts.mapInArrow(cut, "place long, version long, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents as :func:`keyed` gives them, and for those that lose bytes ``n_removed``, ``n_spans`` and what is ``kept``."""
    rows = keyed(docs)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = written(repeated_hashes(rows, size // BUCKET_BYTES + 1, max(FREQUENT, size >> 25)), "repeated_hashes")
    often = {r.hash for r in found.where("frequent").select("hash").distinct().collect()}
    hashes = found.groupBy(KEY).agg(F.collect_set("hash").alias("hashes"))
    # Texts with the same smallest hash are mostly copies of each other. In one task, they send their runs once.
    texts = cluster_for_write(_packed(possibly_among(rows.select(*KEY, "text"), found, "place")).join(hashes, KEY), [F.array_min("hashes")])
    texts = written(texts, "texts_with_repeats")
    spans = written(removed_spans(runs_to_compare(texts, often)), "removed_spans")
    by_text = spans.distinct().groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    unique = possibly_among(texts.select(*KEY, "packed"), spans, "place").join(by_text, KEY)
    return rows, _cut(unique).dropDuplicates(KEY)


def corpus_repeats(spark: SparkSession, data: str) -> DataFrame:
    """What each of the ``documents`` keeps once earlier passages are removed."""
    rows, cut = without_repeats(prepare(spark).read.parquet(table_path(data, "documents")))
    whole = rows.select("doc_id", *KEY, F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256"))
    cut = cut.select(*KEY, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    none = F.lit(0).cast("long")
    return whole.join(cut, KEY, "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))
