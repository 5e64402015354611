"""Join documents whose word shingles have a high Jaccard similarity.

1. Every text becomes a set of five-word shingles, a checksum of that set, and
   MinHash values. Texts with equal sets are copies and go on as one text.
2. Texts that agree in any band of MinHash values are candidates; connected
   candidates form cells. All similar pairs lie within cells.
3. Within a cell MinHash values are compared a few at a time. A pair is dropped
   once the posterior probability that it reaches the threshold is below a
   tolerance (Satuluri and Parthasarathy 2012). The rest are verified exactly.

Large cells are cut into chunks that are compared chunk against chunk, so no
task holds a whole group, and only counts and one root for each text leave a
task, never all pairs.

Texts without words (null and empty ones too) are similar to nothing, not even
to each other; texts of fewer than five words are one shingle. Letter case
and punctuation don't count. Rows that repeat a ``doc_id`` count as copies
if their texts agree. Other columns are ignored, and no rows give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.tables import written
from quarry.llm.words import mix, shingle_sets, small_batches
from quarry.session import prepare
from quarry.sources.tables import table_path

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: A pair at the threshold shares none of the bands with a probability of 0.00002.
BANDS, BAND_VALUES = 36, 6
TOLERANCE = 1e-5
STEP = 24
CHUNK = 1024
SLAB = 4096
#: 16 million bits make a table of 2 MB.
FILTER_BITS = 1 << 24

_numbers = mix(np.arange(1, 2 * BANDS * BAND_VALUES + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)
MASKS, FACTORS = _numbers[0], _numbers[1] | np.uint32(1)


def set_checksums(values: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    """A 128-bit checksum of each set of shingles; null for an empty one."""
    sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(k))))) for k in (1, 2)]
    both = np.stack([s[offsets[1:]] - s[offsets[:-1]] for s in sums], 1)
    return [row.tobytes() if n else None for row, n in zip(both, np.diff(offsets), strict=True)]


def min_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values of each set, one row each; rows of empty sets are zero."""
    out = np.zeros((len(offsets) - 1, len(MASKS)), np.uint32)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        low = values.astype(np.uint32)
        for k, (mask, factor) in enumerate(zip(MASKS, FACTORS, strict=True)):
            out[full, k] = np.minimum.reduceat((low ^ mask) * factor, offsets[full])
    return out


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``checksum``, ``values`` (MinHash) and ``bands`` of every text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2 << 20):
            values, offsets = shingle_sets(batch.column("text"), SHINGLE_WORDS)
            hashes, sums = min_hashes(values, offsets), set_checksums(values, offsets)
            band = np.zeros((len(hashes), BANDS), np.uint64)
            for k in range(BAND_VALUES):
                band = mix(band + hashes[:, k::BAND_VALUES] + np.arange(BANDS, dtype=np.uint64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, band.size + 1, BANDS, dtype=np.int32)), pa.array(band.view(np.int64).ravel()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sums, pa.binary()), pa.array([h.tobytes() for h in hashes], pa.binary()), lists],
                                  ["doc_id", "checksum", "values", "bands"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(sketch, "doc_id long, checksum binary, values binary, bands array<long>")


def least_matches(similarity: float, tolerance: float, compared: int) -> int:
    """Fewest equal MinHash values among ``compared`` that leave the pair a chance above ``tolerance``.

    With a uniform prior, the posterior probability that the similarity
    reaches t after m matches in n is that of at most m successes in n + 1 trials at t.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared + 1, m) * similarity**m * (1 - similarity) ** (compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared


def surviving_pairs(left: np.ndarray, right: np.ndarray, similarity: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that aren't ruled out after any step of comparisons."""
    equal = np.zeros((len(left), len(right)), np.int16)
    for k in range(STEP):
        equal += left[:, k, None] == right[None, :, k]
    i, j = np.nonzero(equal >= least_matches(similarity, tolerance, STEP))
    matches = equal[i, j]
    for done in range(STEP, left.shape[1], STEP):
        for k in range(done, done + STEP):
            matches = matches + (left[i, k] == right[j, k])
        keep = matches >= least_matches(similarity, tolerance, done + STEP)
        i, j, matches = i[keep], j[keep], matches[keep]
    return i, j


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Exact sizes of all intersections between two lists of sets, a slab of shared values at a time."""
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    values, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    places = place[:sizes[0].sum()], place[sizes[0].sum():]
    common = np.logical_and(*(np.bincount(p, minlength=len(values)) > 0 for p in places))
    column = np.where(common, np.cumsum(common) - 1, -1)
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(common.sum()), SLAB):
        tables = []
        for p, n in zip(places, sizes, strict=True):
            at, row = column[p] - start, np.repeat(np.arange(len(n)), n)
            inside = (at >= 0) & (at < SLAB) & (column[p] >= 0)
            table = np.zeros((len(n), SLAB), np.float32)
            table[row[inside], at[inside]] = 1
            tables.append(table)
        out += tables[0] @ tables[1].T
    return out


def compare(left: pd.DataFrame, right: pd.DataFrame, similarity: float, tolerance: float) -> pd.DataFrame:
    """Number of similar texts on the other side for each text, and the least node it is linked to here."""
    same = left is right
    i, j = surviving_pairs(*(np.stack([np.frombuffer(v, np.uint32) for v in x["values"]]) for x in (left, right)), similarity, tolerance)
    if same:
        i, j = i[i < j], j[i < j]
    nodes = left.node.to_numpy(), right.node.to_numpy()
    if len(i):
        (rows, i), (columns, j) = np.unique(i, return_inverse=True), np.unique(j, return_inverse=True)
        sets = [left.shingles.iloc[rows].tolist(), right.shingles.iloc[columns].tolist()]
        shared = shared_counts(*sets)[i, j]
        total = np.array([len(s) for s in sets[0]])[i] + np.array([len(s) for s in sets[1]])[j] - shared
        linked = shared >= similarity * total - 1e-6
        i, j = rows[i[linked]], columns[j[linked]]
    a, b = nodes[0][i], nodes[1][j]
    ids, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = place[:len(a)], place[len(a):]
    root = np.arange(len(ids))
    while True:
        before = root.copy()
        np.minimum.at(root, x, before[y])
        np.minimum.at(root, y, before[x])
        root = root[root]
        if (root == before).all():
            break
    return pd.DataFrame({"node": ids, "links": np.bincount(place, minlength=len(ids)), "root": ids[root]})


def possibly_among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` may be in ``ids``, and few others, so that the join that follows moves few rows.

    Ids are hashed into a bitmap of ``FILTER_BITS``, whatever their number.
    """
    def place(df: DataFrame) -> DataFrame:
        return df.withColumn("at", F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)))

    bitmap = place(ids).groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    asked = place(rows).withColumns({"bucket": F.bitmap_bucket_number("at"), "bit": F.bitmap_bit_position("at")})
    byte = F.conv(F.hex(F.substring("bits", (F.floor(F.col("bit") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, F.pmod("bit", F.lit(8)).cast("int")) == 1
    return asked.join(F.broadcast(bitmap), "bucket").filter(is_set).select(rows.columns)


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per document: ``class_id``, the least id among all that links connect; ``copy_of``, the least id
    with the same shingles; and ``n_links``, the number of different texts that are similar to its own."""
    found = written(sketches(docs).withColumn("row", F.monotonically_increasing_id()), "sketches")
    copies = written(found.filter("checksum is not null").groupBy("checksum").agg(F.min("row").alias("node"), F.min("doc_id").alias("copy_of")), "copies")
    nodes = found.join(copies.select(F.col("node").alias("row")), "row", "left_semi")
    keys = nodes.select(F.col("row").alias("node"), F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1")
    shared = written(shared, "shared_bands")
    cells = components(possibly_among(keys, shared, "band").join(shared, "band").selectExpr("node as a", "first as b"))
    cells = written(cells.union(cells.select("root", "root").distinct()).toDF("node", "cell"), "cells")

    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    units = max(8, cells.count() // CHUNK)
    hashes = possibly_among(found.select(F.col("row").alias("node"), "doc_id", "checksum", "values"), cells, "node")
    members = written(cells.join(sizes, "cell").join(hashes, "node"), "members")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with_text = possibly_among(texts, members, "doc_id").join(members, "doc_id")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2 << 20):
            values, offsets = shingle_sets(batch.column("text"), SHINGLE_WORDS)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))
            # A repeated doc_id may have other texts too.
            right = pa.array([a == b for a, b in zip(set_checksums(values, offsets), batch.column("checksum").to_pylist(), strict=True)])
            kept = [batch.column(c) for c in ("node", "cell", "chunks", "values")]
            yield pa.record_batch([*kept, lists], ["node", "cell", "chunks", "values", "shingles"]).filter(right)

    sets = with_text.mapInArrow(shingle, "node long, cell long, chunks int, values binary, shingles array<long>")
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    sets = sets.withColumn("chunk", chunk).withColumn("other", other).withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})
    sets = sets.withColumn("unit", F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("cell"), F.lit(units))).otherwise(F.xxhash64("cell", "low", "high")))

    def join_unit(rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")]
        for (_, low, high), cell in rows.drop_duplicates(["node", "cell", "low", "high"]).groupby(["cell", "low", "high"], sort=False):
            left = cell[cell.chunk == low]
            right = left if low == high else cell[cell.chunk == high]
            if len(left) and len(right):
                out.append(compare(left, right, similarity, tolerance))
        return pd.concat(out)

    links = written(sets.select("unit", "cell", "low", "high", "chunk", "node", "values", "shingles").groupBy("unit")
                    .applyInPandas(join_unit, "node long, links long, root long"), "links")
    roots = components(links.selectExpr("node as a", "root as b"))
    of_node = (copies.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
               .join(links.groupBy("node").agg(F.sum("links").alias("n_links")), "node", "left"))
    classes = of_node.groupBy("root").agg(F.min("copy_of").alias("class_id"))
    of_text = of_node.join(classes, "root").select("checksum", "class_id", "copy_of", "n_links")
    return found.select("doc_id", "checksum").join(of_text, "checksum", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("copy_of", "doc_id").alias("copy_of"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class, that of the least id (the first such row if ids repeat).

    Rows are told apart by a number of their own, so texts that share a ``doc_id`` are judged one by one.
    Texts without words all stay, equal ones too.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("document"))
    rows = written(rows, "numbered_documents")
    classes = similar_documents(rows.select(F.col("row").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row"), "class_id")
    # Only classes of several rows lose any.
    shared = written(classes.join(classes.filter("row != class_id").select("class_id").distinct(), "class_id"), "duplicate_rows")
    ids = possibly_among(rows.select("row", "document.doc_id"), shared, "row").join(shared, "row")
    stay = ids.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row")
    return rows.join(shared.join(stay, "row", "left_anti").select("row"), "row", "left_anti").select("document.*")


def corpus_near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Classes and links of all ``documents``."""
    return similar_documents(prepare(spark).read.parquet(table_path(data, "documents")))
