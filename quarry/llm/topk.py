"""Exact top-k search by inner product over an impact-ordered index.

Vectors are quantised to whole numbers and dealt into blocks. A block's index
holds its components as posting segments, one for each power of two of their
size, largest first. A search adds one segment after another to the scores.
What is left of a vector can change its score by at most the product of the
two vectors' remaining lengths, so a search stops early when few vectors can
still reach the k best known so far. Those are then scored exactly in whole
numbers.

Vectors that are null, or hold null or non-finite components, take no part.
Missing components of shorter vectors count as zero. An id that occurs in
several rows counts once, with its smallest vector. Ties go to the smaller id.
Fewer than k candidates give fewer results; an empty table gives none.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import written
from quarry.session import prepare
from quarry.sources.tables import table_path

BLOCK_ROWS = 4096
SCALE = 256
#: Queries scored together, and pairs scored exactly together: they bound a task's memory.
QUERIES, PAIRS = 256, 1 << 16
#: Stands for the score of a place not taken yet.
NONE = -np.iinfo(np.int64).max


class Index(NamedTuple):
    """One block: ids, number of dimensions, and segments of (cells, values), largest values first."""
    ids: np.ndarray
    width: int
    segments: list[tuple[np.ndarray, np.ndarray]]


class Best(NamedTuple):
    """The k best vectors known for each query, best first."""
    ids: np.ndarray
    scores: np.ndarray


def compact(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(-int(np.abs(values).max(initial=0)) - 1))


def matrix(vectors) -> np.ndarray:
    """Vectors as rows of whole numbers, filled up with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def build_index(ids, vectors) -> Index:
    exact = matrix(vectors)
    level = np.frexp(np.abs(exact).astype(np.float64))[1].ravel()
    cells = [np.flatnonzero(level == size) for size in sorted(set(level.tolist()) - {0}, reverse=True)]
    return Index(np.asarray(ids, np.int64), exact.shape[1], [(c.astype(np.uint32), compact(exact.ravel()[c])) for c in cells])


def search(index: Index, query_ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Bring the block's vectors into the ``best`` of each query."""
    rows, width, k = len(index.ids), max(queries.shape[1], index.width), best.ids.shape[1]
    queries = np.pad(queries.astype(np.int64), ((0, 0), (0, width - queries.shape[1])))
    exact, steps = np.zeros((rows, width), np.int64), []
    for cells, values in index.segments or [(np.zeros(0, np.uint32), np.zeros(0, np.int8))]:
        segment = np.zeros((rows, index.width), np.int64)
        segment.ravel()[cells] = values
        steps.append(np.pad(segment, ((0, 0), (0, width - index.width))))
        exact += steps[-1]
    # Sums below 2^24 are exact in single precision.
    largest = int(np.abs(exact).max(initial=0)) * int(np.abs(queries).max(initial=0)) * width
    kind = np.float32 if largest < 1 << 24 else np.float64
    left = np.cumsum([(s.astype(np.float64) ** 2).sum(1) for s in steps[::-1]], 0)[::-1]
    # A little is added for rounding.
    reach = [np.sqrt(rest) * (1 + 1e-5) + np.sqrt(left[0]) * 1e-12 for rest in [*left[1:], np.zeros(rows)]]
    steps = [(s.astype(kind), r.astype(kind)) for s, r in zip(steps, reach, strict=True)]
    for start in range(0, len(queries), QUERIES):
        part = slice(start, start + QUERIES)
        asked = queries[part]
        lengths = np.sqrt((asked.astype(np.float64) ** 2).sum(1)).astype(kind)
        floor = np.where(best.scores[part, -1] == NONE, -np.inf, best.scores[part, -1]).astype(kind)
        fresh = rows > k and np.isinf(floor).any()
        own = query_ids[part, None] == index.ids if fresh else None
        scores = np.zeros((len(asked), rows), kind)
        for segment, rest in steps:
            scores += asked.astype(kind) @ segment.T
            slack = np.outer(lengths, rest) + 1
            if fresh:
                floor = np.maximum(floor, np.partition(np.where(own, -np.inf, scores - slack), -k, 1)[:, -k])
            possible = scores + slack >= floor[:, None]
            if np.count_nonzero(possible) * 100 < possible.size:
                break
        who, which = np.nonzero(possible)
        for at in range(0, len(who), PAIRS):
            merge(best, start, who[at:at + PAIRS], which[at:at + PAIRS], index.ids, exact, query_ids[part], asked)


def merge(best: Best, start: int, who: np.ndarray, which: np.ndarray, ids: np.ndarray, exact: np.ndarray,
          query_ids: np.ndarray, queries: np.ndarray) -> None:
    """Score pairs of query and vector exactly and keep the k best of each query, of which the first is at ``start``."""
    scores = np.einsum("ij,ij->i", queries[who], exact[which])
    good = (scores >= best.scores[start + who, -1]) & (ids[which] != query_ids[who])
    if not good.any():
        return
    who, found, scores = who[good], ids[which[good]], scores[good]
    changed, k = np.unique(who), best.ids.shape[1]
    query = np.concatenate([np.repeat(changed, k), who])
    found = np.concatenate([best.ids[start + changed].ravel(), found])
    scores = np.concatenate([best.scores[start + changed].ravel(), scores])
    order = np.lexsort((found, -scores, query))
    first = np.searchsorted(query[order], changed)
    kept = order[first[:, None] + np.arange(k)]
    best.ids[start + changed], best.scores[start + changed] = found[kept], scores[kept]


def top_k(vectors: DataFrame, is_query: Column, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best partners of every query row among all other rows of ``id`` and whole-number ``vector``.

    Every block of queries meets every block of the index. A task keeps the k best of each query over all blocks
    that it sees, and only those leave it.
    """
    usable = vectors.filter("id is not null and vector is not null and forall(vector, x -> x is not null)")
    usable = written(usable.groupBy("id").agg(F.min("vector").alias("vector")), "vectors")

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"index": [pickle.dumps(build_index(rows.id, rows.vector))]})

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [rows.block.iloc[0]], "queries": [pickle.dumps((rows.id.to_numpy(), compact(matrix(rows.vector))))]})

    def blocks(rows: DataFrame, make, schema: str, name: str) -> DataFrame:
        # One task for each block: their files are what the search is shared out by.
        count = -(-rows.count() // block_rows) or 1
        dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")).repartition(count, "block")
        return written(dealt.groupBy("block").applyInPandas(make, schema), name)

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, tuple[np.ndarray, Best]] = {}
        for batch in batches:
            for packed, part, asked in zip(batch["index"], batch["part"], batch["queries"], strict=True):
                ids, queries = pickle.loads(asked)
                if part not in known:
                    known[part] = ids, Best(np.full((len(ids), k), -1), np.full((len(ids), k), NONE))
                search(pickle.loads(packed), ids, queries, known[part][1])
        for ids, best in known.values():
            taken = best.scores != NONE
            yield pd.DataFrame({"query_id": np.repeat(ids, taken.sum(1)), "id": best.ids[taken], "score": best.scores[taken]})

    indexed = blocks(usable, index, "index binary", "vector_index")
    asked = blocks(usable.filter(is_query), pack, "part int, queries binary", "vector_queries")
    found = indexed.crossJoin(asked).mapInPandas(meet, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all ``embeddings``."""
    rows = prepare(spark).read.parquet(table_path(data, "embeddings"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = rows.filter(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return top_k(vectors, F.col("id") % 50 == 0, 5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
