"""Identify languages by compression.

For each language a sample of labelled text becomes a raw-content zstandard
dictionary. A text is cut into blocks, each block is compressed with every
dictionary, and the language with the smallest total wins. Blocks keep a long
text from becoming its own dictionary. When the runner-up is nearly as small,
the decision is marked as rejected.

Null texts, and texts without letters, are ``und`` with score 0 and rejected.
Ties go to the first language in alphabetical order. Without any labelled text
every document is ``und``. Extra columns pass through; columns named like the
results are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import prepare
from quarry.sources.tables import table_path

UNKNOWN = "und"
#: The sample: so many passages for each language, each of at most so many characters.
PASSAGES, PASSAGE_CHARS = 100, 2000
BLOCK_BYTES = 4096
LEVEL = 3
#: Least share by which the winner must be smaller than the runner-up.
LEAST_MARGIN = 0.0005
LETTER = re.compile(r"[^\W\d_]")


def fold(doc_id: str = "doc_id") -> Column:
    """Fold 0, 1 or 2 of a document; fold 1 is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each ``lang`` from a bounded sample of ``text``. Hashes choose the texts and the place in a long one."""
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1).cast("int") + 1
    passages = labelled.filter("lang is not null and length(text) > 0").select(
        "lang", F.xxhash64("text", F.lit(0)).alias("h"), F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("text"))
    order = Window.partitionBy("lang").orderBy("h", "text")
    rows = passages.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= PASSAGES).orderBy("lang", "n").collect()
    out: dict[str, bytes] = {}
    for row in rows:
        out[row.lang] = out.get(row.lang, b"") + row.text.lower().encode() + b"\n"
    return {k: v for k, v in out.items() if len(v) >= 8}


class Classifier:
    def __init__(self, samples: dict[str, bytes]):
        self.packers = {}
        for name, sample in sorted(samples.items()):
            words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.packers[name] = zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the decision is rejected."""
        if not text or not self.packers or not LETTER.search(text):
            return UNKNOWN, 0.0, True
        data = text.lower().encode()
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(p.compress(b)) for b in blocks), name) for name, p in self.packers.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0, False
        margin = 1 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], min(1.0, 0.5 + 2 * margin), margin < LEAST_MARGIN


def identify(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``, from the whole ``text`` alone."""
    docs = docs.drop("lang_pred", "score", "rejected")

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(samples)
        for batch in batches:
            found = [classifier.classify(t if isinstance(t, str) else None) for t in batch.pop("text")]
            batch["lang_pred"], batch["score"], batch["rejected"] = zip(*found, strict=True) if found else ([], [], [])
            yield batch

    results = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())]
    return docs.mapInPandas(predict, T.StructType([*[f for f in docs.schema if f.name != "text"], *results]))


def known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language is clear, with their columns unchanged."""
    classifier = learn(docs.filter(fold() != 1))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = Classifier(classifier)
        for batch in batches:
            yield batch.filter(pa.array([not ready.classify(t)[2] for t in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def corpus_languages(spark: SparkSession, data: str) -> DataFrame:
    """The predicted language of every document."""
    docs = prepare(spark).read.parquet(table_path(data, "documents"))
    found = identify(docs.select("doc_id", "text"), learn(docs.filter(fold() != 1)))
    return found.select("doc_id", (fold() == 1).alias("held_out"), "lang_pred", "score", "rejected")
