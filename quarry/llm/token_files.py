"""Token ids of a corpus as Huffman-coded blocks.

:func:`write_tokens` tokenizes whole texts, counts every id over the corpus,
and writes blocks of documents in ascending ``doc_id`` order. A block is one
row of a Parquet table: its ids as one Huffman bit string, bit offsets of
checkpoints inside it, and the ids and lengths of its documents. The code is
canonical, so the table ``code`` of code lengths is all a reader needs. Blocks
can be read alone and in any order.

Null texts count as empty and hold only the end id. Repeated documents are
written once for each row, next to each other. An empty corpus gives empty
tables. Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import huffman
from quarry.llm.tables import written
from quarry.llm.text_encoder import id_type, text_encoder
from quarry.llm.words import large_batches, small_batches
from quarry.session import prepare, run_folder
from quarry.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
BLOCK_TOKENS = 1 << 19
#: Bytes of text encoded at a time; the more, the fewer words are encoded again.
ENCODED = 16 << 20

BLOCKS = "part int, first_token long, n_tokens long, bits binary, checkpoints array<long>, doc_ids array<long>, doc_tokens array<long>"


def tokenized(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and its compressed little-endian ids, ``end_id`` last."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pack = text_encoder(tokenizer_json), zstandard.ZstdCompressor(level=1)
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in small_batches(large_batches(batches, ENCODED), "text", ENCODED):
            packed = [pack.compress(ids + end) for ids in encoder.encode(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "ids"])
        # The process goes on to other tasks, which may need the memory outside Arrow.
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")


def id_counts(ids: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs; one row for each id and task reaches the shuffle."""
    kind = id_type(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, unpack = np.zeros(vocabulary, np.int64), zstandard.ZstdDecompressor()
        for batch in batches:
            for packed in batch.column("ids"):
                total += np.bincount(np.frombuffer(unpack.decompress(packed.as_py()), kind), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(vocabulary, np.int64)
    for row in rows:
        counts[row.id] = row.n
    return counts


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` and write the tables ``blocks`` and ``code`` below ``folder``."""
    from tokenizers import Tokenizer

    spark, vocabulary = docs.sparkSession, Tokenizer.from_str(tokenizer_json).get_vocab_size()
    kind = id_type(vocabulary)
    ids = written(tokenized(docs, tokenizer_json, end_id), "token_ids")
    lengths = huffman.code_lengths(id_counts(ids, vocabulary))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/code")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, code, unpack = TaskContext.get().partitionId(), huffman.canonical(lengths), zstandard.ZstdDecompressor()
        waiting: list[tuple[int, np.ndarray]] = []
        first = size = 0

        def block() -> pa.RecordBatch:
            bits, checkpoints = huffman.encode(np.concatenate([x for _, x in waiting]), code)
            row = {"part": part, "first_token": first, "n_tokens": size, "bits": bits, "checkpoints": checkpoints.tolist(),
                   "doc_ids": [d for d, _ in waiting], "doc_tokens": [len(x) for _, x in waiting]}
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)

        for batch in batches:
            for doc_id, packed in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                waiting.append((doc_id, np.frombuffer(unpack.decompress(packed.as_py()), kind)))
                size += len(waiting[-1][1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    waiting, first, size = [], first + size, 0
        if waiting:
            yield block()

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{folder}/blocks")


BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("bits", pa.binary()),
                          ("checkpoints", pa.list_(pa.int64())), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the blocks below ``folder``: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` as little-endian 32-bit integers.

    ``start`` counts the ids of all documents before this one.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/code").first().lengths, np.uint8)
    # One total for each written part; its start is the sum of those before it.
    before, starts = 0, {}
    for row in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").toLocalIterator():
        starts[row.part], before = before, before + row.n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = huffman.decode(row["bits"], row["checkpoints"], row["n_tokens"], table).astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                begins = ends - row["doc_tokens"]
                yield pa.record_batch([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["first_token"] + starts[row["part"]]),
                    pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends, strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """The content of a tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame) -> DataFrame:
    """Write the token files of ``docs``, read them back, and return place, length and checksum for each document."""
    spark = docs.sparkSession
    folder = run_folder(spark, "token_files")
    write_tokens(docs, folder, tokenizer_file())
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def corpus_tokens(spark: SparkSession, data: str) -> DataFrame:
    """Token files of the whole ``documents`` table."""
    return token_digests(prepare(spark).read.parquet(table_path(data, "documents")))
