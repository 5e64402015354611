"""Removed passages against a plain version that looks at every string in order. All texts are made up."""
from __future__ import annotations

import hashlib
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import repeats
from quarry.llm.suffixes import sorted_suffixes


def plain(rows):
    seen, results = {}, {}
    texts = {(d, t or "") for d, t in rows}
    for doc_id, text in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0, zlib.crc32(r[1].encode()))):
        raw = text.encode()
        gone = np.zeros(len(raw) + 2, bool)
        for i in range(len(raw) - 99):
            if seen.setdefault(raw[i:i + 100], (doc_id, text, i)) != (doc_id, text, i):
                gone[i + 1:i + 101] = True
        kept = bytes(b for b, g in zip(raw, gone[1:]) if not g)
        results[doc_id, text] = (len(raw), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    return sorted(((d, *results[d, t or ""]) for d, t in rows), key=str)


def found(spark, tmp_path, rows):
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, place int, hashes string")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    return sorted(map(tuple, repeats.corpus_repeats(spark, str(tmp_path)).collect()), key=str)


def made_up(seed=3, documents=120):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefgé", k=pick.randint(1, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(pick.choices(words, k=n))

    line, passages = prose(40), [prose(n) for n in (19, 25, 60, 200)]
    rows = []
    for i in range(documents):
        parts = [prose(pick.randint(0, 60)), line[pick.randint(0, 9):] if i % 2 else "", prose(3), pick.choice(passages)[pick.randint(0, 50):], prose(pick.randint(0, 30))]
        rows.append((i, "".join(parts)))
    near = rows[7][1]
    rows += [(300, near), (301, near[:150] + "x" + near[151:]), (302, line * 4), (303, "a" * 700), (304, "ab" * 300), (305, "a" * 99), (306, "a" * 100)]
    return rows + [(400, None), (401, ""), (402, "same row " * 30), (402, "same row " * 30), (402, rows[3][1]), (None, rows[4][1]), (500, prose(9000)), (501, rows[3][1] * 3)]


@pytest.mark.parametrize("frequent", [1000, 5])
def test_removed_bytes_equal_plain_version(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    if frequent == 5:
        for name, value in {"BUCKET_BYTES": 20_000, "GATHERED": 300, "SORTED_BYTES": 3000, "REMEMBERED_BYTES": 5000}.items():
            monkeypatch.setattr(repeats, name, value)
    rows = made_up()
    assert found(spark, tmp_path, rows) == plain(rows)


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, None)]])
def test_nothing_to_remove(spark, tmp_path, rows):
    assert found(spark, tmp_path, rows) == plain(rows)


def test_suffixes_are_in_order():
    rng = np.random.default_rng(0)
    for size in range(60):
        symbols = rng.integers(1, 3 + size % 3, size)
        assert sorted_suffixes(symbols).tolist() == sorted(range(size), key=lambda i: symbols[i:].tolist())


def test_hashes_are_gathered_in_bounded_memory():
    class Tasks:
        """Takes the place of a table and keeps the functions that its tasks would run."""
        functions = []

        def mapInArrow(self, function, _):
            self.functions.append(function)
            return self

        def select(self, *_):
            return self

        repartition = sortWithinPartitions = select

    repeats.repeated_hashes(Tasks(), 4, 1000)
    rng = np.random.default_rng(5)
    texts = (rng.integers(97, 123, 1 << 18, np.uint8).tobytes().decode() for _ in range(300))
    batches = (pa.record_batch([pa.array([i]), pa.array([i]), pa.array([text])], ["place", "version", "text"]) for i, text in enumerate(texts))
    tracemalloc.start()
    assert sum(b.num_rows for b in Tasks.functions[0](batches)) >= 4
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 160 << 20
