"""Aligned tokens against a plain version that encodes whole texts and compares all pairs of tokens."""
from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")


def spans(lengths):
    ends = np.cumsum(lengths).tolist()
    return list(zip([0, *ends[:-1]], ends))


def plain(docs):
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    assert len(ByteLevel.alphabet()) == 256
    results, counts = [], Counter()
    for doc_id, text in docs:
        whole = (" " + text).encode() if text else b""
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        pieces = [second.id_to_piece(i) for i in b]
        raw = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if b"".join(raw) != whole:
            a, b, raw = [], [], []
        sa, sb = spans([len(first.id_to_token(i)) for i in a]), spans([len(r) for r in raw])
        cuts = sorted({e for _, e in sa} & {e for _, e in sb})
        groups, low = [], 0
        for cut in cuts:
            inside = [",".join(str(i) for i, s in zip(ids, at) if low <= s[0] < cut) for ids, at in ((a, sa), (b, sb))]
            groups.append("|".join(inside))
            low = cut
        links = [(i, j) for i, s in zip(a, sa) for j, t in zip(b, sb) if s[0] < t[1] and t[0] < s[1]]
        counts.update(set(links))
        results.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return sorted((d, na, nb, ng, len(ls), sum(counts[x] == best[x[0]] for x in ls), sum(counts[x] for x in ls), sha) for d, na, nb, ng, ls, sha in results)


@pytest.fixture(scope="module")
def docs():
    pick = random.Random(4)
    parts = ["the ", "tokenizers", "  ", "\n", "\r\n", ";\r\n", " ", "é", "中文", " ", "\x1c", "<s>", "<0x41>", "<|endoftext|>", "🙂", "don't", "12345", ").", "\t", "aaaaaaaaaa"]
    made = [(i, "".join(pick.choices(parts, k=pick.randint(1, 30)))) for i in range(300)]
    return [*made, (400, None), (401, ""), (402, " "), (403, "with ▁ inside"), (404, "the same"), (404, "the same"), (405, "word" * 300)]


@pytest.mark.parametrize("most", [4 << 20, 40])
def test_alignment_equals_plain_version(spark, docs, monkeypatch, most):
    monkeypatch.setattr(alignment, "SLICE_PAIRS", most)
    table = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, n_a int, pairs string")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = alignment.align_documents(table, FOLDER).select(columns)
    assert sorted(map(tuple, found.collect())) == plain(docs)


def test_empty_table(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), FOLDER).count() == 0


def test_shared_cuts_equal_intersection():
    rng = np.random.default_rng(1)
    for size in (3, 50, 4000):
        a, b = (np.unique(np.append(rng.integers(1, size * 4, size), size * 4)) for _ in range(2))
        assert (alignment.shared_cuts(a, b, np.array([0]), np.array([len(a)])) == np.isin(a, b)).all()


def test_words_are_encoded_many_at_a_time():
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    pair = alignment.TokenizerPair(FOLDER)
    pair.bytes_ = Counted(pair.bytes_)
    text = " ".join(f"word{i}, é{i}" for i in range(2000)) + " "
    ids, _ = pair.encode([text])
    assert np.frombuffer(ids[0], "<u4").tolist() == pair.bytes_.tokenizer.encode(" " + text, add_special_tokens=False).ids
    assert pair.bytes_.texts < 10
