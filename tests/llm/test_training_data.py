"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on small rows with odd ones."""
from __future__ import annotations

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import (benchmark_leaks, chat, huffman, language, mixing, near_duplicates, pages, secret_scan, tables,
                        text_encoder, token_files, topk, words)

DOCS = "doc_id long, text string, lang string, source string, copy int"


def prose(seed: int, n: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 100).split()
    near = " ".join([*base[:50], "changed", *base[51:]])
    rows = [(1, prose(1, 100), "en", "a", 9), (2, prose(1, 100).upper() + "!", "en", "a", 9), (3, near, "en", "a", 9), (4, prose(2, 100), "de", "b", 9),
            (5, None, None, None, 9), (6, "", "en", "b", None), (7, "short text", "en", "b", 9), (8, "short text", "en", "b", 9),
            (9, prose(3, 30_000), "de", "a", 9), (9, prose(3, 30_000), "de", "a", 9)]
    return spark.createDataFrame(rows, DOCS)


def test_words_equal_split():
    texts = ["Ab cd\tab", None, "", "  é É x\x00y ", "one"]
    found = words.split_words(pa.array(texts), words.BETWEEN_SPACES)
    assert np.bincount(found.text, minlength=5).tolist() == [3, 0, 0, 3, 1]
    assert found.hash[0] != found.hash[1] and found.hash[0] == found.hash[2]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-90, 90, (300, 12))
    vectors[20:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None, 1])]
    found = topk.top_k(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") % 50 == 0, 5, block_rows=64).collect()
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        want = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [r.id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])] == want
    assert topk.top_k(spark.createDataFrame([], "id long, vector array<long>"), F.lit(True), 5).count() == 0


def test_search_holds_few_scores_at_a_time():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-90, 90, (4096, 16))
    ids, index = np.arange(4096), topk.build_index(np.arange(4096), vectors)
    best = topk.Best(np.full((4096, 5), -1), np.full((4096, 5), topk.NONE))
    tracemalloc.start()
    topk.search(index, ids, vectors, best)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # All scores of the two blocks together would take 134 MB, and a search needs several such tables.
    assert peak < 100e6
    scores = vectors @ vectors[7]
    assert best.ids[7].tolist() == [i for i in np.lexsort((ids, -scores)) if i != 7][:5]


def test_page_layout():
    html = ("<style>.x{display:none}</style><title>t</title><p>One<p>two <b>three</b><ul><li>a<li>b</ul><p hidden>no<div class=x>no</div>"
            "<table><tr><td>long cell<td>1<tr><td>b<td>2</table>after")
    assert pages.page_text(html) == "One\n\ntwo three\n\n- a\n- b\n\nlong cell  1\nb          2\n\nafter"
    assert pages.page_text(None) is None and pages.page_text("") == "" and pages.page_text("</p><b>x") == "x"


@pytest.mark.parametrize("html, text", [
    ("<head><title>T</title><p>Text <b>more</b>", "Text more"),
    ("<html><head><meta charset=utf-8><link rel=x>\n Text<p>more</p>", "Text\n\nmore"),
    ("<head><head><script>x</script><style>p{}</style><noscript><p>no</p></noscript><template><p>no</p></template> </head><body>Text", "Text"),
])
def test_open_head_ends_where_the_body_begins(html, text):
    assert pages.page_text(html) == text


@pytest.mark.parametrize("css, shown", [
    ("@media print{.story,nav{display:none}}", True), ("@media screen{.story{color:red;display:none}}", False),
    ("@media (max-width: 40em){.story{display:none}} p{color:red}", True), ("@media only screen and (min-width:600px){.story{display:none}}", False),
    ("@media not print{@supports (display:grid){.story{display:none}}}", False), ("@media (400px <= width < 700px), print{.story{display:none}}", True),
    (".story{display:none} @media (min-width:600px) and (not (hover:none)){.story{display:block}}", True), ("/* } */ .a,.story{visibility:hidden", False),
])
def test_style_rules_count_if_they_hold_on_a_screen(css, shown):
    assert pages.page_text(f"<style>{css}</style><p class=story>Text</p>") == ("Text" if shown else "")


def test_text_of_formulas_and_drawings():
    assert pages.page_text("<style media=print>p{display:none}</style><p>If <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> then") == "If x=1 then"
    assert pages.page_text("<svg>no<title>no</title><defs><text>no</text></defs><g><text x=1>North <tspan>Sea</tspan></text><path/></g></svg>") == "North Sea"


def test_near_duplicates(docs):
    rows = {r.doc_id: r for r in near_duplicates.similar_documents(docs).collect()}
    assert [rows[i].class_id for i in range(1, 10)] == [1, 1, 1, 4, 5, 6, 7, 7, 9]
    assert rows[2].copy_of == 1 and rows[3].n_links == 1 and rows[4].n_links == 0
    assert near_duplicates.similar_documents(docs.limit(0)).count() == 0


def test_one_row_of_each_class_stays(spark, docs):
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 9]
    # One id has two texts: a copy of another document's and one of its own. Two rows have no id.
    rows = [(8, prose(1, 100), 1), (3, prose(1, 100), 2), (3, prose(2, 100), 3), (None, prose(2, 100), 4), (None, prose(4, 100), 5), (6, None, 6), (6, None, 7)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, row int"))
    assert sorted(r.row for r in kept.collect()) == [2, 3, 5, 6, 7]
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0


def test_mixing(spark, docs):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 18_000, "big").otherwise("small").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    counts = {r.source: r["count"] for r in mixing.mix_sources(many, weights).groupBy("source").count().collect()}
    assert abs(counts["big"] - 10_000) < 500 and abs(counts["small"] - 10_000) < 700
    assert sorted(mixing.mix_sources(docs).columns) == sorted([*docs.columns, "rate"])


def test_source_mix_keeps_columns_of_any_name(spark):
    own = {"copy": 7, "rate": 8, "place": 9, "copies": 10, "rate_source": 11, "document": 12, "n": 13, "a.b": 14}
    rows = [(i, None if i % 3 else "a", f"text {i}", *own.values()) for i in range(60)]
    docs = spark.createDataFrame(rows, ["doc_id", "source", "text", *own])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = [tuple(r) for r in mixed.collect()]
    assert found and set(found) <= set(rows)
    assert sorted(r[0] for r in found) == sorted(r.doc_id for r in mixing.mix_sources(docs).collect())
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_passing_tables_are_deleted_after_use(spark):
    with tables.passing_tables(spark) as write:
        numbers = write(spark.range(3), "numbers")
        files = [f.removeprefix("file://") for f in numbers.inputFiles()]
        assert numbers.count() == 3 and all(map(os.path.exists, files))
    assert files and not any(map(os.path.exists, files))


def test_secrets(spark):
    # Credentials made up for this test.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    rows = [(1, f'é PASSWORD = "hunter22" {key}'), (2, None), (3, "token=abc AKIA123"), (4, "AKIA" + "B7" * 9)]
    found = {r.doc_id: r for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.start, s.end) for s in found[1].assign] == [(2, 22)] and [(s.start, s.end) for s in found[1]["hex"]] == [(24, 64)]
    assert found[1].entropy and not found[2].assign and not found[3].assign and not found[3].access and len(found[4].access) == 1


def test_random_last_part_of_a_path_is_a_secret(spark):
    # Links and paths made up for this test; the token is no real one.
    token = "9fK3xQ7vLm2ZpT8sWb4NcR6y"
    texts = [f"See https://example.com/reset/{token} now", "See docs/guides/getting-started/install-linux-2024 now", "See src/main/resources/aaaaaaaaaaaaaaaaaaaaaaaa1 now"]
    rows = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [len(r.entropy) for r in rows] == [1, 0, 0]
    assert rows[0].entropy[0].end == texts[0].index(token) + len(token)


def test_language(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    samples = language.learn(table.filter(language.fold() != 1))
    found = language.identify(table.filter(language.fold() == 1), samples)
    assert found.filter("lang_pred = lang").count() > 0.95 * found.count()
    assert language.Classifier(samples).classify("12 34") == ("und", 0.0, True)


def test_benchmark_leaks(spark, docs):
    item = prose(77, 40)
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(20, f"{prose(8, 90)} {item.upper()} {prose(9, 90)}")], "doc_id long, text string"))
    bench = spark.createDataFrame([(1, item), (2, None), (3, prose(78, 40))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(more, bench).collect()] == [(20, 1)]
    assert benchmark_leaks.find_leaks(more, bench.limit(0)).count() == 0


def test_leaks_that_most_documents_hold_are_found(spark):
    item, common = prose(77, 40), "to be or not to be that is the question"
    texts = [f"{prose(100 + i, 50)} {item if i % 5 else ''} {prose(200 + i, 50)} {common if i % 7 else ''}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # The third passage's rare words stand in the texts as well.
    bench = spark.createDataFrame([(1, item), (2, common), (3, " ".join(prose(100 + i, 1) for i in range(30))), (4, "w1 nowhere")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, bench).collect()}
    assert found == {(i, 1) for i in range(60) if i % 5} | {(i, 2) for i in range(60) if i % 7}


def test_long_leaks_are_found_copied_or_paraphrased(spark):
    item = prose(77, 500)
    # Every fourth word differs, but for the last ones: no long run of words is left.
    other = " ".join(w if i % 4 or i > 490 else "other" for i, w in enumerate(item.split()))
    docs = spark.createDataFrame([(1, f"{prose(1, 90)} {item} {prose(2, 90)}"), (2, f"{prose(3, 95)} {other} {prose(4, 90)}"), (3, prose(5, 900))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, prose(78, 400))], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_leaks.find_leaks(docs, bench).collect()}
    assert set(found) == {1, 2} and found[1].share == 1 and found[2].share < 0.8
    assert benchmark_leaks.pieces(words.plain_words(pa.array([item, None, "a b"])), 3)[1].tolist() == [0] * 31 + [1, 2]


def test_huffman_round_trip():
    rng = np.random.default_rng(4)
    ids = np.minimum(rng.geometric(0.01, 5000), 3000)
    lengths = huffman.code_lengths(np.bincount(ids), 12)
    assert lengths.max() <= 12 and (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
    for n in (0, 1, 511, 512, 513, 5000):
        bits, checkpoints = huffman.encode(ids[:n], huffman.canonical(lengths))
        assert (huffman.decode(bits, checkpoints, n, huffman.decoding_table(lengths)) == ids[:n]).all()


def test_words_encoded_alone_give_the_ids_of_the_text():
    from tokenizers import Tokenizer
    tokenizer_json = token_files.tokenizer_file()
    tokenizer, encoder = Tokenizer.from_str(tokenizer_json), text_encoder.TextEncoder(tokenizer_json)
    # Texts made up for this test from white space of all kinds, control characters, marks and the tokenizer's own control string.
    spaces = [*range(0x2000, 0x2010), 0x7F, 0x85, 0xA0, 0xAD, 0x1680, 0x180E, 0x2028, 0x2029, 0x202F, 0x205F, 0x2060, 0x3000, 0xFEFF]
    parts = [*map(chr, [*range(48), *spaces]), *"ab1é中'!s  ", "<|endoftext|>", "'ll", "  "]
    rng = np.random.default_rng(5)
    texts = ["", *("".join(rng.choice(parts, n)) for n in rng.integers(0, 15, 20_000))]
    assert encoder.by_word
    assert encoder.encode(texts) == [np.array(c.ids, "<u2").tobytes() for c in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert not text_encoder.words_stand_alone('{"pre_tokenizer": {"type": "Metaspace"}}')


def test_a_word_is_encoded_once_whatever_punctuation_follows():
    encoder, seen = text_encoder.TextEncoder(token_files.tokenizer_file()), []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Watched()
    texts = [f"a kilometre{mark} then" for mark in ",.;:!?"]
    assert encoder.encode(texts) == text_encoder.encode_each(tokenizer, texts, encoder.kind)
    assert sum(text.count("kilometre") for text in seen) == 1


def test_batches_are_joined_up_to_a_size():
    rows = pa.record_batch([pa.array(range(100), pa.int64())], ["x"])
    joined = list(words.large_batches(iter([rows.slice(i, 10) for i in range(0, 100, 10)]), 300))
    assert [b.num_rows for b in joined] == [30, 30, 30, 10] and pa.Table.from_batches(joined).combine_chunks().to_batches()[0] == rows


def test_token_files(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    start = 0
    found = sorted(token_files.token_digests(docs).collect(), key=lambda r: (r.doc_id, r.start))
    for row, source in zip(found, docs.orderBy("doc_id").collect(), strict=True):
        ids = np.array([*tokenizer.encode(source.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (source.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_chat_round_trip(spark):
    # Turns made up for this test; they hold the template's own markers.
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|x", None, "a<"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", chat.text_part(F.col("text")))
    image = spark.sql(f"select 2L conv_id, 0L turn, 'user' role, null text, cast(array(named_struct('type', 'image', 'text', null, 'ref', 'a.png', 'size', 1568L)) as array<{chat.PART}>) parts")
    out = {r.conv_id: r for r in chat.format_conversations(turns.union(image)).select(
        "*", chat.read_turns(F.col("formatted")).alias("back"), chat.masked_text(F.col("formatted"), F.col("loss_mask")).alias("masked")).collect()}
    assert [t.text for t in out[1].back] == [t or "" for t in texts] and out[1].masked == "<\\|xa<"
    assert out[2].expanded_tokens == 2 and out[2].attachments[0].ref == "a.png"
