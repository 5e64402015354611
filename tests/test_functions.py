"""Column expressions on edge-case rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.text import clean_text, title_case_words, trimmed_bigint
from quarry.functions.time import date_key, date_parts, from_epoch_ms, from_epoch_ms_whole_seconds
from quarry.plans.films import text_terms
from quarry.plans.text import tag_words
from quarry.plans.weblog import parse_access_log
from quarry.session import prepare


def _epoch_ms(*args) -> int:
    return int(dt.datetime(*args, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_date_parts_edge_days(spark):
    prepare(spark)
    # A Sunday, 31 December in ISO week 1, a leap day, midnight on the first of a month.
    cases = {
        _epoch_ms(2019, 3, 3, 12, 0, 0): (12, 3, 9, 3, 2019, 0),
        _epoch_ms(2018, 12, 31, 23, 59, 59): (23, 31, 1, 12, 2018, 1),
        _epoch_ms(2020, 2, 29, 0, 0, 1): (0, 29, 9, 2, 2020, 6),
        _epoch_ms(2019, 4, 1, 0, 0, 0): (0, 1, 14, 4, 2019, 1),
    }
    df = spark.createDataFrame([(k,) for k in cases], "ts bigint")
    parts = date_parts(from_epoch_ms("ts"))
    rows = df.select("ts", *[c.alias(n) for n, c in parts.items()]).collect()
    for r in rows:
        assert (r.hour, r.day, r.week, r.month, r.year, r.weekday) == cases[r.ts]


def test_epoch_conversions_and_date_key(spark):
    prepare(spark)
    ts = _epoch_ms(2019, 3, 1, 5, 6, 7) + 789
    r = spark.createDataFrame([(ts,)], "ts bigint").select(
        from_epoch_ms("ts").alias("a"), from_epoch_ms_whole_seconds("ts").alias("b"),
        date_key(from_epoch_ms("ts")).alias("k")).first()
    assert r.a == dt.datetime(2019, 3, 1, 5, 6, 7, 789000)
    assert r.b == dt.datetime(2019, 3, 1, 5, 6, 7)
    assert r.k == 20190301


def test_text_helpers(spark):
    rows = [(" 8", "  ", "ÉLAN  DE LA", "x" * 300), ("\t15\n", "", "o'NEIL", "ok"),
            ("abc", None, None, " keep "), ("", " ", "a", "")]
    df = spark.createDataFrame(rows, "u string, blank string, name string, long string")
    got = df.select(trimmed_bigint("u").alias("u"), clean_text("blank", 5).alias("b"),
                    title_case_words(F.col("name")).alias("n"), clean_text("long", 256).alias("l")).collect()
    assert [r.u for r in got] == [8, 15, None, None]
    assert [r.b for r in got] == [None, None, None, None]
    assert [r.n for r in got] == ["Élan  De La", "O'neil", None, "A"]
    assert [len(r.l) if r.l else r.l for r in got] == [256, 2, 6, None]


def test_access_log_lines(spark):
    prepare(spark)
    # Made-up log lines for the test: size '-', no protocol, truncated and junk lines, sizes 9 and 100.
    lines = [
        'h1 - - [01/Jul/2019:00:00:01 -0400] "GET /a HTTP/1.0" 304 -',
        'h2 - u [01/Jul/2019:23:59:59 -0400] "GET /b" 200 9',
        'h2 - - [01/Jul/2019:10:00:00 +0000] "POST /c/ü HTTP/1.1" 200 100 trailing',
        'h3 - - [01/Jul/2019:10:00:00 -0400] "GET /d HTTP/1.0" 200',
        'junk',
        'h4 - - [01/Jul/2019:10:00:00 -0400] "GET /e HTTP/1.0" 200 12x',
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    parsed, rejected = parse_access_log(df)
    got = {r.host: r for r in parsed.collect()}
    assert sorted(r.value for r in rejected.collect()) == sorted([lines[3], lines[4]])
    assert got["h1"].content_size == 0 and got["h1"].response_code == 304
    assert got["h2"].protocol in ("", "HTTP/1.1")
    assert got["h4"].content_size is None
    assert got["h1"].event_time == dt.datetime(2019, 7, 1, 4, 0, 1)
    sizes = sorted(r.content_size for r in parsed.where(F.col("host") == "h2").collect())
    assert sizes == [9, 100]


def test_terms_and_tags(spark):
    df = spark.createDataFrame([("Ünïcode-text, with DIGITS 42 and ümlauts!",)], "t string")
    assert df.select(text_terms(F.col("t")).alias("x")).first().x == \
        ["ünïcode", "text", "with", "digits", "42", "and", "ümlauts"]
    # Made-up prose for the test.
    docs = spark.createDataFrame(
        [("The river met Anna near Paris. Then the Smiths left. NASA wrote to Bob.",)], "text string")
    tags = {(r.word, r.tag) for r in tag_words(docs).where(F.col("tag").isNotNull()).collect()}
    assert tags == {("Anna", "NNP"), ("Paris", "NNP"), ("Smiths", "NNPS"), ("NASA", "NNP"),
                    ("Bob", "NNP")}


def _python_proper_nouns(texts):
    """The tagging rules of the proper-noun job, applied token by token in plain Python."""
    import collections
    import re
    import unicodedata

    from quarry.plans.text import FUNCTION_WORDS

    white = re.compile(r"[\s\x0b\x85\xa0  -     　]+")

    def edge(ch):
        return unicodedata.category(ch)[0] in "PS"

    def strip(tok):
        start, end = 0, len(tok)
        while start < end and edge(tok[start]):
            start += 1
        while end > start and edge(tok[end - 1]):
            end -= 1
        return tok[start:end] if start < end else ""

    def capitalised(w):
        return (len(w) >= 1 and unicodedata.category(w[0]) == "Lu"
                and all(unicodedata.category(c) in ("Ll",) or unicodedata.category(c).startswith("M")
                        or c in "'’-" for c in w[1:]))

    def acronym(w):
        return len(w) >= 2 and all(unicodedata.category(c) == "Lu" for c in w)

    sentence_end = re.compile(r"[.!?][\"'’”)\]]*$")
    counts = collections.Counter()
    for text in texts:
        toks = [t for t in white.split(text or "")]
        for i, tok in enumerate(toks):
            if tok == "":
                continue
            prev = next((toks[j] for j in range(i - 1, -1, -1) if toks[j] != ""), None)
            opens = prev is None or bool(sentence_end.search(prev))
            word = strip(tok)
            if not word or not any(unicodedata.category(c) == "Lu" for c in tok):
                continue
            proper = (capitalised(word) and word not in FUNCTION_WORDS and not opens) or acronym(word)
            if not proper:
                continue
            after_the = prev is not None and strip(prev).lower() == "the"
            plural = after_the and len(word) > 3 and word.endswith("s") and not word.endswith("ss")
            counts[(word, "NNPS" if plural else "NNP")] += 1
    return counts


def test_proper_noun_counts_match_plain_python(spark, sf0001):
    from quarry.plans.text import proper_noun_count
    from quarry.sources.tables import read_table
    texts = [r.text for r in read_table(spark, sf0001, "documents").select("text").collect()]
    got = {(r.word, r.tag): r.occurrences for r in proper_noun_count(spark, sf0001).collect()}
    assert got == dict(_python_proper_nouns(texts))
