"""Find secrets in texts: three fixed patterns, and high-entropy strings.

The fixed kinds are ``assign`` (a named credential and its value), ``access``
(access key ids) and ``hex`` (long lower-case hexadecimal strings). The method
adds ``entropy``: over every candidate string a window slides, keeping counts
of its characters, and reports the stretch where the Shannon entropy reaches
the limit of the candidate's character class. Allow-listed strings are dropped.

All work is in Spark expressions. Positions count code points from 0, ends are
exclusive. Null and empty texts have no spans; other columns are ignored;
repeated rows each get their result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import prepare
from quarry.sources.tables import table_path

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Names of classes, what they match as a whole, and the entropy in bits a window must reach.
CLASSES = [("hex", r"^[0-9a-fA-F]+$", 3.0), ("mixed", r"^(?=.*[0-9])(?=.*[A-Za-z]).+$", 3.6)]
#: Strings that look random but are no secrets: ids in the 8-4-4-4-12 form, and file or web paths unless their last part is random by itself.
ALLOWED_ID = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
ALLOWED_PATH = r"^/?([A-Za-z_-]+/)+[A-Za-z0-9_-]*$"
WINDOW = 20


def matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with its start: the lengths of the pieces between matches give the places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,text:string>>").alias("all"))

    def place(s: Column, pair: Column) -> Column:
        start = s["at"] + F.length(pair["gap"])
        one = F.struct(start.alias("start"), pair["found"].alias("text"))
        return F.struct((start + F.length(pair["found"])).alias("at"), F.concat(s["all"], F.array(one)).alias("all"))

    pairs = F.transform(found, lambda m, i: F.struct(m.alias("found"), F.get(between, i).alias("gap")))
    return F.aggregate(pairs, state, place, lambda s: s["all"])


def _spans(found: Column, kind: str, order: int) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), (m["start"] + F.length(m["text"])).alias("end"), F.lit(kind).alias("kind")))


NO_SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def _where(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(NO_SPANS))


def fixed_spans(text: Column) -> dict[str, Column]:
    """Spans of the three fixed kinds; a text that can't hold a match skips the search."""
    return {
        "assign": _where(text.contains(":") | text.contains("="), _spans(F.filter(
            matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["text"], ASSIGN, 2)) >= 6), "assign", 0)),
        "access": _where(text.contains("AKIA"), _spans(F.filter(matches(text, ACCESS), lambda m: F.length(m["text"]) >= 20), "access", 1)),
        # Runs never touch each other, so the long ones are found alone.
        "hex": _where(text.rlike(r"(?<![0-9a-f])[0-9a-f]{24}"), _spans(matches(text, r"(?<![0-9a-f])[0-9a-f]{24,}"), "hex", 2)),
    }


def hot_stretch(value: Column, limit: Column, window: int = WINDOW) -> Column:
    """From the start of the first to the end of the last window whose entropy reaches ``limit``; null if none does.

    With n_c occurrences of each character, a window's entropy is
    log2(window) - sum(n_c log2 n_c) / window. A step changes only the
    counts of the character that leaves and the one that enters.
    """
    all_codes = F.transform(F.split(value, ""), F.ascii)
    term = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))
    state = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(None).cast("int").alias("first"),
                     F.lit(None).cast("int").alias("last"))

    def change(s: Column, code: Column, by: int) -> tuple[Column, Column]:
        old = F.get(s["counts"], code)
        counts = F.concat(F.slice(s["counts"], F.lit(1), code), F.array(old + by), F.slice(s["counts"], code + 2, 127 - code))
        return counts, s["sum"] - term(old) + term(old + by)

    def scan(codes: Column) -> Column:
        def enter(s: Column, i: Column) -> Column:
            counts, total = change(s, F.get(codes, i), 1)
            return F.struct(counts.alias("counts"), total.alias("sum"), s["first"].alias("first"), s["last"].alias("last"))

        def leave(s: Column, i: Column) -> Column:
            counts, total = change(s, F.get(codes, i - window), -1)
            return F.when(i < window, s).otherwise(F.struct(counts.alias("counts"), total.alias("sum"), s["first"].alias("first"), s["last"].alias("last")))

        def judge(s: Column, i: Column) -> Column:
            hot = (i >= window - 1) & (F.log2(F.lit(float(window))) - s["sum"] / window >= limit)
            return F.struct(s["counts"].alias("counts"), s["sum"].alias("sum"), F.coalesce(s["first"], F.when(hot, i - window + 1)).alias("first"),
                            F.when(hot, i + 1).otherwise(s["last"]).alias("last"))

        steps = F.flatten(F.transform(F.sequence(F.lit(0), F.size(codes) - 1), lambda i: F.array(*[F.struct(i.alias("i"), F.lit(k).alias("k")) for k in range(3)])))
        step = lambda s, x: F.when(x["k"] == 0, leave(s, x["i"])).when(x["k"] == 1, enter(s, x["i"])).otherwise(judge(s, x["i"]))
        return F.aggregate(steps, state, step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))

    # As a lambda's variable the codes are worked out once, not again in every step.
    return F.get(F.transform(F.array(all_codes), scan), F.lit(0))


def entropy_spans(text: Column) -> Column:
    """Stretches of high entropy in candidate strings of a known class that aren't on the allow-list.

    Letters alone never reach the limits of the classes, so a text without digits is skipped.
    """
    value = lambda m: m["text"]

    def class_limit(string: Column) -> Column:
        found = F.lit(None).cast("double")
        for _, pattern, bits in reversed(CLASSES):
            found = F.when(string.rlike(pattern), F.lit(bits)).otherwise(found)
        return found

    def allowed(string: Column) -> Column:
        # Only the last part of such a path can hold digits, so only it can belong to a class.
        last = F.substring_index(string, "/", -1)
        random = F.when((F.length(last) >= WINDOW) & class_limit(last).isNotNull(), hot_stretch(last, class_limit(last))["first"].isNotNull()).otherwise(False)
        return string.rlike(ALLOWED_ID) | F.when(string.rlike(ALLOWED_PATH), ~random).otherwise(False)

    wanted = F.filter(matches(text, CANDIDATE), lambda m: class_limit(value(m)).isNotNull() & ~allowed(value(m)))
    hot = F.transform(wanted, lambda m: F.struct(m["start"].alias("start"), hot_stretch(value(m), class_limit(value(m))).alias("hot")))
    spans = F.transform(F.filter(hot, lambda h: h["hot"]["first"].isNotNull()), lambda h: F.struct(
        (h["start"] + h["hot"]["first"]).alias("start"), F.lit(3).alias("order"), (h["start"] + h["hot"]["last"]).alias("end"), F.lit("entropy").alias("kind")))
    return _where(text.rlike("[0-9]") & text.rlike(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20}"), spans)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start, then kind."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the span lists ``assign``, ``access``, ``hex`` and ``entropy`` of its whole text."""
    text = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return text.select("doc_id", *[s.alias(k) for k, s in fixed_spans(F.col("text")).items()], entropy_spans(F.col("text")).alias("entropy"))


def corpus_secrets(spark: SparkSession, data: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = scan_secrets(prepare(spark).read.parquet(table_path(data, "documents")))
    base = F.concat("assign", "access", "hex")
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex", "entropy")],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.concat(base, F.col("entropy"))).alias("spans"))
