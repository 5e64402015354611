"""Free-text analysis over documents: word counts and proper-noun counts.

Tokenising is ``split`` on Unicode white space and tagging is a set of
array expressions over each text's token list, so whole texts are
processed inside generated code; only the (word, count) aggregation
shuffles, after map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import prepare
from quarry.sources.tables import read_table, spread

WHITE_SPACE = r"(?U)\s+"


def tokens(text: Column) -> Column:
    """White-space separated tokens (may hold empty strings; drop them after exploding)."""
    return F.split(F.coalesce(text, F.lit("")), WHITE_SPACE, -1)


def post_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every exact token (case, accents and punctuation kept)."""
    prepare(spark)
    docs = spread(read_table(spark, root, "documents"))
    return (docs.select(F.explode(tokens(F.col("text"))).alias("word"))
            .where(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


# Capitalised function words that start clauses and are never names.
FUNCTION_WORDS = [
    "A", "An", "And", "As", "At", "But", "By", "For", "From", "He", "Her", "His", "I", "If",
    "In", "Into", "It", "Its", "My", "No", "Not", "Of", "On", "Or", "Our", "She", "So", "That",
    "The", "Their", "Then", "There", "These", "They", "This", "Those", "To", "We", "What",
    "When", "Where", "Which", "Who", "Why", "With", "You", "Your",
]

# Leading and trailing punctuation is not part of a word.
EDGE_PUNCTUATION = r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$"
CAPITALISED = r"^\p{Lu}[\p{Ll}\p{M}'’\-]*$"
ACRONYM = r"^\p{Lu}{2,}$"
# Marks put in front of tokens that open a sentence, and of tokens right after "the".
OPENS, AFTER_THE = "\u0001", "\u0002"
SENTENCE_START = r"(?U)(^\s*|[.!?][\"'’”)\]]*\s+)(?=\S)"
AFTER_ARTICLE = r"(?iU)((?:^|\s)\u0001?the\s+)(?=\S)"


def tag_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per token holding an upper-case letter: (word, tag), tag NNP, NNPS or null.

    Sentence openings and tokens after "the" are marked by two regular
    expression passes over each whole text, so tagging needs no look at
    neighbouring rows. A capitalised word that does not open a sentence and
    is not a function word is a proper noun (NNP), as is an all-capital word
    of two or more letters. A proper noun ending in a single ``s`` right after
    "the" is tagged plural (NNPS).
    """
    marked = F.regexp_replace(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SENTENCE_START,
                                               "$1" + OPENS), AFTER_ARTICLE, "$1" + AFTER_THE)
    # Only tokens holding an upper-case letter can be proper nouns; dropping the
    # rest first keeps the per-token patterns off most of the text.
    toks = (docs.select(F.explode(F.split(marked, WHITE_SPACE, -1)).alias("_tok"))
            .where(F.col("_tok").rlike(r"\p{Lu}")))
    word = F.regexp_replace(F.regexp_replace("_tok", "[\u0001\u0002]", ""), EDGE_PUNCTUATION, "")
    opens = F.col("_tok").contains(OPENS)
    after_the = F.col("_tok").contains(AFTER_THE)
    rows = toks.select(word.alias("word"), opens.alias("_opens"), after_the.alias("_after_the"))
    proper = ((F.col("word").rlike(CAPITALISED) & ~F.col("word").isin(FUNCTION_WORDS) & ~F.col("_opens"))
              | F.col("word").rlike(ACRONYM))
    plural = F.col("_after_the") & F.col("word").rlike(r"[^s]s$") & (F.length("word") > 3)
    tag = F.when(proper & plural, F.lit("NNPS")).when(proper, F.lit("NNP"))
    return rows.select("word", tag.alias("tag"))


def proper_noun_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each proper noun (NNP or NNPS) across all documents."""
    prepare(spark)
    docs = spread(read_table(spark, root, "documents"))
    tagged = tag_words(docs)
    return (tagged.where(F.col("tag").isNotNull() & (F.col("word") != ""))
            .groupBy("word", "tag").agg(F.count(F.lit(1)).alias("occurrences")))
