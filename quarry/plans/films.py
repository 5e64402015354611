"""Film catalogue jobs: listings, cast strings, normal forms and text search.

Per-film list work (sorting a cast, rewriting names, matching terms) uses
Spark's higher-order array functions, evaluated inside generated code with
no Python. Grouping across films (actors, languages) is an ordinary
shuffle aggregate keyed by the actor or language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import title_case_words
from quarry.operators.keys import dense_ids
from quarry.session import prepare
from quarry.sources.sinks import replace_table
from quarry.sources.tables import read_table
from quarry.sources.versions import keeps_one_copy


def _cast_names(cast: Column) -> Column:
    return F.array_sort(F.array_distinct(F.filter(cast, lambda x: x.isNotNull())))


def film_list(spark: SparkSession, root: str) -> DataFrame:
    """Films with their cast as one sorted string, plain and with capitalised words."""
    prepare(spark)
    film = read_table(spark, root, "film")
    names = _cast_names(F.col("cast"))
    nice = F.array_sort(F.array_distinct(F.transform(names, title_case_words)))
    return (film.where(F.size(names) > 0)
            .select(F.col("film_id").alias("fid"), "title", "description", "category",
                    F.col("rental_rate").alias("price"), "length", "rating",
                    F.array_join(names, ", ").alias("actors"),
                    F.array_join(nice, ", ").alias("nice_actors")))


def actor_info(spark: SparkSession, root: str) -> DataFrame:
    """Per actor: "category: title, title; category: title" over the films they appear in."""
    prepare(spark)
    film = read_table(spark, root, "film")
    roles = (film.select("title", "category", F.explode(_cast_names(F.col("cast"))).alias("actor")))
    per_category = (roles.where(F.col("category").isNotNull())
                    .groupBy("actor", "category")
                    .agg(F.array_join(F.array_sort(F.collect_set("title")), ", ").alias("titles")))
    entries = (per_category.groupBy("actor")
               .agg(F.array_sort(F.collect_list(F.struct("category", "titles"))).alias("_e"))
               .select("actor", F.array_join(
                   F.transform("_e", lambda e: F.concat(e["category"], F.lit(": "), e["titles"])),
                   "; ").alias("film_info")))
    actors = roles.select("actor").distinct()
    return actors.join(entries, "actor", "left").select("actor", "film_info")


def _positions(spark: SparkSession, root: str, column: str, name: str) -> DataFrame:
    film = read_table(spark, root, "film")
    return film.select("film_id", F.posexplode(column).alias("position", name)).select(
        "film_id", F.col("position").cast("int").alias("position"), name)


@keeps_one_copy
def film_cast_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """First normal form of the cast lists: one row per film and cast position."""
    prepare(spark)
    return replace_table(spark, _positions(spark, root, "cast", "actor"), f"{out}/film_actor")


def film_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per film and special-feature position."""
    prepare(spark)
    return _positions(spark, root, "special_features", "feature")


@keeps_one_copy
def film_language_3nf(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Languages moved to a keyed table (ids in name order); films refer to them by id."""
    prepare(spark)
    film = read_table(spark, root, "film")
    names = (film.select(F.col("language").alias("name"))
             .unionByName(film.select(F.col("original_language").alias("name")))
             .where(F.col("name").isNotNull()).distinct())
    language = replace_table(spark, dense_ids(names, "language_id", order=["name"])
                             .select("language_id", "name"), f"{out}/language")
    lang = language.select(F.col("name").alias("_l"), F.col("language_id"))
    orig = language.select(F.col("name").alias("_o"), F.col("language_id").alias("original_language_id"))
    return (film.select("film_id", "language", "original_language")
            .join(lang, F.col("language") == F.col("_l"), "left")
            .join(orig, F.col("original_language") == F.col("_o"), "left")
            .select("film_id", "language_id", "original_language_id"))


# Maximal runs of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"
DEFAULT_TERMS = ["must", "lisk"]


def text_terms(text: Column) -> Column:
    """Lower-cased letter-and-digit runs of ``text``; no stemming, null reads as empty."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM_PATTERN), F.lit(0))
    return F.transform(runs, F.lower)


def film_text_search(spark: SparkSession, root: str, terms: list[str] | None = None) -> DataFrame:
    """Films whose title and description together hold every search term."""
    prepare(spark)
    terms = terms if terms is not None else DEFAULT_TERMS
    if not terms:
        raise ValueError("terms must not be empty")
    film = read_table(spark, root, "film")
    wanted = F.array_distinct(F.flatten(F.array(*[text_terms(F.lit(t)) for t in terms])))
    have = F.concat(text_terms(F.col("title")), text_terms(F.col("description")))
    return (film.where(F.size(F.array_except(wanted, have)) == 0)
            .select("film_id", "title"))
