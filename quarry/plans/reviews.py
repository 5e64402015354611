"""A shop's product reviews: loading them from files, storing products apart, and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import prepare, run_folder
from quarry.sources.files import read_exact_csv
from quarry.sources.sinks import replace_table, replace_tables
from quarry.sources.tables import SCHEMAS, read_table
from quarry.sources.versions import keeps_one_copy

REVIEW = ["review_id", "customer_id", "review_date", "review_rating", "review_votes", "review_helpful_votes", "product_id"]
PRODUCT = ["product_title", "product_sales_rank", "product_group", "product_category", "product_subcategory", "similar_product_ids"]


def load_review_csv(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Load headerless review files, similar products as one array literal, into the typed review table, replacing it."""
    prepare(spark)
    return replace_table(spark, read_exact_csv(spark, source, SCHEMAS["product_review"]), f"{out or run_folder(spark, 'reviews')}/product_review")


def most_held(variants: DataFrame, key: str, column: str, weight: str) -> DataFrame:
    """For each ``key`` the non-null value of ``column`` with the most ``weight``; the smallest of several."""
    totals = variants.where(F.col(column).isNotNull()).groupBy(key, column).agg(F.sum(weight).alias("_n"))
    return totals.groupBy(key).agg(F.min_by(column, F.struct(-F.col("_n"), F.col(column))).alias(column))


@keeps_one_copy
def review_2nf(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store reviews and products apart, and return the products.

    Where a product's reviews disagree, each product column takes the value that most of them hold. Reviews are
    first counted by what they say about the product, so a product with many reviews is soon a few rows.
    """
    prepare(spark)
    reviews = read_table(spark, root, "product_review").dropDuplicates(["review_id"])
    variants = reviews.where("product_id is not null").groupBy("product_id", *PRODUCT).agg(F.count("*").alias("n"))
    products = variants.select("product_id").distinct()
    for column in PRODUCT:
        products = products.join(most_held(variants, "product_id", column, "n"), "product_id", "left")
    return replace_tables(spark, {"review": (reviews.select(REVIEW), f"{out}/review"), "product": (products, f"{out}/product")})["product"]


def product_mean_rating(spark: SparkSession, root: str, first_day: str = "1995-01-01",
                        last_day: str = "1995-12-31") -> DataFrame:
    """Mean rating of every product title over the reviews of a period, both days included."""
    prepare(spark)
    period = F.col("review_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    return (read_table(spark, root, "product_review").where(period)
            .groupBy("product_title").agg(F.avg("review_rating").alias("avg_review_rating")))


PRODUCT_MEAN_RATING_SQL = """
SELECT product_title, avg(review_rating) AS avg_review_rating FROM product_review
WHERE review_date BETWEEN DATE '1995-01-01' AND DATE '1995-12-31' GROUP BY product_title
"""

REVIEW_2NF_SQL = "WITH reviews AS (SELECT DISTINCT * FROM product_review), products AS (SELECT DISTINCT product_id FROM reviews)" + "".join(f"""
, {c}_held AS (
  SELECT product_id, {c}, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, {c}) AS place
  FROM reviews WHERE {c} IS NOT NULL GROUP BY product_id, {c})""" for c in PRODUCT) + f"""
SELECT product_id, {', '.join(PRODUCT)} FROM products
""" + "\n".join(f"LEFT JOIN (SELECT product_id, {c} FROM {c}_held WHERE place = 1) USING (product_id)" for c in PRODUCT)
