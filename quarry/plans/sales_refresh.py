"""Monthly refresh of the rental sales star: new sales are appended, dimensions reloaded.

The stored fact holds beside each sale the payment it comes from, in one folder
for each month. A month's run leaves out payments found there, so running it
again adds only payments that came later, and earlier rows keep their keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import date_key
from quarry.operators.keys import unique_ids
from quarry.operators.tables import append_rows
from quarry.plans import rental
from quarry.session import prepare, run_folder
from quarry.sources.files import existing_paths
from quarry.sources.sinks import write_all
from quarry.sources.tables import read_table

SALES = "sales_key bigint, date_key int, customer_key bigint, movie_key bigint, store_key bigint, sales_amount decimal(18,2)"
#: The payment a sale comes from, and the month of its folder.
STORED = f"{SALES}, payment_id bigint, payment_hash bigint, month int"


def month_of(column: str) -> Column:
    """The month of a time as yyyymm."""
    return (F.year(column) * 100 + F.month(column)).cast("int")


def month_payments(spark: SparkSession, root: str, month: int) -> DataFrame:
    """The distinct payments of ``month`` (yyyymm)."""
    after = month + 1 if month % 100 < 12 else month + 89
    first, last = (F.lit(f"{m // 100}-{m % 100:02d}-01").cast("timestamp") for m in (month, after))
    paid = F.col("payment_date")
    return rental.distinct_payments(read_table(spark, root, "payment").where((paid >= first) & (paid < last)))


def month_sales(spark: SparkSession, root: str, month: int) -> DataFrame:
    """The sales of one month's payments, without keys."""
    copies = read_table(spark, root, "rental").select("rental_id", "inventory_id").join(
        read_table(spark, root, "inventory").select("inventory_id", "film_id", "store_id"), "inventory_id")
    paid = month_payments(spark, root, month).withColumn("payment_hash", F.xxhash64("*"))
    return paid.join(copies, "rental_id").select(
        date_key(F.col("payment_date")).alias("date_key"), F.col("customer_id").alias("customer_key"), F.col("film_id").alias("movie_key"),
        F.col("store_id").alias("store_key"), F.col("amount").cast("decimal(18,2)").alias("sales_amount"), "payment_id", "payment_hash")


def stored_sales(spark: SparkSession, out: str) -> DataFrame:
    """The sales fact as stored below ``out``, with the payments it comes from."""
    path = f"{out}/fact_sales"
    return spark.read.schema(STORED).parquet(path) if existing_paths(spark, [path]) else spark.createDataFrame([], STORED)


def refresh_month(spark: SparkSession, root: str, out: str, month: int) -> None:
    """Append the sales of ``month`` (yyyymm) that the star below ``out`` doesn't hold, and reload its dimensions."""
    stored = stored_sales(spark, out)
    loaded = stored.where(F.col("month") == month).select("payment_id", "payment_hash")
    new = month_sales(spark, root, month).join(loaded, ["payment_id", "payment_hash"], "left_anti")
    last = stored.agg(F.max("sales_key")).first()[0] or 0
    keyed = unique_ids(new, "sales_key").withColumns({"sales_key": F.col("sales_key") + last + 1, "month": F.lit(month)})
    keyed.select(*stored.columns).write.mode("append").partitionBy("month").parquet(f"{out}/fact_sales")

    dates = rental.date_rows(month_payments(spark, root, month).select(F.to_date("payment_date").alias("date")))
    path = f"{out}/dim_date"
    if existing_paths(spark, [path]):
        dates = dates.join(spark.read.schema(dates.schema).parquet(path).select("date_key"), "date_key", "left_anti")
    append_rows(dates.coalesce(1), path)
    write_all([(rental.customer_rows(spark, root), f"{out}/dim_customer"), (rental.movie_rows(spark, root), f"{out}/dim_movie"),
               (rental.store_rows(spark, root), f"{out}/dim_store")])


def sales_star_refresh(spark: SparkSession, root: str, out: str | None = None, again: int = 2) -> DataFrame:
    """Run every month that has payments, then the last ``again`` of them once more, and return the fact."""
    prepare(spark)
    out = out or run_folder(spark, "sales_star_refresh")
    months = read_table(spark, root, "payment").where("payment_date is not null").select(month_of("payment_date").alias("month"))
    months = sorted(r.month for r in months.distinct().collect())
    for month in months + months[len(months) - min(again, len(months)):]:
        refresh_month(spark, root, out, month)
    return stored_sales(spark, out).select("sales_key", "date_key", "customer_key", "movie_key", "store_key", "sales_amount")


#: The fact without its generated key.
SALES_FACT_SQL = """
SELECT CAST(strftime(p.payment_date, '%Y%m%d') AS INTEGER) AS date_key, p.customer_id AS customer_key, i.film_id AS movie_key,
       i.store_id AS store_key, CAST(p.amount AS DECIMAL(18,2)) AS sales_amount
FROM (SELECT DISTINCT * FROM payment) p JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
"""
