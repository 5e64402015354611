"""The four star-benchmark queries over order lines, orders, parts and suppliers.

Order lines are lineitem rows joined to their order. Both sides grow with
the data, so the join shuffles on the order key -- except in
:func:`ssb_daily_revenue`, which first writes both tables bucketed by order
key into the same number of buckets; the join then reads matching buckets
side by side with no exchange. Part, supplier, customer, nation and region
are dimensions; nation and region have a fixed, tiny size and are
broadcast explicitly, the rest are left to adaptive execution.
"""

from __future__ import annotations

import datetime
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import prepare, run_folder
from quarry.sources.tables import read_table


def order_lines(lineitem: DataFrame, orders: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Lines with integer discount percent, price, order year and order date.

    ``extra`` names columns carried over from either side (for example
    dimension attributes joined on before this join).
    """
    extra = extra or []
    line_extra = [c for c in extra if c in lineitem.columns]
    order_extra = [c for c in extra if c in orders.columns]
    lines = lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_quantity",
                            "l_extendedprice", "l_discount", *line_extra)
    heads = orders.select("o_orderkey", "o_custkey", "o_orderdate", *order_extra)
    joined = lines.join(heads, F.col("l_orderkey") == F.col("o_orderkey"))
    return joined.select(
        *extra, "l_orderkey", "l_partkey", "l_suppkey", "o_custkey", "l_quantity",
        F.col("l_extendedprice").alias("price"),
        F.round(F.col("l_discount") * 100).cast("int").alias("discount"),
        F.year("o_orderdate").cast("int").alias("year"),
        F.to_date("o_orderdate").alias("order_date"))


def _line_revenue() -> Column:
    return F.col("price") * (F.lit(100) - F.col("discount")) / F.lit(100)


def orders_of_year(spark: SparkSession, root: str, year: int) -> DataFrame:
    """Orders placed in ``year``; the date range reaches the scan, which a test on the year wouldn't."""
    date = F.col("o_orderdate")
    return read_table(spark, root, "orders").where((date >= datetime.date(year, 1, 1)) & (date < datetime.date(year + 1, 1, 1)))


def ssb_discount_revenue(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    """Revenue gained from small discounts on small orders in one year."""
    prepare(spark)
    lines = order_lines(read_table(spark, root, "lineitem"), orders_of_year(spark, root, year)).where(
        F.col("discount").between(1, 3) & (F.col("l_quantity") < 24))
    return lines.agg(F.sum(F.col("price") * F.col("discount")).cast("double").alias("revenue"))


def ssb_brand_revenue(spark: SparkSession, root: str, category: str = "PROMO",
                      region: str = "AMERICA") -> DataFrame:
    """Revenue by order year and brand for one part type and one supplier region."""
    prepare(spark)
    part = read_table(spark, root, "part").where(F.col("p_type") == category).select(
        "p_partkey", F.col("p_brand").alias("brand"))
    nation = read_table(spark, root, "nation").select("n_nationkey", "n_regionkey")
    reg = read_table(spark, root, "region").where(F.col("r_name") == region).select("r_regionkey")
    nations = nation.join(F.broadcast(reg), F.col("n_regionkey") == F.col("r_regionkey"))
    supplier = (read_table(spark, root, "supplier").select("s_suppkey", "s_nationkey")
                .join(F.broadcast(nations), F.col("s_nationkey") == F.col("n_nationkey"))
                .select("s_suppkey"))
    # Dimension filters first: only lines of the chosen category and region reach
    # the join with orders, the largest join of the query.
    wanted = (read_table(spark, root, "lineitem")
              .join(part, F.col("l_partkey") == F.col("p_partkey"))
              .join(supplier, F.col("l_suppkey") == F.col("s_suppkey"))
              .drop("p_partkey", "s_suppkey"))
    lines = order_lines(wanted, read_table(spark, root, "orders"), extra=["brand"])
    return (lines.groupBy("year", "brand").agg(F.sum(_line_revenue()).cast("double").alias("revenue"))
            .orderBy("year", "brand"))


def ssb_city_revenue(spark: SparkSession, root: str, city_a: str = "NATION_1",
                     city_b: str = "NATION_5", year: int = 1997) -> DataFrame:
    """Revenue between customer and supplier cities, both among two chosen cities, in one year."""
    prepare(spark)
    nation = read_table(spark, root, "nation").where(F.col("n_name").isin(city_a, city_b)).select(
        "n_nationkey", "n_name")
    customer = (read_table(spark, root, "customer").select("c_custkey", "c_nationkey")
                .join(F.broadcast(nation), F.col("c_nationkey") == F.col("n_nationkey"))
                .select("c_custkey", F.col("n_name").alias("customer_city")))
    supplier = (read_table(spark, root, "supplier").select("s_suppkey", "s_nationkey")
                .join(F.broadcast(nation), F.col("s_nationkey") == F.col("n_nationkey"))
                .select("s_suppkey", F.col("n_name").alias("supplier_city")))
    # Both sides shrink before their join: lines from suppliers in the two
    # cities, orders of that year from customers in the two cities.
    wanted_lines = (read_table(spark, root, "lineitem")
                    .join(supplier, F.col("l_suppkey") == F.col("s_suppkey")).drop("s_suppkey"))
    wanted_orders = (orders_of_year(spark, root, year)
                     .join(customer, F.col("o_custkey") == F.col("c_custkey")).drop("c_custkey"))
    lines = order_lines(wanted_lines, wanted_orders, extra=["customer_city", "supplier_city"])
    return (lines.groupBy("customer_city", "supplier_city", "year")
            .agg(F.sum(_line_revenue()).cast("double").alias("revenue"))
            .orderBy(F.col("year").asc(), F.col("revenue").desc()))


def colocate_by_order_key(spark: SparkSession, root: str, out: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Write lineitem and orders bucketed by order key (same count), sorted by date."""
    tag = uuid.uuid4().hex[:12]
    layouts = [
        (read_table(spark, root, "lineitem"), "l_orderkey", "l_shipdate", f"quarry_lineorder_{tag}", "lineorder"),
        (read_table(spark, root, "orders"), "o_orderkey", "o_orderdate", f"quarry_orders_{tag}", "orders"),
    ]

    def write(layout):
        df, key, date, name, folder = layout
        # Dealt out like the buckets, so that each bucket is one file.
        (df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(date)
         .option("path", f"{out}/{folder}").saveAsTable(name))
        return name

    # The two tables are independent: written as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        names = list(pool.map(write, layouts))
    return spark.table(names[0]), spark.table(names[1])


def ssb_daily_revenue(spark: SparkSession, root: str, out: str | None = None,
                      buckets: int | None = None, colocated: bool = True) -> DataFrame:
    """Discount revenue per order date over co-located (bucketed) order lines and orders.

    With ``colocated=False`` the same query runs over the plain tables, whose
    join shuffles both sides on the order key.
    """
    prepare(spark)
    if colocated:
        out = out or run_folder(spark, "ssb_daily_revenue")
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        lineitem, orders = colocate_by_order_key(spark, root, out, buckets)
    else:
        lineitem, orders = read_table(spark, root, "lineitem"), read_table(spark, root, "orders")
    lines = order_lines(lineitem, orders)
    return lines.groupBy("order_date").agg(
        F.sum(F.col("price") * F.col("discount")).cast("double").alias("revenue"))


def ssb_daily_revenue_plain(spark: SparkSession, root: str) -> DataFrame:
    """The daily discount revenue over the plain tables, for comparison with the co-located layout."""
    return ssb_daily_revenue(spark, root, colocated=False)
