"""Film-rental reporting: the sales star, OLAP cuts, listings, stock and balances.

Sales are payments joined to rentals, copies, films, stores and renters.
Payments and rentals grow with the business and are joined with a shuffle
on ``rental_id``; payments are de-duplicated first with map-side partial
aggregation, so repeated loads of one payment collapse before any shuffle.
Rentals are enriched with their copy, film and store before they meet the
payments, so filters on those attributes shrink the join. Copies, films and stores are
reference tables of bounded size per business; adaptive execution
broadcasts them when they are small at run time and falls back to a
sort-merge join when they are not.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import full_name
from quarry.functions.time import date_key, is_weekend
from quarry.operators.keys import unique_ids
from quarry.plans.checks import store_checks
from quarry.session import prepare, run_folder
from quarry.sources.sinks import replace_table, replace_tables
from quarry.sources.tables import read_table
from quarry.sources.versions import keeps_one_copy

MONEY = "decimal(28,2)"


def distinct_payments(payment: DataFrame) -> DataFrame:
    """Payments with whole-row repeats counted once.

    The de-duplication is an aggregate over all columns that combines
    map-side, so a payment loaded many times is collapsed inside every task
    before the shuffle and never crowds one task.
    """
    return payment.dropDuplicates()


def sales(spark: SparkSession, root: str, film: bool = True, store: bool = False,
          renter: bool = False) -> DataFrame:
    """Payments that find their rental and copy, optionally their film, store and renter.

    Columns: payment_id, customer_id, amount, payment_date, film_id, store_id,
    plus rating, title, category (film), store_city, store_country (store) and
    city, district, country (renter).
    """
    pay = distinct_payments(read_table(spark, root, "payment")).select(
        "payment_id", "customer_id", "rental_id", "amount", "payment_date")
    # Rentals are enriched with their copy, film and store first, so filters on
    # film or store attributes shrink the rental side before it meets payments.
    rentals = (read_table(spark, root, "rental").select("rental_id", "inventory_id")
               .join(read_table(spark, root, "inventory").select("inventory_id", "film_id", "store_id"),
                     "inventory_id"))
    if film:
        rentals = rentals.join(
            read_table(spark, root, "film").select("film_id", "rating", "title", "category"), "film_id")
    if store:
        rentals = rentals.join(read_table(spark, root, "store").select(
            "store_id", F.col("address.city").alias("store_city"),
            F.col("address.country").alias("store_country")), "store_id")
    rows = pay.join(rentals, "rental_id")
    if renter:
        rows = rows.join(read_table(spark, root, "renter").select(
            "customer_id", F.col("address.city").alias("city"),
            F.col("address.district").alias("district"),
            F.col("address.country").alias("country")), "customer_id")
    return rows


def _revenue() -> Column:
    return F.sum("amount").cast(MONEY).alias("revenue")


# ---------------------------------------------------------------- OLAP cuts

def revenue_cube_month_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by month and store country with all subtotals, in one pass (``cube``)."""
    prepare(spark)
    rows = sales(spark, root, film=True, store=True, renter=True).select(
        F.month("payment_date").cast("int").alias("month"),
        F.col("store_country").alias("country"), "amount")
    return (rows.cube("month", "country")
            .agg(F.grouping_id().cast("int").alias("grouping_id"), _revenue())
            .select("month", "country", "grouping_id", "revenue"))


def revenue_by_day_rating(spark: SparkSession, root: str, place: str,
                          ratings: list[str] | None = None, days: list[int] | None = None,
                          places: list[str] | None = None, k: int = 20) -> DataFrame:
    """Top ``k`` (day of month, rating, customer ``place``) groups by revenue.

    ``place`` is a renter address field: city, district or country. Ratings,
    days and places restrict the cube (slice and dice); ties are broken by
    the group columns ascending, nulls first.
    """
    rows = sales(spark, root, film=True, store=True, renter=True).select(
        F.dayofmonth("payment_date").cast("int").alias("day"), "rating", F.col(place), "amount")
    if ratings is not None:
        rows = rows.where(F.col("rating").isin(ratings))
    if days is not None:
        rows = rows.where(F.col("day").isin(days))
    if places is not None:
        rows = rows.where(F.col(place).isin(places))
    grouped = rows.groupBy("day", "rating", place).agg(_revenue())
    return grouped.orderBy(F.col("revenue").desc(), F.col("day").asc_nulls_first(),
                           F.col("rating").asc_nulls_first(), F.col(place).asc_nulls_first()).limit(k)


def revenue_top_day_rating_city(spark: SparkSession, root: str) -> DataFrame:
    """The 20 richest (day of month, film rating, customer city) groups."""
    prepare(spark)
    return revenue_by_day_rating(spark, root, "city")


def revenue_slice_rating(spark: SparkSession, root: str, rating: str = "PG-13") -> DataFrame:
    """The cube sliced to one film rating, by day of month and customer city."""
    prepare(spark)
    return revenue_by_day_rating(spark, root, "city", ratings=[rating])


# Customer cities the dice keeps by default.
DICE_CITIES = ["Jomarquen", "Mone", "Yujosten", "Ravsa", "Orwi", "Paduha", "Jozu", "Samoce"]


def revenue_dice(spark: SparkSession, root: str, cities: list[str] | None = None) -> DataFrame:
    """The cube diced to chosen ratings, days of month and customer cities."""
    prepare(spark)
    return revenue_by_day_rating(spark, root, "city", ratings=["PG-13", "PG"], days=[1, 15, 30],
                                 places=cities if cities is not None else DICE_CITIES)


def revenue_rollup_country(spark: SparkSession, root: str) -> DataFrame:
    """The cube rolled up from customer city to customer country."""
    prepare(spark)
    return revenue_by_day_rating(spark, root, "country")


def revenue_drilldown_district(spark: SparkSession, root: str) -> DataFrame:
    """The cube drilled down from customer city to customer district."""
    prepare(spark)
    return revenue_by_day_rating(spark, root, "district")


REPORT_COLUMNS = ["year", "month", "country", "category"]
REPORT_LEVELS = [["year", "month"], ["country", "category"], ["category"], []]


def revenue_report_levels(spark: SparkSession, root: str,
                          levels: Sequence[Sequence[str]] = REPORT_LEVELS) -> DataFrame:
    """Sales and revenue at chosen subtotal levels, in one pass over the sales.

    A level is a set of ``REPORT_COLUMNS``; the empty one is the grand total.
    """
    prepare(spark)
    rows = sales(spark, root, film=True, store=True, renter=True).select(
        F.year("payment_date").alias("year"), F.month("payment_date").alias("month"),
        F.col("store_country").alias("country"), "category", "amount")
    name = F.lit(None).cast("string")
    for level in levels:
        # Bits of the grouping id stand for the columns left out, the last column lowest.
        left_out = sum(1 << i for i, c in enumerate(reversed(REPORT_COLUMNS)) if c not in level)
        name = F.when(F.grouping_id() == left_out, F.lit(",".join(level))).otherwise(name)
    return (rows.groupingSets([[F.col(c) for c in level] for level in levels], *REPORT_COLUMNS)
            .agg(name.alias("level"), F.count(F.lit(1)).alias("sales"), _revenue())
            .select("level", *REPORT_COLUMNS, "sales", "revenue"))


# ---------------------------------------------------------------- rankings

def top_districts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The districts with the most renter addresses."""
    prepare(spark)
    renter = read_table(spark, root, "renter")
    return (renter.select(F.col("address.district").alias("district"))
            .where(F.col("district").isNotNull())
            .groupBy("district").agg(F.count(F.lit(1)).alias("addresses"))
            .orderBy(F.col("addresses").desc(), F.col("district").asc()).limit(k))


def top_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The film titles that earned the most, films sharing a title pooled."""
    prepare(spark)
    return (sales(spark, root).groupBy("title").agg(_revenue())
            .orderBy(F.col("revenue").desc(), F.col("title").asc_nulls_first()).limit(k))


def top_cities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The renter cities that paid the most."""
    prepare(spark)
    pay = distinct_payments(read_table(spark, root, "payment"))
    renter = read_table(spark, root, "renter").select("customer_id", F.col("address.city").alias("city"))
    return (pay.join(renter, "customer_id").groupBy("city").agg(_revenue())
            .orderBy(F.col("revenue").desc(), F.col("city").asc_nulls_first()).limit(k))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar month number, years pooled, in month order."""
    prepare(spark)
    pay = distinct_payments(read_table(spark, root, "payment")).where(F.col("payment_date").isNotNull())
    return (pay.groupBy(F.month("payment_date").cast("int").alias("month")).agg(_revenue())
            .orderBy("month"))


def title_city_month_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The first rows of revenue per (film title, renter city, month), by month then revenue."""
    prepare(spark)
    rows = sales(spark, root, film=True, renter=True).select(
        "title", "city", F.month("payment_date").cast("int").alias("month"), "amount")
    return (rows.groupBy("title", "city", "month").agg(_revenue())
            .orderBy(F.col("month").asc_nulls_first(), F.col("revenue").desc(),
                     F.col("title").asc_nulls_first(), F.col("city").asc_nulls_first())
            .limit(k))


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per film category, largest first."""
    prepare(spark)
    return (sales(spark, root).groupBy("category").agg(_revenue().alias("total_sales"))
            .orderBy(F.col("total_sales").desc(), F.col("category").asc_nulls_first()))


def sales_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per store with its "city,country" label and manager's name."""
    prepare(spark)
    totals = sales(spark, root, film=False).groupBy("store_id").agg(
        F.sum("amount").cast(MONEY).alias("total_sales"))
    store = read_table(spark, root, "store")
    staff = read_table(spark, root, "staff").select(
        F.col("staff_id").alias("_manager"), full_name("first_name", "last_name").alias("manager"))
    labelled = (store.select("store_id", "manager_staff_id",
                             F.concat(F.col("address.city"), F.lit(","), F.col("address.country"))
                             .alias("store"))
                .join(staff, F.col("manager_staff_id") == F.col("_manager"), "left"))
    return totals.join(labelled, "store_id").select("store_id", "store", "manager", "total_sales")


def big_spenders(spark: SparkSession, root: str, threshold: str = "10.00") -> DataFrame:
    """Payments above ``threshold`` with the paying renter's name and active flag."""
    prepare(spark)
    pay = distinct_payments(read_table(spark, root, "payment")).where(
        F.col("amount") > F.lit(threshold).cast("decimal(5,2)"))
    renter = read_table(spark, root, "renter").select("customer_id", "first_name", "last_name",
                                                      "activebool")
    return pay.join(renter, "customer_id").select(
        "payment_id", "customer_id", "first_name", "last_name", "activebool", "amount")


# ---------------------------------------------------------------- listings

def customer_list(spark: SparkSession, root: str) -> DataFrame:
    """Renter listing: full name, address, phone, city, country, activity note and store."""
    prepare(spark)
    r = read_table(spark, root, "renter")
    return r.select(
        F.col("customer_id").alias("id"), full_name("first_name", "last_name").alias("name"),
        F.col("address.address").alias("address"), F.col("address.postal_code").alias("zip_code"),
        F.col("address.phone").alias("phone"), F.col("address.city").alias("city"),
        F.col("address.country").alias("country"),
        F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"))


def staff_list(spark: SparkSession, root: str) -> DataFrame:
    """Staff listing: full name, address, phone, city, country and store."""
    prepare(spark)
    s = read_table(spark, root, "staff")
    return s.select(
        F.col("staff_id").alias("id"), full_name("first_name", "last_name").alias("name"),
        F.col("address.address").alias("address"), F.col("address.postal_code").alias("zip_code"),
        F.col("address.phone").alias("phone"), F.col("address.city").alias("city"),
        F.col("address.country").alias("country"), F.col("store_id").alias("sid"))


# ---------------------------------------------------------------- stock

def _open_copies(spark: SparkSession, root: str) -> DataFrame:
    """Inventory ids with at least one rental still out."""
    return (read_table(spark, root, "rental").where(F.col("return_date").isNull())
            .select("inventory_id").distinct())


def stock_status(spark: SparkSession, root: str) -> DataFrame:
    """Each copy with whether it is in stock, that is, not out on an open rental."""
    prepare(spark)
    inv = read_table(spark, root, "inventory").select("inventory_id", "film_id", "store_id")
    out = _open_copies(spark, root).withColumn("_out", F.lit(True))
    return (inv.join(out, "inventory_id", "left")
            .select("inventory_id", "film_id", "store_id", F.col("_out").isNull().alias("in_stock")))


def copies_in_stock(spark: SparkSession, root: str) -> DataFrame:
    """Per film and store, copies available and copies out."""
    prepare(spark)
    status = stock_status(spark, root)
    return status.groupBy("film_id", "store_id").agg(
        F.count_if(F.col("in_stock")).alias("available"),
        F.count_if(~F.col("in_stock")).alias("rented"))


def current_holder(spark: SparkSession, root: str) -> DataFrame:
    """The renter holding each copy: the latest open rental, ties to the greatest rental id."""
    prepare(spark)
    inv = read_table(spark, root, "inventory").select("inventory_id")
    holders = (read_table(spark, root, "rental").where(F.col("return_date").isNull())
               .groupBy("inventory_id")
               .agg(F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id")))
    return inv.join(holders, "inventory_id", "left").select("inventory_id", "customer_id")


# ---------------------------------------------------------------- balances and rewards

DEFAULT_BALANCE_AS_OF = "2021-06-30 23:59:59"
DAY_MICROS = 86_400_000_000


def customer_balance(spark: SparkSession, root: str, as_of: str = DEFAULT_BALANCE_AS_OF) -> DataFrame:
    """Rental fees plus late fees minus payments, per renter, up to ``as_of``.

    A late fee is 1.00 per whole day a returned rental exceeded its film's
    rental duration; rentals still out add no late fee.
    """
    prepare(spark)
    cutoff = F.lit(as_of).cast("timestamp")
    rentals = (read_table(spark, root, "rental").where(F.col("rental_date") <= cutoff)
               .select("customer_id", "inventory_id", "rental_date", "return_date")
               .join(read_table(spark, root, "inventory").select("inventory_id", "film_id"), "inventory_id")
               .join(read_table(spark, root, "film").select("film_id", "rental_rate", "rental_duration"),
                     "film_id"))
    over = (F.unix_micros("return_date") - F.unix_micros("rental_date")
            - F.col("rental_duration").cast("bigint") * DAY_MICROS)
    late_days = F.when(F.col("return_date").isNotNull() & (over > 0),
                       F.floor(over / F.lit(DAY_MICROS))).otherwise(F.lit(0))
    charges = rentals.groupBy("customer_id").agg(
        F.sum("rental_rate").alias("fees"), F.sum(late_days).alias("late"))
    paid = (distinct_payments(read_table(spark, root, "payment"))
            .where(F.col("payment_date") <= cutoff)
            .groupBy("customer_id").agg(F.sum("amount").alias("paid")))
    renters = read_table(spark, root, "renter").select("customer_id")
    balance = (F.coalesce(F.col("fees"), F.lit(0)).cast("decimal(18,2)")
               + F.coalesce(F.col("late"), F.lit(0)).cast("decimal(18,2)")
               - F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(18,2)"))
    return (renters.join(charges, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id", balance.cast("decimal(18,2)").alias("balance")))


def overdue_rentals(spark: SparkSession, root: str, as_of: str = "2022-01-01 00:00:00") -> DataFrame:
    """Rentals not returned in time by ``as_of``, with the renter's name and phone number."""
    prepare(spark)
    cutoff = F.lit(as_of).cast("timestamp")
    out = read_table(spark, root, "rental").where(F.col("return_date").isNull() | (F.col("return_date") > cutoff))
    due = F.col("rental_date") + F.make_dt_interval(F.col("rental_duration").cast("int"))
    late = (out.select("rental_id", "customer_id", "inventory_id", "rental_date")
            .join(read_table(spark, root, "inventory").select("inventory_id", "film_id"), "inventory_id")
            .join(read_table(spark, root, "film").select("film_id", "title", "rental_duration"), "film_id")
            .withColumn("due_date", due).where(F.col("due_date") < cutoff))
    renter = read_table(spark, root, "renter").select(
        "customer_id", F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
        F.col("address.phone").alias("phone"))
    days = F.floor((F.unix_micros(cutoff) - F.unix_micros("due_date")) / F.lit(DAY_MICROS)).cast("int")
    return late.join(renter, "customer_id").select(
        "rental_id", "customer_id", "customer_name", "phone", "title", "due_date", days.alias("days_overdue"))


def reporting_month(as_of: _dt.date, months_back: int = 3) -> tuple[_dt.date, _dt.date]:
    """First and last day of the calendar month ``months_back`` before ``as_of``'s month."""
    index = as_of.year * 12 + (as_of.month - 1) - months_back
    first = _dt.date(index // 12, index % 12 + 1, 1)
    nxt = _dt.date((index + 1) // 12, (index + 1) % 12 + 1, 1)
    return first, nxt - _dt.timedelta(days=1)


def rewards_report(spark: SparkSession, root: str, min_count: int = 5, min_amount: str = "15.00",
                   as_of: str = "2020-10-15") -> DataFrame:
    """Renters strictly above both thresholds in the reporting month."""
    if int(min_count) <= 0:
        raise ValueError("min_count must be greater than 0")
    if float(min_amount) <= 0:
        raise ValueError("min_amount must be greater than 0")
    prepare(spark)
    first, last = reporting_month(_dt.date.fromisoformat(as_of))
    day = F.to_date("payment_date")
    pay = distinct_payments(read_table(spark, root, "payment")).where(
        (day >= F.lit(first)) & (day <= F.lit(last)))
    qualifying = (pay.groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
                  .where((F.col("n") > int(min_count))
                         & (F.col("total") > F.lit(min_amount).cast("decimal(18,2)")))
                  .select("customer_id"))
    return read_table(spark, root, "renter").join(qualifying, "customer_id", "left_semi")


# ---------------------------------------------------------------- the sales star

DIM_CUSTOMER_ADDRESS = ["address", "address2", "district", "city", "country", "postal_code", "phone"]


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct payment that finds its rental and copy; no generated key."""
    rows = sales(spark, root, film=False)
    return rows.select(
        date_key(F.col("payment_date")).alias("date_key"),
        F.col("customer_id").alias("customer_key"),
        F.col("film_id").alias("movie_key"),
        F.col("store_id").alias("store_key"),
        F.col("amount").cast("decimal(18,2)").alias("sales_amount"))


VALID_FROM, VALID_TO = "2022-01-01", "9999-12-31"


def date_rows(dates: DataFrame) -> DataFrame:
    """Date dimension: each distinct ``date`` once, with its calendar parts."""
    return dates.distinct().select(
        date_key(F.col("date")).alias("date_key"), "date",
        F.year("date").cast("smallint").alias("year"),
        F.quarter("date").cast("smallint").alias("quarter"),
        F.month("date").cast("smallint").alias("month"),
        F.dayofmonth("date").cast("smallint").alias("day"),
        F.weekofyear("date").cast("smallint").alias("week"),
        is_weekend(F.col("date")).alias("is_weekend"))


def _validity(valid_from: str, valid_to: str) -> list[Column]:
    return [F.lit(valid_from).cast("date").alias("start_date"), F.lit(valid_to).cast("date").alias("end_date")]


def customer_rows(spark: SparkSession, root: str, valid_from: str = VALID_FROM, valid_to: str = VALID_TO) -> DataFrame:
    """Customer dimension with flattened addresses."""
    return read_table(spark, root, "renter").select(
        F.col("customer_id").alias("customer_key"), "customer_id", "first_name", "last_name", "email",
        *[F.col(f"address.{f}").alias(f) for f in DIM_CUSTOMER_ADDRESS],
        F.col("active").cast("smallint").alias("active"),
        F.col("create_date").cast("timestamp").alias("create_date"), *_validity(valid_from, valid_to))


def movie_rows(spark: SparkSession, root: str) -> DataFrame:
    """Movie dimension; special features as one comma-separated text."""
    return read_table(spark, root, "film").select(
        F.col("film_id").alias("movie_key"), "film_id", "title", "description", "release_year",
        "language", "original_language", "rental_duration", "length", "rating",
        F.array_join("special_features", ",").alias("special_features"))


def store_rows(spark: SparkSession, root: str, valid_from: str = VALID_FROM, valid_to: str = VALID_TO) -> DataFrame:
    """Store dimension with its manager's name."""
    staff = read_table(spark, root, "staff").select(
        F.col("staff_id").alias("_manager"), F.col("first_name").alias("manager_first_name"),
        F.col("last_name").alias("manager_last_name"))
    return (read_table(spark, root, "store").join(staff, F.col("manager_staff_id") == F.col("_manager"), "left")
            .select(F.col("store_id").alias("store_key"), "store_id",
                    *[F.col(f"address.{f}").alias(f)
                      for f in ["address", "address2", "district", "city", "country", "postal_code"]],
                    "manager_first_name", "manager_last_name", *_validity(valid_from, valid_to)))


@keeps_one_copy
def rental_sales_star(spark: SparkSession, root: str, out: str | None = None,
                      valid_from: str = VALID_FROM, valid_to: str = VALID_TO) -> DataFrame:
    """Write the date, customer, movie and store dimensions and the sales fact."""
    prepare(spark)
    dates = read_table(spark, root, "payment").where(F.col("payment_date").isNotNull()).select(F.to_date("payment_date").alias("date"))
    fact = unique_ids(sales_fact(spark, root), "sales_key").select(
        "sales_key", "date_key", "customer_key", "movie_key", "store_key", "sales_amount")
    written = replace_tables(spark, {
        "dim_date": (date_rows(dates), f"{out}/dim_date"),
        "dim_customer": (customer_rows(spark, root, valid_from, valid_to), f"{out}/dim_customer"),
        "dim_movie": (movie_rows(spark, root), f"{out}/dim_movie"),
        "dim_store": (store_rows(spark, root, valid_from, valid_to), f"{out}/dim_store"),
        "fact_sales": (fact, f"{out}/fact_sales"),
    })
    return written["fact_sales"]


def fact_total_tolerance(spark: SparkSession, root: str, margin: float = 0.05,
                         out: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Sales-fact total against the payment total, within ``margin`` of the latter."""
    prepare(spark)
    fact = sales_fact(spark, root).select(F.col("sales_amount").alias("_fact"),
                                          F.lit(None).cast("decimal(18,2)").alias("_paid"))
    paid = distinct_payments(read_table(spark, root, "payment")).select(
        F.lit(None).cast("decimal(18,2)").alias("_fact"), F.col("amount").cast("decimal(18,2)").alias("_paid"))
    # Both totals in one aggregate over the union of the two inputs.
    totals = fact.unionByName(paid).agg(F.sum("_fact").cast(MONEY).alias("observed"),
                                        F.sum("_paid").cast(MONEY).alias("expected"))
    ok = F.abs(F.col("observed") - F.col("expected")) <= F.lit(margin) * F.abs(F.col("expected"))
    checks = totals.select(F.lit("tolerance").alias("check"), "observed", "expected",
                           F.coalesce(ok, F.lit(False)).alias("passed"))
    return store_checks(spark, checks, "fact_total_tolerance", out, raise_on_failure)


# ---------------------------------------------------------------- change stamping

def apply_renter_changes(spark: SparkSession, renter: DataFrame, changes: DataFrame,
                         as_of: str, out: str | None = None) -> DataFrame:
    """Replace the renter copy with ``changes`` applied; stamp rows whose email really changed."""
    from quarry.operators.changes import stamp_updates

    prepare(spark)
    out = out or run_folder(spark, "renter_update_stamps")
    updated = stamp_updates(renter, changes, ["customer_id"], ["email"], "last_update",
                            F.lit(as_of).cast("timestamp"))
    return replace_table(spark, updated, f"{out}/renter")


# ---------------------------------------------------------------- read-optimised copy

@keeps_one_copy
def denormalized_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sales pre-joined with film, store and renter attributes, written for repeated OLAP cuts.

    Every distinct payment that finds its rental and copy is kept; film,
    store and renter attributes are null where those rows are missing.
    """
    prepare(spark)
    rows = sales(spark, root, film=False)
    film = read_table(spark, root, "film").select("film_id", "title", "rating", "category")
    store = read_table(spark, root, "store").select(
        "store_id", F.col("address.city").alias("store_city"),
        F.col("address.country").alias("store_country"))
    renter = read_table(spark, root, "renter").select(
        "customer_id", F.col("address.city").alias("customer_city"),
        F.col("address.district").alias("customer_district"),
        F.col("address.country").alias("customer_country"))
    wide = (rows.join(film, "film_id", "left").join(store, "store_id", "left")
            .join(renter, "customer_id", "left")
            .select("payment_id", "payment_date", "amount", "customer_id", "film_id", "store_id",
                    "title", "rating", "category", "store_city", "store_country",
                    "customer_city", "customer_district", "customer_country"))
    return replace_table(spark, wide, f"{out}/sales_wide")


def revenue_cube_union_all(spark: SparkSession, root: str) -> DataFrame:
    """The month-by-store-country cube written as four group-bys stacked with UNION ALL.

    Same rows as :func:`revenue_cube_month_country`; kept to compare the two
    forms. The ``cube`` form reads and joins the sales once and expands each
    row in memory; this form plans the sales join once per grouping.
    """
    prepare(spark)
    rows = sales(spark, root, film=True, store=True, renter=True).select(
        F.month("payment_date").cast("int").alias("month"),
        F.col("store_country").alias("country"), "amount")
    parts = []
    for gid, keys in [(0, ["month", "country"]), (1, ["month"]), (2, ["country"]), (3, [])]:
        parts.append(rows.groupBy(*keys).agg(_revenue())
                     .withColumn("grouping_id", F.lit(gid).cast("int")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.select("month", "country", "grouping_id", "revenue")
