"""Third normal form for addresses: countries, cities and addresses in tables of their own, linked by ids."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.keys import dense_ids
from quarry.session import prepare
from quarry.sources.sinks import replace_table
from quarry.sources.tables import read_table
from quarry.sources.versions import keeps_one_copy

OWNERS = {"renter": "customer_id", "staff": "staff_id", "store": "store_id"}
CITY = ["country", "city"]
ADDRESS = [*CITY, "district", "address", "address2", "postal_code", "phone"]


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Equal in all ``columns``, nulls included."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])


def _linked(child: DataFrame, parent: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """``child`` with the ``key`` of its parent in place of the parent's ``columns``."""
    joined = child.join(parent, _same(child, parent, columns), "left")
    return joined.select(parent[key], *[child[c] for c in child.columns if c not in columns])


@keeps_one_copy
def address_3nf(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the linked ``country``, ``city`` and ``address`` tables and return each owner's ids.

    Ids follow the order of the values, nulls first, so they repeat from run to run. Null is a value of its own
    in cities and addresses; there is no null country, and cities without one refer to none.
    """
    prepare(spark)
    owned = reduce(DataFrame.union, [
        read_table(spark, root, table).select(F.lit(table).alias("owner"), F.col(key).alias("owner_id"), *[F.col(f"address.{c}").alias(c) for c in ADDRESS])
        for table, key in OWNERS.items()])
    addresses = dense_ids(owned.select(ADDRESS).distinct(), "address_id", ADDRESS)
    cities = dense_ids(addresses.select(CITY).distinct(), "city_id", CITY)
    countries = dense_ids(cities.select("country").where("country is not null").distinct(), "country_id", ["country"])

    countries = replace_table(spark, countries.select("country_id", "country"), f"{out}/country")
    city_rows = replace_table(spark, _linked(cities, countries, ["country"], "country_id").select("city_id", "country_id", "city"), f"{out}/city")
    address_rows = replace_table(spark, _linked(addresses, cities, CITY, "city_id").select("address_id", "city_id", *ADDRESS[2:]), f"{out}/address")

    ids = _linked(owned, addresses, ADDRESS, "address_id")
    return ids.join(address_rows.select("address_id", "city_id"), "address_id").join(
        city_rows.select("city_id", "country_id"), "city_id").select("owner", "owner_id", "address_id", "city_id", "country_id")


ADDRESS_3NF_SQL = """
WITH owned AS (
  SELECT 'renter' AS owner, customer_id AS owner_id, address AS a FROM renter
  UNION ALL SELECT 'staff', staff_id, address FROM staff
  UNION ALL SELECT 'store', store_id, address FROM store
)
SELECT owner, owner_id,
       dense_rank() OVER (ORDER BY a.country NULLS FIRST, a.city NULLS FIRST, a.district NULLS FIRST, a.address NULLS FIRST,
                          a.address2 NULLS FIRST, a.postal_code NULLS FIRST, a.phone NULLS FIRST) AS address_id,
       dense_rank() OVER (ORDER BY a.country NULLS FIRST, a.city NULLS FIRST) AS city_id,
       CASE WHEN a.country IS NOT NULL THEN dense_rank() OVER (ORDER BY a.country NULLS LAST) END AS country_id
FROM owned
"""
