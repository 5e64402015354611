"""Declared schemas of the input tables and a reader that applies them.

Each table is one Parquet file or folder named ``<name>.parquet`` under a
data-set folder. Reading with a declared schema instead of trusting the
files keeps every job's input types fixed: a file that drifts fails loudly
instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ADDRESS = (
    "struct<address:string,address2:string,district:string,city:string,"
    "country:string,postal_code:string,phone:string>"
)

SCHEMAS = {
    # music service
    "play_log": (
        "artist string, auth string, firstName string, gender string, itemInSession int, "
        "lastName string, length double, level string, location string, method string, "
        "page string, registration double, sessionId bigint, song string, status int, "
        "ts bigint, userAgent string, userId string, file_path string"
    ),
    "song_meta": (
        "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
        "artist_location string, artist_name string, song_id string, title string, "
        "duration double, year int"
    ),
    # film rental
    "film": (
        "film_id bigint, title string, description string, release_year int, language string, "
        "original_language string, rental_duration smallint, rental_rate decimal(4,2), "
        "length smallint, replacement_cost decimal(5,2), rating string, "
        "special_features array<string>, category string, cast array<string>, "
        "last_update timestamp"
    ),
    "store": f"store_id bigint, manager_staff_id bigint, address {ADDRESS}, last_update timestamp",
    "staff": (
        f"staff_id bigint, first_name string, last_name string, address {ADDRESS}, email string, "
        "store_id bigint, active boolean, username string, password string, picture binary, "
        "last_update timestamp"
    ),
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp",
    "renter": (
        f"customer_id bigint, store_id bigint, first_name string, last_name string, email string, "
        f"address {ADDRESS}, activebool boolean, create_date date, active int, last_update timestamp"
    ),
    "rental": (
        "rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint, "
        "return_date timestamp, staff_id bigint, last_update timestamp"
    ),
    "payment": (
        "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
        "amount decimal(5,2), payment_date timestamp"
    ),
    # bike share
    "trips": (
        "trip_id bigint, start_time timestamp, end_time timestamp, bikeid bigint, "
        "tripduration decimal(16,2), from_station_id bigint, from_station_name string, "
        "to_station_id bigint, to_station_name string, usertype string, gender string, "
        "birthyear int"
    ),
    "stations": (
        "id bigint, name string, city string, latitude decimal(9,6), longitude decimal(9,6), "
        "dpcapacity int, online_date timestamp"
    ),
    # web server
    "access_log": "value string",
    # shop
    "product_review": (
        "review_id bigint, customer_id bigint, review_date date, review_rating int, review_votes int, "
        "review_helpful_votes int, product_id string, product_title string, product_sales_rank bigint, "
        "product_group string, product_category string, product_subcategory string, "
        "similar_product_ids array<string>"
    ),
    # order-processing star
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
        "p_retailprice double"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    # free text
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# The twelve tables of the music, rental, bike-share and web-log sources.
PROJECT_TABLES = [
    "play_log", "song_meta", "film", "store", "staff", "inventory",
    "renter", "rental", "payment", "trips", "stations", "access_log",
]


def schema(name: str) -> T.StructType:
    """The declared schema of table ``name`` as a ``StructType``."""
    return T.StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives in data-set folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from data-set folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before CPU-heavy per-row work.

    A small table stored as one file is read by one task; regular-expression
    work over it would then use one core. Large inputs already arrive in many
    splits and are returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
