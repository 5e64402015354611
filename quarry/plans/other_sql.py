"""Reference SQL for the star-benchmark, bike-share, web-log, text, catalogue and
payment jobs, stated over the input tables; the tests compare each plan with it."""

from __future__ import annotations

# ---------------------------------------------------------------- star benchmark

_ORDER_LINES = """
WITH lo AS (
  SELECT l.l_orderkey, l.l_partkey, l.l_suppkey, o.o_custkey, l.l_quantity,
         l.l_extendedprice AS price, CAST(round(l.l_discount * 100) AS INTEGER) AS discount,
         CAST(year(o.o_orderdate) AS INTEGER) AS year, CAST(o.o_orderdate AS DATE) AS order_date
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
)
"""

SSB_DISCOUNT_REVENUE_SQL = _ORDER_LINES + """
SELECT CAST(sum(price * discount) AS DOUBLE) AS revenue FROM lo
WHERE year = 1997 AND discount BETWEEN 1 AND 3 AND l_quantity < 24
"""

SSB_BRAND_REVENUE_SQL = _ORDER_LINES + """
SELECT lo.year, p.p_brand AS brand, CAST(sum(price * (100 - discount) / 100) AS DOUBLE) AS revenue
FROM lo JOIN part p ON lo.l_partkey = p.p_partkey
        JOIN supplier s ON lo.l_suppkey = s.s_suppkey
        JOIN nation n ON s.s_nationkey = n.n_nationkey
        JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE p.p_type = 'PROMO' AND r.r_name = 'AMERICA'
GROUP BY 1, 2 ORDER BY 1, 2
"""

SSB_CITY_REVENUE_SQL = _ORDER_LINES + """
SELECT cn.n_name AS customer_city, sn.n_name AS supplier_city, lo.year,
       CAST(sum(price * (100 - discount) / 100) AS DOUBLE) AS revenue
FROM lo JOIN customer c ON lo.o_custkey = c.c_custkey JOIN nation cn ON c.c_nationkey = cn.n_nationkey
        JOIN supplier s ON lo.l_suppkey = s.s_suppkey JOIN nation sn ON s.s_nationkey = sn.n_nationkey
WHERE lo.year = 1997 AND cn.n_name IN ('NATION_1', 'NATION_5') AND sn.n_name IN ('NATION_1', 'NATION_5')
GROUP BY 1, 2, 3 ORDER BY year ASC, revenue DESC
"""

SSB_DAILY_REVENUE_SQL = _ORDER_LINES + """
SELECT order_date, CAST(sum(price * discount) AS DOUBLE) AS revenue FROM lo GROUP BY order_date
"""

# ---------------------------------------------------------------- bike share

MONTHLY_TRIP_LOAD_SQL = """
SELECT *, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month
FROM trips WHERE start_time >= TIMESTAMP '2019-01-01' AND start_time < TIMESTAMP '2020-01-01'
"""

STATION_TRAFFIC_SQL = """
WITH d AS (SELECT from_station_id AS id, count(*) AS n FROM trips
           WHERE from_station_id IS NOT NULL GROUP BY 1),
a AS (SELECT to_station_id AS id, count(*) AS n FROM trips WHERE to_station_id IS NOT NULL GROUP BY 1),
nm AS (SELECT DISTINCT from_station_id AS id, from_station_name AS name FROM trips
       WHERE from_station_id IS NOT NULL)
SELECT nm.id AS station_id, nm.name AS station_name, d.n AS num_departures, a.n AS num_arrivals
FROM nm JOIN d ON nm.id = d.id JOIN a ON nm.id = a.id
"""

RIDER_COHORTS_SQL = """
SELECT 'older' AS cohort, * FROM trips WHERE birthyear > 0 AND birthyear <= 1945
UNION ALL
SELECT 'younger' AS cohort, * FROM trips WHERE birthyear > 2000
"""

LIFETIME_RIDES_SQL = "SELECT bikeid, count(bikeid) AS rides FROM trips GROUP BY bikeid"

CITY_STATION_COUNTS_SQL = "SELECT city, count(city) AS station_count FROM stations GROUP BY city"

TRIP_DURATION_FACTS_SQL = """
SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       CAST(avg(tripduration) AS DOUBLE) AS average_tripduration
FROM trips GROUP BY bikeid
"""

# ---------------------------------------------------------------- web log

# The access-log line pattern, ASCII classes (DuckDB's regular expressions have no
# Unicode flag); lines with non-ASCII white space are rare enough to leave out here.
_LINE = (r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)')

ACCESS_LOG_PARSE_SQL = f"""
WITH m AS (
  SELECT regexp_extract(value, '{_LINE}',
           ['host', 'client_identd', 'user_id', 'date_time', 'method', 'endpoint', 'protocol',
            'response_code', 'size']) AS g
  FROM access_log WHERE regexp_matches(value, '{_LINE}')
)
SELECT g.host, g.client_identd, g.user_id, g.date_time, g.method, g.endpoint, g.protocol,
       TRY_CAST(g.response_code AS INTEGER) AS response_code,
       CASE WHEN g.size = '-' THEN 0 ELSE TRY_CAST(g.size AS BIGINT) END AS content_size,
       timezone('UTC', try_strptime(g.date_time, '%d/%b/%Y:%H:%M:%S %z')) AS event_time
FROM m
"""

TOP_HOSTS_SQL = f"""
SELECT host, count(*) AS requests FROM ({ACCESS_LOG_PARSE_SQL})
GROUP BY host ORDER BY requests DESC, host ASC LIMIT 10
"""

TOP_ENDPOINTS_SQL = f"""
SELECT endpoint, count(*) AS requests FROM ({ACCESS_LOG_PARSE_SQL})
GROUP BY endpoint ORDER BY requests DESC, endpoint ASC LIMIT 10
"""

LARGEST_RESPONSES_SQL = f"""
SELECT endpoint, content_size FROM ({ACCESS_LOG_PARSE_SQL})
WHERE content_size IS NOT NULL ORDER BY content_size DESC, endpoint ASC LIMIT 10
"""

# ---------------------------------------------------------------- text

# Unicode white space, spelled out for DuckDB's regular expressions.
_WHITE_SPACE = (r"[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
                r"\x{205F}\x{3000}]+")

POST_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(text, '{_WHITE_SPACE}')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""

# ---------------------------------------------------------------- catalogue

DENSE_SURROGATE_KEYS_SQL = """
SELECT song_id, row_number() OVER (ORDER BY song_id) AS song_key
FROM (SELECT DISTINCT song_id FROM song_meta WHERE song_id IS NOT NULL)
"""

ARTIST_CATALOG_LENGTH_SQL = """
SELECT artist_id, count(DISTINCT song_id) AS songs, sum(duration) AS total_duration
FROM (SELECT DISTINCT * FROM song_meta WHERE artist_id IS NOT NULL) GROUP BY artist_id
"""

# ---------------------------------------------------------------- payments and rentals

PAYMENT_CSV_EXCHANGE_SQL = """
SELECT payment_id, customer_id, staff_id, rental_id, CAST(amount AS DOUBLE) AS amount,
       CAST(payment_date AS DATE) AS payment_date
FROM payment
"""

PAYMENT_MONTH_ROUTING_SQL = """
SELECT *, CASE WHEN payment_date >= TIMESTAMP '2020-01-01' AND payment_date < TIMESTAMP '2022-01-01'
               THEN strftime(payment_date, '%Y-%m') ELSE 'other' END AS partition
FROM payment
"""

JDBC_ROUNDTRIP_SQL = "SELECT * FROM rental"
