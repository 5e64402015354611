"""Reference SQL for the film-rental jobs in :mod:`quarry.plans.rental` and
:mod:`quarry.plans.films`, stated over the input tables; the tests compare each
plan with it. Jobs whose rows carry generated keys have none.
"""

from __future__ import annotations

# Payments counted once, joined to their rental and copy.
_SALES = """
WITH p AS (SELECT DISTINCT * FROM payment),
s AS (
  SELECT p.payment_id, p.customer_id, p.amount, p.payment_date, i.film_id, i.store_id
  FROM p JOIN rental r ON p.rental_id = r.rental_id
         JOIN inventory i ON r.inventory_id = i.inventory_id
)
"""

_FULL_SALE = """
  FROM s JOIN film f ON s.film_id = f.film_id
         JOIN store st ON s.store_id = st.store_id
         JOIN renter c ON s.customer_id = c.customer_id
"""

REVENUE_CUBE_MONTH_COUNTRY_SQL = _SALES + f"""
SELECT month, country, CAST(grouping(month, country) AS INTEGER) AS grouping_id,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM (SELECT CAST(month(s.payment_date) AS INTEGER) AS month,
             struct_extract(st.address, 'country') AS country, s.amount
      {_FULL_SALE})
GROUP BY CUBE (month, country)
"""


def _day_rating_sql(place: str, where: str = "TRUE") -> str:
    return _SALES + f"""
SELECT CAST(day(s.payment_date) AS INTEGER) AS day, f.rating,
       struct_extract(c.address, '{place}') AS {place},
       CAST(sum(s.amount) AS DECIMAL(28,2)) AS revenue
{_FULL_SALE}
WHERE {where}
GROUP BY 1, 2, 3
ORDER BY revenue DESC, day ASC NULLS FIRST, rating ASC NULLS FIRST, {place} ASC NULLS FIRST
LIMIT 20
"""


REVENUE_TOP_DAY_RATING_CITY_SQL = _day_rating_sql("city")
REVENUE_SLICE_RATING_SQL = _day_rating_sql("city", "f.rating = 'PG-13'")
REVENUE_DICE_SQL = _day_rating_sql(
    "city",
    "f.rating IN ('PG-13', 'PG') AND day(s.payment_date) IN (1, 15, 30) AND "
    "struct_extract(c.address, 'city') IN "
    "('Jomarquen', 'Mone', 'Yujosten', 'Ravsa', 'Orwi', 'Paduha', 'Jozu', 'Samoce')")
REVENUE_ROLLUP_COUNTRY_SQL = _day_rating_sql("country")
REVENUE_DRILLDOWN_DISTRICT_SQL = _day_rating_sql("district")

TOP_DISTRICTS_SQL = """
SELECT struct_extract(address, 'district') AS district, count(*) AS addresses
FROM renter WHERE struct_extract(address, 'district') IS NOT NULL
GROUP BY 1 ORDER BY addresses DESC, district ASC LIMIT 10
"""

TOP_TITLES_SQL = _SALES + """
SELECT f.title, CAST(sum(s.amount) AS DECIMAL(28,2)) AS revenue
FROM s JOIN film f ON s.film_id = f.film_id
GROUP BY f.title ORDER BY revenue DESC, title ASC NULLS FIRST LIMIT 10
"""

TOP_CITIES_SQL = """
SELECT struct_extract(c.address, 'city') AS city, CAST(sum(p.amount) AS DECIMAL(28,2)) AS revenue
FROM (SELECT DISTINCT * FROM payment) p JOIN renter c ON p.customer_id = c.customer_id
GROUP BY 1 ORDER BY revenue DESC, city ASC NULLS FIRST LIMIT 10
"""

MONTHLY_REVENUE_SQL = """
SELECT CAST(month(payment_date) AS INTEGER) AS month, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM (SELECT DISTINCT * FROM payment) WHERE payment_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

TITLE_CITY_MONTH_REVENUE_SQL = _SALES + """
SELECT f.title, struct_extract(c.address, 'city') AS city,
       CAST(month(s.payment_date) AS INTEGER) AS month,
       CAST(sum(s.amount) AS DECIMAL(28,2)) AS revenue
FROM s JOIN film f ON s.film_id = f.film_id JOIN renter c ON s.customer_id = c.customer_id
GROUP BY 1, 2, 3
ORDER BY month ASC NULLS FIRST, revenue DESC, title ASC NULLS FIRST, city ASC NULLS FIRST
LIMIT 10
"""

SALES_BY_CATEGORY_SQL = _SALES + """
SELECT f.category, CAST(sum(s.amount) AS DECIMAL(28,2)) AS total_sales
FROM s JOIN film f ON s.film_id = f.film_id
GROUP BY f.category ORDER BY total_sales DESC, category ASC NULLS FIRST
"""

SALES_BY_STORE_SQL = _SALES + """
SELECT st.store_id,
       struct_extract(st.address, 'city') || ',' || struct_extract(st.address, 'country') AS store,
       m.first_name || ' ' || m.last_name AS manager,
       CAST(t.total AS DECIMAL(28,2)) AS total_sales
FROM (SELECT store_id, sum(amount) AS total FROM s GROUP BY store_id) t
JOIN store st ON t.store_id = st.store_id
LEFT JOIN staff m ON m.staff_id = st.manager_staff_id
"""

BIG_SPENDERS_SQL = """
SELECT p.payment_id, p.customer_id, c.first_name, c.last_name, c.activebool, p.amount
FROM (SELECT DISTINCT * FROM payment) p JOIN renter c ON p.customer_id = c.customer_id
WHERE p.amount > 10.00
"""

CUSTOMER_LIST_SQL = """
SELECT customer_id AS id, first_name || ' ' || last_name AS name,
       struct_extract(address, 'address') AS address,
       struct_extract(address, 'postal_code') AS zip_code,
       struct_extract(address, 'phone') AS phone, struct_extract(address, 'city') AS city,
       struct_extract(address, 'country') AS country,
       CASE WHEN activebool THEN 'active' ELSE '' END AS notes, store_id AS sid
FROM renter
"""

STAFF_LIST_SQL = """
SELECT staff_id AS id, first_name || ' ' || last_name AS name,
       struct_extract(address, 'address') AS address,
       struct_extract(address, 'postal_code') AS zip_code,
       struct_extract(address, 'phone') AS phone, struct_extract(address, 'city') AS city,
       struct_extract(address, 'country') AS country, store_id AS sid
FROM staff
"""

STOCK_STATUS_SQL = """
SELECT i.inventory_id, i.film_id, i.store_id,
       NOT EXISTS (SELECT 1 FROM rental r
                   WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS in_stock
FROM inventory i
"""

COPIES_IN_STOCK_SQL = f"""
SELECT film_id, store_id, count(*) FILTER (WHERE in_stock) AS available,
       count(*) FILTER (WHERE NOT in_stock) AS rented
FROM ({STOCK_STATUS_SQL}) GROUP BY film_id, store_id
"""

CURRENT_HOLDER_SQL = """
SELECT i.inventory_id, h.customer_id FROM inventory i
LEFT JOIN (
  SELECT inventory_id, customer_id FROM (
    SELECT inventory_id, customer_id,
           row_number() OVER (PARTITION BY inventory_id
                              ORDER BY rental_date DESC, rental_id DESC) AS rn
    FROM rental WHERE return_date IS NULL)
  WHERE rn = 1) h ON i.inventory_id = h.inventory_id
"""

CUSTOMER_BALANCE_SQL = """
WITH rr AS (
  SELECT r.customer_id, f.rental_rate, f.rental_duration,
         epoch_us(r.return_date) - epoch_us(r.rental_date)
           - CAST(f.rental_duration AS BIGINT) * 86400000000 AS over_us,
         r.return_date
  FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
                JOIN film f ON i.film_id = f.film_id
  WHERE r.rental_date <= TIMESTAMP '2021-06-30 23:59:59'
), ch AS (
  SELECT customer_id, sum(rental_rate) AS fees,
         sum(CASE WHEN return_date IS NOT NULL AND over_us > 0
                  THEN floor(over_us / 86400000000) ELSE 0 END) AS late
  FROM rr GROUP BY customer_id
), pd AS (
  SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment)
  WHERE payment_date <= TIMESTAMP '2021-06-30 23:59:59' GROUP BY customer_id
)
SELECT c.customer_id,
       CAST(CAST(coalesce(ch.fees, 0) AS DECIMAL(18,2)) + CAST(coalesce(ch.late, 0) AS DECIMAL(18,2))
            - CAST(coalesce(pd.paid, 0) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS balance
FROM renter c LEFT JOIN ch ON c.customer_id = ch.customer_id
              LEFT JOIN pd ON c.customer_id = pd.customer_id
"""

REWARDS_REPORT_SQL = """
SELECT r.* FROM renter r WHERE r.customer_id IN (
  SELECT customer_id FROM (SELECT DISTINCT * FROM payment)
  WHERE CAST(payment_date AS DATE) BETWEEN DATE '2020-07-01' AND DATE '2020-07-31'
  GROUP BY customer_id HAVING count(*) > 5 AND sum(amount) > 15.00)
"""

FACT_TOTAL_TOLERANCE_SQL = _SALES + """
SELECT 'tolerance' AS "check", observed, expected,
       coalesce(abs(observed - expected) <= 0.05 * abs(expected), FALSE) AS passed
FROM (SELECT CAST((SELECT sum(amount) FROM s) AS DECIMAL(28,2)) AS observed,
             CAST((SELECT sum(amount) FROM p) AS DECIMAL(28,2)) AS expected)
"""

# ---------------------------------------------------------------- films

_CAST_NAMES = 'list_sort(list_distinct(list_filter("cast", lambda x: x IS NOT NULL)))'
_NICE = ("list_sort(list_distinct(list_transform(" + _CAST_NAMES + ", lambda n: array_to_string("
         "list_transform(string_split(n, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '))))")

FILM_LIST_SQL = f"""
SELECT film_id AS fid, title, description, category, rental_rate AS price, length, rating,
       array_to_string({_CAST_NAMES}, ', ') AS actors,
       array_to_string({_NICE}, ', ') AS nice_actors
FROM film WHERE len({_CAST_NAMES}) > 0
"""

ACTOR_INFO_SQL = f"""
WITH roles AS (
  SELECT title, category, unnest({_CAST_NAMES}) AS actor FROM film
), cat AS (
  SELECT actor, category, array_to_string(list_sort(list_distinct(list(title))), ', ') AS titles
  FROM roles WHERE category IS NOT NULL GROUP BY actor, category
), info AS (
  SELECT actor, array_to_string(list(category || ': ' || titles ORDER BY category), '; ') AS film_info
  FROM cat GROUP BY actor
)
SELECT a.actor, i.film_info FROM (SELECT DISTINCT actor FROM roles) a
LEFT JOIN info i ON a.actor = i.actor
"""

FILM_CAST_ROWS_SQL = """
SELECT film_id, CAST(pos - 1 AS INTEGER) AS position, "cast"[pos] AS actor
FROM (SELECT film_id, "cast", generate_subscripts("cast", 1) AS pos FROM film)
"""

FILM_FEATURE_ROWS_SQL = """
SELECT film_id, CAST(pos - 1 AS INTEGER) AS position, special_features[pos] AS feature
FROM (SELECT film_id, special_features, generate_subscripts(special_features, 1) AS pos FROM film)
"""

FILM_LANGUAGE_3NF_SQL = """
WITH l AS (
  SELECT name, row_number() OVER (ORDER BY name) AS language_id FROM (
    SELECT language AS name FROM film UNION SELECT original_language FROM film)
  WHERE name IS NOT NULL
)
SELECT f.film_id, l1.language_id, l2.language_id AS original_language_id
FROM film f LEFT JOIN l l1 ON f.language = l1.name LEFT JOIN l l2 ON f.original_language = l2.name
"""

_TERMS = "list_transform(regexp_extract_all(coalesce({c}, ''), '[\\p{{L}}\\p{{N}}]+'), lambda x: lower(x))"

FILM_TEXT_SEARCH_SQL = f"""
SELECT film_id, title FROM film
WHERE list_has_all(list_concat({_TERMS.format(c='title')}, {_TERMS.format(c='description')}),
                   ['must', 'lisk'])
"""

DENORMALIZED_SALES_SQL = _SALES + """
SELECT s.payment_id, s.payment_date, s.amount, s.customer_id, s.film_id, s.store_id,
       f.title, f.rating, f.category,
       struct_extract(st.address, 'city') AS store_city,
       struct_extract(st.address, 'country') AS store_country,
       struct_extract(c.address, 'city') AS customer_city,
       struct_extract(c.address, 'district') AS customer_district,
       struct_extract(c.address, 'country') AS customer_country
FROM s LEFT JOIN film f ON s.film_id = f.film_id
       LEFT JOIN store st ON s.store_id = st.store_id
       LEFT JOIN renter c ON s.customer_id = c.customer_id
"""

# The sales fact of the rental star without its generated key.
SALES_FACT_SQL = _SALES + """
SELECT CAST(strftime(payment_date, '%Y%m%d') AS INTEGER) AS date_key, customer_id AS customer_key,
       film_id AS movie_key, store_id AS store_key, CAST(amount AS DECIMAL(18,2)) AS sales_amount
FROM s
"""

OVERDUE_RENTALS_SQL = """
SELECT rental_id, customer_id, customer_name, phone, title, due_date,
       CAST(floor(epoch(TIMESTAMP '2022-01-01' - due_date) / 86400) AS INTEGER) AS days_overdue
FROM (
  SELECT r.rental_id, r.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
         struct_extract(c.address, 'phone') AS phone, f.title,
         r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)) AS due_date
  FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
  JOIN renter c ON r.customer_id = c.customer_id
  WHERE r.return_date IS NULL OR r.return_date > TIMESTAMP '2022-01-01')
WHERE due_date < TIMESTAMP '2022-01-01'
"""

REVENUE_REPORT_LEVELS_SQL = """
WITH s AS (
  SELECT CAST(year(p.payment_date) AS INTEGER) AS year, CAST(month(p.payment_date) AS INTEGER) AS month,
         struct_extract(st.address, 'country') AS country, f.category, p.amount
  FROM (SELECT DISTINCT * FROM payment) p JOIN rental r ON p.rental_id = r.rental_id
  JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
  JOIN store st ON i.store_id = st.store_id JOIN renter c ON p.customer_id = c.customer_id
)
SELECT 'year,month' AS level, year, month, NULL AS country, NULL AS category, count(*) AS sales,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue FROM s GROUP BY year, month
UNION ALL SELECT 'country,category', NULL, NULL, country, category, count(*), CAST(sum(amount) AS DECIMAL(28,2))
FROM s GROUP BY country, category
UNION ALL SELECT 'category', NULL, NULL, NULL, category, count(*), CAST(sum(amount) AS DECIMAL(28,2)) FROM s GROUP BY category
UNION ALL SELECT '', NULL, NULL, NULL, NULL, count(*), CAST(sum(amount) AS DECIMAL(28,2)) FROM s
"""
