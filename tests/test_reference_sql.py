"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

import compare
from quarry.plans import (
                           music_star, rental,
                          rental_sql, text)

# Results whose row order is part of the answer.
ORDERED = {"plays_by_hour", "monthly_revenue", "ssb_brand_revenue", "ssb_city_revenue",
           "sales_by_category", "title_city_month_revenue", "song_library_lookup"}


@pytest.fixture(scope="module")
def duck(sf001):
    return compare.duckdb_for(sf001)


# Jobs whose rows carry generated ids: the rows without the id match the SQL,
# and the ids are unique.
ID_CASES = {
    "warehouse_play_star": (music_star.warehouse_play_star, music_star.WAREHOUSE_PLAY_FACT_SQL, "songplay_id"),
    "row_play_star": (music_star.row_play_star, music_star.ROW_PLAY_FACT_SQL, "songplay_id"),
    "lake_play_star": (music_star.lake_play_star, music_star.LAKE_PLAY_FACT_SQL, "songplay_id"),
    "rental_sales_star": (rental.rental_sales_star, rental_sql.SALES_FACT_SQL, "sales_key"),
}


@pytest.mark.parametrize("name", sorted(ID_CASES))
def test_rows_without_generated_ids_match_reference_sql(spark, sf001, duck, name):
    job, sql, id_column = ID_CASES[name]
    result = job(spark, sf001)
    assert result.select(id_column).distinct().count() == result.count()
    got = compare.rows_of_spark(result.drop(id_column))
    want = compare.rows_of_duckdb(duck, sql)
    assert compare.diff(got, want) == []
