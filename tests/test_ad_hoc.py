"""Test that ad hoc SQL can read the raw tables without leaking its config into the caller's session."""

from datetime import date

from lakemart.plans.ad_hoc import ad_hoc_query
from tests.support import collect_sorted_rows


def test_query_reads_raw_tables_for_business_date(spark, source):
    source.add(
        "ride_orders",
        [{"order_id": 1, "dt": dt} for dt in ("2020-01-05", "2020-01-06", "his")],
    )
    sql = "SELECT nvl(dt, 'total'), count(1) FROM Ride_Orders WHERE dt IN (:day, 'his') GROUP BY dt WITH ROLLUP"
    counts_df = ad_hoc_query(spark, source.dir, sql, date(2020, 1, 6))
    assert collect_sorted_rows(counts_df) == [
        ("2020-01-06", 1),
        ("his", 1),
        ("total", 2),
    ]
    assert not spark.catalog.tableExists("ride_orders")


def test_query_uses_lenient_hive_semantics_without_changing_session_config(
    spark, source
):
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    sql = "SELECT 1 / 0, cast('5%' AS int), unix_timestamp('junk'), unix_timestamp('1970-01-01 00:01:00.0')"
    assert collect_sorted_rows(ad_hoc_query(spark, source.dir, sql)) == [
        (None, None, None, 60)
    ]
    assert spark.conf.get("spark.sql.session.timeZone") == original_time_zone
    assert (
        spark.getActiveSession().conf.get("spark.sql.session.timeZone")
        == original_time_zone
    )
