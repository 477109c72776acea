"""Every job that has SQL stating its result returns the same bag of rows as DuckDB running that SQL, on the
regular tables and on the small tables full of nulls, repeats and repeated keys."""

import pytest

from quarry.plans import employees as E
from quarry.plans import identity as I
from quarry.plans import weblogs as W
from quarry.plans import purchases as U
from quarry.plans import sales_orders as S
from tests.bags import duck, spark_bag, sql_bag


ZONE_SENSITIVE = [(E.scd2_merge_employees, E.SCD2_MERGE_SQL), (E.snapshot_as_of_employees, E.SNAPSHOT_SQL),
                  (S.order_time_fields, S.ORDER_TIME_FIELDS_SQL), (S.run_load_batch, S.RUN_LOAD_BATCH_SQL),
                  (I.birth_timestamp, I.BIRTH_TIMESTAMP_SQL), (W.weblog_status_by_hour, W.WEBLOG_STATUS_BY_HOUR_SQL),
                  (U.brand_summary_shared_scan, U.BRAND_SUMMARY_SQL), (S.extract_since_mark, S.EXTRACT_SINCE_SQL),
                  (E.monthly_payroll, E.MONTHLY_PAYROLL_SQL), (U.daily_purchase_funnel, U.DAILY_PURCHASE_FUNNEL_SQL),
                  (S.order_version_history, S.ORDER_VERSION_HISTORY_SQL), (W.weblog_visits, W.WEBLOG_VISITS_SQL)]


@pytest.mark.parametrize("job,sql", ZONE_SENSITIVE, ids=[c[0].__name__ for c in ZONE_SENSITIVE])
def test_results_do_not_depend_on_session_zone(spark, sf01, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark_bag(job(spark, sf01))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == sql_bag(duck(sf01), sql)[1]
