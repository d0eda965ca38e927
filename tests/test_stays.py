"""Lodging reports against SQL over the same tables, and by hand."""

import datetime as dt

import pytest

from gantry.plans import stays
from gantry.tables import read_table
from tests.helpers import duck_rows, same_multiset, spark_rows

RESULTS = {
    stays.monthly_lodging_report: stays.MONTHLY_LODGING_REPORT_SQL,
    stays.hotel_reporting_runs: stays.HOTEL_REPORTING_RUNS_SQL,
}


@pytest.mark.parametrize("job", RESULTS, ids=lambda job: job.__name__)
def test_job_equals_sql(spark, data_dir, job):
    found = spark_rows(job(spark, data_dir))
    assert found and same_multiset(found, duck_rows(data_dir, RESULTS[job]))


def test_reports_share_the_layout_of_the_prepared_table(spark, data_dir):
    name = stays.prepare_stays(read_table(spark, data_dir, "lodging_stays"), read_table(spark, data_dir, "residents"))
    table = spark.table(name)
    per_guest = table.groupBy("id_number").sum("stays")
    returning = table.alias("a").hint("merge").join(table.alias("b"), "id_number").select("id_number", "a.month", "b.hotel_code")
    for report in (per_guest, returning):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan and "Exchange" not in plan, plan
    assert per_guest.selectExpr("sum(`sum(stays)`)").first()[0] == read_table(spark, data_dir, "lodging_stays").count()


def test_runs_end_after_more_than_the_longest_gap():
    start = dt.datetime(2024, 5, 1)
    hours = [0, 24, 48.5, 48.5, 100]
    rows = [{"check_in": start + dt.timedelta(hours=h), "stays": 2} for h in hours]
    found = list(stays.runs_without_gap(dt.timedelta(hours=24))(iter(rows)))
    assert [(r["run"], r["stays"], (r["last_check_in"] - r["first_check_in"]).days) for r in found] == [(1, 4, 1), (2, 4, 0), (3, 2, 0)]
    assert [r["next_check_in"] for r in found] == [rows[2]["check_in"], rows[4]["check_in"], None]
    assert not list(stays.runs_without_gap(dt.timedelta(hours=24))(iter([])))
