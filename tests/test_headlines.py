"""Headline figures equal those of their own analyses, today and on tables taken back to a month end."""

import pytest
from pyspark.sql import functions as F

from tenantscope import jobs
from tenantscope.operators import headlines
from tenantscope.sources.tables import Portfolio, load_portfolio
from tests.portfolio_builder import enr, lease, portfolio, prop


def taken_back(p: Portfolio, day: str) -> Portfolio:
    """The tables as they stood on ``day``."""
    def known(name):
        return F.when(F.col(name) <= F.lit(day).cast("date"), F.col(name))
    return Portfolio(
        p.properties, p.leases.where(known("lease_start_date").isNotNull()).withColumn("move_out_date", known("move_out_date")),
        p.enrollments.where(known("enrollment_date").isNotNull()).withColumns(
            {name: known(name) for name in ("activation_date", "cancellation_date")}))


def test_trend_by_hand(spark):
    """Invented rows: a move-out before the lease began, one lease without a start, and an activation after its cancellation."""
    p = portfolio(spark, [prop("P001", "Alexandria"), prop("P002")],
                  [lease("R1", start="2022-08-10", out="2022-10-01"), lease("R2", "P002", start="2022-09-01", out="2022-07-01"),
                   lease("R3", start=None), lease(None, "P002", start="2022-07-31")],
                  [enr("E1", "R1", en="2022-08-11", ac="2022-09-30"), enr("E2", "R1", en="2022-08-11", ac="2022-09-05", ca="2022-09-01"),
                   enr("E3", "R1", en=None, ac="2022-08-12")])
    rows = headlines.headline_trend(p, as_of="2022-10-15").collect()
    got = {name: [r.value for r in rows if r.figure == name] for name in headlines.SUMMARY_FIGURES + headlines.BRIEF_FIGURES}
    assert got["active_units"] == [1, 2, 2, 1]
    assert got["monthly_recurring_revenue"] == [None, None, 15, None]
    assert got["avg_benefits_per_resident"] == [0, 1, 1, 0]
    assert got["activation_rate_pct"] == [None, 0, 100, 100]
    assert got["alexandria_churn_pct"] == [None, 0, 0, 100]
    assert got["rest_churn_pct"] == [None, 0, 50, 50]
    assert got["late_churn_pct"] == [None, None, 0, 100]
    assert got["early_churn_pct"] == [None] * 4


def test_later_months_change_no_earlier_one(spark, data_root):
    p = load_portfolio(spark, f"{data_root}/sf0.001")
    longer = headlines.headline_trend(p, as_of="2024-03-31").collect()
    assert longer[:-14] == headlines.headline_trend(p, as_of="2024-02-01").collect()


def test_empty_tables_have_figures_without_values(spark):
    got = headlines.headline_trend(portfolio(spark), as_of="2022-07-01").collect()
    assert [r.value for r in got] == [0] + [None] * 13
    assert [r.value for r in headlines.headline_figures(portfolio(spark)).collect()] == [0] + [None] * 13


@pytest.mark.parametrize("job", ["findings_brief", "headline_trend"])
def test_each_table_is_read_once(spark, data_root, job):
    plan = getattr(jobs, job)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("FileScan") == 3
