"""Physical plans stay JVM-side, prune columns, push filters and avoid pair blow-ups."""

import pytest

from tenantscope import jobs
from tenantscope.sources.tables import load_portfolio
from tests.portfolio_builder import enr, lease, prop, write_tables

NO_PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
NO_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")
LAZY = [n for n in ("churn_by_city", "churn_top_properties", "churn_by_activation_speed",
                    "churn_by_benefit_count", "churn_by_activation_status", "mrr", "mrr_by_benefit",
                    "activation_rate", "benefits_per_resident", "executive_summary", "cohort_retention",
                    "cohort_retention_matrix", "survival_curve", "kaplan_meier_survival",
                    "monthly_active_units", "monthly_mrr", "monthly_churn_rate", "dq_orphan_enrollments",
                    "dq_missing_activation_by_property", "property_scorecard", "resident_facts",
                    "benefit_co_enrollment", "retention_impact", "findings_brief", "enrollment_timing",
                    "mrr_at_lease_end", "market_summary", "monthly_mrr_bridge")]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_python_and_no_pair_products(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(op in text for op in NO_PYTHON), name
    assert not any(op in text for op in NO_PAIRS), name


def test_scan_reads_only_used_columns_and_pushes_filters(spark, data_root):
    text = plan(jobs.mrr(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<resident_id:string,move_out_date:date>" in text
    assert "IsNull(move_out_date)" in text


def test_cohort_retention_is_one_aggregate_without_join(spark, data_root):
    text = plan(jobs.cohort_retention(spark, f"{data_root}/sf0.001"))
    assert "Join" not in text
    assert "LessThan(lease_start_date" in text


def test_executive_summary_broadcasts_only_single_rows(spark, data_root):
    df = jobs.executive_summary(spark, f"{data_root}/sf0.001")
    assert df.count() == 1
    assert "CartesianProduct" not in plan(df)


def test_executive_summary_reads_each_table_once(spark, data_root):
    text = plan(jobs.executive_summary(spark, f"{data_root}/sf0.001")).split("Initial Plan")[0]
    assert text.count("FileScan") == 2


def test_benefit_ends_read_only_the_move_out_of_leases(spark, data_root):
    text = plan(jobs.benefit_end_causes(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<resident_id:string,move_out_date:date" in text
    assert "rent_amount" not in text


def made_portfolio(spark, folder):
    """A few leases and enrollments as Parquet tables; all rows are invented."""
    return load_portfolio(spark, write_tables(
        spark, folder, rental_properties=[prop("P001", city="Alexandria"), prop("P002"), prop("P017")],
        resident_leases=[lease("R1"), lease("R1", "P002"), lease("R1", out="2023-09-01"), lease("R2", "P017"), lease("R3", None), lease(None), lease(None, "P002")],
        benefit_enrollments=[enr("E1", "R1", ac="2023-01-06"), enr("E2", "R1", "parking", ac="2023-03-06"), enr(None, "R2", ac="2023-01-30", fee=None),
                             enr("E3", "R2"), enr("E4", "R9", ac="2023-01-06"), enr("E5", None, ac="2023-01-06")]))
