"""Refreshes publish whole datasets, replace them on rerun, and agree with what they return."""

import pytest
from tenantscope.plans import full_run, refresh
from tenantscope.plans.publishing import Publisher
from tenantscope.sources.tables import load_portfolio


def test_audit_counts(spark, data_root, tmp_path):
    p = load_portfolio(spark, f"{data_root}/odd")
    rows = {r.check_name: r.violations for r in
            refresh.portfolio_quality_audit(p, Publisher(spark, str(tmp_path / "audit"))).collect()}
    assert len(rows) == 16
    assert rows["dq_duplicate_residents"] > 0 and rows["dq_orphan_enrollments"] > 0
    assert rows["dq_nulls_residents"] > 0


def test_full_run_is_rerunnable(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    out = str(tmp_path / "run")
    first = sorted(tuple(r) for r in full_run.full_analysis_run(spark, data_dir, out).collect())
    again = sorted(tuple(r) for r in full_run.full_analysis_run(spark, data_dir, out).collect())
    assert first == again
    names = {r[0] for r in first}
    assert {"portfolio_quality_audit", "executive_summary", "cohort_retention", "churn_by_city",
            "findings_brief", "survival_curve"} <= names


def contents(spark, root):
    """All datasets below a run's folder, history and ledger left out."""
    import os
    found = {}
    for folder, _, files in os.walk(root):
        place = os.path.relpath(folder, root)
        if any(f.endswith(".parquet") for f in files) and not any(part.startswith("_") for part in place.split(os.sep)) and not place.startswith("runs"):
            found[place] = sorted(map(str, spark.read.parquet(folder).collect()))
    return found


def test_full_run_for_another_date_and_back(spark, data_root, tmp_path):
    """Each run leaves its own date's datasets, also where an earlier run had the same date."""
    data_dir = f"{data_root}/sf0.001"
    shared, fresh = str(tmp_path / "shared"), str(tmp_path / "fresh")
    full_run.full_analysis_run(spark, data_dir, fresh, "2025-01-31")
    expected = contents(spark, fresh)
    for as_of in ("2025-01-31", "2024-06-30", "2025-01-31"):
        full_run.full_analysis_run(spark, data_dir, shared, as_of)
    assert contents(spark, shared) == expected


def test_full_run_resumes_after_a_stop(spark, data_root, tmp_path, monkeypatch):
    data_dir, out = f"{data_root}/sf0.001", str(tmp_path / "run")

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "churn_investigation_refresh", stop)
        with pytest.raises(RuntimeError):
            full_run.full_analysis_run(spark, data_dir, out)
    before = spark.read.parquet(f"{out}/cohorts/cohort_retention").inputFiles()
    full_run.full_analysis_run(spark, data_dir, out)
    assert spark.read.parquet(f"{out}/cohorts/cohort_retention").inputFiles() == before
    assert "churn/churn_by_city" in contents(spark, out)


def test_audit_counts_equal_each_check(spark, data_root, tmp_path):
    from tenantscope.operators import quality
    p = load_portfolio(spark, f"{data_root}/odd")
    audit = dict(refresh.portfolio_quality_audit(p, Publisher(spark, str(tmp_path / "a"))).collect())
    nulls = quality.dq_nulls_enrollments(p).first()
    assert audit["dq_nulls_enrollments"] == sum(v for k, v in nulls.asDict().items() if k.startswith("null_"))
    assert audit["dq_duplicate_enrollments"] == quality.dq_duplicate_enrollments(p).count()
    orphans = quality.dq_orphan_residents(p).agg({"residents_missing_property": "sum"}).first()[0]
    assert audit["dq_orphan_residents"] == orphans
    assert audit["dq_fee_range"] == quality.dq_fee_range(p).first()[0]
    assert audit["dq_future_lease_ends"] == quality.dq_future_lease_ends(p).first()[0]


def test_audit_publishes_the_same_rows_as_each_check(spark, data_root, tmp_path):
    """The audit's one-pass table checks publish exactly what each standalone check returns."""
    from tenantscope.operators import quality
    p = load_portfolio(spark, f"{data_root}/odd")
    root = str(tmp_path / "audit")
    refresh.portfolio_quality_audit(p, Publisher(spark, root)).collect()
    for name in ("dq_nulls_residents", "dq_nulls_enrollments", "dq_lease_dates", "dq_move_out_dates",
                 "dq_activation_dates", "dq_cancellation_dates", "dq_rent_range", "dq_fee_range",
                 "dq_future_lease_ends", "dq_same_day_cancellations"):
        published = spark.read.parquet(f"{root}/{name}")
        alone = getattr(quality, name)(p)
        assert published.columns == alone.columns, name
        assert published.collect() == alone.collect(), name


def test_row_checks_read_each_table_once(spark, data_root):
    from tenantscope.operators import quality
    p = load_portfolio(spark, f"{data_root}/sf0.001")
    plan = quality.lease_row_checks(p)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
