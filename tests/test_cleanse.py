"""Trusted tables against a row-by-row Python reading of the same files."""

from pathlib import Path

import pandas as pd
import pytest

from tenantscope import jobs
from tenantscope.operators import cleanse
from tenantscope.session import checkpoint_root
from tenantscope.sources.tables import load_portfolio
from tests.portfolio_builder import enr, lease, prop, write_tables


def _latest(df: pd.DataFrame, key: str) -> pd.DataFrame:
    keyed = df[df[key].notna()]
    return keyed.groupby(key, sort=False).tail(1).set_index(key)


def test_lease_cleanse_matches_python(spark, data_root):
    data_dir = f"{data_root}/odd"
    leases = pd.read_parquet(f"{data_dir}/resident_leases.parquet")
    props = pd.read_parquet(f"{data_dir}/rental_properties.parquet")
    known = set(props["property_id"].dropna())
    expected = {}
    for rid, r in _latest(leases, "resident_id").iterrows():
        bad = (pd.isna(r.property_id) or r.property_id not in known or pd.isna(r.lease_start_date)
               or pd.isna(r.lease_end_date) or r.lease_end_date < r.lease_start_date
               or (pd.notna(r.move_out_date) and r.move_out_date < r.lease_start_date)
               or pd.isna(r.rent_amount) or r.rent_amount <= 0 or r.rent_amount > 10000)
        if not bad:
            expected[rid] = (r.property_id, r.lease_start_date, r.rent_amount,
                             None if pd.isna(r.move_out_date) else r.move_out_date)
    p = load_portfolio(spark, data_dir)
    clean, quarantine = cleanse.lease_cleanse(p.leases, p.properties)
    got = {r.resident_id: (r.property_id, r.lease_start_date, r.rent_amount, r.move_out_date)
           for r in clean.collect()}
    assert got == expected
    rules = {r.failed_rule for r in quarantine.select("failed_rule").distinct().collect()}
    assert "resident_id_null" in rules and "property_unknown" in rules
    assert quarantine.where("failed_rule = 'resident_id_null'").count() == int(leases.resident_id.isna().sum())


def test_enrollment_cleanse_matches_python(spark, data_root):
    data_dir = f"{data_root}/odd"
    enr = pd.read_parquet(f"{data_dir}/benefit_enrollments.parquet")
    leases = pd.read_parquet(f"{data_dir}/resident_leases.parquet")
    known = set(leases["resident_id"].dropna())
    expected = {}
    for eid, r in _latest(enr, "enrollment_id").iterrows():
        bad = (pd.isna(r.resident_id) or pd.isna(r.benefit_type) or pd.isna(r.enrollment_date)
               or pd.isna(r.monthly_fee) or r.resident_id not in known
               or (pd.notna(r.activation_date) and r.activation_date < r.enrollment_date)
               or (pd.notna(r.cancellation_date) and pd.notna(r.activation_date)
                   and r.cancellation_date < r.activation_date)
               or r.monthly_fee < 0 or r.monthly_fee > 1000)
        if not bad:
            expected[eid] = (r.resident_id, r.benefit_type.strip().lower().replace(" ", "_"), int(r.monthly_fee))
    p = load_portfolio(spark, data_dir)
    clean, _ = cleanse.enrollment_cleanse(p.enrollments, p.leases)
    got = {r.enrollment_id: (r.resident_id, r.benefit_type, r.monthly_fee) for r in clean.collect()}
    assert got == expected


@pytest.mark.parametrize("name", ["lease_cleanse", "enrollment_cleanse"])
def test_checked_rows_are_kept_small(spark, tmp_path, name):
    """Checked rows are kept as Parquet, not as a checkpoint, and only quarantined ones with their place.  All rows are invented."""
    data_dir = write_tables(spark, tmp_path, rental_properties=[prop("P001")], resident_leases=[lease("R1"), lease("R2", rent=-1), lease("R1", rent=1900)],
                            benefit_enrollments=[enr("E1", "R1"), enr("E2", "R9"), enr("E1", "R1", fee=20)])
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.rglob("rdd-*")), set(folder.glob(f"{name}/*"))
    clean = getattr(jobs, name)(spark, data_dir).collect()
    assert [tuple(row)[-1] for row in clean] == [1900 if name == "lease_cleanse" else 20]
    assert set(folder.rglob("rdd-*")) == before[0]
    (out,) = set(folder.glob(f"{name}/*")) - before[1]
    assert spark.read.parquet(f"{out}/checked").selectExpr("failed_rule is null as passed", "_pos is null as placeless").distinct().where("passed <> placeless").isEmpty()
    quarantined = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(row.source_row, row.source_file.endswith(".parquet")) for row in quarantined] == [(1, True)]


def test_place_is_carried_once(spark, data_root):
    """A row's place in its table holds a file's whole path."""
    leases = load_portfolio(spark, f"{data_root}/sf0.001").leases
    plan = cleanse.latest_per_key(leases, "resident_id", leases.columns)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max(" in plan and "max_by" not in plan


def test_no_path_is_sorted_with_a_row(spark, tmp_path):
    """Rows are compared by a number for their place; only results name the file.  All rows are invented."""
    p = load_portfolio(spark, write_tables(spark, tmp_path, rental_properties=[prop("P001")], resident_leases=[lease("R1")], benefit_enrollments=[enr("E1", "R1")]))
    for checked in (cleanse.check_enrollments(p.enrollments, p.leases), cleanse.check_leases(p.leases, p.properties)):
        plan = checked._jdf.queryExecution().executedPlan().toString()
        assert "partial_max(struct(_place" in plan and "partial_max(struct(_pos" not in plan
