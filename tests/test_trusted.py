"""Headline figures on trusted tables do not move with repeated rows or the spelling of a city.  All rows are invented."""

from tenantscope import jobs
from tests.portfolio_builder import enr, lease, prop, write_tables


def figures(spark, folder, *, faulty):
    cities = (" alexandria\t", "ARLINGTON") if faulty else ("Alexandria", "Arlington")
    again = 2 if faulty else 1
    write_tables(spark, folder, rental_properties=[prop("P001", city=cities[0])] * again + [prop("P002", city=cities[1])],
                 resident_leases=[lease("R1")] * again + [lease("R2", "P002"), lease("R3", out="2023-09-01"), lease("R4", "P002", rent=99999)],
                 benefit_enrollments=[enr("E1", "R1", ac="2023-01-06")] * again + [enr("E2", "R3")])
    rows = jobs.trusted_headline_figures(spark, str(folder)).collect()
    assert len(rows) == 14
    return {r.figure: (r.raw_value, r.trusted_value) for r in rows}


def test_faults_move_raw_figures_only(spark, tmp_path):
    clean, faulty = (figures(spark, tmp_path / str(f), faulty=f) for f in (False, True))
    assert {k: v[1] for k, v in clean.items()} == {k: v[1] for k, v in faulty.items()}
    assert clean["active_units"] == (3, 2) and faulty["active_units"] == (4, 2)
    assert faulty["monthly_recurring_revenue"] == (60, 15)
    assert faulty["alexandria_churn_pct"] == (None, 50.0)
