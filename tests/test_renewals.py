"""The rent roll over a few invented leases and renewals, written as files since it goes by row order."""

import datetime as dt

from tenantscope import jobs
from tests.portfolio_builder import enr, lease, prop, write_tables


def test_rent_roll(spark, tmp_path):
    leases = [lease("R1", rent=100), lease("R1", rent=110), lease("R2", out="2024-03-01"), lease("R3", rent=300), lease("R4", out="2025-06-01", rent=400)]
    # renewal 2 is corrected by its second row; renewal 3 has not begun yet
    renewals = [(1, "R1", "2023-12-01", "2024-01-02", "2025-01-01", 120), (2, "R1", "2024-12-01", "2025-01-02", "2026-01-01", 130),
                (2, "R1", "2024-12-01", "2025-01-02", "2026-01-01", 135), (3, "R3", "2025-01-20", "2025-03-01", "2026-03-01", 330)]
    enrollments = [enr("E1", "R1", ac="2023-01-06")]
    write_tables(spark, tmp_path, rental_properties=[prop("P001")], resident_leases=leases, benefit_enrollments=enrollments, lease_renewals=renewals)
    result = {r.resident_id: tuple(r)[2:] for r in jobs.rent_roll(spark, str(tmp_path)).collect()}
    assert result["R1"] == (dt.date(2026, 1, 1), 135, False, 15)
    assert result["R3"][:3] == (dt.date(2024, 1, 1), 300, True) and result["R4"][:3] == (dt.date(2024, 1, 1), 400, True)
    assert set(result) == {"R1", "R3", "R4"}


def test_rent_response_never_rises_with_the_increase(spark, tmp_path):
    """Invented terms: per increase, how many were renewed again out of how many."""
    outcomes = {0: (2, 4), 2: (3, 4), 5: (1, 2), 45: (0, 1)}
    leases, renewals = [lease("R-none")], []
    for increase, (again, terms) in outcomes.items():
        for i in range(terms):
            resident = f"R{increase}-{i}"
            leases.append(lease(resident, start="2022-08-01", end="2023-07-31", rent=1000))
            renewals.append((len(renewals), resident, "2023-07-01", "2023-08-01", "2024-01-31", 1000 + 10 * increase))
            if i < again:   # its own end is still to come, so it is no outcome itself
                renewals.append((len(renewals), resident, "2024-01-01", "2024-02-01", "2025-01-31", 1500))
    renewals += renewals[:1] + [(999, None, "2023-07-01", "2023-08-01", "2024-01-31", 1000), (998, "R-none", None, None, None, None)]
    folder = write_tables(spark, tmp_path / "t", rental_properties=[prop("P001")], resident_leases=leases,
                          benefit_enrollments=[], lease_renewals=renewals)
    got = [tuple(r) for r in jobs.renewal_rent_response(spark, folder).collect()]
    # 0% and 2% pool to 5 of 8, as the raw rate would rise between them.
    assert got == [(0, 4, 2, 50.0, 62.5), (2, 4, 3, 75.0, 62.5), (5, 2, 1, 50.0, 50.0), (30, 1, 0, 0.0, 0.0)]
    assert jobs.renewal_rent_response(spark, folder, as_of="2023-01-31").collect() == []
