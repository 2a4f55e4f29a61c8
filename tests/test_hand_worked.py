"""Small portfolios worked out by hand: columns, rows and their order.  All rows are invented."""

import pytest

from tenantscope.operators import quality
from tests.portfolio_builder import enr, lease, portfolio, prop


@pytest.fixture(scope="module")
def p(spark):
    """R1 stays, R2 and R3 left, R4 stays in Alexandria without benefits; P017 captures no activations."""
    return portfolio(
        spark,
        [prop("P001"), prop("P002", city="Alexandria"), prop("P017")],
        [lease("R1"), lease("R2", out="2023-05-10", rent=1800), lease("R3", "P002", out="2023-08-01", rent=1500),
         lease("R4", "P002", rent=1700), lease("R5", "P017")],
        [enr("E1", "R1", ac="2023-01-08"), enr("E2", "R1", "air_filter", ac="2023-02-20", fee=12),
         enr("E3", "R2", ac="2023-03-01", ca="2023-05-10"), enr("E4", "R3"), enr("E5", "R5"), enr("E6", "R5", "pest_control", fee=8)])


def test_null_counts(spark):
    """Each table has one full row, and one whose every value is NULL but the first."""
    p = portfolio(spark, [prop("P1"), ("P2", None, None, None, None, None, None)], [lease("R1"), ("R2", None, None, None, None, None)],
                  [enr("E1", "R1"), ("E2", None, None, None, None, None, None)])
    for analysis, name, columns in (
            (quality.dq_nulls_properties, "properties", "property_id property_name city unit_count onboarding_date property_manager"),
            (quality.dq_nulls_residents, "residents", "resident_id property_id lease_start_date lease_end_date rent_amount"),
            (quality.dq_nulls_enrollments, "benefit_enrollments", "enrollment_id resident_id benefit_type enrollment_date monthly_fee")):
        result = analysis(p)
        assert result.columns == ["table_name", *(f"null_{c}" for c in columns.split())]
        assert [tuple(r) for r in result.collect()] == [(name, 0, *[1] * (len(columns.split()) - 1))]
