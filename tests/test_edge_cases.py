"""Hand-worked edge cases: month boundaries, NULL keys, empty inputs, rounding."""

from tenantscope.functions.expressions import month_diff, pct, round_half_away
from tenantscope.operators import cohorts, quality
from tests.portfolio_builder import enr, lease, portfolio, prop
from pyspark.sql import functions as F


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_month_diff_counts_calendar_boundaries(spark):
    df = spark.createDataFrame([("2023-01-31", "2023-02-01"), ("2023-01-01", "2023-01-31"),
                                ("2022-12-15", "2024-01-01")], "a string, b string")
    got = [r[0] for r in df.select(month_diff(F.to_date("a"), F.to_date("b"))).collect()]
    assert got == [1, 0, 13]


def test_rounding_scales_before_rounding(spark):
    df = spark.createDataFrame([(23, 80), (9, 2000), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"))).collect()]
    assert got == [28.7, 0.5, None]
    neg = spark.range(1).select(round_half_away(F.lit(-5.5), 0)).first()[0]
    assert neg == -6.0


def test_cohort_retention_boundaries(spark):
    p = portfolio(spark, [prop("P001")], [
        lease("R1", start="2023-01-31", out="2023-02-01"),
        lease("R2", start="2023-01-01", out="2023-01-31"),
        lease("R3", start="2024-12-15"),
        lease("R4", start="2025-01-02"),
        lease("R5", start=None),
    ])
    rows = {r["cohort"]: r for r in cohorts.cohort_retention(p).collect()}
    assert set(rows) == {"2023-01", "2024-12"}
    assert rows["2023-01"]["cohort_size"] == 2
    assert rows["2023-01"]["retention_m1"] == 50.0   # R1 is retained at month 1, R2 is not
    assert rows["2024-12"]["retention_m12"] == 100.0  # no censoring: an active lease is retained


def test_survival_curve_day_boundaries(spark):
    p = portfolio(spark, [prop("P001")], [
        lease("R1", start="2023-01-01", out="2023-01-31"),
        lease("R2", start="2023-01-01", out="2023-01-01"),
        lease("R3", start="2024-01-31"), lease("R4", start="2024-02-01"), lease("R5", start="2024-02-02"),
    ])
    rows = cohorts.survival_curve(p).collect()
    assert [r["days_since_lease_start"] for r in rows] == list(range(0, 361, 30))
    assert rows[0]["total_residents"] == 4   # 2024-02-02 is less than 365 days before as_of
    assert rows[0]["still_active"] == 3      # moving out on the start day is not active at 0
    assert rows[1]["still_active"] == 2      # 30 days is not more than 30


def test_cohort_churn_keeps_only_mature_cohorts(spark):
    p = portfolio(spark, [prop("P001")], [lease("R1", start="2024-01-31"), lease("R2", start="2024-02-01")])
    assert [r["cohort"] for r in cohorts.cohort_churn(p).collect()] == ["2024-01"]


def test_null_keys_form_one_duplicate_group(spark):
    p = portfolio(spark, [prop(None), prop(None), prop("P001")])
    rows = quality.dq_duplicate_properties(p).collect()
    assert [(r[0], r[1]) for r in rows] == [(None, 2)]


def test_range_checks(spark):
    p = portfolio(spark, [prop("P001")],
                  [lease(f"R{i}", rent=r) for i, r in enumerate([0, 1, 10000, 10001, None])],
                  [enr(f"E{i}", "R1", fee=f) for i, f in enumerate([-1, 0, 1000, 1001, None])])
    assert one(quality.dq_rent_range(p))[0] == 2
    assert one(quality.dq_fee_range(p))[0] == 2


def test_date_order_checks_allow_the_same_day(spark):
    p = portfolio(spark, [prop("P001")],
                  [lease("R1", start="2023-01-01", end="2023-01-01", out="2023-01-01")],
                  [enr("E1", "R1", ac=None, ca="2023-02-01"), enr("E2", "R1", ac="2023-01-05", ca="2023-01-05")])
    assert one(quality.dq_lease_dates(p))[0] == 0
    assert one(quality.dq_move_out_dates(p))[0] == 0
    assert one(quality.dq_cancellation_dates(p))[0] == 0
    assert one(quality.dq_same_day_cancellations(p))[0] == 1


def test_category_variants(spark):
    p = portfolio(spark, [prop("P001", city="Arlington"), prop("P002", city=" arlington"),
                          prop("P003", city="ARLINGTON"), prop("P004", city="Washington")],
                  [], [enr("E1", "R1", "air_filter"), enr("E2", "R1", "Air Filter"), enr("E3", "R1", "air_filter")])
    rows = {(r["column_name"], r["normal_value"]): (r["spellings"], r["row_count"])
            for r in quality.dq_category_variants(p).collect()}
    assert rows == {("city", "arlington"): (3, 3), ("benefit_type", "air_filter"): (2, 3)}


def test_kaplan_meier_product_limit(spark):
    # Four leases: events at days 10 and 20, censored at as_of for the others.
    p = portfolio(spark, [prop("P001")], [
        lease("R1", start="2025-01-01", out="2025-01-11"),
        lease("R2", start="2025-01-01", out="2025-01-21"),
        lease("R3", start="2025-01-01"), lease("R4", start="2025-01-01", out="2025-03-01"),
    ])
    rows = [tuple(r) for r in cohorts.kaplan_meier_survival(p).collect()]
    assert rows == [(10, 4, 1, 0.75), (20, 3, 1, 0.5)]


def test_mrr_bridge_closes_on_monthly_mrr(spark, data_root):
    from tenantscope.operators import timeline
    from tenantscope.sources.tables import load_portfolio
    p = load_portfolio(spark, f"{data_root}/odd")
    bridge = timeline.monthly_mrr_bridge(p).collect()
    level = {r.year_month: r.mrr for r in timeline.monthly_mrr(p).collect()}
    assert [r.closing_mrr for r in bridge] == [level[r.year_month] for r in bridge]
    for before, after in zip(bridge, bridge[1:]):
        assert after.opening_mrr == before.closing_mrr
    for r in bridge:
        assert r.closing_mrr == r.opening_mrr + r.new_mrr - r.cancelled_mrr - r.moved_out_mrr


def test_mrr_bridge_attributes_each_end(spark):
    from tenantscope.operators import timeline
    p = portfolio(spark, [prop("P001")], [
        lease("R1", start="2022-01-01", out="2022-09-15"),
        lease("R2", start="2022-08-10", out="2022-10-20"),
        lease("R3", start="2022-08-10"),
    ], [
        enr("E1", "R1", ac="2022-03-01", fee=10),                    # open before July; moves out in September
        enr("E2", "R2", ac="2022-08-12", ca="2022-10-05", fee=20),   # cancels in the month of the move-out
        enr("E3", "R3", ac="2022-08-20", ca="2022-08-25", fee=40),   # never billed at a month end
        enr("E4", "R3", ac="2022-09-02", ca="2022-11-01", fee=5),
    ])
    got = {r.year_month: tuple(r)[1:] for r in timeline.monthly_mrr_bridge(p, as_of="2022-12-31").collect()}
    assert got["2022-07"] == (10, 0, 0, 0, 10)
    assert got["2022-08"] == (10, 20, 0, 0, 30)
    assert got["2022-09"] == (30, 5, 0, 10, 25)
    assert got["2022-10"] == (25, 0, 20, 0, 5)
    assert got["2022-11"] == (5, 0, 5, 0, 0)
