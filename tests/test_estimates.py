"""Approximate and sampled queries stay within their stated error bounds."""

import math

import pytest

from tenantscope import jobs
from tenantscope.operators import approx
from tenantscope.sources.tables import load_portfolio
from tests.oracle_support import duck


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_residents_within_five_percent(spark, sf):
    exact = dict(duck(sf).execute(approx.EXACT_DISTINCT_RESIDENTS_BY_BENEFIT_SQL).fetchall())
    got = {r[0]: r[1] for r in jobs.approx_distinct_residents_by_benefit(spark, sf).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v + (0 if v else 0.0), k


def _rank_ok(values, q, x):
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == x]
    return any(abs(i - q * n) <= 0.01 * n + 1 for i in positions)


def test_rent_quantiles_are_within_rank_error(spark, sf):
    pairs = duck(sf).execute("""
        select p.city, r.rent_amount from resident_leases r join rental_properties p on r.property_id = p.property_id
        where r.rent_amount is not null""").fetchall()
    by_city = {}
    for city, rent in pairs:
        by_city.setdefault(city, []).append(rent)
    rows = jobs.approx_rent_quantiles_by_city(spark, sf).collect()
    assert {r["city"] for r in rows} == set(by_city)
    for r in rows:
        vals = by_city[r["city"]]
        assert r["n_values"] == len(vals)
        for q, col in ((0.25, "rent_p25"), (0.5, "rent_p50"), (0.75, "rent_p75"), (0.9, "rent_p90")):
            assert _rank_ok(vals, q, r[col]), (r["city"], col)


def test_lag_quantiles_are_within_rank_error(spark, sf):
    lags = duck(sf).execute("""
        select benefit_type, date_diff('day', enrollment_date, activation_date) from benefit_enrollments
        where enrollment_date is not null and activation_date is not null""").fetchall()
    by_type = {}
    for t, lag in lags:
        by_type.setdefault(t, []).append(lag)
    for r in jobs.approx_activation_lag_quantiles(spark, sf).collect():
        vals = by_type[r["benefit_type"]]
        assert r["n_lags"] == len(vals)
        assert _rank_ok(vals, 0.5, r["lag_p50"]) and _rank_ok(vals, 0.9, r["lag_p90"])


def test_heavy_hitters_find_the_master_lease(spark, sf):
    rows = {r[0]: r[1] for r in jobs.heavy_hitter_residents(spark, sf).collect()}
    assert "R00008" in rows and rows["R00008"] > 0.05


def test_sample_estimate_is_repeatable_and_covers_the_truth(spark, sf):
    p = load_portfolio(spark, sf)
    first = sorted(approx.churn_rate_sample_estimate(p, 0.1, seed=3).collect(), key=str)
    again = sorted(approx.churn_rate_sample_estimate(p, 0.1, seed=3).collect(), key=str)
    assert first == again
    truth = dict(duck(sf).execute("""
        select p.city, (count(*) filter (where r.move_out_date is not null))::double / count(*) * 100
        from resident_leases r join rental_properties p on r.property_id = p.property_id group by 1""").fetchall())
    inside = total = 0
    for seed in range(20):
        for r in approx.churn_rate_sample_estimate(p, 0.1, seed=seed).collect():
            total += 1
            inside += r["ci_low_pct"] <= truth[r["city"]] <= r["ci_high_pct"]
            assert r["ci_low_pct"] <= r["churn_rate_pct"] <= r["ci_high_pct"]
    assert inside / total >= 0.85
    frac = sum(r["sampled"] for r in first) / duck(sf).execute(
        "select count(*) from resident_leases r join rental_properties p on r.property_id = p.property_id").fetchone()[0]
    assert math.isclose(frac, 0.1, abs_tol=0.02)
