"""The Cox fit agrees with a direct per-subject fit; risk scores beat the city baseline."""

import numpy as np
import pytest

from tenantscope.operators import models
from tenantscope.sources.tables import load_portfolio
from tests.oracle_support import duck
from tests.portfolio_builder import enr, lease, prop, write_tables


def _direct_cox(times, events, x):
    """Breslow partial likelihood, Newton steps, one row per subject."""
    beta = np.zeros(x.shape[1])
    order = np.argsort(-times, kind="stable")
    t, e, x = times[order], events[order], x[order]
    for _ in range(50):
        w = np.exp(x @ beta)
        grad = np.zeros_like(beta)
        hess = np.zeros((len(beta), len(beta)))
        for u in np.unique(t[e == 1]):
            risk = t >= u
            s0 = w[risk].sum()
            s1 = (w[risk, None] * x[risk]).sum(0)
            s2 = (w[risk, None, None] * np.einsum("ij,ik->ijk", x[risk], x[risk])).sum(0)
            dead = (t == u) & (e == 1)
            dk = dead.sum()
            grad += x[dead].sum(0) - dk * s1 / s0
            hess -= dk * (s2 / s0 - np.outer(s1, s1) / s0 ** 2)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_cox_matches_direct_fit(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = duck(data_dir).execute("""
        with f as (select resident_id, min(date_diff('day', enrollment_date, activation_date)) as lag
                   from benefit_enrollments where resident_id is not null group by 1)
        select case when r.move_out_date <= date '2025-01-31' then date_diff('day', r.lease_start_date, r.move_out_date)
                    else date_diff('day', r.lease_start_date, date '2025-01-31') end as t,
               coalesce(r.move_out_date <= date '2025-01-31', false)::int as e,
               (p.city = 'Alexandria')::int, (p.city = 'Washington')::int, coalesce(f.lag <= 7, false)::int
        from resident_leases r join rental_properties p on r.property_id = p.property_id
        left join f on r.resident_id = f.resident_id
        where p.city in ('Arlington', 'Alexandria', 'Washington') and r.lease_start_date <= date '2025-01-31'
          and (r.move_out_date is null or r.move_out_date >= r.lease_start_date)""").fetchall()
    a = np.array(rows, dtype=float)
    expected = _direct_cox(a[:, 0], a[:, 1], a[:, 2:])
    got = {r.term: r.coefficient for r in models.churn_hazard_model(load_portfolio(spark, data_dir)).collect()}
    assert np.allclose([got[t] for t in models.HAZARD_TERMS], expected, atol=1e-8)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_risk_scores_beat_city_baseline(spark, data_root, folder):
    scores, evaluation = models.churn_risk_scores(load_portfolio(spark, f"{data_root}/{folder}"))
    ev = dict(evaluation.collect())
    assert ev["heldout_auc"] >= ev["baseline_city_rate_auc"]
    s = scores.collect()
    assert len({r.resident_id for r in s}) == len(s)
    assert all(0.0 <= r.churn_score <= 1.0 for r in s)


def test_cox_reports_null_for_a_market_without_properties(spark, data_root):
    """With no property in one market, that term has no estimate; the others still
    equal a direct fit without it."""
    data_dir = f"{data_root}/sf0.01"
    p = load_portfolio(spark, data_dir)
    no_washington = p.__class__(p.properties.where("city is null or city != 'Washington'"), p.leases, p.enrollments)
    got = {r.term: (r.coefficient, r.hazard_ratio) for r in models.churn_hazard_model(no_washington).collect()}
    assert got["washington"] == (None, None)
    rows = duck(data_dir).execute("""
        with f as (select resident_id, min(date_diff('day', enrollment_date, activation_date)) as lag
                   from benefit_enrollments where resident_id is not null group by 1)
        select case when r.move_out_date <= date '2025-01-31' then date_diff('day', r.lease_start_date, r.move_out_date)
                    else date_diff('day', r.lease_start_date, date '2025-01-31') end as t,
               coalesce(r.move_out_date <= date '2025-01-31', false)::int as e,
               (p.city = 'Alexandria')::int, coalesce(f.lag <= 7, false)::int
        from resident_leases r join rental_properties p on r.property_id = p.property_id
        left join f on r.resident_id = f.resident_id
        where p.city in ('Arlington', 'Alexandria') and r.lease_start_date <= date '2025-01-31'
          and (r.move_out_date is null or r.move_out_date >= r.lease_start_date)""").fetchall()
    a = np.array(rows, dtype=float)
    expected = _direct_cox(a[:, 0], a[:, 1], a[:, 2:])
    assert np.allclose([got["alexandria"][0], got["early"][0]], expected, atol=1e-8)


def test_cox_without_events_has_no_estimates(spark):
    from tests.portfolio_builder import lease, portfolio, prop
    p = portfolio(spark, [prop("P001"), prop("P002", city="Alexandria")],
                  [lease("R1"), lease("R2", pid="P002")])
    rows = models.churn_hazard_model(p).collect()
    assert [(r.coefficient, r.hazard_ratio) for r in rows] == [(None, None)] * 3


def test_terms_without_information_are_left_out():
    """Invented risk sets: the second term repeats the first, the third has no events."""
    from tenantscope.operators.models import _cox_newton
    rows = [(t, x, x, z, 5, 0 if z else 1 + x * (t < 4)) for t in range(1, 8) for x in (0, 1) for z in (0, 1)]
    beta = _cox_newton(rows, 3)
    assert np.isfinite(beta[0]) and np.isnan(beta[1]) and np.isnan(beta[2])


def test_a_young_portfolio_has_no_scores_yet(spark, tmp_path):
    rows = {"rental_properties": [prop("P001")], "resident_leases": [lease("R1", start="2024-12-01"), lease("R2", start="2024-12-01", out="2025-01-05")],
            "benefit_enrollments": [enr("E1", "R1", en="2024-12-03")]}
    scores, evaluation = models.churn_risk_scores(load_portfolio(spark, write_tables(spark, tmp_path / "young", **rows)))
    assert [tuple(r) for r in scores.collect()] == [("R1", None)] and [r.value for r in evaluation.collect()] == [None, None]
    empty = load_portfolio(spark, write_tables(spark, tmp_path / "empty", **dict.fromkeys(rows, [])))
    assert models.churn_risk_scores(empty)[0].collect() == []
