"""Analyses that say how far a finding can be trusted, each against a plain version of it."""

import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tenantscope.functions.beta import beta_cdf, beta_quantile, fit_beta_binomial
from tenantscope.operators import benefit_ends, capture, cleanse, evidence, lease_history, orphans
from tenantscope.operators.facts import enrollment_rollup
from tenantscope.sources.tables import RENEWALS, load_portfolio, read_table
from tests.portfolio_builder import d, enr, lease, portfolio, prop


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_root):
    return load_portfolio(spark, f"{data_root}/{request.param}")


def test_worst_segments(stored):
    fastest = dict(enrollment_rollup(stored.enrollments).select("resident_id", "e_fastest_lag").collect())
    residents = []
    for r in evidence.year_old_residents(stored).collect():
        lag = fastest.get(r.resident_id)
        speed = "never" if lag is None else "early" if lag <= 7 else "late"
        left = r.moved_out_after is not None and r.moved_out_after <= 365
        residents.append(((r.city, r.property_manager_name, r.rent_band, r.term_months, speed), left))
    counts = defaultdict(lambda: [0, 0])
    for values, left in residents:
        for fixed in itertools.product([True, False], repeat=5):
            if all(v is not None for v, f in zip(values, fixed, strict=True) if f):
                segment = counts[tuple(v if f else None for v, f in zip(values, fixed, strict=True))]
                segment[0] += 1
                segment[1] += left

    def wider(segment):
        fixed = [i for i, v in enumerate(segment) if v is not None]
        for k in range(len(fixed)):
            for kept in itertools.combinations(fixed, k):
                yield tuple(v if i in kept else None for i, v in enumerate(segment))

    found = []
    for segment, (n, c) in counts.items():
        if any(v is not None for v in segment) and n >= 50 and all(c * counts[w][0] > counts[w][1] * n for w in wider(segment)):
            z, share = 1.96, c / n
            low = (share + z * z / (2 * n) - z * math.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
            found.append((*segment, n, c, round(100 * low, 9)))
    found.sort(key=lambda r: -r[-1])
    expected = [r for r in found if r[-1] >= found[min(10, len(found)) - 1][-1]]
    result = [(*r[:-1], round(r[-1], 9)) for r in evidence.churn_segment_search(stored).collect()]
    assert sorted(result, key=repr) == sorted(expected, key=repr) and len(result) >= 10


def small_market(spark, repeats=1):
    leases = [lease(f"R{pid}{i}", f"P{pid}", out="2023-08-01" if i < left else None)
              for pid, n, left in ((1, 20, 9), (2, 10, 2), (3, 30, 6), (4, 12, 5), (5, 8, 1)) for i in range(n)]
    return portfolio(spark, [prop("P1"), prop("P2"), prop("P3", city="Alexandria"), prop("P4", city="Alexandria"), prop("P5", city=None), prop("P6")], leases * repeats)


@pytest.mark.parametrize("at_once", [4096, 2])
def test_gap_interval_holds_95_of_100_draws(spark, monkeypatch, at_once):
    monkeypatch.setattr(evidence, "PROPERTIES_AT_ONCE", at_once)
    p = small_market(spark)
    counts = [("Arlington", 20, 9), ("Arlington", 10, 2), ("Alexandria", 30, 6), ("Alexandria", 12, 5), (None, 8, 1)]
    lifts = defaultdict(list)
    for draw in itertools.product(counts, repeat=5):
        for city in {name for name, _, _ in draw}:
            n, c = (sum(r[k] for r in draw if r[0] == city) for k in (1, 2))
            rest_n, rest_c = (sum(r[k] for r in draw if r[0] != city) for k in (1, 2))
            if rest_c:
                lifts[city].append((c / n / (rest_c / rest_n) - 1) * 100)
    result = evidence.churn_gap_interval(p).collect()
    assert {r.city for r in result} == set(lifts)
    for r in result:
        all_lifts = np.array(lifts[r.city])
        assert (all_lifts < r.ci_low_pct - 1e-9).mean() <= 0.05 and (all_lifts <= r.ci_low_pct + 1e-9).mean() >= 0.005
        assert (all_lifts > r.ci_high_pct + 1e-9).mean() <= 0.05 and (all_lifts >= r.ci_high_pct - 1e-9).mean() >= 0.005
    assert evidence.churn_gap_interval(small_market(spark, 2)).collect() == result == evidence.churn_gap_interval(p).collect()


def test_beta_distribution():
    a, b = np.array([0.3, 2.0, 40.5, 9000.0]), np.array([0.7, 3.0, 12.0, 31000.0])
    x = beta_quantile(a, b, 0.05)
    assert beta_cdf(x, a, b) == pytest.approx(0.05, abs=1e-9)
    grid = (np.arange(2_000_000) + 0.5) / 2_000_000
    density = grid * (1 - grid) ** 2 * 12
    assert density[grid < x[1]].sum() / 2_000_000 == pytest.approx(0.05, abs=1e-5)


def test_fitted_rates_are_the_most_likely_ones(stored):
    rows = evidence.property_churn_adjusted(stored).collect()
    counts = [(r.residents, round(r.churn_rate_pct * r.residents / 100)) for r in rows if r.residents < 400]
    a, b = fit_beta_binomial(*(Counter(values) for values in ([c for _, c in counts], [n - c for n, c in counts], [n for n, _ in counts])))
    g = math.lgamma
    likelihood = lambda a, b: sum(g(a + c) + g(b + n - c) - g(a + b + n) - g(a) - g(b) + g(a + b) for n, c in counts)
    best = likelihood(a, b)
    assert all(best >= likelihood(a * x, b * y) for x in (0.98, 1, 1.02) for y in (0.98, 1, 1.02))
    low = [r.low_churn_pct for r in rows]
    assert low == sorted(low, reverse=True) and all(r.low_churn_pct < r.adjusted_churn_pct for r in rows)


def test_equal_properties_have_the_pooled_rate(spark):
    leases = [lease(f"R{p}{i}", f"P{p}", out="2023-08-01" if i < 2 else None) for p in range(4) for i in range(8)]
    rows = evidence.property_churn_adjusted(portfolio(spark, [prop(f"P{p}") for p in range(5)], leases)).collect()
    assert [tuple(r) for r in rows] == [(f"P{p}", 8, 25.0, 25.0, 25.0) for p in range(4)]
    assert evidence.property_churn_adjusted(portfolio(spark)).collect() == []


def test_a_site_that_stopped_recording(spark):
    months = [f"2023-{m:02}-10" for m in range(1, 11)]
    rows = [enr(f"E{m}{i}", "R1", en=month, ac=None if i < (6 if m >= 6 else 1) else "2023-12-01") for m, month in enumerate(months) for i in range(10)]
    p = portfolio(spark, [prop("P001")], [lease("R1"), lease("R2", "P002")], [*rows, enr("E", "R2"), enr("late", "R1", en="2025-01-20")])
    result = [tuple(r) for r in capture.capture_break_date(p).collect()]
    assert result[0][:2] == ("P001", "2023-07") and result[0][2:4] == pytest.approx((10, 60)) and result[1] == ("P002", None, None, None, None)
    assert capture.enrollments_without_activation(p).count() == 6 + 4 * 6 + 1


def test_benefit_ends_by_cause(stored):
    as_of = d("2025-01-31")
    moves = {r.resident_id: r.move_out_date for r in cleanse.latest_per_key(stored.leases, "resident_id", lease_history.LEASE_COLUMNS).collect()}
    followed = defaultdict(list)
    for r in cleanse.enrollment_cleanse(stored.enrollments, stored.leases)[0].collect():
        out = moves[r.resident_id]
        if r.activation_date is None or r.activation_date > as_of or (out and r.activation_date > out):
            continue
        ends = [(day, cause) for day, cause in ((out, 0), (r.cancellation_date, 1)) if day and day <= as_of]
        end, cause = min(ends, default=(as_of, None))
        followed[r.benefit_type].append(((end - r.activation_date).days, cause))
    expected = []
    for benefit, ends in followed.items():
        running, total, by_day = 1.0, {0: 0.0, 1: 0.0}, defaultdict(Counter)
        for day, cause in ends:
            by_day[day][cause] += 1
        at_risk = len(ends)
        for day in range(361):
            here = by_day[day]
            for cause in total:
                total[cause] += running * here[cause] / at_risk if at_risk else 0
            running *= 1 - (here[0] + here[1]) / at_risk if at_risk else 1
            at_risk -= sum(here.values())
            if day % 30 == 0:
                expected.append((benefit, day, 100 * total[1], 100 * total[0], 100 - 100 * total[1] - 100 * total[0]))
    result = benefit_ends.benefit_end_causes(stored).collect()
    assert [tuple(r)[:2] for r in result] == [r[:2] for r in sorted(expected)]
    assert [v for r in result for v in r[2:]] == pytest.approx([v for r in sorted(expected) for v in r[2:]], abs=1e-9)


def test_suggested_keys(spark):
    existing = ["P001", "P002", "P010", "p 003", "P0 03", "ab", "P12345", None, "P001"]
    lost = ["p001", " P002", "P003", "P01", "P100", "ba", "P12435", "b", "", "P001", None, "P0011", "XYZ", "P01", "P 010"]

    def near(a, b):
        swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
        cuts = lambda s: {s[:i] + s[i + 1:] for i in range(len(s))}
        return b in swaps or b in cuts(a) or a in cuts(b) or (len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1)

    plain = lambda s: "".join(s.split()).lower()
    known = {key for key in existing if key is not None}
    expected = []
    for key in {key for key in lost if key is not None} - known:
        found = {k for k in known if plain(k) == plain(key)} or {k for k in known if near(key, k)}
        expected.append(("t", key, lost.count(key), len(found), min(found) if len(found) == 1 else None))
    as_table = lambda keys: spark.createDataFrame([(key,) for key in keys], "key string")
    result = orphans.suggest_keys(as_table(lost), as_table(existing), "t").collect()
    assert sorted(map(tuple, result)) == sorted(expected, key=lambda r: r[1])


def test_existing_keys_are_not_broadcast(spark, tmp_path):
    """In a file the keys are small, but each has a form per character."""
    spark.range(1000).selectExpr("concat('R', id) as key").write.parquet(f"{tmp_path}/keys")
    keys = spark.read.parquet(f"{tmp_path}/keys")
    plan = orphans.suggest_keys(keys, keys, "t")._jdf.queryExecution().executedPlan().toString()
    for column in ("orphan_key", "plain", "form"):
        assert re.search(rf"SortMergeJoin \[{column}#", plan), column
    assert "BroadcastHashJoin [form#" not in plan and "BroadcastHashJoin [plain#" not in plan


def test_orphans_of_three_tables(spark, stored, data_root):
    result = orphans.orphan_key_suggestions(stored, read_table(spark, f"{data_root}/sf0.01", RENEWALS)).collect()
    assert {r.source_table for r in result} == {"resident_leases", "benefit_enrollments", "lease_renewals"}
    assert len({(r.source_table, r.orphan_key) for r in result}) == len(result)


def test_lease_history(spark):
    start = portfolio(spark, leases=[lease("R1"), lease("R2", rent=None)]).leases
    columns = ", ".join(f"{name} {kind}" for name, kind in start.dtypes) + ", source_file string, line_number long"

    def rows(*changes):
        made = [(r, "P001", d("2023-01-01"), d("2024-01-01"), None, rent, file, line) for r, rent, file, line in changes]
        return lease_history.daily_states(spark.createDataFrame(made, columns))

    first = [("R1", 2000, "x/2025-02-03/a.csv", 2), ("R2", 1, "x/2025-02-03/a.csv", 9), ("R2", 5, "x/2025-02-03/b.csv", 1), ("R3", 7, "x/2025-02-03/a.csv", 3),
             ("R1", 9, "no/day/a.csv", 1), ("R1", 9, "x/2025-02-30/a.csv", 1)]
    second = [("R1", 2100, "2025-02-04/2025-01-01/a.csv", 2), ("R2", 5, "2025-02-04/a.csv", 2), ("R3", None, "2025-02-04/a.csv", 2)]
    third = [("R1", 2000, "2025-02-09/a.csv", 2)]
    whole = lease_history.extend_history(lease_history.starting_history(start), rows(*first, *second, *third))
    found = sorted([(r.resident_id, r.rent_amount, str(r.valid_from), str(r.valid_to)) for r in whole.collect()], key=repr)
    assert found == [("R1", 2000, "2025-02-09", "None"), ("R1", 2000, "None", "2025-02-03"), ("R1", 2100, "2025-02-04", "2025-02-08"),
                     ("R2", 5, "2025-02-03", "None"), ("R2", None, "None", "2025-02-02"), ("R3", 7, "2025-02-03", "2025-02-03"), ("R3", None, "2025-02-04", "None")]
    by_day = lease_history.starting_history(start)
    for states in (first, second, third):
        by_day = lease_history.extend_history(by_day, rows(*states))
    assert sorted(by_day.collect(), key=repr) == sorted(whole.collect(), key=repr)
    assert sorted((r.resident_id, r.rent_amount) for r in lease_history.leases_on(whole, "2025-02-03").collect()) == [("R1", 2000), ("R2", 5), ("R3", 7)]
    assert lease_history.leases_on(whole, "2020-01-01").count() == 2
