"""Audit and refresh jobs: each computes a family of analyses, publishes every
result as its own dataset, and returns its headline table."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.operators import churn, cohorts, findings, metrics, quality
from tenantscope.plans.publishing import Publisher
from tenantscope.session import checkpoint_root
from tenantscope.sources.tables import Portfolio

AS_OF = "2025-01-31"


def portfolio_quality_audit(p: Portfolio, pub: Publisher, as_of: str = AS_OF) -> DataFrame:
    """Run every data-quality check, publish each check's rows, return violation counts.

    Null checks count the sum of their NULL counts, duplicate checks the keys
    found, orphan checks the orphan rows, and the rest their single count.

    The NULL and row-condition checks of the lease and enrollment tables are
    computed in one pass per table (one aggregate row, checkpointed), so the
    audit reads each large table once for all of them rather than once per check.
    """
    checkpoint_root(p.leases.sparkSession)
    p = pub.with_lease_facts(p)
    lease_row = quality.lease_row_checks(p, as_of).checkpoint()
    enrollment_row = quality.enrollment_row_checks(p).checkpoint()

    def nulls(row: DataFrame, checks) -> tuple:
        names = [name for _, name in checks]
        return (lambda: row.select("table_name", *names),
                lambda: row.select(sum(F.coalesce(F.col(c), F.lit(0)) for c in names).cast("long").alias("v")))

    def one(row: DataFrame, column: str) -> tuple:
        return lambda: row.select(column), lambda: row.select(F.col(column).alias("v"))

    lease_cond = quality.lease_conditions(as_of)
    enrollment_cond = quality.enrollment_conditions()
    checks = {
        "dq_nulls_properties": (lambda: quality.dq_nulls_properties(p), "nulls"),
        "dq_nulls_residents": nulls(lease_row, quality.LEASE_NULL_CHECKS),
        "dq_nulls_enrollments": nulls(enrollment_row, quality.ENROLLMENT_NULL_CHECKS),
        "dq_duplicate_properties": (lambda: quality.dq_duplicate_properties(p), None),
        "dq_duplicate_residents": (lambda: quality.dq_duplicate_residents(p), None),
        "dq_duplicate_enrollments": (lambda: quality.dq_duplicate_enrollments(p), None),
        "dq_orphan_residents": (lambda: quality.dq_orphan_residents(p), "residents_missing_property"),
        "dq_orphan_enrollments": (lambda: quality.dq_orphan_enrollments(p), "enrollments_missing_resident"),
        "dq_lease_dates": one(lease_row, lease_cond["dq_lease_dates"][0]),
        "dq_move_out_dates": one(lease_row, lease_cond["dq_move_out_dates"][0]),
        "dq_activation_dates": one(enrollment_row, enrollment_cond["dq_activation_dates"][0]),
        "dq_cancellation_dates": one(enrollment_row, enrollment_cond["dq_cancellation_dates"][0]),
        "dq_rent_range": one(lease_row, lease_cond["dq_rent_range"][0]),
        "dq_fee_range": one(enrollment_row, enrollment_cond["dq_fee_range"][0]),
        "dq_future_lease_ends": one(lease_row, lease_cond["dq_future_lease_ends"][0]),
        "dq_same_day_cancellations": one(enrollment_row, enrollment_cond["dq_same_day_cancellations"][0]),
    }
    published = pub.put_all({name: build for name, (build, _) in checks.items()})
    counts = []
    for name, (_, how) in checks.items():
        df = published[name]
        if how is None:
            value = df.count()
        elif how == "nulls":
            value = nulls(df, quality.PROPERTY_NULL_CHECKS)[1]().first()["v"]
        elif callable(how):
            value = how().first()["v"]
        else:
            value = df.agg(F.coalesce(F.sum(how), F.lit(0)).cast("long")).first()[0]
        counts.append((name, int(value or 0)))
    pub.put_all({"dq_missing_activation_by_property": lambda: quality.dq_missing_activation_by_property(p),
                 "dq_activation_gap": lambda: quality.dq_activation_gap(p)})
    summary = p.leases.sparkSession.createDataFrame(counts, "check_name string, violations bigint")
    return pub.put("portfolio_quality_audit", lambda: summary)


def core_metrics_refresh(p: Portfolio, pub: Publisher, exclude=metrics.DEFAULT_EXCLUDE) -> DataFrame:
    """Publish the ten core metric datasets and return the executive summary row.

    ``exclude`` names the properties that activation rates leave out.
    """
    names = ("active_units", "occupancy_by_property", "mrr", "carr", "mrr_by_benefit",
             "activation_by_benefit", "activation_rate", "benefits_per_resident",
             "active_benefits_per_resident", "executive_summary")
    return pub.put_all(metric_builders(p, names, exclude))["executive_summary"]


def metric_builders(p: Portfolio, names, exclude=metrics.DEFAULT_EXCLUDE) -> dict[str, Callable[[], DataFrame]]:
    """How to build each named core metric; all portfolio-wide ones are read from one row, computed once."""
    checkpoint_root(p.leases.sparkSession)
    lock, computed = Lock(), []

    def figures() -> DataFrame:
        with lock:
            if not computed:
                computed.append(metrics.core_figures(p, exclude).checkpoint())
            return computed[0]

    return {name: (lambda name=name: figures().select(*metrics.CORE_DATASETS[name])) if name in metrics.CORE_DATASETS
            else (lambda name=name: getattr(metrics, name)(p)) for name in names}


def cohort_retention_refresh(p: Portfolio, pub: Publisher, as_of: str = AS_OF) -> DataFrame:
    """Publish the five cohort datasets for ``as_of``; return cohort retention."""
    return pub.put_all({
        "cohort_retention": lambda: cohorts.cohort_retention(p, as_of),
        "cohort_churn": lambda: cohorts.cohort_churn(p, as_of),
        "retention_by_city": lambda: cohorts.retention_by_city(p, as_of),
        "retention_by_period": lambda: cohorts.retention_by_period(p),
        "survival_curve": lambda: cohorts.survival_curve(p, as_of),
    })["cohort_retention"]


CHURN_DATASETS = ("churn_by_city", "churn_top_properties", "churn_by_activation_speed",
                  "churn_by_benefit_count", "churn_by_activation_status", "market_churn_by_property",
                  "market_rent_by_status", "churn_by_manager", "churn_seasonality", "churn_lift_by_city",
                  "churn_lift_by_activation", "market_churn_consistency")


def churn_investigation_refresh(p: Portfolio, pub: Publisher) -> DataFrame:
    """Publish the twelve churn breakdowns; return churn by city."""
    p = pub.with_lease_facts(p)
    out = pub.put_all({name: (lambda name=name: getattr(churn, name)(p)) for name in CHURN_DATASETS})
    return out["churn_by_city"]


def findings_brief(p: Portfolio, pub: Publisher, city: str = findings.CITY, site: str = findings.SITE) -> DataFrame:
    return pub.put("findings_brief", lambda: findings.findings_brief(p, city, site))
