"""Dashboard exports: the datasets behind the executive overview and the
retention deep-dive pages, written in a columnar format a dashboard reads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenantscope.operators import churn, cohorts
from tenantscope.operators.metrics import DEFAULT_EXCLUDE
from tenantscope.plans.publishing import Publisher
from tenantscope.plans.refresh import metric_builders
from tenantscope.sources.datasets import publish
from tenantscope.sources.tables import Portfolio

AS_OF = "2025-01-31"


def executive_dashboard_export(p: Portfolio, pub: Publisher, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """Write the executive page's eight datasets; return (dataset, row_count).

    ``exclude`` names the properties that activation rates leave out.
    """
    p = pub.with_lease_facts(p)
    builders = metric_builders(p, ("executive_summary", "active_units", "carr", "activation_rate", "activation_by_benefit", "mrr_by_benefit"), exclude)
    builders |= {"churn_by_city": lambda: churn.churn_by_city(p), "churn_by_activation_speed": lambda: churn.churn_by_activation_speed(p)}
    start = len(pub.records)
    pub.put_all(builders)
    return p.leases.sparkSession.createDataFrame(pub.records[start:], "dataset string, row_count bigint")


def retention_dashboard_export(p: Portfolio, pub: Publisher, as_of: str = AS_OF) -> DataFrame:
    """Write the retention page's eight datasets for ``as_of``; return (dataset, row_count)."""
    p = pub.with_lease_facts(p)
    builders = {
        "cohort_retention": lambda: cohorts.cohort_retention(p, as_of),
        "cohort_churn": lambda: cohorts.cohort_churn(p, as_of),
        "survival_curve": lambda: cohorts.survival_curve(p, as_of),
        "retention_by_city": lambda: cohorts.retention_by_city(p, as_of),
        "retention_by_period": lambda: cohorts.retention_by_period(p),
        "churn_seasonality": lambda: churn.churn_seasonality(p),
        "churn_by_benefit_count": lambda: churn.churn_by_benefit_count(p),
        "churn_by_activation_status": lambda: churn.churn_by_activation_status(p),
    }
    start = len(pub.records)
    pub.put_all(builders)
    return p.leases.sparkSession.createDataFrame(pub.records[start:], "dataset string, row_count bigint")


def export_reports(reports: dict[str, DataFrame], root: str, fmt: str = "parquet") -> DataFrame:
    """Publish any set of named results in ``fmt`` (parquet, orc, json, or csv with a header).

    Returns (dataset, row_count) for what was written, counted from the files.
    """
    if not reports:
        raise ValueError("nothing to export")
    spark = next(iter(reports.values())).sparkSession
    options = {"header": "true"} if fmt == "csv" else {}
    records = []
    for name, df in reports.items():
        target = publish(df, root, name, fmt=fmt, options=options)
        written = spark.read.format(fmt).options(**options).schema(df.schema).load(target)
        records.append((name, written.count()))
    return spark.createDataFrame(records, "dataset string, row_count bigint")
