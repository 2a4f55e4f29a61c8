"""Retention and recurring-revenue analytics for rental portfolios, on Spark.

The library reads three tables (communities, leases, benefit enrollments) plus raw
lease CSV exports, and builds data-quality audits, occupancy and revenue metrics,
cohort retention and survival tables, and churn breakdowns.  Every analysis is a
lazy DataFrame transformation made of built-in Spark expressions, so Catalyst can
push filters into the scan, prune columns and plan the shuffles.
"""

from tenantscope.sources.tables import Portfolio, load_portfolio

__all__ = ["Portfolio", "load_portfolio"]
