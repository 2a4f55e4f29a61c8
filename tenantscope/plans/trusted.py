"""How far data faults move the headline figures: each figure on raw and on trusted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenantscope.operators.headlines import headline_figures
from tenantscope.sources.tables import Portfolio


def compare_headline_figures(raw: Portfolio, trusted: Portfolio) -> DataFrame:
    """``raw_value`` and ``trusted_value`` of every headline figure."""
    return (headline_figures(raw).withColumnRenamed("value", "raw_value")
            .join(headline_figures(trusted).withColumnRenamed("value", "trusted_value"), "figure"))
