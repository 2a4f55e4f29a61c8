"""Publishing a set of named results and reporting what was written."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tenantscope.operators.facts import lease_facts
from tenantscope.sources.datasets import publish, read_dataset
from tenantscope.sources.tables import Portfolio


class Publisher:
    """Publishes datasets under one folder and keeps (dataset, row_count) records.

    A ``ledger`` (with ``done``, ``begin`` and ``mark`` per dataset path) lets a
    resumable run skip what it had published before it was interrupted.  Publishers
    that are given one dict as ``shared`` copy a dataset that another of them has
    published under the same name, instead of computing it again.
    """

    def __init__(self, spark: SparkSession, root: str, ledger=None, shared: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.records: list[tuple[str, int]] = []
        self._ledger = ledger
        self._shared = shared

    def _write(self, name: str, build: Callable[[], DataFrame]) -> tuple[DataFrame, int]:
        target = f"{self.root}/{name}"
        result = lambda: self._shared[name] if name in (self._shared or {}) else build()
        if self._ledger is None:
            publish(result(), self.root, name)
        elif not self._ledger.done(target):
            self._ledger.begin(target)
            publish(result(), self.root, name)
            self._ledger.mark(target)
        df = read_dataset(self.spark, self.root, name)
        if self._shared is not None:
            self._shared.setdefault(name, df)
        return df, df.count()

    def with_lease_facts(self, p: Portfolio) -> Portfolio:
        """The portfolio with its lease facts kept as Parquet, for analyses that share them; they are no record."""
        return p if p.lease_facts is not None else replace(p, lease_facts=self._write("lease_facts", lambda: lease_facts(p))[0])

    def put(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        df, n = self._write(name, build)
        self.records.append((name, n))
        return df

    def put_all(self, builders: dict[str, Callable[[], DataFrame]], parallel: int = 4) -> dict[str, DataFrame]:
        """Publish independent datasets as concurrent Spark jobs; records keep the given order.

        Small result datasets leave most of a cluster idle when written one at a
        time; submitting a few jobs at once keeps the executors busy.
        """
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            futures = {name: pool.submit(self._write, name, build) for name, build in builders.items()}
            done = {name: f.result() for name, f in futures.items()}
        for name in builders:
            self.records.append((name, done[name][1]))
        return {name: done[name][0] for name in builders}

    def report(self) -> DataFrame:
        return self.spark.createDataFrame(self.records, "dataset string, row_count bigint")
