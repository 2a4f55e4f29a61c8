"""The full analysis run: validation first, then metrics, cohorts, churn,
findings and both dashboard exports, for one ``as_of`` date.

Every dataset is published atomically.  A ledger names the run that published
each one, by a digest of ``as_of`` and the input files.  Running again after a stop
redoes only what this run had not published; running for another date or
other inputs replaces everything.

CSV files and catalog tables are first copied to typed Parquet tables under
``tables``, so their many analyses parse and fetch them once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.operators.findings import CITY, SITE
from tenantscope.operators.metrics import DEFAULT_EXCLUDE, excluded_ids
from tenantscope.plans import dashboards, refresh
from tenantscope.plans.publishing import Publisher
from tenantscope.sources.datasets import _fs, publish
from tenantscope.sources.tables import ENROLLMENTS, LEASES, PROPERTIES, Portfolio, load_portfolio, table_path

AS_OF = "2025-01-31"


def run_key(spark: SparkSession, data_dir: str, *settings: str) -> str:
    """A digest of the settings (``as_of`` and others) and of each input file's path, size and time; for catalog tables, of their rows."""
    parts = [*settings]
    kind, _, place = data_dir.partition(":")
    for name in (PROPERTIES, LEASES, ENROLLMENTS):
        if kind == "catalog":
            table = spark.table(f"{place}.{name}")
            found = table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(20,0)"))).first()
        else:
            path = f"{place.rstrip('/')}/{name}.csv" if kind in ("csv", "csv-lines") else table_path(data_dir, name)
            files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            found = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
        parts.append(f"{name}:{found[0]}:{found[1]}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


class _Ledger:
    """For each dataset, the key of the run that published it, in a small file under ``<root>/_ledger``.

    All runs publish to the same places, so a dataset counts as done only for the
    run that wrote it last.  Its entry is emptied before it is replaced.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.base = f"{root.rstrip('/')}/_ledger"
        self.key = key

    def _entry(self, target: str):
        return _fs(self.spark, f"{self.base}/{hashlib.sha256(target.encode()).hexdigest()[:24]}")

    def _write(self, target: str, text: str) -> None:
        fs, path, _ = self._entry(target)
        out = fs.create(path, True)
        out.writeBytes(text)
        out.close()

    def done(self, target: str) -> bool:
        fs, path, jvm = self._entry(target)
        if not fs.exists(path):
            return False
        stream = fs.open(path)
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return text == self.key

    def begin(self, target: str) -> None:
        self._write(target, "")

    def mark(self, target: str) -> None:
        self._write(target, self.key)


def full_analysis_run(spark: SparkSession, data_dir: str, output_dir: str, as_of: str = AS_OF,
                      exclude=DEFAULT_EXCLUDE, city: str = CITY, site: str = SITE) -> DataFrame:
    """Run every step in order and return one row per dataset written (dataset, row_count).

    Activation rates leave out the properties in ``exclude``.  The findings brief is about the market ``city``
    and the activation records of ``site``.
    """
    p = load_portfolio(spark, data_dir)
    root = output_dir.rstrip("/")
    ledger = _Ledger(spark, root, run_key(spark, data_dir, as_of, *excluded_ids(exclude), city, site))
    published: dict[str, DataFrame] = {}

    def publisher(sub: str) -> Publisher:
        return Publisher(spark, f"{root}/{sub}", ledger=ledger, shared=published)

    if data_dir.startswith(("csv:", "csv-lines:", "catalog:")):
        given = {PROPERTIES: p.properties, LEASES: p.leases, ENROLLMENTS: p.enrollments}
        p = Portfolio(*publisher("tables").put_all({name: (lambda df=df: df) for name, df in given.items()}).values())
    p = publisher("facts").with_lease_facts(p)
    steps = [
        ("audit", lambda pub: refresh.portfolio_quality_audit(p, pub, as_of)),
        ("metrics", lambda pub: refresh.core_metrics_refresh(p, pub, exclude)),
        ("cohorts", lambda pub: refresh.cohort_retention_refresh(p, pub, as_of)),
        ("churn", lambda pub: refresh.churn_investigation_refresh(p, pub)),
        ("findings", lambda pub: refresh.findings_brief(p, pub, city, site)),
        ("dashboards/executive", lambda pub: dashboards.executive_dashboard_export(p, pub, exclude)),
        ("dashboards/retention", lambda pub: dashboards.retention_dashboard_export(p, pub, as_of)),
    ]
    records: dict[str, int] = {}
    for sub, step in steps:
        pub = publisher(sub)
        step(pub)
        for name, n in pub.records:
            records.setdefault(name, n)
    report = spark.createDataFrame(sorted(records.items()), "dataset string, row_count bigint")
    publish(report, f"{root}/runs", as_of)
    return spark.read.parquet(f"{root}/runs/{as_of}")
