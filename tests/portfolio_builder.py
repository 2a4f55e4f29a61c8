"""Small hand-made portfolios for edge-case tests.  All rows are invented."""

from __future__ import annotations

import datetime as dt

from tenantscope.sources.schemas import ENROLLMENTS_SCHEMA, EXPORT_LINES_SCHEMA, LEASES_SCHEMA, PROPERTIES_SCHEMA, RENEWALS_SCHEMA
from tenantscope.sources.tables import Portfolio


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


def portfolio(spark, properties=(), leases=(), enrollments=()) -> Portfolio:
    props = [(pid, name, city, st, units, d(on), mgr) for pid, name, city, st, units, on, mgr in properties]
    ls = [(rid, pid, d(s), d(e), d(o), rent) for rid, pid, s, e, o, rent in leases]
    es = [(eid, rid, bt, d(en), d(ac), d(ca), fee) for eid, rid, bt, en, ac, ca, fee in enrollments]
    return Portfolio(
        properties=spark.createDataFrame(props, PROPERTIES_SCHEMA),
        leases=spark.createDataFrame(ls, LEASES_SCHEMA),
        enrollments=spark.createDataFrame(es, ENROLLMENTS_SCHEMA),
    )


def write_tables(spark, folder, **tables) -> str:
    """Write rows as Parquet tables of one file each, for jobs that go by row order; dates are given as text."""
    schemas = {"rental_properties": PROPERTIES_SCHEMA, "resident_leases": LEASES_SCHEMA, "benefit_enrollments": ENROLLMENTS_SCHEMA,
               "lease_renewals": RENEWALS_SCHEMA, "lease_export_lines": EXPORT_LINES_SCHEMA}
    for name, rows in tables.items():
        kinds = [f.dataType.typeName() for f in schemas[name]]
        typed = [tuple(d(v) if kind == "date" else v for v, kind in zip(row, kinds, strict=True)) for row in rows]
        spark.createDataFrame(typed, schemas[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def prop(pid, city="Arlington", units=100, mgr="M1", name=None):
    return (pid, name or f"Name {pid}", city, "VA", units, "2022-06-15", mgr)


def lease(rid, pid="P001", start="2023-01-01", end="2024-01-01", out=None, rent=2000):
    return (rid, pid, start, end, out, rent)


def enr(eid, rid, bt="renters_insurance", en="2023-01-05", ac=None, ca=None, fee=15):
    return (eid, rid, bt, en, ac, ca, fee)
