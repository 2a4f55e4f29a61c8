"""Helpers comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("rental_properties", "resident_leases", "benefit_enrollments", "lease_export_lines", "lease_renewals")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(actual, expected) -> tuple[bool, str]:
    a = sorted(rows_of(actual), key=_key)
    e = sorted(rows_of(expected), key=_key)
    if a == e:
        return True, ""
    only_a = [r for r in a if r not in e][:5]
    only_e = [r for r in e if r not in a][:5]
    return False, f"{len(a)} vs {len(e)} rows; only in Spark {only_a}; only in SQL {only_e}"
