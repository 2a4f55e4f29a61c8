"""Raw lease CSV parsing against a straightforward Python parser."""

import datetime as dt
import re

import pandas as pd

from tenantscope.sources import lease_csv
from tenantscope.sources.schemas import LEASE_CSV_HEADER
from tenantscope.sources.tables import EXPORT_LINES, read_table


def _field(f):
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        return f[1:-1].replace('""', '"')
    return f


def _fields(text):
    """Split one character at a time; a quoted field ends at a quote before a comma or the end."""
    fields, rest = [], text
    while True:
        end = 1
        if rest.startswith('"'):
            while end < len(rest) and (rest[end] != '"' or rest[end:end + 2] == '""'):
                end += 2 if rest[end:end + 2] == '""' else 1
        whole = rest.startswith('"') and end < len(rest) and rest[end + 1:end + 2] in ("", ",")
        field = rest[:end + 1] if whole else rest.split(",", 1)[0]
        fields.append(_field(field))
        if len(field) == len(rest):
            return fields
        rest = rest[len(field) + 1:]


def _date_ok(s):
    if s == "":
        return True
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def python_parse(lines: pd.DataFrame):
    loaded, rejected = {}, set()
    for src, group in lines.sort_values(["source_file", "line_number"]).groupby("source_file"):
        texts = [(n, t.lstrip("﻿").removesuffix("\r")) for n, t in zip(group.line_number, group.line)]
        header_ok = texts[0][1] == LEASE_CSV_HEADER
        for n, t in texts:
            if t.strip() == "" or t == LEASE_CSV_HEADER:
                continue
            f = _fields(t)
            ok = (header_ok and len(f) == 6 and f[0] != "" and all(_date_ok(x) for x in f[2:5])
                  and (f[5] == "" or re.fullmatch(r"[+-]?\d+", f[5]) is not None))
            if ok:
                loaded[(src, n)] = (f[0], f[1] or None, f[2] or None, f[5] or None)
            else:
                rejected.add((src, n))
    return loaded, rejected


def test_parse_matches_python(spark, data_root):
    for folder in ("odd", "sf0.01"):
        data_dir = f"{data_root}/{folder}"
        lines = pd.read_parquet(f"{data_dir}/lease_export_lines.parquet")
        expected, rejected = python_parse(lines)
        loaded, quarantine = lease_csv.parse_lease_lines(read_table(spark, data_dir, EXPORT_LINES))
        got = {(r.source_file, r.line_number): (r.resident_id, r.property_id,
                                                 r.lease_start_date and r.lease_start_date.isoformat(),
                                                 None if r.rent_amount is None else str(r.rent_amount))
               for r in loaded.collect()}
        norm = {k: (v[0], v[1], v[2], None if v[3] is None else str(int(v[3]))) for k, v in expected.items()}
        assert got == norm
        assert {(r.source_file, r.line_number) for r in quarantine.collect()} == rejected


def test_read_export_files_numbers_lines(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    # Invented export with a byte-order mark, a quoted rent and a bad date.
    (folder / "a.csv").write_text("﻿" + LEASE_CSV_HEADER + "\nR1,P1,2024-01-01,,,\"2,450\"\n"
                                  "R2,P1,2024-02-30,,,100\r\nR3,P2,2024-03-01,2025-03-01,,1500\n\n")
    lines = lease_csv.read_export_lines(spark, str(folder))
    loaded, quarantine = lease_csv.parse_lease_lines(lines)
    assert [(r.resident_id, r.line_number) for r in loaded.collect()] == [("R3", 4)]
    reasons = {r.line_number: r.reason for r in quarantine.collect()}
    assert reasons == {2: "bad_rent", 3: "bad_date"}


def test_line_numbers_survive_many_splits(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    # Invented exports: one large file read in many splits, and two small ones.
    texts = {
        "big.csv": [LEASE_CSV_HEADER] + [f"R{i},P{i % 7},2024-01-01,,,{1000 + i}" for i in range(4000)],
        "small.csv": [LEASE_CSV_HEADER, "S1,P1,2024-01-01,,,900"],
        "tiny.csv": [LEASE_CSV_HEADER],
    }
    for name, rows in texts.items():
        (folder / name).write_text("\n".join(rows) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = lease_csv.read_export_lines(spark, str(folder))
        got = {(r.source_file.rsplit("/", 1)[-1], r.line_number): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = {(name, i + 1): text for name, rows in texts.items() for i, text in enumerate(rows)}
    assert got == expected


def test_fields_written_by_hand(spark):
    """Invented lines: a stray quote, a comma in quotes, doubled quotes and empty fields."""
    texts = [LEASE_CSV_HEADER, 'R1,P"1,2024-01-01,2025-01-01,,1500', '"R,2",P1,,,,', '"R""3",P1,,,,7', ",P1,,,,", "R5,P1,,,,,", 'R6,"P1,,,,']
    lines = spark.createDataFrame([("a.csv", i, t) for i, t in enumerate(texts, 1)], "source_file string, line_number long, line string")
    loaded, quarantine = lease_csv.parse_lease_lines(lines)
    assert [(r.resident_id, r.property_id, r.rent_amount) for r in loaded.orderBy("line_number").collect()] == [
        ("R1", 'P"1', 1500), ("R,2", "P1", None), ('R"3', "P1", 7), ("R6", '"P1', None)]
    assert {r.line_number: r.reason for r in quarantine.collect()} == {5: "resident_id_empty", 6: "field_count"}
