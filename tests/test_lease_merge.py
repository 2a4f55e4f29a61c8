"""Merging export files into the lease table: hand-worked files, and a plain replay.  All rows are invented."""

from tenantscope import jobs
from tenantscope.operators.cleanse import latest_per_key
from tenantscope.operators.lease_merge import merge_exports
from tenantscope.sources.lease_csv import check_lease_lines
from tenantscope.sources.schemas import LEASE_COLUMNS, LEASE_CSV_HEADER
from tenantscope.sources.tables import EXPORT_LINES, LEASES, read_table
from tests.portfolio_builder import lease, write_tables

FILES = {
    "b.csv": [LEASE_CSV_HEADER, "R1,P001,2023-01-01,2024-01-01,,2100", "R3,P002,2023-02-01,2024-02-01,,1500", "broken"],
    "a.csv": [LEASE_CSV_HEADER, "R1,P001,2023-01-01,2024-01-01,,2000", "R1,P001,2023-01-01,2024-01-01,,2050",
              "R1,P001,2023-01-01,2024-01-01,,2050", "R2,P001,2023-01-01,2024-01-01,2023-05-05,2000", ""],
    "c.csv": [LEASE_CSV_HEADER],
    "d.csv": ["no header", "R1,P001,2023-01-01,2024-01-01,,9"],
}


def tables(spark, folder):
    lines = [(name, number, line) for name, text in FILES.items() for number, line in enumerate(text, 1)]
    return write_tables(spark, folder, resident_leases=[lease("R1", rent=1), lease("R1"), lease("R2"), lease(None)], lease_export_lines=lines)


def test_counts_per_file(spark, tmp_path):
    found = jobs.lease_export_merge(spark, tables(spark, tmp_path))
    assert found.columns == ["source_file", "inserted", "updated", "unchanged", "rejected"]
    assert sorted(map(tuple, found.collect())) == [("a.csv", 0, 2, 2, 0), ("b.csv", 1, 1, 0, 1), ("c.csv", 0, 0, 0, 0), ("d.csv", 0, 0, 0, 2)]


def merged(leases, lines):
    return merge_exports(leases, lines, check_lease_lines(lines))


def test_a_second_merge_changes_nothing(spark, tmp_path):
    folder = tables(spark, tmp_path)
    lines = read_table(spark, folder, EXPORT_LINES)
    once, _ = merged(latest_per_key(read_table(spark, folder, LEASES), "resident_id", LEASE_COLUMNS), lines)
    rents = {r.resident_id: r.rent_amount for r in once.collect()}
    assert rents == {"R1": 2100, "R2": 2000, "R3": 1500}
    assert sorted(merged(once, lines)[0].collect()) == sorted(once.collect())


def test_equals_a_replay_line_by_line(spark, data_root):
    folder = f"{data_root}/odd"
    lines = read_table(spark, folder, EXPORT_LINES)
    leases = latest_per_key(read_table(spark, folder, LEASES), "resident_id", LEASE_COLUMNS).select(*LEASE_COLUMNS)
    table = {r[0]: tuple(r)[1:] for r in leases.collect()}
    counts = {r[0]: [0, 0, 0, 0] for r in lines.select("source_file").distinct().collect()}
    for r in sorted(check_lease_lines(lines).collect(), key=lambda r: (r.source_file, r.line_number)):
        new = tuple(r[c] for c in LEASE_COLUMNS[1:])
        if r.reason:
            counts[r.source_file][3] += 1
            continue
        counts[r.source_file][0 if r.resident_id not in table else 2 if table[r.resident_id] == new else 1] += 1
        table[r.resident_id] = new
    result, report = merged(leases, lines)
    assert {r[0]: list(r)[1:] for r in report.collect()} == counts
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == table
