"""Streams give the batch answer whatever the batch split, across a stop and restart."""

import pyarrow.parquet as pq
import pytest
from tenantscope.streaming import enrollments as streams
from tenantscope.sources.schemas import ENROLLMENTS_SCHEMA, LEASES_SCHEMA
from tests.oracle_support import duck, same_rows
from tests.portfolio_builder import d, enr


def _split(src: str, dest_dir, name: str, parts: int, upto: int):
    """Write the first ``upto`` of ``parts`` slices of a table as separate files, in order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    folder = dest_dir / f"{name}.parquet"
    folder.mkdir(exist_ok=True)
    for i in range(upto):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i:03d}.parquet")


@pytest.fixture
def staged(tmp_path, data_root):
    src = f"{data_root}/odd"
    data = tmp_path / "data"
    data.mkdir()
    _split(f"{src}/resident_leases.parquet", data, "resident_leases", 1, 1)

    def add(upto, parts=6):
        _split(f"{src}/benefit_enrollments.parquet", data, "benefit_enrollments", parts, upto)
        _split(f"{src}/resident_leases.parquet", data, "resident_leases", 1, 1)
        return str(data)
    return src, add, tmp_path


def _resume(job, add, tmp_path, **kw):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    job(kw["spark"], add(2), out, ck, max_files_per_trigger=1)   # first run sees two files, then stops
    job(kw["spark"], add(6), out, ck, max_files_per_trigger=2)   # restart after more files arrived
    return kw["spark"].read.parquet(out)


def test_quality_counts_resume_without_double_counting(spark, staged):
    src, add, tmp = staged
    got = _resume(streams.enrollment_quality_stream, add, tmp, spark=spark).collect()
    ok, why = same_rows(got, duck(src).execute(streams.ENROLLMENT_QUALITY_SQL).fetchall())
    assert ok, why


def test_daily_counts_include_late_rows(spark, staged):
    src, add, tmp = staged
    got = _resume(streams.daily_enrollments_stream, add, tmp, spark=spark).collect()
    ok, why = same_rows(got, duck(src).execute(streams.DAILY_ENROLLMENTS_SQL).fetchall())
    assert ok, why


def test_lease_upsert_keeps_the_last_row(spark, tmp_path, data_root):
    import pandas as pd
    src = f"{data_root}/odd"
    data = tmp_path / "data"
    data.mkdir()
    table = pq.read_table(f"{src}/resident_leases.parquet")
    folder = data / "resident_leases.parquet"
    folder.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), folder / "part-000.parquet")
    out, bad, ck = (str(tmp_path / x) for x in ("out", "bad", "ck"))
    streams.lease_upsert_stream(spark, str(data), out, bad, ck)
    pq.write_table(table.slice(half), folder / "part-001.parquet")
    streams.lease_upsert_stream(spark, str(data), out, bad, ck)
    df = table.to_pandas()
    last = df[df.resident_id.notna()].groupby("resident_id").tail(1).set_index("resident_id")
    got = {r.resident_id: (r.property_id, r.rent_amount, r.move_out_date) for r in streams.read_merged_leases(spark, out).collect()}
    assert len(got) == len(last)
    for rid, r in last.iterrows():
        mo = None if pd.isna(r.move_out_date) else r.move_out_date
        rent = None if pd.isna(r.rent_amount) else int(r.rent_amount)
        assert got[rid] == (r.property_id, rent, mo), rid
    assert spark.read.parquet(bad).count() == int(df.resident_id.isna().sum())


def test_lease_upsert_merges_old_batches(spark, tmp_path):
    """Invented corrections, one a batch.  Readers skip merged batches, also when merging is stopped or repeated."""
    folder, out, bad, ck = (str(tmp_path / x) for x in ("data", "out", "bad", "ck"))
    for batch in range(5):
        rows = [("R1", "P001", None, None, None, 1000 + batch), (f"R-{batch}", "P002", None, None, None, batch)]
        spark.createDataFrame(rows, LEASES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/resident_leases.parquet")
        streams.lease_upsert_stream(spark, folder, out, bad, ck, compact_every=2)
    expected = {"R1": 1004} | {f"R-{i}": i for i in range(5)}

    def table():
        merged = streams.read_merged_leases(spark, out)
        folders = {path.split(out)[1].rpartition("/")[0] for path in merged.inputFiles()}
        return {r.resident_id: r.rent_amount for r in merged.collect()}, {f for f in folders if "_compacted" in f}

    assert table() == (expected, {"/_compacted/batch_id=3"})
    spark.createDataFrame([("R1", "P001", None, None, None, -1)], LEASES_SCHEMA).write.parquet(f"{out}/_compacted/_staging/batch_id=4/stopped")
    streams.compact_merged_leases(spark, out)   # the latest batch may still be written, so nothing is left to merge
    assert table() == (expected, {"/_compacted/batch_id=3"})
    streams.compact_merged_leases(spark, out, before=5)
    streams.compact_merged_leases(spark, out, before=5)
    assert table() == (expected, {"/_compacted/batch_id=4"})
    plan = streams.read_merged_leases(spark, out)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan


def test_weekly_watermarked_counts_final_weeks(spark, tmp_path, data_root):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    streams.weekly_enrollments_watermarked(spark, f"{data_root}/sf0.01", out, ck)
    rows = spark.read.parquet(out).collect()
    assert rows
    for r in rows:
        assert r.week_start.weekday() == 0 and (r.week_end - r.week_start).days == 6
    exact = dict(duck(f"{data_root}/sf0.01").execute("""
        select date_trunc('week', enrollment_date)::date, count(*) from benefit_enrollments
        where enrollment_date is not null group by 1""").fetchall())
    # A single batch has no late rows, so every finalised week is exact.
    for r in rows:
        assert r.enrollments == exact[r.week_start]


def test_weekly_counts_report_late_rows_and_ignore_future_dates(spark, tmp_path):
    """Invented enrollments: one dated far ahead, and one that arrives months late."""
    folder = tmp_path / "data"

    def add(*days):
        table = spark.createDataFrame([enr(f"E{day}", "R1", en=d(day)) for day in days], ENROLLMENTS_SCHEMA)
        table.coalesce(1).write.mode("append").parquet(f"{folder}/benefit_enrollments.parquet")
        return streams.weekly_enrollments_watermarked(spark, str(folder), str(tmp_path / "out"), str(tmp_path / "ck"))

    first = add("2024-01-02", "2999-01-01")
    assert (streams.late_rows(first), streams.future_rows(first)) == (0, 1)
    assert streams.late_rows(add("2024-01-03", "2024-06-05")) == 0
    assert streams.late_rows(add("2024-01-04")) == 1
    assert [(str(r.week_start), r.enrollments) for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [("2024-01-01", 2)]


def test_reminders_go_to_enrollments_without_activation(spark, tmp_path, data_root):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    streams.activation_reminder_stream(spark, f"{data_root}/odd", out, ck)
    expected = duck(f"{data_root}/odd").execute(streams.ACTIVATION_REMINDERS_SQL).fetchall()
    ok, why = same_rows(spark.read.parquet(out).collect(), expected)
    assert ok and expected, why


def test_reminders_wait_for_their_day(spark, tmp_path):
    """Invented enrollments that arrive a file at a time; the stream stops after each."""
    folder, out, ck = str(tmp_path / "data"), str(tmp_path / "out"), str(tmp_path / "ck")

    def add(*rows):
        rows = [(i, "R1", "pet", d(enrolled), d(active), d(ended), 10) for i, enrolled, active, ended in rows]
        spark.createDataFrame(rows, ENROLLMENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/benefit_enrollments.parquet")
        streams.activation_reminder_stream(spark, folder, out, ck)
        return sorted((r.enrollment_id, str(r.reminder_date)) for r in spark.read.schema(
            "enrollment_id string, reminder_date date").parquet(out).collect())

    assert add(("E1", "2024-01-01", None, None), ("E2", "2024-01-01", None, None), ("E3", "2024-01-02", None, "2024-01-04"),
               (None, "2024-01-01", None, None), ("E4", None, None, None), ("E5", "2999-01-01", None, None)) == []
    # E1 is activated in time, in a row of its own; it is only the eighth day.
    assert add(("E1", "2024-01-01", "2024-01-08", None), ("E6", "2024-01-08", "2024-01-20", None)) == []
    told = [("E2", "2024-01-08")]
    assert add(("E7", "2024-01-09", None, None)) == told
    # Too late for E2, which is not told again.
    assert add(("E2", "2024-01-01", None, None), ("E8", "2024-01-16", None, None)) == [*told, ("E6", "2024-01-15")]
