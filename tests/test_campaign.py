"""The activation campaign, over a few invented residents and against a plain version."""

import datetime as dt
from collections import defaultdict

import pandas as pd

from tenantscope import jobs
from tests.portfolio_builder import enr, lease, write_tables


def test_contacts_by_hand(spark, tmp_path):
    leases = [lease("R1"), lease("R2"), lease("R2", out="2023-01-09"), lease("R3"), lease("R4"), lease(None)]
    enrollments = [
        enr("E1", "R1", en="2023-01-05", ac="2023-01-08"), enr("E2", "R1", "air_filter", en="2023-01-05"),  # activated on day 3
        enr("E3", "R2", en="2023-01-05"),  # moves out before the manager would call
        enr("E4", "R3", en="2023-01-05"), enr("E4", "R3", en="2023-01-05", ca="2023-01-06"),  # the last row cancels
        enr("E5", "R4", en="2025-01-29"),  # later contacts lie ahead
        enr("E6", "R9", en="2023-01-05"), enr(None, "R1", en="2023-01-05"), enr("E7", None), enr("E8", "R1", en=None)]
    write_tables(spark, tmp_path, rental_properties=[], resident_leases=leases, benefit_enrollments=enrollments)
    found = sorted((r.resident_id, str(r.contact_date), r.contact, r.pending_benefits) for r in jobs.activation_campaign(spark, str(tmp_path)).collect())
    assert found == [
        ("R1", "2023-01-06", "welcome_email", 2), ("R1", "2023-01-08", "sms_reminder", 2), ("R1", "2023-01-12", "final_nudge", 1),
        ("R2", "2023-01-06", "welcome_email", 1), ("R2", "2023-01-08", "sms_reminder", 1),
        ("R3", "2023-01-06", "welcome_email", 1), ("R4", "2025-01-30", "welcome_email", 1)]


def test_contacts_against_a_plain_version(spark, data_root):
    folder, as_of = f"{data_root}/odd", dt.date(2024, 1, 31)
    rows = pd.read_parquet(f"{folder}/benefit_enrollments.parquet").astype(object)
    rows = rows.where(rows.notna(), None)
    last = {r.enrollment_id: r for r in rows.itertuples() if r.enrollment_id is not None}
    leases = pd.read_parquet(f"{folder}/resident_leases.parquet").astype(object)
    out = dict(zip(leases.resident_id, leases.move_out_date.where(leases.move_out_date.notna(), None), strict=True))
    batches, of_resident = defaultdict(list), defaultdict(list)
    for r in last.values():
        if r.resident_id is not None and r.enrollment_date is not None:
            batches[r.resident_id, r.enrollment_date].append(r)
            of_resident[r.resident_id].append(r.activation_date)
    expected = set()
    for (resident, enrolled), batch in batches.items():
        for days, contact in ((1, "welcome_email"), (3, "sms_reminder"), (5, "manager_call"), (7, "final_nudge")):
            day = enrolled + dt.timedelta(days)
            happened = lambda date, day=day: date is not None and date < day
            pending = sum(not happened(r.activation_date) and not happened(r.cancellation_date) for r in batch)
            in_place = resident in out and (out[resident] is None or out[resident] > day)
            called_off = contact == "manager_call" and any(map(happened, of_resident[resident]))
            if day <= as_of and in_place and (pending or contact == "welcome_email") and not called_off:
                expected.add((resident, enrolled, contact, day, pending))
    found = [tuple(r) for r in jobs.activation_campaign(spark, folder, as_of=str(as_of)).collect()]
    assert len(found) == len(expected) and set(found) == expected
