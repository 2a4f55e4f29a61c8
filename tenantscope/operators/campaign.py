"""The first-week activation campaign: who is contacted when, and about how many benefits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.functions.expressions import as_date, count_if
from tenantscope.operators.cleanse import latest_per_key
from tenantscope.sources.schemas import ENROLLMENT_COLUMNS, LEASE_COLUMNS
from tenantscope.sources.tables import Portfolio

AS_OF = "2025-01-31"
#: Contacts by days after enrollment.
CONTACTS = {1: "welcome_email", 3: "sms_reminder", 5: "manager_call", 7: "final_nudge"}


def activation_campaign(p: Portfolio, as_of: str = AS_OF) -> DataFrame:
    """One row per contact with the benefits still to activate on that day.

    What a resident enrolled in on one day is one batch, contacted together.  All
    batches get the welcome; later contacts need a pending benefit, and the manager
    only calls residents who have never activated anything.  A resident who has
    moved out, or has no lease, is not contacted.  Each enrollment's and each
    resident's last row counts, so both tables must be read from files.

    Enrollments are counted per batch before residents are looked up: a resident
    with very many enrollments adds one row per day to the joins.
    """
    c = F.col
    on = lambda days: F.date_add("enrollment_date", days)
    still_open = lambda column, day: c(column).isNull() | (c(column) >= day)
    pending = lambda days: count_if(still_open("activation_date", on(days)) & still_open("cancellation_date", on(days)))
    batches = (latest_per_key(p.enrollments, "enrollment_id", ENROLLMENT_COLUMNS)
               .where(c("resident_id").isNotNull() & c("enrollment_date").isNotNull())
               .groupBy("resident_id", "enrollment_date")
               .agg(F.min("activation_date").alias("activated"), *[pending(days).alias(name) for days, name in CONTACTS.items()]))
    first_activations = batches.groupBy("resident_id").agg(F.min("activated").alias("first_activation"))
    residents = latest_per_key(p.leases, "resident_id", LEASE_COLUMNS).select("resident_id", "move_out_date")
    contacts = F.explode(F.array(*[
        F.struct(F.lit(name).alias("contact"), on(days).alias("contact_date"), c(name).alias("pending_benefits"))
        for days, name in CONTACTS.items()]))
    day = c("contact_date")
    return (batches.join(residents, "resident_id").join(first_activations, "resident_id")
            .select("resident_id", "enrollment_date", "move_out_date", "first_activation", contacts.alias("_contact"))
            .select("*", "_contact.*")
            .where((day <= as_date(as_of)) & (c("move_out_date").isNull() | (c("move_out_date") > day))
                   & ((c("contact") == "welcome_email") | (c("pending_benefits") > 0))
                   & ((c("contact") != "manager_call") | still_open("first_activation", day)))
            .select("resident_id", "enrollment_date", "contact", "contact_date", "pending_benefits"))
