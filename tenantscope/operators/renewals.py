"""What happens at the end of a lease term: renewals, the rent roll they leave, and how rent increases bear on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.functions.expressions import as_date, is_churned, pct, ratio, round_half_away
from tenantscope.operators.cleanse import latest_per_key
from tenantscope.operators.metrics import resident_facts
from tenantscope.session import checkpoint_root
from tenantscope.sources.schemas import LEASE_COLUMNS, RENEWAL_COLUMNS
from tenantscope.sources.tables import Portfolio

AS_OF = "2025-01-31"


def renewal_outcomes(p: Portfolio, renewals: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Leases past their scheduled end, per city: renewed, month to month, or moved out.

    A lease counts once it has reached its end, for each property row with its
    property_id.  It is renewed if any renewal of its resident ends later than it does.
    Outcomes are counted per property before the city is looked up.
    """
    c = F.col
    reached = p.leases.where((c("lease_end_date") < as_date(as_of))
                             & (c("move_out_date").isNull() | (c("move_out_date") >= c("lease_end_date"))))
    last_terms = (renewals.where(c("resident_id").isNotNull()).groupBy("resident_id")
                  .agg(F.max("term_end_date").alias("_last_term_end")))
    renewed = F.coalesce(c("_last_term_end") > c("lease_end_date"), F.lit(False))
    outcomes = {
        "renewed_in_place": renewed & ~is_churned(),
        "month_to_month": ~renewed & ~is_churned(),
        "moved_out_after_renewal": renewed & is_churned(),
        "moved_out_without_renewal": ~renewed & is_churned(),
    }
    per_property = (reached.join(last_terms, "resident_id", "left").groupBy("property_id")
                    .agg(*[F.count(F.when(is_so, 1)).alias(name) for name, is_so in outcomes.items()]))
    cities = p.properties.groupBy("property_id", "city").agg(F.count(F.lit(1)).alias("_rows"))
    per_city = per_property.join(cities, "property_id").groupBy("city").agg(
        *[F.sum(c(name) * c("_rows")).alias(name) for name in outcomes])
    leases = sum((c(name) for name in outcomes), F.lit(0)).cast("long")
    return per_city.select("city", leases.alias("leases"), *outcomes,
                           pct(c("renewed_in_place") + c("moved_out_after_renewal"), leases).alias("renewal_rate_pct"))


RENEWAL_OUTCOMES_SQL = """
with kept as (
  select p.city, l.move_out_date is not null as gone,
         exists (select 1 from lease_renewals r
                 where r.resident_id = l.resident_id and r.term_end_date > l.lease_end_date) as renewed
  from resident_leases l join rental_properties p using (property_id)
  where l.lease_end_date < date '2025-01-31'
    and (l.move_out_date is null or l.move_out_date >= l.lease_end_date))
select city, count(*), count(*) filter (renewed and not gone), count(*) filter (not renewed and not gone),
       count(*) filter (renewed and gone), count(*) filter (not renewed and gone),
       round(count(*) filter (renewed) * 100.0 / count(*), 1)
from kept group by city
"""


def rent_roll(p: Portfolio, renewals: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Every resident in place on ``as_of`` with the term and rent then in force, and their live benefit fees.

    Each resident's and each renewal's last row counts.  Of the renewals whose term
    has begun, the latest applies; without one, the lease itself does.
    """
    c, today = F.col, as_date(as_of)
    leases = (latest_per_key(p.leases, "resident_id", LEASE_COLUMNS)
              .where((c("lease_start_date") <= today) & (c("move_out_date").isNull() | (c("move_out_date") > today))))
    terms = (latest_per_key(renewals, "renewal_id", RENEWAL_COLUMNS)
             .where(c("resident_id").isNotNull() & (c("term_start_date") <= today)).groupBy("resident_id")
             .agg(F.max_by(F.struct("term_end_date", "rent_amount"), F.struct("term_start_date", "renewal_id")).alias("_term")))
    fees = resident_facts(p).select("resident_id", c("live_fee_sum").alias("benefit_fees"))
    in_force = lambda renewed, leased: F.when(c("_term").isNotNull(), c(f"_term.{renewed}")).otherwise(c(leased))
    return (leases.join(terms, "resident_id", "left").join(fees, "resident_id", "left")
            .select("resident_id", "property_id", in_force("term_end_date", "lease_end_date").alias("term_end_date"),
                    in_force("rent_amount", "rent_amount").alias("monthly_rent"), "benefit_fees")
            .select("resident_id", "property_id", "term_end_date", "monthly_rent",
                    (c("term_end_date") < today).alias("month_to_month"), "benefit_fees"))


def renewal_rent_response(p: Portfolio, renewals: DataFrame, as_of: str = AS_OF, lowest: int = -10, highest: int = 30) -> DataFrame:
    """How often terms were renewed again, by the rent increase that they had begun with.

    A term that began with a renewal and whose end is past counts once, under its increase
    over the term before, in whole percent; those beyond ``lowest`` and ``highest`` count with
    them.  It was renewed if the resident has a later term.  Each lease's and each renewal's last
    row counts, and of terms that start on one day the renewal signed last.  Increases that
    residents turned down are not on record, so this is the response to increases lived with.

    ``fitted_rate_pct`` is the closest rate that never rises with the increase (isotonic
    regression, weighted by terms), which evens out steps with few terms.
    """
    from pyspark.ml.regression import IsotonicRegression

    c = F.col
    first = (latest_per_key(p.leases, "resident_id", LEASE_COLUMNS)
             .select("resident_id", c("lease_start_date").alias("start"), c("lease_end_date").alias("end"),
                     c("rent_amount").alias("rent"), F.lit(None).cast("date").alias("signed"), F.lit(0).cast("long").alias("id")))
    later = (latest_per_key(renewals, "renewal_id", RENEWAL_COLUMNS)
             .select("resident_id", c("term_start_date").alias("start"), c("term_end_date").alias("end"),
                     c("rent_amount").alias("rent"), c("signed_date").alias("signed"), c("renewal_id").alias("id")))
    # One term per resident and day, so that no resident's list of terms grows with the data.
    terms = (first.unionByName(later).where(c("resident_id").isNotNull() & c("start").isNotNull()).groupBy("resident_id", "start")
             .agg(F.max_by(F.struct("end", "rent", c("signed").isNotNull().alias("renewal")), F.struct("signed", "id")).alias("_t"))
             .select("resident_id", "start", "_t.*"))
    in_order = Window.partitionBy("resident_id").orderBy("start")
    change = ratio(c("rent") - c("before"), c("before")) * 100
    steps = (terms.withColumns({"before": F.lag("rent").over(in_order), "again": F.lead("start").over(in_order).isNotNull()})
             .where(c("renewal") & (c("end") < as_date(as_of)) & (c("before") > 0) & c("rent").isNotNull())
             .groupBy(F.greatest(F.lit(lowest), F.least(F.lit(highest), F.round(change))).cast("long").alias("increase_pct"))
             .agg(F.count(F.lit(1)).alias("terms"), F.count_if("again").alias("renewed")))
    # At most one row per whole percent; written once, as the fit and its result both read it.
    checkpoint_root(p.leases.sparkSession)
    rates = steps.withColumns({"_rate": ratio(c("renewed"), c("terms")), "_weight": c("terms").cast("double"),
                               "_x": c("increase_pct").cast("double")}).checkpoint()
    if rates.isEmpty():
        fitted = rates.withColumn("_fitted", F.lit(None).cast("double"))
    else:
        fitted = IsotonicRegression(isotonic=False, featuresCol="_x", labelCol="_rate", weightCol="_weight",
                                    predictionCol="_fitted").fit(rates).transform(rates)
    return fitted.select("increase_pct", "terms", "renewed", pct(c("renewed"), c("terms")).alias("renewal_rate_pct"),
                         round_half_away(c("_fitted") * 100, 1).alias("fitted_rate_pct")).orderBy("increase_pct")
