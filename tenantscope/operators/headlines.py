"""The headline figures, today's and those of every past month end, from one read of each table.

Each figure is made of counts that move when a lease or an enrollment begins or ends.
So every row becomes a few *changes*, each in its month, and a count at a month end is the
running sum of its changes.  No row is copied into the months it spans.

Most counts are over pairs of a lease and an enrollment of the same resident.  Such a
count is the product of two running sums, and moves by the product of two changes in the
later one's month.  Changes are therefore summed per resident and month first: a resident
with a third of all enrollments meets its leases as one short list.

The figures of the tables as stored come from the same counts, taken at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.functions.expressions import count_if, days_between, is_active, pct, ratio, round_half_away
from tenantscope.operators.facts import lease_facts
from tenantscope.operators.metrics import DEFAULT_EXCLUDE, excluded_ids
from tenantscope.operators.timeline import AS_OF, FIRST_MONTH, _month_count, _month_grid, month_index
from tenantscope.sources.tables import Portfolio

#: The market and the site that the findings are about.
CITY, SITE = "Alexandria", "P017"

SUMMARY_FIGURES = ("active_units", "monthly_recurring_revenue", "carr", "activation_rate_pct", "avg_benefits_per_resident")
BRIEF_FIGURES = ("alexandria_churn_pct", "rest_churn_pct", "alexandria_lift_pct", "residents_retained",
                 "carr_preserved", "early_churn_pct", "late_churn_pct", "p017_null_activation_pct",
                 "portfolio_null_activation_pct")

#: Counts over leases, over leases with their property rows, over residents, and over lease and enrollment pairs.
COUNTS = ("active_units", "active_residents",
          "market_leases", "market_churned", "city_leases", "city_churned",
          "activators", "activators_churned", "early", "early_churned",
          "benefits_held", "fees", "fees_known",
          "enrolled", "activated", "kept_enrolled", "kept_activated", "site_enrolled", "site_activated")

# A month in which a change happens, from two dates: NULL if it has not happened.
MonthOf = Callable[[Column], Column]


def _change(month: Column, **amounts: Column) -> Column:
    """By how much counts change in a month; those not named stay as they are."""
    zero = F.lit(0).cast("long")
    return F.struct(month.alias("month"), *[amounts.get(name, zero).cast("long").alias(name) for name in COUNTS])


def _property_rows(p: Portfolio, city: str) -> DataFrame:
    """Per property_id: its rows (``market``) and those in ``city``."""
    return (p.properties.where(F.col("property_id").isNotNull()).groupBy("property_id")
            .agg(F.count(F.lit(1)).alias("market"), count_if(F.col("city") == city).alias("city")))


def _lease_changes(p: Portfolio, begun: MonthOf, happened: MonthOf, city: str, site: str, exclude) -> DataFrame:
    """Per resident and month: what begins and ends among the resident's leases.

    A resident who moved out on several dates counts once for each (``moved``), and once
    more while any lease is active (``present``).  Leases without a resident_id are one resident.
    """
    c, one = F.col, F.lit(1)
    known = F.coalesce(c("property_id"), F.lit(""))
    out = happened(c("move_out_date"))
    leases = (p.leases.withColumn("start", begun(c("lease_start_date"))).where(c("start").isNotNull())
              .join(_property_rows(p, city), "property_id", "left")
              .select("resident_id", "start", F.greatest("start", out).alias("_later"), out.isNotNull().alias("gone"),
                      F.when(out.isNotNull(), c("move_out_date")).alias("move_out_date"), "market", "city",
                      (c("property_id").isNotNull() & ~known.isin(excluded_ids(exclude))).alias("kept"),
                      (known == site).alias("site"))
              .groupBy("resident_id", "move_out_date", "gone", "start", "_later")
              .agg(F.count(one).alias("leases"), count_if(c("kept")).alias("kept"), count_if(c("site")).alias("site"),
                   F.coalesce(F.sum("market"), F.lit(0)).alias("market"), F.coalesce(F.sum("city"), F.lit(0)).alias("city"))
              # One exchange serves all that follows per resident; what crosses it is reduced already.
              .repartition("resident_id"))
    same_move_out = Window.partitionBy("resident_id", "move_out_date").orderBy("start")
    leases = leases.withColumn("first", (F.row_number().over(same_move_out) == 1).cast("long"))
    names = ("leases", "active", "kept", "site", "market", "city", "market_churned", "city_churned", "moved")

    def change(month, **amounts):
        return F.struct(month.alias("month"), *[amounts.get(n, F.lit(0)).cast("long").alias(n) for n in names])

    starts = change(c("start"), leases=c("leases"), active=c("leases"), kept=c("kept"), site=c("site"),
                    market=c("market"), city=c("city"))
    ends = change(c("_later"), active=-c("leases"), market_churned=c("market"), city_churned=c("city"), moved=c("first"))
    changes = (leases.select("resident_id", F.inline(F.when(c("gone"), F.array(starts, ends)).otherwise(F.array(starts))))
               .groupBy("resident_id", "month").agg(*[F.sum(n).alias(n) for n in names]))
    months = Window.partitionBy("resident_id").orderBy("month")
    is_present = (F.sum("active").over(months.rowsBetween(Window.unboundedPreceding, 0)) > 0).cast("long")
    return (changes.withColumn("_is_present", is_present)
            .withColumn("present", c("_is_present") - F.lag("_is_present", 1, 0).over(months)))


def _enrollment_changes(p: Portfolio, begun: MonthOf, happened: MonthOf, days: int) -> DataFrame:
    """One row per resident: the changes among its enrollments, at most one a month, and the months
    of its first activation and of its first one within ``days`` days."""
    c, fee = F.col, F.col("monthly_fee")
    names = ("rows", "with_id", "activated", "quick", "fee", "fee_known")

    def change(month, **amounts):
        return F.struct(month.alias("month"), *[amounts.get(n, F.lit(0)).cast("long").alias(n) for n in names])

    fees = dict(fee=F.coalesce(fee, F.lit(0)), fee_known=fee.isNotNull().cast("long"))
    quick = F.coalesce(days_between("enrollment_date", "activation_date") <= days, F.lit(False))
    moments = F.array(
        change(c("start"), rows=F.lit(1), with_id=c("enrollment_id").isNotNull()),
        F.when(c("active").isNotNull(), change(F.greatest("start", "active"), activated=F.lit(1), quick=quick, **fees)),
        F.when(c("active").isNotNull() & c("end").isNotNull(),
               change(F.greatest("start", "active", "end"), **{name: -amount for name, amount in fees.items()})))
    changes = (p.enrollments.where(c("resident_id").isNotNull())
               .withColumns({"start": begun(c("enrollment_date")), "active": happened(c("activation_date")),
                             "end": happened(c("cancellation_date"))}).where(c("start").isNotNull())
               .select("resident_id", F.inline(F.filter(moments, lambda m: m.isNotNull())))
               .groupBy("resident_id", "month").agg(*[F.sum(n).alias(n) for n in names]))
    return changes.groupBy("resident_id").agg(
        F.collect_list(F.struct("month", *names)).alias("enrollments"),
        F.min(F.when(c("activated") > 0, c("month"))).alias("activator_from"),
        F.min(F.when(c("quick") > 0, c("month"))).alias("early_from"))


def _monthly_changes(p: Portfolio, begun: MonthOf, happened: MonthOf, city: str, site: str, exclude, days: int) -> DataFrame:
    """By how much each of ``COUNTS`` changes in each month."""
    c = F.col
    own = _change(c("month"), active_units=c("active"), active_residents=c("present"), market_leases=c("market"),
                  market_churned=c("market_churned"), city_leases=c("city"), city_churned=c("city_churned"))
    groups = c("present") + c("moved")
    speeds = F.array(
        F.when(c("activator_from").isNotNull(),
               _change(F.greatest("month", "activator_from"), activators=groups, activators_churned=c("moved"))),
        F.when(c("early_from").isNotNull(),
               _change(F.greatest("month", "early_from"), early=groups, early_churned=c("moved"))))
    pairs = F.transform(F.coalesce("enrollments", F.array()), lambda e: _change(
        F.greatest(c("month"), e["month"]), benefits_held=c("active") * e["with_id"],
        fees=c("active") * e["fee"], fees_known=c("active") * e["fee_known"],
        enrolled=c("leases") * e["rows"], activated=c("leases") * e["activated"],
        kept_enrolled=c("kept") * e["rows"], kept_activated=c("kept") * e["activated"],
        site_enrolled=c("site") * e["rows"], site_activated=c("site") * e["activated"]))
    changes = F.concat(F.array(own), F.filter(speeds, lambda s: s.isNotNull()), pairs)
    return (_lease_changes(p, begun, happened, city, site, exclude)
            .join(_enrollment_changes(p, begun, happened, days), "resident_id", "left")
            .select(F.inline(changes)).groupBy("month").agg(*[F.sum(name).alias(name) for name in COUNTS]))


def _figures() -> dict[str, Column]:
    """Each headline figure from the counts."""
    c = F.col
    missing = lambda activated, enrolled: pct(c(enrolled) - c(activated), c(enrolled))
    own = ratio(c("city_churned"), c("city_leases"))
    rest = ratio(c("market_churned") - c("city_churned"), c("market_leases") - c("city_leases"))
    retained = F.greatest(F.lit(0.0), own - rest) * c("city_leases")
    mrr = F.when(c("fees_known") > 0, c("fees"))
    of_city = lambda value: F.when(c("city_leases") > 0, value)
    of_rest = lambda value: of_city(F.when(rest.isNotNull(), value))
    return {
        "active_units": c("active_units"),
        "monthly_recurring_revenue": mrr,
        "carr": mrr * 12,
        "activation_rate_pct": pct(c("kept_activated"), c("kept_enrolled")),
        "avg_benefits_per_resident": round_half_away(ratio(c("benefits_held"), c("active_residents")), 2),
        "alexandria_churn_pct": round_half_away(own * 100, 1),
        "rest_churn_pct": of_city(round_half_away(rest * 100, 1)),
        "alexandria_lift_pct": round_half_away(F.when(rest != 0, (own / rest - 1) * 100), 1),
        "residents_retained": of_rest(round_half_away(retained, 0)),
        "carr_preserved": of_rest(round_half_away(F.when(c("active_units") != 0, retained * (mrr * 12) / c("active_units")), 0)),
        "early_churn_pct": pct(c("early_churned"), c("early")),
        "late_churn_pct": pct(c("activators_churned") - c("early_churned"), c("activators") - c("early")),
        "p017_null_activation_pct": missing("site_activated", "site_enrolled"),
        "portfolio_null_activation_pct": F.when(c("site_enrolled") > 0, missing("activated", "enrolled")),
    }


def _as_rows(counts: DataFrame, names, *keys: str) -> DataFrame:
    """One row per figure, its value a double."""
    figures = _figures()
    rows = F.array(*[F.struct(F.lit(name).alias("figure"), figures[name].cast("double").alias("value")) for name in names])
    return counts.select(*keys, F.inline(rows))


def _present_counts(p: Portfolio, city: str, site: str, exclude, days: int) -> DataFrame:
    """One row with ``COUNTS`` of the tables as stored.

    No dates are needed but those of move-outs, so leases are summed per property before they meet the property rows.
    """
    c = F.col
    active, resident = is_active(), c("l_group").isNotNull()
    activator = resident & (c("e_activated") > 0)
    early = activator & (c("e_fastest_lag") <= days)
    pairs = lambda column: F.sum(c("l_rows") * c(column))
    per_property = lease_facts(p).groupBy("property_id").agg(
        F.sum("l_rows").alias("leases"), F.sum(F.when(~active, c("l_rows"))).alias("churned"),
        F.sum(F.when(active, c("l_rows"))).alias("active_units"), count_if(active & resident).alias("active_residents"),
        count_if(activator).alias("activators"), count_if(activator & ~active).alias("activators_churned"),
        count_if(early).alias("early"), count_if(early & ~active).alias("early_churned"),
        F.sum(F.when(active, c("l_rows") * c("e_with_id"))).alias("benefits_held"),
        F.sum(F.when(active, c("l_rows") * c("e_live_fee"))).alias("fees"),
        F.count(F.when(active, c("e_live_fee"))).alias("fees_known"),
        pairs("e_rows").alias("enrolled"), pairs("e_activated").alias("activated"))
    rows = _property_rows(p, city)
    known = F.coalesce(c("property_id"), F.lit(""))
    kept, of_site = c("property_id").isNotNull() & ~known.isin(excluded_ids(exclude)), known == site
    derived = {"market_leases": c("leases") * c("market"), "market_churned": c("churned") * c("market"),
               "city_leases": c("leases") * c("city"), "city_churned": c("churned") * c("city"),
               "kept_enrolled": F.when(kept, c("enrolled")), "kept_activated": F.when(kept, c("activated")),
               "site_enrolled": F.when(of_site, c("enrolled")), "site_activated": F.when(of_site, c("activated"))}
    return per_property.join(rows, "property_id", "left").agg(
        *[F.coalesce(F.sum(derived.get(name, c(name))), F.lit(0)).alias(name) for name in COUNTS])


def headline_figures(p: Portfolio, names=SUMMARY_FIGURES + BRIEF_FIGURES, city: str = CITY, site: str = SITE,
                     exclude=DEFAULT_EXCLUDE, days: int = 7) -> DataFrame:
    """The named figures of the tables as stored, one row each; NULL where there is nothing to count.

    The figures named after a market and a site are about ``city`` and ``site``.
    """
    return _as_rows(_present_counts(p, city, site, exclude, days), names)


def headline_trend(p: Portfolio, as_of: str = AS_OF, first_month: str = FIRST_MONTH, city: str = CITY, site: str = SITE,
                   exclude=DEFAULT_EXCLUDE, days: int = 7) -> DataFrame:
    """Every headline figure as it stood at each month end, from ``first_month`` to the month of ``as_of``.

    Leases and enrollments count from their start date, and not at all without one; move-outs,
    activations and cancellations count from their own dates.  Properties are taken as stored.
    So no figure changes with what is dated after its month.
    """
    n = _month_count(first_month, as_of)

    def happened(date: Column) -> Column:
        month = F.greatest(month_index(date, first_month), F.lit(0))
        return F.when(date.isNotNull() & (month < n), month)

    changes = _monthly_changes(p, happened, happened, city, site, exclude, days)
    so_far = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    levels = (_month_grid(p.leases.sparkSession, max(n, 0), first_month).join(changes, F.col("i") == F.col("month"), "left")
              .select("i", "year_month", *[F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(name) for name in COUNTS]))
    return _as_rows(levels.orderBy("i"), SUMMARY_FIGURES + BRIEF_FIGURES, "year_month")
