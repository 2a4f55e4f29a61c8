"""Business definitions and numeric helpers, each a built-in Spark ``Column``.

State is encoded by which dates are NULL:

* a resident (lease row) is *active* while ``move_out_date`` is NULL and has
  *churned* once it is set, early or at term, whatever its date;
* an enrollment is *activated* once ``activation_date`` is set, even if later
  cancelled, and *live* when activated and not cancelled;
* a live enrollment of an active resident is *billable*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_active(move_out: Column | str = "move_out_date") -> Column:
    return col(move_out).isNull()


def is_churned(move_out: Column | str = "move_out_date") -> Column:
    return col(move_out).isNotNull()


def is_activated(activation: Column | str = "activation_date") -> Column:
    return col(activation).isNotNull()


def is_live(activation: Column | str = "activation_date",
            cancellation: Column | str = "cancellation_date") -> Column:
    return col(activation).isNotNull() & col(cancellation).isNull()


def round_half_away(x: Column, digits: int = 0) -> Column:
    """Round half away from zero after scaling, as ``round(x * 10^d) / 10^d``.

    Scaling first makes e.g. 9/2000*100 round to 0.5, which is what SQL engines
    that scale the double give; Spark's ``round(x, d)`` would give 0.4.
    """
    scale = float(10 ** digits)
    if digits == 0:
        return F.round(x.cast("double"), 0)
    return F.round(x.cast("double") * F.lit(scale), 0) / F.lit(scale)


def ratio(n: Column, d: Column) -> Column:
    """n / d as a double, NULL (not an error) when d is 0 or NULL."""
    return F.try_divide(n.cast("double"), d.cast("double"))


def pct(n: Column, d: Column, digits: int = 1) -> Column:
    """Percentage n / d * 100 rounded half away from zero; NULL when d is 0."""
    return round_half_away(ratio(n, d) * F.lit(100.0), digits)


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` holds; 0 on no rows."""
    return F.count(F.when(cond, F.lit(1)))


def sum_if(cond: Column) -> Column:
    """Like ``count_if`` but NULL on no rows, as an ungrouped SQL ``sum(case ...)``."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``.

    January 31 to February 1 is one month; Spark's ``months_between`` would give
    a fraction, so year and month arithmetic is used instead.
    """
    s, e = col(start), col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("long")


def cohort_month(start: Column | str = "lease_start_date") -> Column:
    """First day of the lease-start month, as a DATE."""
    return F.trunc(col(start), "month")


def yyyy_mm(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def days_between(start: Column | str, end: Column | str) -> Column:
    return F.datediff(col(end), col(start)).cast("long")


def as_date(value) -> Column:
    return F.to_date(F.lit(str(value)))


def normal_label(c: Column) -> Column:
    """Trim white space, lower-case, and fold runs of spaces/underscores to one ``_``."""
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"[ _]+", "_")
