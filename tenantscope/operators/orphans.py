"""Which existing key an orphan key was probably meant to be."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.sources.tables import Portfolio


def _shortened(key: Column) -> Column:
    """The key, and the key without each one of its characters."""
    cut = F.transform(F.sequence(F.lit(1), F.length(key)), lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key))))
    return F.array_distinct(F.array_append(F.when(F.length(key) > 0, cut).otherwise(F.array().cast("array<string>")), key))


def _one_edit(a: Column, b: Column) -> Column:
    """Whether one character is inserted, deleted or replaced, or two neighbours are swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b)
    distance = F.levenshtein(a, b)
    return (distance == 1) | F.when((distance == 2) & (F.length(a) == F.length(b)) & (F.length(a) > 1), swapped).otherwise(False)


def suggest_keys(rows: DataFrame, existing: DataFrame, source_table: str) -> DataFrame:
    """Suggestions for the keys of ``rows`` that are not in ``existing``; both have one column.

    Keys that differ only in case or white space come first.  Where none does, keys
    one edit apart are taken.  Two such keys have a form in common once one character is
    taken from either, so they are found by a join on these forms, not by comparing all keys.

    Existing keys are never broadcast: Spark judges them by their size in the file, but each has a form per character.
    """
    plain = lambda key: F.lower(F.regexp_replace(key, r"(?U)\s", ""))
    known = existing.toDF("candidate").where("candidate is not null").distinct()
    by_merge = lambda keys: keys.hint("merge")
    counted = rows.toDF("orphan_key").where("orphan_key is not null").groupBy("orphan_key").agg(F.count(F.lit(1)).alias("row_count"))
    orphans = counted.join(by_merge(known), counted["orphan_key"] == known["candidate"], "left_anti")
    alike = (orphans.withColumn("plain", plain(F.col("orphan_key"))).join(by_merge(known.withColumn("plain", plain(F.col("candidate")))), "plain")
             .select("orphan_key", "candidate"))
    left = orphans.join(alike, "orphan_key", "left_anti").select("orphan_key", F.explode(_shortened(F.col("orphan_key"))).alias("form"))
    near = (left.join(by_merge(known.select("candidate", F.explode(_shortened(F.col("candidate"))).alias("form"))), "form")
            .select("orphan_key", "candidate").distinct().where(_one_edit(F.col("orphan_key"), F.col("candidate"))))
    found = alike.unionByName(near).groupBy("orphan_key").agg(F.count(F.lit(1)).alias("candidates"), F.min("candidate").alias("first"))
    return orphans.join(found, "orphan_key", "left").select(
        F.lit(source_table).alias("source_table"), "orphan_key", "row_count", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("first")).alias("suggested_key"))


def orphan_key_suggestions(p: Portfolio, renewals: DataFrame) -> DataFrame:
    """For each orphan key of leases, enrollments and renewals, the existing keys it may have meant.

    ``suggested_key`` is given where there is exactly one candidate.  NULL keys mean nothing and are left out.
    """
    residents, properties = p.leases.select("resident_id"), p.properties.select("property_id")
    found = [suggest_keys(p.leases.select("property_id"), properties, "resident_leases"),
             suggest_keys(p.enrollments.select("resident_id"), residents, "benefit_enrollments"),
             suggest_keys(renewals.select("resident_id"), residents, "lease_renewals")]
    return reduce(DataFrame.unionByName, found).orderBy("source_table", F.desc("row_count"), "orphan_key")
