"""Runnable jobs: each takes ``(spark, data_dir)``, reads the portfolio tables
under ``data_dir`` and returns the analysis as a DataFrame.  Further arguments,
such as ``as_of``, go to the analysis; without them it has its default parameters.  ``data_dir`` holds ``rental_properties.parquet``,
``resident_leases.parquet``, ``benefit_enrollments.parquet`` and
``lease_export_lines.parquet``.

Jobs that publish datasets (cleansed tables, refreshes, exports, streams) write
them under a fresh folder below the session's ``spark.checkpoint.dir`` and
return the table read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantscope.operators import (
    approx,
    benefit_ends,
    campaign,
    capture,
    churn,
    cleanse,
    cohorts,
    evidence,
    findings,
    forecast,
    headlines,
    lease_history as history,
    lease_merge,
    metrics,
    models,
    orphans,
    quality,
    renewals,
    timeline,
)
from tenantscope.plans import dashboards, full_run, refresh, trusted
from tenantscope.plans.publishing import Publisher
from tenantscope.session import checkpoint_root, scratch_folder
from tenantscope.sources import lease_csv
from tenantscope.sources.datasets import exists, publish, read_dataset
from tenantscope.sources.schemas import ENROLLMENT_COLUMNS, LEASE_COLUMNS, PROPERTY_COLUMNS
from tenantscope.sources.tables import EXPORT_LINES, LEASES, RENEWALS, Portfolio, load_portfolio, read_table
from tenantscope.streaming import enrollments as streams


def _p(spark: SparkSession, data_dir: str):
    return load_portfolio(spark, data_dir)


# Data quality
def dq_nulls_properties(spark, data_dir, **options) -> DataFrame:
    return quality.dq_nulls_properties(_p(spark, data_dir), **options)
def dq_nulls_residents(spark, data_dir, **options) -> DataFrame:
    return quality.dq_nulls_residents(_p(spark, data_dir), **options)
def dq_nulls_enrollments(spark, data_dir, **options) -> DataFrame:
    return quality.dq_nulls_enrollments(_p(spark, data_dir), **options)
def dq_duplicate_properties(spark, data_dir, **options) -> DataFrame:
    return quality.dq_duplicate_properties(_p(spark, data_dir), **options)
def dq_duplicate_residents(spark, data_dir, **options) -> DataFrame:
    return quality.dq_duplicate_residents(_p(spark, data_dir), **options)
def dq_duplicate_enrollments(spark, data_dir, **options) -> DataFrame:
    return quality.dq_duplicate_enrollments(_p(spark, data_dir), **options)
def dq_orphan_residents(spark, data_dir, **options) -> DataFrame:
    return quality.dq_orphan_residents(_p(spark, data_dir), **options)
def dq_orphan_enrollments(spark, data_dir, **options) -> DataFrame:
    return quality.dq_orphan_enrollments(_p(spark, data_dir), **options)
def dq_lease_dates(spark, data_dir, **options) -> DataFrame:
    return quality.dq_lease_dates(_p(spark, data_dir), **options)
def dq_move_out_dates(spark, data_dir, **options) -> DataFrame:
    return quality.dq_move_out_dates(_p(spark, data_dir), **options)
def dq_activation_dates(spark, data_dir, **options) -> DataFrame:
    return quality.dq_activation_dates(_p(spark, data_dir), **options)
def dq_cancellation_dates(spark, data_dir, **options) -> DataFrame:
    return quality.dq_cancellation_dates(_p(spark, data_dir), **options)
def dq_rent_range(spark, data_dir, **options) -> DataFrame:
    return quality.dq_rent_range(_p(spark, data_dir), **options)
def dq_fee_range(spark, data_dir, **options) -> DataFrame:
    return quality.dq_fee_range(_p(spark, data_dir), **options)
def dq_missing_activation_by_property(spark, data_dir, **options) -> DataFrame:
    return quality.dq_missing_activation_by_property(_p(spark, data_dir), **options)
def dq_activation_gap(spark, data_dir, **options) -> DataFrame:
    return quality.dq_activation_gap(_p(spark, data_dir), **options)
def dq_future_lease_ends(spark, data_dir, **options) -> DataFrame:
    return quality.dq_future_lease_ends(_p(spark, data_dir), **options)
def dq_same_day_cancellations(spark, data_dir, **options) -> DataFrame:
    return quality.dq_same_day_cancellations(_p(spark, data_dir), **options)
def dataset_profile(spark, data_dir, **options) -> DataFrame:
    return quality.dataset_profile(_p(spark, data_dir), **options)
def dq_category_variants(spark, data_dir, **options) -> DataFrame:
    return quality.dq_category_variants(_p(spark, data_dir), **options)


# Core metrics
def active_units(spark, data_dir, **options) -> DataFrame:
    return metrics.active_units(_p(spark, data_dir), **options)
def occupancy_by_property(spark, data_dir, **options) -> DataFrame:
    return metrics.occupancy_by_property(_p(spark, data_dir), **options)
def mrr(spark, data_dir, **options) -> DataFrame:
    return metrics.mrr(_p(spark, data_dir), **options)
def carr(spark, data_dir, **options) -> DataFrame:
    return metrics.carr(_p(spark, data_dir), **options)
def mrr_by_benefit(spark, data_dir, **options) -> DataFrame:
    return metrics.mrr_by_benefit(_p(spark, data_dir), **options)
def activation_by_benefit(spark, data_dir, **options) -> DataFrame:
    return metrics.activation_by_benefit(_p(spark, data_dir), **options)
def activation_rate(spark, data_dir, **options) -> DataFrame:
    return metrics.activation_rate(_p(spark, data_dir), **options)
def benefits_per_resident(spark, data_dir, **options) -> DataFrame:
    return metrics.benefits_per_resident(_p(spark, data_dir), **options)
def active_benefits_per_resident(spark, data_dir, **options) -> DataFrame:
    return metrics.active_benefits_per_resident(_p(spark, data_dir), **options)
def executive_summary(spark, data_dir, **options) -> DataFrame:
    return metrics.executive_summary(_p(spark, data_dir), **options)
def lease_term_mix(spark, data_dir, **options) -> DataFrame:
    return metrics.lease_term_mix(_p(spark, data_dir), **options)
def enrollment_timing(spark, data_dir, **options) -> DataFrame:
    return metrics.enrollment_timing(_p(spark, data_dir), **options)
def resident_facts(spark, data_dir, **options) -> DataFrame:
    return metrics.resident_facts(_p(spark, data_dir), **options)
def property_scorecard(spark, data_dir, **options) -> DataFrame:
    return metrics.property_scorecard(_p(spark, data_dir), **options)


# Cohorts and survival
def cohort_retention(spark, data_dir, **options) -> DataFrame:
    return cohorts.cohort_retention(_p(spark, data_dir), **options)
def cohort_churn(spark, data_dir, **options) -> DataFrame:
    return cohorts.cohort_churn(_p(spark, data_dir), **options)
def retention_by_city(spark, data_dir, **options) -> DataFrame:
    return cohorts.retention_by_city(_p(spark, data_dir), **options)
def retention_by_period(spark, data_dir, **options) -> DataFrame:
    return cohorts.retention_by_period(_p(spark, data_dir), **options)
def survival_curve(spark, data_dir, **options) -> DataFrame:
    return cohorts.survival_curve(_p(spark, data_dir), **options)
def kaplan_meier_survival(spark, data_dir, **options) -> DataFrame:
    return cohorts.kaplan_meier_survival(_p(spark, data_dir), **options)
def cohort_retention_matrix(spark, data_dir, **options) -> DataFrame:
    return cohorts.cohort_retention_matrix(_p(spark, data_dir), **options)


# Timelines
def monthly_active_units(spark, data_dir, **options) -> DataFrame:
    return timeline.monthly_active_units(_p(spark, data_dir), **options)
def monthly_churn_rate(spark, data_dir, **options) -> DataFrame:
    return timeline.monthly_churn_rate(_p(spark, data_dir), **options)
def monthly_mrr(spark, data_dir, **options) -> DataFrame:
    return timeline.monthly_mrr(_p(spark, data_dir), **options)
def monthly_resident_flow(spark, data_dir, **options) -> DataFrame:
    return timeline.monthly_resident_flow(_p(spark, data_dir), **options)


# Churn
def churn_by_city(spark, data_dir, **options) -> DataFrame:
    return churn.churn_by_city(_p(spark, data_dir), **options)
def churn_top_properties(spark, data_dir, **options) -> DataFrame:
    return churn.churn_top_properties(_p(spark, data_dir), **options)
def churn_by_activation_speed(spark, data_dir, **options) -> DataFrame:
    return churn.churn_by_activation_speed(_p(spark, data_dir), **options)
def churn_by_benefit_count(spark, data_dir, **options) -> DataFrame:
    return churn.churn_by_benefit_count(_p(spark, data_dir), **options)
def churn_by_activation_status(spark, data_dir, **options) -> DataFrame:
    return churn.churn_by_activation_status(_p(spark, data_dir), **options)
def market_churn_by_property(spark, data_dir, **options) -> DataFrame:
    return churn.market_churn_by_property(_p(spark, data_dir), **options)
def market_rent_by_status(spark, data_dir, **options) -> DataFrame:
    return churn.market_rent_by_status(_p(spark, data_dir), **options)
def churn_by_manager(spark, data_dir, **options) -> DataFrame:
    return churn.churn_by_manager(_p(spark, data_dir), **options)
def churn_seasonality(spark, data_dir, **options) -> DataFrame:
    return churn.churn_seasonality(_p(spark, data_dir), **options)
def churn_lift_by_city(spark, data_dir, **options) -> DataFrame:
    return churn.churn_lift_by_city(_p(spark, data_dir), **options)
def churn_lift_by_activation(spark, data_dir, **options) -> DataFrame:
    return churn.churn_lift_by_activation(_p(spark, data_dir), **options)
def market_churn_consistency(spark, data_dir, **options) -> DataFrame:
    return churn.market_churn_consistency(_p(spark, data_dir), **options)
def churn_by_rent_band(spark, data_dir, **options) -> DataFrame:
    return churn.churn_by_rent_band(_p(spark, data_dir), **options)
def churn_by_lease_term(spark, data_dir, **options) -> DataFrame:
    return churn.churn_by_lease_term(_p(spark, data_dir), **options)
def retention_impact(spark, data_dir, **options) -> DataFrame:
    return findings.retention_impact(_p(spark, data_dir), **options)
def findings_brief(spark, data_dir, **options) -> DataFrame:
    return findings.findings_brief(_p(spark, data_dir), **options)


# Estimates, sketches and distributions
def approx_distinct_residents_by_benefit(spark, data_dir, **options) -> DataFrame:
    return approx.approx_distinct_residents_by_benefit(_p(spark, data_dir), **options)
def approx_rent_quantiles_by_city(spark, data_dir, **options) -> DataFrame:
    return approx.approx_rent_quantiles_by_city(_p(spark, data_dir), **options)
def approx_activation_lag_quantiles(spark, data_dir, **options) -> DataFrame:
    return approx.approx_activation_lag_quantiles(_p(spark, data_dir), **options)
def heavy_hitter_residents(spark, data_dir, **options) -> DataFrame:
    return approx.heavy_hitter_residents(_p(spark, data_dir), **options)
def churn_rate_sample_estimate(spark, data_dir, **options) -> DataFrame:
    return approx.churn_rate_sample_estimate(_p(spark, data_dir), **options)
def benefit_co_enrollment(spark, data_dir, **options) -> DataFrame:
    return approx.benefit_co_enrollment(_p(spark, data_dir), **options)
def activation_lag_distribution(spark, data_dir, **options) -> DataFrame:
    return approx.activation_lag_distribution(_p(spark, data_dir), **options)


# Models
def churn_hazard_model(spark, data_dir, **options) -> DataFrame:
    return models.churn_hazard_model(_p(spark, data_dir), **options)


def churn_risk_scores(spark, data_dir, **options) -> DataFrame:
    """Scores of active residents; the held-out evaluation is published beside them."""
    scores, evaluation = models.churn_risk_scores(_p(spark, data_dir), **options)
    out = scratch_folder(spark, "churn_risk_scores")
    publish(evaluation, out, "evaluation")
    publish(scores, out, "scores")
    return read_dataset(spark, out, "scores")


def mrr_forecast(spark, data_dir) -> DataFrame:
    """Forecast MRR; its error over months known by now is published beside it."""
    p, out = _p(spark, data_dir), scratch_folder(spark, "mrr_forecast")
    publish(forecast.mrr_forecast(p), out, "forecast")
    result = read_dataset(spark, out, "forecast")
    publish(forecast.forecast_error(p, result), out, "evaluation")
    return result


# Trusted tables and raw loads
def _publish_cleansed(spark, checked: DataFrame, columns: list[str], out: str, name: str) -> DataFrame:
    """Publish the clean rows as ``name`` and the others as ``quarantine``; return the clean ones.

    Rows are checked once and kept as Parquet, a fraction of a checkpoint's size, from which both are read.
    """
    publish(cleanse.without_clean_places(checked), out, "checked")
    clean, quarantine = cleanse.split_checked(read_dataset(spark, out, "checked"), columns)
    publish(quarantine, out, "quarantine")
    publish(clean, out, name)
    return read_dataset(spark, out, name)


def lease_cleanse(spark, data_dir) -> DataFrame:
    p = _p(spark, data_dir)
    return _publish_cleansed(spark, cleanse.check_leases(p.leases, p.properties), LEASE_COLUMNS, scratch_folder(spark, "lease_cleanse"), "leases")


def enrollment_cleanse(spark, data_dir) -> DataFrame:
    p = _p(spark, data_dir)
    return _publish_cleansed(spark, cleanse.check_enrollments(p.enrollments, p.leases), ENROLLMENT_COLUMNS, scratch_folder(spark, "enrollment_cleanse"), "enrollments")


def lease_csv_load(spark, data_dir) -> DataFrame:
    checkpoint_root(spark)
    checked = lease_csv.check_lease_lines(read_table(spark, data_dir, EXPORT_LINES)).checkpoint()
    loaded, quarantine = lease_csv.split_checked_lines(checked)
    out = scratch_folder(spark, "lease_csv_load")
    publish(quarantine, out, "quarantine")
    publish(loaded, out, "leases")
    return read_dataset(spark, out, "leases")


def lease_export_merge(spark, data_dir) -> DataFrame:
    """What each export file changed; the merged leases and the rejected lines are published beside it."""
    checkpoint_root(spark)
    lines = read_table(spark, data_dir, EXPORT_LINES)
    checked = lease_csv.check_lease_lines(lines).checkpoint()
    leases = cleanse.latest_per_key(read_table(spark, data_dir, LEASES), "resident_id", LEASE_COLUMNS)
    merged, report = lease_merge.merge_exports(leases, lines, checked)
    out = scratch_folder(spark, "lease_export_merge")
    publish(lease_csv.split_checked_lines(checked)[1], out, "quarantine")
    publish(merged, out, "leases")
    publish(report, out, "report")
    return read_dataset(spark, out, "report")


def trusted_headline_figures(spark, data_dir) -> DataFrame:
    """Headline figures on the raw tables and on the trusted ones, which are published."""
    p, out = _p(spark, data_dir), scratch_folder(spark, "trusted_properties")
    properties, rejected = cleanse.split_checked(cleanse.check_properties(p.properties), PROPERTY_COLUMNS)
    publish(rejected, out, "quarantine")
    publish(properties, out, "properties")
    cleansed = Portfolio(read_dataset(spark, out, "properties"), lease_cleanse(spark, data_dir), enrollment_cleanse(spark, data_dir))
    return trusted.compare_headline_figures(p, cleansed)


# Audits, refreshes and exports
def portfolio_quality_audit(spark, data_dir, **options) -> DataFrame:
    return refresh.portfolio_quality_audit(_p(spark, data_dir), Publisher(spark, scratch_folder(spark, "audit")), **options)


def core_metrics_refresh(spark, data_dir, **options) -> DataFrame:
    return refresh.core_metrics_refresh(_p(spark, data_dir), Publisher(spark, scratch_folder(spark, "metrics")), **options)


def cohort_retention_refresh(spark, data_dir, **options) -> DataFrame:
    return refresh.cohort_retention_refresh(_p(spark, data_dir), Publisher(spark, scratch_folder(spark, "cohorts")), **options)


def churn_investigation_refresh(spark, data_dir) -> DataFrame:
    return refresh.churn_investigation_refresh(_p(spark, data_dir), Publisher(spark, scratch_folder(spark, "churn")))


def executive_dashboard_export(spark, data_dir, **options) -> DataFrame:
    pub = Publisher(spark, scratch_folder(spark, "dashboards/executive"))
    return dashboards.executive_dashboard_export(_p(spark, data_dir), pub, **options)


def retention_dashboard_export(spark, data_dir, **options) -> DataFrame:
    pub = Publisher(spark, scratch_folder(spark, "dashboards/retention"))
    return dashboards.retention_dashboard_export(_p(spark, data_dir), pub, **options)


def full_analysis_run(spark, data_dir, **options) -> DataFrame:
    return full_run.full_analysis_run(spark, data_dir, scratch_folder(spark, "full_analysis_run"), **options)


# Streams, run until all files present have been processed
def _stream_result(spark, out: str, schema: str) -> DataFrame:
    if exists(spark, out):
        return spark.read.parquet(out)
    return spark.createDataFrame([], schema)


def stream_enrollment_quality(spark, data_dir) -> DataFrame:
    work = scratch_folder(spark, "stream_enrollment_quality")
    streams.enrollment_quality_stream(spark, data_dir, f"{work}/result", f"{work}/checkpoints")
    return _stream_result(spark, f"{work}/result",
                          "rows_seen bigint, null_enrollment_id bigint, null_resident_id bigint, "
                          "invalid_activation_rows bigint, invalid_cancellation_rows bigint, "
                          "suspicious_fee_rows bigint, same_day_cancellation_rows bigint")


def stream_daily_enrollments(spark, data_dir) -> DataFrame:
    work = scratch_folder(spark, "stream_daily_enrollments")
    streams.daily_enrollments_stream(spark, data_dir, f"{work}/result", f"{work}/checkpoints")
    return _stream_result(spark, f"{work}/result", "enrollment_date date, enrollments bigint, activated bigint")


def stream_mrr_by_benefit(spark, data_dir) -> DataFrame:
    work = scratch_folder(spark, "stream_mrr_by_benefit")
    streams.mrr_by_benefit_stream(spark, data_dir, f"{work}/result", f"{work}/checkpoints")
    return _stream_result(spark, f"{work}/result",
                          "benefit_type string, active_enrollments bigint, mrr_contribution bigint")


def stream_weekly_enrollments_watermarked(spark, data_dir) -> DataFrame:
    work = scratch_folder(spark, "stream_weekly_enrollments")
    query = streams.weekly_enrollments_watermarked(spark, data_dir, f"{work}/result", f"{work}/checkpoints")
    publish(spark.createDataFrame([(streams.late_rows(query),)], "late_rows bigint"), work, "late_rows")
    publish(spark.createDataFrame([(streams.future_rows(query),)], "future_rows bigint"), work, "future_rows")
    return _stream_result(spark, f"{work}/result",
                          "week_start date, week_end date, enrollments bigint, activated bigint")


def activation_reminder_stream(spark, data_dir) -> DataFrame:
    work = scratch_folder(spark, "activation_reminder_stream")
    streams.activation_reminder_stream(spark, data_dir, f"{work}/result", f"{work}/checkpoints")
    return _stream_result(spark, f"{work}/result", "enrollment_id string, resident_id string, benefit_type string, "
                                                   "enrollment_date date, reminder_date date")


def lease_upsert_stream(spark, data_dir) -> DataFrame:
    work = scratch_folder(spark, "lease_upsert_stream")
    streams.lease_upsert_stream(spark, data_dir, f"{work}/leases", f"{work}/quarantine", f"{work}/checkpoints")
    return streams.read_merged_leases(spark, f"{work}/leases")


# Further analyses
def activation_funnel(spark, data_dir, **options) -> DataFrame:
    return metrics.activation_funnel(_p(spark, data_dir), **options)
def manager_scorecard(spark, data_dir, **options) -> DataFrame:
    return metrics.manager_scorecard(_p(spark, data_dir), **options)
def churn_by_onboarding_quarter(spark, data_dir, **options) -> DataFrame:
    return churn.churn_by_onboarding_quarter(_p(spark, data_dir), **options)
def activation_reminder_targets(spark, data_dir, **options) -> DataFrame:
    return metrics.activation_reminder_targets(_p(spark, data_dir), **options)
def mrr_at_lease_end(spark, data_dir, **options) -> DataFrame:
    return metrics.mrr_at_lease_end(_p(spark, data_dir), **options)
def market_summary(spark, data_dir, **options) -> DataFrame:
    return metrics.market_summary(_p(spark, data_dir), **options)
def monthly_mrr_bridge(spark, data_dir, **options) -> DataFrame:
    return timeline.monthly_mrr_bridge(_p(spark, data_dir), **options)


def activation_campaign(spark, data_dir, **options) -> DataFrame:
    return campaign.activation_campaign(_p(spark, data_dir), **options)
def churn_gap_drivers(spark, data_dir) -> DataFrame:
    return churn.churn_gap_drivers(_p(spark, data_dir))


def headline_trend(spark, data_dir, **options) -> DataFrame:
    return headlines.headline_trend(_p(spark, data_dir), **options)


def benefit_end_causes(spark, data_dir, **options) -> DataFrame:
    return benefit_ends.benefit_end_causes(_p(spark, data_dir), **options)
def early_activation_effect(spark, data_dir, **options) -> DataFrame:
    return evidence.early_activation_effect(_p(spark, data_dir), **options)
def churn_segment_search(spark, data_dir, **options) -> DataFrame:
    return evidence.churn_segment_search(_p(spark, data_dir), **options)
def churn_gap_interval(spark, data_dir, **options) -> DataFrame:
    return evidence.churn_gap_interval(_p(spark, data_dir), **options)
def property_churn_adjusted(spark, data_dir) -> DataFrame:
    return evidence.property_churn_adjusted(_p(spark, data_dir))
def orphan_key_suggestions(spark, data_dir) -> DataFrame:
    return orphans.orphan_key_suggestions(_p(spark, data_dir), read_table(spark, data_dir, RENEWALS))


def capture_break_date(spark, data_dir, **options) -> DataFrame:
    """When each site began to record fewer activations; its enrollments without one are published beside it."""
    p, out = _p(spark, data_dir), scratch_folder(spark, "capture_break_date")
    publish(capture.enrollments_without_activation(p, **options), out, "without_activation")
    publish(capture.capture_break_date(p, **options), out, "break_dates")
    return read_dataset(spark, out, "break_dates")


def lease_history(spark, data_dir, day: str | None = None) -> DataFrame:
    """Publish the history of the lease table, and return it, or the lease table as it stood on ``day``."""
    checkpoint_root(spark)
    checked = lease_csv.check_lease_lines(read_table(spark, data_dir, EXPORT_LINES)).where("reason is null")
    leases = cleanse.latest_per_key(read_table(spark, data_dir, LEASES), "resident_id", LEASE_COLUMNS)
    out = scratch_folder(spark, "lease_history")
    publish(history.extend_history(history.starting_history(leases), history.daily_states(checked)), out, "history")
    published = read_dataset(spark, out, "history")
    return history.leases_on(published, day) if day else published


# Renewals
def renewal_outcomes(spark, data_dir, **options) -> DataFrame:
    return renewals.renewal_outcomes(_p(spark, data_dir), read_table(spark, data_dir, RENEWALS), **options)


def rent_roll(spark, data_dir, **options) -> DataFrame:
    return renewals.rent_roll(_p(spark, data_dir), read_table(spark, data_dir, RENEWALS), **options)


def renewal_rent_response(spark, data_dir, **options) -> DataFrame:
    return renewals.renewal_rent_response(_p(spark, data_dir), read_table(spark, data_dir, RENEWALS), **options)
