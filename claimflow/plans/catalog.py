"""Runnable reports: each function takes ``(spark, folder)``, a folder of Parquet tables.

The folder holds ``claim_records.parquet`` (the raw feed) and the dimension
tables ``providers``, ``payers``, ``patients``, ``diagnosis_codes`` and
``claim_errors``. Reports over "the clean claims" run the cleaning chain on the
feed first; it is one lazy plan, so Catalyst prunes the columns each report
does not read all the way down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.config import DEFAULT, ClaimsConfig
from claimflow.operators import analytics, approx, backlog, cleaning, dashboard, outlook, quality, reports, risk
from claimflow.schemas import TABLE_SCHEMAS, conform
from claimflow.session import table_path
from claimflow.sources.claims import read_feed_parquet


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with its declared schema; fails naming a missing column."""
    return conform(spark.read.parquet(table_path(folder, name)), TABLE_SCHEMAS[name], name)


def raw_claims(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_parquet(spark, table_path(folder, "claim_records"))


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def clean_claims_of(spark: SparkSession, folder: str, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    return cleaning.clean_claims(raw_claims(spark, folder), cfg)


# Cleaning steps, each applied to the raw feed.

def drop_null_ids(spark, folder):
    return cleaning.drop_null_ids(raw_claims(spark, folder))


def impute_claim_amount(spark, folder):
    return cleaning.impute_claim_amount(cleaning.drop_null_ids(raw_claims(spark, folder)))


def fill_denial_reason(spark, folder):
    return cleaning.fill_denial_reason(raw_claims(spark, folder))


def drop_future_submissions(spark, folder):
    return cleaning.drop_future_submissions(raw_claims(spark, folder))


def drop_invalid_date_sequence(spark, folder):
    return cleaning.drop_invalid_date_sequence(raw_claims(spark, folder))


def validate_icd10(spark, folder):
    return cleaning.validate_icd10(raw_claims(spark, folder))


def dedup_keep_last(spark, folder):
    return cleaning.dedup_keep_last(raw_claims(spark, folder))


def clean_claims(spark, folder):
    return clean_claims_of(spark, folder)


def transform_audit(spark, folder):
    return cleaning.transform_audit(raw_claims(spark, folder))


def turnaround_features(spark, folder):
    df = cleaning.turnaround_features(raw_claims(spark, folder))
    return df.select("src_seq", "processing_days", "submission_lag_days", "sla_threshold", "sla_breach")


def payment_features(spark, folder):
    df = cleaning.payment_features(cleaning.with_money(raw_claims(spark, folder)))
    return df.select("src_seq", "payment_gap", "payment_gap_pct", "claim_risk_tier")


def calendar_features(spark, folder):
    df = cleaning.calendar_features(raw_claims(spark, folder))
    return df.select("src_seq", "year_month", "pending_age_bucket")


def dedup_hash(spark, folder):
    return cleaning.with_dedup_hash(raw_claims(spark, folder)).select("src_seq", "dedup_hash")


# Dashboard datasets.

def status_mix(spark, folder):
    return dashboard.status_mix(clean_claims_of(spark, folder))


def recent_monthly_approval(spark, folder):
    return dashboard.recent_monthly_approval(clean_claims_of(spark, folder))


def median_tat_by_type(spark, folder):
    return dashboard.median_tat_by_type(clean_claims_of(spark, folder))


def top_denial_reasons(spark, folder):
    return dashboard.top_denial_reasons(clean_claims_of(spark, folder))


def sla_breach_by_type(spark, folder):
    return dashboard.sla_breach_by_type(clean_claims_of(spark, folder))


def denied_value_by_payer(spark, folder):
    return dashboard.denied_value_by_payer(clean_claims_of(spark, folder))


# Flat reports.

def headline_kpis(spark, folder):
    return reports.headline_kpis(clean_claims_of(spark, folder))


def provider_performance(spark, folder):
    return reports.provider_performance(clean_claims_of(spark, folder))


def payer_performance(spark, folder):
    return reports.payer_performance(clean_claims_of(spark, folder))


def diagnosis_performance(spark, folder):
    return reports.diagnosis_performance(clean_claims_of(spark, folder))


def denial_analysis(spark, folder):
    return reports.denial_analysis(clean_claims_of(spark, folder))


def errors_by_provider(spark, folder):
    return reports.errors_by_provider(clean_claims_of(spark, folder))


def denial_trend(spark, folder):
    return reports.denial_trend(clean_claims_of(spark, folder))


def denial_pareto(spark, folder):
    return reports.denial_pareto(reports.denial_analysis(clean_claims_of(spark, folder)))


def tat_matrix(spark, folder):
    return reports.tat_matrix(clean_claims_of(spark, folder))


def monthly_tat(spark, folder):
    return reports.monthly_tat(clean_claims_of(spark, folder))


def tat_distribution(spark, folder):
    return reports.tat_distribution(clean_claims_of(spark, folder))


def sla_compliance(spark, folder):
    return reports.sla_compliance(clean_claims_of(spark, folder))


def underpaid_by_payer(spark, folder):
    return reports.underpaid_by_payer(clean_claims_of(spark, folder))


def pending_risk(spark, folder):
    return reports.pending_risk(clean_claims_of(spark, folder))


def leakage_summary(spark, folder):
    return reports.leakage_summary(clean_claims_of(spark, folder))


# Star-schema analytics.

def status_distribution(spark, folder):
    return analytics.status_distribution(clean_claims_of(spark, folder))


def monthly_trend(spark, folder):
    return analytics.monthly_trend(clean_claims_of(spark, folder))


def tat_percentiles(spark, folder):
    return analytics.tat_percentiles(clean_claims_of(spark, folder))


def sla_breach_summary(spark, folder):
    return analytics.sla_breach_summary(clean_claims_of(spark, folder))


def provider_ranking(spark, folder):
    return analytics.provider_ranking(clean_claims_of(spark, folder), read_table(spark, folder, "providers"))


def denial_impact(spark, folder):
    return analytics.denial_impact(clean_claims_of(spark, folder))


def error_impact(spark, folder):
    return analytics.error_impact(clean_claims_of(spark, folder), read_table(spark, folder, "claim_errors"))


def pending_backlog_trend(spark, folder):
    return backlog.pending_backlog_trend(clean_claims_of(spark, folder))


def error_resolution(spark, folder):
    return analytics.error_resolution(read_table(spark, folder, "claim_errors"))


def stuck_pending_claims(spark, folder):
    t = _tables(spark, folder, "providers", "payers", "diagnosis_codes", "claim_errors")
    return analytics.stuck_pending_claims(clean_claims_of(spark, folder), *t)


def payer_scorecard(spark, folder):
    return analytics.payer_scorecard(clean_claims_of(spark, folder), read_table(spark, folder, "payers"))


def underpayment_leakage(spark, folder):
    t = _tables(spark, folder, "providers", "payers", "diagnosis_codes")
    return analytics.underpayment_leakage(clean_claims_of(spark, folder), *t)


def resubmission_success(spark, folder):
    return analytics.resubmission_success(clean_claims_of(spark, folder))


def executive_kpis(spark, folder):
    return analytics.executive_kpis(clean_claims_of(spark, folder))


# Open claims: waiting, money still to come, risk of denial.

def waiting_time_curve(spark, folder):
    return outlook.waiting_time_curve(clean_claims_of(spark, folder))


def approved_amount_forecast(spark, folder):
    return outlook.approved_amount_forecast(clean_claims_of(spark, folder))


def denial_risk_scores(spark, folder):
    return risk.denial_risk_scores(clean_claims_of(spark, folder))


# Data quality.

def validation_report(spark, folder):
    return quality.validation_report(raw_claims(spark, folder))


def validation_summary(spark, folder):
    return quality.validation_summary(quality.validation_report(raw_claims(spark, folder)))


def _star_tables(spark, folder):
    names = ("payers", "providers", "patients", "diagnosis_codes", "claim_errors")
    tables = {n: read_table(spark, folder, n) for n in names}
    tables["claims"] = clean_claims_of(spark, folder)
    return tables


def key_uniqueness_audit(spark, folder):
    return quality.key_uniqueness_audit(_star_tables(spark, folder))


def foreign_key_audit(spark, folder):
    return quality.foreign_key_audit(_star_tables(spark, folder))


def not_null_audit(spark, folder):
    return quality.not_null_audit(_star_tables(spark, folder))


def column_length_audit(spark, folder):
    return quality.column_length_audit(_star_tables(spark, folder))


# Approximate variants for very large groups.

def approx_tat_percentiles(spark, folder):
    return approx.approx_tat_percentiles(clean_claims_of(spark, folder))


def approx_unique_counts(spark, folder):
    return approx.approx_unique_counts(clean_claims_of(spark, folder))


def approx_impute_claim_amount(spark, folder):
    return approx.approx_impute_claim_amount(cleaning.drop_null_ids(raw_claims(spark, folder)))


# Star-schema dimensions derived from the clean claims.

def _star(spark, folder):
    from claimflow.plans.jobs import build_star

    return build_star(clean_claims_of(spark, folder))


def provider_dimension(spark, folder):
    return _star(spark, folder)["providers"]


def payer_dimension(spark, folder):
    return _star(spark, folder)["payers"]


def patient_dimension(spark, folder):
    return _star(spark, folder)["patients"]


def diagnosis_dimension(spark, folder):
    return _star(spark, folder)["diagnosis_codes"]
