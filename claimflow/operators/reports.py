"""Flat reports over the clean claims: KPIs, bottlenecks, denials, turnaround, money.

These follow the flat-table reporting conventions: rows with a null group key
are left out, a sum over no values is 0, ratios round half away from zero and
a zero denominator gives null. Every report is one scan, a partial aggregate, a
shuffle of group keys and a final aggregate; windows only ever run over the
aggregated rows (months, reasons), never over claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.config import DEFAULT, ClaimsConfig
from claimflow.functions.numeric import (
    cents, count_where, mean_int, mean_money, money_total, pct, ratio, scaled_ratio,
)
from claimflow.operators.ranking import running_totals
from claimflow.session import stored

DOUBLE = T.DoubleType()


def _status(name: str) -> Column:
    return F.col("status") == F.lit(name)


def _decided(df: DataFrame) -> DataFrame:
    return df.where(F.col("processing_days").isNotNull())


def _keys_present(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def _pctl(c: str, p: float) -> Column:
    return F.percentile(F.col(c), p)


def headline_kpis(clean: DataFrame) -> DataFrame:
    """Nineteen headline figures in one row, computed in a single aggregation."""
    pd_ = F.col("processing_days")
    n = F.count(F.lit(1))
    q = F.percentile(pd_, [0.5, 0.9])
    agg = clean.agg(
        n.alias("total_claims"),
        count_where(_status("Approved")).alias("approved_claims"),
        count_where(_status("Denied")).alias("denied_claims"),
        count_where(_status("Pending")).alias("pending_claims"),
        mean_int("processing_days", 1).alias("avg_tat_days"),
        q.alias("_q"),
        F.sum("sla_breach").alias("_breaches"),
        money_total("claim_amount").alias("total_billed"),
        money_total("approved_amount").alias("total_approved"),
        mean_money("claim_amount").alias("avg_claim_value"),
        F.sum(cents("claim_amount")).alias("_billed_c"),
        F.sum(cents("approved_amount")).alias("_approved_c"),
        money_total("payment_gap").alias("total_financial_leakage"),
        F.sum("icd10_flag").alias("_flags"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.count_distinct("provider_id").alias("unique_providers"),
    )
    t = F.col("total_claims")
    return agg.select(
        "total_claims", "approved_claims", "denied_claims", "pending_claims",
        pct("approved_claims", t).alias("approval_rate_pct"),
        pct("denied_claims", t).alias("denial_rate_pct"),
        pct("pending_claims", t).alias("pending_rate_pct"),
        "avg_tat_days",
        F.round(F.col("_q")[0], 1).alias("median_tat_days"),
        F.round(F.col("_q")[1], 1).alias("p90_tat_days"),
        pct("_breaches", t).alias("sla_breach_rate_pct"),
        "total_billed", "total_approved", "avg_claim_value",
        pct("_approved_c", "_billed_c").alias("collection_ratio_pct"),
        "total_financial_leakage",
        pct("_flags", t).alias("icd10_error_rate_pct"),
        "unique_patients", "unique_providers",
    )


def provider_performance(clean: DataFrame) -> DataFrame:
    """Per provider as billed: volume, turnaround, SLA breaches, denial rate, billed amount."""
    keys = ["provider_id", "provider_name", "provider_specialty"]
    agg = _keys_present(clean, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_claims"),
        mean_int("processing_days", 2).alias("avg_tat_days"),
        F.round(_pctl("processing_days", 0.5), 2).alias("median_tat_days"),
        F.sum("sla_breach").cast("long").alias("sla_breach_count"),
        count_where(_status("Denied")).alias("_denied"),
        mean_money("claim_amount").alias("avg_claim_amount"),
    )
    t = F.col("total_claims")
    return agg.select(
        *keys, "total_claims", "avg_tat_days", "median_tat_days", "sla_breach_count",
        pct("_denied", t).alias("denial_rate_pct"), "avg_claim_amount",
        pct("sla_breach_count", t).alias("sla_breach_rate_pct"),
    )


def payer_performance(clean: DataFrame) -> DataFrame:
    """Per payer as billed: volume, turnaround, approvals, payment gap and share of billed money paid."""
    keys = ["payer_id", "payer_name", "payer_type"]
    agg = _keys_present(clean, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_claims"),
        mean_int("processing_days", 2).alias("avg_tat_days"),
        count_where(_status("Approved")).alias("_approved"),
        mean_money("payment_gap").alias("avg_payment_gap"),
        money_total("claim_amount").alias("total_billed"),
        money_total("approved_amount").alias("total_approved"),
        F.coalesce(F.sum(cents("claim_amount")), F.lit(0)).alias("_billed_c"),
        F.coalesce(F.sum(cents("approved_amount")), F.lit(0)).alias("_approved_c"),
    )
    return agg.select(
        *keys, "total_claims", "avg_tat_days",
        pct("_approved", "total_claims").alias("approval_rate_pct"),
        "avg_payment_gap", "total_billed", "total_approved",
        pct("_approved_c", "_billed_c").alias("payment_ratio_pct"),
    )


def diagnosis_performance(clean: DataFrame) -> DataFrame:
    """Per diagnosis category; ``sla_breach_pct`` keeps the whole-percent rounding of the report."""
    agg = _keys_present(clean, ["diagnosis_category"]).groupBy("diagnosis_category").agg(
        F.count(F.lit(1)).alias("total_claims"),
        mean_int("processing_days", 2).alias("avg_tat_days"),
        mean_money("claim_amount").alias("avg_claim_amount"),
        count_where(_status("Denied")).alias("_denied"),
        F.sum("sla_breach").alias("_breaches"),
    )
    t = F.col("total_claims")
    return agg.select(
        "diagnosis_category", "total_claims", "avg_tat_days", "avg_claim_amount",
        pct("_denied", t).alias("denial_rate_pct"),
        pct("_breaches", t, 0).alias("sla_breach_pct"),
        pct("_breaches", t, 2).alias("sla_breach_pct_exact"),
    )


def denial_analysis(clean: DataFrame) -> DataFrame:
    """Denied claims per reason with two running shares.

    ``cumulative_pct`` runs over reasons in ascending text order (as the
    report has always shown it); ``pareto_cumulative_pct`` runs in order of
    count descending. Both sum the rounded shares, kept as exact hundredths.
    Reasons are free text, so the running sums are spread over all tasks.
    """
    denied = clean.where(_status("Denied"))
    agg = _keys_present(denied, ["denial_reason"]).groupBy("denial_reason").agg(
        F.count(F.lit(1)).alias("denial_count"),
        money_total("claim_amount").alias("total_amount"),
        mean_money("claim_amount").alias("avg_amount"),
    )
    agg = stored(agg, "denial-reasons")
    total = agg.agg(F.coalesce(F.sum("denial_count"), F.lit(0))).first()[0]
    agg = agg.withColumn("_h", scaled_ratio(F.col("denial_count") * 100, F.lit(total), 2))
    agg = running_totals(agg, [F.col("denial_reason")], {"_alpha": "_h"})
    agg = running_totals(agg, [F.col("denial_count").desc(), F.col("denial_reason")], {"_by_count": "_h"})
    return agg.select(
        "denial_reason", "denial_count", "total_amount", "avg_amount",
        (F.col("_h") / 100.0).alias("pct_of_denials"),
        (F.col("_alpha") / 100.0).alias("cumulative_pct"),
        (F.col("_by_count") / 100.0).alias("pareto_cumulative_pct"),
    )


def denial_pareto(analysis: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Reasons within the first ``pareto_pct`` percent of denials, under both running orders."""
    limit = F.lit(float(cfg.pareto_pct))
    marked = analysis.select(
        "denial_reason", "cumulative_pct", "pareto_cumulative_pct",
        (F.col("cumulative_pct") <= limit).alias("in_pareto"),
        (F.col("pareto_cumulative_pct") <= limit).alias("in_pareto_by_count"),
    )
    found = marked.agg(F.count_if("in_pareto"), F.count_if("in_pareto_by_count")).first()
    return marked.withColumns({"pareto_reasons": F.lit(found[0]).cast("long"), "pareto_reasons_by_count": F.lit(found[1]).cast("long")})


def errors_by_provider(clean: DataFrame) -> DataFrame:
    """Claims with an invalid diagnosis code per provider name and specialty as billed."""
    keys = ["provider_name", "provider_specialty"]
    flagged = clean.where(F.col("icd10_flag") == 1)
    return _keys_present(flagged, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("error_count"))


def denial_trend(clean: DataFrame) -> DataFrame:
    denied = _keys_present(clean.where(_status("Denied")), ["year_month"])
    return denied.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("denials"), money_total("claim_amount").alias("denied_amount")
    )


def tat_matrix(clean: DataFrame) -> DataFrame:
    """Turnaround statistics of decided claims per claim type and status."""
    keys = ["claim_type", "status"]
    q = F.percentile(F.col("processing_days"), [0.5, 0.9])
    agg = _keys_present(_decided(clean), keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("claim_count"),
        mean_int("processing_days", 1).alias("avg_tat"),
        q.alias("_q"),
        F.max("processing_days").cast(DOUBLE).alias("max_tat"),
    )
    return agg.select(
        *keys, "claim_count", "avg_tat",
        F.round(F.col("_q")[0], 1).alias("median_tat"),
        F.round(F.col("_q")[1], 1).alias("p90_tat"),
        "max_tat",
    )


def monthly_tat(clean: DataFrame) -> DataFrame:
    """Monthly turnaround of decided claims with a three-observed-month rolling mean."""
    agg = _keys_present(_decided(clean), ["year_month"]).groupBy("year_month").agg(
        F.sum("processing_days").alias("_days"),
        F.count(F.lit(1)).alias("total_claims"),
        F.round(_pctl("processing_days", 0.5), 2).alias("median_tat"),
        F.sum("sla_breach").alias("_breaches"),
    )
    t = F.col("total_claims")
    agg = agg.withColumn("avg_tat", ratio("_days", t, 2))
    rolling = Window.orderBy("year_month").rowsBetween(-2, Window.currentRow)
    hundredths = scaled_ratio("_days", t, 2)
    return agg.select(
        "year_month", "avg_tat", "median_tat",
        ratio("_breaches", t, 2).alias("sla_breach_rate"),
        "total_claims",
        pct("_breaches", t, 0).alias("sla_breach_rate_pct"),
        pct("_breaches", t, 2).alias("sla_breach_rate_pct_exact"),
        ratio(F.sum(hundredths).over(rolling), F.count(F.lit(1)).over(rolling), 2, scale=2).alias(
            "rolling_avg_tat"
        ),
    )


TAT_BUCKETS = (("≤10d", 0, 10), ("11-20d", 11, 20), ("21-30d", 21, 30), ("31-45d", 31, 45), ("45d+", 46, None))


def tat_distribution(clean: DataFrame) -> DataFrame:
    """Decided claims over five turnaround buckets; always five rows."""
    d = F.col("processing_days")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, (_, lo, hi) in enumerate(TAT_BUCKETS):
        cond = d >= lo if hi is None else (d >= lo) & (d <= hi)
        aggs.append(count_where(cond).alias(f"_b{i}"))
    agg = _decided(clean).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("bucket_order"),
                F.lit(name).alias("bucket"),
                F.col(f"_b{i}").alias("claim_count"),
                pct(f"_b{i}", "_n", 1).alias("pct"),
            )
            for i, (name, _, _) in enumerate(TAT_BUCKETS)
        ]
    )
    return agg.select(F.inline(rows))


def sla_compliance(clean: DataFrame) -> DataFrame:
    agg = _keys_present(_decided(clean), ["claim_type"]).groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("sla_breach") == 0).alias("within_sla"),
        count_where(F.col("sla_breach") == 1).alias("sla_breach"),
    )
    return agg.withColumn("compliance_pct", pct("within_sla", "total"))


def _underpaid(clean: DataFrame, cfg: ClaimsConfig) -> DataFrame:
    return clean.where(
        _status("Approved") & (F.col("payment_gap_pct") > F.lit(cfg.underpaid_gap_pct))
    )


def underpaid_by_payer(clean: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Approved claims paid more than 20% (rounded gap percentage) below billed, per payer."""
    rows = _keys_present(_underpaid(clean, cfg), ["payer_name"])
    return rows.groupBy("payer_name").agg(
        F.count(F.lit(1)).alias("claims"),
        money_total("payment_gap").alias("total_gap"),
        mean_money("payment_gap_pct").alias("avg_gap_pct"),
    )


def pending_risk(clean: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Pending claims per risk tier: money at risk and waiting time."""
    age = F.datediff(F.lit(cfg.as_of), F.col("submission_date"))
    rows = _keys_present(clean.where(_status("Pending")), ["claim_risk_tier"])
    return rows.withColumn("_age", age).groupBy("claim_risk_tier").agg(
        F.count(F.lit(1)).alias("claim_count"),
        money_total("claim_amount").alias("total_at_risk"),
        mean_int("processing_days", 2).alias("avg_pending_days"),
        mean_int("_age", 2).alias("avg_pending_age_days"),
    )


def leakage_summary(clean: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """One-row money summary, in one aggregation."""
    amt = F.col("claim_amount")
    underpaid = _status("Approved") & (F.col("payment_gap_pct") > F.lit(cfg.underpaid_gap_pct))
    agg = clean.agg(
        money_total("claim_amount").alias("total_billed"),
        money_total("approved_amount").alias("total_approved"),
        money_total(F.when(_status("Denied"), amt)).alias("total_denied"),
        money_total(F.when(_status("Pending"), amt)).alias("total_pending"),
        money_total(F.when(underpaid, F.col("payment_gap"))).alias("total_underpaid"),
        F.sum(cents("claim_amount")).alias("_b"),
        F.sum(cents("approved_amount")).alias("_a"),
    )
    return agg.select(
        "total_billed", "total_approved", "total_denied", "total_pending", "total_underpaid",
        pct("_a", "_b", 1).alias("collection_ratio_pct"),
    )


FLAT_REPORTS = {
    "provider_performance": provider_performance,
    "payer_performance": payer_performance,
    "diagnosis_performance": diagnosis_performance,
    "denial_analysis": denial_analysis,
    "errors_by_provider": errors_by_provider,
    "denial_trend": denial_trend,
    "tat_matrix": tat_matrix,
    "monthly_tat": monthly_tat,
    "sla_compliance": sla_compliance,
    "financial_leakage": underpaid_by_payer,
    "pending_risk": pending_risk,
}

#: The order of each report's rows: a measure that comes first in descending order, then the key columns.
REPORT_ORDER = {
    "provider_performance": ("avg_tat_days", ["provider_id", "provider_name", "provider_specialty"]),
    "payer_performance": ("avg_tat_days", ["payer_id", "payer_name", "payer_type"]),
    "diagnosis_performance": ("avg_tat_days", ["diagnosis_category"]),
    "denial_analysis": ("denial_count", ["denial_reason"]),
    "errors_by_provider": ("error_count", ["provider_name", "provider_specialty"]),
    "denial_trend": (None, ["year_month"]),
    "tat_matrix": (None, ["claim_type", "status"]),
    "monthly_tat": (None, ["year_month"]),
    "sla_compliance": (None, ["claim_type"]),
    "financial_leakage": ("total_gap", ["payer_name"]),
    "pending_risk": (None, ["claim_risk_tier"]),
}


def report_order(stem: str) -> list[Column]:
    measure, keys = REPORT_ORDER[stem]
    return ([F.col(measure).desc_nulls_last()] if measure else []) + [F.col(k).asc() for k in keys]
