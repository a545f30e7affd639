"""Star-schema analytics: the reporting layer's statements as DataFrame plans.

These follow SQL conventions: a null group key forms its own group and a sum
over no values is null. The claims fact is the clean claims table; dimensions
are the provider, payer and diagnosis tables. Facts are aggregated to the
grain of the dimension key before any join, so a provider holding a tenth of
all claims reaches the join as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.config import DEFAULT, ClaimsConfig
from claimflow.functions.features import sla_limit
from claimflow.functions.numeric import (
    cents, count_where, mean_int, mean_money, money_total, money_total_or_null, pct, ratio,
    scaled_ratio,
)
from claimflow.operators.ranking import (
    ntile_from_positions, order_key, positions, rank_by, rank_from_positions, running_totals,
)
from claimflow.session import stored

DOUBLE = T.DoubleType()


def _status(name: str) -> Column:
    return F.col("status") == F.lit(name)


def _decided(df: DataFrame) -> DataFrame:
    return df.where(F.col("processing_days").isNotNull())


def status_distribution(clean: DataFrame) -> DataFrame:
    """Volume and money per status (null status is a group) with its share of all claims."""
    agg = clean.groupBy("status").agg(
        F.count(F.lit(1)).alias("total_claims"),
        mean_money("claim_amount").alias("avg_claim_amount"),
        money_total_or_null("claim_amount").alias("total_billed"),
        money_total("approved_amount").alias("total_approved"),
    )
    total = F.sum("total_claims").over(Window.partitionBy())
    return agg.withColumn("_t", total).select(
        "status", "total_claims", pct("total_claims", "_t").alias("pct_of_total"),
        "avg_claim_amount", "total_billed", "total_approved",
    )


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Monthly volume and outcomes with changes against the previous observed month."""
    agg = clean.groupBy(F.trunc("service_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("total_claims"),
        count_where(_status("Approved")).alias("approved_claims"),
        count_where(_status("Denied")).alias("denied_claims"),
        count_where(_status("Pending")).alias("pending_claims"),
        money_total_or_null("claim_amount").alias("total_billed"),
        mean_money("claim_amount").alias("avg_claim_amount"),
    )
    w = Window.orderBy(F.col("month").asc_nulls_last())
    prev_t = F.lag("total_claims").over(w)
    prev_a = F.lag("approved_claims").over(w)
    t, a = F.col("total_claims"), F.col("approved_claims")
    # Difference of the unrounded rates, exactly: 100 * (a/t - a0/t0).
    wide = T.DecimalType(38, 0)  # products of counts outgrow a long
    now, before = t.cast(wide), prev_t.cast(wide)
    change = ratio((a * before - prev_a * now) * 100, now * before, 2)
    return agg.select(
        "month", "total_claims", "approved_claims", "denied_claims", "pending_claims",
        "total_billed", "avg_claim_amount",
        pct("approved_claims", t).alias("approval_rate_pct"),
        (t - prev_t).alias("mom_volume_change"),
        change.alias("mom_approval_rate_change"),
    )


def tat_percentiles(clean: DataFrame) -> DataFrame:
    """Turnaround statistics with interpolated median and 90th percentile per type and status."""
    q = F.percentile(F.col("processing_days"), [0.5, 0.9])
    agg = _decided(clean).groupBy("claim_type", "status").agg(
        F.count(F.lit(1)).alias("claim_count"),
        mean_int("processing_days", 1).alias("avg_tat_days"),
        q.alias("_q"),
        F.min("processing_days").alias("min_days"),
        F.max("processing_days").alias("max_days"),
    )
    return agg.select(
        "claim_type", "status", "claim_count", "avg_tat_days",
        F.round(F.col("_q")[0], 1).alias("median_tat_days"),
        F.round(F.col("_q")[1], 1).alias("p90_tat_days"),
        "min_days", "max_days",
    )


def sla_breach_summary(clean: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Breaches of decided claims per type under the reporting layer's own limits."""
    limit = sla_limit(F.col("claim_type"), cfg.report_sla_days, cfg.report_sla_default_days)
    rows = _decided(clean).withColumn("_over", F.col("processing_days") - limit)
    breach = F.col("_over") > 0
    agg = rows.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("total_claims"),
        count_where(breach).alias("sla_breaches"),
        F.sum(F.when(breach, F.col("_over"))).alias("_over_sum"),
    )
    return agg.select(
        "claim_type", "total_claims", "sla_breaches",
        pct("sla_breaches", "total_claims").alias("breach_rate_pct"),
        ratio("_over_sum", "sla_breaches", 1).alias("avg_days_over_sla"),
    )


def provider_ranking(clean: DataFrame, providers: DataFrame) -> DataFrame:
    """Providers ranked by rounded average turnaround and by denial rate, with turnaround quartiles."""
    per_provider = _decided(clean).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("processing_days").alias("_days"),
        F.sum(cents("claim_amount")).alias("_amt_c"),
        F.count("claim_amount").alias("_amt_n"),
        count_where(_status("Denied")).alias("_denied"),
    )
    dims = providers.select("provider_id", "provider_name", F.col("specialty"), F.col("state"))
    joined = per_provider.join(dims, "provider_id", "inner")
    t = F.col("total_claims")
    base = joined.select(
        "provider_id", "provider_name", "specialty", "state", "total_claims",
        ratio("_days", t, 1).alias("avg_tat_days"),
        ratio("_amt_c", "_amt_n", 2, scale=2).alias("avg_claim_amount"),
        pct("_denied", t).alias("denial_rate_pct"),
        (F.col("_denied") / t).alias("_denial_rate"),
    )
    # The provider-grain table is small but feeds several range-partitioned
    # passes; storing it keeps them from re-running the fact scan.
    base = stored(base, "providers")
    by_tat = positions(base, [order_key("avg_tat_days"), F.col("provider_id").asc()])
    by_tat = ntile_from_positions(rank_from_positions(by_tat, "avg_tat_days", "tat_rank_best"), 4, "tat_quartile")
    by_tat = stored(by_tat.drop("_pos", "_n"), "providers-by-turnaround")
    tiled = rank_by(by_tat, "_denial_rate", "provider_id", "denial_rank_best")
    return tiled.select(
        "provider_id", "provider_name", "specialty", "state", "total_claims", "avg_tat_days",
        "avg_claim_amount", "denial_rate_pct", "tat_rank_best", "denial_rank_best", "tat_quartile",
    )


def denial_impact(clean: DataFrame) -> DataFrame:
    """Denied amount per reason with a running total in descending amount order, spread over all tasks."""
    rows = clean.where(_status("Denied") & F.col("denial_reason").isNotNull())
    agg = rows.groupBy("denial_reason").agg(
        F.count(F.lit(1)).alias("denial_count"),
        F.sum("claim_amount").alias("_total"),
        mean_money("claim_amount").alias("avg_denied_amount"),
    )
    agg = running_totals(agg, [F.col("_total").desc_nulls_first(), F.col("denial_reason")], {"_running": "_total"})
    everything = agg.agg(F.coalesce(F.sum("denial_count"), F.lit(0))).first()[0]
    return agg.select(
        "denial_reason", "denial_count",
        pct("denial_count", F.lit(everything)).alias("pct_of_denials"),
        F.col("_total").cast(DOUBLE).alias("total_denied_amount"),
        "avg_denied_amount",
        F.col("_running").cast(DOUBLE).alias("cumulative_denied_amount"),
    )


def error_resolution(errors: DataFrame) -> DataFrame:
    """Work-queue health per error type and severity; hours exact to the microsecond."""
    resolved = F.col("resolved_at").isNotNull()
    micros = F.timestamp_diff("MICROSECOND", F.col("detected_at"), F.col("resolved_at"))
    agg = errors.groupBy("error_type", "error_severity").agg(
        F.count_distinct("claim_id").alias("affected_claims"),
        F.count(F.lit(1)).alias("total_errors"),
        F.count("resolved_at").alias("resolved_errors"),
        F.sum(micros.cast(T.DecimalType(38, 0))).alias("_us"),
        F.count(F.when(resolved, micros)).alias("_us_n"),
    )
    return agg.select(
        "error_type", "error_severity", "affected_claims", "total_errors", "resolved_errors",
        (F.col("total_errors") - F.col("resolved_errors")).alias("open_errors"),
        pct("resolved_errors", "total_errors", 1).alias("resolution_rate_pct"),
        ratio("_us", F.col("_us_n").cast(T.DecimalType(38, 0)) * F.lit(3_600_000_000), 1).alias("avg_resolution_hours"),
    )


def error_impact(clean: DataFrame, errors: DataFrame) -> DataFrame:
    """Claims, money and denials that each error type touches, per provider and claim type.

    Claims and errors may both repeat a claim id. Errors are reduced to distinct pairs of id and type, and claims to sums
    per id, provider and claim type, before they meet, so an id that very many rows share stays cheap.
    """
    pairs = errors.where(F.col("claim_id").isNotNull()).select("claim_id", "error_type").distinct()
    denied = _status("Denied")
    per_id = clean.groupBy("claim_id", "provider_id", "claim_type").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("claim_amount").alias("_billed"),
        count_where(denied).alias("_denied"),
        F.sum(F.when(denied, F.col("claim_amount"))).alias("_denied_amount"),
        F.sum("processing_days").alias("_days"),
        F.count("processing_days").alias("_decided"),
    )
    return per_id.join(pairs, "claim_id").groupBy("provider_id", "claim_type", "error_type").agg(
        F.sum("_n").alias("affected_claims"),
        F.coalesce(F.sum("_billed").cast(DOUBLE), F.lit(0.0)).alias("billed_amount"),
        F.sum("_denied").alias("denied_claims"),
        F.coalesce(F.sum("_denied_amount").cast(DOUBLE), F.lit(0.0)).alias("denied_amount"),
        ratio(F.sum("_days"), F.sum("_decided"), 1).alias("avg_tat_days"),
    )


def diagnosis_lookup(diagnosis_codes: DataFrame) -> DataFrame:
    """One category per diagnosis code (the lowest ``code_id`` wins if a code repeats)."""
    return diagnosis_codes.groupBy("icd10_code").agg(
        F.min_by("category", "code_id").alias("diagnosis_category")
    )


def stuck_pending_claims(clean: DataFrame, providers: DataFrame, payers: DataFrame,
                         diagnosis_codes: DataFrame, errors: DataFrame,
                         cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Pending claims older than the threshold with context, open errors and a priority flag."""
    days = F.datediff(F.lit(cfg.as_of), F.col("submission_date"))
    pending = clean.where(_status("Pending")).withColumn("days_pending", days).where(
        F.col("days_pending") > cfg.stuck_pending_days
    )
    open_errors = (
        errors.where(F.col("resolved_at").isNull() & F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(F.count(F.lit(1)).alias("error_count"))
    )
    out = (
        pending.select("claim_id", "days_pending", "claim_amount", "claim_type", "provider_id",
                       "payer_id", "icd10_code")
        .join(providers.select("provider_id", "provider_name"), "provider_id", "inner")
        .join(payers.select("payer_id", "payer_name"), "payer_id", "inner")
        .join(diagnosis_lookup(diagnosis_codes), "icd10_code", "left")
        .join(open_errors, "claim_id", "left")
    )
    flag = (
        F.when(F.col("days_pending") > 45, F.lit("CRITICAL"))
        .when(F.col("days_pending") > 30, F.lit("HIGH"))
        .otherwise(F.lit("MEDIUM"))
    )
    return out.select(
        "claim_id", "days_pending", "claim_amount", "claim_type", "provider_name", "payer_name",
        "diagnosis_category", F.coalesce("error_count", F.lit(0)).cast("long").alias("error_count"),
        flag.alias("priority_flag"),
    )


def payer_scorecard(clean: DataFrame, payers: DataFrame) -> DataFrame:
    """Payers scored by a turnaround rank and an approval-rate rank."""
    per_payer = clean.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        mean_int("processing_days", 1).alias("avg_tat_days"),
        mean_money("claim_amount").alias("avg_claim_amount"),
        F.sum(cents("claim_amount")).alias("_b"),
        F.sum(cents("approved_amount")).alias("_a"),
        count_where(_status("Approved")).alias("_approved"),
        count_where(_status("Denied")).alias("_denied"),
    )
    joined = per_payer.join(payers.select("payer_id", "payer_name", "payer_type"), "payer_id", "inner")
    t = F.col("total_claims")
    base = joined.select(
        "payer_id", "payer_name", "payer_type", "total_claims", "avg_tat_days", "avg_claim_amount",
        (F.col("_b") / 100).cast(DOUBLE).alias("total_billed"),
        (F.col("_a") / 100).cast(DOUBLE).alias("total_approved"),
        pct("_a", "_b").alias("payment_ratio_pct"),
        pct("_approved", t).alias("approval_rate_pct"),
        pct("_denied", t).alias("denial_rate_pct"),
        (F.col("_approved") / t).alias("_approval_rate"),
    )
    base = stored(base, "payers")
    ranked = stored(rank_by(base, "avg_tat_days", "payer_id", "_tat_rank"), "payers-by-turnaround")
    ranked = rank_by(ranked, "_approval_rate", "payer_id", "_appr_rank", descending=True)
    score = ratio(F.col("_tat_rank") + F.col("_appr_rank"), F.lit(2), 1)
    return ranked.select(
        "payer_id", "payer_name", "payer_type", "total_claims", "avg_tat_days", "avg_claim_amount",
        "total_billed", "total_approved", "payment_ratio_pct", "approval_rate_pct",
        "denial_rate_pct", score.alias("composite_score"),
    )


def underpayment_leakage(clean: DataFrame, providers: DataFrame, payers: DataFrame,
                         diagnosis_codes: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Money lost on approved claims paid below 80% of billed, per type, category and payer.

    Rows are first reduced to one per (type, code, payer, provider); the
    provider table then acts as a semi-join filter and the payer and
    diagnosis tables label the reduced rows.
    """
    share = F.lit(cfg.underpaid_share).cast(T.DecimalType(3, 2))
    rows = clean.where(
        _status("Approved") & F.col("approved_amount").isNotNull()
        & (F.col("approved_amount") < share * F.col("claim_amount"))
    )
    gap = F.col("claim_amount") - F.col("approved_amount")
    rows = rows.withColumns(
        {"_gap": gap, "_pct_h": scaled_ratio(cents(gap) * 100, cents("claim_amount"), 2)}
    )
    grain = ["claim_type", "icd10_code", "payer_id", "provider_id"]
    reduced = rows.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_gap").alias("_gap_sum"),
        F.sum("_pct_h").alias("_pct_sum"),
        F.count("_pct_h").alias("_pct_n"),
        F.max("_gap").alias("_gap_max"),
    )
    labelled = (
        reduced.join(providers.select("provider_id"), "provider_id", "left_semi")
        .join(payers.select("payer_id", "payer_name"), "payer_id", "inner")
        .join(diagnosis_lookup(diagnosis_codes), "icd10_code", "left")
    )
    agg = labelled.groupBy("claim_type", "diagnosis_category", "payer_name").agg(
        F.sum("_n").alias("underpaid_claims"),
        F.sum("_gap_sum").cast(DOUBLE).alias("total_leakage"),
        ratio(F.sum("_pct_sum"), F.sum("_pct_n"), 2, scale=2).alias("avg_underpayment_pct"),
        F.max("_gap_max").cast(DOUBLE).alias("max_single_gap"),
    )
    return agg


def resubmission_success(clean: DataFrame) -> DataFrame:
    """How often a denied claim is followed by a later claim for the same patient, provider and code.

    Each denied claim pairs with every later-submitted Approved, Pending or
    Denied claim of its key. The pairs are never materialised: later claims
    are summed per (key, submission date), a reverse running sum over each
    key's dates gives the totals strictly after every date, and each denied
    claim picks up the totals at its own date.
    """
    key = ["patient_id", "provider_id", "icd10_code"]
    present = clean.where(
        F.col("patient_id").isNotNull() & F.col("provider_id").isNotNull()
        & F.col("icd10_code").isNotNull() & F.col("submission_date").isNotNull()
    )
    columns = [*key, "submission_date", "status", "approved_amount", "claim_id", "denial_reason"]
    present = stored(present.select(columns), "dated-claims")  # read three times below
    later = present.where(F.col("status").isin("Approved", "Pending", "Denied"))
    approved = _status("Approved")
    by_date = later.groupBy(*key, "submission_date").agg(
        F.count(F.lit(1)).alias("_all"),
        count_where(approved).alias("_ok"),
        count_where(_status("Denied")).alias("_den"),
        F.sum(F.when(approved, F.col("approved_amount"))).alias("_amt"),
        F.count(F.when(approved, F.col("approved_amount"))).alias("_amt_n"),
    )
    originals = present.where(_status("Denied")).select(*key, "submission_date", "claim_id", "denial_reason")
    anchor_dates = originals.select(*key, "submission_date").distinct()
    points = by_date.unionByName(anchor_dates, allowMissingColumns=True).groupBy(*key, "submission_date").agg(
        *[F.sum(c).alias(c) for c in ("_all", "_ok", "_den", "_amt", "_amt_n")]
    )
    after = (
        Window.partitionBy(*key)
        .orderBy(F.col("submission_date"))
        .rowsBetween(1, Window.unboundedFollowing)
    )
    suffix = points.select(
        *key, "submission_date",
        *[F.coalesce(F.sum(c).over(after), F.lit(0)).alias(c) for c in ("_all", "_ok", "_den", "_amt_n")],
        F.sum("_amt").over(after).alias("_amt"),
    )
    paired = originals.join(suffix, [*key, "submission_date"], "inner").where(F.col("_all") > 0)
    agg = paired.groupBy("denial_reason").agg(
        F.count_distinct("claim_id").alias("total_resubmissions"),
        F.sum("_ok").cast("long").alias("successful"),
        F.sum("_den").cast("long").alias("still_denied"),
        F.sum("_all").alias("_pairs"),
        F.sum("_amt").alias("_recovered"),
        F.sum("_amt_n").alias("_recovered_n"),
    )
    return agg.select(
        "denial_reason", "total_resubmissions", "successful", "still_denied",
        pct("successful", "_pairs").alias("success_rate_pct"),
        F.when(F.col("_recovered_n") > 0, F.col("_recovered").cast(DOUBLE)).alias("recovered_amount"),
    )


def executive_kpis(clean: DataFrame) -> DataFrame:
    """One-row executive summary."""
    agg = clean.agg(
        F.count(F.lit(1)).alias("total_claims"),
        count_where(_status("Approved")).alias("approved"),
        count_where(_status("Denied")).alias("denied"),
        count_where(_status("Pending")).alias("pending"),
        mean_int("processing_days", 1).alias("avg_tat_days"),
        money_total_or_null("claim_amount").alias("total_billed"),
        money_total_or_null("approved_amount").alias("total_approved"),
        F.sum(cents("claim_amount")).alias("_b"),
        F.sum(cents("approved_amount")).alias("_a"),
        mean_money("claim_amount").alias("avg_claim_value"),
        F.count_distinct("provider_id").alias("active_providers"),
        F.count_distinct("payer_id").alias("active_payers"),
        F.count_distinct("patient_id").alias("unique_patients"),
    )
    t = F.col("total_claims")
    return agg.select(
        "total_claims", "approved", "denied", "pending",
        pct("approved", t).alias("approval_rate_pct"),
        pct("denied", t).alias("denial_rate_pct"),
        "avg_tat_days", "total_billed", "total_approved",
        pct("_a", "_b").alias("collection_ratio_pct"),
        "avg_claim_value", "active_providers", "active_payers", "unique_patients",
    )
