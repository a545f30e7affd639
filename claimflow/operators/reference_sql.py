"""DuckDB statements that restate what each query returns, used by the tests.

Each statement reads views named after the tables (``claim_records``,
``providers``, ``payers``, ``patients``, ``diagnosis_codes``,
``claim_errors``). Statements over the clean claims embed the cleaning chain
(``sql/clean_claims.sql``) as a common table expression named ``clean_claims``.
Ratios are rounded half away from zero in integer arithmetic, as the Spark
side does, so both engines agree on ties.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"
AS_OF = "DATE '2025-01-05'"


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def over_clean_claims(select: str) -> str:
    """Prefix a statement that reads ``clean_claims`` with the cleaning chain."""
    return f"WITH clean_claims AS (\n{load('clean_claims')}\n)\n{select}"


def _q(n: str, d: str, p: int, scale: int = 0) -> str:
    """Integer ``round_half_away(n / (d * 10**scale) * 10**p)``; null when d is 0 or null."""
    e = p - scale
    num = f"(CAST(({n}) AS HUGEINT) * {10 ** max(e, 0)})"
    den = f"(CAST(({d}) AS HUGEINT) * {10 ** max(-e, 0)})"
    return (
        f"(CASE WHEN {den} = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
        f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)"
    )


def _r(n: str, d: str, p: int, scale: int = 0) -> str:
    """``n / (d * 10**scale)`` rounded half away from zero to ``p`` places, as double."""
    return f"CAST({_q(n, d, p, scale)} AS DOUBLE) / {10 ** p}.0"


def _pct(n: str, d: str, p: int = 2) -> str:
    return _r(f"100 * ({n})", d, p)


def _cents(c: str) -> str:
    return f"CAST(round(({c}) * 100) AS BIGINT)"


def _mean_money(c: str, p: int = 2) -> str:
    return _r(f"sum({_cents(c)})", f"count({c})", p, 2)


def _mean_int(c: str, p: int) -> str:
    return _r(f"sum({c})", f"count({c})", p)


def _money0(c: str) -> str:
    return f"CAST(coalesce(sum({c}), 0) AS DOUBLE)"


def _money(c: str) -> str:
    return f"CAST(sum({c}) AS DOUBLE)"


def _cnt(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"


_FEED = (
    "claim_id, patient_id, provider_id, provider_name, provider_specialty, provider_state, payer_id, "
    "payer_name, payer_type, icd10_code, diagnosis, diagnosis_category, claim_type, service_date, "
    "submission_date, decision_date, claim_amount, approved_amount, status, denial_reason, src_seq, received_at"
)
_ICD = "coalesce(regexp_full_match(icd10_code, '[A-Z][0-9]{2}(\\.[0-9]+)?'), false)"
_NAN_NULL = "CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END"
_MONEY_RAW = "CAST(" + _NAN_NULL + " AS DECIMAL(38,2))"
_HASH = (
    "md5(concat_ws('|', coalesce(patient_id, 'NULL'), coalesce(provider_id, 'NULL'), "
    "coalesce(strftime(service_date, '%Y-%m-%d'), 'NULL'), coalesce(CAST({amt} AS VARCHAR), 'NULL')))"
)

DROP_NULL_IDS = f"SELECT {_FEED} FROM claim_records WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL"

FILL_DENIAL_REASON = (
    f"SELECT * REPLACE (coalesce(denial_reason, 'Not Applicable') AS denial_reason) FROM claim_records"
)

DROP_FUTURE_SUBMISSIONS = f"SELECT * FROM claim_records WHERE NOT coalesce(submission_date > {AS_OF}, false)"

DROP_INVALID_DATE_SEQUENCE = (
    "SELECT * FROM claim_records WHERE NOT coalesce(service_date > submission_date, false)"
)

VALIDATE_ICD10 = (
    f"SELECT * REPLACE (CASE WHEN {_ICD} THEN icd10_code ELSE 'Z99.999' END AS icd10_code), "
    f"CASE WHEN {_ICD} THEN 0 ELSE 1 END AS icd10_flag FROM claim_records"
)

IMPUTE_CLAIM_AMOUNT = f"""
WITH base AS (
  SELECT * REPLACE ({_NAN_NULL.format(c='claim_amount')} AS claim_amount)
  FROM claim_records WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL
),
s AS (SELECT provider_specialty, median({_cents('claim_amount')}) AS m FROM base
      WHERE claim_amount IS NOT NULL AND provider_specialty IS NOT NULL GROUP BY 1),
a AS (SELECT median({_cents('claim_amount')}) AS m FROM base WHERE claim_amount IS NOT NULL)
SELECT b.* REPLACE (coalesce(b.claim_amount,
          round(CASE WHEN b.provider_specialty IS NULL THEN a.m ELSE s.m END) / 100.0) AS claim_amount),
       CASE WHEN b.claim_amount IS NULL AND (CASE WHEN b.provider_specialty IS NULL THEN a.m ELSE s.m END) IS NOT NULL
            THEN 1 ELSE 0 END AS amount_imputed
FROM base b LEFT JOIN s ON b.provider_specialty = s.provider_specialty CROSS JOIN a
"""

DEDUP_HASH = f"SELECT src_seq, {_HASH.format(amt=_MONEY_RAW.format(c='claim_amount'))} AS dedup_hash FROM claim_records"

DEDUP_KEEP_LAST = (
    f"SELECT *, {_HASH.format(amt=_MONEY_RAW.format(c='claim_amount'))} AS dedup_hash FROM claim_records "
    "QUALIFY row_number() OVER (PARTITION BY dedup_hash ORDER BY src_seq DESC) = 1"
)

TURNAROUND_FEATURES = """
SELECT src_seq, processing_days, submission_lag_days, sla_threshold,
       CASE WHEN processing_days > sla_threshold THEN 1 ELSE 0 END AS sla_breach
FROM (SELECT src_seq,
             CAST(date_diff('day', submission_date, decision_date) AS INTEGER) AS processing_days,
             CAST(date_diff('day', service_date, submission_date) AS INTEGER) AS submission_lag_days,
             CASE claim_type WHEN 'Emergency' THEN 10 WHEN 'Pharmacy' THEN 15 WHEN 'Inpatient' THEN 20
                             WHEN 'Outpatient' THEN 30 ELSE 30 END AS sla_threshold
      FROM claim_records)
"""

PAYMENT_FEATURES = f"""
WITH m AS (
  SELECT src_seq,
         CAST({_NAN_NULL.format(c='claim_amount')} AS DECIMAL(12,2)) AS amt,
         CAST({_NAN_NULL.format(c='approved_amount')} AS DECIMAL(12,2)) AS app
  FROM claim_records
)
SELECT src_seq, CAST(amt - app AS DECIMAL(13,2)) AS payment_gap,
       CASE WHEN amt - app IS NOT NULL AND amt > 0
            THEN CAST(CAST({_q(f"{_cents('amt - app')} * 100", _cents('amt'), 2)} AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2))
       END AS payment_gap_pct,
       CASE WHEN amt IS NULL OR amt <= 0 THEN NULL WHEN amt <= 1000 THEN 'Low' WHEN amt <= 5000 THEN 'Medium'
            WHEN amt <= 25000 THEN 'High' ELSE 'Critical' END AS claim_risk_tier
FROM m
"""

CALENDAR_FEATURES = f"""
SELECT src_seq, strftime(service_date, '%Y-%m') AS year_month,
       CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age <= 15 THEN '0-15d' WHEN age <= 30 THEN '16-30d'
            WHEN age <= 45 THEN '31-45d' ELSE '45d+' END AS pending_age_bucket
FROM (SELECT src_seq, service_date, date_diff('day', submission_date, {AS_OF}) AS age FROM claim_records)
"""

CLEAN_CLAIMS = load("clean_claims")

STATUS_MIX = over_clean_claims(f"""
SELECT status, count(*) AS claim_count, {_pct('count(*)', 'sum(count(*)) OVER ()', 1)} AS share_pct
FROM clean_claims WHERE status IS NOT NULL GROUP BY status
""")

RECENT_MONTHLY_APPROVAL = over_clean_claims("""
SELECT year_month, total, approved, approved * 100.0 / total AS approval_rate FROM (
  SELECT year_month, count(*) AS total, count(*) FILTER (WHERE status = 'Approved') AS approved
  FROM clean_claims WHERE year_month IS NOT NULL GROUP BY year_month ORDER BY year_month DESC LIMIT 18)
""")

MEDIAN_TAT_BY_TYPE = over_clean_claims("""
SELECT claim_type, CAST(median(processing_days) AS DOUBLE) AS median_tat FROM clean_claims
WHERE processing_days IS NOT NULL AND claim_type IS NOT NULL GROUP BY claim_type
""")

TOP_DENIAL_REASONS = over_clean_claims("""
SELECT CAST(row_number() OVER (ORDER BY denial_count DESC, denial_reason) AS INTEGER) AS reason_rank,
       denial_reason, denial_count
FROM (SELECT denial_reason, count(*) AS denial_count FROM clean_claims
      WHERE status = 'Denied' AND denial_reason IS NOT NULL GROUP BY denial_reason)
QUALIFY reason_rank <= 6
""")

SLA_BREACH_BY_TYPE = over_clean_claims("""
SELECT claim_type, breach_pct,
       CASE WHEN breach_pct > 30 THEN 'red' WHEN breach_pct > 15 THEN 'yellow' ELSE 'green' END AS band
FROM (SELECT claim_type, sum(sla_breach) * 100.0 / count(*) AS breach_pct FROM clean_claims
      WHERE claim_type IS NOT NULL GROUP BY claim_type)
""")

DENIED_VALUE_BY_PAYER = over_clean_claims(f"""
SELECT payer_name, {_money0('claim_amount')} AS denied_amount FROM clean_claims
WHERE status = 'Denied' AND payer_name IS NOT NULL GROUP BY payer_name
""")

HEADLINE_KPIS = over_clean_claims(f"""
SELECT count(*) AS total_claims,
       {_cnt("status = 'Approved'")} AS approved_claims,
       {_cnt("status = 'Denied'")} AS denied_claims,
       {_cnt("status = 'Pending'")} AS pending_claims,
       {_pct(_cnt("status = 'Approved'"), 'count(*)')} AS approval_rate_pct,
       {_pct(_cnt("status = 'Denied'"), 'count(*)')} AS denial_rate_pct,
       {_pct(_cnt("status = 'Pending'"), 'count(*)')} AS pending_rate_pct,
       {_mean_int('processing_days', 1)} AS avg_tat_days,
       round(quantile_cont(processing_days, 0.5), 1) AS median_tat_days,
       round(quantile_cont(processing_days, 0.9), 1) AS p90_tat_days,
       {_pct('sum(sla_breach)', 'count(*)')} AS sla_breach_rate_pct,
       {_money0('claim_amount')} AS total_billed,
       {_money0('approved_amount')} AS total_approved,
       {_mean_money('claim_amount')} AS avg_claim_value,
       {_pct(f"sum({_cents('approved_amount')})", f"sum({_cents('claim_amount')})")} AS collection_ratio_pct,
       {_money0('payment_gap')} AS total_financial_leakage,
       {_pct('sum(icd10_flag)', 'count(*)')} AS icd10_error_rate_pct,
       count(DISTINCT patient_id) AS unique_patients,
       count(DISTINCT provider_id) AS unique_providers
FROM clean_claims
""")

PROVIDER_PERFORMANCE = over_clean_claims(f"""
SELECT provider_id, provider_name, provider_specialty, count(*) AS total_claims,
       {_mean_int('processing_days', 2)} AS avg_tat_days,
       round(quantile_cont(processing_days, 0.5), 2) AS median_tat_days,
       CAST(sum(sla_breach) AS BIGINT) AS sla_breach_count,
       {_pct(_cnt("status = 'Denied'"), 'count(*)')} AS denial_rate_pct,
       {_mean_money('claim_amount')} AS avg_claim_amount,
       {_pct('sum(sla_breach)', 'count(*)')} AS sla_breach_rate_pct
FROM clean_claims
WHERE provider_id IS NOT NULL AND provider_name IS NOT NULL AND provider_specialty IS NOT NULL
GROUP BY provider_id, provider_name, provider_specialty
""")

PAYER_PERFORMANCE = over_clean_claims(f"""
SELECT payer_id, payer_name, payer_type, count(*) AS total_claims,
       {_mean_int('processing_days', 2)} AS avg_tat_days,
       {_pct(_cnt("status = 'Approved'"), 'count(*)')} AS approval_rate_pct,
       {_mean_money('payment_gap')} AS avg_payment_gap,
       {_money0('claim_amount')} AS total_billed,
       {_money0('approved_amount')} AS total_approved,
       {_pct(f"coalesce(sum({_cents('approved_amount')}), 0)", f"coalesce(sum({_cents('claim_amount')}), 0)")} AS payment_ratio_pct
FROM clean_claims
WHERE payer_id IS NOT NULL AND payer_name IS NOT NULL AND payer_type IS NOT NULL
GROUP BY payer_id, payer_name, payer_type
""")

DIAGNOSIS_PERFORMANCE = over_clean_claims(f"""
SELECT diagnosis_category, count(*) AS total_claims,
       {_mean_int('processing_days', 2)} AS avg_tat_days,
       {_mean_money('claim_amount')} AS avg_claim_amount,
       {_pct(_cnt("status = 'Denied'"), 'count(*)')} AS denial_rate_pct,
       {_pct('sum(sla_breach)', 'count(*)', 0)} AS sla_breach_pct,
       {_pct('sum(sla_breach)', 'count(*)', 2)} AS sla_breach_pct_exact
FROM clean_claims WHERE diagnosis_category IS NOT NULL GROUP BY diagnosis_category
""")

_DENIAL_ANALYSIS_BODY = f"""
SELECT denial_reason, denial_count, total_amount, avg_amount, h / 100.0 AS pct_of_denials,
       sum(h) OVER (ORDER BY denial_reason ROWS UNBOUNDED PRECEDING) / 100.0 AS cumulative_pct,
       sum(h) OVER (ORDER BY denial_count DESC, denial_reason ROWS UNBOUNDED PRECEDING) / 100.0 AS pareto_cumulative_pct
FROM (
  SELECT *, {_q('100 * denial_count', 'sum(denial_count) OVER ()', 2)} AS h FROM (
    SELECT denial_reason, count(*) AS denial_count, {_money0('claim_amount')} AS total_amount,
           {_mean_money('claim_amount')} AS avg_amount
    FROM clean_claims WHERE status = 'Denied' AND denial_reason IS NOT NULL GROUP BY denial_reason))
"""

DENIAL_ANALYSIS = over_clean_claims(_DENIAL_ANALYSIS_BODY)

DENIAL_PARETO = over_clean_claims(f"""
SELECT denial_reason, cumulative_pct, pareto_cumulative_pct,
       cumulative_pct <= 80 AS in_pareto, pareto_cumulative_pct <= 80 AS in_pareto_by_count,
       count(*) FILTER (WHERE cumulative_pct <= 80) OVER () AS pareto_reasons,
       count(*) FILTER (WHERE pareto_cumulative_pct <= 80) OVER () AS pareto_reasons_by_count
FROM ({_DENIAL_ANALYSIS_BODY})
""")

ERRORS_BY_PROVIDER = over_clean_claims("""
SELECT provider_name, provider_specialty, count(*) AS error_count FROM clean_claims
WHERE icd10_flag = 1 AND provider_name IS NOT NULL AND provider_specialty IS NOT NULL
GROUP BY provider_name, provider_specialty
""")

DENIAL_TREND = over_clean_claims(f"""
SELECT year_month, count(*) AS denials, {_money0('claim_amount')} AS denied_amount FROM clean_claims
WHERE status = 'Denied' AND year_month IS NOT NULL GROUP BY year_month
""")

TAT_MATRIX = over_clean_claims(f"""
SELECT claim_type, status, count(*) AS claim_count, {_mean_int('processing_days', 1)} AS avg_tat,
       round(quantile_cont(processing_days, 0.5), 1) AS median_tat,
       round(quantile_cont(processing_days, 0.9), 1) AS p90_tat,
       CAST(max(processing_days) AS DOUBLE) AS max_tat
FROM clean_claims WHERE processing_days IS NOT NULL AND claim_type IS NOT NULL AND status IS NOT NULL
GROUP BY claim_type, status
""")

MONTHLY_TAT = over_clean_claims(f"""
SELECT year_month, avg_tat, median_tat, sla_breach_rate, total_claims, sla_breach_rate_pct,
       sla_breach_rate_pct_exact,
       {_r('sum(h) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)',
           'count(*) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)', 2, 2)} AS rolling_avg_tat
FROM (
  SELECT year_month, {_r('sum(processing_days)', 'count(*)', 2)} AS avg_tat,
         {_q('sum(processing_days)', 'count(*)', 2)} AS h,
         round(quantile_cont(processing_days, 0.5), 2) AS median_tat,
         {_r('sum(sla_breach)', 'count(*)', 2)} AS sla_breach_rate,
         count(*) AS total_claims,
         {_pct('sum(sla_breach)', 'count(*)', 0)} AS sla_breach_rate_pct,
         {_pct('sum(sla_breach)', 'count(*)', 2)} AS sla_breach_rate_pct_exact
  FROM clean_claims WHERE processing_days IS NOT NULL AND year_month IS NOT NULL GROUP BY year_month)
""")

TAT_DISTRIBUTION = over_clean_claims(f"""
SELECT bucket_order, bucket, claim_count, {_pct('claim_count', 'n', 1)} AS pct FROM (
  SELECT b.bucket_order, b.bucket,
         (SELECT count(*) FROM clean_claims WHERE processing_days BETWEEN b.lo AND b.hi) AS claim_count,
         (SELECT count(*) FROM clean_claims WHERE processing_days IS NOT NULL) AS n
  FROM (VALUES (1, '≤10d', 0, 10), (2, '11-20d', 11, 20), (3, '21-30d', 21, 30),
               (4, '31-45d', 31, 45), (5, '45d+', 46, 2147483647)) b(bucket_order, bucket, lo, hi))
""")

SLA_COMPLIANCE = over_clean_claims(f"""
SELECT claim_type, count(*) AS total, {_cnt('sla_breach = 0')} AS within_sla, {_cnt('sla_breach = 1')} AS sla_breach,
       {_pct(_cnt('sla_breach = 0'), 'count(*)')} AS compliance_pct
FROM clean_claims WHERE processing_days IS NOT NULL AND claim_type IS NOT NULL GROUP BY claim_type
""")

UNDERPAID_BY_PAYER = over_clean_claims(f"""
SELECT payer_name, count(*) AS claims, {_money0('payment_gap')} AS total_gap,
       {_mean_money('payment_gap_pct')} AS avg_gap_pct
FROM clean_claims WHERE status = 'Approved' AND payment_gap_pct > 20 AND payer_name IS NOT NULL
GROUP BY payer_name
""")

PENDING_RISK = over_clean_claims(f"""
SELECT claim_risk_tier, count(*) AS claim_count, {_money0('claim_amount')} AS total_at_risk,
       {_mean_int('processing_days', 2)} AS avg_pending_days,
       {_mean_int(f"date_diff('day', submission_date, {AS_OF})", 2)} AS avg_pending_age_days
FROM clean_claims WHERE status = 'Pending' AND claim_risk_tier IS NOT NULL GROUP BY claim_risk_tier
""")

LEAKAGE_SUMMARY = over_clean_claims(f"""
SELECT {_money0('claim_amount')} AS total_billed, {_money0('approved_amount')} AS total_approved,
       {_money0("CASE WHEN status = 'Denied' THEN claim_amount END")} AS total_denied,
       {_money0("CASE WHEN status = 'Pending' THEN claim_amount END")} AS total_pending,
       {_money0("CASE WHEN status = 'Approved' AND payment_gap_pct > 20 THEN payment_gap END")} AS total_underpaid,
       {_pct(f"sum({_cents('approved_amount')})", f"sum({_cents('claim_amount')})", 1)} AS collection_ratio_pct
FROM clean_claims
""")

STATUS_DISTRIBUTION = over_clean_claims(f"""
SELECT status, count(*) AS total_claims, {_pct('count(*)', 'sum(count(*)) OVER ()')} AS pct_of_total,
       {_mean_money('claim_amount')} AS avg_claim_amount, {_money('claim_amount')} AS total_billed,
       {_money0('coalesce(approved_amount, 0)')} AS total_approved
FROM clean_claims GROUP BY status
""")

MONTHLY_TREND = over_clean_claims(f"""
SELECT month, total_claims, approved_claims, denied_claims, pending_claims, total_billed, avg_claim_amount,
       {_pct('approved_claims', 'total_claims')} AS approval_rate_pct,
       total_claims - lag(total_claims) OVER w AS mom_volume_change,
       {_r('100 * (approved_claims * lag(total_claims) OVER w - lag(approved_claims) OVER w * total_claims)',
           'total_claims * lag(total_claims) OVER w', 2)} AS mom_approval_rate_change
FROM (
  SELECT CAST(date_trunc('month', service_date) AS DATE) AS month, count(*) AS total_claims,
         {_cnt("status = 'Approved'")} AS approved_claims, {_cnt("status = 'Denied'")} AS denied_claims,
         {_cnt("status = 'Pending'")} AS pending_claims, {_money('claim_amount')} AS total_billed,
         {_mean_money('claim_amount')} AS avg_claim_amount
  FROM clean_claims GROUP BY 1)
WINDOW w AS (ORDER BY month ASC NULLS LAST)
""")

TAT_PERCENTILES = over_clean_claims(f"""
SELECT claim_type, status, count(*) AS claim_count, {_mean_int('processing_days', 1)} AS avg_tat_days,
       round(quantile_cont(processing_days, 0.5), 1) AS median_tat_days,
       round(quantile_cont(processing_days, 0.9), 1) AS p90_tat_days,
       min(processing_days) AS min_days, max(processing_days) AS max_days
FROM clean_claims WHERE processing_days IS NOT NULL GROUP BY claim_type, status
""")

SLA_BREACH_SUMMARY = over_clean_claims(f"""
SELECT claim_type, count(*) AS total_claims, {_cnt('over > 0')} AS sla_breaches,
       {_pct(_cnt('over > 0'), 'count(*)')} AS breach_rate_pct,
       {_r('sum(over) FILTER (WHERE over > 0)', _cnt('over > 0'), 1)} AS avg_days_over_sla
FROM (SELECT claim_type, processing_days - CASE claim_type WHEN 'Emergency' THEN 10 WHEN 'Inpatient' THEN 20
                                                  ELSE 30 END AS over
      FROM clean_claims WHERE processing_days IS NOT NULL)
GROUP BY claim_type
""")

PROVIDER_RANKING = over_clean_claims(f"""
SELECT provider_id, provider_name, specialty, state, total_claims, avg_tat_days, avg_claim_amount, denial_rate_pct,
       CAST(rank() OVER (ORDER BY avg_tat_days) AS INTEGER) AS tat_rank_best,
       CAST(rank() OVER (ORDER BY denied * 1.0 / total_claims) AS INTEGER) AS denial_rank_best,
       CAST(ntile(4) OVER (ORDER BY avg_tat_days, provider_id) AS INTEGER) AS tat_quartile
FROM (
  SELECT c.provider_id, p.provider_name, p.specialty, p.state, count(*) AS total_claims,
         {_mean_int('c.processing_days', 1)} AS avg_tat_days, {_mean_money('c.claim_amount')} AS avg_claim_amount,
         {_pct(_cnt("c.status = 'Denied'"), 'count(*)')} AS denial_rate_pct, {_cnt("c.status = 'Denied'")} AS denied
  FROM clean_claims c JOIN providers p ON c.provider_id = p.provider_id
  WHERE c.processing_days IS NOT NULL
  GROUP BY c.provider_id, p.provider_name, p.specialty, p.state)
""")

DENIAL_IMPACT = over_clean_claims(f"""
SELECT denial_reason, denial_count, {_pct('denial_count', 'sum(denial_count) OVER ()')} AS pct_of_denials,
       CAST(total AS DOUBLE) AS total_denied_amount, avg_denied_amount,
       CAST(sum(total) OVER (ORDER BY total DESC NULLS FIRST, denial_reason ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         AS cumulative_denied_amount
FROM (SELECT denial_reason, count(*) AS denial_count, sum(claim_amount) AS total,
             {_mean_money('claim_amount')} AS avg_denied_amount
      FROM clean_claims WHERE status = 'Denied' AND denial_reason IS NOT NULL GROUP BY denial_reason)
""")

ERROR_RESOLUTION = f"""
SELECT error_type, error_severity, count(DISTINCT claim_id) AS affected_claims, count(*) AS total_errors,
       count(resolved_at) AS resolved_errors, count(*) - count(resolved_at) AS open_errors,
       {_pct('count(resolved_at)', 'count(*)', 1)} AS resolution_rate_pct,
       {_r("sum(date_diff('microsecond', detected_at, resolved_at))", 'count(resolved_at) * 3600000000', 1)}
         AS avg_resolution_hours
FROM claim_errors GROUP BY error_type, error_severity
"""

_DIAGNOSIS_LOOKUP = (
    "(SELECT icd10_code, arg_min(category, code_id) AS diagnosis_category FROM diagnosis_codes GROUP BY icd10_code)"
)

STUCK_PENDING_CLAIMS = over_clean_claims(f"""
SELECT c.claim_id, CAST(date_diff('day', c.submission_date, {AS_OF}) AS INTEGER) AS days_pending,
       c.claim_amount, c.claim_type, p.provider_name, y.payer_name, d.diagnosis_category,
       coalesce(e.n, 0) AS error_count,
       CASE WHEN date_diff('day', c.submission_date, {AS_OF}) > 45 THEN 'CRITICAL'
            WHEN date_diff('day', c.submission_date, {AS_OF}) > 30 THEN 'HIGH' ELSE 'MEDIUM' END AS priority_flag
FROM clean_claims c
JOIN providers p ON c.provider_id = p.provider_id
JOIN payers y ON c.payer_id = y.payer_id
LEFT JOIN {_DIAGNOSIS_LOOKUP} d ON c.icd10_code = d.icd10_code
LEFT JOIN (SELECT claim_id, count(*) AS n FROM claim_errors WHERE resolved_at IS NULL GROUP BY claim_id) e
  ON c.claim_id = e.claim_id
WHERE c.status = 'Pending' AND date_diff('day', c.submission_date, {AS_OF}) > 15
""")

PAYER_SCORECARD = over_clean_claims(f"""
SELECT payer_id, payer_name, payer_type, total_claims, avg_tat_days, avg_claim_amount,
       b / 100.0 AS total_billed, a / 100.0 AS total_approved, {_pct('a', 'b')} AS payment_ratio_pct,
       approval_rate_pct, denial_rate_pct,
       {_r('rank() OVER (ORDER BY avg_tat_days ASC NULLS LAST) + rank() OVER (ORDER BY approved * 1.0 / total_claims DESC)', '2', 1)}
         AS composite_score
FROM (
  SELECT c.payer_id, y.payer_name, y.payer_type, count(*) AS total_claims,
         {_mean_int('c.processing_days', 1)} AS avg_tat_days, {_mean_money('c.claim_amount')} AS avg_claim_amount,
         sum({_cents('c.claim_amount')}) AS b, sum({_cents('c.approved_amount')}) AS a,
         {_cnt("c.status = 'Approved'")} AS approved,
         {_pct(_cnt("c.status = 'Approved'"), 'count(*)')} AS approval_rate_pct,
         {_pct(_cnt("c.status = 'Denied'"), 'count(*)')} AS denial_rate_pct
  FROM clean_claims c JOIN payers y ON c.payer_id = y.payer_id
  GROUP BY c.payer_id, y.payer_name, y.payer_type)
""")

UNDERPAYMENT_LEAKAGE = over_clean_claims(f"""
SELECT c.claim_type, d.diagnosis_category, y.payer_name, count(*) AS underpaid_claims,
       CAST(sum(c.claim_amount - c.approved_amount) AS DOUBLE) AS total_leakage,
       {_r(f"sum({_q(f'{_cents('c.claim_amount - c.approved_amount')} * 100', _cents('c.claim_amount'), 2)})",
           f"count({_q(f'{_cents('c.claim_amount - c.approved_amount')} * 100', _cents('c.claim_amount'), 2)})", 2, 2)}
         AS avg_underpayment_pct,
       CAST(max(c.claim_amount - c.approved_amount) AS DOUBLE) AS max_single_gap
FROM clean_claims c
JOIN providers p ON c.provider_id = p.provider_id
JOIN payers y ON c.payer_id = y.payer_id
LEFT JOIN {_DIAGNOSIS_LOOKUP} d ON c.icd10_code = d.icd10_code
WHERE c.status = 'Approved' AND c.approved_amount IS NOT NULL AND c.approved_amount < 0.80 * c.claim_amount
GROUP BY c.claim_type, d.diagnosis_category, y.payer_name
""")

RESUBMISSION_SUCCESS = over_clean_claims(f"""
SELECT o.denial_reason, count(DISTINCT o.claim_id) AS total_resubmissions,
       {_cnt("r.status = 'Approved'")} AS successful, {_cnt("r.status = 'Denied'")} AS still_denied,
       {_pct(_cnt("r.status = 'Approved'"), 'count(*)')} AS success_rate_pct,
       CAST(sum(r.approved_amount) FILTER (WHERE r.status = 'Approved') AS DOUBLE) AS recovered_amount
FROM clean_claims o
JOIN clean_claims r ON o.patient_id = r.patient_id AND o.provider_id = r.provider_id
                   AND o.icd10_code = r.icd10_code AND r.submission_date > o.submission_date
WHERE o.status = 'Denied' AND r.status IN ('Approved', 'Pending', 'Denied')
GROUP BY o.denial_reason
""")

EXECUTIVE_KPIS = over_clean_claims(f"""
SELECT count(*) AS total_claims, {_cnt("status = 'Approved'")} AS approved, {_cnt("status = 'Denied'")} AS denied,
       {_cnt("status = 'Pending'")} AS pending,
       {_pct(_cnt("status = 'Approved'"), 'count(*)')} AS approval_rate_pct,
       {_pct(_cnt("status = 'Denied'"), 'count(*)')} AS denial_rate_pct,
       {_mean_int('processing_days', 1)} AS avg_tat_days,
       {_money('claim_amount')} AS total_billed, {_money('approved_amount')} AS total_approved,
       {_pct(f"sum({_cents('approved_amount')})", f"sum({_cents('claim_amount')})")} AS collection_ratio_pct,
       {_mean_money('claim_amount')} AS avg_claim_value,
       count(DISTINCT provider_id) AS active_providers, count(DISTINCT payer_id) AS active_payers,
       count(DISTINCT patient_id) AS unique_patients
FROM clean_claims
""")

TRANSFORM_AUDIT = f"""
WITH typed AS (
  SELECT *, CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS amt FROM claim_records
),
step1 AS (SELECT * FROM typed WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL),
step4 AS (SELECT * FROM step1 WHERE NOT coalesce(submission_date > {AS_OF}, false)),
step5 AS (SELECT * FROM step4 WHERE NOT coalesce(service_date > submission_date, false)),
clean AS ({CLEAN_CLAIMS}),
n AS (SELECT (SELECT count(*) FROM claim_records) AS n0, (SELECT count(*) FROM step1) AS n1,
             (SELECT count(*) FROM step4) AS n4, (SELECT count(*) FROM step5) AS n5,
             (SELECT count(*) FROM clean) AS n8)
SELECT * FROM (
  SELECT 1 AS step_order, 'drop_null_ids' AS step, n0 AS rows_before, n1 AS rows_after FROM n UNION ALL
  SELECT 2, 'remove_future_dates', n1, n4 FROM n UNION ALL
  SELECT 3, 'remove_invalid_date_sequence', n4, n5 FROM n UNION ALL
  SELECT 4, 'remove_duplicates', n5, n8 FROM n)
"""
TRANSFORM_AUDIT = TRANSFORM_AUDIT.replace(
    "SELECT * FROM (\n  SELECT 1", "SELECT *, rows_before - rows_after AS rows_affected FROM (\n  SELECT 1"
)

VALIDATION_REPORT = f"""
WITH t AS (
  SELECT *, {_MONEY_RAW.format(c='claim_amount')} AS amt, {_MONEY_RAW.format(c='approved_amount')} AS app
  FROM claim_records
),
c AS (
  SELECT count(*) AS n,
         {_cnt('claim_id IS NULL')} AS v1, {_cnt('amt IS NULL')} AS v2, {_cnt('amt <= 0')} AS v3,
         {_cnt("status IS NULL OR status NOT IN ('Approved', 'Denied', 'Pending', 'Resubmitted')")} AS v4,
         {_cnt(f'submission_date > {AS_OF}')} AS v5,
         {_cnt("status = 'Approved' AND app > amt")} AS v6,
         count(*) - count(DISTINCT {_HASH.format(amt='amt')}) AS v7,
         {_cnt("status = 'Approved' AND app IS NULL")} AS v8
  FROM t
)
SELECT rule_order, rule, CASE WHEN ok THEN 'PASS' ELSE 'FAIL' END AS status, violations,
       CAST(violations AS VARCHAR) || ' ' || detail AS detail FROM (
  SELECT 1 AS rule_order, 'no_null_claim_ids' AS rule, v1 AS violations, v1 = 0 AS ok, 'claims with a null claim_id' AS detail FROM c UNION ALL
  SELECT 2, 'no_null_claim_amounts', v2, v2 = 0, 'claims with a null or NaN claim_amount' FROM c UNION ALL
  SELECT 3, 'positive_claim_amounts', v3, v3 = 0, 'claims with claim_amount <= 0' FROM c UNION ALL
  SELECT 4, 'valid_status_values', v4, v4 = 0, 'claims whose status is not one of the valid values' FROM c UNION ALL
  SELECT 5, 'no_future_submission_dates', v5, v5 = 0, 'claims submitted after the reporting date' FROM c UNION ALL
  SELECT 6, 'approved_le_claimed', v6, v6 = 0, 'approved claims with approved_amount > claim_amount' FROM c UNION ALL
  SELECT 7, 'duplicate_rate_under_1pct', v7, n = 0 OR v7 < 0.01 * n, 'rows minus distinct duplicate fingerprints' FROM c UNION ALL
  SELECT 8, 'approved_claims_have_amount', v8, v8 = 0, 'approved claims without an approved_amount' FROM c)
"""

KEY_UNIQUENESS_AUDIT = over_clean_claims("""
SELECT table_name, column_name, violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       "constraint"
FROM (
  SELECT 'payers' AS table_name, 'payer_id' AS column_name, count(payer_id) - count(DISTINCT payer_id) AS violations,
         'PRIMARY KEY' AS "constraint" FROM payers UNION ALL
  SELECT 'providers', 'provider_id', count(provider_id) - count(DISTINCT provider_id), 'PRIMARY KEY' FROM providers UNION ALL
  SELECT 'patients', 'patient_id', count(patient_id) - count(DISTINCT patient_id), 'PRIMARY KEY' FROM patients UNION ALL
  SELECT 'diagnosis_codes', 'code_id', count(code_id) - count(DISTINCT code_id), 'PRIMARY KEY' FROM diagnosis_codes UNION ALL
  SELECT 'claims', 'claim_id', count(claim_id) - count(DISTINCT claim_id), 'PRIMARY KEY' FROM clean_claims UNION ALL
  SELECT 'claim_errors', 'error_id', count(error_id) - count(DISTINCT error_id), 'PRIMARY KEY' FROM claim_errors UNION ALL
  SELECT 'providers', 'npi_number', count(npi_number) - count(DISTINCT npi_number), 'UNIQUE' FROM providers UNION ALL
  SELECT 'diagnosis_codes', 'icd10_code', count(icd10_code) - count(DISTINCT icd10_code), 'UNIQUE' FROM diagnosis_codes)
""")

FOREIGN_KEY_AUDIT = over_clean_claims("""
SELECT table_name, column_name, violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status, parent
FROM (
  SELECT 'claims' AS table_name, 'patient_id' AS column_name, 'patients.patient_id' AS parent,
         (SELECT count(*) FROM clean_claims c WHERE c.patient_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)) AS violations UNION ALL
  SELECT 'claims', 'provider_id', 'providers.provider_id',
         (SELECT count(*) FROM clean_claims c WHERE c.provider_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = c.provider_id)) UNION ALL
  SELECT 'claims', 'payer_id', 'payers.payer_id',
         (SELECT count(*) FROM clean_claims c WHERE c.payer_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM payers p WHERE p.payer_id = c.payer_id)) UNION ALL
  SELECT 'claims', 'icd10_code', 'diagnosis_codes.icd10_code',
         (SELECT count(*) FROM clean_claims c WHERE c.icd10_code IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM diagnosis_codes p WHERE p.icd10_code = c.icd10_code)) UNION ALL
  SELECT 'claim_errors', 'claim_id', 'claims.claim_id',
         (SELECT count(*) FROM claim_errors e WHERE e.claim_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM clean_claims c WHERE c.claim_id = e.claim_id)))
""")

NOT_NULL_AUDIT = over_clean_claims("""
SELECT table_name, column_name, violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (
  SELECT 'payers' AS table_name, 'payer_name' AS column_name, count(*) - count(payer_name) AS violations FROM payers UNION ALL
  SELECT 'providers', 'provider_name', count(*) - count(provider_name) FROM providers UNION ALL
  SELECT 'diagnosis_codes', 'icd10_code', count(*) - count(icd10_code) FROM diagnosis_codes UNION ALL
  SELECT 'claims', 'service_date', count(*) - count(service_date) FROM clean_claims UNION ALL
  SELECT 'claims', 'submission_date', count(*) - count(submission_date) FROM clean_claims UNION ALL
  SELECT 'claims', 'claim_amount', count(*) - count(claim_amount) FROM clean_claims)
""")

_LENGTHS = (
    ("payers", "payers", "payer_name", 100), ("payers", "payers", "payer_type", 50),
    ("payers", "payers", "contact_email", 100), ("providers", "providers", "provider_name", 150),
    ("providers", "providers", "specialty", 100), ("providers", "providers", "npi_number", 20),
    ("providers", "providers", "state", 5), ("patients", "patients", "gender", 10),
    ("patients", "patients", "state", 5), ("patients", "patients", "insurance_type", 50),
    ("diagnosis_codes", "diagnosis_codes", "icd10_code", 20),
    ("diagnosis_codes", "diagnosis_codes", "description", 255),
    ("diagnosis_codes", "diagnosis_codes", "category", 100), ("claims", "clean_claims", "icd10_code", 20),
    ("claims", "clean_claims", "status", 30), ("claims", "clean_claims", "denial_reason", 255),
    ("claims", "clean_claims", "claim_type", 50), ("claim_errors", "claim_errors", "error_type", 100),
    ("claim_errors", "claim_errors", "error_severity", 20), ("claim_errors", "claim_errors", "resolved_by", 100),
)

COLUMN_LENGTH_AUDIT = over_clean_claims(
    "SELECT table_name, column_name, violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status, "
    "max_allowed, max_length FROM (\n"
    + " UNION ALL\n".join(
        f"  SELECT '{name}' AS table_name, '{c}' AS column_name, {_cnt(f'length({c}) > {m}')} AS violations, "
        f"{m} AS max_allowed, CAST(max(length({c})) AS INTEGER) AS max_length FROM {view}"
        for name, view, c, m in _LENGTHS
    )
    + ")"
)

APPROX_UNIQUE_COUNTS_EXACT = over_clean_claims("""
SELECT count(*) AS total_claims, count(DISTINCT patient_id) AS unique_patients,
       count(DISTINCT provider_id) AS unique_providers, count(DISTINCT payer_id) AS unique_payers
FROM clean_claims
""")

PROVIDER_DIMENSION = over_clean_claims("""
SELECT provider_id, a.provider_name AS provider_name, a.specialty AS specialty, NULL::VARCHAR AS npi_number,
       a.state AS state, NULL::TIMESTAMP AS created_at
FROM (SELECT provider_id, arg_max(struct_pack(provider_name := provider_name, specialty := provider_specialty,
                                              state := provider_state), src_seq) AS a
      FROM clean_claims WHERE provider_id IS NOT NULL GROUP BY provider_id)
""")

PAYER_DIMENSION = over_clean_claims("""
SELECT payer_id, a.payer_name AS payer_name, a.payer_type AS payer_type, NULL::VARCHAR AS contact_email,
       NULL::TIMESTAMP AS created_at
FROM (SELECT payer_id, arg_max(struct_pack(payer_name := payer_name, payer_type := payer_type), src_seq) AS a
      FROM clean_claims WHERE payer_id IS NOT NULL GROUP BY payer_id)
""")

PATIENT_DIMENSION = over_clean_claims("""
SELECT DISTINCT patient_id, NULL::DATE AS date_of_birth, NULL::VARCHAR AS gender, NULL::VARCHAR AS state,
       NULL::VARCHAR AS insurance_type, NULL::TIMESTAMP AS created_at
FROM clean_claims WHERE patient_id IS NOT NULL
""")

DIAGNOSIS_DIMENSION = over_clean_claims("""
SELECT icd10_code AS code_id, icd10_code, a.description AS description, a.category AS category
FROM (SELECT icd10_code, arg_max(struct_pack(description := diagnosis, category := diagnosis_category), src_seq) AS a
      FROM clean_claims WHERE icd10_flag = 0 AND icd10_code IS NOT NULL GROUP BY icd10_code)
""")

VALIDATION_SUMMARY = f"""
WITH r AS ({VALIDATION_REPORT})
SELECT CAST(count(*) AS INTEGER) AS total_rules,
       CAST(count(*) FILTER (WHERE status = 'PASS') AS INTEGER) AS pass_count,
       CAST(count(*) FILTER (WHERE status = 'FAIL') AS INTEGER) AS fail_count,
       CASE WHEN count(*) FILTER (WHERE status = 'FAIL') = 0 THEN 'PASS' ELSE 'FAIL' END AS overall_status,
       coalesce(list(rule ORDER BY rule_order) FILTER (WHERE status = 'PASS'), []) AS passed,
       coalesce(list(rule ORDER BY rule_order) FILTER (WHERE status = 'FAIL'), []) AS failed
FROM r
"""

CLEAN_TABLE_LOAD = over_clean_claims("SELECT 'claims_clean' AS table_name, count(*) AS record_count FROM clean_claims")

STAR_SCHEMA_BUILD = over_clean_claims("""
SELECT claim_id, patient_id, provider_id, payer_id, icd10_code, service_date, submission_date, decision_date,
       claim_amount, approved_amount, status, denial_reason, claim_type, processing_days
FROM clean_claims
""")

MASTER_CLAIMS_EXPORT = over_clean_claims("""
SELECT claim_id, patient_id, provider_id, provider_name, provider_specialty, provider_state, payer_id, payer_name,
       payer_type, icd10_code, diagnosis, diagnosis_category, claim_type, status, denial_reason,
       strftime(service_date, '%Y-%m-%d') AS service_date, strftime(submission_date, '%Y-%m-%d') AS submission_date,
       strftime(decision_date, '%Y-%m-%d') AS decision_date, year_month, claim_amount, approved_amount, payment_gap,
       payment_gap_pct, processing_days, submission_lag_days, sla_threshold, sla_breach, claim_risk_tier,
       pending_age_bucket
FROM clean_claims
""")

BY_QUERY = {
    "drop_null_ids": DROP_NULL_IDS,
    "impute_claim_amount": IMPUTE_CLAIM_AMOUNT,
    "fill_denial_reason": FILL_DENIAL_REASON,
    "drop_future_submissions": DROP_FUTURE_SUBMISSIONS,
    "drop_invalid_date_sequence": DROP_INVALID_DATE_SEQUENCE,
    "validate_icd10": VALIDATE_ICD10,
    "dedup_keep_last": DEDUP_KEEP_LAST,
    "clean_claims": CLEAN_CLAIMS,
    "transform_audit": TRANSFORM_AUDIT,
    "turnaround_features": TURNAROUND_FEATURES,
    "payment_features": PAYMENT_FEATURES,
    "calendar_features": CALENDAR_FEATURES,
    "dedup_hash": DEDUP_HASH,
    "status_mix": STATUS_MIX,
    "recent_monthly_approval": RECENT_MONTHLY_APPROVAL,
    "median_tat_by_type": MEDIAN_TAT_BY_TYPE,
    "top_denial_reasons": TOP_DENIAL_REASONS,
    "sla_breach_by_type": SLA_BREACH_BY_TYPE,
    "denied_value_by_payer": DENIED_VALUE_BY_PAYER,
    "headline_kpis": HEADLINE_KPIS,
    "provider_performance": PROVIDER_PERFORMANCE,
    "payer_performance": PAYER_PERFORMANCE,
    "diagnosis_performance": DIAGNOSIS_PERFORMANCE,
    "denial_analysis": DENIAL_ANALYSIS,
    "errors_by_provider": ERRORS_BY_PROVIDER,
    "denial_trend": DENIAL_TREND,
    "denial_pareto": DENIAL_PARETO,
    "tat_matrix": TAT_MATRIX,
    "monthly_tat": MONTHLY_TAT,
    "tat_distribution": TAT_DISTRIBUTION,
    "sla_compliance": SLA_COMPLIANCE,
    "underpaid_by_payer": UNDERPAID_BY_PAYER,
    "pending_risk": PENDING_RISK,
    "leakage_summary": LEAKAGE_SUMMARY,
    "status_distribution": STATUS_DISTRIBUTION,
    "monthly_trend": MONTHLY_TREND,
    "tat_percentiles": TAT_PERCENTILES,
    "sla_breach_summary": SLA_BREACH_SUMMARY,
    "provider_ranking": PROVIDER_RANKING,
    "denial_impact": DENIAL_IMPACT,
    "error_resolution": ERROR_RESOLUTION,
    "stuck_pending_claims": STUCK_PENDING_CLAIMS,
    "payer_scorecard": PAYER_SCORECARD,
    "underpayment_leakage": UNDERPAYMENT_LEAKAGE,
    "resubmission_success": RESUBMISSION_SUCCESS,
    "executive_kpis": EXECUTIVE_KPIS,
    "key_uniqueness_audit": KEY_UNIQUENESS_AUDIT,
    "foreign_key_audit": FOREIGN_KEY_AUDIT,
    "not_null_audit": NOT_NULL_AUDIT,
    "column_length_audit": COLUMN_LENGTH_AUDIT,
    "validation_report": VALIDATION_REPORT,
    "provider_dimension": PROVIDER_DIMENSION,
    "payer_dimension": PAYER_DIMENSION,
    "patient_dimension": PATIENT_DIMENSION,
    "diagnosis_dimension": DIAGNOSIS_DIMENSION,
    "validation_summary": VALIDATION_SUMMARY,
}

# Jobs whose returned rows are fixed by their input; they write tables, so the
# query functions live in the job module rather than the report catalog.
_REPORT_FILES = (
    ("provider_performance", PROVIDER_PERFORMANCE), ("payer_performance", PAYER_PERFORMANCE),
    ("diagnosis_performance", DIAGNOSIS_PERFORMANCE), ("denial_analysis", DENIAL_ANALYSIS),
    ("errors_by_provider", ERRORS_BY_PROVIDER), ("denial_trend", DENIAL_TREND), ("tat_matrix", TAT_MATRIX),
    ("monthly_tat", MONTHLY_TAT), ("sla_compliance", SLA_COMPLIANCE), ("financial_leakage", UNDERPAID_BY_PAYER),
    ("pending_risk", PENDING_RISK),
)
REPORT_CSV_EXPORT = "\nUNION ALL\n".join(
    f"SELECT 'pbi_{stem}.csv' AS file_name, (SELECT count(*) FROM ({sql})) AS row_count" for stem, sql in _REPORT_FILES
)

JOB_QUERIES = {
    "etl_run": CLEAN_CLAIMS,
    "clean_table_load": CLEAN_TABLE_LOAD,
    "star_schema_build": STAR_SCHEMA_BUILD,
    "master_claims_export": MASTER_CLAIMS_EXPORT,
    "claims_analysis_run": HEADLINE_KPIS,
    "report_csv_export": REPORT_CSV_EXPORT,
}

# Columns left out of comparisons.
FREE_COLUMNS: dict[str, tuple[str, ...]] = {}
