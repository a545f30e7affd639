-- Clean claims in DuckDB SQL over the raw feed view claim_records (reporting date 2025-01-05).
-- An independent statement of the cleaning chain, used by the tests as a reference.
WITH typed AS (
  SELECT claim_id, patient_id, provider_id, provider_name, provider_specialty, provider_state,
         payer_id, payer_name, payer_type, icd10_code, diagnosis, diagnosis_category, claim_type,
         service_date, submission_date, decision_date,
         CASE WHEN isnan(claim_amount) OR isinf(claim_amount) THEN NULL ELSE CAST(claim_amount AS DECIMAL(12,2)) END AS claim_amount,
         CASE WHEN isnan(approved_amount) OR isinf(approved_amount) THEN NULL ELSE CAST(approved_amount AS DECIMAL(12,2)) END AS approved_amount,
         status, denial_reason, src_seq, received_at
  FROM claim_records
  WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL
),
spec_median AS (
  SELECT provider_specialty, median(CAST(claim_amount * 100 AS BIGINT)) AS m
  FROM typed WHERE claim_amount IS NOT NULL AND provider_specialty IS NOT NULL GROUP BY 1
),
all_median AS (
  SELECT median(CAST(claim_amount * 100 AS BIGINT)) AS m FROM typed WHERE claim_amount IS NOT NULL
),
imputed AS (
  SELECT t.* REPLACE (
           COALESCE(t.claim_amount,
                    CAST(round(CASE WHEN t.provider_specialty IS NULL THEN a.m ELSE s.m END) / 100 AS DECIMAL(12,2))) AS claim_amount,
           COALESCE(t.denial_reason, 'Not Applicable') AS denial_reason)
  FROM typed t
  LEFT JOIN spec_median s ON t.provider_specialty = s.provider_specialty
  CROSS JOIN all_median a
),
kept AS (
  SELECT * FROM imputed
  WHERE NOT coalesce(submission_date > DATE '2025-01-05', false)
    AND NOT coalesce(service_date > submission_date, false)
),
coded AS (
  SELECT * REPLACE (CASE WHEN coalesce(regexp_full_match(icd10_code, '[A-Z][0-9]{2}(\.[0-9]+)?'), false)
                         THEN icd10_code ELSE 'Z99.999' END AS icd10_code),
         CASE WHEN coalesce(regexp_full_match(icd10_code, '[A-Z][0-9]{2}(\.[0-9]+)?'), false) THEN 0 ELSE 1 END AS icd10_flag
  FROM kept
),
feat AS (
  SELECT *,
         CAST(date_diff('day', submission_date, decision_date) AS INTEGER) AS processing_days,
         CAST(date_diff('day', service_date, submission_date) AS INTEGER) AS submission_lag_days,
         CASE claim_type WHEN 'Emergency' THEN 10 WHEN 'Pharmacy' THEN 15 WHEN 'Inpatient' THEN 20
                         WHEN 'Outpatient' THEN 30 ELSE 30 END AS sla_threshold,
         CAST(claim_amount - approved_amount AS DECIMAL(13,2)) AS payment_gap,
         CAST(round(claim_amount * 100) AS BIGINT) AS amt_c,
         CAST(round((claim_amount - approved_amount) * 100) AS BIGINT) AS gap_c,
         date_diff('day', submission_date, DATE '2025-01-05') AS age
  FROM coded
),
feat2 AS (
  SELECT * EXCLUDE (amt_c, gap_c, age),
         CASE WHEN processing_days > sla_threshold THEN 1 ELSE 0 END AS sla_breach,
         CASE WHEN gap_c IS NOT NULL AND amt_c > 0
              THEN CAST(CAST(sign(gap_c) * ((2 * abs(gap_c) * 10000 + amt_c) // (2 * amt_c)) AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2))
         END AS payment_gap_pct,
         CASE WHEN claim_amount IS NULL OR claim_amount <= 0 THEN NULL
              WHEN claim_amount <= 1000 THEN 'Low' WHEN claim_amount <= 5000 THEN 'Medium'
              WHEN claim_amount <= 25000 THEN 'High' ELSE 'Critical' END AS claim_risk_tier,
         strftime(service_date, '%Y-%m') AS year_month,
         CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age <= 15 THEN '0-15d' WHEN age <= 30 THEN '16-30d'
              WHEN age <= 45 THEN '31-45d' ELSE '45d+' END AS pending_age_bucket,
         md5(concat_ws('|', coalesce(patient_id, 'NULL'), coalesce(provider_id, 'NULL'),
                       coalesce(strftime(service_date, '%Y-%m-%d'), 'NULL'),
                       coalesce(CAST(claim_amount AS VARCHAR), 'NULL'))) AS dedup_hash
  FROM feat
)
SELECT claim_id, patient_id, provider_id, provider_name, provider_specialty, provider_state,
       payer_id, payer_name, payer_type, icd10_code, diagnosis, diagnosis_category, claim_type,
       service_date, submission_date, decision_date, claim_amount, approved_amount, status,
       denial_reason, src_seq, received_at, icd10_flag, processing_days, submission_lag_days,
       sla_threshold, sla_breach, payment_gap, payment_gap_pct, claim_risk_tier, year_month,
       pending_age_bucket, dedup_hash
FROM feat2
QUALIFY row_number() OVER (PARTITION BY dedup_hash ORDER BY src_seq DESC) = 1
