"""Hand-worked cases: small feeds built here, expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimflow.config import DEFAULT
from claimflow.operators import analytics, cleaning, dashboard, quality, reports
from rows import claim, day, feed

AS_OF = DEFAULT.as_of


def clean(spark, rows):
    return cleaning.clean_claims(feed(spark, rows))


def by(rows, key):
    return {r[key]: r for r in rows}


def test_specialty_median_imputation(spark):
    rows = [
        claim(provider_specialty="X", claim_amount=100.0, patient_id="P1"),
        claim(provider_specialty="X", claim_amount=300.0, patient_id="P2"),
        claim(provider_specialty="X", claim_amount=None, patient_id="P3"),
        claim(provider_specialty="Y", claim_amount=1000.0, patient_id="P4"),
        claim(provider_specialty="Z", claim_amount=float("nan"), patient_id="P5"),
        claim(provider_specialty=None, claim_amount=None, patient_id="P6"),
    ]
    out = by(cleaning.impute_claim_amount(cleaning.drop_null_ids(feed(spark, rows))).collect(), "patient_id")
    assert out["P3"]["claim_amount"] == 200.0 and out["P3"]["amount_imputed"] == 1
    assert out["P5"]["claim_amount"] is None and out["P5"]["amount_imputed"] == 0
    # The overall median of 100, 300, 1000 is 300.
    assert out["P6"]["claim_amount"] == 300.0 and out["P6"]["amount_imputed"] == 1
    assert out["P1"]["claim_amount"] == 100.0 and out["P1"]["amount_imputed"] == 0


def test_median_of_two_middle_values_rounds_half_cent_away_from_zero(spark):
    rows = [
        claim(provider_specialty="X", claim_amount=100.01, patient_id="P1"),
        claim(provider_specialty="X", claim_amount=100.02, patient_id="P2"),
        claim(provider_specialty="X", claim_amount=None, patient_id="P3"),
    ]
    out = by(cleaning.impute_claim_amount(cleaning.drop_null_ids(feed(spark, rows))).collect(), "patient_id")
    assert out["P3"]["claim_amount"] == 100.02


def test_date_filters_keep_nulls_and_boundaries(spark):
    rows = [
        claim(patient_id="junk", submission_date=None),
        claim(patient_id="asof", service_date=AS_OF, submission_date=AS_OF),
        claim(patient_id="late", service_date=AS_OF, submission_date=AS_OF + dt.timedelta(days=1)),
        claim(patient_id="same", service_date=day(5), submission_date=day(5)),
        claim(patient_id="reversed", service_date=day(6), submission_date=day(5)),
    ]
    kept = {r["patient_id"] for r in clean(spark, rows).collect()}
    assert kept == {"junk", "asof", "same"}


@pytest.mark.parametrize(
    "code,flag",
    [("A12", 0), ("S72.001", 0), ("a12", 1), ("A12.", 1), ("S72.001A", 1), (None, 1), ("", 1), (" A12", 1)],
)
def test_icd10_validation(spark, code, flag):
    out = cleaning.validate_icd10(feed(spark, [claim(icd10_code=code)])).first()
    assert out["icd10_flag"] == flag
    assert out["icd10_code"] == (code if flag == 0 else "Z99.999")
    again = cleaning.validate_icd10(cleaning.validate_icd10(feed(spark, [claim(icd10_code=code)])).drop("icd10_flag"))
    assert again.first()["icd10_flag"] == 0


def test_sla_breach_and_pharmacy_limits(spark):
    rows = [
        claim(patient_id="e10", claim_type="Emergency", decision_date=day(1 + 10)),
        claim(patient_id="e11", claim_type="Emergency", decision_date=day(1 + 11)),
        claim(patient_id="enull", claim_type="Emergency", decision_date=None, status="Pending"),
        claim(patient_id="ph20", claim_type="Pharmacy", decision_date=day(1 + 20)),
    ]
    out = by(clean(spark, rows).collect(), "patient_id")
    assert [out[k]["sla_breach"] for k in ("e10", "e11", "enull", "ph20")] == [0, 1, 0, 1]
    summary = by(analytics.sla_breach_summary(clean(spark, rows)).collect(), "claim_type")
    assert summary["Pharmacy"]["sla_breaches"] == 0


@pytest.mark.parametrize(
    "amount,tier",
    [(0.0, None), (0.01, "Low"), (1000.0, "Low"), (1000.01, "Medium"), (5000.0, "Medium"),
     (25000.0, "High"), (25000.01, "Critical"), (-5.0, None)],
)
def test_risk_tiers(spark, amount, tier):
    out = cleaning.payment_features(cleaning.with_money(feed(spark, [claim(claim_amount=amount)]))).first()
    assert out["claim_risk_tier"] == tier


def test_pending_age_buckets_and_priority(spark, ):
    ages = [15, 16, 30, 31, 45, 46]
    rows = [
        claim(patient_id=f"age{a}", status="Pending", decision_date=None, denial_reason=None,
              service_date=AS_OF - dt.timedelta(days=a + 1), submission_date=AS_OF - dt.timedelta(days=a))
        for a in ages
    ]
    out = by(clean(spark, rows).collect(), "patient_id")
    assert [out[f"age{a}"]["pending_age_bucket"] for a in ages] == [
        "0-15d", "16-30d", "16-30d", "31-45d", "31-45d", "45d+"]
    providers = spark.createDataFrame([("PRV1", "Test Clinic", None, None, None, None)],
                                      "provider_id string, provider_name string, specialty string, "
                                      "npi_number string, state string, created_at timestamp_ntz")
    payers = spark.createDataFrame([("PYR1", "Test Payer", None, None, None)],
                                   "payer_id string, payer_name string, payer_type string, "
                                   "contact_email string, created_at timestamp_ntz")
    codes = spark.createDataFrame([], "code_id bigint, icd10_code string, description string, category string")
    errors = spark.createDataFrame([], "error_id bigint, claim_id string, error_type string, error_severity string, "
                                       "detected_at timestamp_ntz, resolved_at timestamp_ntz, resolved_by string")
    stuck = analytics.stuck_pending_claims(clean(spark, rows), providers, payers, codes, errors).collect()
    flags = {r["days_pending"]: r["priority_flag"] for r in stuck}
    assert flags == {16: "MEDIUM", 30: "MEDIUM", 31: "HIGH", 45: "HIGH", 46: "CRITICAL"}
    assert all(r["error_count"] == 0 for r in stuck)


def test_keep_last_record_per_fingerprint(spark):
    rows = [claim(src_seq=101, payer_id="A"), claim(src_seq=102, payer_id="B")]
    out = clean(spark, rows).collect()
    assert len(out) == 1 and out[0]["payer_id"] == "B"


def test_dedup_is_idempotent(spark):
    rows = [claim(src_seq=201), claim(src_seq=202), claim(src_seq=203, patient_id="other")]
    once = cleaning.dedup_keep_last(feed(spark, rows))
    twice = cleaning.dedup_keep_last(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_error_flag_precedence(spark):
    from claimflow.sources.sinks import error_flags

    rows = [claim(icd10_code="bad", claim_type="Emergency", decision_date=day(40), claim_amount=6000.0)]
    flags = error_flags(clean(spark, rows), dt.datetime(2025, 1, 5)).collect()
    assert len(flags) == 1
    assert flags[0]["error_type"] == "Invalid ICD-10 Code" and flags[0]["error_severity"] == "Critical"


def test_duplicate_rate_of_exactly_one_percent_fails(spark):
    rows = [claim(patient_id=f"P{i}") for i in range(99)] + [claim(patient_id="P0")]
    report = by(quality.validation_report(feed(spark, rows)).collect(), "rule")
    assert report["duplicate_rate_under_1pct"]["violations"] == 1
    assert report["duplicate_rate_under_1pct"]["status"] == "FAIL"


def test_validation_counts_status_variants_and_nulls(spark):
    rows = [claim(status="APPROVED"), claim(status="Approved "), claim(status=None), claim(status="Denied"),
            claim(status="Approved", approved_amount=None), claim(status="Approved", approved_amount=200.0),
            claim(claim_amount=None, claim_id=None)]
    report = by(quality.validation_report(feed(spark, rows)).collect(), "rule")
    assert report["valid_status_values"]["violations"] == 3
    assert report["approved_claims_have_amount"]["violations"] == 1
    assert report["approved_le_claimed"]["violations"] == 1
    assert report["no_null_claim_ids"]["violations"] == 1
    summary = quality.validation_summary(quality.validation_report(feed(spark, rows))).first()
    assert summary["total_rules"] == 8 and summary["pass_count"] + summary["fail_count"] == 8
    assert summary["failed"][0] == "no_null_claim_ids"


def test_breach_denominators_differ(spark):
    rows = [
        claim(patient_id="b", claim_type="Emergency", decision_date=day(20), status="Approved"),
        claim(patient_id="ok", claim_type="Emergency", decision_date=day(3), status="Approved"),
        claim(patient_id="p1", claim_type="Emergency", decision_date=None, status="Pending"),
        claim(patient_id="p2", claim_type="Emergency", decision_date=None, status="Pending"),
    ]
    c = clean(spark, rows)
    assert reports.headline_kpis(c).first()["sla_breach_rate_pct"] == 25.0
    assert reports.sla_compliance(c).first()["compliance_pct"] == 50.0


def test_underpaid_definitions_differ(spark):
    rows = [claim(status="Approved", claim_amount=1000.0, approved_amount=799.96, denial_reason=None)]
    c = clean(spark, rows)
    assert reports.underpaid_by_payer(c).count() == 0
    providers = spark.createDataFrame([("PRV1",)], "provider_id string")
    payers = spark.createDataFrame([("PYR1", "Test Payer")], "payer_id string, payer_name string")
    codes = spark.createDataFrame([], "code_id bigint, icd10_code string, description string, category string")
    leak = analytics.underpayment_leakage(c, providers, payers, codes).collect()
    assert len(leak) == 1 and leak[0]["underpaid_claims"] == 1 and leak[0]["total_leakage"] == 200.04


def test_tat_percentiles_interpolate(spark):
    rows = [claim(patient_id=f"P{d}", decision_date=day(1 + d)) for d in (1, 2, 10)]
    out = analytics.tat_percentiles(clean(spark, rows)).first()
    assert out["median_tat_days"] == 2.0 and out["p90_tat_days"] == 8.4


def test_denial_running_shares_in_two_orders(spark):
    counts = {"A": 1, "B": 6, "C": 3}
    rows = [claim(patient_id=f"{r}{i}", denial_reason=r) for r, n in counts.items() for i in range(n)]
    out = by(reports.denial_analysis(clean(spark, rows)).collect(), "denial_reason")
    assert [out[r]["cumulative_pct"] for r in "ABC"] == [10.0, 70.0, 100.0]
    assert [out[r]["pareto_cumulative_pct"] for r in "BCA"] == [60.0, 90.0, 100.0]
    pareto = by(reports.denial_pareto(reports.denial_analysis(clean(spark, rows))).collect(), "denial_reason")
    assert pareto["B"]["in_pareto_by_count"] and not pareto["C"]["in_pareto_by_count"]
    assert pareto["A"]["pareto_reasons"] == 2 and pareto["A"]["pareto_reasons_by_count"] == 1


def test_whole_percent_breach_share(spark):
    rows = [claim(patient_id="a", claim_type="Emergency", decision_date=day(30)),
            claim(patient_id="b", claim_type="Emergency", decision_date=day(3)),
            claim(patient_id="c", claim_type="Emergency", decision_date=day(4))]
    out = reports.diagnosis_performance(clean(spark, rows)).first()
    assert out["sla_breach_pct"] == 33.0 and out["sla_breach_pct_exact"] == 33.33


def test_rolling_mean_over_observed_months(spark):
    months = {dt.date(2024, 1, 5): 10, dt.date(2024, 2, 5): 20, dt.date(2024, 5, 5): 60, dt.date(2024, 6, 5): 10}
    rows = [claim(patient_id=str(m), service_date=m, submission_date=m,
                  decision_date=m + dt.timedelta(days=t)) for m, t in months.items()]
    out = [r["rolling_avg_tat"] for r in reports.monthly_tat(clean(spark, rows)).orderBy("year_month").collect()]
    assert out == [10.0, 15.0, 30.0, 30.0]


def test_tat_distribution_keeps_negative_in_denominator(spark):
    rows = [claim(patient_id=f"P{t}", submission_date=day(10), service_date=day(9), decision_date=day(10 + t))
            for t in (-5, 0, 10, 46)]
    out = {r["bucket"]: r for r in reports.tat_distribution(clean(spark, rows)).collect()}
    assert len(out) == 5
    assert out["≤10d"]["claim_count"] == 2 and out["≤10d"]["pct"] == 50.0
    assert out["45d+"]["claim_count"] == 1 and out["45d+"]["pct"] == 25.0
    assert out["11-20d"]["claim_count"] == 0 and out["11-20d"]["pct"] == 0.0


def test_error_resolution_hours(spark):
    t0 = dt.datetime(2024, 3, 1, 8, 0)
    errors = spark.createDataFrame(
        [(1, "C1", "Duplicate", "Major", t0, t0 + dt.timedelta(minutes=90), None),
         (2, "C1", "Duplicate", "Major", t0, None, None)],
        "error_id bigint, claim_id string, error_type string, error_severity string, "
        "detected_at timestamp_ntz, resolved_at timestamp_ntz, resolved_by string",
    )
    out = analytics.error_resolution(errors).first()
    assert (out["affected_claims"], out["total_errors"], out["open_errors"]) == (1, 2, 1)
    assert out["resolution_rate_pct"] == 50.0 and out["avg_resolution_hours"] == 1.5


def test_resubmission_pairs(spark):
    rows = [
        claim(patient_id="P", status="Denied", submission_date=day(1), service_date=day(0), claim_amount=10.0),
        claim(patient_id="P", status="Denied", submission_date=day(2), service_date=day(0), claim_amount=20.0),
        claim(patient_id="P", status="Approved", submission_date=day(3), service_date=day(0), claim_amount=90.0,
              approved_amount=80.0),
    ]
    out = analytics.resubmission_success(clean(spark, rows)).first()
    assert (out["total_resubmissions"], out["successful"], out["still_denied"]) == (2, 2, 1)
    assert out["success_rate_pct"] == 66.67 and out["recovered_amount"] == 160.0


def test_payer_with_only_pending_claims(spark):
    rows = [claim(payer_id="PYR1", status="Pending", decision_date=None, patient_id="x"),
            claim(payer_id="PYR2", payer_name="Other", status="Approved", approved_amount=50.0, patient_id="y")]
    c = clean(spark, rows)
    perf = by(reports.payer_performance(c).collect(), "payer_id")
    assert perf["PYR1"]["total_approved"] == 0.0
    payers = spark.createDataFrame([("PYR1", "Test Payer", "Commercial"), ("PYR2", "Other", "Medicare")],
                                   "payer_id string, payer_name string, payer_type string")
    card = by(analytics.payer_scorecard(c, payers).collect(), "payer_id")
    assert card["PYR1"]["total_approved"] is None and card["PYR1"]["avg_tat_days"] is None
    # No turnaround ranks last (2); the lower approval rate ranks 2 as well.
    assert card["PYR1"]["composite_score"] == 2.0


def test_ranks_share_and_skip(spark):
    # Averages 10.0, 10.04 and 11.0: the first two both round to 10.0.
    tats = {"PRV1": [10], "PRV2": [10] * 24 + [11], "PRV3": [11]}
    rows = [claim(provider_id=p, patient_id=f"{p}{i}", decision_date=day(1 + t))
            for p, ts in tats.items() for i, t in enumerate(ts)]
    providers = spark.createDataFrame([(p, p, "S", "TX") for p in tats],
                                      "provider_id string, provider_name string, specialty string, state string")
    out = by(analytics.provider_ranking(clean(spark, rows), providers).collect(), "provider_id")
    assert [out[p]["tat_rank_best"] for p in ("PRV1", "PRV2", "PRV3")] == [1, 1, 3]
    assert [out[p]["tat_quartile"] for p in ("PRV1", "PRV2", "PRV3")] == [1, 2, 3]


def test_empty_input(spark):
    empty = clean(spark, [claim(patient_id=None)])
    k = reports.headline_kpis(empty).first()
    assert k["total_claims"] == 0 and k["total_billed"] == 0.0 and k["unique_patients"] == 0
    assert k["approval_rate_pct"] is None and k["avg_tat_days"] is None and k["median_tat_days"] is None
    e = analytics.executive_kpis(empty).first()
    assert e["total_claims"] == 0 and e["total_billed"] is None
    assert len(reports.tat_distribution(empty).collect()) == 5
    assert dashboard.status_mix(empty).count() == 0


def test_ranks_of_many_rows_match_a_plain_window(spark):
    from pyspark.sql import Window

    from claimflow.operators.ranking import ntile_from_positions, order_key, positions, rank_by

    rows = spark.range(12_000).select(F.col("id").alias("k"), (F.xxhash64("id") % 900).alias("v")).repartition(5)
    plain = Window.orderBy("v", "k")
    expected = rows.select("k", F.ntile(4).over(plain).alias("q"), F.rank().over(Window.orderBy("v")).alias("r"))
    tiled = ntile_from_positions(positions(rows, [order_key("v"), F.col("k").asc()]), 4, "q").select("k", "q")
    ranked = rank_by(rows, "v", "k", "r").select("k", "r")
    assert tiled.join(ranked, "k").select("k", "q", "r").exceptAll(expected).count() == 0


def test_rates_of_very_large_counts_do_not_overflow(spark):
    from claimflow.functions.numeric import pct

    row = spark.sql("select 80000000000000000L a, 100000000000000000L b").select(pct("a", "b").alias("p")).first()
    assert row["p"] == 80.0


def test_an_amount_too_large_for_money_is_neither_imputed_nor_missing(spark):
    rows = feed(spark, [claim(claim_id="A", claim_amount=2e10), claim(claim_id="B", claim_amount=100.0)])
    clean = {r["claim_id"]: r["claim_amount"] for r in cleaning.clean_claims(rows).collect()}
    assert clean["A"] is None and clean["B"] == 100
    rule = {r["rule_order"]: r["violations"] for r in quality.validation_report(rows).collect()}
    assert rule[2] == 0
