"""Cross-report invariants on real tables, and the shape of the physical plans."""

from __future__ import annotations

import pytest

from claimflow.operators import analytics, approx, cleaning, cube, reports
from claimflow.plans import catalog, jobs, sql_reports
from claimflow.sources import sinks
from claimflow.streaming import incremental, merged_table, stream_dedup
from compare import diff, rows_of_spark


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def clean(spark, folder):
    return catalog.clean_claims_of(spark, folder)


def test_rows_in_equal_rows_out_plus_drops(spark, folder):
    steps = catalog.transform_audit(spark, folder).orderBy("step_order").collect()
    raw = catalog.raw_claims(spark, folder).count()
    out = catalog.clean_claims(spark, folder).count()
    assert steps[0]["rows_before"] == raw and steps[-1]["rows_after"] == out
    assert raw - out == sum(s["rows_affected"] for s in steps)
    for a, b in zip(steps, steps[1:]):
        assert a["rows_after"] == b["rows_before"]


def test_result_does_not_depend_on_partitioning(spark, folder):
    raw = catalog.raw_claims(spark, folder)
    cols = cleaning.CLEAN_COLUMNS
    one = rows_of_spark(cleaning.clean_claims(raw.coalesce(1)), cols)
    many = rows_of_spark(cleaning.clean_claims(raw.repartition(13, "claim_type")), cols)
    assert diff(one, many) == ([], [])


def test_shared_kpis_agree(clean):
    r1 = reports.headline_kpis(clean).first()
    a12 = analytics.executive_kpis(clean).first()
    assert r1["total_claims"] == a12["total_claims"]
    assert r1["approval_rate_pct"] == a12["approval_rate_pct"]
    assert r1["collection_ratio_pct"] == a12["collection_ratio_pct"]
    assert r1["unique_providers"] == a12["active_providers"]


def test_tat_reports_agree(clean):
    a3 = {(r["claim_type"], r["status"]): r for r in analytics.tat_percentiles(clean).collect()}
    for r in reports.tat_matrix(clean).collect():
        other = a3[(r["claim_type"], r["status"])]
        assert r["claim_count"] == other["claim_count"]
        assert r["median_tat"] == other["median_tat_days"] and r["p90_tat"] == other["p90_tat_days"]


def test_sla_compliance_adds_up(clean):
    for r in reports.sla_compliance(clean).collect():
        assert r["within_sla"] + r["sla_breach"] == r["total"]


def test_approximate_results_are_within_bounds(clean):
    exact = {(r["claim_type"], r["status"]): r for r in analytics.tat_percentiles(clean).collect()}
    days = {}
    for r in clean.where("processing_days IS NOT NULL").select("claim_type", "status", "processing_days").collect():
        days.setdefault((r["claim_type"], r["status"]), []).append(r["processing_days"])
    for r in approx.approx_tat_percentiles(clean).collect():
        key = (r["claim_type"], r["status"])
        values = sorted(days[key])
        n = len(values)
        assert r["claim_count"] == exact[key]["claim_count"] == n
        bound = max(1, 0.01 * n)
        for p, got in ((0.5, r["median_tat_days"]), (0.9, r["p90_tat_days"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - p * n) for k in ranks) <= bound + 1
    u = approx.approx_unique_counts(clean).first()
    e = analytics.executive_kpis(clean).first()
    assert abs(u["unique_patients"] - e["unique_patients"]) <= 0.05 * e["unique_patients"]
    assert abs(u["unique_providers"] - e["active_providers"]) <= 0.05 * e["active_providers"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["headline_kpis", "provider_performance", "resubmission_success",
                                  "stuck_pending_claims", "underpayment_leakage", "monthly_tat"])
def test_plans_have_no_python_udf_or_cartesian_product(spark, folder, name):
    plan = _plan(getattr(catalog, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, folder):
    df = catalog.error_resolution(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "resolved_by" not in plan.split("ReadSchema")[1].split("\n")[0]
    pending = catalog.stuck_pending_claims(spark, folder)
    text = pending._jdf.queryExecution().executedPlan().toString()
    # Filters on the error table reach its scan; claim filters stay above the
    # fingerprint deduplication, which must see every record first.
    assert "PushedFilters: [IsNull(resolved_at), IsNotNull(claim_id)]" in text


def test_claims_are_sorted_only_after_their_shuffle(spark, folder):
    raw = catalog.raw_claims(spark, folder)
    for df in (cleaning.clean_claims(raw), merged_table.latest_per_hash(cleaning.with_dedup_hash(raw)), incremental.rebuild(raw)):
        _, *shuffles = _plan(df).split("Exchange hashpartitioning(dedup_hash")
        assert len(shuffles) == 1 and "Sort" not in shuffles[0]


def test_cube_repeats_no_patient_per_level(clean):
    plan = _plan(cube.claims_cube(clean))
    assert "Generate inline" in plan and not any("Generate" in line and "patient_id" in line for line in plan.splitlines())


def test_approximate_medians_are_found_before_they_are_joined(spark, folder):
    assert "Aggregate" not in _plan(catalog.approx_impute_claim_amount(spark, folder))


def test_monthly_table_needs_one_shuffle_of_claims(spark, folder, scratch):
    raw = catalog.raw_claims(spark, folder)
    by_month = cleaning.clean_claims(raw, by_month=True)
    plan = _plan(by_month)
    assert plan.count("+- Exchange ") == plan.count("+- Exchange rangepartitioning(year_month") == 1
    sinks.write_clean_table(by_month, f"{scratch}/clean", by_month=True)
    cols = cleaning.CLEAN_COLUMNS
    written = rows_of_spark(sinks.read_clean_table(spark, f"{scratch}/clean"), cols)
    assert diff(written, rows_of_spark(cleaning.clean_claims(raw), cols)) == ([], [])


def test_medians_read_stored_counts_not_the_feed(spark, folder):
    assert "claim_records" not in _plan(cleaning.specialty_medians(catalog.raw_claims(spark, folder)))


def test_fingerprints_are_shuffled_as_bytes(spark, folder, scratch):
    raw = catalog.raw_claims(spark, folder)
    merged_table.append(spark, f"{scratch}/kept", cleaning.with_dedup_hash(raw))
    kept = merged_table.read(spark, f"{scratch}/kept", stream_dedup.KEPT_CLAIMS)
    for df in (cleaning.clean_claims(raw), kept, incremental.rebuild(raw)):
        assert "unhex" in _plan(df).split("Exchange hashpartitioning(dedup_hash")[1]


def test_features_are_added_after_the_merge_shuffle(spark, folder):
    below = _plan(incremental.rebuild(catalog.raw_claims(spark, folder))).split("Exchange hashpartitioning(dedup_hash")[1]
    assert "claim_risk_tier" not in below and "payment_gap" not in below


@pytest.mark.parametrize("job", ["deidentified_claims", "star_schema_build", "analysis_report_files", "sql_analytics_run"])
def test_jobs_store_no_unused_claim_columns(spark, folder, monkeypatch, job):
    kept = {}

    class Stop(Exception):
        pass

    def stored(df, name):
        kept[name] = set(df.columns)
        raise Stop

    owner = sql_reports if job == "sql_analytics_run" else jobs
    monkeypatch.setattr(owner, "stored", stored)
    with pytest.raises(Stop):
        getattr(owner, job)(spark, folder)
    assert not {"dedup_hash", "received_at"} & kept["clean-claims"]
    assert job != "deidentified_claims" or "provider_name" not in kept["clean-claims"]
