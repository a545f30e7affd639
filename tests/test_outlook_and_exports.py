"""State history, cube, forecasts and the analysts' export against plain Python. All claims are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import statistics
from collections import defaultdict

import pytest

from claimflow.operators import cleaning, cube, history, outlook, privacy, risk
from claimflow.plans import catalog
from claimflow.schemas import PATIENTS
from claimflow.session import stored
from claimflow.sources import sinks
from rows import claim, day, feed

AS_OF = dt.date(2025, 1, 5)


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return stored(catalog.clean_claims(spark, str(data_dir / "odd")), "clean-for-tests")


def plain_history(rows):
    groups = defaultdict(dict)
    for r in rows:
        if r["claim_id"] is not None:
            groups[r["claim_id"]][r["src_seq"]] = r
    found = {}
    for claim_id, own in groups.items():
        versions = []
        for r in (own[k] for k in sorted(own)):
            amount = r["approved_amount"]
            state = (r["status"], r["decision_date"], None if amount is None or math.isnan(amount) else amount, r["denial_reason"])
            if versions and versions[-1][0] == state:
                versions[-1][2] += 1
            else:
                versions.append([state, r["received_at"], 1])
        for k, (state, start, n) in enumerate(versions):
            last = k + 1 == len(versions)
            found[claim_id, k + 1] = (*state, start, None if last else versions[k + 1][1], int(last), n)
    return found


def as_found(df):
    rows = df.collect()
    found = {tuple(r)[:2]: tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_history_equals_a_plain_walk(spark, data_dir):
    raw = catalog.raw_claims(spark, str(data_dir / "odd"))
    assert as_found(history.claim_status_history(raw)) == plain_history(raw.collect())


def test_history_of_one_claim_spread_over_all_tasks(spark):
    states = ["Pending"] * 300 + ["Denied", "Pending", "Approved"] * 100 + ["Approved"] * 300
    rows = [claim(claim_id="B", src_seq=k, status=s, approved_amount=float("nan")) for k, s in enumerate(states)]
    rows += [claim(claim_id=c, src_seq=1000 + k) for k, c in enumerate(["A", None, "C", "C"])] + [rows[5]] * 50
    found = as_found(history.claim_status_history(feed(spark, rows)))
    assert found == plain_history(rows) and len(found) == 303
    assert history.claim_status_history(feed(spark, [])).count() == 0


def test_waiting_time_curve_equals_a_plain_count(clean):
    waits = defaultdict(list)
    for r in clean.collect():
        decided, sent = r["decision_date"], r["submission_date"]
        if sent is None or not (decided or r["status"] == "Pending"):
            continue
        done = bool(decided and decided <= AS_OF)
        days = ((decided if done else AS_OF) - sent).days
        if days >= 0:
            waits[r["claim_type"]].append((days, done))
    expected = {}
    for kind, own in waits.items():
        share = 1.0
        for days in sorted({d for d, done in own if done}):
            at_risk, decided = sum(d >= days for d, _ in own), own.count((days, True))
            share *= 1 - decided / at_risk
            expected[kind, days] = (at_risk, decided, pytest.approx(share))
    assert as_found(outlook.waiting_time_curve(clean)) == expected


def test_forecast_equals_the_chain_ladder_by_hand(clean):
    money, end = defaultdict(lambda: defaultdict(list)), 2024 * 12 + 12
    for r in clean.where("status = 'Approved' and approved_amount is not null").collect():
        served, decided = r["service_date"], r["decision_date"]
        if served and decided and max(served, decided) <= dt.date(2024, 12, 31):
            month = served.year * 12 + served.month
            money[r["payer_id"]][month].append((max(0, decided.year * 12 + decided.month - month), float(r["approved_amount"])))
    expected = {}
    for payer, months in money.items():
        oldest = end - min(months)
        upto = {(m, a): sum(v for age, v in own if age <= a) for m, own in months.items() for a in range(oldest + 2)}
        factors = []
        for a in range(oldest):
            old = [m for m in months if end - m > a]
            below = sum(upto[m, a] for m in old)
            factors.append(sum(upto[m, a + 1] for m in old) / below if abs(below) > 1e-6 else 1)
        for m in months:
            now = upto[m, end - m]
            first = dt.date((m - 1) // 12, (m - 1) % 12 + 1, 1)
            expected[payer, first] = (end - m, pytest.approx(now), pytest.approx(now * math.prod(factors[end - m:])))
    assert as_found(outlook.approved_amount_forecast(clean)) == expected


def test_cube_equals_plain_groups(clean):
    rows, names = clean.collect(), cube.DIMENSIONS
    groups = defaultdict(list)
    for r in rows:
        for used in itertools.product((True, False), repeat=4):
            groups[(",".join(itertools.compress(names, used)), *(r[c] if u else None for c, u in zip(names, used)))].append(r)
    found = {tuple(r)[:5]: r for r in cube.claims_cube(clean).collect()}
    assert set(found) == set(groups)
    for key, own in groups.items():
        row, n = found[key], len(own)
        billed, paid = (float(sum(r[c] or 0 for r in own)) for c in ("claim_amount", "approved_amount"))
        days = [r["processing_days"] for r in own if r["processing_days"] is not None]
        approved = sum(r["status"] == "Approved" for r in own)
        assert (row["total_claims"], row["approved_claims"], row["unique_patients"]) == (n, approved, len({r["patient_id"] for r in own}))
        assert (row["total_billed"], row["total_approved"]) == pytest.approx((billed, paid))
        assert row["median_tat_days"] == (statistics.median(days) if days else None)
        assert row["approval_rate_pct"] == pytest.approx(100 * approved / n, abs=0.0051)
        assert row["collection_ratio_pct"] == (pytest.approx(100 * paid / billed, abs=0.0051) if billed else None)
        assert row["sla_compliance_pct"] == pytest.approx(100 - 100 * sum(r["sla_breach"] for r in own) / n, abs=0.0051)
    assert cube.claims_cube(clean.limit(0)).count() == 0


def test_export_hides_patients_and_keeps_intervals(spark):
    rows = [claim(patient_id=f"P{k % 12}", service_date=day(k), submission_date=day(k + 1), decision_date=day(k + 5), icd10_code="B20" if k % 12 < 10 else "A12",
                  denial_reason=None if k else "rare") for k in range(36)]
    clean = cleaning.clean_claims(feed(spark, rows))
    born = {0: dt.date(1901, 2, 3), 1: dt.date(1980, 2, 3), 2: None}
    patients = spark.createDataFrame([(f"P{k}", d, None, None, None, None) for k, d in born.items()], PATIENTS)
    export = privacy.deidentified_claims(clean, patients, "a secret for the test")
    plan = export._jdf.queryExecution().toString()
    assert "a secret" not in plan and b"a secret".hex() not in plan.lower().replace(" ", "")
    found = sorted(map(tuple, export.collect()), key=repr)
    assert found == sorted(map(tuple, privacy.deidentified_claims(clean, patients, "a secret for the test").collect()), key=repr)
    other = privacy.deidentified_claims(clean, patients, "another").collect()
    assert len(found) == len(other) == 36 and not {r[1] for r in found} & {r["patient_key"] for r in other}
    by_patient = defaultdict(list)
    for r in export.collect():
        by_patient[r["patient_key"]].append(r)
        assert (r["decision_date"] - r["submission_date"]).days == r["processing_days"] == 4
        assert r["icd10_code"] is None and r["denial_reason"] in (None, "Not Applicable")
    assert len(by_patient) == 12 and len({r[0] for r in found}) == 36
    for own in by_patient.values():
        first, second, third = sorted(r["service_date"] for r in own)
        assert (second - first).days == (third - second).days == 12
        assert first < day(12)
    assert sorted((own[0]["birth_year"] for own in by_patient.values()), key=str)[:2] == [1935, 1980]


def test_denial_risk_is_calibrated(spark, data_dir):
    rows = risk.denial_risk_scores(catalog.clean_claims(spark, str(data_dir / "sf0.01"))).alias("s")
    clean = catalog.clean_claims(spark, str(data_dir / "sf0.01")).select("src_seq", "claim_type", "payer_id", "provider_id", "diagnosis_category")
    found = rows.join(clean, "src_seq").where("status != 'Pending'").collect()
    share = sum(r["status"] == "Denied" for r in found) / len(found)
    loss = -sum(math.log(r["denial_probability"] if r["status"] == "Denied" else 1 - r["denial_probability"]) for r in found) / len(found)
    assert loss <= -share * math.log(share) - (1 - share) * math.log(1 - share) + 0.01
    for column in ("claim_type", "payer_id", "provider_id", "diagnosis_category"):
        groups = defaultdict(list)
        for r in found:
            groups[r[column]].append(r["denial_probability"] - (r["status"] == "Denied"))
        assert all(abs(sum(own) / len(own)) < 0.05 for own in groups.values() if len(own) >= 2000)


def test_denial_risk_without_decisions(spark):
    rows = [claim(status="Pending", decision_date=None, provider_id=None), claim(status="Closed")]
    assert [r["denial_probability"] for r in risk.denial_risk_scores(cleaning.clean_claims(feed(spark, rows))).collect()] == [0.5]


def test_denial_risk_after_a_counted_write(spark):
    assert sinks.write_counted(spark.range(3), lambda d: d.write.format("noop").mode("overwrite").save()) == 3
    rows = [claim(status=s, patient_id=f"P{k}") for k, s in enumerate(["Approved", "Denied", "Pending"] * 4)]
    found = risk.denial_risk_scores(cleaning.clean_claims(feed(spark, rows))).collect()
    assert len(found) == 12 and all(0 < r["denial_probability"] < 1 for r in found)
