"""Quarantine, backlog and error impact against plain counts in Python. All claims are made up for the tests."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter, defaultdict

import pytest

from claimflow.operators import analytics, backlog, cleaning, quarantine
from claimflow.plans import catalog
from rows import claim, day, feed


def text(row) -> str:
    """A row as text, so that NaN equals itself."""
    return repr(tuple(row))


def test_quarantine_names_steps_and_kept_records(spark):
    nan = float("nan")
    seven = claim(src_seq=7, service_date=day(5), submission_date=day(5))
    rows = [
        claim(src_seq=1, claim_id=None), claim(src_seq=2, patient_id=None, submission_date=dt.date(2030, 1, 1)),
        claim(src_seq=3, submission_date=dt.date(2025, 1, 6)), claim(src_seq=4, service_date=day(9)),
        claim(src_seq=5, claim_amount=100.0), claim(src_seq=6, claim_amount=nan),  # imputed as 100, so a copy of 5
        *[seven] * 4,
    ]
    found = quarantine.quarantined_claims(feed(spark, rows)).collect()
    assert Counter((r["src_seq"], r["reject_step"], r["kept_src_seq"]) for r in found) == Counter({
        (1, "drop_null_ids", None): 1, (2, "drop_null_ids", None): 1, (3, "remove_future_dates", None): 1,
        (4, "remove_invalid_date_sequence", None): 1, (5, "remove_duplicates", 6): 1, (7, "remove_duplicates", 7): 3,
    })
    assert quarantine.quarantined_claims(feed(spark, [])).count() == 0


@pytest.mark.parametrize("copies", [1, 3, 10_000])
def test_quarantine_and_clean_claims_make_up_the_feed(spark, data_dir, monkeypatch, copies):
    monkeypatch.setattr(quarantine, "COPIES", copies)
    folder = str(data_dir / "odd")
    raw = catalog.raw_claims(spark, folder)
    rejected = quarantine.quarantined_claims(raw).persist()
    steps = {r["step"]: r["rows_affected"] for r in cleaning.transform_audit(raw).collect()}
    assert {r["reject_step"]: r["count"] for r in rejected.groupBy("reject_step").count().collect()} == steps
    delivered = {r["src_seq"]: text(r) for r in raw.collect()}
    total = Counter(text(r) for r in raw.collect())
    clean = Counter(delivered[r["src_seq"]] for r in catalog.clean_claims(spark, folder).select("src_seq").collect())
    assert total == clean + Counter(text(r) for r in rejected.drop("reject_step", "kept_src_seq").collect())
    rejected.unpersist()


def half_away(value: float, places: int) -> float:
    return int(value * 10**places + 0.5 + 1e-9) / 10**places


def test_backlog_equals_a_count_at_each_month_end(spark, data_dir):
    clean = catalog.clean_claims(spark, str(data_dir / "odd"))
    found = {(r["month_end"], r["claim_type"]): tuple(r)[2:] for r in backlog.pending_backlog_trend(clean).collect()}
    rows = clean.where("submission_date is not null").select("submission_date", "decision_date", "status", "claim_type", "claim_amount").collect()
    first = min(r["submission_date"] for r in rows)
    expected = {}
    year, month = first.year, first.month
    while (end := dt.date(year, month, calendar.monthrange(year, month)[1])) < dt.date(2025, 1, 5):
        groups = defaultdict(list)
        for r in rows:
            decided = r["decision_date"]
            if r["submission_date"] <= end and (decided > end if decided else r["status"] == "Pending"):
                groups[r["claim_type"]].append(((end - r["submission_date"]).days, r["claim_amount"] or 0))
        for kind, own in groups.items():
            days = [d for d, _ in own]
            expected[end, kind] = (len(own), float(sum(a for _, a in own)), sum(d > 15 for d in days), half_away(sum(days) / len(days), 1))
        year, month = (year, month + 1) if month < 12 else (year + 1, 1)
    assert found == expected


def test_backlog_of_one_claim(spark):
    pending = dict(status="Pending", decision_date=None)
    rows = [claim(claim_type=None, submission_date=dt.date(2024, 11, 20), service_date=dt.date(2024, 11, 1), claim_amount=1e12, **pending)]
    found = [tuple(r) for r in backlog.pending_backlog_trend(cleaning.clean_claims(feed(spark, rows))).orderBy("month_end").collect()]
    assert found == [(dt.date(2024, 11, 30), None, 1, 0.0, 0, 10.0), (dt.date(2024, 12, 31), None, 1, 0.0, 1, 41.0)]


def test_error_impact_equals_a_plain_count(spark, data_dir):
    folder = str(data_dir / "odd")
    clean, errors = catalog.clean_claims(spark, folder), catalog.read_table(spark, folder, "claim_errors")
    types = defaultdict(set)
    for r in errors.collect():
        types[r["claim_id"]].add(r["error_type"])
    groups = defaultdict(list)
    for r in clean.collect():
        for kind in types.get(r["claim_id"], ()):
            groups[r["provider_id"], r["claim_type"], kind].append(r)
    expected = {}
    for key, own in groups.items():
        denied = [r for r in own if r["status"] == "Denied"]
        days = [r["processing_days"] for r in own if r["processing_days"] is not None]
        mean = sum(days) / len(days) if days else None
        expected[key] = (
            len(own), float(sum(r["claim_amount"] or 0 for r in own)), len(denied), float(sum(r["claim_amount"] or 0 for r in denied)),
            None if mean is None else half_away(abs(mean), 1) * (1 if mean >= 0 else -1),
        )
    found = {tuple(r)[:3]: tuple(r)[3:] for r in analytics.error_impact(clean, errors).collect()}
    assert found == expected
