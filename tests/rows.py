"""Build small raw claim feeds for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

from claimflow.schemas import RAW_CLAIMS

_seq = itertools.count(1)

BASE = {
    "claim_id": None,
    "patient_id": "PAT1",
    "provider_id": "PRV1",
    "provider_name": "Test Clinic",
    "provider_specialty": "Cardiology",
    "provider_state": "TX",
    "payer_id": "PYR1",
    "payer_name": "Test Payer",
    "payer_type": "Commercial",
    "icd10_code": "A12",
    "diagnosis": "Test diagnosis",
    "diagnosis_category": "Test",
    "claim_type": "Outpatient",
    "service_date": dt.date(2024, 1, 1),
    "submission_date": dt.date(2024, 1, 2),
    "decision_date": dt.date(2024, 1, 12),
    "claim_amount": 100.0,
    "approved_amount": None,
    "status": "Denied",
    "denial_reason": "Documentation incomplete",
    "src_seq": None,
    "received_at": dt.datetime(2024, 1, 2, 9, 0, 0),
}


def claim(**over) -> dict:
    row = dict(BASE)
    row.update(over)
    if row["src_seq"] is None:
        row["src_seq"] = next(_seq)
    if row["claim_id"] is None and "claim_id" not in over:
        row["claim_id"] = f"CLM{row['src_seq']:08d}"
    return row


def feed(spark, rows: list[dict]):
    names = [f.name for f in RAW_CLAIMS.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], RAW_CLAIMS)


def day(offset: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=offset)
