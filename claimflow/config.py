"""Run parameters shared by every operator."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ClaimsConfig:
    """Parameters of the cleaning chain and the reports.

    ``as_of`` is the reporting date: submissions after it are dropped and
    pending ages are measured up to it. It is fixed per run so that every
    report of one run agrees.
    """

    as_of: dt.date = dt.date(2025, 1, 5)
    # SLA limit in days by exact claim type, used by the cleaning features.
    sla_days: tuple[tuple[str, int], ...] = (
        ("Emergency", 10),
        ("Pharmacy", 15),
        ("Inpatient", 20),
        ("Outpatient", 30),
    )
    sla_default_days: int = 30
    # The star-schema reports use their own limits: every other type gets 30.
    report_sla_days: tuple[tuple[str, int], ...] = (("Emergency", 10), ("Inpatient", 20))
    report_sla_default_days: int = 30
    # A diagnosis code is valid when the whole text matches this pattern.
    icd10_pattern: str = r"^[A-Z][0-9]{2}(\.[0-9]+)?\z"
    icd10_placeholder: str = "Z99.999"
    missing_reason: str = "Not Applicable"
    valid_statuses: tuple[str, ...] = ("Approved", "Denied", "Pending", "Resubmitted")
    # Upper bounds of the billed-amount risk tiers; above the last is Critical.
    risk_tiers: tuple[tuple[str, int], ...] = (("Low", 1000), ("Medium", 5000), ("High", 25000))
    risk_top_tier: str = "Critical"
    # Upper bounds (days) of the submission age buckets; above the last is 45d+.
    age_buckets: tuple[tuple[str, int], ...] = (("0-15d", 15), ("16-30d", 30), ("31-45d", 45))
    age_top_bucket: str = "45d+"
    # Approved claims paid more than this percentage below billed are underpaid.
    underpaid_gap_pct: int = 20
    # Share of the billed amount under which the star reports call a claim underpaid.
    underpaid_share: str = "0.80"
    pareto_pct: int = 80
    stuck_pending_days: int = 15
    recent_months: int = 18
    top_denial_reasons: int = 6
    duplicate_rate_limit: str = "0.01"
    date_formats: tuple[str, ...] = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
    extra: dict = field(default_factory=dict, compare=False)


DEFAULT = ClaimsConfig()
