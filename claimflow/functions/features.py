"""Per-claim derived columns (turnaround, SLA, payment gap, tiers, buckets, fingerprint)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.config import ClaimsConfig
from claimflow.functions.numeric import cents, ratio_decimal

GAP_PCT = T.DecimalType(18, 2)


def processing_days() -> Column:
    """Turnaround: decision minus submission in days; null while undecided; may be negative."""
    return F.datediff("decision_date", "submission_date")


def submission_lag_days() -> Column:
    return F.datediff("submission_date", "service_date")


def sla_limit(claim_type: Column, limits: tuple[tuple[str, int], ...], default: int) -> Column:
    """SLA days by exact claim type; any other text or null gets ``default``."""
    expr = F
    for name, days in limits:
        expr = expr.when(claim_type == F.lit(name), F.lit(days))
    return expr.otherwise(F.lit(default))


def sla_threshold(cfg: ClaimsConfig) -> Column:
    return sla_limit(F.col("claim_type"), cfg.sla_days, cfg.sla_default_days)


def sla_breach(days: Column, limit: Column) -> Column:
    """1 when turnaround is strictly above the limit; undecided claims are 0."""
    return F.when(days > limit, F.lit(1)).otherwise(F.lit(0))


def payment_gap() -> Column:
    """Billed minus approved, exact; null when either is null."""
    return (F.col("claim_amount") - F.col("approved_amount")).cast(T.DecimalType(13, 2))


def payment_gap_pct(gap: Column) -> Column:
    """100 * gap / billed, to 2 places half away from zero; null unless billed > 0."""
    return F.when(
        gap.isNotNull() & (F.col("claim_amount") > 0),
        ratio_decimal(cents(gap) * 100, cents("claim_amount"), 2, GAP_PCT),
    )


def claim_risk_tier(cfg: ClaimsConfig) -> Column:
    """Right-closed billed-amount tiers; null when billed is null or not positive."""
    amount = F.col("claim_amount")
    expr = F.when(amount.isNull() | (amount <= 0), F.lit(None).cast("string"))
    for name, upper in cfg.risk_tiers:
        expr = expr.when(amount <= F.lit(upper), F.lit(name))
    return expr.otherwise(F.lit(cfg.risk_top_tier))


def year_month() -> Column:
    return F.date_format("service_date", "yyyy-MM")


def age_days(cfg: ClaimsConfig) -> Column:
    """Days from submission to the reporting date, whatever the status."""
    return F.datediff(F.lit(cfg.as_of), F.col("submission_date"))


def pending_age_bucket(cfg: ClaimsConfig) -> Column:
    age = age_days(cfg)
    expr = F.when(age.isNull() | (age < 0), F.lit(None).cast("string"))
    for name, upper in cfg.age_buckets:
        expr = expr.when(age <= F.lit(upper), F.lit(name))
    return expr.otherwise(F.lit(cfg.age_top_bucket))


def _token(c: Column) -> Column:
    return F.coalesce(c, F.lit("NULL"))


def dedup_hash(amount: Column) -> Column:
    """MD5 of ``patient|provider|service date|amount``; a null field is written ``NULL``.

    ``amount`` must be money (``decimal(_,2)``), whose text form is plain with
    exactly two decimals (``1409.68``, ``0.00``, ``-12.50``).
    """
    text = F.concat_ws(
        "|",
        _token(F.col("patient_id")),
        _token(F.col("provider_id")),
        _token(F.date_format("service_date", "yyyy-MM-dd")),
        _token(amount.cast("string")),
    )
    return F.md5(text)


def icd10_valid(cfg: ClaimsConfig) -> Column:
    """True when the whole code matches the configured pattern; null code is invalid."""
    return F.coalesce(F.col("icd10_code").rlike(cfg.icd10_pattern), F.lit(False))
