"""Datasets behind the executive dashboard's six charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.config import DEFAULT, ClaimsConfig
from claimflow.functions.numeric import count_where, money_total, pct


def status_mix(clean: DataFrame) -> DataFrame:
    """Count and share (one decimal) per non-null status."""
    agg = clean.where(F.col("status").isNotNull()).groupBy("status").agg(
        F.count(F.lit(1)).alias("claim_count")
    )
    total = F.sum("claim_count").over(Window.partitionBy())
    return agg.withColumn("_t", total).select(
        "status", "claim_count", pct("claim_count", "_t", 1).alias("share_pct")
    )


def recent_monthly_approval(clean: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Totals and unrounded approval rate for the latest observed service months."""
    agg = clean.where(F.col("year_month").isNotNull()).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("status") == "Approved").alias("approved"),
    )
    latest = agg.orderBy(F.col("year_month").desc()).limit(cfg.recent_months)
    return latest.withColumn(
        "approval_rate", F.col("approved") * F.lit(100.0) / F.col("total")
    ).orderBy("year_month")


def median_tat_by_type(clean: DataFrame) -> DataFrame:
    decided = clean.where(F.col("processing_days").isNotNull() & F.col("claim_type").isNotNull())
    return decided.groupBy("claim_type").agg(F.median("processing_days").alias("median_tat"))


def top_denial_reasons(clean: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """The most frequent denial reasons; ties broken by reason text."""
    denied = clean.where((F.col("status") == "Denied") & F.col("denial_reason").isNotNull())
    counts = denied.groupBy("denial_reason").agg(F.count(F.lit(1)).alias("denial_count"))
    top = counts.orderBy(F.col("denial_count").desc(), F.col("denial_reason")).limit(cfg.top_denial_reasons)
    w = Window.orderBy(F.col("denial_count").desc(), F.col("denial_reason"))
    return top.select(F.row_number().over(w).alias("reason_rank"), "denial_reason", "denial_count")


def sla_breach_by_type(clean: DataFrame) -> DataFrame:
    """Breach percentage over all claims of each type (decided or not) with a traffic-light band."""
    agg = clean.where(F.col("claim_type").isNotNull()).groupBy("claim_type").agg(
        (F.sum("sla_breach") * F.lit(100.0) / F.count(F.lit(1))).alias("breach_pct")
    )
    band = (
        F.when(F.col("breach_pct") > 30, F.lit("red"))
        .when(F.col("breach_pct") > 15, F.lit("yellow"))
        .otherwise(F.lit("green"))
    )
    return agg.withColumn("band", band)


def denied_value_by_payer(clean: DataFrame) -> DataFrame:
    denied = clean.where((F.col("status") == "Denied") & F.col("payer_name").isNotNull())
    return denied.groupBy("payer_name").agg(money_total("claim_amount").alias("denied_amount"))


DASHBOARD = {
    "status_mix": status_mix,
    "recent_monthly_approval": recent_monthly_approval,
    "median_tat_by_type": median_tat_by_type,
    "top_denial_reasons": top_denial_reasons,
    "sla_breach_by_type": sla_breach_by_type,
    "denied_value_by_payer": denied_value_by_payer,
}
