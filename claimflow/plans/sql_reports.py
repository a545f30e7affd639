"""Publishes the star tables and the KPI row under SQL names, and writes the analytical results in their documented order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import analytics
from claimflow.operators.cleaning import clean_claims
from claimflow.plans.catalog import raw_claims, read_table
from claimflow.schemas import CLAIMS_FACT
from claimflow.session import deployment_path, stored, table_path
from claimflow.sources.sinks import write_in_order

DIMENSIONS = ("providers", "payers", "patients", "diagnosis_codes", "claim_errors")
KPI_VIEW = "vw_executive_kpis"


def _up(column: str) -> Column:
    return F.col(column).asc_nulls_last()


def _down(column: str) -> Column:
    return F.col(column).desc_nulls_last()


def severity_rank() -> Column:
    """Critical, Major, Minor, then anything else."""
    known = F.array(*map(F.lit, ("Critical", "Major", "Minor")))
    place = F.array_position(known, F.col("error_severity"))
    return F.when(place > 0, place).otherwise(4)


def ordered_results(clean: DataFrame, tables: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, list[Column]]]:
    """The eleven analytical results with the order of their rows."""
    star = [tables[t] for t in ("providers", "payers", "diagnosis_codes")]
    return {
        "status_distribution": (analytics.status_distribution(clean), [_down("total_claims")]),
        "monthly_trend": (analytics.monthly_trend(clean), [_up("month")]),
        "tat_percentiles": (analytics.tat_percentiles(clean), [_up("claim_type"), _down("avg_tat_days")]),
        "sla_breach_summary": (analytics.sla_breach_summary(clean), [_down("breach_rate_pct")]),
        "provider_ranking": (analytics.provider_ranking(clean, tables["providers"]), [_up("avg_tat_days")]),
        "denial_impact": (analytics.denial_impact(clean), [_down("total_denied_amount")]),
        "error_resolution": (analytics.error_resolution(tables["claim_errors"]), [severity_rank(), _down("affected_claims")]),
        "stuck_pending_claims": (analytics.stuck_pending_claims(clean, *star, tables["claim_errors"]), [_down("days_pending"), _down("error_count")]),
        "payer_scorecard": (analytics.payer_scorecard(clean, tables["payers"]), [_up("composite_score")]),
        "underpayment_leakage": (analytics.underpayment_leakage(clean, *star), [_down("total_leakage")]),
        "resubmission_success": (analytics.resubmission_success(clean), [_down("total_resubmissions")]),
    }


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Give SQL users the table at ``path`` as a view of the current database, replacing an earlier one."""
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path.replace('`', '``')}`")


def sql_analytics_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish seven names for SQL and write eleven ordered results; one row for each with the rows it holds."""
    root = deployment_path(spark, "sql_analytics", folder)
    clean = stored(clean_claims(raw_claims(spark, folder)).drop("dedup_hash", "received_at"), "clean-claims")
    clean.select(CLAIMS_FACT.names).write.mode("overwrite").parquet(f"{root}/claims")
    analytics.executive_kpis(clean).write.mode("overwrite").parquet(f"{root}/{KPI_VIEW}")
    views = {"claims": f"{root}/claims", KPI_VIEW: f"{root}/{KPI_VIEW}"} | {name: table_path(folder, name) for name in DIMENSIONS}
    for name, path in views.items():
        publish(spark, name, path)
    counts = [("view", name, spark.sql(f"SELECT count(*) FROM `{name}`").first()[0]) for name in views]
    tables = {name: read_table(spark, folder, name) for name in DIMENSIONS}
    for name, (result, order) in ordered_results(clean, tables).items():
        counts.append(("result", name, write_in_order(result, f"{root}/results/{name}", order)))
    return spark.createDataFrame(counts, "kind string, name string, row_count long")
