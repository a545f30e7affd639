"""The two batch jobs and the steps they are made of.

``run_etl`` reads the raw feed, cleans it, writes the clean table (partitioned
by service month) and the error flags, validates the written table, appends
an audit row and writes a JSON run report. ``run_analysis`` reads the clean
table once and produces every report, dashboard dataset and BI export.

Both jobs replace their outputs, so rerunning after a stop at any point gives
the same tables; only the audit log grows, by one row per completed run. The
``(spark, folder)`` functions at the bottom run a job on a folder of tables and
keep outputs in a folder derived from the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets
import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.config import DEFAULT, ClaimsConfig
from claimflow.operators import cleaning, cube, dashboard, history, privacy, quality, quarantine, reports
from claimflow.schemas import CLAIMS_FACT, PATIENTS, conform
from claimflow.session import deployment_path, new_run_id, stored
from claimflow.sources import sinks
from claimflow.sources.claims import read_feed_parquet

RUN_REPORT = T.StructType([
    T.StructField("pipeline_status", T.StringType()),
    T.StructField("run_timestamp", T.TimestampType()),
    T.StructField("elapsed_seconds", T.DoubleType()),
    T.StructField("total_sources", T.IntegerType()),
    T.StructField("total_rows_in", T.LongType()),
    T.StructField("total_rows_out", T.LongType()),
    T.StructField("total_dropped", T.LongType()),
    T.StructField("rows_corrected", T.LongType()),
    T.StructField("total_rules", T.IntegerType()),
    T.StructField("pass_count", T.IntegerType()),
    T.StructField("fail_count", T.IntegerType()),
    T.StructField("overall_status", T.StringType()),
])
STEP = T.StructType([
    T.StructField("step_order", T.IntegerType()), T.StructField("step", T.StringType()),
    T.StructField("rows_before", T.LongType()), T.StructField("rows_after", T.LongType()),
    T.StructField("rows_affected", T.LongType()),
])
RULE = T.StructType([
    T.StructField("rule_order", T.IntegerType()), T.StructField("rule", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("violations", T.LongType()),
    T.StructField("detail", T.StringType()),
])
RUN_REPORT_FILE = T.StructType(
    RUN_REPORT.fields + [
        T.StructField("run_id", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("steps", T.ArrayType(STEP)),
        T.StructField("validation", T.ArrayType(RULE)),
    ]
)


@dataclass(frozen=True)
class EtlPaths:
    """Where one ETL deployment keeps its tables."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/claims_clean"

    @property
    def flags(self) -> str:
        return f"{self.root}/claim_error_flags"

    @property
    def audit(self) -> str:
        return f"{self.root}/etl_audit_log"

    def report(self, run_id: str) -> str:
        return f"{self.root}/run_reports/{run_id}"


@dataclass(frozen=True)
class EtlResult:
    run_id: str
    rows_loaded: int
    report: dict


def run_etl(spark: SparkSession, raw: DataFrame, paths: EtlPaths, cfg: ClaimsConfig = DEFAULT,
            sources: int = 1) -> EtlResult:
    """Extract, clean, load, validate, flag, audit and report one run.

    Only small results reach the driver: the written row count (observed
    during the write), the eight rule outcomes and one row of step counts.
    Validation failures never block the load; they turn the run status into
    a warning.
    """
    started = time.time()
    run_ts = dt.datetime.now().replace(microsecond=0)
    run_id = new_run_id()
    raw = cleaning.conform_feed(raw)
    rows_out = sinks.write_clean_table(cleaning.clean_claims(raw, cfg, by_month=True), paths.clean, by_month=True)
    table = sinks.read_clean_table(spark, paths.clean)
    sinks.write_error_flags(sinks.error_flags(table, run_ts), paths.flags)
    rules = [r.asDict() for r in quality.validation_report(table, cfg).orderBy("rule_order").collect()]
    counts = cleaning.feed_counts(raw, cfg).first().asDict()
    counts["rows_out"] = rows_out
    steps = [r.asDict() for r in cleaning.audit_rows(spark.createDataFrame([counts])).collect()]
    passed = sum(1 for r in rules if r["status"] == "PASS")
    failed = len(rules) - passed
    report = {
        "pipeline_status": "SUCCESS" if failed == 0 else "SUCCESS_WITH_WARNINGS",
        "run_timestamp": run_ts,
        "elapsed_seconds": round(time.time() - started, 3),
        "total_sources": sources,
        "total_rows_in": counts["rows_in"],
        "total_rows_out": rows_out,
        "total_dropped": counts["rows_in"] - rows_out,
        "rows_corrected": counts["amounts_missing"] + counts["codes_invalid"],
        "total_rules": len(rules),
        "pass_count": passed,
        "fail_count": failed,
        "overall_status": "PASS" if failed == 0 else "FAIL",
        "run_id": run_id,
        "output": paths.clean,
        "steps": steps,
        "validation": rules,
    }
    spark.createDataFrame([report], RUN_REPORT_FILE).coalesce(1).write.mode("overwrite").json(
        paths.report(run_id)
    )
    # Last, so that a stopped run leaves no row.
    sinks.append_audit_row(
        spark, paths.audit, run_id, "LOAD", "claims_clean", rows_out, "SUCCESS",
        f"Loaded {rows_out} clean claims", run_ts,
    )
    return EtlResult(run_id, rows_out, report)


def read_run_report(spark: SparkSession, paths: EtlPaths, run_id: str) -> DataFrame:
    return spark.read.schema(RUN_REPORT_FILE).json(paths.report(run_id))


def build_star(clean: DataFrame) -> dict[str, DataFrame]:
    """Split clean claims into the fact and four dimensions.

    Dimension attributes are those of the key's latest record (greatest
    ``src_seq``), found with ``max_by`` so the hot provider is reduced on each
    executor before the shuffle. Placeholder codes get no diagnosis row.
    """
    fact = clean.select([f.name for f in CLAIMS_FACT.fields])

    def latest(key: str, attrs: dict[str, str], rows: DataFrame = clean) -> DataFrame:
        picked = F.max_by(F.struct(*[F.col(src).alias(dst) for dst, src in attrs.items()]), "src_seq")
        return rows.where(F.col(key).isNotNull()).groupBy(key).agg(picked.alias("_a")).select(key, "_a.*")

    providers = latest("provider_id", {
        "provider_name": "provider_name", "specialty": "provider_specialty", "state": "provider_state",
    }).select("provider_id", "provider_name", "specialty", F.lit(None).cast("string").alias("npi_number"),
              "state", F.lit(None).cast("timestamp_ntz").alias("created_at"))
    payers = latest("payer_id", {"payer_name": "payer_name", "payer_type": "payer_type"}).select(
        "payer_id", "payer_name", "payer_type", F.lit(None).cast("string").alias("contact_email"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )
    patients = clean.where(F.col("patient_id").isNotNull()).select("patient_id").distinct().select(
        *[F.col(f.name) if f.name == "patient_id" else F.lit(None).cast(f.dataType).alias(f.name)
          for f in PATIENTS.fields]
    )
    diagnosis = latest(
        "icd10_code", {"description": "diagnosis", "category": "diagnosis_category"},
        clean.where(F.col("icd10_flag") == 0),
    ).select(F.col("icd10_code").alias("code_id"), "icd10_code", "description", "category")
    return {"claims": fact, "providers": providers, "payers": payers, "patients": patients,
            "diagnosis_codes": diagnosis}


def write_star(tables: dict[str, DataFrame], root: str) -> dict[str, int]:
    return {
        name: sinks.write_counted(df, lambda d, n=name: d.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/{n}"))
        for name, df in tables.items()
    }


def write_reports(clean: DataFrame, out: str) -> dict[str, int]:
    """Write the eleven flat reports as headed CSV files, each in its own order; file names with their data rows."""
    return {
        f"pbi_{stem}.csv": sinks.write_report_csv(report(clean), f"{out}/pbi_{stem}.csv", reports.report_order(stem))
        for stem, report in reports.FLAT_REPORTS.items()
    }


def write_dashboard(clean: DataFrame, out: str) -> dict[str, int]:
    """Replace the tables behind the dashboard: its six datasets and the headline KPIs, with their rows."""
    tables = {name: make(clean) for name, make in dashboard.DASHBOARD.items()} | {"headline_kpis": reports.headline_kpis(clean)}
    return {name: sinks.write_counted(df, lambda d, n=name: d.write.mode("overwrite").parquet(f"{out}/{n}")) for name, df in tables.items()}


def run_analysis(spark: SparkSession, clean_path: str, out: str, cfg: ClaimsConfig = DEFAULT) -> dict:
    """Load the clean table once and write every report, dashboard dataset and export.

    The table is persisted for the many small aggregations that follow (each
    a scan, a partial aggregate and a tiny shuffle); it is released at the end.
    Returns file names with row counts.
    """
    clean = sinks.read_clean_table(spark, clean_path).persist()
    try:
        files = write_reports(clean, f"{out}/exports")
        files["pbi_master_claims.csv"] = sinks.write_master_csv(clean, f"{out}/exports/pbi_master_claims.csv")
        extra = {
            "denial_pareto": reports.denial_pareto(reports.denial_analysis(clean), cfg),
            "tat_distribution": reports.tat_distribution(clean),
            "leakage_summary": reports.leakage_summary(clean, cfg),
        }
        for name, df in extra.items():
            df.write.mode("overwrite").parquet(f"{out}/datasets/{name}")
        write_dashboard(clean, f"{out}/datasets")
    finally:
        clean.unpersist()
    return files


# Runnable jobs over a folder of tables.

def _etl_paths(spark: SparkSession, job: str, folder: str) -> EtlPaths:
    return EtlPaths(deployment_path(spark, job, folder))


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_parquet(spark, f"{folder}/claim_records.parquet")


def etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job on the folder's feed; returns the clean table as written."""
    paths = _etl_paths(spark, "etl_run", folder)
    run_etl(spark, _raw(spark, folder), paths)
    return sinks.read_clean_table(spark, paths.clean)


def etl_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job; returns the audit rows this run appended."""
    paths = _etl_paths(spark, "etl_audit_log", folder)
    result = run_etl(spark, _raw(spark, folder), paths)
    return sinks.read_audit_log(spark, paths.audit).where(F.col("log_id") == result.run_id)


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job; returns its report summary row, read back from the JSON file."""
    paths = _etl_paths(spark, "run_report", folder)
    result = run_etl(spark, _raw(spark, folder), paths)
    return read_run_report(spark, paths, result.run_id).select([f.name for f in RUN_REPORT.fields])


def clean_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the clean table with the folder's clean claims; one row with the count loaded."""
    paths = _etl_paths(spark, "clean_table_load", folder)
    rows = sinks.write_clean_table(cleaning.clean_claims(_raw(spark, folder), by_month=True), paths.clean, by_month=True)
    run_ts = dt.datetime.now().replace(microsecond=0)
    sinks.append_audit_row(spark, paths.audit, new_run_id(), "LOAD", "claims_clean", rows, "SUCCESS",
                           f"Loaded {rows} clean claims", run_ts)
    loaded = sinks.read_clean_table(spark, paths.clean).agg(F.count(F.lit(1)).alias("n"))
    return loaded.select(F.lit("claims_clean").alias("table_name"), F.lit(rows).cast("long").alias("record_count"))


def error_flags_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the error flags of the folder's clean claims; returns them as written."""
    root = deployment_path(spark, "error_flags_load", folder)
    flags = sinks.error_flags(cleaning.clean_claims(_raw(spark, folder)), dt.datetime.now().replace(microsecond=0))
    sinks.write_error_flags(flags, f"{root}/claim_error_flags")
    return sinks.read_error_flags(spark, f"{root}/claim_error_flags")


def claims_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the quarantine table with the feed rows that cleaning drops; returns it as written."""
    return _replaced(quarantine.quarantined_claims(_raw(spark, folder)), "claims_quarantine", folder)


def claim_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the history of claim states with that of the folder's feed; returns it as written."""
    return _replaced(history.claim_status_history(_raw(spark, folder)), "claim_status_history", folder)


def claims_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the BI tool's summed table; returns it as written."""
    return _replaced(cube.claims_cube(_stored_clean(spark, folder)), "claims_cube", folder)


def deidentified_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the analysts' export; returns it as written.

    The secret behind its keys comes from the environment variable ``CLAIMFLOW_EXPORT_SECRET``. Without one, each run takes a
    fresh random secret and forgets it, so keys of different exports don't match.
    """
    patients = conform(spark.read.parquet(f"{folder}/patients.parquet"), PATIENTS, "patients")
    secret = os.environ.get("CLAIMFLOW_EXPORT_SECRET") or secrets.token_hex(32)
    clean = stored(cleaning.clean_claims(_raw(spark, folder)).select(*privacy.CLAIM_COLUMNS), "clean-claims")
    return _replaced(privacy.deidentified_claims(clean, patients, secret), "deidentified_claims", folder)


def _replaced(df: DataFrame, job: str, folder: str) -> DataFrame:
    """``df`` written as the job's table in place of earlier content, and read back."""
    path = f"{deployment_path(df.sparkSession, job, folder)}/{job}"
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star schema of the folder's clean claims; returns the fact as written."""
    root = deployment_path(spark, "star_schema_build", folder)
    write_star(build_star(_stored_clean(spark, folder)), root)
    return spark.read.schema(CLAIMS_FACT).parquet(f"{root}/claims")


def _stored_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's clean claims without the two columns that no report, export or dimension shows."""
    return stored(cleaning.clean_claims(_raw(spark, folder)).drop("dedup_hash", "received_at"), "clean-claims")


def report_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the eleven flat reports as headed CSV files; one row per file with its data rows."""
    counts = write_reports(_stored_clean(spark, folder), deployment_path(spark, "report_csv_export", folder))
    return spark.createDataFrame(list(counts.items()), "file_name string, row_count long")


def analysis_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the reports and the master export, then read each file back: header, records and the first record's keys."""
    root = deployment_path(spark, "analysis_report_files", folder)
    clean = _stored_clean(spark, folder)
    keys = {f"pbi_{stem}.csv": reports.REPORT_ORDER[stem][1] for stem in reports.FLAT_REPORTS} | {"pbi_master_claims.csv": []}
    write_reports(clean, root)
    sinks.write_master_csv(clean, f"{root}/pbi_master_claims.csv")
    found = [sinks.describe_csv(spark, f"{root}/{name}", own).withColumn("file_name", F.lit(name)) for name, own in keys.items()]
    return reduce(DataFrame.unionByName, found).select("file_name", "column_names", "row_count", "first_key")


def dashboard_datasets_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard's tables from one state of the clean claims; one row per table with the rows it holds."""
    root = deployment_path(spark, "dashboard_datasets_export", folder)
    tables = write_dashboard(_stored_clean(spark, folder), root)
    counts = [spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count")).withColumn("dataset_name", F.lit(name)) for name in tables]
    return reduce(DataFrame.unionByName, counts).select("dataset_name", "row_count")


def master_claims_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the master export; returns it read back from the CSV parts with its declared types."""
    root = deployment_path(spark, "master_claims_export", folder)
    clean = cleaning.clean_claims(_raw(spark, folder))
    path = f"{root}/pbi_master_claims.csv"
    sinks.write_master_csv(clean, path)
    schema = sinks.master_frame(clean).schema
    return sinks.read_report_csv(spark, path, schema)


def claims_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job, then the reporting job on its table; returns the headline KPI row."""
    paths = _etl_paths(spark, "claims_analysis_run", folder)
    run_etl(spark, _raw(spark, folder), paths)
    out = f"{paths.root}/analysis"
    run_analysis(spark, paths.clean, out)
    return spark.read.parquet(f"{out}/datasets/headline_kpis")
