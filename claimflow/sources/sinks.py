"""Writers: the clean table, error flags, the audit log, run reports and BI exports.

Table writes replace their target, so a rerun after a failure at any point
leaves the same table. The audit log is the one append-only table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimflow.schemas import AUDIT_LOG, CLEAN_CLAIMS, ERROR_FLAGS, conform
from claimflow.sources.claims import CSV_OPTIONS, CSV_WRITE_OPTIONS

CLEAN_COLUMNS = [f.name for f in CLEAN_CLAIMS.fields]


def write_counted(df: DataFrame, write) -> int:
    """Run ``write(df)`` and return the rows written, counted during the write itself."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def write_clean_table(df: DataFrame, path: str, by_month: bool = False) -> int:
    """Replace the clean table, partitioned by service month; return rows written.

    Gathered by month, each month is a few files. ``by_month`` says that the rows of ``df`` lie so already.
    """
    def write(d: DataFrame) -> None:
        d = d.select(CLEAN_COLUMNS)
        d = d if by_month else d.hint("rebalance", "year_month")  # a large month is split again
        d.write.mode("overwrite").option("compression", "zstd").partitionBy("year_month").parquet(path)

    return write_counted(df, write)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean table with its declared schema (a null month reads back as null)."""
    return spark.read.schema(CLEAN_CLAIMS).parquet(path).select(CLEAN_COLUMNS)


def error_flags(clean: DataFrame, detected_at: dt.datetime) -> DataFrame:
    """One flag per clean claim with an invalid code or an SLA breach (code takes precedence)."""
    rows = clean.where((F.col("icd10_flag") == 1) | (F.col("sla_breach") == 1))
    severity = F.when(F.col("claim_risk_tier").isin("High", "Critical"), F.lit("Critical")).otherwise(
        F.lit("Major")
    )
    return rows.select(
        F.col("src_seq").alias("error_id"),
        "claim_id",
        F.when(F.col("icd10_flag") == 1, F.lit("Invalid ICD-10 Code")).otherwise(F.lit("SLA Breach")).alias(
            "error_type"
        ),
        severity.alias("error_severity"),
        F.lit(detected_at).cast("timestamp").alias("detected_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
        F.lit(None).cast("string").alias("resolved_by"),
    )


def write_error_flags(flags: DataFrame, path: str) -> int:
    return write_counted(flags, lambda d: d.write.mode("overwrite").parquet(path))


def read_error_flags(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ERROR_FLAGS).parquet(path)


def append_audit_row(spark: SparkSession, path: str, log_id: str, operation: str, table_name: str,
                     record_count: int, status: str, message: str, executed_at: dt.datetime) -> None:
    """Append one row to the audit log, creating the log when it is absent."""
    row = [(log_id, operation, table_name, int(record_count), status, message, executed_at)]
    spark.createDataFrame(row, AUDIT_LOG).coalesce(1).write.mode("append").parquet(path)


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AUDIT_LOG).parquet(path)


def write_report_csv(df: DataFrame, path: str, order: list[Column] | None = None) -> int:
    """One headed CSV file with the rows in ``order`` (the frame is an aggregated report); replaces ``path``."""
    def write(d: DataFrame) -> None:
        # An exchange, unlike coalesce, leaves the report's own steps parallel.
        one = d.repartition(1)
        one = one.sortWithinPartitions(*order) if order else one
        one.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)

    return write_counted(df, write)


def write_in_order(df: DataFrame, path: str, order: list[Column]) -> int:
    """Replace the table at ``path``; its files, by name, hold the rows in ``order``.

    Rows are dealt to tasks by ranges of the order, so a large result is sorted and written by many of them.
    """
    return write_counted(df.orderBy(*order), lambda d: d.write.mode("overwrite").parquet(path))


def read_in_order(spark: SparkSession, path: str) -> DataFrame:
    """A table of ``write_in_order``, its rows in their stored order."""
    return spark.read.parquet(path).orderBy("_metadata.file_name", "_metadata.row_index")


def describe_csv(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The header of a written CSV report, its number of records, and the first one's ``keys`` (null if there are none)."""
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    at = F.struct(F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("line"))
    first = F.array(*[F.col(k) for k in keys]) if keys else F.lit(None).cast("array<string>")
    rows = df.select(first.alias("first_key"), at.alias("at"))
    header = F.array(*[F.lit(c) for c in df.columns]).alias("column_names")
    return rows.agg(F.count(F.lit(1)).alias("row_count"), F.min_by("first_key", "at").alias("first_key")).select(header, "row_count", "first_key")


def read_report_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


MASTER_COLUMNS = (
    "claim_id", "patient_id", "provider_id", "provider_name", "provider_specialty", "provider_state",
    "payer_id", "payer_name", "payer_type", "icd10_code", "diagnosis", "diagnosis_category", "claim_type",
    "status", "denial_reason", "service_date", "submission_date", "decision_date", "year_month",
    "claim_amount", "approved_amount", "payment_gap", "payment_gap_pct", "processing_days",
    "submission_lag_days", "sla_threshold", "sla_breach", "claim_risk_tier", "pending_age_bucket",
)


def master_frame(clean: DataFrame) -> DataFrame:
    """The 29-column master export: feature columns in BI order, dates as ISO text."""
    dates = ("service_date", "submission_date", "decision_date")
    return clean.select(
        [F.date_format(c, "yyyy-MM-dd").alias(c) if c in dates else F.col(c) for c in MASTER_COLUMNS]
    )


def write_master_csv(clean: DataFrame, path: str) -> int:
    """Master export as a multi-part headed CSV (one part per task, no single-writer bottleneck)."""
    return write_counted(
        master_frame(clean), lambda d: d.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    )


def write_clean_table_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                           batch_size: int = 5000) -> int:
    """Replace a database table with the clean claims (``overwrite`` keeps the table definition).

    A thin pass-through to Spark's JDBC writer for deployments whose BI tool
    reads from a database; rows are written by every task in parallel batches.
    """
    def write(d: DataFrame) -> None:
        (d.select(CLEAN_COLUMNS).write.mode("overwrite").option("truncate", "true")
         .option("batchsize", str(batch_size)).jdbc(url, table, properties=properties))

    return write_counted(df, write)


def read_clean_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """The clean claims from a database table, typed to the declared schema."""
    return conform(spark.read.jdbc(url, table, properties=properties), CLEAN_CLAIMS, table)
