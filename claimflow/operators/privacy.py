"""Clean claims for analysts who may not see who the patients are."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.session import stored

DATES = ("service_date", "submission_date", "decision_date")
#: What the export is made from.
CLAIM_COLUMNS = (
    "claim_id", "patient_id", "provider_id", "payer_id", "icd10_code", "diagnosis_category", "claim_type", *DATES,
    "claim_amount", "approved_amount", "status", "denial_reason", "processing_days", "submission_lag_days",
)
#: Codes and reasons are shown only if this many patients share them.
MIN_PATIENTS = 11
#: Earlier years of birth are shown as this one, since very old patients are few.
FIRST_BIRTH_YEAR = 1935
MAX_SHIFT = 365


def _shared_values(clean: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that claims of enough different patients bear."""
    pairs = clean.where(F.col(column).isNotNull()).select(column, "patient_id").distinct()
    common = pairs.groupBy(F.col(column).alias(f"_{column}")).agg(F.count("patient_id").alias("_n")).where(F.col("_n") >= MIN_PATIENTS)
    return stored(common.drop("_n"), f"common-{column}")


def deidentified_claims(clean: DataFrame, patients: DataFrame, secret: str) -> DataFrame:
    """One row per clean claim with keys in place of patient and claim ids, and each patient's dates moved back alike.

    Keys and shifts are keyed hashes (HMAC-SHA-256) under ``secret``: the same secret gives the same rows again, and without it
    nobody can tell the key of an id. The secret reaches the tasks as data, so query plans and event logs don't show it.
    Rare codes and reasons are null. ``clean`` is read three times.
    """
    spark = clean.sparkSession
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner binary, outer binary")
    inner, outer = (pads.select(name).scalar() for name in pads.columns)

    def keyed(kind: str, value: str) -> Column:
        message = F.concat(F.lit(f"{kind}:"), F.col(value)).cast("binary")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)

    shift = (F.conv(F.substring(keyed("shift", "patient_id"), 1, 15), 16, 10).cast("long") % MAX_SHIFT + 1).cast("int")
    born = patients.select("patient_id", F.greatest(F.year("date_of_birth"), F.lit(FIRST_BIRTH_YEAR)).alias("birth_year"), F.col("date_of_birth").isNotNull().alias("_known"))
    rows = clean.join(born, "patient_id", "left").withColumn("_shift", shift)
    for column in ("icd10_code", "denial_reason"):
        rows = rows.join(_shared_values(clean, column), F.col(column) == F.col(f"_{column}"), "left")
    return rows.select(
        keyed("claim", "claim_id").alias("claim_key"), keyed("patient", "patient_id").alias("patient_key"), F.when(F.col("_known"), F.col("birth_year")).alias("birth_year"),
        "provider_id", "payer_id", F.col("_icd10_code").alias("icd10_code"), "diagnosis_category", "claim_type", *(F.date_sub(d, F.col("_shift")).alias(d) for d in DATES),
        "claim_amount", "approved_amount", "status", F.col("_denial_reason").alias("denial_reason"), "processing_days", "submission_lag_days",
    )
