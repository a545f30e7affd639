"""Declared schemas of the claim feed, the clean table and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
MONEY = T.DecimalType(12, 2)
GAP = T.DecimalType(13, 2)
GAP_PCT = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_FEED_TEXT = (
    "claim_id", "patient_id", "provider_id", "provider_name", "provider_specialty",
    "provider_state", "payer_id", "payer_name", "payer_type", "icd10_code", "diagnosis",
    "diagnosis_category", "claim_type",
)

# The raw claim feed as delivered: amounts are floating point and may be NaN.
RAW_CLAIMS = _schema(
    *[(c, S) for c in _FEED_TEXT],
    ("service_date", D), ("submission_date", D), ("decision_date", D),
    ("claim_amount", T.DoubleType()), ("approved_amount", T.DoubleType()),
    ("status", S), ("denial_reason", S),
    ("src_seq", T.LongType()), ("received_at", T.TimestampNTZType()),
)

# The clean claims table: feed columns with exact money, plus features.
CLEAN_CLAIMS = _schema(
    *[(c, S) for c in _FEED_TEXT],
    ("service_date", D), ("submission_date", D), ("decision_date", D),
    ("claim_amount", MONEY), ("approved_amount", MONEY),
    ("status", S), ("denial_reason", S),
    ("src_seq", T.LongType()), ("received_at", T.TimestampNTZType()),
    ("icd10_flag", T.IntegerType()), ("processing_days", T.IntegerType()),
    ("submission_lag_days", T.IntegerType()), ("sla_threshold", T.IntegerType()),
    ("sla_breach", T.IntegerType()), ("payment_gap", GAP), ("payment_gap_pct", GAP_PCT),
    ("claim_risk_tier", S), ("year_month", S), ("pending_age_bucket", S), ("dedup_hash", S),
)

ERROR_FLAGS = _schema(
    ("error_id", T.LongType()), ("claim_id", S), ("error_type", S), ("error_severity", S),
    ("detected_at", T.TimestampType()), ("resolved_at", T.TimestampType()), ("resolved_by", S),
)

AUDIT_LOG = _schema(
    ("log_id", S), ("operation", S), ("table_name", S), ("record_count", T.LongType()),
    ("status", S), ("message", S), ("executed_at", T.TimestampType()),
)

CLAIM_ERRORS = _schema(
    ("error_id", T.LongType()), ("claim_id", S), ("error_type", S), ("error_severity", S),
    ("detected_at", T.TimestampNTZType()), ("resolved_at", T.TimestampNTZType()), ("resolved_by", S),
)
PROVIDERS = _schema(
    ("provider_id", S), ("provider_name", S), ("specialty", S), ("npi_number", S), ("state", S),
    ("created_at", T.TimestampNTZType()),
)
PAYERS = _schema(
    ("payer_id", S), ("payer_name", S), ("payer_type", S), ("contact_email", S),
    ("created_at", T.TimestampNTZType()),
)
PATIENTS = _schema(
    ("patient_id", S), ("date_of_birth", D), ("gender", S), ("state", S), ("insurance_type", S),
    ("created_at", T.TimestampNTZType()),
)
DIAGNOSIS_CODES = _schema(
    ("code_id", T.LongType()), ("icd10_code", S), ("description", S), ("category", S),
)

# Star fact written by the star-schema split.
CLAIMS_FACT = _schema(
    ("claim_id", S), ("patient_id", S), ("provider_id", S), ("payer_id", S), ("icd10_code", S),
    ("service_date", D), ("submission_date", D), ("decision_date", D),
    ("claim_amount", MONEY), ("approved_amount", MONEY), ("status", S), ("denial_reason", S),
    ("claim_type", S), ("processing_days", T.IntegerType()),
)

TABLE_SCHEMAS = {
    "claim_records": RAW_CLAIMS,
    "claim_errors": CLAIM_ERRORS,
    "providers": PROVIDERS,
    "payers": PAYERS,
    "patients": PATIENTS,
    "diagnosis_codes": DIAGNOSIS_CODES,
}


class MissingColumnsError(ValueError):
    """A required input column is absent."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"{table}: missing required column(s): {', '.join(missing)}")
        self.table = table
        self.missing = missing


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Select ``schema``'s columns in order with its types; fail naming absent columns.

    Casting a column that already has the declared type is a no-op that
    Catalyst removes, so on well-typed Parquet this is a pure projection and
    keeps column pruning intact.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(table, missing)
    types = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if types[f.name] != f.dataType.simpleString():
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(cols)
