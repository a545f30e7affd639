"""Data-quality rules on claim rows and constraint audits of the star schema.

The eight row rules share one aggregation pass; the duplicate-rate rule needs
an exact distinct count, which Spark plans as a partial aggregation on the
fingerprint. Constraint audits reduce each child column to its distinct
values (with counts) before the anti-join against the parent, so a hot key
such as the largest provider costs one row in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.config import DEFAULT, ClaimsConfig
from claimflow.functions.features import dedup_hash
from claimflow.functions.numeric import count_where

RULES = (
    "no_null_claim_ids",
    "no_null_claim_amounts",
    "positive_claim_amounts",
    "valid_status_values",
    "no_future_submission_dates",
    "approved_le_claimed",
    "duplicate_rate_under_1pct",
    "approved_claims_have_amount",
)

_DETAILS = (
    "claims with a null claim_id",
    "claims with a null or NaN claim_amount",
    "claims with claim_amount <= 0",
    "claims whose status is not one of the valid values",
    "claims submitted after the reporting date",
    "approved claims with approved_amount > claim_amount",
    "rows minus distinct duplicate fingerprints",
    "approved claims without an approved_amount",
)


def validation_report(df: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """One row per rule: ``rule_order``, ``rule``, ``status``, ``violations``, ``detail``.

    Works on the raw feed or on clean claims. NaN amounts count as null and
    amounts compare in cents; comparisons with a null operand are no violation.
    """
    wide = T.DecimalType(38, 2)  # so that no amount is too large to count as present
    amount = F.col("claim_amount").try_cast(wide)
    approved = F.col("approved_amount").try_cast(wide)
    status = F.col("status")
    is_approved = status == F.lit("Approved")
    rows = df.select(
        "claim_id", "status", "submission_date", "patient_id", "provider_id", "service_date",
        amount.alias("_amt"), approved.alias("_app"),
    ).withColumn("_hash", dedup_hash(F.col("_amt").cast(T.DecimalType(38, 2))))
    counts = rows.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("claim_id").isNull()).alias("v1"),
        F.count_if(F.col("_amt").isNull()).alias("v2"),
        count_where(F.col("_amt") <= 0).alias("v3"),
        F.count_if(~F.coalesce(status.isin(*cfg.valid_statuses), F.lit(False))).alias("v4"),
        count_where(F.col("submission_date") > F.lit(cfg.as_of)).alias("v5"),
        count_where(is_approved & (F.col("_app") > F.col("_amt"))).alias("v6"),
        F.count_distinct("_hash").alias("_distinct"),
        count_where(is_approved & F.col("_app").isNull()).alias("v8"),
    ).withColumn("v7", F.col("_rows") - F.col("_distinct"))
    limit = F.lit(cfg.duplicate_rate_limit).cast(T.DecimalType(10, 4))
    dup_ok = (F.col("_rows") == 0) | (F.col("v7") < limit * F.col("_rows"))

    def entry(i: int) -> Column:
        v = F.col(f"v{i + 1}")
        ok = dup_ok if i == 6 else (v == 0)
        return F.struct(
            F.lit(i + 1).alias("rule_order"),
            F.lit(RULES[i]).alias("rule"),
            F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
            v.cast("long").alias("violations"),
            F.concat(v.cast("string"), F.lit(" " + _DETAILS[i])).alias("detail"),
        )

    return counts.select(F.inline(F.array(*[entry(i) for i in range(len(RULES))])))


def validation_summary(report: DataFrame) -> DataFrame:
    """One overall verdict with passed and failed rule names in rule order."""
    ordered = F.array_sort(F.collect_list(F.struct("rule_order", "rule", "status")))
    agg = report.agg(ordered.alias("_r"))
    passed = F.transform(F.filter("_r", lambda r: r["status"] == "PASS"), lambda r: r["rule"])
    failed = F.transform(F.filter("_r", lambda r: r["status"] == "FAIL"), lambda r: r["rule"])
    out = agg.select(
        F.size("_r").alias("total_rules"),
        F.size(passed).alias("pass_count"),
        F.size(failed).alias("fail_count"),
        passed.alias("passed"),
        failed.alias("failed"),
    )
    return out.select(
        "total_rules", "pass_count", "fail_count",
        F.when(F.col("fail_count") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("overall_status"),
        "passed", "failed",
    )


def _status(v: Column) -> Column:
    return F.when(v == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


PRIMARY_KEYS = (
    ("payers", "payer_id"), ("providers", "provider_id"), ("patients", "patient_id"),
    ("diagnosis_codes", "code_id"), ("claims", "claim_id"), ("claim_errors", "error_id"),
)
UNIQUE_COLUMNS = (("providers", "npi_number"), ("diagnosis_codes", "icd10_code"))


def _tagged(tables: dict[str, DataFrame], uses: list[tuple[str, str, int, bool]]) -> DataFrame:
    """The non-null values of some columns, counted in one grouped pass that reads each table once.

    ``uses`` lists table, column, the number of the constraint that needs it, and whether it is the side that others
    refer to. Returns ``check``, ``value`` (as text), ``n`` rows on the referring side and ``is_parent``. Counting starts
    before the shuffle, so a value that very many rows share stays cheap.
    """
    parts = []
    for table in dict.fromkeys(u[0] for u in uses):
        found = F.array(*[
            F.struct(F.lit(k).alias("check"), F.col(c).cast("string").alias("value"), F.lit(int(not parent)).alias("n"), F.lit(parent).alias("is_parent"))
            for t, c, k, parent in uses if t == table
        ])
        parts.append(tables[table].select(F.inline(found)).where(F.col("value").isNotNull()))
    return _union(parts).groupBy("check", "value").agg(F.sum("n").alias("n"), F.max("is_parent").alias("is_parent"))


def _violations(counts: DataFrame, wrong: Column, labels: list[dict[str, str]], last: str) -> DataFrame:
    """One row per constraint, in the order of ``labels``, with the sum of ``wrong`` over its values."""
    sums = counts.agg(*[F.coalesce(F.sum(F.when(F.col("check") == k, wrong)), F.lit(0)).cast("long").alias(f"_{k}") for k in range(len(labels))])
    rows = F.array(*[
        F.struct(
            F.lit(x["table_name"]).alias("table_name"), F.lit(x["column_name"]).alias("column_name"), F.col(f"_{k}").alias("violations"),
            _status(F.col(f"_{k}")).alias("status"), F.lit(x[last]).alias(last),
        )
        for k, x in enumerate(labels)
    ])
    return sums.select(F.inline(rows))


def key_uniqueness_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated values per key column: non-null values minus distinct non-null values."""
    checks = [(t, c, "PRIMARY KEY") for t, c in PRIMARY_KEYS] + [(t, c, "UNIQUE") for t, c in UNIQUE_COLUMNS]
    counts = _tagged(tables, [(t, c, k, False) for k, (t, c, _) in enumerate(checks)])
    labels = [{"table_name": t, "column_name": c, "constraint": kind} for t, c, kind in checks]
    return _violations(counts, F.col("n") - 1, labels, "constraint")


FOREIGN_KEYS = (
    ("claims", "patient_id", "patients", "patient_id"),
    ("claims", "provider_id", "providers", "provider_id"),
    ("claims", "payer_id", "payers", "payer_id"),
    ("claims", "icd10_code", "diagnosis_codes", "icd10_code"),
    ("claim_errors", "claim_id", "claims", "claim_id"),
)


def foreign_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference matches no parent value exactly."""
    uses = [(child, ccol, k, False) for k, (child, ccol, _, _) in enumerate(FOREIGN_KEYS)]
    uses += [(parent, pcol, k, True) for k, (_, _, parent, pcol) in enumerate(FOREIGN_KEYS)]
    labels = [{"table_name": c, "column_name": ccol, "parent": f"{p}.{pcol}"} for c, ccol, p, pcol in FOREIGN_KEYS]
    return _violations(_tagged(tables, uses), F.when(~F.col("is_parent"), F.col("n")), labels, "parent")


NOT_NULL = (
    ("payers", "payer_name"), ("providers", "provider_name"), ("diagnosis_codes", "icd10_code"),
    ("claims", "service_date"), ("claims", "submission_date"), ("claims", "claim_amount"),
)


def not_null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values per required column; one scan per table."""
    parts = []
    for table in dict.fromkeys(t for t, _ in NOT_NULL):
        columns = [c for t, c in NOT_NULL if t == table]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        rows = F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("violations"), _status(F.col(c)).alias("status"))
            for c in columns
        ])
        parts.append(counts.select(F.inline(rows)))
    return _union(parts)


MAX_LENGTHS = (
    ("payers", "payer_name", 100), ("payers", "payer_type", 50), ("payers", "contact_email", 100),
    ("providers", "provider_name", 150), ("providers", "specialty", 100),
    ("providers", "npi_number", 20), ("providers", "state", 5),
    ("patients", "gender", 10), ("patients", "state", 5), ("patients", "insurance_type", 50),
    ("diagnosis_codes", "icd10_code", 20), ("diagnosis_codes", "description", 255),
    ("diagnosis_codes", "category", 100),
    ("claims", "icd10_code", 20), ("claims", "status", 30), ("claims", "denial_reason", 255),
    ("claims", "claim_type", 50),
    ("claim_errors", "error_type", 100), ("claim_errors", "error_severity", 20),
    ("claim_errors", "resolved_by", 100),
)


def column_length_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its declared limit, in characters; one scan per table."""
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, column, limit in MAX_LENGTHS:
        by_table.setdefault(table, []).append((column, limit))
    parts = []
    for table, cols in by_table.items():
        aggs = []
        for column, limit in cols:
            n = F.length(F.col(column))
            aggs += [count_where(n > limit).alias(f"{column}__v"), F.max(n).alias(f"{column}__m")]
        agg = tables[table].agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(f"{column}__v").cast("long").alias("violations"),
                _status(F.col(f"{column}__v")).alias("status"),
                F.lit(limit).alias("max_allowed"),
                F.col(f"{column}__m").cast("int").alias("max_length"),
            )
            for column, limit in cols
        ])
        parts.append(agg.select(F.inline(rows)))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
