"""The cleaning chain that turns the raw claim feed into the clean claims table.

Steps, in this fixed order:

1. drop records without a claim id or patient id;
2. impute a missing billed amount with its provider specialty's median;
3. give a missing denial reason the text ``Not Applicable``;
4. drop submissions after the reporting date;
5. drop records serviced after they were submitted;
6. replace malformed diagnosis codes with a placeholder and flag them;
7. add the turnaround, payment and calendar features;
8. keep, per duplicate fingerprint, the record delivered last.

The feed is read twice: once for the medians of step 2, which are stored, and
once by a single lazy plan for all steps, whose only shuffle of claim rows is
that of step 8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.config import DEFAULT, ClaimsConfig
from claimflow.functions import features as fx
from claimflow.functions.numeric import money
from claimflow.operators.median import half_of, median_from_histogram, value_histogram
from claimflow.schemas import CLEAN_CLAIMS, RAW_CLAIMS, conform
from claimflow.session import stored

RAW_COLUMNS = [f.name for f in RAW_CLAIMS.fields]
CLEAN_COLUMNS = [f.name for f in CLEAN_CLAIMS.fields]


def conform_feed(df: DataFrame) -> DataFrame:
    """The feed with its declared raw schema; fails naming any missing column."""
    return conform(df, RAW_CLAIMS, "claim_records")


def with_money(df: DataFrame) -> DataFrame:
    """Amounts as exact cents (``decimal(12,2)``): NaN becomes null, values round half away from zero."""
    return df.withColumns(
        {"claim_amount": money("claim_amount"), "approved_amount": money("approved_amount")}
    )


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop records lacking a claim id or a patient id (empty strings are kept)."""
    return df.where(F.col("claim_id").isNotNull() & F.col("patient_id").isNotNull())


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """True for a null amount, and for NaN when the amount is floating point."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def specialty_medians(df: DataFrame) -> DataFrame:
    """Exact median billed amount, in cents, per specialty and over all rows.

    Returns ``provider_specialty`` and ``median_cents``; the row with a null
    specialty carries the median over every row, which is what a claim with
    no specialty takes. A specialty whose amounts are all missing has no row.
    The feed is read once, to count its amounts per specialty. The counts are
    stored, and all medians are found in them.
    """
    cents = (F.col("claim_amount").try_cast(T.DecimalType(18, 2)) * 100).cast("long")
    counts = stored(value_histogram(df.select("provider_specialty", cents.alias("c")), ["provider_specialty"], "c"), "amount-counts")
    groups = F.array(
        F.struct(F.lit(1).alias("is_all"), F.lit(None).cast("string").alias("spec")),
        F.struct(F.lit(0).alias("is_all"), F.col("provider_specialty").alias("spec")),
    )
    hist = (
        counts.select(F.explode(groups).alias("g"), "v", "cnt")
        .select("g.is_all", "g.spec", "v", "cnt")
        .where((F.col("is_all") == 1) | F.col("spec").isNotNull())
    )
    medians = median_from_histogram(hist, ["is_all", "spec"])
    return medians.select(F.col("spec").alias("provider_specialty"), half_of().alias("median_cents"))


def _median_key(specialty: Column) -> Column:
    """What a row without an amount looks up; the overall median stands under a null specialty."""
    return F.coalesce(F.concat(F.lit("="), specialty), F.lit("all"))


def impute_claim_amount(df: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Fill a missing billed amount with its specialty's exact median; add ``amount_imputed``.

    The medians, one row per specialty, are computed first and stored, so Spark knows their size: it broadcasts them if
    they are small and else shuffles. For that case rows with an amount, which match nothing, look up spread-out keys.
    """
    dtype = df.schema["claim_amount"].dataType
    medians = stored(specialty_medians(df), "specialty-medians") if medians is None else medians
    medians = medians.select(_median_key(F.col("provider_specialty")).alias("_key"), "median_cents")
    miss = is_missing(F.col("claim_amount"), dtype)
    if isinstance(dtype, T.DecimalType):
        filled = (F.col("median_cents").cast(T.DecimalType(38, 0)) / 100).cast(dtype)
    else:
        filled = (F.col("median_cents") / F.lit(100.0)).cast(dtype)
    spread = F.pmod(F.hash("claim_id"), F.lit(10_000)).cast("string")
    keyed = df.withColumn("_wanted", F.when(miss, _median_key(F.col("provider_specialty"))).otherwise(spread))
    found = keyed.join(medians, F.col("_wanted") == F.col("_key"), "left")
    return found.select(
        *[F.when(miss, filled).otherwise(F.col(c)).alias(c) if c == "claim_amount" else F.col(c) for c in df.columns],
        F.when(F.col("median_cents").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("amount_imputed"),
    )


def fill_denial_reason(df: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    return df.withColumn("denial_reason", F.coalesce("denial_reason", F.lit(cfg.missing_reason)))


def is_future_submission(cfg: ClaimsConfig = DEFAULT) -> Column:
    return F.coalesce(F.col("submission_date") > F.lit(cfg.as_of), F.lit(False))


def is_invalid_sequence() -> Column:
    return F.coalesce(F.col("service_date") > F.col("submission_date"), F.lit(False))


def drop_future_submissions(df: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Drop submissions after ``as_of``; a null submission date is kept."""
    return df.where(~is_future_submission(cfg))


def drop_invalid_date_sequence(df: DataFrame) -> DataFrame:
    """Drop records serviced after submission; equal or null dates are kept."""
    return df.where(~is_invalid_sequence())


def validate_icd10(df: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Replace malformed codes with the placeholder and set ``icd10_flag``; drops no row."""
    valid = fx.icd10_valid(cfg)
    return df.withColumns(
        {
            "icd10_code": F.when(valid, F.col("icd10_code")).otherwise(F.lit(cfg.icd10_placeholder)),
            "icd10_flag": F.when(valid, F.lit(0)).otherwise(F.lit(1)),
        }
    )


def feature_columns(cfg: ClaimsConfig = DEFAULT) -> dict[str, Column]:
    """Every derived column as an expression over the feed columns (amounts as money)."""
    days = fx.processing_days()
    limit = fx.sla_threshold(cfg)
    gap = fx.payment_gap()
    return {
        "processing_days": days,
        "submission_lag_days": fx.submission_lag_days(),
        "sla_threshold": limit,
        "sla_breach": fx.sla_breach(days, limit),
        "payment_gap": gap,
        "payment_gap_pct": fx.payment_gap_pct(gap),
        "claim_risk_tier": fx.claim_risk_tier(cfg),
        "year_month": fx.year_month(),
        "pending_age_bucket": fx.pending_age_bucket(cfg),
    }


TURNAROUND = ("processing_days", "submission_lag_days", "sla_threshold", "sla_breach")
PAYMENT = ("payment_gap", "payment_gap_pct", "claim_risk_tier")
CALENDAR = ("year_month", "pending_age_bucket")


def _with(df: DataFrame, names: tuple[str, ...], cfg: ClaimsConfig) -> DataFrame:
    exprs = feature_columns(cfg)
    return df.withColumns({n: exprs[n] for n in names})


def turnaround_features(df: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    return _with(df, TURNAROUND, cfg)


def payment_features(df: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Gap, gap percentage and risk tier; amounts must already be money."""
    return _with(df, PAYMENT, cfg)


def calendar_features(df: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    return _with(df, CALENDAR, cfg)


def add_features(df: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    return _with(df, TURNAROUND + PAYMENT + CALENDAR, cfg)


def with_dedup_hash(df: DataFrame) -> DataFrame:
    """Add the duplicate fingerprint; a floating amount is rounded to cents first."""
    amount = F.col("claim_amount")
    if not isinstance(df.schema["claim_amount"].dataType, T.DecimalType):
        amount = amount.try_cast(T.DecimalType(38, 2))
    return df.withColumn("dedup_hash", fx.dedup_hash(amount))


def dedup_keep_last(df: DataFrame, by_month: bool = False) -> DataFrame:
    """One row per fingerprint: the one with the greatest ``src_seq``.

    Rows go to their fingerprint's task first and are sorted there. Else Spark
    would also sort each input partition before the shuffle, to drop repeats
    early, and such large sorts of whole records spill to disk.

    With ``by_month``, tasks get ranges of ``year_month`` and fingerprint, so
    that a table partitioned by month can be written without another shuffle.
    A fingerprint includes the service date, so its rows share their month.
    """
    if "dedup_hash" not in df.columns:
        df = with_dedup_hash(df)
    keys = ["year_month", "dedup_hash"] if by_month else ["dedup_hash"]
    w = Window.partitionBy(*keys).orderBy(F.col("src_seq").desc())
    dealt = df.repartitionByRange(*keys) if by_month else df.repartition(*keys)
    return dealt.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def imputed_feed(raw: DataFrame) -> DataFrame:
    """Rows with ids, missing amounts filled, and amounts as money.

    An amount too large for money becomes null; it isn't missing, so nothing is put in its place.
    """
    return with_money(impute_claim_amount(drop_null_ids(conform_feed(raw))))


def prepare(raw: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Steps 1-3 on the typed feed: ids present, amounts imputed, reasons filled."""
    df = imputed_feed(raw)
    return fill_denial_reason(df, cfg)


def clean_claims(raw: DataFrame, cfg: ClaimsConfig = DEFAULT, by_month: bool = False) -> DataFrame:
    """The clean claims table (one row per surviving fingerprint) from the raw feed.

    Steps 1-2 need the medians over every row with ids. Step 8 is the only
    shuffle of claim rows; the columns of steps 3, 6 and 7 depend on each row
    alone and are added after it, so that they needn't be shuffled, and
    fingerprints are shuffled as bytes. ``by_month`` gathers each month's rows
    in few tasks, for :func:`~claimflow.sources.sinks.write_clean_table`.
    """
    imputed = imputed_feed(raw)
    kept = imputed.where(~is_future_submission(cfg) & ~is_invalid_sequence())
    valid = fx.icd10_valid(cfg)
    base = {
        "denial_reason": F.coalesce("denial_reason", F.lit(cfg.missing_reason)),
        "icd10_code": F.when(valid, F.col("icd10_code")).otherwise(F.lit(cfg.icd10_placeholder)),
    }
    features = feature_columns(cfg)
    month = [features["year_month"].alias("year_month")] if by_month else []
    latest = dedup_keep_last(kept.select(*RAW_COLUMNS, *month, F.unhex(fx.dedup_hash(F.col("claim_amount"))).alias("dedup_hash")), by_month)
    return latest.select(
        *[base.get(c, F.col(c)).alias(c) for c in RAW_COLUMNS],
        F.when(valid, F.lit(0)).otherwise(F.lit(1)).alias("icd10_flag"),
        *[e.alias(n) for n, e in features.items()],
        F.lower(F.hex("dedup_hash")).alias("dedup_hash"),
    ).select(CLEAN_COLUMNS)


def feed_counts(raw: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Row accounting of steps 1-5 and the corrections, in one scan with no shuffle.

    The dropping steps and the corrections depend only on each row, so they
    are counted with conditional counts; only the number of surviving
    fingerprints needs the cleaned rows.
    """
    typed = conform_feed(raw)
    missing = is_missing(F.col("claim_amount"), typed.schema["claim_amount"].dataType)
    ids = F.col("claim_id").isNotNull() & F.col("patient_id").isNotNull()
    future = is_future_submission(cfg)
    seq = is_invalid_sequence()
    return typed.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(ids).alias("after_ids"),
        F.count_if(ids & ~future).alias("after_future"),
        F.count_if(ids & ~future & ~seq).alias("after_sequence"),
        F.count_if(ids & missing).alias("amounts_missing"),
        F.count_if(ids & ~future & ~seq & ~fx.icd10_valid(cfg)).alias("codes_invalid"),
    )


def audit_rows(counts: DataFrame) -> DataFrame:
    """Unpivot accounting counts into one row per dropping step."""
    c = counts
    steps = [
        (1, "drop_null_ids", "rows_in", "after_ids"),
        (2, "remove_future_dates", "after_ids", "after_future"),
        (3, "remove_invalid_date_sequence", "after_future", "after_sequence"),
        (4, "remove_duplicates", "after_sequence", "rows_out"),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("step_order"),
                F.lit(name).alias("step"),
                F.col(b).cast("long").alias("rows_before"),
                F.col(a).cast("long").alias("rows_after"),
            )
            for i, name, b, a in steps
        ]
    )
    return (
        c.select(F.inline(rows))
        .withColumn("rows_affected", F.col("rows_before") - F.col("rows_after"))
    )


STEPS = ("drop_null_ids", "remove_future_dates", "remove_invalid_date_sequence", "remove_duplicates")


def judged_feed(raw: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Every feed row as delivered, with the first dropping step that it fails and, if none, its fingerprint.

    ``reject_step`` is null for rows that only the removal of duplicates can drop; ``dedup_hash`` is set for these alone
    and takes imputed amounts into account.
    """
    feed = conform_feed(raw)
    medians = stored(specialty_medians(drop_null_ids(feed)), "specialty-medians")
    rows = with_money(impute_claim_amount(feed.withColumn("_row", F.struct(*RAW_COLUMNS)), medians))
    step = (
        F.when(F.col("claim_id").isNull() | F.col("patient_id").isNull(), STEPS[0])
        .when(is_future_submission(cfg), STEPS[1])
        .when(is_invalid_sequence(), STEPS[2])
    )
    hash_ = F.when(step.isNull(), fx.dedup_hash(F.col("claim_amount")))
    return rows.select("_row.*", step.alias("reject_step"), hash_.alias("dedup_hash"))


def transform_audit(raw: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Rows before and after each dropping step of the chain, counted in one pass over the judged feed."""
    step = F.coalesce("reject_step", F.lit(""))
    return audit_rows(judged_feed(raw, cfg).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(step != STEPS[0]).alias("after_ids"),
        F.count_if(~step.isin(*STEPS[:2])).alias("after_future"),
        F.count_if(step == "").alias("after_sequence"),
        F.count_distinct("dedup_hash").alias("rows_out"),
    ))
