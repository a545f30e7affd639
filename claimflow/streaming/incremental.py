"""Incremental maintenance of the clean claims table as feed batches arrive.

A batch is one calendar day of ``received_at``. Each batch is cleaned like the
full table, except that a missing amount takes the median of its specialty
over everything received up to and including that day. Its rows are merged by
duplicate fingerprint: a row with a greater ``src_seq`` replaces the stored one.

All days that wait are merged in one pass, whether it is last night's or a
backfill of years. Their rows are written as one new folder of the merged
table, together with counts of the amounts they bring, and one commit makes
both visible along with the days' log. A run that stops before the commit
leaves the table as it was; the next one starts over with the same days. Audit
rows follow the log: a run first adds those that the last one didn't get to.

Exact medians per day come from a two-level histogram: counts per (group, day,
coarse bucket) are scanned in day order for each group, then counts per (group,
day, value) inside the few buckets that hold a median. Each group's scan is
bounded by days x buckets (or days x bucket width), never by the number of
claims, however large one specialty grows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.config import DEFAULT, ClaimsConfig
from claimflow.operators import cleaning
from claimflow.operators.median import COARSE_WIDTH, half_of
from claimflow.schemas import AUDIT_LOG, CLEAN_CLAIMS
from claimflow.session import scratch_path, stored
from claimflow.sources.claims import read_feed_parquet
from claimflow.streaming import merged_table

CLEAN_COLUMNS = cleaning.CLEAN_COLUMNS
AMOUNTS = T.StructType([
    T.StructField("provider_specialty", T.StringType()), T.StructField("batch", T.DateType()),
    T.StructField("v", T.LongType()), T.StructField("cnt", T.LongType()),
])


@dataclass(frozen=True)
class Store:
    """Folders of one incrementally maintained clean table."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/claims_clean"

    @property
    def audit(self) -> str:
        return f"{self.root}/etl_audit_log"


def batch_day() -> Column:
    """The batch of a record: the calendar day it was received."""
    return F.to_date("received_at")


def day_number(day: str | Column) -> Column:
    return F.datediff(day, F.lit(dt.date(1970, 1, 1)))


def batch_log(spark: SparkSession, store: Store) -> DataFrame:
    """One row per merged day: rows received, inserted and updated, and the table's size after it."""
    return merged_table.commits(spark, store.table).select(F.inline("batches"))


def read_clean(spark: SparkSession, store: Store) -> DataFrame:
    return merged_table.read(spark, store.table, CLEAN_CLAIMS).select(CLEAN_COLUMNS)


def _typed(raw: DataFrame) -> DataFrame:
    return cleaning.drop_null_ids(cleaning.conform_feed(raw))


def is_absent(rows: DataFrame) -> Column:
    return cleaning.is_missing(F.col("claim_amount"), rows.schema["claim_amount"].dataType)


def amount_counts(rows: DataFrame) -> DataFrame:
    """Rows per specialty, day and amount in cents; missing amounts and those too large for money have none."""
    cents = (F.col("claim_amount").try_cast(T.DecimalType(18, 2)) * 100).cast("long")
    return (
        rows.select("provider_specialty", batch_day().alias("batch"), cents.alias("v")).where("v is not null")
        .groupBy("provider_specialty", "batch", "v").agg(F.count(F.lit(1)).alias("cnt"))
    )


# Exact medians over everything received up to each day.

_TARGETS = "is_all int, spec string, day int, which int, b long, r long"
_VALUES = "is_all int, spec string, day int, which int, v long"


def cumulative_medians(rows: DataFrame, amounts: DataFrame, width: int = COARSE_WIDTH) -> DataFrame:
    """Exact median cents per (group, day) over all amounts received up to that day.

    ``rows`` are typed, id-checked feed rows, and ``amounts`` counts the
    amounts known so far (see ``AMOUNTS``). Medians are produced only for the
    days and groups of ``rows`` that have a missing amount to fill. Groups are
    each specialty (``is_all`` 0) and all rows together (``is_all`` 1).
    """
    # The per-group scans are closures so they travel to the Python workers by value.
    def _coarse_targets(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        """For each query day of one group, the coarse buckets and in-bucket ranks of the middle values."""
        cells = pdf[pdf["kind"] == 0].sort_values("day")
        queries = np.sort(pdf.loc[pdf["kind"] == 1, "day"].unique())
        buckets = np.unique(cells["b"].to_numpy())
        index = np.searchsorted(buckets, cells["b"].to_numpy())
        days, counts = cells["day"].to_numpy(), cells["cnt"].to_numpy()
        running = np.zeros(len(buckets), dtype=np.int64)
        out, i = [], 0
        for q in queries:
            while i < len(days) and days[i] <= q:
                running[index[i]] += counts[i]
                i += 1
            n = int(running.sum())
            if n == 0:
                continue
            cum = np.cumsum(running)
            for which, rank in ((0, (n - 1) // 2), (1, n // 2)):
                j = int(np.searchsorted(cum, rank, side="right"))
                before = int(cum[j - 1]) if j else 0
                out.append((key[0], key[1], int(q), which, int(buckets[j]), rank - before))
        return pd.DataFrame(out, columns=["is_all", "spec", "day", "which", "b", "r"])

    def _fine_values(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        """For each query targeting one (group, bucket), the value at its in-bucket rank on its day."""
        cells = pdf[pdf["kind"] == 0].sort_values("day")
        queries = pdf[pdf["kind"] == 1].sort_values("day")
        values = np.unique(cells["v"].to_numpy())
        index = np.searchsorted(values, cells["v"].to_numpy())
        days, counts = cells["day"].to_numpy(), cells["cnt"].to_numpy()
        running = np.zeros(len(values), dtype=np.int64)
        out, i = [], 0
        for q_day, which, rank in zip(queries["day"], queries["which"], queries["r"]):
            while i < len(days) and days[i] <= q_day:
                running[index[i]] += counts[i]
                i += 1
            j = int(np.searchsorted(np.cumsum(running), rank, side="right"))
            out.append((key[0], key[1], int(q_day), int(which), int(values[j])))
        return pd.DataFrame(out, columns=["is_all", "spec", "day", "which", "v"])

    known = amounts.withColumn("day", day_number("batch"))
    per_spec = known.where(F.col("provider_specialty").isNotNull()).select(
        F.lit(0).alias("is_all"), F.col("provider_specialty").alias("spec"), "day", "v", "cnt")
    overall = known.select(F.lit(1).alias("is_all"), F.lit(None).cast("string").alias("spec"), "day", "v", "cnt")
    values = per_spec.unionByName(overall)
    queries = rows.where(is_absent(rows)).select(
        F.when(F.col("provider_specialty").isNull(), 1).otherwise(0).alias("is_all"),
        F.col("provider_specialty").alias("spec"), day_number(batch_day()).alias("day"),
    ).distinct()
    b = F.floor(F.col("v") / F.lit(width)).cast("long")
    coarse = values.groupBy("is_all", "spec", "day", b.alias("b")).agg(F.sum("cnt").alias("cnt"))
    coarse_in = coarse.withColumn("kind", F.lit(0)).unionByName(
        queries.select("is_all", "spec", "day", F.lit(None).cast("long").alias("b"),
                       F.lit(None).cast("long").alias("cnt"), F.lit(1).alias("kind"))
    )
    # The targets (at most two per group and day) feed two branches.
    targets = stored(coarse_in.groupBy("is_all", "spec").applyInPandas(_coarse_targets, _TARGETS), "median-places")
    wanted = targets.select(
        F.col("is_all").alias("w_all"), F.col("spec").alias("w_spec"), F.col("b").alias("w_b")
    ).distinct()
    bucketed = values.withColumn("b", b)
    fine = (
        bucketed.join(wanted, (F.col("is_all") == F.col("w_all")) & F.col("spec").eqNullSafe(F.col("w_spec"))
                      & (F.col("b") == F.col("w_b")), "left_semi")
        .groupBy("is_all", "spec", "b", "day", "v").agg(F.sum("cnt").alias("cnt"))
    )
    fine_in = fine.select("is_all", "spec", "b", "day", "v", "cnt", F.lit(None).cast("int").alias("which"),
                          F.lit(None).cast("long").alias("r"), F.lit(0).alias("kind")).unionByName(
        targets.select("is_all", "spec", "b", "day", F.lit(None).cast("long").alias("v"),
                       F.lit(None).cast("long").alias("cnt"), "which", "r", F.lit(1).alias("kind"))
    )
    picked = fine_in.groupBy("is_all", "spec", "b").applyInPandas(_fine_values, _VALUES)
    return picked.groupBy("is_all", "spec", "day").agg(F.sum("v").alias("median_x2")).select(
        "is_all", "spec", "day", half_of().alias("median_cents")
    )


def cleaned_by_day(rows: DataFrame, medians: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """The cleaning chain on id-checked feed rows, day by day: the latest row per fingerprint, here as bytes, and ``batch_date``."""
    wanted = F.when(is_absent(rows), day_number(batch_day())).otherwise(-1 - F.pmod(F.hash("claim_id"), F.lit(10_000)))
    medians = medians.select(F.col("spec").alias("_spec"), F.col("day").alias("_day"), "median_cents")
    found = rows.withColumn("_wanted", wanted).join(
        medians, (F.col("_wanted") == F.col("_day")) & F.col("provider_specialty").eqNullSafe(F.col("_spec")), "left"
    )
    amount = F.when(is_absent(rows), F.col("median_cents") / F.lit(100.0)).otherwise(F.col("claim_amount"))
    df = cleaning.with_money(found.withColumn("claim_amount", amount).select(rows.columns))
    df = cleaning.drop_invalid_date_sequence(cleaning.drop_future_submissions(df, cfg))
    # Dealt by fingerprint alone, which also serves the steps that compare a fingerprint's days.
    df = merged_table.hash_as_bytes(cleaning.with_dedup_hash(df)).repartition("dedup_hash")
    latest = Window.partitionBy("dedup_hash", "batch_date").orderBy(F.col("src_seq").desc())
    df = df.withColumn("batch_date", batch_day()).withColumn("_rn", F.row_number().over(latest)).where("_rn = 1")
    # What depends on each row alone is added last, so that it needn't be shuffled.
    df = cleaning.add_features(cleaning.validate_icd10(cleaning.fill_denial_reason(df, cfg), cfg), cfg)
    return df.select(*CLEAN_COLUMNS, "batch_date")


def rebuild(raw: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """The table after merging every day in order, computed in one pass and without a store."""
    rows = _typed(raw)
    medians = stored(cumulative_medians(rows, amount_counts(rows)), "daily-medians")
    return merged_table.hash_as_text(merged_table.latest_per_hash(cleaned_by_day(rows, medians, cfg))).select(CLEAN_COLUMNS)


def merge_days(spark: SparkSession, store: Store, raw: DataFrame, received: dict[dt.date, int], cfg: ClaimsConfig = DEFAULT) -> None:
    """Merge the feed rows of some days, given with their number of rows, and commit them together."""
    days = sorted(received)
    start, end = dt.datetime.combine(days[0], dt.time()), dt.datetime.combine(days[-1] + dt.timedelta(1), dt.time())
    rows = _typed(raw.where((F.col("received_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("received_at") < F.lit(end).cast("timestamp_ntz")) & batch_day().isin(days)))
    folder = merged_table.new_folder(store.table)
    amount_counts(rows).write.parquet(f"{folder}/amounts")
    fresh = spark.read.schema(AMOUNTS).parquet(f"{folder}/amounts")
    known = merged_table.read_part(spark, store.table, "amounts", AMOUNTS)
    medians = stored(cumulative_medians(rows, known.unionByName(fresh)), "daily-medians")

    # A day's row is new to the table, replaces an earlier one, or comes too late.
    cleaned = cleaned_by_day(rows, medians, cfg)
    stored_rows = merged_table.hash_as_bytes(merged_table.read_part(spark, store.table, "rows", CLEAN_CLAIMS)).groupBy("dedup_hash").agg(F.max("src_seq").alias("_stored"))
    earlier = Window.partitionBy("dedup_hash").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest("_stored", F.max("src_seq").over(earlier))
    change = F.when(before.isNull(), "insert").when(F.col("src_seq") > before, "update")
    merged = cleaned.join(stored_rows, "dedup_hash", "left").withColumn("change", change).where("change is not null")
    merged_table.write_rows(merged_table.hash_as_text(merged.drop("_stored")), folder)

    written = spark.read.parquet(f"{folder}/rows").groupBy("batch_date", "change").count().collect()
    changes = {(r["batch_date"], r["change"]): r["count"] for r in written}
    size = batch_log(spark, store).agg(F.coalesce(F.sum("rows_inserted"), F.lit(0))).first()[0]
    log = []
    for day in days:
        inserted = changes.get((day, "insert"), 0)
        size += inserted
        log.append((day, received[day], inserted, changes.get((day, "update"), 0), size))
    merged_table.commit(spark, store.table, folder, log)


def write_audit_rows(spark: SparkSession, store: Store) -> None:
    """Append the audit rows of merged days that have none yet, in one file."""
    audit = merged_table.ensure_table(spark, store.audit, AUDIT_LOG)
    log_id = F.concat(F.lit("merge-"), F.col("batch_date").cast("string"))
    rows = batch_log(spark, store).select(
        log_id.alias("log_id"), F.lit("MERGE").alias("operation"), F.lit("claims_clean").alias("table_name"),
        (F.col("rows_inserted") + F.col("rows_updated")).alias("record_count"), F.lit("SUCCESS").alias("status"),
        F.format_string("Merged %d received rows", "rows_received").alias("message"), F.current_timestamp().alias("executed_at"),
    )
    # One row per day, so one file holds them; being renamed into place at once, it appears whole or not at all.
    stored(rows.join(audit, "log_id", "left_anti"), "audit-rows").coalesce(1).write.mode("append").parquet(store.audit)


def compact(spark: SparkSession, store: Store) -> None:
    """Write the present rows and amounts as the table's new base."""
    folder = merged_table.new_folder(store.table)
    merged_table.write_rows(read_clean(spark, store), folder)
    amounts = merged_table.read_part(spark, store.table, "amounts", AMOUNTS)
    amounts.groupBy("provider_specialty", "v").agg(F.max("batch").alias("batch"), F.sum("cnt").alias("cnt")).select(AMOUNTS.names).write.parquet(f"{folder}/amounts")
    merged_table.commit(spark, store.table, folder, is_base=True)


def catch_up(spark: SparkSession, store: Store, raw: DataFrame, through: dt.date | None = None, cfg: ClaimsConfig = DEFAULT) -> list[dt.date]:
    """Merge every day of ``raw`` (up to ``through``) that the log lacks; returns these days.

    Days are expected to arrive in order: one that turns up late is merged too, with the medians known by its own date.
    """
    write_audit_rows(spark, store)
    days = raw.groupBy(batch_day().alias("batch_date")).agg(F.count(F.lit(1)).alias("n"))
    if through is not None:
        days = days.where(F.col("batch_date") <= F.lit(through))
    waiting = {r["batch_date"]: r["n"] for r in days.join(batch_log(spark, store), "batch_date", "left_anti").collect()}
    if waiting:
        merge_days(spark, store, raw, waiting, cfg)
        write_audit_rows(spark, store)
    if merged_table.is_compaction_due(spark, store.table):
        compact(spark, store)
    return sorted(waiting)


def _merged_in_two_runs(spark: SparkSession, folder: str) -> Store:
    """Merge the folder's feed up to its middle day, then start again and merge the rest."""
    raw = read_feed_parquet(spark, f"{folder}/claim_records.parquet")
    store = Store(scratch_path(spark, "incremental"))
    middle = raw.agg(F.expr("percentile_approx(received_at, 0.5)").cast("date")).first()[0]
    catch_up(spark, store, raw, through=middle)
    catch_up(spark, store, raw)
    return store


def claims_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the clean table over the folder's feed; returns its rows after the last day."""
    return read_clean(spark, _merged_in_two_runs(spark, folder))


def incremental_batch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the clean table over the folder's feed; returns the log of each day beside its audit row."""
    store = _merged_in_two_runs(spark, folder)
    audit = spark.read.schema(AUDIT_LOG).parquet(store.audit).groupBy(F.to_date(F.substring_index("log_id", "merge-", -1)).alias("batch_date")).agg(
        F.count(F.lit(1)).alias("audit_rows"), F.max("record_count").alias("audit_record_count"), F.max("status").alias("audit_status")
    )
    return batch_log(spark, store).join(audit, "batch_date", "left").select(
        "batch_date", "rows_received", "rows_inserted", "rows_updated", "table_rows",
        F.coalesce("audit_rows", F.lit(0)).cast("long").alias("audit_rows"), "audit_record_count", "audit_status",
    )
