"""All headline measures at every level of detail, small enough for a BI tool to load whole."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import compress, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.numeric import cents, pct, ratio

DIMENSIONS = ("year_month", "claim_type", "payer_id", "diagnosis_category")
STATUSES = {"approved_claims": "Approved", "denied_claims": "Denied", "pending_claims": "Pending"}


#: Orders of the dimensions in which each subset of them comes first once.
ORDERS = tuple(tuple(DIMENSIONS[k] for k in order) for order in ((0, 1, 2, 3), (1, 2, 3, 0), (2, 3, 0, 1), (3, 0, 1, 2), (0, 2, 1, 3), (1, 3, 0, 2)))


def _level(used: Iterable[str]) -> str:
    return ",".join(c for c in DIMENSIONS if c in used)


def _patients_per_cell(clean: DataFrame) -> DataFrame:
    """Per combination of values and level, the patients that this combination is the first to bring to its group there.

    Their sum over a group's combinations is its number of different patients, so no patient is repeated per level. All is
    found in the patient's own task, where the subsets that begin one order of the dimensions share a sort.
    """
    pairs = clean.select(*DIMENSIONS, "patient_id").repartition("patient_id").distinct()
    first: dict[str, Column] = {}
    for order in ORDERS:
        for n in range(len(order) + 1):
            window = Window.partitionBy("patient_id", *order[:n]).orderBy(*order[n:] or order)
            first.setdefault(_level(order[:n]), F.row_number().over(window) == 1)
    marked = pairs.select(*DIMENSIONS, *(F.when(F.col("patient_id").isNotNull(), is_first).alias(f"_first_{name}") for name, is_first in first.items()))
    return marked.groupBy(*DIMENSIONS).agg(F.create_map(*(x for name in first for x in (F.lit(name), F.count_if(F.col(f"`_first_{name}`"))))).alias("_patients"))


def _at_every_level(df: DataFrame) -> DataFrame:
    """Each row once per subset of ``DIMENSIONS``, named in ``grouped_by``; the others are null."""
    levels = []
    for used in product((True, False), repeat=len(DIMENSIONS)):
        values = [(F.col(c) if u else F.lit(None).cast("string")).alias(c) for c, u in zip(DIMENSIONS, used)]
        levels.append(F.struct(F.lit(",".join(compress(DIMENSIONS, used))).alias("grouped_by"), *values))
    rest = [c for c in df.columns if c not in DIMENSIONS]
    return df.select(*rest, F.inline(F.array(*levels)))


def claims_cube(clean: DataFrame) -> DataFrame:
    """One row per subset of the dimensions and combination of values that occurs; no claims give no rows.

    Claims are first summed per combination and turnaround day, and only these sums, whose number doesn't grow with the
    claims, are repeated per level. They also give exact medians. Different patients are counted per combination too.
    """
    keys = ["grouped_by", *DIMENSIONS]
    measures = {"total_claims": F.count("*"), "_billed": F.sum(cents("claim_amount").cast("decimal(28,0)")), "_paid": F.sum(cents("approved_amount").cast("decimal(28,0)"))}
    measures |= {name: F.count_if(F.coalesce(F.col("status") == value, F.lit(False))) for name, value in STATUSES.items()}
    measures |= {"_late": F.sum("sla_breach"), "_timed": F.count("sla_breach")}
    cells = clean.groupBy(*DIMENSIONS, "processing_days").agg(*(m.alias(name) for name, m in measures.items()))
    median = F.percentile("processing_days", 0.5, F.col("total_claims")).alias("median_tat_days")
    sums = _at_every_level(cells).groupBy(keys).agg(median, *(F.sum(name).alias(f"_sum{name}") for name in measures))
    sums = sums.withColumnsRenamed({f"_sum{name}": name for name in measures})

    own = F.col("_patients")[F.col("grouped_by")]
    patients = _at_every_level(_patients_per_cell(clean)).groupBy(keys).agg(F.sum(own).alias("unique_patients"))
    patients = patients.withColumnsRenamed({c: f"_{c}" for c in keys})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    billed, paid = (F.coalesce(F.col(c), F.lit(0).cast("decimal(38,0)")) for c in ("_billed", "_paid"))
    return sums.join(patients, same).select(
        *keys, "total_claims", *STATUSES, ratio(billed, F.lit(1), 2, scale=2).alias("total_billed"), ratio(paid, F.lit(1), 2, scale=2).alias("total_approved"),
        pct("approved_claims", "total_claims").alias("approval_rate_pct"), pct(paid, billed).alias("collection_ratio_pct"),
        pct(F.col("_timed") - F.col("_late"), "_timed").alias("sla_compliance_pct"), "median_tat_days", "unique_patients",
    )
