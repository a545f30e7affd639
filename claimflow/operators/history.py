"""Every state a claim has been in, from the deliveries of the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.ranking import range_sorted

STATE = ("status", "decision_date", "approved_amount", "denial_reason")


def claim_status_history(raw: DataFrame) -> DataFrame:
    """One row per claim and state in delivery order, with the time it held and the number of its deliveries.

    A delivery opens a new version if any of ``STATE`` differs from the delivery before it. Rows without a claim id are left
    out, copies of a record count once, and a NaN amount is null.

    Deliveries are sorted by claim over all tasks, so a claim delivered very often is dealt to several of them. What a task
    must know of the others (its neighbours' claims, how many versions came before) is one row per task.
    """
    amount = F.when(~F.isnan("approved_amount"), F.col("approved_amount")).alias("approved_amount")
    columns = [amount if c == "approved_amount" else F.col(c) for c in ("claim_id", *STATE, "received_at", "src_seq")]
    deliveries = raw.where("claim_id is not null").select(columns).dropDuplicates(["src_seq"])
    rows = range_sorted(deliveries, [F.col("claim_id"), F.col("src_seq")])
    inside, parts = Window.partitionBy("_part").orderBy("_local"), Window.orderBy("_part")
    earlier, later = parts.rowsBetween(Window.unboundedPreceding, -1), parts.rowsBetween(1, Window.unboundedFollowing)

    known = F.struct("claim_id", *STATE)
    last = rows.groupBy("_part").agg(F.max_by(known, "_local").alias("_last"), F.count("*").alias("_rows"))
    last = last.select("_part", F.lag("_last").over(parts).alias("_last"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    rows = rows.withColumn("_before", F.lag(known).over(inside)).join(F.broadcast(last), "_part")
    rows = rows.withColumn("_before", F.coalesce("_before", "_last")).withColumn("_at", F.col("_offset") + F.col("_local"))
    first = ~F.col("claim_id").eqNullSafe(F.col("_before.claim_id"))
    changed = first
    for name in STATE:
        changed = changed | ~F.col(name).eqNullSafe(F.col(f"_before.{name}"))
    opening = rows.withColumn("_first", first).where(changed)

    opening = opening.withColumn("_number", F.row_number().over(inside))
    opening = opening.withColumn("_start", F.max(F.when(F.col("_first"), F.col("_number"))).over(inside))
    head = F.struct("claim_id", "received_at", "_at")
    edges = opening.groupBy("_part").agg(F.count("*").alias("_n"), F.max("_start").alias("_last_start"), F.min_by(head, "_local").alias("_head"))
    edges = edges.withColumn("_versions", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        "_part", "_versions", F.max(F.col("_versions") + F.col("_last_start")).over(earlier).alias("_open_start"), F.first("_head").over(later).alias("_next_head")
    )
    total = rows.agg(F.max("_at") + 1).scalar()
    found = opening.withColumn("_next", F.lead(head).over(inside)).join(F.broadcast(edges), "_part").withColumn("_next", F.coalesce("_next", "_next_head"))
    number, start = F.col("_versions") + F.col("_number"), F.coalesce(F.col("_versions") + F.col("_start"), F.col("_open_start"))
    valid_to = F.when(F.col("_next.claim_id") == F.col("claim_id"), F.col("_next.received_at"))
    goes_on = F.coalesce(F.col("_next.claim_id") == F.col("claim_id"), F.lit(False))
    return found.select(
        "claim_id", (number - start + 1).cast("int").alias("version"), *STATE, F.col("received_at").alias("valid_from"), valid_to.alias("valid_to"),
        F.when(goes_on, 0).otherwise(1).alias("is_current"), (F.coalesce(F.col("_next._at"), total) - F.col("_at")).alias("deliveries"),
    )
