"""How many claims were undecided at the end of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.config import DEFAULT, ClaimsConfig
from claimflow.functions.numeric import ratio

EPOCH = "DATE '1970-01-01'"
MEASURES = ("_claims", "_amount", "_stuck", "_days")


def pending_backlog_trend(clean: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Open claims, their money and their age at each month end before the reporting date, per claim type.

    A claim is open from its submission until its decision; without a decision only a Pending claim stays open. It isn't
    copied to every month: it adds itself in the month of its submission and takes itself off in that of its decision, and
    running sums over the months of a type give each month end. Its age needs no more than the sum of submission days. A
    claim submitted late in a month becomes stuck only by the end of the next.
    """
    opened = F.last_day("submission_date")
    closed = F.coalesce(F.last_day("decision_date"), F.lit("9999-12-31").cast("date"))
    stuck_from = F.when(F.datediff(opened, F.col("submission_date")) > cfg.stuck_pending_days, opened).otherwise(F.last_day(F.date_add(opened, 1)))
    day = F.datediff("submission_date", F.expr(EPOCH)).cast("long")
    nothing = F.lit(None).cast("decimal(12,2)")

    def event(at, sign: int):
        return F.struct(at.alias("month_end"), F.lit(sign).alias("_claims"), (F.col("claim_amount") * sign).alias("_amount"), F.lit(0).alias("_stuck"), (day * sign).alias("_days"))

    def stuck(at, sign: int):
        return F.struct(at.alias("month_end"), F.lit(0).alias("_claims"), nothing.alias("_amount"), F.lit(sign).alias("_stuck"), F.lit(0).cast("long").alias("_days"))

    awaited = F.col("decision_date").isNotNull() | (F.col("status") == "Pending")
    open_claims = clean.where(F.col("submission_date").isNotNull() & awaited & (closed > opened))
    events = F.array(event(opened, 1), event(closed, -1), stuck(F.least(stuck_from, closed), 1), stuck(closed, -1))
    changes = open_claims.select("claim_type", F.inline(events)).where(F.col("month_end") < F.lit(cfg.as_of))
    months = changes.groupBy("claim_type", "month_end").agg(*(F.sum(m).alias(m) for m in MEASURES))

    so_far = Window.partitionBy("claim_type").orderBy("month_end")
    following = F.coalesce(F.lead("month_end").over(so_far), F.last_day(F.lit(cfg.as_of)))
    running = months.select("claim_type", "month_end", following.alias("_next"), *(F.sum(m).over(so_far).alias(m) for m in MEASURES)).where("_claims > 0")
    every = F.explode(F.sequence(F.trunc("month_end", "month"), F.date_sub(F.trunc("_next", "month"), 1), F.expr("interval 1 month")))
    filled = running.withColumn("_month", every).withColumn("month_end", F.last_day("_month")).where(F.col("month_end") < F.lit(cfg.as_of))
    age = F.datediff("month_end", F.expr(EPOCH)) * F.col("_claims") - F.col("_days")
    return filled.select(
        "month_end", "claim_type", F.col("_claims").alias("open_claims"), F.coalesce(F.col("_amount").cast("double"), F.lit(0.0)).alias("open_amount"),
        F.col("_stuck").alias("stuck_claims"), ratio(age, "_claims", 1).alias("avg_open_days"),
    )
