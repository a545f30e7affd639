"""What open claims still hold back: how long claims wait, and how much will be approved in the end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.config import DEFAULT, ClaimsConfig


def waiting_time_curve(clean: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Share of claims still undecided after each number of days, per claim type (a Kaplan-Meier curve).

    Open claims count as waiting for as long as they have waited by the reporting date, so slow decisions aren't hidden.
    Claims without a submission date, with negative waits, or closed without a decision are left out. Claims are counted per
    type and day first; the curve is worked out on these counts.
    """
    as_of = F.lit(cfg.as_of)
    done = F.coalesce(F.col("decision_date") <= as_of, F.lit(False))
    open_ = (F.col("decision_date") > as_of) | (F.col("decision_date").isNull() & (F.col("status") == "Pending"))
    days = F.when(done, F.col("processing_days")).when(open_, F.datediff(as_of, "submission_date"))
    counts = clean.select("claim_type", days.alias("waited_days"), done.alias("_done")).where("waited_days >= 0")
    counts = counts.groupBy("claim_type", "waited_days").agg(F.count("*").alias("_all"), F.count_if("_done").alias("decided"))
    by_day = Window.partitionBy("claim_type").orderBy("waited_days")
    left = counts.withColumn("at_risk", F.sum("_all").over(by_day.rowsBetween(0, Window.unboundedFollowing))).where("decided > 0")
    share = F.product(1 - F.col("decided") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return left.select("claim_type", "waited_days", "at_risk", "decided", share.alias("share_waiting"))


def _months_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def approved_amount_forecast(clean: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Approved money per payer and service month so far, and what it will grow to (a chain-ladder forecast).

    How much a payer's months grew from one age to the next, over all months old enough to tell, gives a factor per age; young
    months are multiplied by the factors of the ages ahead of them. Months after the last full one before the reporting date
    don't count. Money is summed per payer, month and age first. A month's money joins the base of the factors at its own age
    and leaves it at the month's, so running sums replace a table of all months by all ages.
    """
    end = F.date_sub(F.trunc(F.lit(cfg.as_of), "month"), 1)
    approved = clean.where((F.col("status") == "Approved") & F.col("approved_amount").isNotNull() & (F.col("service_date") <= end) & (F.col("decision_date") <= end))
    age = F.greatest(_months_between("decision_date", "service_date"), F.lit(0))
    money = approved.groupBy("payer_id", F.trunc("service_date", "month").alias("service_month"), age.alias("_age")).agg(F.sum("approved_amount").alias("_money"))
    money = money.withColumn("age_months", _months_between(end, "service_month"))

    nothing = F.col("_money") * 0
    joins = F.struct(F.col("_age").alias("age_months"), F.col("_money").alias("_grown"), F.col("_money").alias("_base"))
    leaves = F.struct("age_months", nothing.alias("_grown"), (nothing - F.col("_money")).alias("_base"))
    ages = money.select("payer_id", F.inline(F.array(joins, leaves))).groupBy("payer_id", "age_months").agg(F.sum("_grown").alias("_grown"), F.sum("_base").alias("_base"))
    by_age = Window.partitionBy("payer_id").orderBy("age_months")
    base = F.sum("_base").over(by_age.rowsBetween(Window.unboundedPreceding, -1))
    factor = F.when(F.col("_before") != 0, (F.col("_before") + F.col("_grown")).cast("double") / F.col("_before").cast("double")).otherwise(1.0)
    ahead = F.coalesce(F.product("_factor").over(by_age.rowsBetween(1, Window.unboundedFollowing)), F.lit(1.0))
    growth = ages.withColumn("_before", base).withColumn("_factor", factor).select(F.col("payer_id").alias("_payer"), F.col("age_months").alias("_at"), ahead.alias("_growth"))

    months = money.groupBy("payer_id", "service_month", "age_months").agg(F.sum("_money").cast("double").alias("approved_to_date"))
    found = months.join(growth, F.col("payer_id").eqNullSafe(F.col("_payer")) & (F.col("age_months") == F.col("_at")))
    return found.select("payer_id", "service_month", "age_months", "approved_to_date", (F.col("approved_to_date") * F.col("_growth")).alias("forecast_total"))
