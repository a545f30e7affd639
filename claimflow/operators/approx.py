"""Approximate variants for groups too large for exact medians or distinct counts.

They use Spark's mergeable sketches: ``percentile_approx`` (a Greenwald-Khanna
summary, rank error at most ``1 / accuracy`` of the group size) and
``approx_count_distinct`` (HyperLogLog++). Both aggregate partially on every
executor, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.numeric import MONEY
from claimflow.session import stored

# Rank error bound of percentile_approx is 1/accuracy of the group size.
ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
RSD = 0.01


def approx_tat_percentiles(clean: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    q = F.percentile_approx(F.col("processing_days"), [0.5, 0.9], accuracy)
    agg = clean.where(F.col("processing_days").isNotNull()).groupBy("claim_type", "status").agg(
        F.count(F.lit(1)).alias("claim_count"), q.alias("_q")
    )
    return agg.select(
        "claim_type", "status", "claim_count",
        F.col("_q")[0].cast("int").alias("median_tat_days"),
        F.col("_q")[1].cast("int").alias("p90_tat_days"),
    )


def approx_unique_counts(clean: DataFrame, rsd: float = RSD) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.approx_count_distinct("patient_id", rsd).alias("unique_patients"),
        F.approx_count_distinct("provider_id", rsd).alias("unique_providers"),
        F.approx_count_distinct("payer_id", rsd).alias("unique_payers"),
    )


def approx_specialty_medians(df: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median amount in cents per specialty, plus the overall one under a null specialty."""
    cents = (F.col("claim_amount").try_cast(MONEY) * 100).cast("long")
    amounts = df.select("provider_specialty", cents.alias("c")).where(F.col("c").isNotNull())
    per = amounts.where(F.col("provider_specialty").isNotNull()).groupBy("provider_specialty").agg(
        F.percentile_approx("c", 0.5, accuracy).alias("median_cents")
    )
    overall = amounts.agg(F.percentile_approx("c", 0.5, accuracy).alias("median_cents")).select(
        F.lit(None).cast("string").alias("provider_specialty"), "median_cents"
    )
    return per.unionByName(overall).where(F.col("median_cents").isNotNull())


def approx_impute_claim_amount(df: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Impute missing amounts from approximate specialty medians (values that occur in the data).

    The medians are stored first: Spark then knows that they are few and needn't shuffle the claims to join them.
    """
    from claimflow.operators.cleaning import impute_claim_amount

    return impute_claim_amount(df, stored(approx_specialty_medians(df, accuracy), "approximate-medians"))
