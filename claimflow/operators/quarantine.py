"""Feed rows that the cleaning chain drops, each with the reason and the record that was kept in its place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.config import DEFAULT, ClaimsConfig
from claimflow.operators.cleaning import RAW_COLUMNS, STEPS, judged_feed

#: Copies of one record that are written out by one task.
COPIES = 10_000


def quarantined_claims(raw: DataFrame, cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """One row per dropped feed row, as delivered, with ``reject_step`` and ``kept_src_seq``.

    Together with the clean claims these are all feed rows. ``kept_src_seq`` names the clean claim with the same
    fingerprint if the row is a duplicate. Of a record delivered n times and kept, n - 1 copies are returned.

    Fingerprints are reduced to the record they keep before they meet the rows again, and a record delivered very often is
    reduced to one row and a number, so no task holds all rows of one fingerprint.
    """
    judged = judged_feed(raw, cfg)
    early = judged.where("reject_step is not null").drop("dedup_hash").withColumn("kept_src_seq", F.lit(None).cast("long"))
    rest = judged.where("reject_step is null")
    deliveries = rest.groupBy("dedup_hash", "src_seq").agg(F.count("*").alias("_copies"))
    kept = deliveries.groupBy("dedup_hash").agg(F.max("src_seq").alias("kept_src_seq"), F.max_by("_copies", "src_seq").alias("_copies"))
    met = rest.join(kept, "dedup_hash").withColumn("reject_step", F.lit(STEPS[3]))
    replaced = met.where("src_seq < kept_src_seq")

    repeated = met.where("src_seq = kept_src_seq and _copies > 1").groupBy("dedup_hash", "kept_src_seq", "_copies")
    repeated = repeated.agg(F.any_value(F.struct(*RAW_COLUMNS)).alias("_row"))
    parts = F.explode(F.sequence(F.lit(1), F.col("_copies") - 1, F.lit(COPIES).cast("long")))
    parts = repeated.withColumn("_from", parts).hint("rebalance")
    copies = parts.withColumn("_copy", F.explode(F.sequence("_from", F.least(F.col("_from") + COPIES, F.col("_copies")) - 1)))
    copies = copies.select("_row.*", F.lit(STEPS[3]).alias("reject_step"), "kept_src_seq")
    return early.unionByName(replaced.select(early.columns)).unionByName(copies)
