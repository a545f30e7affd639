"""Source-level jobs: what was extracted from each claim source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.sources.claims import extraction_summaries, read_feed_parquet


def claims_extract_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns delivered by the folder's claim feed, before any cleaning."""
    feed = read_feed_parquet(spark, f"{folder}/claim_records.parquet")
    return extraction_summaries({"claim_records": feed})
