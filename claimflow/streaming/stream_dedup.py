"""The claim feed as a Structured Streaming source, deduplicated into a table.

Each micro-batch of newly arrived feed files is reduced to its latest record
per duplicate fingerprint and added to the kept-rows table, where readers see
the record with the greatest ``src_seq``. A micro-batch replayed after a
restart (``foreachBatch`` is at-least-once) therefore changes nothing, and the
stream's checkpoint makes a restart resume where it stopped. No record is ever
dropped for arriving late: there is no watermark, because the table itself -
not the streaming state store - holds what has been seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimflow.operators.cleaning import conform_feed, with_dedup_hash
from claimflow.schemas import RAW_CLAIMS
from claimflow.streaming import merged_table

KEPT_CLAIMS = T.StructType([*RAW_CLAIMS.fields, T.StructField("dedup_hash", T.StringType())])
KEPT_COLUMNS = KEPT_CLAIMS.names


def merge_latest(spark: SparkSession, updates: DataFrame, table: str) -> None:
    """Add feed records with their fingerprints to the kept rows; the greater ``src_seq`` wins."""
    merged_table.append(spark, table, updates.select(KEPT_COLUMNS))
    if merged_table.is_compaction_due(spark, table):
        merged_table.compact(spark, table, KEPT_CLAIMS)


def read_kept(spark: SparkSession, table: str) -> DataFrame:
    return merged_table.read(spark, table, KEPT_CLAIMS)


def start(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1,
          available_now: bool = True):
    """Start the deduplicating stream from Parquet feed files in ``source``.

    ``available_now`` processes everything present and stops (a scheduled
    catch-up run); otherwise the query keeps running and picks up new files.
    """
    stream = (
        spark.readStream.schema(RAW_CLAIMS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    keyed = with_dedup_hash(conform_feed(stream))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, batch, table)

    writer = keyed.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Process every feed file present, then return the kept rows."""
    query = start(spark, source, table, checkpoint, files_per_batch, available_now=True)
    query.awaitTermination()
    return read_kept(spark, table)
