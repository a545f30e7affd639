"""A table with the latest record of each duplicate fingerprint, that takes in batches without rewriting what it holds.

Each batch is written to a folder of its own, which never changes afterwards. A commit is one row in one file that names
such a folder; Spark makes the file visible by a single rename, so a batch is in the table whole or not at all, and a
folder left by a stopped job is never read. Readers keep the record with the greatest ``src_seq`` of each fingerprint, so
a batch that arrives twice changes nothing. Once many folders have added up, compaction writes their latest records as a
new base. One job at a time should write to a table; folders that a base has replaced stay until the storage's own rules
remove them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.session import new_run_id

#: What one commit says about the days it covers; tables that aren't kept by day leave the list empty.
BATCH = T.StructType([
    T.StructField("batch_date", T.DateType()), T.StructField("rows_received", T.LongType()),
    T.StructField("rows_inserted", T.LongType()), T.StructField("rows_updated", T.LongType()),
    T.StructField("table_rows", T.LongType()),
])
COMMIT = T.StructType([
    T.StructField("number", T.LongType()), T.StructField("folder", T.StringType()), T.StructField("is_base", T.BooleanType()),
    T.StructField("batches", T.ArrayType(BATCH)), T.StructField("committed_at", T.TimestampType()),
])
#: Folders that readers merge before compaction is due.
MOST_FOLDERS = 16


def latest_per_hash(df: DataFrame) -> DataFrame:
    """Latest record (greatest ``src_seq``) per fingerprint; copies share a ``src_seq``. Records are sorted in their fingerprint's task only."""
    w = Window.partitionBy("dedup_hash").orderBy(F.col("src_seq").desc())
    return df.repartition("dedup_hash").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def hash_as_bytes(df: DataFrame) -> DataFrame:
    """``df`` with its fingerprints as bytes, which take half the room of their hex text in a shuffle."""
    return df.withColumn("dedup_hash", F.unhex("dedup_hash"))


def hash_as_text(df: DataFrame) -> DataFrame:
    return df.withColumn("dedup_hash", F.lower(F.hex("dedup_hash")))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path`` read with ``schema``; created empty when it does not exist yet.

    The empty write uses mode ``ignore``, which leaves an existing table
    untouched, so no existence check (and no failing read) is needed.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def commits(spark: SparkSession, table: str) -> DataFrame:
    return ensure_table(spark, f"{table}/commits", COMMIT)


def new_folder(table: str) -> str:
    return f"{table}/data/{new_run_id()}"


def write_rows(df: DataFrame, folder: str) -> None:
    df.write.option("compression", "zstd").parquet(f"{folder}/rows")


def live_folders(spark: SparkSession, table: str) -> list[str]:
    """The latest base and the batches since; compaction keeps this list short."""
    log = commits(spark, table)
    base = log.agg(F.coalesce(F.max(F.when(F.col("is_base"), F.col("number"))), F.lit(0))).first()[0]
    return [r["folder"] for r in log.where(F.col("number") >= base).orderBy("number").select("folder").collect()]


def commit(spark: SparkSession, table: str, folder: str, batches: list[tuple] = (), is_base: bool = False) -> None:
    """Make a written folder part of the table."""
    number = (commits(spark, table).agg(F.max("number")).first()[0] or 0) + 1
    row = (number, folder, is_base, list(batches), dt.datetime.now().replace(microsecond=0))
    spark.createDataFrame([row], COMMIT).coalesce(1).write.mode("append").parquet(f"{table}/commits")


def read_part(spark: SparkSession, table: str, part: str, schema: T.StructType) -> DataFrame:
    """All rows of one part of the live folders, before merging."""
    folders = live_folders(spark, table)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{folder}/{part}" for folder in folders))


def read(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table's rows: the latest record of each fingerprint."""
    return hash_as_text(latest_per_hash(hash_as_bytes(read_part(spark, table, "rows", schema))))


def append(spark: SparkSession, table: str, updates: DataFrame) -> None:
    """Merge ``updates`` into the table; only they are written."""
    folder = new_folder(table)
    write_rows(hash_as_text(latest_per_hash(hash_as_bytes(updates))), folder)
    commit(spark, table, folder)


def is_compaction_due(spark: SparkSession, table: str) -> bool:
    return len(live_folders(spark, table)) > MOST_FOLDERS


def compact(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Write the table's present rows as its new base."""
    folder = new_folder(table)
    write_rows(read(spark, table, schema), folder)
    commit(spark, table, folder, is_base=True)
