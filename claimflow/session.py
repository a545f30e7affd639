"""Session-level helpers: where shared scratch and output tables live."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate and output tables below it so that every executor
    sees them and a lost executor never takes a result with it. Only a local
    session without the setting gets a fresh private folder.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="claimflow-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable shared target."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, "etl", "claims_clean")``."""
    return "/".join([shared_dir(spark), "claimflow", *parts])


def deployment_path(spark: SparkSession, job: str, folder: str) -> str:
    """Where ``job`` keeps its outputs for one folder of tables; the same in every run, so that reruns replace them."""
    return work_path(spark, job, hashlib.sha1(folder.encode()).hexdigest()[:12])


def new_run_id() -> str:
    return uuid.uuid4().hex


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run's scratch data."""
    return work_path(spark, "scratch", f"{name}-{new_run_id()}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    Like a checkpoint it cuts the lineage, but it computes ``df`` only once, and its size is known to later joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")
