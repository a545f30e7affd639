"""Turns raw documents into token ids fit for training.

Each stage reads what the one before it kept: toxic documents go, one document of each near-duplicate group stays,
passages of benchmark items and secrets are cut out, and what remains is encoded. ``run`` writes every stage as Parquet
below the session's shared folder, so a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.llm import decontaminate, pieces, secrets, simhash, toxicity
from claimflow.llm.texts import read_table
from claimflow.session import scratch_path

#: Documents with this toxicity or more are rejected.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = toxicity.fit_documents(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, output="_toxicity").where(f"_toxicity < {TOXIC}").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.redact(docs, secrets.train(secrets.labelled_samples(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pieces.encoded(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of each near-duplicate group", drop_near_duplicates),
    ("remove benchmark passages", remove_benchmark),
    ("redact secrets", redact_secrets),
    ("encode as pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents`` and returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
