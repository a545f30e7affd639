"""How likely claims are to be denied, learnt from decided ones."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.session import scratch_path, stored

#: Known when a claim is submitted.
FEATURES = ("claim_type", "payer_id", "provider_id", "diagnosis_category", "claim_risk_tier")
#: Places for the values of all features; a model's size, however many providers there are. Values in one place share a weight.
PLACES = 1 << 18
#: Claims by which each value's own denial rate is drawn towards the overall one, so rare values say little.
CAUTION = 10.0


def _fit(cells: DataFrame) -> LogisticRegressionModel:
    """A model of the counted claims in ``cells``, and of one denied and one other claim without known values.

    It is saved and loaded, which leaves its training summary behind: that holds the session, which can't be sent to tasks once
    the session has observed a write.
    """
    values = ", ".join(f"'' as {c}" for c in FEATURES)
    some = cells.sparkSession.sql(f"select {values}, stack(2, 0.0d, 1.0d) as label").withColumn("n", F.lit(1).cast("long"))
    counted = cells.select(*FEATURES, "label", "n").unionByName(some)
    total = counted.agg(F.sum("n")).first()[0]
    machine = LogisticRegression(weightCol="n", regParam=CAUTION / total, standardization=False, maxIter=100, tol=1e-6)
    path = scratch_path(cells.sparkSession, "denial-model")
    machine.fit(_hashed(counted)).save(path)
    return LogisticRegressionModel.load(path)


def _hashed(df: DataFrame) -> DataFrame:
    return FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=PLACES).transform(df)


def denial_risk_scores(clean: DataFrame) -> DataFrame:
    """The chance of denial of each decided or pending claim.

    Claims are dealt to two halves by their fingerprint, and each half is scored by the model of the other, so no claim is
    judged by what its own decision taught. A missing value is a value of its own. The models learn from the number of claims
    per combination of values. Without decided claims every chance is 0.5.
    """
    known = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("-")).alias(c) for c in FEATURES]
    half = F.pmod(F.xxhash64("dedup_hash"), F.lit(2)).alias("_half")
    claims = stored(clean.where(F.col("status").isin("Approved", "Denied", "Pending")).select("src_seq", "claim_id", "status", *known, half), "judged-claims")
    decided = claims.where("status != 'Pending'").groupBy("_half", *FEATURES, (F.col("status") == "Denied").cast("double").alias("label"))
    cells = stored(decided.agg(F.count("*").alias("n")), "decided-claims")
    scored = [_fit(cells.where(f"_half = {1 - k}")).transform(_hashed(claims.where(f"_half = {k}"))) for k in (0, 1)]
    chance = vector_to_array("probability")[1].alias("denial_probability")
    return scored[0].unionByName(scored[1]).select("src_seq", "claim_id", "status", chance)
