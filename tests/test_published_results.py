"""Published views, ordered results and report files, read back from what the jobs wrote."""

from __future__ import annotations

import csv
import random
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimflow.operators import analytics, cleaning, reports
from claimflow.operators.ranking import running_totals
from claimflow.plans import catalog, jobs, sql_reports
from claimflow.sources import sinks
from rows import claim, feed


def test_running_totals_over_many_partitions(spark):
    rng = random.Random(1)
    rows = [(k, rng.choice([None, rng.randrange(-5, 50)])) for k in range(2000)]
    df = spark.createDataFrame(rows, "k int, v long").repartition(5)
    found = running_totals(df, [F.col("k")], {"total": "v"}, partitions=13).orderBy("k").collect()
    sums = list(accumulate(v or 0 for _, v in rows))
    seen = next(k for k, v in rows if v is not None)
    assert [r["total"] for r in found] == [None] * seen + sums[seen:]
    assert running_totals(df.where("k < 0"), [F.col("k")], {"total": "v"}).count() == 0


def test_denial_reports_with_very_many_reasons(spark):
    n = 100_000
    reason = F.format_string("reason %06d", F.col("id") % n)
    clean = spark.range(n + 1).select(
        F.lit("Denied").alias("status"), reason.alias("denial_reason"), F.lit(2).cast("decimal(12,2)").alias("claim_amount"))
    impact = analytics.denial_impact(clean)
    assert impact.agg(F.count("*"), F.max("cumulative_denied_amount")).first()[:] == (n, 2.0 * (n + 1))
    first = impact.orderBy("cumulative_denied_amount").limit(2).collect()
    assert [(r["denial_reason"], r["cumulative_denied_amount"]) for r in first] == [("reason 000000", 4.0), ("reason 000001", 6.0)]
    assert reports.denial_analysis(clean).agg(F.max("cumulative_pct")).first()[0] == 0.0  # each share rounds to nothing


def test_results_are_published_and_keep_their_order(spark, data_dir):
    folder = str(data_dir / "odd")
    counts = {r["name"]: (r["kind"], r["row_count"]) for r in sql_reports.sql_analytics_run(spark, folder).collect()}
    assert len(counts) == 18
    kpis = spark.sql("SELECT * FROM vw_executive_kpis").collect()
    assert kpis == catalog.executive_kpis(spark, folder).collect()
    assert spark.sql("SELECT count(*) FROM claims JOIN providers USING (provider_id)").first()[0] > 0
    root = sql_reports.deployment_path(spark, "sql_analytics", folder)

    def stored(name):
        rows = sinks.read_in_order(spark, f"{root}/results/{name}").collect()
        assert counts[name] == ("result", len(rows))
        return rows

    def key(value, descending=False):
        return (value is None, 0 if value is None else -value if descending else value)

    stuck = [(-r["days_pending"], -r["error_count"]) for r in stored("stuck_pending_claims")]
    assert stuck == sorted(stuck) and len(stuck) > 100
    leaks = [key(r["total_leakage"], True) for r in stored("underpayment_leakage")]
    assert leaks == sorted(leaks)
    ranks = [key(r["avg_tat_days"]) for r in stored("provider_ranking")]
    assert ranks == sorted(ranks)
    severity = {"Critical": 1, "Major": 2, "Minor": 3}
    errors = [(severity.get(r["error_severity"], 4), -r["affected_claims"]) for r in stored("error_resolution")]
    assert errors == sorted(errors)


def lines_of(path: str) -> list[list[str]]:
    (part,) = Path(path).glob("part-*.csv")
    with open(part, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_report_files_hold_their_header_and_order(spark, data_dir):
    folder = str(data_dir / "odd")
    found = {r["file_name"]: r for r in jobs.analysis_report_files(spark, folder).collect()}
    assert len(found) == 12 and found["pbi_master_claims.csv"]["first_key"] is None
    assert found["pbi_master_claims.csv"]["row_count"] == catalog.clean_claims(spark, folder).count()
    root = jobs.deployment_path(spark, "analysis_report_files", folder)
    for stem, (measure, keys) in reports.REPORT_ORDER.items():
        header, *rows = lines_of(f"{root}/pbi_{stem}.csv")
        row = found[f"pbi_{stem}.csv"]
        assert row["column_names"] == header and row["row_count"] == len(rows)
        places = [header.index(k) for k in keys]
        assert row["first_key"] == [rows[0][k] for k in places]

        def rank(r):
            value = r[header.index(measure)] if measure else None
            return (not value, -float(value or 0)), [r[k].encode() for k in places]

        assert rows == sorted(rows, key=rank)


def test_empty_reports_keep_their_header(spark, scratch):
    clean = cleaning.clean_claims(feed(spark, []))
    assert set(jobs.write_reports(clean, scratch).values()) == {0}
    row = sinks.describe_csv(spark, f"{scratch}/pbi_denial_trend.csv", ["year_month"]).first()
    assert row["column_names"] == ["year_month", "denials", "denied_amount"] and row["row_count"] == 0 and row["first_key"] is None


def test_dashboard_tables_equal_their_reports(spark, data_dir):
    folder = str(data_dir / "odd")
    for _ in range(2):
        counts = {r["dataset_name"]: r["row_count"] for r in jobs.dashboard_datasets_export(spark, folder).collect()}
    root = jobs.deployment_path(spark, "dashboard_datasets_export", folder)
    assert len(counts) == 7 and counts["headline_kpis"] == 1
    for name in counts:
        rows = spark.read.parquet(f"{root}/{name}").collect()
        assert len(rows) == counts[name] and sorted(map(str, rows)) == sorted(map(str, getattr(catalog, name)(spark, folder).collect()))


@pytest.mark.parametrize("name, reads", [
    ("clean_claims", 1), ("transform_audit", 1), ("foreign_key_audit", 1), ("not_null_audit", 1), ("key_uniqueness_audit", 1), ("resubmission_success", 0),
])
def test_the_feed_is_read_once_after_its_medians(spark, data_dir, name, reads):
    files = getattr(catalog, name)(spark, str(data_dir / "odd"))._jdf.queryExecution().executedPlan().toString()
    assert files.count("claim_records.parquet") == reads


def test_feed_without_decided_claims(spark, scratch):
    clean = cleaning.clean_claims(feed(spark, [claim(status="Pending", decision_date=None)]))
    assert jobs.write_reports(clean, scratch)["pbi_pending_risk.csv"] == 1
