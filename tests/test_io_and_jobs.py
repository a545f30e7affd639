"""Sources and sinks: CSV round trips, declared schemas, table replacement, the audit log."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from claimflow.operators import cleaning
from claimflow.plans import jobs
from claimflow.schemas import MissingColumnsError
from claimflow.sources import claims as src
from claimflow.sources import sinks
from compare import diff, rows_of_spark
from rows import claim, feed


def same_rows(a, b) -> bool:
    only_a, only_b = diff(rows_of_spark(a, a.columns), rows_of_spark(b, a.columns))
    return not only_a and not only_b


def odd_rows():
    # Made-up values that stress CSV quoting and typing.
    return [
        claim(provider_name='Clinic, "North" Wing', denial_reason="A, B; C", patient_id="P1"),
        claim(provider_name="Gröup Médical ", provider_specialty="", patient_id="P2", claim_amount=float("nan")),
        claim(provider_name="  padded  ", icd10_code="", patient_id="P3", claim_amount=1234567.89),
        claim(provider_name=None, status=None, patient_id="P4", decision_date=None, approved_amount=None),
        claim(provider_name="x" * 300, patient_id="P5", claim_amount=-12.5),
    ]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = feed(spark, odd_rows())
    path = os.path.join(scratch, "claims_csv")
    src.write_csv(df.repartition(3), path)
    back = src.read_feed_csv(spark, path)
    assert back.schema == df.schema
    assert same_rows(back, df)


def test_csv_dates_parse_leniently(spark, scratch):
    path = os.path.join(scratch, "dates_csv")
    text = feed(spark, [claim(patient_id="P1")]).select(
        *[
            (src.F.lit("2024-01-02 10:11:12") if c == "service_date" else
             src.F.lit("not a date") if c == "submission_date" else
             src.F.lit("") if c == "decision_date" else src.F.col(c)).alias(c)
            for c in cleaning.RAW_COLUMNS
        ]
    )
    src.write_csv(text, path)
    row = src.read_feed_csv(spark, path).first()
    assert row["service_date"] == dt.date(2024, 1, 2)
    assert row["submission_date"] is None and row["decision_date"] is None


def test_csv_missing_column_is_named(spark, scratch):
    path = os.path.join(scratch, "short_csv")
    src.write_csv(feed(spark, [claim()]).drop("status", "src_seq"), path)
    with pytest.raises(MissingColumnsError) as err:
        src.read_feed_csv(spark, path)
    assert "status" in str(err.value) and "src_seq" in str(err.value)


def test_parquet_missing_column_is_named(spark, scratch):
    path = os.path.join(scratch, "short_parquet")
    feed(spark, [claim()]).drop("received_at").write.parquet(path)
    with pytest.raises(MissingColumnsError, match="received_at"):
        src.read_feed_parquet(spark, path)


def test_clean_table_overwrite_and_audit_append(spark, scratch):
    rows = [claim(patient_id=f"P{i}", service_date=None if i == 0 else dt.date(2024, 1, 1)) for i in range(5)]
    clean = cleaning.clean_claims(feed(spark, rows))
    path = os.path.join(scratch, "claims_clean")
    assert sinks.write_clean_table(clean, path) == 5
    assert sinks.write_clean_table(clean, path) == 5
    back = sinks.read_clean_table(spark, path)
    assert back.count() == 5 and back.where("year_month IS NULL").count() == 1
    assert same_rows(back, clean)
    audit = os.path.join(scratch, "audit")
    for i in range(2):
        sinks.append_audit_row(spark, audit, f"run{i}", "LOAD", "claims_clean", 5, "SUCCESS", "ok",
                               dt.datetime(2025, 1, 5))
    assert sorted(r["log_id"] for r in sinks.read_audit_log(spark, audit).collect()) == ["run0", "run1"]


def test_etl_rerun_gives_same_tables_and_one_more_audit_row(spark, scratch):
    rows = [claim(patient_id=f"P{i}", claim_amount=None if i == 2 else 100.0 + i) for i in range(6)]
    raw = feed(spark, rows)
    paths = jobs.EtlPaths(os.path.join(scratch, "etl"))
    first = jobs.run_etl(spark, raw, paths)
    rows1 = rows_of_spark(sinks.read_clean_table(spark, paths.clean), cleaning.CLEAN_COLUMNS)
    flags_cols = ["error_id", "claim_id", "error_type", "error_severity"]
    flags1 = rows_of_spark(sinks.read_error_flags(spark, paths.flags), flags_cols)
    second = jobs.run_etl(spark, raw, paths)
    assert diff(rows_of_spark(sinks.read_clean_table(spark, paths.clean), cleaning.CLEAN_COLUMNS), rows1) == ([], [])
    assert diff(rows_of_spark(sinks.read_error_flags(spark, paths.flags), flags_cols), flags1) == ([], [])
    assert sinks.read_audit_log(spark, paths.audit).count() == 2
    assert first.rows_loaded == second.rows_loaded == 6
    report = jobs.read_run_report(spark, paths, second.run_id).first()
    assert report["total_rows_in"] == 6 and report["rows_corrected"] == 1
    assert report["total_rules"] == 8 and report["pass_count"] + report["fail_count"] == 8
    assert [s["step"] for s in report["steps"]] == [
        "drop_null_ids", "remove_future_dates", "remove_invalid_date_sequence", "remove_duplicates"]


def test_star_split_keeps_latest_attributes_and_skips_placeholders(spark):
    rows = [
        claim(src_seq=1, provider_name="Old", patient_id="A"),
        claim(src_seq=2, provider_name="New", patient_id="B"),
        claim(src_seq=3, icd10_code="bad", patient_id="C", provider_id="PRV2"),
    ]
    star = jobs.build_star(cleaning.clean_claims(feed(spark, rows)))
    names = {r["provider_id"]: r["provider_name"] for r in star["providers"].collect()}
    assert names == {"PRV1": "New", "PRV2": "Test Clinic"}
    assert [r["icd10_code"] for r in star["diagnosis_codes"].collect()] == ["A12"]
    assert star["patients"].count() == 3 and star["claims"].count() == 3


def test_master_export_order_and_round_trip(spark, scratch):
    clean = cleaning.clean_claims(feed(spark, odd_rows()))
    path = os.path.join(scratch, "master")
    sinks.write_master_csv(clean.repartition(2), path)
    frame = sinks.master_frame(clean)
    assert frame.columns == list(sinks.MASTER_COLUMNS) and len(frame.columns) == 29
    back = sinks.read_report_csv(spark, path, frame.schema)
    assert same_rows(back, frame)


def test_csv_files_are_read_by_their_own_headers(spark, scratch):
    rows = feed(spark, [claim(claim_id="A", denial_reason='two\nlines, "quoted"')])
    src.write_csv(rows, f"{scratch}/in/a")
    turned = feed(spark, [claim(claim_id="B")])
    src.write_csv(turned.select(*reversed(turned.columns)), f"{scratch}/in/b")
    back = src.read_feed_csv(spark, [f"{scratch}/in/a", f"{scratch}/in/b"]).orderBy("claim_id").collect()
    assert [(r["claim_id"], r["denial_reason"]) for r in back] == [("A", 'two\nlines, "quoted"'), ("B", turned.first()["denial_reason"])]
    src.write_csv(turned.drop("status"), f"{scratch}/in/c")
    with pytest.raises(MissingColumnsError, match="status"):
        src.read_feed_csv(spark, [f"{scratch}/in/a", f"{scratch}/in/c"])


def test_csv_paths_may_hold_blanks_and_signs(spark, scratch):
    path = f"{scratch}/my feed + 100% é"
    src.write_csv(feed(spark, [claim(claim_id="A")]), path)
    assert [r["claim_id"] for r in src.read_feed_csv(spark, path).collect()] == ["A"]


def test_large_csv_files_are_split_unless_values_hold_line_breaks(spark, scratch):
    texts = {"plain": 'a "quoted", text', "unquoted": "plain", "broken": 'two\nlines, "quoted"', "returned": "one\rreturn"}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for name, text in texts.items():
            df = feed(spark, [claim(src_seq=k, diagnosis=text if k % 7 == 0 else None) for k in range(1000)])
            src.write_csv(df, f"{scratch}/{name}", single_file=True)
            back = src.read_feed_csv(spark, f"{scratch}/{name}")
            assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
            assert (back.rdd.getNumPartitions() > 3) == (name in ("plain", "unquoted"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
