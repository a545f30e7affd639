"""Streaming deduplication and incremental maintenance against their batch definitions."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest

from claimflow.operators import cleaning
from claimflow.streaming import incremental, merged_table, stream_dedup
from compare import diff, rows_of_spark
from rows import claim, feed


def at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2024, 3, 1, hour) + dt.timedelta(days=day)


def stream_rows():
    rows = []
    for i in range(30):
        rows.append(claim(patient_id=f"P{i % 12}", claim_amount=100.0 + (i % 12), received_at=at(i % 3),
                          src_seq=1000 + i))
    # A record arriving a year after submission, with a later position in the feed.
    rows.append(claim(patient_id="P1", claim_amount=101.0, received_at=at(400), src_seq=5000, status="Approved",
                      approved_amount=90.0))
    # An exact repeat of a delivered record.
    rows.append(dict(rows[0]))
    return rows


def test_stream_equals_batch_dedup_and_survives_restart(spark, scratch):
    rows = stream_rows()
    source = os.path.join(scratch, "feed")
    table = os.path.join(scratch, "kept")
    checkpoint = os.path.join(scratch, "ckpt")
    df = feed(spark, rows)
    first, second = df.where(df.src_seq % 2 == 0), df.where(df.src_seq % 2 == 1)
    first.coalesce(1).write.parquet(os.path.join(source, "part-a"))
    stream_dedup.run_until_caught_up(spark, source + "/*", table, checkpoint)
    second.coalesce(1).write.parquet(os.path.join(source, "part-b"))
    got = stream_dedup.run_until_caught_up(spark, source + "/*", table, checkpoint)
    want = cleaning.dedup_keep_last(df)
    assert diff(rows_of_spark(got, want.columns), rows_of_spark(want, want.columns)) == ([], [])
    late = got.where(got.src_seq == 5000).collect()
    assert len(late) == 1 and late[0]["status"] == "Approved"


def test_merge_is_idempotent(spark, scratch):
    df = cleaning.with_dedup_hash(feed(spark, stream_rows()))
    table = os.path.join(scratch, "kept")
    stream_dedup.merge_latest(spark, df, table)
    once = rows_of_spark(stream_dedup.read_kept(spark, table), stream_dedup.KEPT_COLUMNS)
    stream_dedup.merge_latest(spark, df, table)
    twice = rows_of_spark(stream_dedup.read_kept(spark, table), stream_dedup.KEPT_COLUMNS)
    assert diff(once, twice) == ([], [])


def incremental_rows():
    # Four daily batches; missing amounts on days 1 and 3 must use only what arrived so far.
    amounts = {0: [100.0, 300.0], 1: [None, 500.0], 2: [700.0, 900.0, 20.0], 3: [None, None]}
    rows = []
    n = 0
    for d, values in amounts.items():
        for v in values:
            n += 1
            spec = "Cardiology" if n % 3 else None
            rows.append(claim(patient_id=f"P{n}", provider_specialty=spec, claim_amount=v, received_at=at(d),
                              src_seq=n))
    # A later record of an earlier claim, same fingerprint, arriving on day 3.
    rows.append(claim(patient_id="P2", provider_specialty="Cardiology", claim_amount=300.0, received_at=at(3),
                      src_seq=99, status="Approved", approved_amount=250.0))
    return rows


def brute_force_imputed(rows):
    """Cumulative medians computed directly, day by day."""
    out = {}
    for r in rows:
        if r["claim_amount"] is not None:
            continue
        day = r["received_at"].date()
        seen = [x for x in rows if x["received_at"].date() <= day and x["claim_amount"] is not None]
        pool = [x["claim_amount"] for x in seen
                if r["provider_specialty"] is None or x["provider_specialty"] == r["provider_specialty"]]
        med = Decimal(str(statistics.median(pool))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        out[r["src_seq"]] = float(med)
    return out


def test_rebuild_uses_cumulative_medians(spark):
    rows = incremental_rows()
    got = {r["src_seq"]: float(r["claim_amount"]) for r in incremental.rebuild(feed(spark, rows)).collect()}
    for seq, amount in brute_force_imputed(rows).items():
        assert got[seq] == amount


def same_rows(a, b):
    cols = incremental.CLEAN_COLUMNS
    return diff(rows_of_spark(a, cols), rows_of_spark(b, cols)) == ([], [])


def test_daily_runs_equal_rebuild_and_rerunning_is_harmless(spark, scratch, monkeypatch):
    monkeypatch.setattr(merged_table, "MOST_FOLDERS", 2)
    raw = feed(spark, incremental_rows())
    store = incremental.Store(os.path.join(scratch, "store"))
    for d in range(4):
        assert incremental.catch_up(spark, store, raw, through=at(d).date()) == [at(d).date()]
    assert incremental.catch_up(spark, store, raw) == []
    assert same_rows(incremental.read_clean(spark, store), incremental.rebuild(raw))
    assert len(merged_table.live_folders(spark, store.table)) <= 3
    assert incremental.batch_log(spark, store).count() == 4
    assert spark.read.parquet(store.audit).count() == 4


def test_log_counts_each_day_alike_however_days_are_merged(spark, scratch):
    key = dict(patient_id="P1", claim_amount=5.0)
    rows = [
        claim(src_seq=1, received_at=at(0), **key), claim(src_seq=2, received_at=at(0), **key), claim(src_seq=9, received_at=at(1), **key),
        claim(src_seq=3, received_at=at(2), **key), claim(src_seq=4, received_at=at(2), patient_id="P2"),
        claim(src_seq=5, received_at=at(3), claim_id=None), claim(src_seq=10, received_at=at(4), **key),
    ]
    expected = [(1, 0, 1), (0, 1, 1), (1, 0, 2), (0, 0, 2), (0, 1, 2)]
    for name, stops in {"once": [None], "daily": [at(d).date() for d in range(5)], "twice": [at(1).date(), None]}.items():
        store = incremental.Store(os.path.join(scratch, name))
        for stop in stops:
            incremental.catch_up(spark, store, feed(spark, rows), through=stop)
        log = incremental.batch_log(spark, store).orderBy("batch_date").collect()
        assert [tuple(r)[2:] for r in log] == expected and [r["rows_received"] for r in log] == [2, 1, 2, 1, 1]
        audit = spark.read.parquet(store.audit).orderBy("log_id").collect()
        assert [r["record_count"] for r in audit] == [a + b for a, b, _ in expected]


@pytest.mark.parametrize("step", ["amount_counts", "cumulative_medians", "cleaned_by_day", "commit", "write_audit_rows"])
def test_a_run_stopped_at_any_step_is_made_good_by_the_next(spark, scratch, monkeypatch, step):
    raw = feed(spark, incremental_rows())
    store = incremental.Store(os.path.join(scratch, "store"))
    incremental.catch_up(spark, store, raw, through=at(1).date())
    owner = merged_table if step == "commit" else incremental
    real, calls = getattr(owner, step), []

    def stop(*args, **kwargs):
        calls.append(step)
        if step == "write_audit_rows" and len(calls) == 1:
            return real(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(owner, step, stop)
        incremental.catch_up(spark, store, raw)
    incremental.catch_up(spark, store, raw)
    assert same_rows(incremental.read_clean(spark, store), incremental.rebuild(raw))
    days = [at(d).date() for d in range(4)]
    assert sorted(r["batch_date"] for r in incremental.batch_log(spark, store).collect()) == days
    assert sorted(r["log_id"] for r in spark.read.parquet(store.audit).collect()) == [f"merge-{d}" for d in days]


def test_rows_without_imputation_match_clean_claims(spark):
    rows = [r for r in incremental_rows() if r["claim_amount"] is not None]
    raw = feed(spark, rows)
    cols = incremental.CLEAN_COLUMNS
    got = rows_of_spark(incremental.rebuild(raw), cols)
    want = rows_of_spark(cleaning.clean_claims(raw), cols)
    assert diff(got, want) == ([], [])
