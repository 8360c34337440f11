"""The distributed rank and the per-phrase cursor advance against plain Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.operators import extract as ex
from stratum.plans import cursor
from stratum.session import read_table
from stratum.sources import sinks
from tests import brute
from tests.compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_uncapped_rank_is_a_total_order(spark, scale):
    folder = data_dir(scale)
    ranked = ex.oldest_first_limit(read_table(spark, folder, "paper_entries"), 0)
    got = {r["seq"]: r["rank"] for r in ranked.select("seq", "rank").collect()}
    rows = brute.rows(folder, "paper_entries")
    order = sorted(rows, key=lambda e: (brute.naive(e["submitted_ts"]), e["seq"]))
    assert got == {e["seq"]: i for i, e in enumerate(order, 1)}


def test_uncapped_rank_keeps_whole_rows(spark):
    entries = read_table(spark, data_dir("sf0.1"), "paper_entries")
    content = F.sum(F.xxhash64(*entries.columns).cast("decimal(38,0)"))
    ranked = ex.oldest_first_limit(entries, 0)
    got = ranked.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank"), content).first()
    n, want = entries.agg(F.count("*"), content).first()
    assert tuple(got) == (n, n, 1, n, want)


def test_null_phrase_logged_twice_has_no_phrase(spark, tmp_path):
    row = (None, "2024-05-01T00:00:00Z", "2024-05-02T00:00:00+00:00")
    log = spark.createDataFrame([row, row], "phrase string, last_submitted_date string, updated_at string")
    log.write.parquet(str(tmp_path / "cursor_log.parquet"))
    assert [r["problem"] for r in cursor.cursor_log_audit(spark, str(tmp_path)).collect()] == ["no_phrase"] * 2


def test_landed_times_keep_microseconds(spark, tmp_path):
    at = dt.datetime(2024, 5, 1, 12, 0, 0, 123456)
    frame = spark.createDataFrame([(at,)], "submitted_ts timestamp")
    sinks.land_batch(frame, str(tmp_path / "batch"))
    assert spark.read.schema(frame.schema).json(str(tmp_path / "batch")).first()["submitted_ts"] == at


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cursor_advance_matches_python(spark, scale):
    folder = data_dir(scale)
    entries = brute.rows(folder, "paper_entries")
    log = brute.rows(folder, "cursor_log")
    phrases = {r["phrase"].strip().lower() for r in brute.rows(folder, "ingest_runs") + log if r["phrase"]}
    want = {}
    for p in phrases:
        marks = [brute.instant(r["last_submitted_date"]) for r in log if r["phrase"] and r["phrase"].strip().lower() == p]
        marks = [m for m in marks if m]
        previous = max(marks).strftime("%Y-%m-%dT%H:%M:%SZ") if marks else "2024-01-01T00:00:00Z"
        batch = sorted((e for e in entries if brute.matches(e, p)), key=lambda e: e["seq"])
        clean = [brute.instant(e["published"]) for e, x in zip(batch, brute.check(batch)) if x is None]
        high = max(clean).strftime("%Y-%m-%dT%H:%M:%SZ") if clean else None
        new = max(previous, high) if high else previous
        want[p] = (previous, high, new, new != previous)
    got = {r["phrase"]: (r["previous"], r["high_water"], r["cursor"], r["moved"])
           for r in cursor.cursor_advance(spark, folder).collect()}
    assert got == want
