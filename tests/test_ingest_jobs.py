"""Ingest jobs against brute-force statements of their batches."""

import datetime as dt

import pytest

from stratum.operators import quality as q
from stratum.plans import cursor, feed, ingest, records
from stratum.session import read_table
from tests import brute
from tests.compare import data_dir, norm
from tests.test_bronze_and_feed import parse_feeds


def _rows(df, cols):
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sinks_round_trip(spark, scale):
    folder = data_dir(scale)
    tagged = records.quality_split(spark, folder)
    assert _rows(ingest.bronze_sink(spark, folder), ingest.ENTRY_COLUMNS) == _rows(
        q.clean_rows(tagged), ingest.ENTRY_COLUMNS
    )
    cols = ingest.ENTRY_COLUMNS + [q.REASON]
    assert _rows(ingest.quarantine_sink(spark, folder), cols) == _rows(q.rejected_rows(tagged), cols)


def _cursor(folder, phrase):
    marks = [brute.instant(r["last_submitted_date"]) for r in brute.rows(folder, "cursor_log")
             if r["phrase"] and r["phrase"].strip().lower() == phrase]
    return max([m for m in marks if m] or [dt.datetime(2024, 1, 1)])


def _batch(entries, phrase, start, end, cap):
    lo = start.replace(second=0, microsecond=0)
    hi = end.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
    picked = sorted(
        (e for e in entries if lo <= e["submitted_ts"] < hi and brute.matches(e, phrase)),
        key=lambda e: (e["submitted_ts"], e["seq"]),
    )
    return picked[:cap] if cap else picked


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfills_land_passing_runs(spark, scale):
    folder = data_dir(scale)
    entries = brute.rows(folder, "paper_entries")
    for e in entries:
        e["submitted_ts"] = brute.naive(e["submitted_ts"])
    want = set()
    for run in brute.rows(folder, "ingest_runs"):
        if run["run_type"] != "backfill":
            continue
        phrase = run["phrase"].strip().lower()
        start = brute.instant(run["start_override"]) or _cursor(folder, phrase)
        batch = _batch(entries, phrase, start, brute.naive(run["logical_date"]), run["max_results"])
        reasons = brute.check(batch)
        rejected = sum(x is not None for x in reasons)
        if batch and rejected / len(batch) > run["max_rejection_rate"]:
            continue
        want |= {(run["run_id"], e["seq"]) for e, x in zip(batch, reasons) if x is None}
    got = {(r["run_id"], r["seq"]) for r in ingest.backfill_ingest(spark, folder).collect()}
    assert got == want


def test_default_run_lands_its_clean_batch(spark):
    folder = data_dir("sf0.01")
    entries = brute.rows(folder, "paper_entries")
    for e in entries:
        e["submitted_ts"] = brute.naive(e["submitted_ts"])
    runs = [r for r in brute.rows(folder, "ingest_runs")
            if r["run_type"] == "scheduled" and r["phrase"].strip().lower() == "artificial intelligence"]
    run = max(runs, key=lambda r: (r["logical_date"], r["run_id"]))
    cursor = _cursor(folder, "artificial intelligence")
    batch = _batch(entries, "artificial intelligence", cursor, brute.naive(run["logical_date"]), run["max_results"])
    reasons = brute.check(batch)
    want = sorted(e["seq"] for e, x in zip(batch, reasons) if x is None)
    assert sorted(r["seq"] for r in ingest.ingest_to_bronze(spark, folder).collect()) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_runs_match_brute_force(spark, scale):
    folder = data_dir(scale)
    _, entries = parse_feeds(folder)
    pages = {p["page_id"]: p for p in brute.rows(folder, "feed_pages")}
    runs = {r["run_id"]: r for r in brute.rows(folder, "ingest_runs")}
    by_run = {}
    for e in sorted(entries, key=lambda e: (pages[e[0]]["page_no"], e[0], e[1])):
        by_run.setdefault(pages[e[0]]["run_id"], []).append(e)
    summary, landed = {}, set()
    for run_id in {p["run_id"] for p in pages.values()}:
        cap = runs[run_id]["max_results"]
        batch = by_run.get(run_id, [])
        batch = batch[:cap] if cap else batch
        recs = [dict(zip(["id", "title", "summary", "authors", "published"], (e[2], e[3], e[4], list(e[5]), e[6])))
                for e in batch]
        reasons = brute.check(recs)
        rejected = sum(x is not None for x in reasons)
        rate = rejected / len(batch) if batch else None
        passed = rate is None or not rate > runs[run_id]["max_rejection_rate"]
        pages_n = sum(1 for p in pages.values() if p["run_id"] == run_id)
        summary[run_id] = (pages_n, len(batch), len(batch) - rejected, rejected, passed)
        if passed:
            landed |= {(run_id, i + 1) for i, x in enumerate(reasons) if x is None}
    got = {r["run_id"]: (r["pages"], r["total_input"], r["clean_count"], r["rejected_count"], r["passed"])
           for r in feed.run_quality_summary(spark, folder).collect()}
    assert got == summary
    assert {(r["run_id"], r["seq"]) for r in feed.feed_to_bronze(spark, folder).collect()} == landed


def test_loads_on_one_root_follow_each_other(spark, tmp_path):
    """The second load starts where the first left the cursor; a rerun replaces its batch."""
    days = [dt.datetime(2024, 5, d, 12) for d in (1, 2, 3)]
    entries = [(i, day, f"http://x/abs/{i}v1", "some topic", "", ["a"], day.strftime("%Y-%m-%dT%H:%M:%SZ"), "c", ["c"], None)
               for i, day in enumerate(days)]
    schema = read_table(spark, data_dir("odd"), "paper_entries").select(*ingest.ENTRY_COLUMNS).schema
    spark.createDataFrame(entries, schema).write.parquet(f"{tmp_path}/paper_entries.parquet")
    runs = [("r1", days[1]), ("r2", days[2])]
    spark.createDataFrame(
        [(r, "Some topic ", "scheduled", at, None, None, 0.2) for r, at in runs],
        "run_id string, phrase string, run_type string, logical_date timestamp, start_override string, "
        "max_results int, max_rejection_rate double",
    ).write.parquet(f"{tmp_path}/ingest_runs.parquet")
    spark.createDataFrame([], cursor.CURSOR_SCHEMA).write.parquet(f"{tmp_path}/cursor_log.parquet")

    def load(run_id):
        return sorted(r["seq"] for r in ingest.ingest_to_bronze(spark, str(tmp_path), run_id, f"{tmp_path}/lake").collect())

    assert load("r1") == [0, 1]
    assert load("r2") == [1, 2]
    assert load("r1") == [0, 1]
    bronze = spark.read.json(f"{tmp_path}/lake/bronze/*").select("seq").collect()
    assert sorted(r["seq"] for r in bronze) == [0, 1, 1, 2]
    log = cursor.control_log(spark, str(tmp_path), f"{tmp_path}/lake")
    assert cursor.committed_cursors(log).first()["cursor"] == "2024-05-03T12:00:00Z"
