"""Catching up in one go, in steps and after interruptions, against plain Python."""

import datetime as dt

import pytest

from stratum.plans import catch_up, cursor
from tests import brute
from tests.compare import data_dir


def expected(folder):
    """(run, seq) of all landed rows, and the final cursors, for loads that follow each other."""
    written, cursors = {}, {}
    for row in brute.rows(folder, "cursor_log"):
        if row["phrase"] is None:
            continue
        phrase = row["phrase"].strip().lower()
        written[phrase] = max(written.get(phrase, dt.datetime.min), brute.naive(dt.datetime.fromisoformat(row["updated_at"])))
        mark = brute.instant(row["last_submitted_date"])
        if mark:
            cursors[phrase] = max(cursors.get(phrase, mark), mark)
    due = {
        r["run_id"] for r in brute.rows(folder, "ingest_runs")
        if brute.naive(r["logical_date"]) > written.get(r["phrase"].strip().lower(), dt.datetime.min)
    }
    runs = brute.replay(folder, due, cursors)
    landed = {(run, seq) for run, r in runs.items() if r["gate_passed"] for seq, reason in r["rows"] if reason is None}
    return landed, {p: c.strftime("%Y-%m-%dT%H:%M:%SZ") for p, c in cursors.items()}


def cursors_of(spark, folder, root):
    log = cursor.control_log(spark, folder, root)
    return dict(cursor.committed_cursors(log).collect())


def test_interrupted_jobs_end_like_one(spark, tmp_path, monkeypatch):
    folder, root = data_dir("sf0.001"), str(tmp_path / "lake")
    landed, cursors = expected(folder)
    store, calls = catch_up.store_cursors, []

    def stops(result, path):
        calls.append(path)
        if len(calls) == 2:
            raise KeyboardInterrupt  # the second step has landed, but its cursors are not stored
        store(result, path)
        if len(calls) == 3:
            raise KeyboardInterrupt  # the repeated step is complete

    monkeypatch.setattr(catch_up, "store_cursors", stops)
    for _ in range(2):
        with pytest.raises(KeyboardInterrupt):
            catch_up.catch_up_ingest(spark, folder, root, runs_per_step=500)
    found = catch_up.catch_up_ingest(spark, folder, root, runs_per_step=500).collect()
    assert sorted((r["run_id"], r["seq"]) for r in found) == sorted(landed)
    assert cursors_of(spark, folder, root) == cursors
    steps = len(calls)
    again = catch_up.catch_up_ingest(spark, folder, root).collect()  # nothing is due
    assert len(calls) == steps and len(again) == len(found)


def test_one_job_gives_the_same(spark, tmp_path):
    folder = data_dir("odd")
    landed, cursors = expected(folder)
    found = catch_up.catch_up_ingest(spark, folder, str(tmp_path)).collect()
    assert sorted((r["run_id"], r["seq"]) for r in found) == sorted(landed)
    assert cursors_of(spark, folder, str(tmp_path)) == cursors
