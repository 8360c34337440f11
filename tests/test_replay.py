"""The run replay against a brute-force, run-by-run statement of the same rules."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from stratum.plans import replay
from tests import brute
from tests.compare import data_dir

FIELDS = ["phrase", "window_start", "window_end", "selected", "clean_count", "rejected_count", "gate_passed", "cursor_after"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(request, spark):
    folder = data_dir(request.param)
    entries, runs, result = replay.replay_outputs(spark, folder)
    return folder, result, brute.replay(folder)


def test_run_reports_match(both):
    _, result, want = both
    got = {r["run_id"]: r.asDict() for r in replay.run_report(result).collect()}
    assert set(got) == set(want)
    bad = [(k, f, got[k][f], want[k][f]) for k in want for f in FIELDS if got[k][f] != want[k][f]]
    assert not bad, bad[:5]


def test_selected_rows_match(both):
    _, result, want = both
    got = {}
    for r in result.where("kind = 'row'").collect():
        got.setdefault(r["run_id"], []).append((r["seq"], r["reason"]))
    for run_id, w in want.items():
        assert sorted(got.get(run_id, []), key=lambda x: x[0]) == sorted(w["rows"], key=lambda x: x[0]), run_id


def test_stranded_and_stalls(both, spark):
    folder, _, want = both
    order = sorted(want, key=lambda k: (want[k]["window_end"], k))
    last = {}
    for run_id in order:
        for seq, reason in want[run_id]["rows"]:
            last[(want[run_id]["phrase"], seq)] = (run_id, reason)
    stranded = {(p, s, r, x) for (p, s), (r, x) in last.items() if x is not None}
    got = {tuple(r) for r in replay.stranded_rejects(spark, folder).collect()}
    assert got == stranded
    runs = {r["run_id"]: r for r in brute.rows(folder, "ingest_runs")}
    stalls = {
        (k, v["phrase"], v["selected"], v["cursor_after"])
        for k, v in want.items()
        if runs[k]["max_results"] and v["selected"] == runs[k]["max_results"]
        and v["cursor_after"] == v["before"].strftime("%Y-%m-%dT%H:%M:%SZ")
    }
    assert {tuple(r) for r in replay.cursor_stall_report(spark, folder).collect()} == stalls


def test_late_arrivals_match_brute_force(spark):
    folder = data_dir("sf0.01")
    want_runs = brute.replay(folder)
    entries = {e["seq"]: e for e in brute.rows(folder, "paper_entries")}
    last = {}
    for run_id in sorted(want_runs, key=lambda k: (want_runs[k]["window_end"], k)):
        w = want_runs[run_id]
        for seq, reason in w["rows"]:
            last[(w["phrase"], seq)] = (run_id, reason, w["gate_passed"])
    phrases = {w["phrase"] for w in want_runs.values()}
    want = {}
    for seq, e in entries.items():
        pub = brute.instant(e["published"])
        if pub is None:
            continue
        lag = (brute.naive(e["submitted_ts"]) - pub).total_seconds() / 86400
        if lag < 30:
            continue
        for p in phrases:
            if brute.matches(e, p):
                run_id, reason, passed = last.get((p, seq), (None, None, None))
                want[(p, seq)] = (run_id, reason, bool(run_id and reason is None and passed))
    got = {(r["phrase"], r["seq"]): (r["last_run_id"], r["reason"], r["landed"])
           for r in replay.late_arrivals(spark, folder).collect()}
    assert got == want
    assert want


def test_failure_streaks(both):
    _, result, want = both
    by_phrase = {}
    for run_id in sorted(want, key=lambda k: (want[k]["window_end"], k)):
        by_phrase.setdefault(want[run_id]["phrase"], []).append(run_id)
    expected = set()
    for phrase, ids in by_phrase.items():
        for passed, group in itertools.groupby(ids, key=lambda k: want[k]["gate_passed"]):
            group = list(group)
            if not passed:
                common = set.intersection(*[{x for _, x in want[k]["rows"] if x} for k in group])
                expected.add((phrase, group[0], group[-1], len(group), tuple(sorted(common)), group[-1] == ids[-1]))
    got = {(*r[:4], tuple(r["reasons"]), r["ongoing"]) for r in replay.failure_streaks(result).collect()}
    assert expected and got == expected


def test_failure_streaks_end_with_a_passing_run(spark):
    at = dt.datetime(2024, 5, 1)
    runs = [("a", False), ("b", False), ("c", True), ("d", False)]
    rows = [("run", r, "p", at + dt.timedelta(days=i), ok, None) for i, (r, ok) in enumerate(runs)]
    rows += [("row", r, "p", None, None, x) for r, x in [("a", "x"), ("a", "y"), ("b", "y"), ("b", "y"), ("c", "x")]]
    schema = "kind string, run_id string, phrase string, window_end timestamp, gate_passed boolean, reason string"
    got = {tuple(r) for r in replay.failure_streaks(spark.createDataFrame(rows, schema)).select(
        "first_run_id", "last_run_id", "failed_runs", F.array_join("reasons", ","), "ongoing").collect()}
    assert got == {("a", "b", 2, "y", False), ("d", "d", 1, "", True)}
