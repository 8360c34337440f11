"""Edge cases of the load rules on small rows built here (all values are made up)."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from stratum.operators import extract as ex
from stratum.operators import quality as q
from stratum.operators.merge import merge_upsert
from stratum.operators.normalize import key_dedup, silver_normalize, with_version
from stratum.plans import cursor as cur
from stratum.plans import ingest

ENTRY_SCHEMA = (
    "seq bigint, submitted_ts timestamp, id string, title string, summary string, authors array<string>, "
    "published string, primary_category string, categories array<string>, comment string"
)


def entry(seq, id_="http://x.org/abs/1111.1111v1", title="A title", authors=("Ann",), published="2024-05-01T12:00:00Z",
          ts=dt.datetime(2024, 5, 1, 12), summary="On artificial intelligence", cat="cs.AI"):
    return (seq, ts, id_, title, summary, list(authors) if authors is not None else None, published, cat,
            [cat] if cat else [], None)


def frame(spark, rows):
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


def reasons(spark, rows, **kw):
    tagged = q.tag_rejections(frame(spark, rows), **kw)
    return [r[q.REASON] for r in tagged.orderBy("seq").collect()]


def test_required_fields_and_dates(spark):
    rows = [
        entry(1),
        entry(2, title=""),
        entry(3, title=None),
        entry(4, authors=[]),
        entry(5, published=None),
        entry(6, title="\t"),
        entry(7, title=" "),
        entry(8, authors=[""]),
        entry(9, published="not-a-date"),
        entry(10, published="2024-05-01"),
        entry(11, published="2024-02-30T00:00:00Z"),
        entry(12, published="2024-5-1T1:2:3Z"),
        entry(13, published="2024-05-01t12:00:00z"),
        entry(14, published="2024-05-01T12:00:00+00:00"),
        entry(15, title=None, authors=None, id_="http://x.org/abs/2v1"),
    ]
    got = reasons(spark, rows)
    assert got[0] is None
    assert got[1] == got[2] == got[5] == got[6] == "missing_fields:title"
    assert got[3] == "missing_fields:authors"
    assert got[4] == "missing_fields:published"
    assert got[7] == "duplicate_in_batch"  # [""] is a value, so row 8 is a valid repeat of row 1's id
    assert all(x == "invalid_published_date" for x in got[8:14])
    assert got[14] == "missing_fields:title,authors"


def test_first_seen_ignores_invalid_rows(spark):
    rows = [
        entry(1, id_="a1", published="garbage"),
        entry(2, id_="a1"),
        entry(3, id_="a1"),
        entry(4, id_="a1", title=""),
        entry(5, id_="a3", published="garbage"),
        entry(6, id_="a4"),
    ]
    assert reasons(spark, rows) == [
        "invalid_published_date", None, "duplicate_in_batch", "missing_fields:title", "invalid_published_date", None,
    ]


def test_report_and_breakdown(spark):
    rows = [entry(1, id_="a1"), entry(2, id_="a1"), entry(3, id_="a1", title=""), entry(4, id_="a3", published="x"),
            entry(5, id_="a4")]
    tagged = q.tag_rejections(frame(spark, rows))
    report = q.quality_report(tagged).first()
    assert (report["total_input"], report["clean_count"], report["rejected_count"]) == (5, 2, 3)
    assert dict(q.rejection_breakdown(tagged).collect()) == {"missing_fields": 1, "invalid_date": 1, "duplicate_in_batch": 1}


@pytest.mark.parametrize("rejected,total,passed", [(1, 10, True), (2, 10, True), (5, 10, False), (0, 0, True)])
def test_gate_limits(spark, rejected, total, passed):
    report = spark.createDataFrame([(total, total - rejected, rejected)], "total_input long, clean_count long, rejected_count long")
    verdict = q.gate_verdict(report, 0.2).first()
    assert verdict["passed"] is passed
    if passed:
        q.require_passed(verdict)
    else:
        with pytest.raises(q.DataQualityError):
            q.require_passed(verdict)


def test_window_bounds_cut_to_minute(spark):
    rows = [
        entry(1, ts=dt.datetime(2024, 5, 1, 11, 59, 59)),
        entry(2, ts=dt.datetime(2024, 5, 1, 12, 0, 0)),
        entry(3, ts=dt.datetime(2024, 5, 1, 12, 0, 30)),
        entry(4, ts=dt.datetime(2024, 5, 2, 0, 0, 59)),
        entry(5, ts=dt.datetime(2024, 5, 2, 0, 1, 0)),
    ]
    kept = ex.date_window_filter(frame(spark, rows), "2024-05-01T12:00:30Z", "2024-05-02T00:00:00Z")
    assert sorted(r["seq"] for r in kept.collect()) == [2, 3, 4]


def test_cap_zero_means_all_and_ties_break_by_seq(spark):
    rows = [entry(i, ts=dt.datetime(2024, 5, 1, 12)) for i in (5, 3, 9, 1)]
    df = frame(spark, rows)
    assert [r["seq"] for r in ex.oldest_first_limit(df, 0).orderBy("rank").collect()] == [1, 3, 5, 9]
    assert [r["seq"] for r in ex.oldest_first_limit(df, 2).orderBy("rank").collect()] == [1, 3]


def test_phrase_match_case_and_fields(spark):
    rows = [
        entry(1, summary="ARTIFICIAL INTELLIGENCE"),
        entry(2, summary="artificial  intelligence"),
        entry(3, summary=None, title="x", authors=["Artificial Intelligence Lab"]),
        entry(4, summary="Artificial-Intelligence"),
    ]
    kept = ex.phrase_filter(frame(spark, rows), "  artificial intelligence ")
    assert sorted(r["seq"] for r in kept.collect()) == [1, 3]


def test_key_dedup_highest_version_then_latest(spark):
    rows = [entry(1, id_="http://x/abs/2405.00001v2"), entry(2, id_="http://x/abs/2405.00001v10"),
            entry(3, id_="http://x/abs/2405.00001v10"), entry(4, id_="http://x/abs/hep-th/9901001v2"),
            entry(5, id_="a1")]
    survivors = key_dedup(with_version(silver_normalize(frame(spark, rows), keep=["seq"])), arrival_cols=["seq"])
    got = {r["paper_id"]: r["seq"] for r in survivors.collect()}
    assert got == {"2405.00001": 3, "hep-th/9901001": 4}


def test_merge_replaces_whole_rows_and_keeps_others(spark):
    schema = "paper_id string, summary string, batch_id int"
    target = spark.createDataFrame([("k1", "old", 0), ("k2", "keep", 0), (None, "nokey", 0)], schema)
    source = spark.createDataFrame([("k1", None, 1), ("k3", "new", 1)], schema)
    merged = {(r[0], r[1], r[2]) for r in merge_upsert(target, source).collect()}
    assert merged == {("k1", None, 1), ("k2", "keep", 0), (None, "nokey", 0), ("k3", "new", 1)}
    again = {(r[0], r[1], r[2]) for r in merge_upsert(merge_upsert(target, source), source).collect()}
    assert again == merged


def _run(run_id="scheduled__2024-05-02T00:00:00+00:00", limit=0.2, cap=100, start=None):
    return {"run_id": run_id, "phrase": " Artificial Intelligence ", "logical_date": dt.datetime(2024, 5, 2),
            "max_results": cap, "max_rejection_rate": limit, "start_override": start}


def _log(spark, rows):
    return spark.createDataFrame(rows, cur.CURSOR_SCHEMA)


def test_failed_gate_quarantines_but_lands_nothing(spark, tmp_path):
    rows = [entry(1), entry(2, title=""), entry(3, title="")]
    root = str(tmp_path)
    with pytest.raises(q.DataQualityError):
        ingest.ingest_run(spark, frame(spark, rows), _run(), _log(spark, [("artificial intelligence", "2024-04-30T00:00:00Z", "x")]), root)
    assert glob.glob(f"{root}/rejected/*_rejected/*.json")
    assert not os.path.exists(f"{root}/bronze")
    assert not os.path.exists(f"{root}/control")


def test_load_lands_advances_cursor_and_rerun_replaces(spark, tmp_path):
    rows = [entry(1, published="2024-05-01T12:00:00Z"), entry(2, id_="http://x.org/abs/2222.2222v1",
            published="2024-05-01T13:00:00Z", ts=dt.datetime(2024, 5, 1, 13))]
    log = _log(spark, [("artificial intelligence", "2024-04-30T00:00:00Z", "x")])
    root = str(tmp_path)
    for _ in range(2):
        landed = ingest.ingest_run(spark, frame(spark, rows), _run(), log, root)
        assert sorted(r["seq"] for r in landed.collect()) == [1, 2]
    folders = glob.glob(f"{root}/bronze/*")
    assert len(folders) == 1 and folders[0].endswith("artificial_intelligence_scheduled__2024-05-02T00-00-00-00-00")
    moved = spark.read.parquet(f"{root}/control/cursor_log").collect()
    assert {r["last_submitted_date"] for r in moved} == {"2024-05-01T13:00:00Z"}


def test_cursor_never_moves_back_and_default(spark):
    log = _log(spark, [
        ("artificial intelligence", "2024-06-01T00:00:00Z", "2024-06-02T00:00:00+00:00"),
        ("Artificial Intelligence ", "2024-05-01T00:00:00Z", "2024-06-03T00:00:00+00:00"),
        ("graph neural networks", "junk", "2024-06-03T00:00:00+00:00"),
        (None, "2025-01-01T00:00:00Z", "2024-06-03T00:00:00+00:00"),
    ])
    got = dict(cur.committed_cursors(log).collect())
    assert got == {"artificial intelligence": "2024-06-01T00:00:00Z", "graph neural networks": "2024-01-01T00:00:00Z"}


def test_parse_is_independent_of_session_zone(spark):
    from stratum.functions import parse_instant

    df = spark.createDataFrame([("2024-05-01T00:00:00Z",)], "p string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(F.unix_timestamp(parse_instant("p"))).first()[0] == 1714521600
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_gate_query_raises_when_the_limit_is_exceeded(spark):
    from stratum.plans import records
    from tests.compare import data_dir

    folder = data_dir("sf0.01")
    assert records.quality_gate(spark, folder, enforce=True).first()["passed"] is True
    with pytest.raises(q.DataQualityError):
        records.quality_gate(spark, folder, limit=0.01, enforce=True)
    assert records.quality_gate(spark, folder, limit=0.01).first()["passed"] is False


def test_ingest_stamp_is_one_time_within_the_job(spark):
    from stratum.plans import records
    from tests.compare import data_dir

    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamps = {r["ingested_at"] for r in records.ingest_stamp(spark, data_dir("sf0.001")).collect()}
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(stamps) == 1
    stamp = stamps.pop()
    assert before - dt.timedelta(seconds=1) <= stamp <= after + dt.timedelta(seconds=1)
