"""Recovered entries, the comparison of silver with bronze, its repair and withdrawals, against plain Python."""

import re
from collections import Counter

import pytest

from stratum.operators import quality as q
from stratum.plans import bronze, repair
from stratum.plans.ingest import ENTRY_COLUMNS
from stratum.session import read_table
from tests import brute
from tests.compare import data_dir, norm


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recovery_matches_python(spark, scale, tmp_path):
    folder = data_dir(scale)
    entries = sorted(brute.rows(folder, "paper_entries"), key=lambda e: e["seq"])
    reasons = brute.check(entries)
    taken = {e["id"] for e, x in zip(entries, reasons) if x is None}
    want = {}
    for e, reason in zip(entries, reasons):
        parts = re.fullmatch("([0-9]{4})" + "[-]([0-9]{1,2})" * 2 + "[tT]([0-9]{1,2})" + ":([0-9]{1,2})" * 2 + "[zZ]",
                             e["published"] or "")
        if reason == "invalid_published_date" and parts:
            y, mo, d, h, mi, s = map(int, parts.groups())
            date = f"{y:04}-{mo:02}-{d:02}T{h:02}:{mi:02}:{s:02}Z"
            if brute.instant(date) and e["id"] not in taken:
                taken.add(e["id"])
                want[e["seq"]] = date
    got = repair.quarantine_recovery(spark, folder, str(tmp_path))
    assert {r["seq"]: r["published"] for r in got.collect()} == want
    left = spark.read.json(f"{tmp_path}/rejected/*").select("seq").collect()
    rejected = {e["seq"] for e, x in zip(entries, reasons) if x}
    assert sorted(r["seq"] for r in left) == sorted(rejected - set(want))


def test_only_padding_and_case_are_repaired(spark):
    dates = ["2024-1-2t3:4:5z", "2024-02-30T1:00:00Z", "2024-1-2T3:4:5Z ", "24-1-2T3:4:5Z", "2024-1-2T3:4:5Z"]
    rows = [(i, None, f"id{i % 4}", "t", None, ["a"], d, None, None, None) for i, d in enumerate(dates)]
    schema = read_table(spark, data_dir("odd"), "paper_entries").select(*ENTRY_COLUMNS).schema
    got = repair.recover_dates(q.tag_rejections(spark.createDataFrame(rows, schema))).collect()
    assert [(r["seq"], r["published"]) for r in got] == [(0, "2024-01-02T03:04:05Z")]


def _key(text):
    found = re.search(r"/abs/(.+)", text or "", re.S)
    versioned = re.sub(r"(\r\n|\n|\r)\Z", "", found.group(1)) if found else ""
    version = re.search(r"v([0-9]+)\Z", versioned)
    return (versioned[: version.start()], int(version.group(1))) if version else (versioned, 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconcile_matches_python(spark, scale):
    folder = data_dir(scale)
    landed, silver = {}, {}
    for r in bronze.bronze_json_scan(spark, folder).select("id").collect():
        key, version = _key(r["id"])
        landed[key] = max(version, landed.get(key, 0))
    for r in brute.rows(folder, "silver_base"):
        silver[r["paper_id"]] = _key(r["id"])[1]
    want = set()
    for key in (landed.keys() | silver.keys()) - {"", None}:
        s, b = silver.get(key), landed.get(key)
        if s != b:
            problem = "missing" if s is None else "unsourced" if b is None or s > b else "outdated"
            want.add((key, problem, s, b))
    assert {tuple(r) for r in repair.silver_reconcile(spark, folder).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repaired_silver_matches_python(spark, scale, tmp_path):
    folder = data_dir(scale)
    landed_at = {f["file_path"]: f["modified_at"] for f in brute.rows(folder, "bronze_files")}
    best = {}
    records = bronze.bronze_json_scan(spark, folder)
    for r in records.collect():
        key, version = _key(r["id"])
        rank = (version, landed_at[r["file_path"]], r["file_path"], r["position"])
        if key and (key not in best or rank > best[key][0]):
            best[key] = rank, r
    columns = ["id", "title", "summary", "authors", "published", "primary_category", "categories"]
    want = {r["paper_id"]: (tuple(norm(r[c]) for c in columns), r["batch_id"]) for r in brute.rows(folder, "silver_base")}
    last = max(batch for _, batch in want.values())
    for key, ((version, *_), r) in best.items():
        if key not in want or version > _key(want[key][0][0])[1]:
            want[key] = tuple(norm(r[c]) for c in columns), last + 1
    repaired = repair.silver_repair(spark, folder, str(tmp_path))
    rows = repaired.collect()
    assert len(rows) == len(want)
    assert {r["paper_id"]: (tuple(norm(r[c]) for c in columns), r["batch_id"]) for r in rows} == want
    assert {r["problem"] for r in repair.silver_problems(records, repaired).collect()} <= {"unsourced"}
    files = bronze.landed_files(spark, folder).select("file_path", "modified_at", "layout", "content")
    assert repair.newer_records(files, repaired).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_withdrawals_match_python(spark, scale, tmp_path):
    folder = data_dir(scale)
    current = {}
    for e in brute.rows(folder, "paper_entries"):
        key, version = _key(e["id"])
        current[key] = max(current.get(key, (-1, -1, None)), (version, e["seq"], e["comment"]), key=lambda x: x[:2])
    silver = brute.rows(folder, "silver_base")
    want = set()
    for r in silver:
        version, _, comment = current.get(r["paper_id"], (-1, -1, None))
        if "withdrawn" in (comment or "").lower() and _key(r["id"])[1] <= version:
            want.add((r["paper_id"], version, comment, r["year_month"], r["primary_category"]))
    found = repair.withdrawn_papers(spark, folder, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr) != []
    left = [r for r in silver if r["paper_id"] not in {w[0] for w in want}]
    assert sorted(r["paper_id"] for r in spark.read.parquet(f"{tmp_path}/papers_silver").collect()) == sorted(r["paper_id"] for r in left)
    trends = spark.read.parquet(f"{tmp_path}/gold/category_trends").collect()
    groups = Counter((r["year_month"], r["primary_category"]) for r in left if r["primary_category"] is not None)
    assert {(r["year_month"], r["primary_category"]): r["paper_count"] for r in trends} == groups
    assert spark.read.parquet(f"{tmp_path}/gold/papers_enriched").count() == len(left)
    remaining = spark.read.parquet(f"{tmp_path}/papers_silver")
    assert repair.withdrawals(read_table(spark, folder, "paper_entries"), remaining).isEmpty()


def test_a_later_version_reinstates_a_paper(spark):
    # Made-up entries: a paper withdrawn in v2 and back in v3, one withdrawn, and one that silver holds in a later version.
    url = "http://papers.example.org/abs/"
    entries = [(1, url + "av2", "WITHDRAWN"), (2, url + "av3", None), (3, url + "b", "now Withdrawn."), (4, url + "cv1", "withdrawn"), (5, "", "withdrawn")]
    held = [("a", url + "av1"), ("b", url + "b"), ("c", url + "cv2"), ("", "")]
    silver = spark.createDataFrame([(*r, "2024-01", None) for r in held], "paper_id string, id string, year_month string, primary_category string")
    found = repair.withdrawals(spark.createDataFrame(entries, "seq long, id string, comment string"), silver)
    assert [tuple(r) for r in found.collect()] == [("b", 0, "now Withdrawn.", "2024-01", None)]
