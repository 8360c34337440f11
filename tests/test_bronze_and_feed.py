"""The bronze reader and the feed parser against plain-Python parsers."""

import json
import xml.etree.ElementTree as ET

import pytest

from stratum.plans import bronze, feed
from tests import brute
from tests.compare import data_dir

STRING_FIELDS = ["id", "title", "summary", "published", "primary_category"]
LIST_FIELDS = ["authors", "categories"]


def _typed_ok(rec) -> bool:
    if not isinstance(rec, dict):
        return False
    for f in STRING_FIELDS:
        if f in rec and rec[f] is not None and not isinstance(rec[f], str):
            return False
    for f in LIST_FIELDS:
        v = rec.get(f)
        if v is not None and not (isinstance(v, list) and all(x is None or isinstance(x, str) for x in v)):
            return False
    return True


def parse_bronze(folder):
    records, quarantine = [], []
    for f in brute.rows(folder, "bronze_files"):
        text, path = f["content"], f["file_path"]
        if text is None or text.strip() == "":
            continue
        units = []
        if f["layout"] == "array":
            try:
                arr = json.loads(text)
            except ValueError:
                arr = None
            if not isinstance(arr, list):
                quarantine.append((path, None, "unparseable_file"))
                continue
            units = list(enumerate(arr, 1))
        else:
            lines = [line for line in text.split("\n") if line.strip() != ""]
            for i, line in enumerate(lines, 1):
                try:
                    obj = json.loads(line)
                except ValueError:
                    obj = None
                if isinstance(obj, dict):
                    units.append((i, obj))
                else:
                    quarantine.append((path, i, "unparseable_line"))
        for pos, rec in units:
            if not _typed_ok(rec):
                quarantine.append((path, pos, "wrong_type"))
                continue
            records.append((path, pos) + tuple(
                tuple(rec.get(c)) if c in LIST_FIELDS and rec.get(c) is not None else rec.get(c)
                for c in ["id", "title", "summary", "authors", "published", "primary_category", "categories"]
            ))
    return sorted(records, key=repr), sorted(quarantine, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bronze_scan_matches_python_json(spark, scale):
    folder = data_dir(scale)
    want_records, want_quarantine = parse_bronze(folder)
    got = [
        tuple(tuple(x) if isinstance(x, list) else x for x in r)
        for r in bronze.bronze_json_scan(spark, folder).collect()
    ]
    assert sorted(got, key=repr) == want_records
    got_q = [(r["file_path"], r["position"], r["reason"]) for r in bronze.corrupt_file_quarantine(spark, folder).collect()]
    assert sorted(got_q, key=repr) == want_quarantine


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _text(el):
    return None if el is None else "".join(el.itertext()).strip()


def parse_feeds(folder):
    audit, entries = {}, []
    for p in brute.rows(folder, "feed_pages"):
        xml = p["xml"]
        try:
            root = ET.fromstring(xml) if xml and xml.strip() else None
        except ET.ParseError:
            root = None
        if root is None or _local(root.tag) != "feed":
            audit[p["page_id"]] = ("malformed", 0)
            continue
        found = [e for e in root if _local(e.tag) == "entry"]
        audit[p["page_id"]] = ("ok" if found else "empty", len(found))
        for pos, e in enumerate(found, 1):
            kids = {}
            for k in e:
                kids.setdefault(_local(k.tag), []).append(k)

            def one(name, kids=kids):
                return _text(kids[name][0]) if name in kids else None

            authors = []
            for a in kids.get("author", []):
                names = [n for n in a if _local(n.tag) == "name"]
                if names:
                    authors.append(_text(names[0]))
            prim = kids.get("primary_category", [None])[0]
            entries.append((
                p["page_id"], pos, one("id"), one("title"), one("summary"), tuple(authors), one("published"),
                prim.get("term") if prim is not None else None,
                tuple(c.get("term") for c in kids.get("category", [])),
            ))
    return audit, sorted(entries, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_parse_matches_python_xml(spark, scale):
    folder = data_dir(scale)
    want_audit, want_entries = parse_feeds(folder)
    got_audit = {r["page_id"]: (r["kind"], r["entries"]) for r in feed.feed_page_audit(spark, folder).collect()}
    assert got_audit == want_audit
    got = [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in feed.feed_parse(spark, folder).collect()]
    assert sorted(got, key=repr) == want_entries


def _paper_key(i):
    if i is None:
        return None
    at = i.find("/abs/")
    if at < 0 or len(i) <= at + 5:
        return ""
    tail = i[at + 5:]
    for end in ("\r\n", "\n", "\r"):
        if tail.endswith(end):
            tail = tail[: -len(end)]
            break
    import re

    return re.sub(r"v[0-9]+$", "", tail)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repeats_and_invalid_keys_match_python(spark, scale):
    folder = data_dir(scale)
    records, _ = parse_bronze(folder)
    landed_at = {f["file_path"]: (f["modified_at"], f["file_path"]) for f in brute.rows(folder, "bronze_files")}
    by_id = {}
    for r in records:
        if r[2] is not None:
            by_id.setdefault(r[2], []).append(r[0])
    want = {
        i: (len(set(fs)), len(fs), min(fs, key=lambda f: landed_at[f]), max(fs, key=lambda f: landed_at[f]))
        for i, fs in by_id.items() if len(set(fs)) >= 2
    }
    got = {r["id"]: (r["files"], r["records"], r["first_file"], r["last_file"])
           for r in bronze.bronze_repeat_records(spark, folder).collect()}
    assert got == want
    bad = sorted((r[0], r[1], r[2]) for r in records if _paper_key(r[2]) in (None, ""))
    got_bad = sorted((r["file_path"], r["position"], r["id"]) for r in bronze.silver_key_quarantine(spark, folder).collect())
    assert got_bad == bad


def test_nested_extract_matches_python_xml(spark):
    folder = data_dir("sf0.01")
    _, entries = parse_feeds(folder)
    want = sorted((e[0], e[1], e[5], e[8], e[7]) for e in entries)
    got = sorted(
        (r["page_id"], r["position"], tuple(r["authors"]), tuple(r["categories"]), r["primary_category"])
        for r in feed.nested_extract(spark, folder).collect()
    )
    assert got == want
