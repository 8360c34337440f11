"""The star schema and the field profile against plain Python."""

import json
from collections import Counter

import pytest

from stratum.plans import bronze, star
from stratum.schemas import RECORD_COLUMNS
from tests import brute
from tests.compare import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_star_schema(spark, folder, tmp_path):
    root = str(tmp_path)
    for _ in range(2):  # a rebuild replaces all tables
        links = star.gold_star_schema(spark, folder, root).collect()
    papers = brute.rows(folder, "silver_base")
    expected = set()
    for p in papers:
        names = [n.strip() if n and n.strip() else None for n in p["authors"] or []]
        expected |= {(p["paper_id"], n, names.index(n) + 1) for n in names if n}
    assert Counter((r["paper_id"], r["author"], r["position"]) for r in links) == Counter(expected)
    read = {t: [r.asDict() for r in spark.read.parquet(f"{root}/{t}").collect()] for t in star.TABLES}
    assert Counter(r["paper_id"] for r in read["papers"]) == Counter(p["paper_id"] for p in papers)
    for dimension, key, value in (("authors", "author_key", "author"), ("categories", "category_key", "category"), ("months", "month_key", "month")):
        assert len({r[key] for r in read[dimension]}) == len({r[value] for r in read[dimension]}) == len(read[dimension])
    names = {d: {r[k]: r[v] for r in read[d]} for d, k, v in (("authors", "author_key", "author"), ("categories", "category_key", "category"), ("months", "month_key", "month"))}
    assert all(names["authors"][r["author_key"]] == r["author"] for r in links)
    of_paper = {r["paper_id"]: (names["categories"][r["category_key"]], names["months"][r["month_key"]]) for r in read["papers"]}
    assert of_paper == {p["paper_id"]: (p["primary_category"], p["year_month"]) for p in papers}
    assert {(r["paper_id"], names["categories"][r["category_key"]]) for r in read["paper_categories"]} == {
        (p["paper_id"], c) for p in papers for c in p["categories"] or [] if c is not None
    }


def test_field_profile(spark, folder):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object", type(None): "null"}
    found = {}
    files = sorted(brute.rows(folder, "bronze_files"), key=lambda f: (f["modified_at"], f["file_path"]))
    total = 0
    for f in files:
        texts = [f["content"]] if f["layout"] == "array" else f["content"].split("\n")
        for text in texts:
            try:
                value = json.loads(text)
            except ValueError:
                continue
            records = [r for r in (value if isinstance(value, list) and f["layout"] == "array" else [value]) if isinstance(r, dict)]
            total += len(records)
            for r in records:
                types = {k: kinds[type(v)] for k, v in r.items()} | {c: "absent" for c in RECORD_COLUMNS if c not in r}
                for key in types.items():
                    n, first, _ = found.get(key, (0, f["file_path"], None))
                    found[key] = n + 1, first, f["file_path"]
    rows = bronze.bronze_schema_drift(spark, folder).collect()
    assert {(r["field"], r["type"]): (r["records"], r["first_file"], r["last_file"]) for r in rows} == found
    for c in RECORD_COLUMNS:
        assert sum(r["records"] for r in rows if r["field"] == c) == total
