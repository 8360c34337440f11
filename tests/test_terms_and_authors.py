"""Rising terms and author identities against plain Python."""

import math
import re
from collections import Counter, defaultdict

import pytest
import regex

from stratum.plans import authors, terms
from tests import brute
from tests.compare import data_dir


def _terms(text):
    found, last = set(), None
    for m in regex.finditer(r"\p{L}+", text or ""):
        word = m.group().lower()
        found.add(word)
        if last and text[last[1]:m.start()].isspace():
            found.add(f"{last[0]} {word}")
        last = word, m.end()
    return found


def _rising(papers):
    size, holding = Counter(), defaultdict(Counter)
    for p in papers:
        if p["year_month"]:
            size[p["year_month"]] += 1
            holding[p["year_month"]].update(_terms(p["title"]) | _terms(p["summary"]))
    out = {}
    for month, n in size.items():
        year, number = map(int, month.split("-"))
        before = f"{year - (number == 1)}-{(number - 2) % 12 + 1:02}"
        n0, scored = size[before], []
        for term, k in holding[month].items() if n0 else ():
            k0 = holding[before][term]
            p = (k + k0) / (n + n0)
            if p < 1 and k / n > k0 / n0:
                scored.append((-round((k / n - k0 / n0) / math.sqrt(p * (1 - p) * (1 / n + 1 / n0)), 9), term, k, k0))
        for rank, (score, term, k, k0) in enumerate(sorted(scored)[:20], 1):
            out[month, rank] = term, k, k0, round(-score, 6)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rising_terms(spark, scale):
    folder = data_dir(scale)
    rows = terms.trending_terms(spark, folder).collect()
    got = {(r["year_month"], r["rank"]): (r["term"], r["papers"], r["papers_before"], round(r["score"], 6)) for r in rows}
    assert len(got) == len(rows) and got == _rising(brute.rows(folder, "silver_base"))


def test_terms_of_a_text(spark):
    texts = ["Deep  Nets, deep \nnets3 x-y Été \U00010400a", "", None, " ", "... 12", "a b " * 50000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", terms.text_terms(terms.F.col("text")).alias("t"))
    assert {i: set(t or ()) for i, t in rows.collect()} == {i: _terms(t) for i, t in enumerate(texts)}


def _identities(papers):
    listed = [{re.sub(r"\s+", " ", n.strip()) for n in p or [] if n and n.strip()} for p in papers]
    count, beside = Counter(n for names in listed for n in names), defaultdict(set)
    for names in listed:
        for n in names:
            beside[n] |= names - {n}

    def fits(a, b):
        *short, family = a.split(" ")
        *full, other = b.split(" ")
        return short and family == other and len(short) <= len(full) and all(
            x == y or (y[0].isalpha() and x == y[0] + ".") for x, y in zip(short, full)
        )

    link = {}
    for a in count:
        options = [(-len(beside[a] & beside[b]), b) for b in count if a != b and b not in beside[a] and beside[a] & beside[b] and fits(a, b)]
        link[a] = min(options)[1] if options else None
    rows = set()
    for a in count:
        end = a
        while link[end]:
            end = link[end]
        rows.add((a, count[a], link[a], end))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_author_identities(spark, scale):
    folder = data_dir(scale)
    rows = list(map(tuple, authors.author_identities(spark, folder).collect()))
    expected = _identities([p["authors"] for p in brute.rows(folder, "silver_base")])
    assert len(rows) == len(expected) and set(rows) == expected
    assert any(r[2] for r in rows)


def test_chains_ties_and_names_on_one_paper(spark, tmp_path):
    # Made-up author lists: a chain of four forms, a tie, a pair on one paper, and names without a given name.
    papers = [
        ["A. Roe", "Mo Li"], ["A. B. Roe", "Mo  Li", None, " "], ["Ann B. Roe", " Mo Li"], ["Ann Bea Roe", "Mo Li", "Mo Li"], ["Ann Bea Cy Roe", "Mo Li"],
        ["J. Doe", "Mo Li"], ["Jim Doe", "Mo Li"], ["Jan Doe", "Mo Li"], ["K. Poe", "Kim Poe", "Mo Li"], ["Roe", "Mo Li"], ["4. Poe", "Mo Li"], ["4x Poe", "Mo Li"],
        None, [],
    ]
    folder = str(tmp_path)
    spark.createDataFrame([(p,) for p in papers], "authors array<string>").write.parquet(f"{folder}/silver_base.parquet")
    rows = set(map(tuple, authors.author_identities(spark, folder).collect()))
    assert rows == _identities(papers)
    found = {r[0]: r[3] for r in rows}
    assert found["A. Roe"] == "Ann Bea Cy Roe" and found["J. Doe"] == "Jan Doe" and found["K. Poe"] == "K. Poe"
