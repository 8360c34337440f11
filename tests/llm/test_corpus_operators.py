"""The corpus operators against brute-force versions, round trips and held-out accuracy.

All texts, URLs and credentials here are made up for the tests.
"""

import base64
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from stratum.llm import byte_bpe, fingerprints, licenses, near_duplicates, packing, quality_rules, secret_scan, shared_passages, token_files, url_filter
from stratum.llm.tokens import PieceEncoder, pack_ids, vocabulary_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, ids string"


def prose(rng, n):
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Prose with exact copies, edited copies, shared passages, odd blanks, and empty and null texts."""
    rng = random.Random(3)
    base = [prose(rng, rng.randrange(60, 200)) for _ in range(12)]
    passage = prose(rng, 70)
    edited = []
    for text in base[:6]:
        for share in (0.01, 0.03, 0.06):
            edited.append(" ".join("edit" if rng.random() < share else w for w in text.split(" ")))
    rows = base + edited + [base[0], base[0].upper(), f"{prose(rng, 20)}\n{passage}  {prose(rng, 9)}", f"{passage}\t{prose(rng, 60)}"]
    return rows + ["", None, " \n\t", "one two", "one two", "x y 漢字 🙂 don't", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_measures(docs, texts):
    got = {r["doc_id"]: r for r in quality_rules.measure(docs).collect()}
    for i, text in enumerate(texts):
        w = words(text)
        triples = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if triples[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))


def test_rules_hold_on_unseen_rows():
    rng = np.random.default_rng(1)

    def rows(n):
        low = rng.random(n) < 0.3
        shares = {s: rng.random(n) * 0.1 for s in quality_rules.SHARES}
        shares["symbol_share"] += np.where(low & (np.arange(n) % 2 == 0), 0.3, 0)
        shares["repeat_share"] += np.where(low & (np.arange(n) % 2 == 1), 0.5, 0)
        return shares, low

    rules = quality_rules.learn_rules(*rows(2000))
    shares, low = rows(1000)
    found = np.any([quality_rules._covers(rule, shares, 1000) for rule in rules], axis=0)
    assert (found == low).mean() > 0.97 and not found[~low].mean() > 0.01
    assert quality_rules.learn_rules({s: v[:0] for s, v in shares.items()}, low[:0]) == []


def test_each_words_ids_are_kept_once():
    """Most words are rare, so keeping them twice fills the memory early and they are encoded again."""
    encoder = PieceEncoder(lambda piece: pack_ids([len(piece)]))
    assert encoder.ids("one two, two three") == pack_ids([3, 4, 1, 4, 6])
    assert set(encoder.words) == {"two", "two,", "three"} and set(encoder.pieces) == {"one", ","}


def test_byte_bpe_equals_tiktoken_and_decodes(spark, docs, texts):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary_file(byte_bpe.VOCABULARY).splitlines())}
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode, decode = byte_bpe.codec(spark)
    found = docs.withColumn("ids", encode("text")).withColumn("decoded", decode("ids"))
    for row in found.collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected.encode_ordinary(text)
        assert row["decoded"] == text.encode()


def shingles(text):
    w = words((text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), g, i == g) for i, g in enumerate(group)}


def test_pairs_of_an_index_entry_count_by_all_values(spark):
    a = np.arange(near_duplicates.VALUES, dtype="<u2")
    b = a.copy()
    b[4:28] += 1000
    keys = [near_duplicates.index_keys(v[None])[0] for v in (a, b)]
    rows = [(int(k), i, i, 100, v.tobytes(), bytes(128)) for i, v in enumerate((a, b)) for k in np.intersect1d(*keys)]
    frame = spark.createDataFrame(rows, "entry long, node long, component long, n_shingles long, signature binary, parity binary")
    assert [tuple(r) for r in near_duplicates._unconnected(frame).collect()] == [(0, 1)]


def test_shared_passages_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        w = words(text)
        runs = [tuple(w[k : k + 50]) for k in range(len(w) - 49)]
        gone = {k + j for k, run in enumerate(runs) if run in seen for j in range(50)}
        seen.update(runs)
        want[i] = [x for k, x in enumerate(w) if k not in gone]
    got = shared_passages.remove_shared_passages(docs).collect()
    assert {r["doc_id"]: words(r["text"]) for r in got} == want
    assert all(r["n_removed"] == r["n_words"] - len(want[r["doc_id"]]) for r in got)


def test_codes_give_any_token():
    ids = np.random.default_rng(2).choice([3, 200, 256, 50_256, 70_000], 3000).astype(np.uint32)
    codes = token_files.Codes.pack(ids)
    assert codes.unpack().tolist() == ids.tolist()
    assert [codes.token(i) for i in range(0, 3000, 7)] == ids[::7].tolist()
    assert len(token_files.Codes.pack(ids[:0]).unpack()) == 0


def library_ids(text):
    tokenizer = Tokenizer.from_str(vocabulary_file(packing.VOCABULARY).decode())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    token_files.write_tokens(docs, str(tmp_path / "tokens"), end_id=2)
    start = 0
    for row, text in zip(token_files.read_tokens(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect(), texts, strict=True):
        ids = [*library_ids(text), 2]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_any_token_of_written_files(spark, docs, texts, tmp_path, monkeypatch):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs.repartition(3), path, end_id=2)
    ids = [i for text in texts for i in (*library_ids(text), 2)]
    asked = [*range(0, len(ids), 13), len(ids) - 1, 0, 0, -1, len(ids), 10**12, None]
    positions = spark.createDataFrame([(p, "clash") for p in asked], "position long, start string")
    want = sorted((p, ids[p]) for p in {p for p in asked if p is not None and 0 <= p < len(ids)})
    for stretch in token_files.SEGMENT_TOKENS, 700:  # segments within one stretch, and over many
        monkeypatch.setattr(token_files, "SEGMENT_TOKENS", stretch)
        assert sorted(map(tuple, token_files.tokens_at(positions, path).collect())) == want


def test_packing_places_every_token_once(docs, texts):
    pieces = packing.pack_documents(docs, end_id=0, length=64).collect()
    ids, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert p["start"] == len(ids.setdefault(p["doc_id"], []))
        ids[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert ids == {i: [*library_ids(t), 0] for i, t in enumerate(texts)}
    for placed in sequences.values():
        ends = [a + n for a, n in sorted(placed)]
        assert [0, *ends[:-1]] == [a for a, _ in sorted(placed)] and ends[-1] <= 64


def test_url_rules_and_model(spark):
    rng = random.Random(5)
    hosts = ["news.example.com", "blog.example.com", "cheap-pills.example.com", "casino-win.example.com"]
    urls = [f"https://{rng.choice(hosts)}/en/{rng.randrange(999)}" for _ in range(600)]
    urls += ["http://A.NET/x", "http://example.net/en/1", "https://x.org/fr/", None, "no scheme", "http://sub.casino-wins.example.com/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, score string")
    got = {r["url"]: r for r in url_filter.judge(pages).collect()}
    assert [got[u]["rule"] for u in urls[600:603]] == ["net/", "example.net/en/", "org/fr/"]
    assert got["http://A.NET/x"]["verdict"] == "block" and got["http://A.NET/x"]["host"] == "a.net"
    assert got[None]["verdict"] == got["no scheme"]["verdict"] == "allow"
    assert all((got[u]["verdict"] == "block") == ("pills" in u or "casino" in u) for u in urls[:600])
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_url_model_reads_queries(spark):
    urls = [f"https://casino{i}.test/?jackpot=win{i}" for i in range(40)] + [f"https://news{i}.test/?page={i}" for i in range(40)]
    urls += ["https://plain.test/a?page=2", "https://plain.test/a?jackpot=win2"]
    scores = {r["url"]: r["score"] for r in url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), {}).collect()}
    assert scores[urls[-1]] > 0 > scores[urls[-2]]


def test_secrets_are_found_and_redacted(spark):
    rng = random.Random(7)
    rows = []
    for i in range(120):
        secret = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        rows.append((i, f'before token = "{secret}" after' if i % 2 else f"card {rng.randrange(10**15, 10**16)} after", "clash"))
    frame = spark.createDataFrame([*rows, (None, None, None), (7, "", "x")], "doc_id long, text string, findings string")
    forest = secret_scan.train(secret_scan.labelled_findings(frame.where("doc_id < 80")))
    cleaned = {r["doc_id"]: r["text"] for r in secret_scan.redact(frame, forest).where("doc_id >= 80").collect()}
    assert cleaned == {i: 'before token = "[REDACTED]" after' if i % 2 else t for i, t, _ in rows[80:]}
    assert secret_scan.redact(frame, forest).count() == 122


def test_values_of_credentials_are_candidates_without_their_names(spark):
    # All credentials here are made up for the test.
    value = "3f9a" * 8
    cases = {
        'password = "hunter2"': ["hunter2"],
        "password: swordfish\n": ["swordfish"],
        '{"password": "it\'s me", "n": 1}': ["it's me"],
        f"export API_KEY={value}\n": [value],
        f"MY_SERVICE_2_API_KEY='{value}'": [value],
        f"https://example.com/a?access_token={value}&page=2": [value],
        "https://example.com/a?token=abc&page=2": ["abc"],
        f"LONG_SETTING_NAME_2={value}": [value],
        "see QWxhZGRpbjpvcGVuIHNlc2FtZQ== there": ["QWxhZGRpbjpvcGVuIHNlc2FtZQ=="],
        "The author: Ann. The secretary: Bo. No password here": None,
    }
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    found = frame.select("doc_id", secret_scan.candidates(frame.text)["text"].alias("c")).orderBy("doc_id").collect()
    assert [r["c"] for r in found] == list(cases.values())
    redacted = secret_scan.redact(frame, secret_scan.train(secret_scan.labelled_findings(frame))).orderBy("doc_id").collect()
    assert redacted[0]["text"] == 'password = "[REDACTED]"' and redacted[5]["text"].endswith("?access_token=[REDACTED]&page=2")


def test_keys_that_stand_alone_are_secrets(spark):
    # All keys here are made up for the test.
    rng = random.Random(11)
    key = lambda n, of="0123456789abcdef": "".join(rng.choice(of) for _ in range(n))
    pem = "-----BEGIN RSA PRIVATE KEY-----\n" + "".join(key(64) + "\n" for _ in range(5)) + "-----END RSA PRIVATE KEY-----"
    rows = [f"token = {key(40)} and" for _ in range(40)] + [f"card {rng.randrange(10**15, 10**16)} and" for _ in range(40)]
    rows += [f"commit {key(40)} and" for _ in range(20)] + [f"see {key(40)} there" for _ in range(60)]
    frame = spark.createDataFrame([(t,) for t in rows], "text string")
    forest = secret_scan.train(secret_scan.labelled_findings(frame))
    digest, number = f"commit {key(40)}", "on 2024-01-01/2024-02-01"
    texts = [f"keys:\n- {key(40)}\n", f"Use AKIA{key(16, 'ABCDEFGH')} for it", f"a\n{pem}\nb", digest, number]
    cleaned = secret_scan.redact(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), forest).orderBy("n").collect()
    assert [r["text"] for r in cleaned] == ["keys:\n- [REDACTED]\n", "Use [REDACTED] for it", "a\n[REDACTED]\nb", digest, number]


def test_ordinary_texts_with_a_forest_of_a_one_sided_corpus(spark):
    # All credentials here are made up for the test.
    rng = random.Random(3)
    hexa = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    corpus = [f"token = {hexa(40)} and" for _ in range(300)] + [f"card {rng.randrange(10**15, 10**16)} and" for _ in range(300)]
    forest = secret_scan.train(secret_scan.labelled_findings(spark.createDataFrame([(t,) for t in corpus], "text string")))
    kept = [f"commit {hexa(40)}", "uuid 3f2504e0-4f89-11d3-9a0c-0305e82c3301", f"sha256: {hexa(64)}", f"build {hexa(40)} passed", "a 3f2504e0-4f89-11d3-9a0c-0305e82c3301 b"]
    cut = {"DB_PASSWORD=swordfish": "DB_PASSWORD=[REDACTED]", 'password = "correct-horse-7"': 'password = "[REDACTED]"', f"token: {hexa(40)}": "token: [REDACTED]"}
    frame = spark.createDataFrame(list(enumerate([*kept, *cut])), "n int, text string")
    assert [r["text"] for r in secret_scan.redact(frame, forest).orderBy("n").collect()] == [*kept, *cut.values()]

    held_back = secret_scan.example_findings(spark, range(1000, 1010))
    judged = held_back.select("label", (forest(held_back.finding) >= 0.5).cast("int").alias("found")).collect()
    right = sum(r["label"] and r["found"] for r in judged)
    precision, recall = right / sum(r["found"] for r in judged), right / sum(r["label"] for r in judged)
    assert precision > 0.9 and recall > 0.85, (precision, recall)


def test_licenses(spark):
    mit = ". ".join(licenses.SENTENCES["mit-grant"] + licenses.SENTENCES["mit-notice"])
    rows = ["Some text.\nReleased under the MIT License.\nMore", mit, "licensed under CC BY-NC 4.0", "no licence", "", None]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(rows)], "doc_id int, text string, licenses string")
    assert [r["licenses"] for r in licenses.scan(frame).orderBy("doc_id").collect()] == [["MIT"], ["MIT"], ["CC-BY-NC-4.0"], [], [], []]


def test_common_licenses_wrapped_and_in_comments(spark):
    wrap = lambda text, mark="": textwrap.fill(text, 74, initial_indent=mark, subsequent_indent=mark)
    sentence = lambda name: licenses.SENTENCES[name][0].replace("<program>", "This program").replace("<holder>", "the University")
    mit = f"MIT License\n\nCopyright (c) 2020 A. Body\n{wrap(sentence('mit-grant'))}\n\n{wrap(sentence('mit-notice') + '.')}\n"
    clauses = [f"{i}. {sentence(name)}." for i, name in enumerate(("bsd-source", "bsd-binary", "bsd-endorse"), 1)]
    bsd = lambda n: "\n".join(map(wrap, [sentence("bsd-grant"), *clauses[:n]]))
    cases = {
        mit: ["MIT"],
        "/*\n" + "\n".join(f" * {line}".rstrip() for line in mit.splitlines()) + "\n */": ["MIT"],
        wrap(sentence("gpl-any-name") + ".", "# "): ["GPL-3.0-or-later"],
        wrap(sentence("gpl-2-any-name") + ".", "// "): ["GPL-2.0-or-later"],
        wrap(sentence("lgpl-2.1-any-name") + "."): ["LGPL-2.1-or-later"],
        wrap(sentence("isc-grant") + "."): ["ISC"],
        bsd(3): ["BSD-3-Clause"],
        bsd(2): ["BSD-2-Clause"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "// SPDX-License-Identifier: AGPL-3.0-only\nint x;": ["AGPL-3.0-only"],
        "This work is licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "This project is licensed under the MIT license - see the LICENSE file for details.": ["MIT"],
        "License: BSD": ["BSD"],
        "Dual licensed under MIT or Apache-2.0": ["Apache-2.0", "MIT"],
        "Licensed under GPL-2.0-or-later or the MIT License.": ["GPL-2.0-or-later", "MIT"],
        "Eclipse Public License 2.0": ["EPL-2.0"],
        "He left the licence office at MIT or Harvard.": [],
        "Words.\nAll rights reserved.\nMore": ["all-rights-reserved"],
        "He drove under the bridge with permission.": [],
    }
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    assert [r["licenses"] for r in licenses.scan(frame).orderBy("doc_id").collect()] == list(cases.values())


def test_every_known_license_sentence_is_recognised(spark):
    forms = [(name, re.sub("<.*?>", "Some Name", form)) for name, forms in licenses.SENTENCES.items() for form in forms]
    forms = [(name, f"SPDX-License-Identifier: {form}" if " " not in form else form) for name, form in forms]
    found = licenses.scan(spark.createDataFrame(forms, "name string, text string")).collect()
    assert [(r["text"], r["license_sentences"]) for r in found if r["license_sentences"] != [r["name"]]] == []


def test_fingerprints_add_up_and_compare(spark):
    a, b = "One here. Two there.", "Three more.\nFour."
    rows = [(a, b, f"{a}\n{b}", "Two there.\nOne here."), (None, "", "", "")]
    frame = spark.createDataFrame(rows, "a string, b string, both string, turned string")
    for name in "a", "b", "both", "turned":
        frame = fingerprints.with_vector(frame, name, f"{name}_print")
    found = frame.select(fingerprints.combine(frame.a_print, frame.b_print).alias("sum"), "a_print", "b_print", "both_print", "turned_print", fingerprints.likeness(frame.a_print, frame.both_print).alias("near"), fingerprints.likeness(frame.a_print, frame.b_print).alias("far")).collect()
    assert found[0]["sum"] == found[0]["both_print"] and found[0]["a_print"] == found[0]["turned_print"]
    assert 1 > found[0]["near"] > found[0]["far"] and found[1]["near"] == 1


def test_pipeline_stages(spark, docs, tmp_path):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(10)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    odd = docs.unionByName(docs.limit(2)).unionByName(spark.createDataFrame([(None,) * 7], SCHEMA))
    for frame in odd, docs.limit(0):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            frame_before, frame = frame, stage(spark, frame, str(tmp_path))
            assert frame.columns == frame_before.columns
        assert corpus_pipeline.STAGES[-1][1](spark, frame, str(tmp_path)).count() >= 0


def test_pipeline_keeps_extra_columns(spark, tmp_path):
    rng = random.Random(9)
    own = ["n_words", "kept", "rule", "spans", "findings", "a.b", "n`c"]
    rows = [(i, prose(rng, 80), 0, *[f"{c}{i}" for c in own]) for i in range(8)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "n_chars", *own])
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "n_chars", *own]
    found = sorted(tuple(r) for r in docs.collect())
    assert [(r[0], *r[3:]) for r in found] == [(r[0], *r[3:]) for r in rows]
    assert all(len(r[1]) == r[2] for r in found)


def test_repeated_rows_leave_one(spark, tmp_path):
    rng = random.Random(4)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "x"), (2, a, "x"), (3, b, "x"), (None, c, "x"), (None, c, "x"), (4, " ", "x"), (4, " ", "x"), (None, None, "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string").repartition(3)
    kept = dict(corpus_pipeline.STAGES)["near duplicates"](spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == {rows[0]: 1, rows[4]: 1, rows[5]: 1, rows[7]: 2, rows[9]: 2}


def test_parities_never_rule_out_similar_sets():
    rng = np.random.default_rng(5)
    for n in (1, 4, 40, 700, 9000):
        for share in (0.0, 0.1, 0.14, 0.3):
            members = rng.integers(0, 2**63, 2 * n, dtype=np.uint64)
            a, b = members[:n], members[int(n * share) : int(n * share) + n]
            common = len(np.intersect1d(a, b))
            odd = np.stack([near_duplicates.parities(x).view(np.uint64) for x in (a, b)])
            possible = near_duplicates.may_be_similar(odd, np.array([n, n]), 0, np.array([1]))[0]
            if 100 * common >= 75 * (2 * n - common):
                assert possible
            elif n == 700 and share == 0.3:
                assert not possible


def test_a_worker_forgets_encoded_words_when_it_does_other_work(spark):
    docs = spark.createDataFrame([(1, "made up words"), (2, "for a test")], "doc_id long, text string").coalesce(1)

    def encoders_with_words(batches):
        import gc

        from stratum.llm import tokens

        found = sum(isinstance(o, tokens.PieceEncoder) and bool(o.words) for o in gc.get_objects())
        yield pa.RecordBatch.from_pydict({"n": [found for _ in batches][:1]})

    assert packing.pack_documents(docs, end_id=0).count() == 2
    assert [r["n"] for r in docs.mapInArrow(encoders_with_words, "n long").collect()] == [0]
