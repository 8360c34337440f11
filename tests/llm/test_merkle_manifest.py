"""The manifest's proofs against a tree in plain Python. All documents are made up for the tests."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from stratum.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, now string, leaf string, root string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and for each node the digests before and after it on every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for at in run:
                for i in members[at]:
                    paths[i].append(("".join(nodes[run.start : at]), "".join(nodes[at + 1 : run.stop])))
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
        members = [[i for k in run for i in members[k]] for run in runs]
    return nodes[0], paths


def proofs(rows, now):
    """The expected result. ``now``: gives a row's text as it is found."""
    sources = defaultdict(list)
    for row in rows:
        sources[row["source"]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        sources[name].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"]), leaf(r, now(r))))
    trees = {name: tree([leaf(r, r["text"]) for r in sources[name]]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    out = Counter()
    for name, upper in zip(names, above):
        for row, lower in zip(sources[name], trees[name][1]):
            folded = leaf(row, now(row))
            for before, after in lower + upper:
                folded = digest(before + folded + after)
            proof = digest("".join(before + after for before, after in lower + upper))
            out[row["doc_id"], leaf(row, row["text"]), trees[name][0], root, proof, folded, folded == root] += 1
    return out


def prove(docs):
    leaves = docs.select("doc_id", "source", merkle_manifest.leaf_digest().alias("leaf"), merkle_manifest.leaf_digest("now").alias("found"))
    return Counter(map(tuple, merkle_manifest.prove(leaves).collect()))


def rows_of(sizes, rng):
    for source, size in sizes.items():
        for i in range(size):
            text = rng.choice([None, "", "Some text", "é🙂", "long " * 5000])
            yield {
                "doc_id": rng.choice([None, i, i, rng.randrange(10**9)]), "source": source, "lang": rng.choice([None, "en"]),
                "n_chars": rng.choice([None, 7]), "text": text, "now": text if rng.random() < 0.7 else "changed", "leaf": "clash", "root": "clash",
            }


def test_proofs_equal_plain_python(spark):
    rng = random.Random(2)
    sizes = {None: 3, "": 1, "a": 300, "B": 16, "é": 17, "z": 1} | {f"s{i}": 1 for i in range(15)}
    rows = list(rows_of(sizes, rng))
    rows += rows[:5]  # repeated rows
    found = prove(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found == proofs(rows, lambda r: r["now"])
    assert 0 < sum(n for row, n in found.items() if row[-1]) < len(rows)


def test_one_source_one_row_and_no_rows(spark):
    rows = list(rows_of({"only": 40}, random.Random(1)))
    for some in (rows, rows[:1]):
        assert prove(spark.createDataFrame(some, SCHEMA)) == proofs(some, lambda r: r["now"])
    assert not prove(spark.createDataFrame([], SCHEMA))


def test_rows_without_a_found_digest_count_as_unchanged(spark):
    leaves = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    assert {r["verified"] for r in merkle_manifest.prove(leaves.withColumn("found", F.lit(None).cast("string"))).collect()} == {True}
