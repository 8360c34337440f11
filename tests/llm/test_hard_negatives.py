"""Hard negatives against scores of all pairs in plain Python. All vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, rank string, score string"


def expected(rows, is_anchor):
    whole = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, label, v, *_ in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for i, label, v in whole:
        if not is_anchor(i):
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in whole if j != i)
        for s, j, _ in [x for x in scores if x[2] == label][:5]:
            fitting = [(k, -t) for t, k, other in scores if other != label and 50 * -s <= 100 * -t <= 95 * -s]
            out += [(i, j, rank, k, -s, t) for rank, (k, t) in enumerate(fitting[:3], 1)]
    return sorted(out)


def made(rng, n, width, spread=1.0):
    centre = [rng.random() for _ in range(width)]
    for i in range(n):
        label = 1 if rng.random() < 0.4 else rng.randrange(6)
        vector = [float(np.float32(spread * (c + rng.gauss(0, 0.3)))) for c in centre]
        yield i, label, rng.choice([vector, vector, [float(round(x)) for x in vector]]), "clash", "clash"


@pytest.mark.parametrize("width, spread", [(8, 1.0), (8, 3000.0), (2100, 1.0)])
def test_equal_to_all_pairs(spark, width, spread):
    rows = list(made(random.Random(width), 150, width, spread))
    odd = [
        (200, None, [1.0] * width), (205, 1, None), (210, 1, [None] * width), (215, 2, [math.nan] * width), (220, 2, [math.inf] * width),
        (None, 1, [1.0] * width), (225, 3, []), (230, 3, [0.5]), (235, 99, [1.0] * width), (240, 1, [-1.0] * width),
    ]
    rows += [(*r, None, None) for r in odd]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows, lambda i: i % 5 == 0) != []


def test_blocks_of_anchors_change_nothing(spark, monkeypatch):
    rows = list(made(random.Random(1), 120, 8))
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(hn, "BLOCK_BYTES", 4 * 8 * 10)  # ten anchors each
    assert sorted(map(tuple, hn.hard_negatives(docs, F.col("vec_id") % 5 == 0).collect())) == expected(rows, lambda i: i % 5 == 0)


def test_empty_tables_and_too_large_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, F.lit(True)).collect() == []
    some = spark.createDataFrame([(1, 1, [1.0], "", "")], SCHEMA)
    assert hn.hard_negatives(some, F.lit(False)).collect() == []
    with pytest.raises(ValueError):
        hn.hard_negatives(spark.createDataFrame([(1, 1, [1e30], "", "")], SCHEMA), F.lit(True))


def test_scores_are_exact_beyond_float32():
    rng = np.random.default_rng(0)
    for width, most in ((3, 2**20), (64, 2**15), (3000, 2**12)):
        a, b = rng.integers(-most, most, (2, 20, width))
        largest = int(max((a**2).sum(1).max(), (b**2).sum(1).max()))
        primes = hn.choose_primes(width, largest)
        found = hn.Residues(a, primes).scores(slice(None), hn.Residues(b, primes), slice(None))
        assert (found == a @ b.T).all()
