"""What the search for near duplicates writes to the shared folder."""

import numpy as np

from stratum.llm import near_duplicates


def test_index_entries_are_stored_for_shared_ones_only(spark, monkeypatch):
    stored = {}

    def saved(df, name):
        stored[name] = df.columns
        return df.localCheckpoint()

    monkeypatch.setattr(near_duplicates, "saved", saved)
    # Made-up texts: the second differs from the first in its last word.
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text[:-3] + "x"), (3, "another text of only a few words")], "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in groups} == {1: 1, 2: 1, 3: 3}
    assert stored["sketches"] == ["doc_id", "n_shingles", "set_id", "signature", "parity"]


def test_signatures_join_only_entries_with_several_components(spark):
    a = np.arange(near_duplicates.VALUES, dtype="<u2")
    b = a.copy()
    b[4:28] += 1000
    nodes = [(i, 100, v.tobytes(), bytes(128)) for i, v in enumerate((a, b))]
    known = spark.createDataFrame(nodes, "node long, n_shingles long, signature binary, parity binary")
    shared = np.intersect1d(*(near_duplicates.index_keys(v[None])[0] for v in (a, b)))
    # The last entry holds one component only.
    rows = [(int(k), i, i) for k in shared for i in (0, 1)] + [(7, 8, 8), (7, 9, 8)]
    members = spark.createDataFrame(rows, "entry long, node long, component long")
    assert [tuple(r) for r in near_duplicates._unconnected(members, known).collect()] == [(0, 1)]
