"""Near duplicates: MinHash signatures, joined by Hamming distance through a multi-index.

A text is the set of its runs of five words. 256 hash functions give a signature of 16-bit
values; two sets differ in a share of the values that estimates their distance. The first 40
values are split into 10 chunks of 4. Two signatures that differ in at most 19 of these agree in
a chunk but for one value at most, so an index of each chunk with each value left out finds all of
them, and many that differ in more. At a similarity of 0.75 a pair differs in 10 of the 40 on
average, in 20 or more once in some thousands.

Groups of copies would give very many pairs, so the work goes in steps:

1. Equal sets become one node.
2. In each index entry, nodes are compared with the one that shares most entries with others.
   In a group of copies that is the text with the fewest edits, which links nearly all of them.
3. Pairs in an entry that are not yet connected are compared by whole signatures, and by parities
   that rule out pairs of short texts for certain.

All links are confirmed on the full sets before they count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from stratum.llm.components import components
from stratum.llm.grouped import beside, sorted_groups
from stratum.llm.tables import documents, saved
from stratum.llm.words import blocks, mix, windows

SHINGLE = 5
#: Percent of the union that the intersection must have.
SIMILARITY = 75
VALUES, INDEXED, CHUNK = 256, 40, 4
#: Pairs at the least similarity differ in 64 of the 256 values on average, with a deviation of 7.
MOST_DIFFERENT = 90
#: Buckets whose parity is kept. The mixed hash's upper ten bits name one.
BUCKETS = 1024
#: Rows of one index entry that are compared at a time; larger entries are dealt out in blocks.
ENTRY_BLOCK = 1000

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_KEPT = [c for first in range(0, INDEXED, CHUNK) for c in combinations(range(first, first + CHUNK), CHUNK - 1)]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of five words; of all its words if it has fewer."""
    for block in blocks(texts, lower=True):
        runs = windows(block.hashes, SHINGLE)
        for a, b in zip(block.bounds, block.bounds[1:]):
            yield np.unique(runs[a : b - SHINGLE + 1]) if b - a >= SHINGLE else windows(block.hashes[a:b], b - a)[: b - a]


def signature(values: np.ndarray) -> np.ndarray:
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for at in range(0, len(values), 128):
        np.minimum(least, (values[at : at + 128, None] * _FACTORS).min(0), out=least)
    return (mix(least) >> np.uint64(48)).astype("<u2")


def parities(values: np.ndarray) -> np.ndarray:
    """For each of 1024 buckets, whether an odd number of the set's members falls into it, as bits.

    Each bit in which two sets differ takes a member that only one of them has.
    """
    return np.packbits(np.bincount((mix(values) >> np.uint64(54)).astype(np.int64), minlength=BUCKETS) & 1)


def may_be_similar(parity: np.ndarray, size: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Whether parities leave it open that set ``i`` is similar enough to each of ``others``.

    Similar sets have at most (100 - s) / (100 + s) of their summed sizes in only one of them.
    """
    differences = np.bitwise_count(parity[others] ^ parity[i]).sum(1, dtype=np.int64)
    return (100 + SIMILARITY) * differences <= (100 - SIMILARITY) * (size[others] + size[i])


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """The index entries of each signature: one for each chunk and value left out."""
    parts = signatures[:, np.array(_KEPT)].astype(np.uint64)
    entry = np.arange(len(_KEPT), dtype=np.uint64)
    return (entry << np.uint64(48) ^ mix(parts[..., 0] | parts[..., 1] << np.uint64(16) | parts[..., 2] << np.uint64(32))).view(np.int64)


_SKETCH = {"n_shingles": T.LongType(), "set_id": T.BinaryType(), "signature": T.BinaryType(), "parity": T.BinaryType()}


@F.arrow_udf(T.StructType([T.StructField(name, kind) for name, kind in _SKETCH.items()]))
def _sketch(texts: pa.Array) -> pa.Array:
    sizes, ids, signatures, odd = [], [], [], []
    for values in shingle_sets(texts):
        sizes.append(len(values))
        ids.append(xxh3_128_digest(values.tobytes()) if len(values) else None)
        signatures.append(signature(values))
        odd.append(parities(values).tobytes())
    columns = [
        pa.array(sizes, pa.int64()),
        pa.array(ids, pa.binary()),
        pa.array([s.tobytes() for s in signatures], pa.binary()),
        pa.array(odd, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, list(_SKETCH))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _entries(signatures: pa.Array) -> pa.Array:
    """Each signature's index entries, made where they are used: stored, they would take half as much as the signature."""
    keys = index_keys(np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(-1, VALUES))
    return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, len(_KEPT), dtype=np.int32), keys.ravel())


@F.arrow_udf(T.IntegerType())
def _different(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = (np.frombuffer(b"".join(v.to_pylist()), "<u2").reshape(-1, VALUES) for v in (a, b))
    return pa.array((x != y).sum(1).astype(np.int32))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. texts: node, text."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["ref", "part"]):
            sets = list(shingle_sets(group["text"]))
            reference = sets[group["is_reference"].to_pylist().index(True)]
            found = []
            for node, own, other in zip(group["node"].to_pylist(), group["is_reference"].to_pylist(), sets):
                if not own:
                    both = len(np.intersect1d(reference, other, assume_unique=True))
                    if 100 * both >= SIMILARITY * (len(reference) + len(other) - both):
                        found.append(node)
            yield pa.RecordBatch.from_arrays([pa.array([group["ref"][0].as_py()] * len(found), pa.int64()), pa.array(found, pa.int64())], ["a", "b"])

    members = pairs.select(F.col("a").alias("ref"), F.col("b").alias("node")).join(texts, "node")
    references = pairs.select(F.col("a").alias("ref"), F.col("a").alias("node")).distinct().join(texts, "node")
    return beside(members, references, most=200).mapInArrow(compare, "a long, b long")


def _unconnected(rows: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Pairs of near signatures that share an index entry but no component, each pair once.

    rows: entry, node, component, n_shingles, signature, parity. The last three may come from ``known``
    by node: they are large, and then only rows of entries with several components get them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["entry", "low", "high"]):
            nodes, component, size, slot = (group[c].to_numpy() for c in ("node", "component", "n_shingles", "slot"))
            values = np.frombuffer(b"".join(group["signature"].to_pylist()), "<u2").reshape(-1, VALUES)
            parity = np.frombuffer(b"".join(group["parity"].to_pylist()), np.uint64).reshape(len(nodes), -1)
            across = group["low"][0].as_py() != group["high"][0].as_py()
            own = int(np.flatnonzero((index_keys(values[:1]) == group["entry"][0].as_py())[0])[0])
            found = []
            for i in range(len(nodes) - 1):
                near = np.flatnonzero(component[i + 1 :] != component[i]) + i + 1
                if across:
                    near = near[slot[near] != slot[i]]
                near = near[100 * np.minimum(size[near], size[i]) >= SIMILARITY * np.maximum(size[near], size[i])]
                equal = values[near] == values[i]
                close = np.count_nonzero(equal, axis=1) >= VALUES - MOST_DIFFERENT
                near, equal = near[close], equal[close]
                # Of the entries that a pair shares, only the first reports it.
                near = near[equal[:, np.array(_KEPT)].all(2).argmax(1) == own]
                near = near[may_be_similar(parity, size, i, near)]
                found += [(min(nodes[i], x), max(nodes[i], x)) for x in nodes[near]]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    entries = rows.groupBy("entry").agg(F.ceil(F.count("*") / ENTRY_BLOCK).cast("int").alias("slots"), F.min("component").alias("x"), F.max("component").alias("y"))
    dealt = rows.join(entries.where("x < y").drop("x", "y"), "entry").withColumn("slot", F.pmod(F.xxhash64("node"), F.col("slots")).cast("int"))
    if known is not None:
        dealt = dealt.join(known, "node")
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
    dealt = dealt.withColumns({"low": F.least("slot", "other"), "high": F.greatest("slot", "other")}).drop("slots", "other")
    return dealt.repartition("entry", "low", "high").sortWithinPartitions("entry", "low", "high").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text): columns doc_id, n_shingles, component_id and kept.

    Documents with similar sets are linked; component_id is the smallest doc_id that links can
    reach. Null texts and texts without words have no set and are linked with nothing. Rows with
    the same doc_id are one node if they are linked to anything. Rows with a null doc_id are
    grouped like others; where a group has no other rows, its id is null and they are kept.
    """
    sketches = docs.select(F.col("doc_id").cast("long"), _sketch(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*")
    sketches = saved(sketches, "sketches")
    sets = sketches.where("set_id is not null and doc_id is not null").groupBy("set_id")
    nodes = sets.agg(F.min_by(F.struct("doc_id", "n_shingles", "signature", "parity"), "doc_id").alias("s")).select("set_id", F.col("s.doc_id").alias("node"), "s.n_shingles", "s.signature", "s.parity")

    entries = nodes.select("node", F.explode(_entries("signature")).alias("entry"))
    crowded = entries.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1")
    entries = saved(entries.join(crowded, "entry"), "index-entries")
    known = nodes.select("node", "n_shingles", "signature", "parity").join(entries.select("node").distinct(), "node", "left_semi")
    known = saved(known.dropDuplicates(["node"]), "indexed-sets")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(known.select("node"), "node", "left_semi")
    texts = saved(texts.select("node", F.col("text").cast("binary").alias("text")).dropDuplicates(["node"]), "indexed-texts")

    shared = entries.groupBy("node").agg(F.sum("n").alias("shared"))
    centres = entries.join(shared, "node").groupBy("entry").agg(F.max(F.struct("shared", (-F.col("node")).alias("first"))).alias("c")).select("entry", (-F.col("c.first")).alias("a"))
    star = entries.join(centres, "entry").where("a <> node").select("a", F.col("node").alias("b")).distinct()
    for side in "ab":
        star = star.join(known.select(F.col("node").alias(side), F.col("n_shingles").alias(f"size_{side}"), F.col("signature").alias(f"signature_{side}")), side)
    star = star.where(f"100 * least(size_a, size_b) >= {SIMILARITY} * greatest(size_a, size_b)")
    star = star.withColumn("different", _different("signature_a", "signature_b")).where(F.col("different") <= MOST_DIFFERENT)
    links = saved(_confirmed(star.select("a", "b"), texts), "near-links")

    members = entries.select("entry", "node").join(components(links), "node", "left")
    rest = _unconnected(members.withColumn("component", F.coalesce("component", "node")), known)
    links = links.unionByName(_confirmed(saved(rest, "near-pairs"), texts))

    groups = sets.agg(F.min("doc_id").alias("node")).join(components(links), "node", "left").select("set_id", F.coalesce("component", "node").alias("group"))
    own = F.coalesce("group", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").select("doc_id", "n_shingles", own.alias("component_id"), (F.col("doc_id").eqNullSafe(own)).alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by similar text and keep the first of each group."""
    return near_duplicate_groups(documents(spark, data_dir))
