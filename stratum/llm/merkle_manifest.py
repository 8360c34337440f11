"""A Merkle tree over a dataset, and the proof that ties each row to its root.

Leaves of one source, in order of doc_id, form a tree in which up to 16 neighbours share a parent.
The sources' roots form one more such tree. The levels are stored as rows that link to their
parents, and a recursive query climbs them from the leaves up. It gathers the digests beside the
path and folds the digest that a row has now, so a changed row gives another root.

Digests are SHA-256. A parent's digest is taken over its children's digests as hexadecimal text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import saved
from stratum.operators.extract import global_rank

FAN_OUT = 16
#: The level of the sources' roots; levels below are inside the sources.
SOURCES = 64
DIGEST_BYTES = 32

RESULT = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"

CLIMB = f"""
WITH RECURSIVE climb (run, parent, slot, folded, beside) AS (
  SELECT run, parent, slot, folded, CAST('' AS BINARY) FROM {{runs}}
  UNION ALL
  SELECT c.run, n.parent, n.slot,
         transform(c.folded, d -> unhex(sha2(lower(hex(concat(
           substring(n.children, 1, c.slot * {DIGEST_BYTES}), d, substring(n.children, (c.slot + 1) * {DIGEST_BYTES} + 1)
         ))), 256))),
         concat(c.beside, substring(n.children, 1, c.slot * {DIGEST_BYTES}),
                substring(n.children, (c.slot + 1) * {DIGEST_BYTES} + 1))
  FROM climb c JOIN {{nodes}} n ON c.parent = n.node)
SELECT run, folded, beside FROM climb WHERE parent IS NULL
"""


def leaf_digest(text: Column | str = "text") -> Column:
    """The digest of a document: its five columns, each with its length in bytes; null is written as '-'."""
    columns = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")]
    columns.append(F.col(text) if isinstance(text, str) else text)
    written = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*written), 256)


def _text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined(digests: Column) -> Column:
    """The digest over digests that stand one after another in binary form."""
    return F.unhex(F.sha2(_text(digests), 256))


def _without(children: Column, slot: Column) -> tuple[Column, Column]:
    """The digests before and after a slot."""
    return F.substring(children, F.lit(1), slot * DIGEST_BYTES), F.substring(
        children, (slot + 1) * DIGEST_BYTES + 1, F.octet_length(children)
    )


def _concat(digests: Column) -> Column:
    """An array of binary digests as one binary value."""
    return F.unhex(F.array_join(F.transform(digests, F.hex), ""))


def _node(level: int, tree: Column, place: Column) -> Column:
    """A node's number. Trees begin at the rank of their first leaf, so nodes of one level never meet."""
    return F.lit(level << 56) + tree + place


def _linked(nodes: DataFrame, level: int, sources: int) -> DataFrame:
    """Nodes of one level with their parent and their place below it; the root has no parent."""
    within = F.struct(
        _node(level + 1, F.col("tree"), F.floor(F.col("place") / FAN_OUT)).alias("parent"), (F.col("place") % FAN_OUT).cast("int").alias("slot")
    )
    none = F.struct(F.lit(None).cast("bigint").alias("parent"), F.lit(0).alias("slot"))
    above = none
    if level < SOURCES and sources > 1:
        above = F.struct(
            _node(SOURCES + 1, F.lit(0), F.floor(F.col("source_no") / FAN_OUT)).alias("parent"),
            (F.col("source_no") % FAN_OUT).cast("int").alias("slot"),
        )
    return nodes.withColumn("_link", F.when(F.col("size") > 1, within).otherwise(above)).select("*", "_link.*").drop("_link")


def _parents(nodes: DataFrame, level: int, sources: int) -> DataFrame:
    """The next level of all trees that have more than one node on this one."""
    grouped = (
        nodes.where("size > 1")
        .groupBy("tree", "source_no", F.ceil(F.col("size") / FAN_OUT).alias("size"), F.floor(F.col("place") / FAN_OUT).alias("place"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "digest"))).alias("_nodes"))
        .withColumn("children", _concat(F.col("_nodes.digest")))
    )
    named = grouped.select("tree", "source_no", "size", "place", "children", _joined(F.col("children")).alias("digest"))
    return saved(_linked(named.withColumn("node", _node(level + 1, F.col("tree"), F.col("place"))), level + 1, sources), "merkle-level")


def _grow(nodes: DataFrame, level: int, size: int, sources: int) -> list[DataFrame]:
    """All levels above ``nodes``, of which the largest tree has ``size``."""
    levels = []
    while size > 1:
        nodes = _parents(nodes, level, sources)
        levels.append(nodes)
        level, size = level + 1, -(-size // FAN_OUT)
    return levels


def prove(leaves: DataFrame) -> DataFrame:
    """Each row's proof, and whether the row as found now still leads to the root.

    ``leaves``: doc_id, source, ``leaf`` (the recorded digest) and ``found`` (the digest now), both
    hexadecimal. Returns per row: doc_id, leaf, subroot (its source's root), root, proof_sha256 (over
    the digests beside its path, from the bottom, left to right), folded_root (what ``found`` leads
    to) and verified. Rows with a null source form a source of their own, which comes first. Null
    doc_ids come first in their source, and rows with one doc_id are ordered by their digests, so
    repeated rows are leaves of their own. No rows give no rows.

    Sources may have any size: rows are ranked over range partitions, and up to 16 neighbours climb
    together, since they share all digests above their parent.
    """
    spark = leaves.sparkSession
    digests = [F.unhex("leaf").alias("leaf"), F.unhex(F.coalesce("found", "leaf")).alias("found")]
    ranked = global_rank(saved(leaves.select("doc_id", "source", *digests), "merkle-leaves"), ["source", "doc_id", "leaf", "found"])
    trees = global_rank(ranked.groupBy("source").agg(F.min("rank").alias("tree"), F.count("*").alias("size")), ["tree"], "source_no")
    trees = saved(trees.withColumn("source_no", F.col("source_no") - 1).withColumnRenamed("source", "_source"), "merkle-sources")
    sources, largest = trees.agg(F.count("*"), F.max("size")).first()
    if not sources:
        return spark.createDataFrame([], RESULT)

    placed = ranked.join(trees, F.col("source").eqNullSafe(F.col("_source"))).withColumn("place", F.col("rank") - F.col("tree"))
    runs = (
        placed.groupBy("tree", "source_no", F.ceil(F.col("size") / FAN_OUT).alias("size"), F.floor(F.col("place") / FAN_OUT).alias("place"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "doc_id", "leaf", "found"))).alias("rows"), F.max("size").alias("leaves"))
        .withColumn("children", _concat(F.col("rows.leaf")))
    )
    lone = F.col("leaves") == 1  # such a leaf is its source's root itself

    def fold(row: Column, slot: Column) -> Column:
        before, after = _without(F.col("children"), slot)
        return F.when(lone, row["found"]).otherwise(_joined(F.concat(before, row["found"], after)))

    runs = runs.select(
        "tree", "source_no", "size", "place", "rows", "children",
        F.when(lone, F.col("children")).otherwise(_joined(F.col("children"))).alias("digest"),
        F.transform("rows", fold).alias("folded"),
        _node(1, F.col("tree"), F.col("place")).alias("run"),
    )
    runs = saved(_linked(runs, 1, sources), "merkle-runs")

    shape = ["tree", "source_no", "size", "place", "digest"]
    levels = _grow(runs.select(*shape), 1, -(-largest // FAN_OUT), sources)
    roots = reduce(DataFrame.unionByName, [x.where("size = 1").select("tree", "source_no", "digest") for x in [runs, *levels]])
    top = roots.select(F.lit(0).cast("bigint").alias("tree"), F.lit(0).cast("bigint").alias("source_no"), F.lit(sources).alias("size"), F.col("source_no").alias("place"), "digest")
    above = _grow(top, SOURCES, sources, sources)
    root = _text(F.lit(bytes((above[-1] if above else roots).select("digest").first()["digest"])))
    links = ["node", "parent", "slot", "children"]
    nodes = reduce(DataFrame.unionByName, [x.select(*links) for x in levels + above], spark.createDataFrame([], "node bigint, parent bigint, slot int, children binary"))

    rows_allowed = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")  # each level has a row for every run
    try:
        climbed = saved(spark.sql(CLIMB, runs=runs.select("run", "parent", "slot", "folded"), nodes=nodes), "merkle-climb")
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", rows_allowed)

    each = (
        runs.select("run", "tree", "rows", "children")
        .join(climbed, "run")
        .join(roots.select("tree", F.col("digest").alias("subroot")), "tree")
        .select("*", F.posexplode("rows").alias("slot", "row"))
    )
    before, after = _without(F.col("children"), F.col("slot"))
    return each.select(
        "row.doc_id",
        _text(F.col("row.leaf")).alias("leaf"),
        _text(F.col("subroot")).alias("subroot"),
        root.alias("root"),
        F.sha2(_text(F.concat(before, after, F.col("beside"))), 256).alias("proof_sha256"),
        _text(F.get("folded", F.col("slot"))).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
