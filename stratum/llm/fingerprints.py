"""Document fingerprints: a sum of wide vectors, one for each sentence of each paragraph.

Two 64-bit hashes of a sentence give a vector of 126 zeros and ones. A document's fingerprint is
the sum of its sentences' vectors and their number, modulo powers of two. Sums do not depend on
order, and adding or removing a sentence adds or subtracts its vector, so fingerprints can be
kept up to date without the text. Equal texts have equal fingerprints.

Centred on its mean, the sum is also a random projection of the document's sentence counts. The
cosine of two fingerprints therefore estimates how much of two texts is the same.

Three lanes of 21, 21 and 20 bits share a long, so a sentence costs 21 additions a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.tables import documents, saved

LANE_BITS, SHIFTS = 21, 21
_ONES = 1 | 1 << LANE_BITS | 1 << 2 * LANE_BITS
_MODULUS = (1 << 62) - 1
SENTENCE_END = r"\n|(?<=[.!?])\s+"


def with_vector(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as column ``name``, an array of longs.

    Null counts as empty, which has no sentences: all zeros. An existing column is replaced.
    """
    sentences = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), SENTENCE_END), lambda s: s != "")
    hashes = F.transform(sentences, lambda s: F.struct(F.xxhash64(s).alias("a"), F.xxhash64(s, F.lit(1)).alias("b")))

    def total(of: str, shift: int) -> Column:
        lanes = lambda h: F.shiftrightunsigned(h[of], shift).bitwiseAND(F.lit(_ONES))
        return F.aggregate("_hashes", F.lit(0).cast("long"), lambda sum_, h: (sum_ + lanes(h)).bitwiseAND(F.lit(_MODULUS)))

    sums = F.array(F.size("_hashes").cast("long"), *[total(of, shift) for of in "ab" for shift in range(SHIFTS)])
    return df.withColumn("_hashes", hashes).withColumn(name, sums).drop("_hashes")


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint after the sentences of b are added to a, or with sign -1 removed from it."""
    return F.zip_with(a, b, lambda x, y: (x + sign * y).bitwiseAND(F.lit(_MODULUS)))


def as_hex(v: Column) -> Column:
    return F.lower(F.array_join(F.transform(v, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _centred(v: Column) -> Column:
    """Twice each lane less the number of sentences: a sum of +1 and -1."""
    lanes = F.flatten(F.transform(F.slice(v, 2, 2 * SHIFTS), lambda x: F.array(*[F.shiftrightunsigned(x, i * LANE_BITS).bitwiseAND(F.lit((1 << LANE_BITS) - 1)) for i in range(3)])))
    return F.transform(lanes, lambda x: (2 * x - v[0]).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """An estimate from 0 to 1 of how much two fingerprints have in common; 1 if they are equal."""

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, z: s + z)

    pair = F.array(F.struct(_centred(a).alias("a"), _centred(b).alias("b")))
    cosine = F.transform(pair, lambda p: F.try_divide(dot(p["a"], p["b"]), F.sqrt(dot(p["a"], p["a"]) * dot(p["b"], p["b"]))))[0]
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))


def next_ids(docs: DataFrame, key: str) -> DataFrame:
    """Each distinct key as ``id`` with the next smaller one as ``next_id``; the smallest is followed by the largest.

    Keys are sorted into ranges first, so no task sees them all; only one row per range is
    ordered in one place.
    """
    ids = docs.select(F.col(key).alias("id")).where("id is not null").distinct()
    ids = saved(ids.repartitionByRange(F.desc("id")).select("id", F.spark_partition_id().alias("part")), "ordered-ids")
    firsts = ids.groupBy("part").agg(F.max("id").alias("first_id"))
    following = F.coalesce(F.lead("first_id").over(Window.orderBy("part")), F.first("first_id").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    within = F.lead("id").over(Window.partitionBy("part").orderBy(F.desc("id")))
    return ids.join(firsts.select("part", following.alias("following")), "part").select("id", F.coalesce(within, "following").alias("next_id"))


def edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, whose last third comes from the next document.

    Shows what fingerprints tell: near_edited is the likeness to the edited copy, near_next that to the
    next document. Both are computed from fingerprints alone.
    """
    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = next_ids(docs, "doc_id").join(docs.select("doc_id", F.floor(F.length("text") / 3).cast("int").alias("taken")), F.col("id") == F.col("doc_id"))
    prints = with_vector(docs, "text", "print")
    # The start of each document goes to the one before it: only as much text moves as that one takes.
    starts = prints.join(order.select("id", "next_id", "taken"), F.col("doc_id") == F.col("next_id"))
    starts = starts.select("id", F.substring("text", F.lit(1), F.col("taken")).alias("start"), F.col("print").alias("next_print"), "taken")
    n = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), n - F.col("taken")), "start")
    pairs = prints.join(starts, F.col("doc_id") == F.col("id"))
    pairs = pairs.select("doc_id", n.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    pairs = with_vector(pairs, "edited", "edited_print")
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_hex(F.col("print")).alias("fingerprint"),
        as_hex(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
