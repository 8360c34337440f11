"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Vectors become integers, and their inner products are exact. Float32 matrix products are fast, but
exact only below 2**24, so they are taken modulo several small primes. The Chinese remainder
theorem then gives the signed score. Anchors are a stated set; they meet all rows in blocks of
bounded size, each of which is sent to the executors once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.tables import saved
from stratum.operators.extract import global_rank
from stratum.session import fresh_dir, spread

#: Float32 holds every integer up to this one.
EXACT = 1 << 24
#: Dimensions that one product adds up, and bytes of a block's anchors.
SLICE, BLOCK_BYTES = 1024, 1 << 24
#: Anchors and rows whose scores are held at a time.
ANCHORS, ROWS = 256, 4096
NONE = np.iinfo(np.int64).min

RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def choose_primes(width: int, largest: int) -> list[int]:
    """Primes whose products over ``width`` dimensions stay exact, enough for scores up to +-``largest``."""
    top = int(2 * ((EXACT - 4096) / max(1, min(width, SLICE))) ** 0.5)
    primes, product, n = [], 1, min(top, 4093)
    while product <= 2 * largest:
        while any(n % k == 0 for k in range(2, int(n**0.5) + 1)):
            n -= 1
        if n < 3:
            raise ValueError("scores do not fit")
        primes.append(n)
        product *= n
        n -= 1
    return primes


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime/2 and prime/2."""
    return x - prime * np.rint(x / prime)


class Residues:
    """Vectors modulo each prime, as float32 matrices."""

    def __init__(self, vectors: np.ndarray, primes: list[int]):
        self.primes = primes
        self.parts = [_centred(vectors.astype(np.float64), p).astype(np.float32) for p in primes]

    def scores(self, own: slice | np.ndarray, other: Residues, rows: slice | np.ndarray) -> np.ndarray:
        """Exact inner products of some of these vectors with some of the others."""
        digits: list[np.ndarray] = []
        for p, a, b in zip(self.primes, self.parts, other.parts):
            a, b = a[own], b[rows]
            product = a[:, :SLICE] @ b[:, :SLICE].T
            for k in range(SLICE, a.shape[1], SLICE):
                product = _centred(product, p) + a[:, k : k + SLICE] @ b[:, k : k + SLICE].T
            # The score is d0 + p0 * (d1 + p1 * (d2 + ...)); each prime gives the next digit.
            digit, known, weight = product.astype(np.float64), 0.0, 1
            for q, d in zip(self.primes, digits):
                known = known + (weight % p) * d
                weight *= q
            digits.append(_centred(_centred(digit - known, p) * pow(weight, -1, p), p))
        total, weight = np.zeros(digits[0].shape, np.int64), 1
        for q, d in zip(self.primes, digits):
            total += weight * d.astype(np.int64)
            weight *= q
        return total


class Best:
    """The highest scores of each query so far, with their ids: equal scores by smaller id."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.scores = np.full((queries, most), NONE)
        self.ids = np.zeros((queries, most), np.int64)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores``: one row for each query, one column for each id; NONE does not count."""
        least = self.scores[queries, -1]
        if scores.shape[1] > self.most:
            least = np.maximum(least, np.partition(scores, -self.most, axis=1)[:, -self.most]) if (least == NONE).any() else least
        row, column = np.nonzero((scores >= least[:, None]) & (scores != NONE))
        if not len(row):
            return
        touched = np.unique(row)
        held = np.repeat(touched, self.most)
        row = np.r_[row, held]
        found = np.r_[scores[row[: len(column)], column], self.scores[queries[touched]].ravel()]
        named = np.r_[ids[column], self.ids[queries[touched]].ravel()]
        order = np.lexsort((named, np.where(found == NONE, 0, -found), found == NONE, row))
        row, found, named = row[order], found[order], named[order]
        start = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        place = np.arange(len(row)) - np.repeat(start, np.diff(np.r_[start, len(row)]))
        keep = place < self.most
        at = queries[row[keep]], place[keep]
        self.scores[at], self.ids[at] = found[keep], named[keep]

    def table(self, first: int) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores != NONE)
        return pa.RecordBatch.from_arrays(
            [pa.array(query + first), pa.array(self.ids[query, place]), pa.array(self.scores[query, place])], ["query", "id", "score"]
        )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer lists as rows of one matrix, with zeros after the shorter ones."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int32)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _blocks(batches: Iterator[pa.RecordBatch], width: int, primes: list[int]):
    """Ids, labels and residues of the rows, in blocks of bounded size."""
    for batch in batches:
        for k in range(0, len(batch), ROWS):
            part = batch.slice(k, ROWS)
            yield part.column("vec_id").to_numpy(), part.column("label").to_numpy(), Residues(_matrix(part.column("vector"), width), primes)


def nearest_alike(shared, most: int) -> Callable:
    """For each anchor of the block, the best rows of its label in a partition, without itself."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, primes = shared.value
        anchors, best = Residues(vectors, primes), Best(len(ids), most)
        by_label = {label: np.flatnonzero(labels == label) for label in np.unique(labels).tolist()}
        for row_ids, row_labels, rows in _blocks(batches, vectors.shape[1], primes):
            for label in np.intersect1d(row_labels, labels).tolist():
                alike = np.flatnonzero(row_labels == label)
                for k in range(0, len(by_label[label]), ANCHORS):
                    some = by_label[label][k : k + ANCHORS]
                    scores = anchors.scores(some, rows, alike)
                    scores[ids[some][:, None] == row_ids[alike]] = NONE
                    best.add(some, scores, row_ids[alike])
        yield best.table(0)

    return search


def nearest_others(shared, bounds, most: int) -> Callable:
    """For each anchor and score window, the best rows of other labels in a partition."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, labels, vectors, primes = shared.value
        low, high = bounds.value  # a row for each anchor, a column for each of its positives
        anchors, best = Residues(vectors, primes), [Best(len(labels), most) for _ in range(low.shape[1])]
        for row_ids, row_labels, rows in _blocks(batches, vectors.shape[1], primes):
            for k in range(0, len(labels), ANCHORS):
                some = np.arange(k, min(k + ANCHORS, len(labels)))
                scores = anchors.scores(some, rows, slice(None))
                scores[labels[some][:, None] == row_labels] = NONE
                for place, found in enumerate(best):
                    inside = (scores >= low[some, place][:, None]) & (scores <= high[some, place][:, None])
                    found.add(some, np.where(inside, scores, NONE), row_ids)
        for place, found in enumerate(best):
            yield found.table(place * len(labels))

    return search


def _top(found: DataFrame, most: int) -> DataFrame:
    """The best rows of each query over all partitions, ranked from 1."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Whole-number vectors: each component times ``scale``, rounded down. Rows with gaps are left out.

    A gap is a null id, label, vector or component, or a component that is not finite.
    """
    x = F.col("embedding")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & whole).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("label").cast("bigint").alias("label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
    )


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in the score window.

    ``vectors``: vec_id, label, embedding; ``anchor`` says which of them are anchors. A score is the
    inner product of the whole-number vectors. Positives are the best rows of the anchor's label,
    except those with its own id. Negatives score ``low`` to ``high`` percent of the positive. Equal
    scores rank by smaller id. Where there are fewer rows, all are taken; a positive without a
    negative gives no row. Shorter vectors count as if zeros followed. Repeated rows count each.
    Without rows or anchors the result is empty. Scores must fit into 55 bits, else ValueError.

    Work grows with anchors times rows. Each task keeps only the best rows of each query, so what
    is shuffled grows with anchors times partitions, whatever the labels' sizes.
    """
    spark = vectors.sparkSession
    whole = quantised(spread(vectors, "vec_id"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    rows = saved(whole.withColumn("square", square), "vectors")
    largest, width = rows.agg(F.max("square"), F.max(F.size("vector"))).first()
    if (largest or 0) > 2.0**55:
        raise ValueError("inner products of these vectors do not fit into 55 bits")
    chosen = saved(global_rank(rows.where(anchor).drop("square"), ["vec_id", "label"], "place"), "anchors")
    count = chosen.count()
    if not count:
        return spark.createDataFrame([], RESULT)
    rows = rows.select("vec_id", "label", F.col("vector").cast("array<int>").alias("vector"))
    primes = choose_primes(width, int(largest) + 1)  # no inner product exceeds the largest square
    block = max(1, BLOCK_BYTES // (4 * max(1, width)))
    path = fresh_dir(spark, "negatives")
    for first in range(0, count, block):
        within = (F.col("place") > first) & (F.col("place") <= first + block)
        some = chosen.where(within).orderBy("place").select("vec_id", "label", F.col("vector").cast("array<int>").alias("vector")).toArrow()
        some = some.combine_chunks()
        ids, labels = some["vec_id"].to_numpy(), some["label"].to_numpy()
        shared = spark.sparkContext.broadcast((ids, labels, _matrix(some["vector"].combine_chunks(), width), primes))
        fields = "query bigint, id bigint, score bigint"
        best = _top(rows.mapInArrow(nearest_alike(shared, positives), fields), positives).toArrow()
        at = best["query"].to_numpy(), best["rank"].to_numpy() - 1
        positive, score = np.zeros((len(ids), positives), np.int64), np.full((len(ids), positives), -1)
        positive[at], score[at] = best["id"].to_numpy(), best["score"].to_numpy()
        # A negative score has an empty window: half of it is above 95 % of it.
        lowest = np.where(score < 0, 1, -(-score * low // 100))
        bounds = spark.sparkContext.broadcast((lowest, np.where(score < 0, 0, score * high // 100)))
        found = _top(rows.mapInArrow(nearest_others(shared, bounds, negatives), fields), negatives)
        pairs = pa.table({
            "query": np.arange(positive.size), "anchor_id": np.tile(ids, positives),
            "positive_id": positive.T.ravel(), "positive_score": score.T.ravel(),
        })
        found.join(F.broadcast(spark.createDataFrame(pairs)), "query").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)
