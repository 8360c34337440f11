"""Packing documents into training sequences of equal length and balanced cost.

Attention over a piece of n tokens costs a linear and a quadratic share. Pieces are taken in
descending length; each goes to the cheapest sequence that still has room for it. What fits
nowhere as a whole is cut to fill the room that is left, so a group of sequences has less padding
than one sequence holds. Groups are packed where their documents lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.tables import documents
from stratum.llm.tokens import library_encoder, vocabulary_file

LENGTH = 1024
#: A group is packed once it has so many tokens.
GROUP_TOKENS = 1 << 21
VOCABULARY = "byte_bpe_50k.json"

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def cost(n: int, length: int) -> float:
    """Relative cost of a piece: its tokens, and the pairs among them for each token of a full sequence."""
    return n + n * n / length


def pack(sizes: list[int], length: int = LENGTH) -> list[Piece]:
    """Place documents of the given sizes into as few sequences of ``length`` tokens as can hold them."""
    count = -(-sum(sizes) // length)
    room, costs = np.full(count, length), np.zeros(count)
    pieces: list[Piece] = []

    def place(document: int, start: int, n: int, sequence: int) -> None:
        pieces.append(Piece(document, start, n, sequence, length - int(room[sequence])))
        room[sequence] -= n
        costs[sequence] += cost(n, length)

    full, rests = 0, []
    for document, size in enumerate(sizes):
        for start in range(0, size - length + 1, length):
            place(document, start, length, full)
            full += 1
        if rest := size % length:
            rests.append((rest, document))
    uncut = []
    for rest, document in sorted(rests, key=lambda r: (-r[0], r[1])):
        start = sizes[document] - rest
        fits = np.where(room[full:] >= rest, costs[full:], np.inf)
        if (at := int(fits.argmin())) >= 0 and fits[at] < np.inf:
            place(document, start, rest, full + at)
        else:
            uncut.append((document, start, rest))
    for document, start, rest in uncut:
        while rest:
            at = int(room.argmax())
            n = min(rest, int(room[at]))
            place(document, start, n, at)
            start, rest = start + n, rest - n
    return pieces


def pack_documents(docs: DataFrame, end_id: int, length: int = LENGTH, folder: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text), add ``end_id`` to each, and pack them: one row per piece.

    ids are little-endian unsigned 32-bit integers. Null and empty texts have the end id alone.
    Every row is a document of its own, also with a null or repeated doc_id. Other columns are
    ignored. Sequence ids are unique but not consecutive.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_file(VOCABULARY, folder))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = library_encoder(vocabulary).batches, np.array([end_id], "<u4").tobytes()
        sequences = TaskContext.get().partitionId() << 40

        def close() -> pa.RecordBatch:
            nonlocal sequences
            sizes = [len(t) // 4 for t in texts]
            pieces = pack(sizes, length)
            d, start, n, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
            columns = [
                pa.array([keys[i] for i in d], pa.int64()),
                pa.array(start),
                pa.array(n),
                pa.array([texts[p.document][4 * p.start : 4 * (p.start + p.length)] for p in pieces], pa.binary()),
                pa.array(np.array(sizes, np.int64)[d]),
                pa.array(sequence + sequences),
                pa.array(offset),
            ]
            sequences += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])

        keys, texts, size = [], [], 0
        for batch in batches:
            for key, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                keys.append(key)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= GROUP_TOKENS:
                    yield close()
                    keys, texts, size = [], [], 0
        if keys:
            yield close()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECES)


def packed_sequences(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Pack every document and list the pieces, each with a checksum of its ids."""
    pieces = pack_documents(documents(spark, data_dir), end_id=0, folder=folder)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
