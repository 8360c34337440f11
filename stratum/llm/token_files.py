"""Token files with access to any single token: directly addressable codes.

An id is split into chunks of ``CHUNK_BITS`` bits, lowest first. Level k holds the k-th chunks of
the ids that have one, and a bitmap marks those that go on to the next level. Rank directories
count the marks before each block of the bitmap, so one token is found by one step per level,
without decoding what lies before it, and small ids take one chunk only.

A file set is a Parquet folder with one segment per row. Segments follow each other in the order
of the documents' ids and hold whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.tables import documents
from stratum.llm.tokens import library_encoder, vocabulary_file
from stratum.session import fresh_dir

CHUNK_BITS = 8
#: Marks per entry of a rank directory.
BLOCK = 512
#: A segment is closed once it has so many tokens.
SEGMENT_TOKENS = 1 << 20
VOCABULARY = "byte_bpe_50k.json"

SEGMENTS = "part int, before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, chunks array<binary>, marks array<binary>, ranks array<binary>"
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


class Codes(NamedTuple):
    """One entry per level: the chunks, the bitmap of ids that go on, and its rank directory."""

    chunks: list[np.ndarray]
    marks: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def pack(cls, ids: np.ndarray) -> Codes:
        out, rest = cls([], [], []), ids.astype(np.uint32)
        while len(rest) or not out.chunks:
            more = rest >> CHUNK_BITS
            goes_on = more > 0
            sums = np.add.reduceat(goes_on, np.arange(0, len(rest), BLOCK), dtype=np.uint32) if len(rest) else np.zeros(0, np.uint32)
            out.chunks.append((rest & ((1 << CHUNK_BITS) - 1)).astype(np.uint8))
            out.marks.append(np.packbits(goes_on, bitorder="little"))
            out.ranks.append((np.cumsum(sums) - sums).astype("<u4"))
            rest = more[goes_on]
        return out

    @classmethod
    def read(cls, chunks: list[bytes], marks: list[bytes], ranks: list[bytes]) -> Codes:
        return cls([np.frombuffer(x, np.uint8) for x in chunks], [np.frombuffer(x, np.uint8) for x in marks], [np.frombuffer(x, "<u4") for x in ranks])

    def token(self, at: int) -> int:
        """The id at a position, counted from 0."""
        value = 0
        for level, (chunks, marks, ranks) in enumerate(zip(self.chunks, self.marks, self.ranks)):
            value |= int(chunks[at]) << (CHUNK_BITS * level)
            if not marks[at >> 3] >> (at & 7) & 1:
                break
            block = at - at % BLOCK
            before = np.unpackbits(marks[block >> 3 : (at >> 3) + 1], bitorder="little")[: at - block]
            at = int(ranks[at // BLOCK]) + int(before.sum())
        return value

    def unpack(self) -> np.ndarray:
        """All ids."""
        out = np.zeros(0, np.uint32)
        for chunks, marks in zip(reversed(self.chunks), reversed(self.marks)):
            here = chunks.astype(np.uint32)
            here[np.unpackbits(marks, count=len(chunks), bitorder="little").astype(bool)] |= out << CHUNK_BITS
            out = here
        return out


def write_tokens(docs: DataFrame, path: str, end_id: int, folder: str | None = None) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids in ascending doc_id order to a new folder.

    ``end_id`` follows each document. Null and empty texts have that id alone; a null doc_id
    comes first, and rows with the same doc_id lie next to each other. Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_file(VOCABULARY, folder))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = library_encoder(vocabulary).batches, np.array([end_id], "<u4").tobytes()
        part, before, keys, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            codes = Codes.pack(np.frombuffer(b"".join(texts), "<u4"))
            row = {"part": part, "before": before, "n_tokens": size, "doc_ids": keys, "doc_tokens": [len(t) // 4 for t in texts]}
            row |= {name: [x.tobytes() for x in levels] for name, levels in codes._asdict().items()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for key, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                keys.append(key)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield close()
                    before, keys, texts, size = before + size, [], [], 0
        if keys:
            yield close()

    long, many = pa.int64(), pa.list_(pa.binary())
    schema = pa.schema([("part", pa.int32()), ("before", long), ("n_tokens", long), ("doc_ids", pa.list_(long)), ("doc_tokens", pa.list_(long)), ("chunks", many), ("marks", many), ("ranks", many)])
    in_order = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(segments, SEGMENTS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: doc_id, start (ids of all documents before), n_tokens, ids (binary)."""
    files = spark.read.schema(SEGMENTS).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Codes.read(row["chunks"], row["marks"], row["ranks"]).unpack().astype("<u4")
                lengths = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                first = ends - lengths
                texts = pa.array([ids[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())
                start = first + row["before"] + row["before_part"]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(lengths), texts], ["doc_id", "start", "n_tokens", "ids"])

    return _placed(files).mapInArrow(unpack, TOKENS)


def tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """The ids at given places of a file set: columns position and token.

    ``positions`` has a column position, counted from 0 over all documents in order. Each place
    has one row, also if it is asked for repeatedly; null and places outside the set have none.
    Segments are found on their sizes alone, and ids are read from the codes without decoding others.
    """
    files = _placed(positions.sparkSession.read.schema(SEGMENTS).parquet(path))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = Codes.read(row["chunks"], row["marks"], row["ranks"])
                tokens = [codes.token(at - row["start"]) for at in row["positions"]]
                yield pa.RecordBatch.from_arrays([pa.array(row["positions"], pa.int64()), pa.array(tokens, pa.int64())], ["position", "token"])

    # Places and segments meet in stretches of equal length, of which a segment covers few.
    stretch = lambda at: F.call_function("div", at, F.lit(SEGMENT_TOKENS))
    start = (F.col("before_part") + F.col("before")).alias("start")
    sizes = files.where("n_tokens > 0").select("part", "before", start, (start + F.col("n_tokens")).alias("end"))
    sizes = sizes.withColumn("stretch", F.explode(F.sequence(stretch(F.col("start")), stretch(F.col("end") - 1))))
    asked = positions.select(F.col("position").cast("long")).withColumn("stretch", stretch(F.col("position")))
    asked = asked.join(sizes, "stretch").where("position >= start and position < end")
    asked = asked.groupBy("part", "before", "start").agg(F.collect_set("position").alias("positions"))  # at most a segment's size
    return files.join(asked, ["part", "before"]).select("chunks", "marks", "ranks", "start", "positions").mapInArrow(look_up, "position long, token long")


def _placed(files: DataFrame) -> DataFrame:
    """Add before_part: a segment knows the ids before it in its part. There are as many parts as shuffle partitions."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before_part = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    return files.join(F.broadcast(before_part), "part")


def token_file_index(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and list where each document lies, with a checksum."""
    path = fresh_dir(spark, "tokens")
    write_tokens(documents(spark, data_dir), path, end_id=2, folder=folder)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
