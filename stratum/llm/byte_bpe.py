"""Byte-level BPE encoding and decoding with a two-tier lookup.

Most pieces of a text are whole vocabulary entries. A minimal perfect hash finds these with one
comparison. Other pieces are merged from single bytes: a heap holds the pairs by rank, and links
between neighbours make each merge cheap, so a piece of n bytes takes n log n steps.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stratum.llm.tables import documents
from stratum.llm.tokens import PieceEncoder, pack_ids, vocabulary_file

VOCABULARY = "byte_bpe_50k.tiktoken"


class PerfectHash:
    """Gives each of n distinct keys its own slot below n.

    Keys are put into buckets, large buckets first. A bucket's shift sends its keys to free
    slots; a bucket with one key keeps the number of a free slot instead.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), max(1, len(keys) // 3)
        self.shifts = [0] * self.buckets
        filled: list[list[tuple[int, bytes]]] = [[] for _ in range(self.buckets)]
        for key in keys:
            h = xxh3_64_intdigest(key)
            filled[h % self.buckets].append((h >> 20, key))
        self.keys: list[bytes | None] = [None] * self.size
        free = iter(range(self.size))
        for bucket in sorted(range(self.buckets), key=lambda b: -len(filled[b])):
            members = filled[bucket]
            if len(members) == 1:
                slot = next(s for s in free if self.keys[s] is None)
                self.shifts[bucket], self.keys[slot] = -slot - 1, members[0][1]
            elif members:
                shift = 1
                while len({s for s in (self._slot(h, shift) for h, _ in members) if self.keys[s] is None}) < len(members):
                    shift += 1
                self.shifts[bucket] = shift
                for h, key in members:
                    self.keys[self._slot(h, shift)] = key

    def _slot(self, h: int, shift: int) -> int:
        return (h ^ (shift * 0x9E3779B97F4A7C15 >> 17)) % self.size

    def find(self, key: bytes) -> int:
        """The key's slot, or -1 if it isn't among the keys."""
        h = xxh3_64_intdigest(key)
        shift = self.shifts[h % self.buckets]
        slot = -shift - 1 if shift < 0 else self._slot(h >> 20, shift)
        return slot if self.keys[slot] == key else -1


class Vocabulary:
    def __init__(self, ranks: dict[bytes, int]):
        self.hash = PerfectHash(list(ranks))
        self.ranks = [ranks[key] for key in self.hash.keys]
        self.entries: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
        for key, rank in ranks.items():
            self.entries[rank] = key
        self.parts = ranks
        self.pairs = {key: rank for key, rank in ranks.items() if len(key) == 2}  # few, so quick to look up

    def rank(self, piece: bytes) -> int:
        slot = self.hash.find(piece)
        return -1 if slot < 0 else self.ranks[slot]

    def encode(self, piece: bytes) -> list[int]:
        whole = self.rank(piece)
        return [whole] if whole >= 0 else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours, lowest rank first and then leftmost, until no pair is in the vocabulary."""
        n, rank, pair = len(piece), self.parts.get, self.pairs.get
        after, before = list(range(1, n + 1)), list(range(-1, n))  # a part begins at i and ends at after[i]
        pairs = [(r, i, i + 2) for i in range(n - 1) if (r := pair(piece[i : i + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, i, end = heappop(pairs)
            middle = after[i]
            if not i < middle < n or after[middle] != end:
                continue  # one of the two has been merged since
            after[i], after[middle] = end, -1
            before[end] = i
            if end < n and (r := rank(piece[i : after[end]])) is not None:
                heappush(pairs, (r, i, after[end]))
            if i and (r := rank(piece[before[i] : end])) is not None:
                heappush(pairs, (r, before[i], end))
        out, i = [], 0
        while i < n:
            out.append(rank(piece[i : after[i]]))
            i = after[i]
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.entries.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by entry, from lines of a base64 entry and its rank."""
    return {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=1)
def _encoder(vocabulary) -> PieceEncoder:
    encode = vocabulary.value.encode
    return PieceEncoder(lambda piece: pack_ids(encode(piece.encode())))


def codec(spark: SparkSession, folder: str | None = None, name: str = VOCABULARY):
    """Two functions on columns: text to ids, and ids to text bytes.

    Ids are binary: little-endian unsigned 32-bit integers. Null and empty texts have no ids.
    The vocabulary, which has a fixed size, is sent to the executors once.
    """
    vocabulary = spark.sparkContext.broadcast(Vocabulary(read_ranks(vocabulary_file(name, folder))))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(_encoder(vocabulary).batches(texts), pa.binary())

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        text = vocabulary.value.decode
        return pa.array([text(i.as_py() or b"") for i in ids], pa.binary())

    return encode, decode


def token_digests(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of ids, and digests of ids and decoded text."""
    encode, decode = codec(spark, folder)
    docs = documents(spark, data_dir).select("doc_id", encode(F.col("text")).alias("ids"))
    docs = docs.select("doc_id", "ids", decode(F.col("ids")).alias("decoded"))
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
