"""Substring dedup: passages that already occur in an earlier document are cut out.

A window is ``length`` words in a row. A word goes if any window around it also occurs in a
document with a smaller id. Matching is done by suffix automata:

1. In each window, the run of 25 words with the smallest hash is its anchor. Equal windows have
   equal anchors, so only texts around shared anchors need to be looked at.
2. The first document with an anchor is the reference for all others that have it. A suffix
   automaton of its text around its anchors is built where these others are, and each is streamed
   through it. The matching statistics give the longest match that ends at each word. A reference
   is one document's text, so an automaton's size is bounded; a reference that very many documents
   share is repeated, and the documents are dealt out among its copies.
3. Windows that the reference lacks may still be shared by later documents, as in edited copies.
   These few are compared with each other by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.grouped import beside, sorted_groups
from stratum.llm.tables import documents, saved
from stratum.llm.words import blocks, windows

LENGTH, ANCHOR = 50, 25


class SuffixAutomaton:
    """All substrings of some word sequences.

    ``next`` has the transitions of each state, ``link`` its longest suffix in another state and
    ``length`` its longest string.
    """

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.last = [-1], [0], 0

    def _state(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def add(self, word) -> None:
        new, at = self._state(self.length[self.last] + 1, 0, {}), self.last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            to = self.next[at][word]
            if self.length[to] > self.length[at] + 1:
                copy = self._state(self.length[at] + 1, self.link[to], dict(self.next[to]))
                self.link[to] = copy
                while at >= 0 and self.next[at].get(word) == to:
                    self.next[at][word] = copy
                    at = self.link[at]
                to = copy
            self.link[new] = to
        self.last = new

    def matches(self, words: list) -> Iterator[int]:
        """For each word, the length of the longest match that ends there."""
        at = size = 0
        for word in words:
            while at and word not in self.next[at]:
                at = self.link[at]
                size = self.length[at]
            if word in self.next[at]:
                at, size = self.next[at][word], size + 1
            yield size


def _anchors(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text's windows: hash, first window, and how many windows in a row have it."""
    runs = windows(hashes, ANCHOR)
    around = np.lib.stride_tricks.sliding_window_view(runs, length - ANCHOR + 1)
    at = around.argmin(1) + np.arange(len(around))
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return runs[at[first]].view(np.int64), first, np.diff(np.r_[first, len(at)])


def _find_anchors(length: int):
    fields = [T.StructField("anchor", T.LongType()), T.StructField("first", T.IntegerType()), T.StructField("windows", T.IntegerType())]

    @F.arrow_udf(T.ArrayType(T.StructType(fields)))
    def find(texts: pa.Array) -> pa.Array:
        found, ends = [], [0]
        for block in blocks(texts):
            for a, b in zip(block.bounds, block.bounds[1:]):
                if b - a >= length:
                    found.append(_anchors(block.hashes[a:b], length))
                ends.append(ends[-1] + (len(found[-1][0]) if b - a >= length else 0))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        kinds = [pa.int64(), pa.int32(), pa.int32()]
        rows = pa.StructArray.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)], [f.name for f in fields])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return find


def _sections(length: int):
    """Cut the text around anchors out of a document; windows in a row with one reference stay together."""
    fields = [T.StructField("ref", T.LongType()), T.StructField("first", T.IntegerType()), T.StructField("words", T.BinaryType())]

    @F.arrow_udf(T.ArrayType(T.StructType(fields)))
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        wanted = places.to_pylist()
        for block in blocks(texts):
            for a, b in zip(block.bounds, block.bounds[1:]):
                rows: list[list[int]] = []
                for place in sorted(wanted[len(out)], key=lambda p: (p["ref"], p["first"])):
                    if rows and rows[-1][0] == place["ref"] and rows[-1][2] == place["first"]:
                        rows[-1][2] += place["windows"]
                    else:
                        rows.append([place["ref"], place["first"], place["first"] + place["windows"]])
                out.append([{"ref": r, "first": f, "words": block.data[block.start[a + f] : block.end[a + e + length - 2]].tobytes()} for r, f, e in rows])
        return pa.array(out, pa.list_(pa.struct([("ref", pa.int64()), ("first", pa.int32()), ("words", pa.binary())])))

    return cut


def _judge(length: int):
    """Stream the sections of a group past the automaton of its reference."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["ref", "part"]):
            rows = group.to_pylist()
            automaton = SuffixAutomaton()
            for number, row in enumerate(r for r in rows if r["is_reference"]):
                for word in row["words"].split():
                    automaton.add(word)
                automaton.add(number)  # no word: matches end where a section ends
            members = [r for r in rows if not r["is_reference"]]
            hashes = []
            for block in blocks(pa.array([r["words"] for r in members], pa.binary())):
                hashes += [windows(block.hashes[a:b], length) for a, b in zip(block.bounds, block.bounds[1:])]
            out = []
            for row, own in zip(members, hashes):
                found = np.fromiter(automaton.matches(row["words"].split()), np.int64)[length - 1 :] >= length
                edges = np.flatnonzero(np.diff(np.r_[False, found, False]))
                spans = [{"first": row["first"] + a, "end": row["first"] + b + length - 1} for a, b in edges.reshape(-1, 2).tolist()]
                left = np.flatnonzero(~found)
                out.append({"doc_id": row["doc_id"], "text_id": row["text_id"], "spans": spans, "left": own[left].view(np.int64).tolist(), "left_at": (left + row["first"]).tolist()})
            yield pa.RecordBatch.from_pylist(out, schema)

    span = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("spans", span), ("left", pa.list_(pa.int64())), ("left_at", pa.list_(pa.int32()))])
    return judge


@F.arrow_udf(T.StructType([T.StructField("text", T.BinaryType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out, n_words, n_removed, marked = [], [], [], spans.to_pylist()
    for block in blocks(texts):
        for a, b in zip(block.bounds, block.bounds[1:]):
            i = len(out)
            text = texts[i].as_py()
            n_words.append(int(b - a))
            gone = np.zeros(b - a + 1, np.int64)
            for span in marked[i] or ():
                gone[span["first"]] += 1
                gone[span["end"]] -= 1
            gone = np.cumsum(gone) > 0
            n_removed.append(int(gone.sum()))
            if n_removed[-1]:
                offset = int(block.start[a]) - (len(text) - len(text.lstrip(b" \t\n\r\x0b\x0c")))
                kept, at = [], 0
                for first, end in np.flatnonzero(np.diff(np.r_[False, gone])).reshape(-1, 2).tolist():
                    kept.append(text[at : int(block.start[a + first]) - offset])
                    at = int(block.end[a + end - 1]) - offset
                text = b"".join([*kept, text[at:]])
            out.append(text)
    return pa.StructArray.from_arrays([pa.array(out, pa.binary()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["text", "n_words", "n_removed"])


def remove_shared_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut repeated passages out of ``text`` and add n_words and n_removed; all rows stay.

    Windows are judged on the texts as given. Null texts stay null. Rows with a null doc_id are
    neither cut nor compared with. Rows with the same doc_id are not earlier than one another.
    Existing columns n_words and n_removed are replaced.
    """
    text_id = F.xxhash64("text")
    usable = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_id.alias("text_id"), F.col("text").cast("binary").alias("text")).where("doc_id is not null and text is not null")
    anchors = usable.select("doc_id", "text_id", F.explode(_find_anchors(length)("text")).alias("a")).select("doc_id", "text_id", "a.*")
    anchors = saved(anchors, "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("ref"), F.max("doc_id").alias("last")).where("ref < last").drop("last")
    places = anchors.join(shared, "anchor").groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("ref", "first", "windows")).alias("places"))
    sections = usable.join(places, ["doc_id", "text_id"]).select("doc_id", "text_id", F.explode(_sections(length)("text", "places")).alias("s"))
    sections = saved(sections.select("s.ref", "doc_id", "text_id", "s.first", "s.words"), "sections")

    judged = beside(sections.where("doc_id <> ref"), sections.where("doc_id = ref"), most=500)
    judged = saved(judged.mapInArrow(_judge(length), "doc_id long, text_id long, spans array<struct<first: int, end: int>>, left array<long>, left_at array<int>"), "matches")

    left = judged.select("doc_id", "text_id", F.explode(F.arrays_zip("left", "left_at")).alias("w")).select("doc_id", "text_id", F.col("w.left").alias("window"), F.col("w.left_at").alias("first"))
    earliest = left.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("last")).where("earliest < last").drop("last")
    late = left.join(earliest, "window").where("doc_id > earliest").select("doc_id", "text_id", F.struct("first", (F.col("first") + length).alias("end")).alias("span"))
    spans = judged.select("doc_id", "text_id", F.explode("spans").alias("span")).unionByName(late)
    spans = spans.groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id")).agg(F.collect_list("span").alias("_spans"))

    same = (docs["doc_id"].cast("long") == F.col("_doc_id")) & (text_id == F.col("_text_id"))
    cut = docs.join(spans, same, "left").withColumn("_cut", _cut(F.col("text").cast("binary"), F.col("_spans")))
    others: list[Column] = [F.col("_cut.text").cast("string").alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return cut.select(*others, "_cut.n_words", "_cut.n_removed")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has; digests of the words that stay."""
    cut = remove_shared_passages(documents(spark, data_dir).select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
