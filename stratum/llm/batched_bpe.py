"""BPE encoding in merge rounds over many words at once, and decoding.

The symbols of all new words of a batch lie in one flat array. In each round every word merges its
pair of lowest rank, wherever the word has it. A pair's rank is found by binary search over the
sorted keys of all merges, so a round is a handful of numpy steps for any number of words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.tables import documents
from stratum.llm.tokens import BYTE_CHARACTERS, PATTERN, pack_ids, vocabulary_file

VOCABULARY = "byte_bpe_50k.json"

#: The rank of a pair that no merge has, and of a word's last symbol, which starts no pair.
NO_MERGE = np.int32(2**31 - 1)
#: Symbols that are merged together: bounds the memory for any number of new words.
MOST_SYMBOLS = 1 << 20
#: Characters of the texts whose new words are looked for together.
MOST_CHARACTERS = 1 << 20
#: Spaces with no other blank beside them.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class MergeTable:
    """The merges of a byte-level vocabulary file of the tokenizers library.

    Each merge must make a new entry from earlier ones, as trained vocabularies do. A pair with
    the new entry then always ranks after the merge that made it, so a word may merge all places
    of its lowest pair in one round.
    """

    def __init__(self, content: bytes):
        file = json.loads(content)
        ids, merges = file["model"]["vocab"], [tuple(m.split(" ") if isinstance(m, str) else m) for m in file["model"]["merges"]]
        made = {a + b: rank for rank, (a, b) in enumerate(merges)}
        if len(made) < len(merges) or any(max(made.get(a, -1), made.get(b, -1)) >= rank for rank, (a, b) in enumerate(merges)):
            raise ValueError("each merge must make a new entry from earlier ones")
        self.first = np.array([ids[chr(BYTE_CHARACTERS.get(b, b))] for b in range(256)], np.int32)
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges] or [-1], np.int64)
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]
        self.merged = np.array([ids[a + b] for a, b in merges] or [0], np.int32)
        self.byte_ranks = self.ranks(np.repeat(self.first, 256), np.tile(self.first, 256)).reshape(256, 256)
        byte = {character: value for value, character in BYTE_CHARACTERS.items()}
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens") or []}
        self.entries = {i: bytes(byte.get(ord(c), ord(c)) for c in entry) for entry, i in ids.items() if entry not in self.special}
        self.entries |= {i: entry.encode() for entry, i in self.special.items()}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NO_MERGE)

    def encode(self, words: list[bytes]) -> tuple[bytes, np.ndarray]:
        """The ids of all words, as little-endian unsigned 32-bit integers, and the byte at which each word's begin; last, their end."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        before = np.cumsum(sizes) - sizes
        packed, counts, start = [], [np.zeros(1, np.int64)], 0
        while start < len(words):
            end = max(start + 1, int(np.searchsorted(before + sizes, before[start] + MOST_SYMBOLS, "right")))
            ids, count = self._merge(b"".join(words[start:end]), sizes[start:end])
            packed.append(ids)
            counts.append(count)
            start = end
        return b"".join(packed), 4 * np.cumsum(np.concatenate(counts))

    def _merge(self, text: bytes, sizes: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids of words that follow each other in ``text``, and how many each has."""
        values = np.frombuffer(text, np.uint8)
        symbols = self.first[values]
        word = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        ranks = np.full(len(symbols), NO_MERGE)
        ranks[:-1] = np.where(word[1:] == word[:-1], self.byte_ranks[values[:-1], values[1:]], NO_MERGE)
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            open_ = np.repeat(lowest < NO_MERGE, sizes)
            if not open_.all():  # words without a further merge leave the array
                done.append((word[~open_], symbols[~open_]))
                sizes, lowest = sizes[lowest < NO_MERGE], lowest[lowest < NO_MERGE]
                symbols, word, ranks = symbols[open_], word[open_], ranks[open_]
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            if not len(at):
                break
            # Of places that overlap, as in "aaaa", every second merges, from the left.
            new_run = np.r_[True, at[1:] != at[:-1] + 1]
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            at -= np.arange(len(at))
            symbols, word, ranks = symbols[stays], word[stays], ranks[stays]
            pairs = np.r_[at, at[at > 0] - 1]
            ranks[pairs] = NO_MERGE
            pairs = pairs[pairs + 1 < len(symbols)]
            pairs = pairs[word[pairs] == word[pairs + 1]]
            ranks[pairs] = self.ranks(symbols[pairs], symbols[pairs + 1])
        owner, ids = (np.concatenate(x) for x in zip(*done)) if done else (word, symbols)
        order = np.argsort(owner, kind="stable")
        return ids[order].astype("<u4").tobytes(), np.bincount(owner, minlength=len(sizes))

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are not UTF-8 become the replacement character."""
        return b"".join(map(self.entries.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


class BatchEncoder:
    """Merges the new words of many texts together, then puts each text's ids together from memory.

    A space between two other characters that are not blank always starts a piece, so texts are cut
    there. The memory has the ids of a space and each word, or None for a word that only appears where
    another blank is beside the space. most: words that are remembered; then the memory starts afresh.
    """

    def __init__(self, table: MergeTable, most: int = 1_000_000):
        self.table, self.most = table, most
        self.words: dict[str, bytes | None] = {}
        self.split = regex.compile(PATTERN).findall
        special = sorted(map(re.escape, table.special), key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(special)})" if special else "(?!)")

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not in memory."""
        if len(self.words) > self.most:
            self.words.clear()
        new = words.difference(self.words)
        odd = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        self.words.update(dict.fromkeys(odd))
        if plain := list(new - odd):
            pieces = self.split(" " + " ".join(plain))
            starts = [i for i, piece in enumerate(pieces) if piece[0] == " "]
            self.words.update(zip(plain, self._joined(pieces, starts)))

    def _joined(self, pieces: list[str], starts: list[int]) -> Iterator[bytes]:
        """The ids of the pieces from each start to the next."""
        ids, begins = self.table.encode([piece.encode() for piece in pieces])
        cuts = begins[[*starts, len(pieces)]].tolist()
        return (ids[a:b] for a, b in zip(cuts, cuts[1:]))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; special tokens are read as text."""
        cut = [text.split(" ") for text in texts]
        self.learn(set().union(*(words[1:] for words in cut)))
        found, pieces, starts, places = [], [], [], []
        for text, words in zip(texts, cut):
            ids = [None, *map(self.words.__getitem__, words[1:])]  # a text's first word has no space before it
            missing = [0]
            if words[0][-1:].isspace() or None in ids[1:]:
                words = BETWEEN_WORDS.split(text)
                ids = [None, *map(self.words.get, words[1:])]
                missing = [at for at, known in enumerate(ids) if known is None]
            for at in missing:
                starts.append(len(pieces))
                places.append((len(found), at))
                pieces += self.split(f" {words[at]}" if at else words[at])
            found.append(ids)
        for (text, at), ids in zip(places, self._joined(pieces, starts)):
            found[text][at] = ids
        return map(b"".join, found)

    def batches(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of an Arrow array; null has none."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text.as_py() or "")
            size += len(waiting[-1])
            if size > MOST_CHARACTERS:
                yield from self._together(waiting)
                waiting, size = [], 0
        yield from self._together(waiting)

    def _together(self, texts: list[str]) -> Iterator[bytes]:
        parts = [self.cut.split(text) for text in texts]
        ids = self.encode([part for text in parts for part in text[::2]])
        for text in parts:
            yield b"".join(pack_ids([self.table.special[part]]) if at % 2 else next(ids) for at, part in enumerate(text))


@lru_cache(maxsize=1)
def _encoder(table) -> BatchEncoder:
    return BatchEncoder(table.value)


def codec(spark: SparkSession, folder: str | None = None, name: str = VOCABULARY):
    """Two functions on columns: text to ids, and ids to text.

    Ids are binary: little-endian unsigned 32-bit integers, as the tokenizers library gives them
    without added special tokens. A special token's own text within a text gets that token's id.
    Null and empty texts have no ids, and no ids (null too) decode to an empty text. Texts of any
    length are encoded whole. The merges, whose number is fixed, are sent to the executors once.
    """
    table = spark.sparkContext.broadcast(MergeTable(vocabulary_file(name, folder)))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(_encoder(table).batches(texts), pa.binary())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        text = table.value.decode
        return pa.array([text(i.as_py() or b"") for i in ids], pa.string())

    return encode, decode


def token_digests(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of ids, and digests of ids and decoded text."""
    encode, decode = codec(spark, folder)
    docs = documents(spark, data_dir).select("doc_id", encode(F.col("text")).alias("ids"))
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )
