"""Token ids of whole texts, remembering what pieces encode to.

Byte-level vocabularies encode each match of a split pattern by itself. Words repeat, so a
worker keeps the ids of the pieces that it has met and asks the encoder only for new ones. The
memory is bounded: it starts afresh when it is full.
"""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary, finalize

import pyarrow as pa
import regex

#: The split pattern of the byte-level vocabularies; blanks are Unicode's White_Space.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: How byte-level vocabularies write the bytes that are no visible Latin-1 characters: from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


def pack_ids(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Memory(dict):
    """Keeps what ``find`` gives for each key."""

    def __init__(self, find: Callable[[str], bytes | None]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes | None:
        found = self[key] = self.find(key)
        return found


class PieceEncoder:
    """encode: the ids of one piece, as little-endian unsigned 32-bit integers."""

    def __init__(self, encode: Callable[[str], bytes], most: int = 1_000_000):
        self.split = regex.compile(PATTERN).findall
        self.pieces, self.words, self.most = _Memory(encode), _Memory(self._word), most

    def forget(self) -> None:
        self.pieces.clear()
        self.words.clear()

    def _joined(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, pieces))

    def _word(self, word: str) -> bytes | None:
        """The ids of a space and a word, or None if another blank beside the space may change its piece."""
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha():
            return self._joined(self.split(f" {word}"))
        if len(letters) < len(word):  # most words are letters, then punctuation
            return self.words[letters] + self.pieces[word[len(letters) :]]
        piece = f" {word}"  # kept as a word only, not as a piece too
        return self.pieces.get(piece) or self.pieces.find(piece)

    def ids(self, text: str) -> bytes:
        """The ids of a text.

        A space between two other characters that are not blank always starts a piece, so the text
        is cut there first. A text with other blanks beside a space goes through the pattern whole.
        """
        if len(self.pieces) + len(self.words) > self.most:
            self.forget()
        first, *words = text.split(" ")
        ids = list(map(self.words.__getitem__, words))
        if first[-1:].isspace() or not all(ids):
            return self._joined(self.split(text))
        return self._joined(self.split(first)) + b"".join(ids)

    def batches(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of an Arrow array; null has none."""
        return (self.ids(text.as_py() or "") for text in texts)


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary's content; folder: where it lies, else the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


_encoders: WeakKeyDictionary = WeakKeyDictionary()


def library_encoder(vocabulary) -> PieceEncoder:
    """An encoder by the tokenizers library. vocabulary: a broadcast of the content of its JSON file.

    A worker keeps the encoder as long as the broadcast. Spark drops that when the worker turns to
    tasks that do not use it, and what the encoder remembers, often 200 MB, goes with it.
    """
    if vocabulary not in _encoders:
        _encoders[vocabulary] = encoder = _library_encoder(vocabulary.value)
        finalize(vocabulary, encoder.forget)
    return _encoders[vocabulary]


def _library_encoder(content: bytes) -> PieceEncoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())

    tokenize = tokenizer.model.tokenize  # the model alone: texts are in pieces already

    space = chr(BYTE_CHARACTERS[32])

    def encode(piece: str) -> bytes:
        if piece.isascii() and piece[1:].isalpha():  # visible after the first character
            written = piece.replace(" ", space, 1) if piece[0] == " " else piece.translate(BYTE_CHARACTERS)
        else:
            written = piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return pack_ids([t.id for t in tokenize(written)])

    return PieceEncoder(encode)
