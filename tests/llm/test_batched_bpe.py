"""Merge rounds over many words against the tokenizers library. All texts are made up for the tests."""

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratum.llm import batched_bpe
from stratum.llm.tokens import vocabulary_file

ODD = [
    None, "", " ", "  two  blanks ", "a<|endoftext|>b", "<|endoftext|><|endoftext|> x", "<|endoftext", "aaaaaaaaaaaaa " * 5, "\n\n a\t\r\n b ",
    "=====---==== don't I'LL we've", "漢字 é 🙂🙂  x　 y", "﻿\x00\x85 z", "ab" * 20_000, "word " * 20_000, "same text", "same text",
]


@pytest.fixture(scope="module")
def content():
    return vocabulary_file(batched_bpe.VOCABULARY)


def test_ids_and_texts_equal_the_library(spark, content):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("ab cdeé\n.,1'T") for _ in range(rng.randrange(300))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    encode, decode = batched_bpe.codec(spark)
    rows = docs.select("doc_id", encode("text").alias("found")).select("*", decode("found").alias("decoded")).collect()
    library = Tokenizer.from_str(content.decode())
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["found"], "<u4").tolist() == expected
        assert row["decoded"] == library.decode(expected, skip_special_tokens=False)


def test_memory_that_fills_up_changes_nothing(content):
    import pyarrow as pa

    table = batched_bpe.MergeTable(content)
    texts = pa.array([f"word{i} other{i % 7}" for i in range(500)])
    small, large = batched_bpe.BatchEncoder(table, most=10), batched_bpe.BatchEncoder(table)
    batches = [texts.slice(k, 50) for k in range(0, 500, 50)]
    assert [list(small.batches(b)) for b in batches] == [list(large.batches(b)) for b in batches]


def test_new_words_of_many_texts_are_cut_together(content):
    import pyarrow as pa

    encoder, calls = batched_bpe.BatchEncoder(batched_bpe.MergeTable(content)), []
    split = encoder.split
    encoder.split = lambda text: calls.append(text) or split(text)
    texts = [" ".join(f"no{i}.{k}" for k in range(100)) for i in range(3)]
    assert len(list(encoder.batches(pa.array(texts)))) == 3
    assert len(calls) <= 4  # each text's first word, and all others at once


def test_ids_of_broken_utf8_decode_as_the_library_does(content):
    table, library = batched_bpe.MergeTable(content), Tokenizer.from_str(content.decode())
    ids = library.encode("🙂é", add_special_tokens=False).ids[:1]
    assert table.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_merges_out_of_order_are_refused(content):
    file = json.loads(content)
    file["model"]["merges"].reverse()
    with pytest.raises(ValueError):
        batched_bpe.MergeTable(json.dumps(file).encode())
