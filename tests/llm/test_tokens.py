"""Encoding, records and packing against the tokenizers library, on made-up texts."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from growlake.llm import bpe, packing, records
from growlake.llm.encoding import tokenizer_file

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"
TEXTS = [
    None, "", " ", "a  b \n c\t\td \n", "it's 12 345!! <|endoftext|> x<|startoftext|>ΑΣ ΟΣ", "é\u00a0é  x\u3000y \x1c z\x85q",
    "a" * 5000, "\u0301abc \U0001f600\U0001f600 'S 'll", "İI ß ﬁ", "The same text, twice.", "The same text, twice.", "many words here " * 700,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, key int")


def expected(name, end=()):
    tokenizer = Tokenizer.from_file(tokenizer_file(name, os.environ["TOKENIZER_DIR"]))
    return {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, *end] for i, text in enumerate(TEXTS)}


def test_bpe_equals_the_tokenizer_and_decodes(documents):
    path = tokenizer_file(WORDS)
    tokenizer, wanted = Tokenizer.from_file(path), expected(WORDS)
    found = bpe.decode_ids(bpe.encode_texts(documents, path), path).collect()
    assert {row.doc_id: row.ids for row in found} == wanted
    assert all(row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False) for row in found)


def test_merges_take_the_leftmost_pair_of_lowest_rank():
    vocabulary = {"a": 0, "b": 1, "ab": 2, "aa": 3, "aab": 4}
    table = bpe.MergeTable(vocabulary, ["a a", "a b", "aa b"])
    merged = bpe.merge_words(np.array([[0, 0, 0, 1], [0, 1, -1, -1], [1, 1, 1, 1]]), table)
    assert [[x for x in row if x >= 0] for row in merged.tolist()] == [[3, 2], [2], [1, 1, 1, 1]]


def test_records_come_back_whole(spark, documents, table_dir):
    wanted = expected(BYTES, [0])
    records.write_records(documents, f"{table_dir}/shards", tokenizer_file(BYTES), end_id=0, shard_bytes=4000)
    index = records.with_starts(records.index_records(spark, f"{table_dir}/shards")).orderBy("key").collect()
    before = 0
    for row in index:
        ids = np.array(wanted[row.key], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)
    assert [row.key for row in index] == sorted(wanted)
    some = spark.createDataFrame(index).where("key in (9, 4)")
    assert {row.key: len(row.frame) for row in records.records_at(spark, f"{table_dir}/shards", some).collect()} == {row.key: row.size for row in index if row.key in (4, 9)}


def test_damaged_records_are_refused():
    good = records.frame(b"12345678payload") + b"\n"
    assert [payload for _, payload in records.frames(good + good)] == [b"12345678payload"] * 2
    for place in (0, 14, len(good) - 3):
        damaged = bytearray(good)
        damaged[place] ^= 1
        with pytest.raises(ValueError):
            list(records.frames(bytes(damaged)))


def test_packing_fills_sequences_without_gaps(documents):
    wanted = expected(BYTES, [2])
    pieces = packing.pack_documents(documents, tokenizer_file(BYTES), end_id=2, capacity=64, open_bins=4).toPandas()
    for key, rows in pieces.groupby("doc_id"):
        rows = rows.sort_values("piece")
        assert np.frombuffer(b"".join(rows["ids"]), "<u4").tolist() == wanted[key]
        assert (rows["length"].iloc[1:] == 64).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ends - ordered["length"] == ordered["offset"]).all() and ends.max() <= 64


def test_best_fit_takes_the_tightest_bin():
    bins = packing.OpenBins(10, 2, 0)
    assert [bins.place(n) for n in (6, 7, 3, 4, 5, 10, 5)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0), (2, 5)]


def test_empty_tables_give_no_rows(spark, documents, table_dir):
    none = documents.where("doc_id < 0")
    assert bpe.encode_texts(none, tokenizer_file(WORDS)).count() == 0
    assert packing.pack_documents(none, tokenizer_file(BYTES), end_id=2).count() == 0
