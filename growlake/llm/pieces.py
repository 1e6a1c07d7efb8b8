"""Encoding with vocabularies of pieces that mark where words begin.

Such a vocabulary writes a blank as a marker in front of the next word. Where
no piece has a marker behind another character, a text can be cut there, and
its words encode independently. A worker keeps a table of the distinct marked
words it has met: each is segmented once, and a text's ids are those of its
words in their order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from growlake.llm.encoding import text_slices, tokenizer_file

MARKER = "▁"
#: A marked word, its marker as a blank; further ones belong to the word after
#: them. A line break starts a word without a marker.
WORDS = re.compile(r" +[^ \n]*|\n[^ \n]*").findall


def words_are_independent(path: str) -> bool:
    """Whether no piece spans two words and texts are encoded as they stand."""
    with open(path, "rb") as file:
        model = ModelProto.FromString(file.read())
    rules = model.normalizer_spec
    plain = rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
    own = any(piece.type == ModelProto.SentencePiece.USER_DEFINED for piece in model.pieces)
    crossing = any("\n" in piece.piece or MARKER in piece.piece.lstrip(MARKER) for piece in model.pieces)
    return plain and not own and not crossing and not model.trainer_spec.treat_whitespace_as_suffix


class WordTable(dict):
    """Ids of each distinct marked word, packed as little-endian unsigned 32-bit integers.

    The table starts anew when it holds `limit` words, which changes speed
    and never results.
    """

    def __init__(self, path: str, limit: int = 500_000) -> None:
        self.processor = SentencePieceProcessor(model_file=path)
        self.limit, self.cut = limit, words_are_independent(path)
        self.marker = self.processor.piece_to_id(MARKER)
        self.ends = [np.array([one], "<u4").tobytes() for one in (self.processor.bos_id(), self.processor.eos_id())]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self.processor.encode(word) if word else [self.marker]
        if word.startswith("\n"):
            ids = ids[1:]  # the marker that the encoder puts in front
        packed = self[word] = np.array(ids, "<u4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text between the begin and end ids."""
        begin, end = self.ends
        if not text:
            return begin + end
        if not self.cut:
            return begin + np.array(self.processor.encode(text), "<u4").tobytes() + end
        text = " " + text.replace(MARKER, " ")
        if "  " in text:
            words = [word.removeprefix(" ") for word in WORDS(text)]
        else:
            words = text[1:].replace("\n", " \n").split(" ")
        return b"".join([begin, *map(self.__getitem__, words), end])


_tables: dict[str, WordTable] = {}


def word_table(path: str) -> WordTable:
    """The worker's table for a vocabulary file."""
    if path not in _tables:
        _tables[path] = WordTable(path)
    return _tables[path]


def encode_pieces(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return `key` and `ids` of every row, with begin and end ids.

    `ids` are packed little-endian unsigned 32-bit integers. A null or empty
    text has the begin and end ids alone. Repeated rows and null keys stay,
    other columns are left out, and a text of any length is encoded whole.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(path)
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                ids = pa.array(map(table.encode, texts), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), ids], ["key", "ids"])

    columns = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = columns.schema["key"].dataType.simpleString()
    return columns.mapInArrow(encode, f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode_pieces(encoded: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """Return `key`, `ids` and `decoded`, the text of the packed ids; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = word_table(path).processor
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [np.frombuffer(one.as_buffer(), "<u4").tolist() if one.is_valid else [] for one in part.column(1)]
                texts = pa.array([processor.decode(one) for one in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["key", "ids", "decoded"])

    columns = encoded.select(F.col(key).alias("key"), "ids")
    kind = columns.schema["key"].dataType.simpleString()
    return columns.mapInArrow(decode, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return decode_pieces(encoded, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
