"""Byte-pair encoding and decoding with a segment tree over adjacent pairs.

Each word holds a tree whose leaves are the merge ranks of its adjacent
symbol pairs. The root is the leftmost pair of lowest rank; merging it
changes three leaves and their ancestors. Words of similar length share one
array, so a step merges one pair in each of thousands of words.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from growlake.llm.encoding import BYTE_OF, ChunkEncoder, text_slices, tokenizer_file

NO_PAIR = np.iinfo(np.int64).max
#: How these vocabularies cut normalised text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same for lower-case text of the first 256 characters, which needs no other normalisation.
LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^\t-\r \x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼-¾]+").findall
BEYOND_LATIN = re.compile(r"[^\x00-\xff]").search
#: Spelling of each byte but the newline, which no word holds.
CHARACTER_OF = {byte: character for character, byte in BYTE_OF.items() if byte != 10}


class MergeTable:
    """Merge ranks of symbol pairs, looked up for whole arrays of pairs."""

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        self.size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or NO_PAIR where the two symbols never merge."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.rank[at], NO_PAIR)


def merge_words(symbols: np.ndarray, table: MergeTable) -> np.ndarray:
    """Merge the rows of `symbols` until no pair is left; -1 marks unused places.

    The width is a power of two. A leaf is rank * width + place, so that the
    smallest leaf is the leftmost pair of lowest rank.
    """
    rows, width = symbols.shape
    symbols = np.hstack([symbols, np.full((rows, 1), -1)])
    after = np.tile(np.arange(1, width + 2), (rows, 1))
    before = np.tile(np.arange(-1, width), (rows, 1))
    place = np.arange(width)

    def leaves(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        ranks = table.ranks(left, right)
        return np.where(ranks == NO_PAIR, NO_PAIR, np.where(ranks == NO_PAIR, 0, ranks) * width + at)

    tree = np.full((rows, 2 * width), NO_PAIR)
    tree[:, width:] = leaves(symbols[:, :-1], symbols[:, 1:], place)
    level = width // 2
    while level:
        tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        level //= 2

    row = np.arange(rows)
    while len(row := row[tree[row, 1] != NO_PAIR]):
        rank, at = np.divmod(tree[row, 1], width)
        gone = after[row, at]
        following = after[row, gone]
        symbols[row, at] = table.merged[rank]
        symbols[row, gone] = -1
        after[row, at] = following
        inner = following < width
        before[row[inner], following[inner]] = at[inner]
        previous = before[row, at]
        has_previous = previous >= 0
        tree[row, width + at] = leaves(symbols[row, at], symbols[row, np.minimum(following, width)], at)
        has_pair = gone < width
        tree[row[has_pair], width + gone[has_pair]] = NO_PAIR
        r, p = row[has_previous], previous[has_previous]
        tree[r, width + p] = leaves(symbols[r, p], symbols[r, at[has_previous]], p)
        changed_row = np.concatenate([row, row[has_pair], r])
        node = (np.concatenate([at, gone[has_pair], p]) + width) // 2
        while node[0]:
            tree[changed_row, node] = np.minimum(tree[changed_row, 2 * node], tree[changed_row, 2 * node + 1])
            node //= 2
    return symbols[:, :-1]


class WordEncoder:
    """Encodes and decodes with a BPE vocabulary that marks the ends of words."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        model = saved["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.table = MergeTable(vocabulary, model["merges"])
        single = [symbol for symbol in vocabulary if len(symbol) == 1]
        top = max(map(ord, single)) + 1
        self.inner, self.last = np.full(top, -1), np.full(top, -1)
        for symbol in single:
            self.inner[ord(symbol)] = vocabulary[symbol]
            self.last[ord(symbol)] = vocabulary.get(symbol + suffix, -1)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = {token.content: np.array([i], "<u4").tobytes() for i, token in added.items()}
        splitter = json.dumps(saved["pre_tokenizer"], ensure_ascii=False)
        self.plain = json.dumps(WORD_PATTERN)[1:-1] in splitter
        self.chunks = ChunkEncoder(self.split, self.encode_chunks, limit=300_000)

    def split(self, text: str) -> list[str]:
        """The normalised words of a text, with special tokens on their own."""
        for token in self.special:
            if token in text:
                head, _, tail = text.partition(token)
                return [*self.split(head), token, *self.split(tail)]
        if self.plain and not BEYOND_LATIN(text):
            return LATIN_WORDS(text.lower())
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [normal[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def encode_chunks(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word, written with a character for each of its bytes."""
        spelled = "\n".join(words).encode().decode("latin-1").translate(CHARACTER_OF).split("\n")
        by_width = defaultdict(list)
        for word in filter(None, spelled):
            by_width[max(2, 1 << (len(word) - 1).bit_length())].append(word)
        found: dict[str, bytes] = {"": b""}
        for width, group in by_width.items():
            step = max(1, 2_000_000 // width)
            for start in range(0, len(group), step):
                found.update(self.encode_words(group[start : start + step], width))
        return [self.special.get(word) or found[other] for word, other in zip(words, spelled)]

    def encode_words(self, words: list[str], width: int) -> Iterator[tuple[str, bytes]]:
        lengths = np.array([len(word) for word in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ends = np.cumsum(lengths)
        symbols = np.full((len(words), width), -1)
        row = np.repeat(np.arange(len(words)), lengths)
        symbols[row, np.arange(len(codes)) - np.repeat(ends - lengths, lengths)] = self.inner[codes]
        symbols[np.arange(len(words)), lengths - 1] = self.last[codes[ends - 1]]
        merged = merge_words(symbols, self.table)
        kept = merged >= 0
        packed, ends = merged[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)) * 4
        starts = [0, *ends[:-1].tolist()]
        return zip(words, (packed[a:b] for a, b in zip(starts, ends.tolist())))


class Decoder:
    """Turns ids back into text, special tokens included."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        vocabulary = saved["model"]["vocab"] | {token["content"]: token["id"] for token in saved["added_tokens"]}
        self.tokens = np.full(max(vocabulary.values()) + 1, "", object)
        self.tokens[list(vocabulary.values())] = list(vocabulary)
        self.tokenizer = Tokenizer.from_file(path) if saved["decoder"] else None

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined by blanks, unless the vocabulary file names a decoder."""
        if self.tokenizer is None:
            return " ".join(self.tokens[ids])
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encode_texts(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return `key` and `ids` (array of int) of every row; a null or empty text has no ids.

    Repeated rows stay, other columns are left out, and a text of any length
    is encoded whole.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                packed = encoder.chunks.encode(texts)
                offsets = np.cumsum([0, *(len(one) // 4 for one in packed)]).astype("i4")
                ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), "<i4"))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), ids], ["key", "ids"])

    columns = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = columns.schema["key"].dataType.simpleString()
    return columns.mapInArrow(encode, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """Return `key`, `ids` and `decoded`, the text of the ids; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [decoder.decode(np.asarray(row.values, "i4")) if row.is_valid else "" for row in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["key", "ids", "decoded"])

    columns = encoded.select(F.col(key).alias("key"), "ids")
    kind = columns.schema["key"].dataType.simpleString()
    return columns.mapInArrow(decode, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = tokenizer_file("word_bpe_49k.json")
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return decode_ids(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
