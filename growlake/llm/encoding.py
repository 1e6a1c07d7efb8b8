"""Batch text encoding with a cache over the chunks of text between which a
tokenizer never merges. Natural text repeats its words, so a worker encodes
each distinct chunk once and joins the packed ids of the chunks of a text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

#: Characters of text handled together; bounds a worker's memory.
SLICE_CHARS = 2_000_000

CHUNKS = re.compile(r"[ \n]*[^ \n]+|[ \n]+").findall
#: How byte-level vocabularies cut a text before merging.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The character that stands for each byte in such files: printable ones stand for themselves.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
HIDDEN = [byte for byte in range(256) if byte not in PRINTABLE]
BYTE_OF = {chr(byte): byte for byte in PRINTABLE} | {chr(256 + i): byte for i, byte in enumerate(HIDDEN)}
OTHER_SPACE = re.compile(r"[^\S \n]").search


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about SLICE_CHARS characters with their first row; null counts as empty."""
    start, held, size = 0, [], 0
    for row, text in enumerate(texts):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= SLICE_CHARS:
            yield start, held
            start, held, size = row + 1, [], 0
    if held:
        yield start, held


class ChunkEncoder:
    """Turns texts into ids packed as little-endian unsigned 32-bit integers.

    `split` cuts a text into chunks that encode independently; `encode_chunks`
    returns the packed ids of each new chunk. The cache holds `limit` chunks
    and starts anew when full, which changes speed and never results.
    """

    def __init__(
        self,
        split: Callable[[str], list[str]],
        encode_chunks: Callable[[list[str]], list[bytes]],
        limit: int = 500_000,
    ) -> None:
        self.split, self.encode_chunks, self.limit = split, encode_chunks, limit
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [self.split(text) for text in texts]
        seen = set().union(*pieces)
        new = seen - self.known.keys()
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            new = seen
        chunks = list(new)
        self.known.update(zip(chunks, self.encode_chunks(chunks)))
        return [b"".join(map(self.known.__getitem__, piece)) for piece in pieces]


class PackedPieces(dict):
    """Packed ids of chunks of text under a byte-level BPE vocabulary, encoded on first use."""

    def __init__(self, path: str, limit: int = 300_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.limit = limit
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.special = [token.content for token in self.whole.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        ranks = {bytes(map(BYTE_OF.__getitem__, token)): i for token, i in vocabulary.items()}
        self.pieces = tiktoken.Encoding(path, pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        packed = self[chunk] = array("I", self.pieces.encode_ordinary(chunk)).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers.

        Chunks are a run of blanks and newlines and the characters after it:
        no token holds a blank after another character. Texts with special
        tokens or other white space are encoded whole.
        """
        if OTHER_SPACE(text) or any(token in text for token in self.special):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, CHUNKS(text)))


_pieces: dict[str, PackedPieces] = {}


def byte_level_encoder(path: str) -> Callable[[str], bytes]:
    """The worker's encoder for a byte-level BPE file, whose ids must follow its merge order."""
    if path not in _pieces:
        _pieces[path] = PackedPieces(path)
    return _pieces[path].encode
