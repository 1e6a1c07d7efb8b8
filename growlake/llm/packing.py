"""Packing of token sequences into fixed-length training sequences.

Every task packs the documents it reads by bounded-space online best-fit:
it keeps a fixed number of open bins, files each under its free space, and
finds the tightest bin that fits by one look at a bitset of the free spaces
in use. When too many are open, the fullest closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growlake.llm.encoding import byte_level_encoder, text_slices, tokenizer_file

#: Sequence numbers of a task start at its partition number times this.
SEQUENCES_PER_TASK = 1 << 40


class OpenBins:
    """Best-fit over at most `limit` open bins of `capacity` tokens."""

    def __init__(self, capacity: int, limit: int, first: int) -> None:
        self.capacity, self.limit, self.next = capacity, limit, first
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by free space
        self.in_use = 0  # bit f is set while a bin has f tokens free
        self.open = 0

    def take(self, free: int) -> int:
        """Take a bin with `free` tokens left out of the index."""
        found = self.bins[free].pop()
        if not self.bins[free]:
            self.in_use ^= 1 << free
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Return the sequence and the offset in it where `length` tokens go."""
        fitting = self.in_use >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self.take(free)
        else:
            free, sequence = self.capacity, self.next
            self.next += 1
        left = free - length
        if left:
            self.bins[left].append(sequence)
            self.in_use |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self.take((self.in_use & -self.in_use).bit_length() - 1)
        return sequence, self.capacity - free


def pack_documents(
    documents: DataFrame,
    path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = 1024,
    open_bins: int = 512,
) -> DataFrame:
    """Encode each text, end it with `end_id` and pack it into sequences of `capacity` tokens.

    Returns one row per piece: `key`, `piece` (from 0), `start` (the ids of
    its document before it), `length`, `ids` (packed little-endian unsigned
    32-bit integers), `sequence_id` and `offset`. Only documents longer than
    `capacity` are cut; all their pieces but the first are full. A null or
    empty text is the end id alone, repeated rows are packed each on its own,
    and an empty table gives no rows. Other columns are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(path)
        end = end_id.to_bytes(4, "little")
        bins = OpenBins(capacity, open_bins, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        for batch in batches:
            for first_row, texts in text_slices(batch.column(1)):
                rows, pieces, starts, lengths, parts, sequences, offsets = [], [], [], [], [], [], []
                for row, document in enumerate(texts, first_row):
                    ids = encode(document) + end
                    total = len(ids) // 4
                    start, stop, piece = 0, (total - 1) % capacity + 1, 0
                    while start < total:
                        sequence, offset = bins.place(stop - start)
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(stop - start)
                        parts.append(ids[4 * start : 4 * stop])
                        sequences.append(sequence)
                        offsets.append(offset)
                        start, stop, piece = stop, stop + capacity, piece + 1
                columns = [batch.column(0).take(pa.array(rows)), pa.array(pieces, pa.int32())]
                columns += [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())]
                columns += [pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "piece", "start", "length", "ids", "sequence_id", "offset"])

    columns = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = columns.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    return columns.mapInArrow(pack, schema).withColumnRenamed("key", key)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in 1024-token sequences, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
