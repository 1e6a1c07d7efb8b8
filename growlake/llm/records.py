"""Token sequences as framed binary records, with an offset index.

A shard file is a series of frames:

    payload length    8 bytes, little-endian
    masked checksum   4 bytes, of the length's bytes
    payload           key (8 bytes, signed), then the ids (2 or 4 bytes each)
    masked checksum   4 bytes, of the payload
    newline           1 byte

The checksum is CRC-32, rotated right by 15 bits plus a constant, so that
data which itself holds checksums is still checked well. Frames are written
by Spark's own committed file writer: a task that is lost and run again
leaves no half-written or doubled shard, on any file system Spark reaches.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growlake.llm.encoding import byte_level_encoder, text_slices, tokenizer_file
from growlake.llm.staging import new_folder, staged

MASK_DELTA = 0xA282EAD8
HEAD, TAIL = struct.Struct("<QI"), struct.Struct("<I")
#: Bytes of a frame besides its payload.
FRAME_BYTES = HEAD.size + TAIL.size + 1


def masked_checksum(data: bytes) -> int:
    """CRC-32 of `data`, rotated and shifted."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """Frame a payload, all but the newline that ends it."""
    length = len(payload).to_bytes(8, "little")
    return length + TAIL.pack(masked_checksum(length)) + payload + TAIL.pack(masked_checksum(payload))


def frames(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and payload of every frame of a shard; raises ValueError on a damaged one."""
    at, size = 0, len(content)
    while at < size:
        length, head_check = HEAD.unpack_from(content, at)
        if head_check != masked_checksum(content[at : at + 8]):
            raise ValueError(f"damaged length at byte {at}")
        start = at + HEAD.size
        payload = content[start : start + length]
        if content[start + length : start + length + 5] != TAIL.pack(masked_checksum(payload)) + b"\n":
            raise ValueError(f"damaged record at byte {at}")
        yield at, payload
        at += length + FRAME_BYTES


def write_records(
    documents: DataFrame,
    folder: str,
    path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    id_bytes: int = 2,
    shard_bytes: int = 16_000_000,
) -> None:
    """Encode every text, end it with `end_id` and write the records in ascending key order.

    Shards hold key ranges of about `shard_bytes` of text each. Keys must be
    whole numbers and not null; rows that repeat a key each get a record. A
    null or empty text is the end id alone. An empty table writes no shard.
    `id_bytes` is 2 for vocabularies of up to 65,536 ids, else 4.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(path)
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                keys = batch.column(0).slice(start, len(texts)).to_pylist()
                found = []
                for one, document in zip(keys, texts):
                    ids = np.frombuffer(encode(document), "<u4")
                    found.append(frame(struct.pack("<q", one) + np.append(ids, end_id).astype(f"<u{id_bytes}").tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["frame"])

    columns = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    size = columns.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = columns.repartitionByRange(int(size // shard_bytes) + 1, "key").sortWithinPartitions("key")
    # The text writer passes the bytes of a string on as they are.
    ordered.mapInArrow(write, "frame binary").select(F.col("frame").cast("string")).write.text(folder)


def read_records(spark: SparkSession, folder: str, id_bytes: int = 2) -> DataFrame:
    """Read all shards back: `path`, `offset` and `size` of the frame, `key`, and `ids`.

    `ids` are packed little-endian unsigned 32-bit integers. A damaged record
    fails the read.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                held, size = [], 0
                for at, payload in frames(content.as_py()):
                    ids = np.frombuffer(payload, f"<u{id_bytes}", offset=8).astype("<u4").tobytes()
                    held.append((shard, at, len(payload) + FRAME_BYTES, struct.unpack_from("<q", payload)[0], ids))
                    size += len(ids)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held))), names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held))), names)

    names = ["path", "offset", "size", "key", "ids"]
    shards = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return shards.mapInArrow(parse, "path string, offset long, size long, key long, ids binary")


def index_records(spark: SparkSession, folder: str, id_bytes: int = 2) -> DataFrame:
    """The offset index of a folder of shards, written beside them and read back.

    Per record: `path`, `offset`, `size`, `key`, `n_tokens` and `ids_crc32`.
    Any subset or order of its rows can be read with `records_at`.
    """
    records = read_records(spark, folder, id_bytes)
    return staged(
        records.select("path", "offset", "size", "key", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")),
        "record-index",
    )


def records_at(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The frames that the rows of an offset index point at, each as `key` and `frame`."""
    shards = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return shards.join(wanted, "path").select("key", F.expr("substring(content, int(offset) + 1, int(size))").alias("frame"))


def with_starts(index: DataFrame) -> DataFrame:
    """Add `start`, the ids of all records before each one in key order.

    Shards hold disjoint key ranges, so the sum runs within each shard and
    over one row per shard.
    """
    shards = index.groupBy("path").agg(F.min("key").alias("first"), F.sum("n_tokens").alias("held"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("path", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base"))
    inner = Window.partitionBy("path").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    within = index.withColumn("within", F.coalesce(F.sum("n_tokens").over(inner), F.lit(0)))
    return within.join(shards, "path").withColumn("start", F.col("base") + F.col("within")).drop("base", "within")


def record_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document as a record, read the shards back and return place and checksum of each."""
    shards = new_folder(spark, "token-records")
    write_records(spark.read.parquet(f"{folder}/documents.parquet"), shards, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return with_starts(index_records(spark, shards)).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")
