"""Token ids in length-delimited binary files with an offset index.

A record is: the payload's length (8 bytes), a masked checksum of the length
(4), the payload, a masked checksum of the payload (4) and a line feed; numbers
are little-endian. The payload is a flag (1 if the document has an id), the id
(8 bytes) and the token ids, of 2 or 4 bytes each. A checksum is a CRC-32,
turned by 15 bits and shifted by a constant, so that records which themselves
hold checksums stay well protected.

The line feed lets Spark's line writer write the files: they are committed task
by task and may lie in any store that Spark knows. Files follow the order of
ids. The index, a separate table, has each record's file, offset, length and
number of tokens before it in the corpus, so records can be read in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordervault.llm.staging import documents, fresh_folder
from ordervault.llm.token_ids import encoder, tokenizer_path
from ordervault.llm.words import text_slices

#: Text bytes that go to one file, whose ids are read back as a whole.
FILE_BYTES = 24_000_000
_HEAD, _ID, _SUM = "<QI", "<Bq", "<I"
_HEAD_SIZE, _ID_SIZE = struct.calcsize(_HEAD), struct.calcsize(_ID)


def masked(data: bytes) -> int:
    """The masked checksum of some bytes."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around a payload, without the line feed that the writer puts after it."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack(_SUM, masked(length)), payload, struct.pack(_SUM, masked(payload))))


def unframe(content: memoryview, offset: int) -> tuple[memoryview, int]:
    """The payload of the record at an offset, and the next record's offset; damage raises ValueError."""
    length, check = struct.unpack_from(_HEAD, content, offset)
    start = offset + _HEAD_SIZE
    if masked(content[offset : offset + 8]) != check:
        raise ValueError(f"damaged record length at byte {offset}")
    payload = content[start : start + length]
    if len(payload) != length or struct.unpack_from(_SUM, content, start + length)[0] != masked(payload):
        raise ValueError(f"damaged record at byte {offset}")
    return payload, start + length + 5


def write_records(docs: DataFrame, folder: str, vocabulary: str, end_id: int, id_bytes: int = 4) -> None:
    """Tokenize documents and write them to ``folder``: record files in ``records``, the index in ``index``.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    ``end_id`` follows each document. Documents are in ascending order of id,
    those without an id first; a null text is an empty document. ``id_bytes``
    is 2 for vocabularies below 65,536 ids. An empty table gives no records.
    """
    dtype = f"<u{id_bytes}"

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary, dtype).encode, np.array([end_id], dtype).tobytes()
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(row, len(texts)).to_pylist()
                frames = [frame(struct.pack(_ID, doc is not None, doc or 0) + tokens + end)
                          for doc, tokens in zip(ids, encode(texts), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["record"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The text's hash parts rows that share an id.
    ordered = docs.withColumn("tie", F.xxhash64("text")).repartitionByRange(size // FILE_BYTES + 1, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    # Spark keeps the bytes as they are when it takes them for a string.
    ordered.mapInArrow(records, "record binary").select(F.col("record").cast("string")).write.text(f"{folder}/records", lineSep="\n")

    heads = _files(docs.sparkSession, folder).mapInArrow(_index(id_bytes), "part long, offset long, tokens_before long, n_tokens long")
    heads.write.parquet(f"{folder}/index")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """The record files as ``part`` (their place in the order) and ``content``."""
    part = F.regexp_extract("path", r"part-(\d+)-[^/]*$", 1).cast("long")
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records").select(part.alias("part"), "content")


def _index(id_bytes: int):
    """Where each record begins, from the lengths alone."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content in zip(batch.column("part").to_pylist(), batch.column("content"), strict=True):
                data, offset, offsets, counts = memoryview(content.as_buffer()), 0, [], []
                while offset < len(data):
                    length = struct.unpack_from(_HEAD, data, offset)[0]
                    offsets.append(offset)
                    counts.append((length - _ID_SIZE) // id_bytes)
                    offset += _HEAD_SIZE + length + 5
                count = np.array(counts, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(count), part, np.int64)), pa.array(offsets, pa.int64()), pa.array(np.cumsum(count) - count), pa.array(count)],
                                                 ["part", "offset", "tokens_before", "n_tokens"])

    return index


def read_records(spark: SparkSession, folder: str, id_bytes: int = 4, seed: int | None = None) -> DataFrame:
    """Read records back, with their checksums verified: ``doc_id, start, n_tokens, ids``.

    ``start`` is the number of tokens of all documents before; ``ids`` are
    unsigned 32-bit. With a ``seed``, files and the records in each are visited
    in an order drawn from it, by the offsets of the index.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start, records in zip(*(batch.column(c) for c in ("content", "file_start", "records")), strict=True):
                data, first = memoryview(content.as_buffer()), start.as_py()
                offsets, before = (records.values.field(c).to_numpy() for c in ("offset", "tokens_before"))
                for at in range(0, len(offsets), 1000):
                    rows = []
                    for offset, skipped in zip(offsets[at : at + 1000].tolist(), before[at : at + 1000].tolist(), strict=True):
                        payload, _ = unframe(data, offset)
                        known, doc = struct.unpack_from(_ID, payload)
                        ids = np.frombuffer(payload, f"<u{id_bytes}", offset=_ID_SIZE)
                        rows.append((doc if known else None, first + skipped, len(ids), ids.astype("<u4").tobytes()))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                                                     ["doc_id", "start", "n_tokens", "ids"])

    index = spark.read.parquet(f"{folder}/index")
    order = F.struct((F.col("offset") if seed is None else F.xxhash64("part", "offset", F.lit(seed))).alias("turn"), "offset", "tokens_before")
    files = index.groupBy("part").agg(F.array_sort(F.collect_list(order)).alias("records"))
    # One row per file: their number follows from FILE_BYTES.
    starts = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("file_start"))
    found = _files(spark, folder).join(files.join(starts, "part"), "part")
    if seed is not None:
        found = found.orderBy(F.xxhash64("part", F.lit(seed)))
    return found.select("content", "file_start", "records").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_records(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole document table as record files and report each document as read back."""
    folder = fresh_folder(spark, "token-records")
    write_records(documents(spark, sf_dir), folder, tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1, id_bytes=2)
    return read_records(spark, folder, id_bytes=2).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
