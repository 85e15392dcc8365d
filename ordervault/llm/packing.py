"""Best-fit packing of tokenized documents into training sequences.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths). Pieces are placed from the longest to the shortest.
Of the open sequences with room in every dimension, a piece goes to the one
whose weighted residual is smallest afterwards (``norm``), or whose residual has
the largest weighted dot product with the piece (``dot``).

Each task packs its own documents in blocks of bounded size, so nothing is
shuffled and memory does not grow with the data. A block leaves at most a few
sequences part-filled among thousands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervault.llm.staging import documents
from ordervault.llm.token_ids import encoder, tokenizer_path
from ordervault.llm.words import text_slices

#: Pieces and bytes of ids that are packed together.
BLOCK_PIECES, BLOCK_BYTES = 20_000, 96_000_000
_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def assign_sequences(lengths: np.ndarray, capacities: tuple[int, int, int], weights: tuple[float, float, float],
                     select: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece, by vector best-fit in descending length."""
    limit, weight = np.array(capacities, float), np.array(weights)
    room = np.zeros((3, 1024))
    open_, used = np.zeros(1024, np.int64), 0  # sequence numbers of the columns of room
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        left = room[:, :used]
        fits = np.flatnonzero((left[0] >= need[0]) & (left[1] >= 1) & (left[2] >= need[2]))
        if len(fits):
            share = left[:, fits] / limit[:, None]
            if select == "norm":
                at = fits[np.argmin(((share - (need / limit)[:, None]) ** 2 * weight[:, None]).sum(axis=0))]
            else:
                at = fits[np.argmax((share * (need / limit * weight)[:, None]).sum(axis=0))]
        else:
            if used == room.shape[1]:
                room, open_ = np.concatenate([room, np.zeros_like(room)], axis=1), np.concatenate([open_, np.zeros_like(open_)])
            at = used
            room[:, at], open_[at] = limit, count
            used, count = used + 1, count + 1
        sequence[i], offset[i] = open_[at], capacities[0] - room[0, at]
        room[:, at] -= need
        if room[0, at] < 1 or room[1, at] < 1:  # full: the last open one takes its column
            used -= 1
            room[:, at], open_[at] = room[:, used], open_[used]
    return sequence, offset


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, max_tokens: int, max_documents: int | None = None,
                   max_attention: int | None = None, weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
                   select: str = "norm") -> DataFrame:
    """Tokenize documents and pack them into as few sequences as best-fit finds.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    ``end_id`` follows each document. A sequence has at most ``max_tokens`` tokens
    and ``max_documents`` pieces, whose squared lengths sum to ``max_attention``
    at most. A document too long for one sequence is cut into full pieces, with
    the rest as its first piece. Returns a row per
    piece: ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` (its place there). A null text is an empty
    document of one token; rows without an id, and rows that share one, are
    packed like all others. An empty table gives an empty result.
    """
    capacities = max_tokens, max_documents or max_tokens, max_attention or max_tokens**2
    # The attention cost of one full piece must fit, or it could never be placed.
    piece = min(max_tokens, math.isqrt(capacities[2]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        end, width = np.array([end_id], "<u4").tobytes(), 4 * piece
        number = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        held = 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            sequence, offset = assign_sequences(np.array([r[3] for r in rows], np.int64), capacities, weights, select)
            columns = [list(c) for c in zip(*rows, strict=True)]
            for at in range(0, len(rows), 2000):
                part = [c[at : at + 2000] for c in (*columns, sequence + number, offset)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(part, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()), strict=True)],
                    ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
            number += int(sequence.max()) + 1
            rows.clear()

        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                doc_ids = batch.column("doc_id").slice(at, len(texts)).to_pylist()
                for doc, ids in zip(doc_ids, encode(texts), strict=True):
                    ids += end
                    cuts = [0, *range(len(ids) % width or width, len(ids) + 1, width)]
                    rows += [(doc, k, a // 4, (b - a) // 4, ids[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                    held += len(ids)
                if len(rows) >= BLOCK_PIECES or held >= BLOCK_BYTES:
                    yield from placed()
                    held = 0
        if rows:
            yield from placed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, _SCHEMA)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of the whole document table lies in sequences of 1024 tokens."""
    pieces = pack_documents(documents(spark, sf_dir), tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2, max_tokens=1024)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
