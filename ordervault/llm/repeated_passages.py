"""Removal of passages that an earlier document already has: seed and extend.

Every run of WINDOW words contains a winnowed anchor, the word 8-gram with the
smallest hash in it, and equal runs have equal anchors. Documents are joined on
these seeds. A seed stands for the windows around it that it is the smallest
of; where those surroundings agree as a whole, the match extends over all of
them at once. Where they differ, one occurrence of each kind of surroundings is
compared window by window. Windows that an earlier document has too join up to
maximal repeats, all at least WINDOW words long, and their words are removed.

Scale: about one row in 17 words is shuffled for seeds, and all groups are
reduced by minima that combine in the map tasks, so a passage in a third of all
documents costs no pairs and fills no task. Texts cross the network compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervault.llm.staging import documents, pack, staged, unpack
from ordervault.llm.words import gram_hashes, mix, split_words, text_slices, whole_grams

#: Shortest repeat that is removed, in words.
WINDOW = 50
#: Words in an anchor. A window then has 43 places for it, fewer than the bits of a long.
ANCHOR = 8

_SEED_SCHEMA = "doc_id long, row long, anchor long, around long, start int, windows int"


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each anchor: a hash of the windows it stands for, the first of them and their number."""
    places = WINDOW - ANCHOR + 1
    for batch in batches:
        for row, texts in text_slices(batch.column("text")):
            words = split_words(texts)
            windows, whole = gram_hashes(words.hash, WINDOW), whole_grams(words, WINDOW)
            if not whole.any():
                continue
            anchors = gram_hashes(words.hash, ANCHOR)
            view = sliding_window_view(anchors, places)
            at = np.concatenate([view[i : i + 16384].argmin(axis=1) for i in range(0, len(view), 16384)])
            begin = np.flatnonzero(whole)
            at = (at + np.arange(len(at)))[begin]
            text = words.text_of()[begin]
            first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
            # The window's distance to its anchor belongs to the hash, so equal sums mean equal surroundings.
            around = np.add.reduceat(mix(windows[begin] + (at - begin).astype(np.uint64)), first)
            text = text[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(texts)).take(pa.array(text)),
                 batch.column("row").slice(row, len(texts)).take(pa.array(text)),
                 pa.array(anchors[at[first]].view(np.int64)), pa.array(around.view(np.int64)),
                 pa.array((begin[first] - words.first[text]).astype(np.int32)),
                 pa.array(np.diff(np.append(first, len(begin))).astype(np.int32))],
                ["doc_id", "row", "anchor", "around", "start", "windows"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [pack(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array(packed, pa.binary())],
                                         ["doc_id", "row", "packed"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each window of the listed surroundings."""
    for batch in batches:
        for packed, first_id, parts in zip(*(batch.column(c) for c in ("packed", "doc_id", "parts")), strict=True):
            text = pa.array([unpack(packed.as_py())], pa.large_binary()).view(pa.large_string())
            windows = gram_hashes(split_words(text).hash, WINDOW)
            parts = parts.values
            start, count = parts.field("start").to_numpy(), parts.field("windows").to_numpy()
            of = np.repeat(np.arange(len(start)), count)
            offset = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            yield pa.RecordBatch.from_arrays(
                [parts.field("anchor").take(pa.array(of)), parts.field("around").take(pa.array(of)),
                 pa.array(offset.astype(np.int32)), pa.array(windows[start[of] + offset].view(np.int64)),
                 pa.array(np.full(len(of), first_id.as_py()))],
                ["anchor", "around", "offset", "window", "first_id"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, removed = [], [], []
        for packed, repeats in zip(batch.column("packed"), batch.column("repeats"), strict=True):
            words = unpack(packed.as_py()).split()
            edge = np.zeros(len(words) + 1, np.int64)
            if repeats.is_valid:
                start, mask = repeats.values.field("start").to_numpy(), repeats.values.field("mask").to_numpy()
                one, bit = np.nonzero((mask[:, None] >> np.arange(WINDOW - ANCHOR + 1)) & 1)
                np.add.at(edge, start[one] + bit, 1)
                np.add.at(edge, start[one] + bit + WINDOW, -1)
            keep = np.cumsum(edge[:-1]) == 0
            totals.append(len(words))
            removed.append(len(words) - int(keep.sum()))
            texts.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()).view(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            ["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Take out every run of at least WINDOW words that a document with a smaller id has too.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``text`` (the words that stay,
    joined by one space), ``n_words`` and ``n_removed``. A null text has no
    words. A row without an id keeps all words and removes none elsewhere. Rows
    that share an id don't affect each other. An empty table gives an empty
    result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), "text")
    seeds = docs.where("doc_id IS NOT NULL").mapInArrow(_seeds, _SEED_SCHEMA)
    # Written first, so that the join below has a shuffle of its own on either side and a hot anchor can be split.
    shared = staged(seeds.groupBy("anchor").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
        (F.min("around") == F.max("around")).alias("alike")).where("first_id < last_id").drop("last_id"), "repeats-anchors")
    found = staged(seeds.join(shared, "anchor"), "repeats-seeds")

    # Where surroundings differ, the first document with each kind of them stands for the others.
    differing = found.where("NOT alike")
    first = differing.groupBy("anchor", "around").agg(F.min(F.struct("doc_id", "row", "start", "windows")).alias("at"))
    parts = first.groupBy("at.doc_id", "at.row").agg(
        F.collect_list(F.struct("anchor", "around", "at.start", "at.windows")).alias("parts"))
    packed = docs.mapInArrow(_packed, "doc_id long, row long, packed binary")
    windows = staged(packed.join(parts.drop("doc_id"), "row").dropDuplicates(["row"]).mapInArrow(
        _window_rows, "anchor long, around long, offset int, window long, first_id long"), "repeats-windows")
    earliest = windows.groupBy("window").agg(F.min("first_id").alias("first_id"))
    by_part = staged(windows.select("anchor", "around", "offset", "window").join(earliest, "window").groupBy("anchor", "around").agg(
        F.collect_list(F.struct("offset", "first_id")).alias("earliest")), "repeats-parts")  # written first, like the anchors

    bits = F.aggregate("earliest", F.lit(0).cast("long"), lambda mask, w: F.when(
        w["first_id"] < F.col("doc_id"), mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), w["offset"]))).otherwise(mask))
    repeats = found.where("alike AND doc_id > first_id").select(
        "row", "start", (F.call_function("shiftleft", F.lit(1).cast("long"), F.col("windows")) - 1).alias("mask"))
    repeats = repeats.unionByName(differing.join(by_part, ["anchor", "around"]).select("row", "start", bits.alias("mask")))
    repeats = repeats.where("mask <> 0").groupBy("row").agg(F.collect_set(F.struct("start", "mask")).alias("repeats"))
    return packed.join(repeats, "row", "left").select("doc_id", "packed", "repeats").mapInArrow(
        _remove, "doc_id long, text string, n_words long, n_removed long")


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document once repeated passages are removed, as counts and a digest."""
    return remove_repeated_passages(documents(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
