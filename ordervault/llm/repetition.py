"""Quality rules on repetition within a document, from suffix arrays.

All suffixes of a slice of texts, taken as word sequences, are sorted at once
by prefix doubling. The common prefix of neighbours in that order gives, for
each word, the longest string starting there that occurs again in the same
text. The spans of those repeats are united; a document is rejected if too much
of it is covered or if one repeat is too long. Counts of plainer signs (symbols,
repeated lines, repeated three-word windows) are returned beside the verdict.

Each task works on its own rows, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ordervault.llm.staging import documents
from ordervault.llm.words import WITH_SPACES, hash_spans, mix, split_words, text_bytes, text_slices

#: Shortest repeat that counts as covering words.
REPEAT_WORDS = 5
#: Largest part of a kept document's words that repeats may cover. Prose stays far below: of texts that are long
#: enough and have few repeated three-word windows, one in a hundred has a tenth or more, one in a thousand over 0.3.
MAX_COVERED = 0.3
#: Longest repeat of a kept document, as a part of its words, from this many words.
MAX_REPEAT, LONG_REPEAT_WORDS = 0.1, 20
#: Documents with fewer words are rejected.
MIN_WORDS = 50

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_covered long, longest_repeat long")
_ARROW_SCHEMA = pa.schema([(c.split()[0], pa.int64()) for c in _SCHEMA.split(", ")])


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest string from there that its text holds twice.

    ``words`` are word hashes of all texts in a row, ``text`` the number of each
    word's text. A suffix's rank is its place in the order of suffixes by their
    first 1, 2, 4, ... words; only suffixes still tied are sorted again.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    _, group, size = np.unique(mix(words ^ mix(text.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
    rank = (np.cumsum(size) - size)[group]
    ranks, tied = [rank], np.flatnonzero(size[group] > 1)
    while len(tied):
        follow = tied + (1 << (len(ranks) - 1))
        after = np.where(follow < n, rank[np.minimum(follow, n - 1)], -1)
        order = np.lexsort((after, rank[tied]))
        tied, old, after = tied[order], rank[tied][order], after[order]
        place = np.arange(len(tied))
        head = np.concatenate([[True], old[1:] != old[:-1]])
        split = head | np.concatenate([[True], after[1:] != after[:-1]])
        starts = np.maximum.accumulate(np.where(split, place, 0))
        rank = rank.copy()
        rank[tied] = old + starts - np.maximum.accumulate(np.where(head, place, 0))
        ranks.append(rank)
        alone = split & np.append(split[1:], True)
        tied = tied[~alone]
    suffixes = np.argsort(rank)
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(n - 1, np.int64)
    for level in reversed(range(len(ranks))):
        x, y = a + common, b + common
        equal = (x < n) & (y < n) & (ranks[level][np.minimum(x, n - 1)] == ranks[level][np.minimum(y, n - 1)])
        common += equal.astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def covered(start: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in one of the spans."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + length, -1)
    return np.cumsum(edge[:-1]) > 0


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_slices(batch.column("text")):
            words = split_words(texts)
            text, n = words.text_of(), len(texts)
            per_text = lambda of, weights=None: np.bincount(of, weights, n).astype(np.int64)
            longest = longest_repeats(words.hash, text)
            triple, span = np.flatnonzero(longest >= 3), np.flatnonzero(longest >= REPEAT_WORDS)
            most = np.zeros(n, np.int64)
            np.maximum.at(most, text, longest)

            data, offsets = text_bytes(texts)
            byte_sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            inside = np.zeros(len(data) + 1, np.int8)
            np.add.at(inside, words.start, 1)
            np.add.at(inside, words.end, -1)
            letters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80)
            columns = [per_text(text), byte_sums(letters), byte_sums(_SYMBOL[data]), _repeated_lines(data, offsets, words.start, n),
                       per_text(text[covered(triple, 3, len(text))]), per_text(text[covered(span, longest[span], len(text))]), most]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, n), *map(pa.array, columns)],
                                             _ARROW_SCHEMA.names)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_start: np.ndarray, n: int) -> np.ndarray:
    """For each text, its lines that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    text = np.searchsorted(offsets, start, side="right") - 1
    filled = np.searchsorted(word_start, end) > np.searchsorted(word_start, start)
    end = end - (data[end - 1] == 10) if len(end) else end
    start, end, text = start[filled], end[filled], text[filled]
    _, first = np.unique(mix(hash_spans(data, start, end, WITH_SPACES) ^ mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def repetition_measures(docs: DataFrame) -> DataFrame:
    """Measure repetition in every document and judge it.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row with ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in
    three-word windows that occur twice), ``n_covered`` (words in repeats of at
    least REPEAT_WORDS words), ``longest_repeat``, ``base_failed`` (too short, or
    over half in repeated windows) and ``kept``. A null text has no words and
    fails. An empty table gives an empty result.
    """
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_measure, _SCHEMA)
    return measured.withColumn("base_failed", _too_plain(F.col)).withColumn("kept", ~F.col("base_failed") & _varied(F.col))


def _too_plain(of: Callable[[str], Column]) -> Column:
    return (of("n_words") < MIN_WORDS) | (100 * of("n_repeat_words") > 50 * of("n_words"))


def _varied(of: Callable[[str], Column]) -> Column:
    long_repeat = (of("longest_repeat") >= LONG_REPEAT_WORDS) & (of("longest_repeat") > MAX_REPEAT * of("n_words"))
    return (of("n_covered") <= MAX_COVERED * of("n_words")) & ~long_repeat


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """Keep the documents that :func:`repetition_measures` keeps, with all columns."""
    measures = "repetition_measures"
    while measures in docs.columns:
        measures += "_"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches(_measure(iter([batch])), _ARROW_SCHEMA).combine_chunks().to_batches()
            if found:
                yield batch.append_column(measures, found[0].to_struct_array())

    fields = StructType.fromDDL(_SCHEMA)
    measured = docs.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(measure, StructType([*docs.schema, StructField(measures, fields)]))
    of = lambda name: F.col(measures)[name]
    return measured.where(~_too_plain(of) & _varied(of)).drop(measures)


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition measures and verdicts of the whole document table."""
    return repetition_measures(documents(spark, sf_dir))
