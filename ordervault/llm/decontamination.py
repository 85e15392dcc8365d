"""Benchmark passages in training documents, found by edit distance.

Item-sized word windows are embedded by random walks (CGK): a walk copies the
word it stands on and steps on or stays, by a random bit of the word and the
step. Walks over sequences with few edits between them fall back into step, so
a small edit distance becomes a small Hamming distance. Sampling a few places
of the embedding gives a hash key that such sequences share with a fair chance;
many walks and samples bring the chance near one. Pairs that share a key are
confirmed by the exact edit distance in words between the item and the closest
part of the window and its surroundings, as added or dropped words shift its ends.

Only windows that can be close to an item are embedded: with at most k edits,
all but 3k of an item's three-word strings must remain. And only windows that share
a key with an item are written; they meet it in an ordinary join on their keys. For
both tests the strings and keys of up to ITEMS items are sent to the tasks; a larger
benchmark is searched for in parts, with one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervault.llm.staging import documents, staged
from ordervault.llm.words import Words, gram_hashes, mix, split_words, text_slices, whole_grams

#: Edits allowed, as a part of an item's words.
MAX_EDITS = 0.1
#: Walks per window, hash keys drawn from each, and places in a key.
WALKS, SAMPLES, PLACES = 8, 6, 5
#: Bits for each value in a table of known ones, and bits of a table at least (2 MB).
BITS_PER_VALUE, LEAST_BITS = 16, 1 << 24
#: Items searched for in one pass over the documents: some 25 MB of strings and keys.
ITEMS = 50_000
#: Windows embedded at a time, and bytes of text that they are gathered from: few windows at a time take longer.
CHUNK, SLICE_BYTES = 4000, 2_000_000
GRAM = 3

_KEYS = "array<long>"


def edits_allowed(size: int) -> int:
    """Edits within which a window of ``size`` words counts as an item."""
    return int(size * MAX_EDITS)


@lru_cache(maxsize=256)
def _walk_plan(size: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Factors that draw each walk's bits, by step, and the samples that look at each step."""
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 2**63, (3 * size, WALKS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    # A walk leaves the sequence after some 2 * size steps; places beyond say little.
    places = draw.integers(0, 2 * size, (WALKS, SAMPLES, PLACES))
    return factors, [np.nonzero((places == step).any(axis=2)) for step in range(2 * size)]


def walk_keys(windows: np.ndarray) -> np.ndarray:
    """Hash keys of word-hash sequences of one length: an array of (sequences, WALKS * SAMPLES)."""
    count, size = windows.shape
    factors, looks = _walk_plan(size)
    padded = np.concatenate([windows, np.zeros((count, 1), np.uint64)], axis=1)
    at, sums = np.zeros((WALKS, count), np.int64), np.zeros((WALKS, SAMPLES, count), np.uint64)
    for step, (walk, sample) in enumerate(looks):
        word = padded[np.arange(count), at]
        if len(walk):
            sums[walk, sample] = mix(sums[walk, sample] + word[walk] + np.uint64(step))
        at = np.minimum(at + (word * factors[step] >> np.uint64(63)).astype(np.int64), size)
    numbers = np.arange(WALKS * SAMPLES, dtype=np.uint64) + np.uint64(size * 4096)
    return mix(sums.reshape(-1, count).T + numbers)


def _distances(item: np.ndarray, words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Edits between an item and the words up to each place; ``row`` has those of an empty item."""
    place = np.arange(len(words) + 1)
    for word in item:
        best = np.minimum(row[1:] + 1, row[:-1] + (words != word))
        row = np.minimum.accumulate(np.concatenate([row[:1] + 1, best]) - place) + place
    return row


def closest_part(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """The part of ``words`` with the fewest insertions, deletions and replacements from an item: edits, start and size.

    Among equals, one that lies in the middle and is as long as the item comes first.
    """
    size, place = len(item), np.arange(len(words) + 1)
    ends = _distances(item, words, np.zeros(len(place), np.int64))
    end = int(np.lexsort((abs(2 * place - len(words) - size), ends))[0])
    sizes = _distances(item[::-1], words[:end][::-1], place[: end + 1])
    length = int(np.lexsort((abs(place[: end + 1] - size), sizes))[0])
    return int(ends[end]), end - length, length


def _list_array(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.reshape(-1).view(np.int64)), rows.shape[1]).cast(pa.list_(pa.int64()))


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_slices(batch.column("text")):
            words = split_words(texts, lower=True)
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                if b > a:
                    one = words.hash[None, a:b]
                    grams = gram_hashes(one[0], min(GRAM, b - a))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("item_id").slice(row + i, 1), pa.array([b - a], pa.int64()), _list_array(one), _list_array(walk_keys(one)), _list_array(grams[None])],
                        ["item_id", "size", "words", "keys", "grams"])


def _near_windows(known: np.ndarray, size: int) -> np.ndarray:
    """Starts of all windows that keep enough strings of items, from running counts of those."""
    gram = min(GRAM, size)
    grams = size - gram + 1
    return np.flatnonzero(known[grams:] - known[:-grams] >= max(1, grams - gram * edits_allowed(size)))


def _bit_table(values: np.ndarray) -> np.ndarray:
    """A table in which every value has its bit set, so that most others can be ruled out at once."""
    bits = max(LEAST_BITS, 1 << (BITS_PER_VALUE * len(values)).bit_length())
    is_set = np.zeros(bits, bool)
    is_set[values & np.uint64(bits - 1)] = True
    return np.packbits(is_set, bitorder="little")


def _may_be_in(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = (values & np.uint64(8 * len(table) - 1)).astype(np.int64)
    return ((table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).astype(bool)


def _candidates(strings: np.ndarray, item_keys: np.ndarray, sizes: list[int]):
    """Windows of the given sizes that keep enough known strings and share a key with an item, with those keys.

    Each comes with as many words on either side as there may be edits, and may
    reach as far beyond its text's end; places outside the text hold zero.
    """
    string_table, key_table = _bit_table(strings), _bit_table(item_keys)
    item_keys = np.sort(item_keys)
    beyond = edits_allowed(max(sizes, default=0))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text"), SLICE_BYTES):
                words = split_words(texts, lower=True)
                known = {}
                for gram in {min(GRAM, s) for s in sizes}:
                    hit = _may_be_in(string_table, gram_hashes(words.hash, gram)) & whole_grams(words, gram)
                    known[gram] = np.pad(np.cumsum(hit), (1, beyond), mode="edge")
                    known[gram][0] = 0
                for size in sizes:
                    start, edits = _near_windows(known[min(GRAM, size)], size), edits_allowed(size)
                    text = np.searchsorted(words.first, start, side="right") - 1
                    whole = start + size <= words.first[text + 1] + edits
                    start, text = start[whole], text[whole]
                    for at in range(0, len(start), CHUNK):
                        yield from matching(batch, row, words, size, start[at : at + CHUNK], text[at : at + CHUNK])

    def matching(batch: pa.RecordBatch, row: int, words: Words, size: int, start: np.ndarray, text: np.ndarray) -> Iterator[pa.RecordBatch]:
        edits = edits_allowed(size)
        place = start[:, None] + np.arange(-edits, size + edits)
        inside = (place >= words.first[text, None]) & (place < words.first[text + 1, None])
        windows = np.where(inside, words.hash[np.where(inside, place, 0)], np.uint64(0))
        keys = walk_keys(windows[:, edits : edits + size])
        window, which = np.nonzero(_may_be_in(key_table, keys))
        shared = keys[window, which]
        equal = item_keys[np.minimum(np.searchsorted(item_keys, shared), len(item_keys) - 1)] == shared
        window, shared = window[equal], shared[equal]
        if len(window):
            some, first = np.unique(window, return_index=True)
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(window)), pa.int32()), pa.array(shared.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row + text[some])), pa.array(start[some] - words.first[text[some]]),
                 pa.array(np.full(len(some), size, np.int64)), _list_array(windows[some]), lists],
                ["doc_id", "start", "size", "words", "keys"])

    return find


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        columns = (batch.column(c).to_pylist() for c in ("start", "words", "item_words"))
        for i, (start, words, item) in enumerate(zip(*columns, strict=True)):
            allowed = edits_allowed(len(item))
            if words[allowed : allowed + len(item)] == item:
                rows.append((i, start, len(item), 0))
                continue
            there = set(words)
            if sum(word not in there for word in item) > allowed:  # each costs an edit
                continue
            around = np.array(words)
            inside = np.flatnonzero(around)
            edits, first, size = closest_part(np.array(item), around[inside[0] : inside[-1] + 1])
            if edits <= allowed:
                rows.append((i, start - allowed + int(inside[0]) + first, size, edits))
        yield pa.RecordBatch.from_arrays(
            [batch.column(c).take(pa.array([r[0] for r in rows], pa.int64())) for c in ("doc_id", "item_id")] + [pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2, 3)],
            ["doc_id", "item_id", "start", "size", "edits"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the benchmark items that documents contain, with up to MAX_EDITS of their words edited.

    ``docs`` has ``doc_id`` (integer) and ``text``, ``benchmark`` has ``item_id``
    (integer) and ``text``; other columns are ignored, and A-Z count as a-z.
    Returns a row per document and item: ``doc_id, item_id, start`` (first word of
    the closest window), ``size`` (its words) and ``edits``. Null and empty texts
    hold and match nothing; rows without an id are searched too, as one
    document. An empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    items = staged(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(
        _items, f"item_id long, size long, words array<long>, keys {_KEYS}, grams array<long>"), "benchmark-items")
    parts = -(-items.count() // ITEMS)
    dealt = items.withColumn("part", F.pmod(F.hash("item_id", "words"), F.lit(max(parts, 1))))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = f"doc_id long, start long, size long, words array<long>, keys {_KEYS}"
    found = []
    for part in range(parts):
        some = dealt.where(F.col("part") == part)
        values = lambda column: some.select(F.explode(column).alias("v")).distinct().toPandas()["v"].to_numpy(np.int64).view(np.uint64)
        sizes = sorted(r.size for r in some.select("size").distinct().collect())  # lengths, not items
        found.append(texts.mapInArrow(_candidates(values("grams"), values("keys"), sizes), schema))
    windows = staged(reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema), "benchmark-windows")

    keyed = windows.select("doc_id", "start", "size", F.explode("keys").alias("key"))
    item_keys = items.select("item_id", F.explode("keys").alias("key"))
    pairs = keyed.join(item_keys, "key").select("doc_id", "start", "size", "item_id").distinct()
    window = ["doc_id", "start", "size"]
    pairs = pairs.alias("p").join(windows.drop("keys").alias("w"), F.expr(" AND ".join(f"p.{c} <=> w.{c}" for c in window))).select(*[f"p.{c}" for c in window], "item_id", "words")
    pairs = pairs.join(items.select("item_id", F.col("size"), F.col("words").alias("item_words")), ["item_id", "size"])
    found = pairs.mapInArrow(_confirm, "doc_id long, item_id long, start long, size long, edits long")
    return found.groupBy("doc_id", "item_id").agg(F.min(F.struct("edits", "start", "size")).alias("best")).select(
        "doc_id", "item_id", "best.start", "best.size", "best.edits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep documents without a benchmark item, with all columns; rows without an id all stay.

    The ids of the others are written first: once Spark knows how few they are, it
    sends them to the documents and need not shuffle all texts to meet them.
    """
    found = staged(benchmark_passages(docs, benchmark).select("doc_id").distinct(), "contaminated-documents")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items in the whole document table."""
    return benchmark_passages(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
