"""Near-duplicate documents: min-max hashing, banding and exact confirmation.

Under every permutation of the shingle hashes both the smallest and the largest
value are kept, so a signature needs half as many hash evaluations as one of
minima alone. Bands of signature values put similar documents in one bucket.
Candidates are confirmed on the full shingle sets, and confirmed links are
joined to groups.

Scale: documents with equal shingle sets are one class, and only the first of a
class is compared. In a bucket, the members first meet a leader rather than each
other: the one that shares most buckets with others, as the original of many copies
does. Buckets whose members are then all in one group are finished. Members of the
others are described by their differences from the leader, the shingles that they
lack and those that they add. Two members can only be linked if they share many
differences, so those that share one of their rarest meet in new buckets (a prefix
filter, which loses no link), again leader by leader. Set sizes and a few bits of the
signatures travel with the members, so that most pairs that can't be similar enough
never leave the join. No link between different texts is given up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervault.llm.staging import documents, pack, staged, unpack
from ordervault.llm.words import gram_hashes, mix, split_words, text_slices
from ordervault.operators.components import connected_components

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Documents are linked from this many hundredths of common shingles.
SIMILARITY_PERCENT = 85
#: Chance that a pair just similar enough shares no band, and signature values at most.
MISSED, VALUES = 4e-7, 504
#: Signature values of which one bit travels with a bucket's members, 64 to a word.
BIT_WORDS = 4
#: Leaders of a bucket in the first round, and by how much their number grows.
LEADERS, GROWTH = 1, 16
#: Why a member is in a bucket of differences, see :func:`_differing`.
LINKED, NARROW, WIDE = range(3)


class Banding(NamedTuple):
    """How signatures are cut into bands and judged, for one least similarity."""

    bands: int  #: half of them of minima, half of maxima
    rows: int  #: values in a band
    agreeing: int  #: values that must agree before two texts are compared in full, 6 deviations below the mean
    differing: int  #: signature bits that may differ, 6.4 deviations above the mean

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Odd numbers that permute the shingle hashes, and those that make a band's key."""
        return tuple(mix(np.arange(first, first + n, dtype=np.uint64)) | np.uint64(1) for first, n in ((11, self.bands // 2 * self.rows), (901, self.rows)))


@lru_cache
def banding(percent: int) -> Banding:
    """The longest bands with which no more than MISSED of the pairs at ``percent`` are missed by VALUES values."""
    alike = min(max(percent, 1), 99) / 100
    for rows in range(VALUES // 2, 0, -1):
        needed = max(math.log(MISSED) / math.log1p(-(alike**rows)), 64 * BIT_WORDS / rows)
        bands = 2 * math.ceil(needed / 2)
        if bands * rows <= VALUES or rows == 1:
            break
    values, bits, differ = bands * rows, 64 * BIT_WORDS, (1 - alike) / 2
    return Banding(bands, rows, max(0, int(values * alike - 6 * math.sqrt(values * alike * (1 - alike)))),
                   int(bits * differ + 6.4 * math.sqrt(bits * differ * (1 - differ))))


def shingle_set(words: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashes of ``n`` consecutive words, sorted; fewer words count as one shingle."""
    if not len(words):
        return np.zeros(0, np.uint64)
    return np.unique(gram_hashes(words, min(n, len(words))))


def min_max_signature(shingles: np.ndarray, plan: Banding, factors: np.ndarray) -> np.ndarray:
    """Minima and maxima of a non-empty set under every permutation, a row for each band."""
    low, high = np.full(len(factors), 2**64 - 1, np.uint64), np.zeros(len(factors), np.uint64)
    for at in range(0, len(shingles), 1024):
        values = shingles[at : at + 1024] * factors[:, None]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return mix(np.concatenate([low, high])).reshape(plan.bands, plan.rows)


def band_keys(signature: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    return mix((signature * factors).sum(axis=1, dtype=np.uint64) + np.arange(len(signature), dtype=np.uint64))


def signature_bits(signature: np.ndarray) -> np.ndarray:
    """One bit of each of the first values of a signature, as 64-bit integers."""
    return np.packbits((signature.ravel()[: 64 * BIT_WORDS] >> np.uint64(9)).astype(np.uint8) & 1).view(np.int64)


def _signatures(plan: Banding):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute, join = plan.factors()
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                words = split_words(texts, lower=True)
                counts, sums, xors, bands, bits, sketches, packed = [], [], [], [], [], [], []
                for a, b, text in zip(words.first[:-1], words.first[1:], texts, strict=True):
                    shingles = shingle_set(words.hash[a:b])
                    spread = mix(shingles + np.uint64(77))
                    counts.append(len(shingles))
                    sums.append(int(spread.sum(dtype=np.uint64).astype(np.int64)))
                    xors.append(int(np.bitwise_xor.reduce(mix(spread)).astype(np.int64)) if len(shingles) else 0)
                    signature = min_max_signature(shingles, plan, permute) if len(shingles) else np.zeros((0, plan.rows), np.uint64)
                    bands.append(band_keys(signature, join).view(np.int64) if len(shingles) else [])
                    bits.append(signature_bits(signature) if len(shingles) else [])
                    sketches.append(signature.astype(np.uint8).tobytes())
                    packed.append(pack(text.as_buffer().to_pybytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(counts, pa.int64()), pa.array(sums, pa.int64()),
                     pa.array(xors, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64())),
                     pa.array(sketches, pa.binary()), pa.array(packed, pa.binary())],
                    ["doc_id", "n_shingles", "set_sum", "set_xor", "bands", "bits", "sketch", "packed"])

    return signed


def _alike(plan: Banding):
    """Pairs whose signatures agree in enough values, judged by a byte of each."""
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, plan.bands * plan.rows) for c in ("sketch_a", "sketch_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= plan.agreeing))

    return alike


def _shingles_of_texts():
    """Shingle sets of packed texts; pairs come sorted by one side, so few are kept at a time."""
    known: dict[bytes, np.ndarray] = {}

    def shingles(packed: bytes) -> np.ndarray:
        if packed not in known:
            if len(known) > 200:
                known.clear()
            text = pa.array([unpack(packed)], pa.large_binary()).view(pa.large_string())
            known[packed] = shingle_set(split_words(text, lower=True).hash)
        return known[packed]

    return shingles


def _confirmed(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = _shingles_of_texts()
        for batch in batches:
            good = []
            for i, (a, b) in enumerate(zip(batch.column("text_a"), batch.column("text_b"), strict=True)):
                x, y = shingles(a.as_py()), shingles(b.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                if both and 100 * both >= percent * (len(x) + len(y) - both):
                    good.append(i)
            yield batch.select(["a", "b"]).take(pa.array(good, pa.int64()))

    return confirm


def shared_differences(lacks: int, adds: int, size: int, percent: int) -> tuple[int, int | None]:
    """How many differences from a leader of ``size`` shingles a member shares with any that it can be linked to.

    The first number holds for others that are not linked to the leader, and for
    all others if the member itself is linked. The second is for an unlinked
    member and others that are linked; None if the member is linked.

    With x lacking shingles and y added ones, let w = 100x + percent * y. Two
    members overlap enough only if (100 + percent) times the number of shared
    differences is at least the sum of both w, less size * (100 - percent); and
    a member is linked to the leader if its w is at most that last product.
    """
    weight = 100 * lacks + percent * adds
    spare = weight - size * (100 - percent)
    return weight // (100 + percent) + 1, -(-spare // (100 + percent)) if spare > 0 else None


def _differing(percent: int):
    """Differences of members from their leaders; all but so many as must be shared could be left out of a search."""
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = _shingles_of_texts()
        for batch in batches:
            narrow, wide, differences = [], [], []
            for a, b in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                x, y = shingles(a.as_py()), shingles(b.as_py())
                different = np.setxor1d(x, y, assume_unique=True)
                adds = (len(different) + len(y) - len(x)) // 2
                with_unlinked, with_linked = shared_differences(len(different) - adds, adds, len(x), percent)
                narrow.append(1 - with_unlinked)
                wide.append(None if with_linked is None else 1 - with_linked)
                differences.append(different.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(narrow, pa.int64()), pa.array(wide, pa.int64()),
                                              pa.array(differences, pa.list_(pa.int64()))], ["leader", "first_id", "narrow", "wide", "differences"])

    return differ


def _buckets_of_differences(near: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Buckets of members that share one of their rarest differences from a ``leader``.

    Differences are searched from the rarest on. Those that no other member has
    come first and need no bucket. A member meets others in the buckets of its
    NARROW differences; the further, WIDE ones are for LINKED members only.
    """
    described = staged(_with_texts(near.select(F.col("leader").alias("a"), F.col("first_id").alias("b")), texts).mapInArrow(
        _differing(percent), "leader long, first_id long, narrow long, wide long, differences array<long>"), "near-duplicate-differences")
    single = described.select("leader", "first_id", F.explode("differences").alias("difference"))
    common = single.groupBy("leader", "difference").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ranked = single.join(common, ["leader", "difference"]).groupBy("leader", "first_id").agg(
        F.sort_array(F.collect_list(F.struct("holders", "difference"))).alias("common"))  # no more than a text has shingles
    placed = ranked.join(described.select("leader", "first_id", "narrow", "wide", F.size("differences").alias("n")), ["leader", "first_id"])
    place = F.col("place") + F.col("n") - F.size("common")
    spread = placed.select("*", F.posexplode("common").alias("place", "difference")).select(
        F.xxhash64("leader", "difference.difference").alias("bucket"), "first_id",
        F.when(place < F.col("n") + F.col("narrow"), F.when(F.col("wide").isNull(), LINKED).otherwise(NARROW))
        .when(place < F.col("n") + F.col("wide"), WIDE).alias("role"))
    return spread.where("role IS NOT NULL")


def group_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.
    A document without words (or with a null text) is alone in its group. Rows
    that share an id count as one document; rows without an id are returned
    without a group, as kept. An empty table gives an empty result.
    """
    signed = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _signatures(banding(percent)), "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, bits array<long>, sketch binary, packed binary"),
        "near-duplicate-signatures")
    same_set = ["set_sum", "set_xor", "n_shingles"]
    worded = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = worded.groupBy(*same_set).agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    classes = staged(classes, "near-duplicate-classes")

    buckets = classes.select("first_id", F.explode("bands").alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").agg(F.min("first_id").alias("lo"), F.max("first_id").alias("hi"), F.count("*").alias("size")).where("lo < hi")
    members = staged(buckets.join(shared.select("bucket", "size"), "bucket").withColumn("role", F.lit(NARROW)), "near-duplicate-buckets")
    reach = members.groupBy("first_id").agg(F.sum("size").alias("reach"))
    traits = staged(classes.join(reach, "first_id").select("first_id", "reach", "n_shingles", "bits"), "near-duplicate-traits")
    texts = staged(
        worded.join(classes.select(*same_set, "first_id"), same_set).where("doc_id = first_id")
        .join(members.select("first_id").distinct(), "first_id", "left_semi")
        .dropDuplicates(["first_id", *same_set]).select("first_id", "sketch", "packed"),
        "near-duplicate-texts")

    # Rows of one id are one document, whatever their texts.
    links = worded.groupBy("doc_id").agg(F.min("set_sum").alias("lo"), F.max("set_sum").alias("hi")).where("lo < hi")
    links = (worded.join(links.select("doc_id"), "doc_id").join(classes.select(*same_set, "first_id"), same_set)
             .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    links = staged(links, "near-duplicate-links")
    groups = connected_components(links, "a", "b")
    slots, first_leaders, in_signature_buckets = LEADERS, None, True
    while True:
        grouped = members.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
            "bucket", "first_id", "role", F.coalesce("component", "first_id").alias("component"))
        mixed = grouped.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
        members = staged(grouped.join(mixed.where("lo < hi").select("bucket"), "bucket"), "near-duplicate-open")
        if members.isEmpty():
            break
        if first_leaders is not None:
            near = members.join(first_leaders, "bucket").select("leader", "first_id").distinct()
            members, first_leaders, slots = staged(_buckets_of_differences(near, texts, percent), "near-duplicate-buckets"), None, LEADERS
            continue
        described = members.join(traits, "first_id")
        leaders = described.groupBy("bucket", F.pmod(F.xxhash64("first_id", F.lit(slots)), F.lit(slots)).alias("slot")).agg(
            F.min(F.struct((-F.col("reach")).alias("order"), "first_id", "component", "n_shingles", "bits", "role")).alias("leader"))
        pairs = (described.join(leaders, (described.bucket == leaders.bucket) & _may_link(percent))
                 .select(F.greatest("first_id", "leader.first_id").alias("a"), F.least("first_id", "leader.first_id").alias("b")).distinct())
        found = staged(_confirm_pairs(pairs, texts, percent), "near-duplicate-links")
        if not found.isEmpty():
            links = links.unionByName(found)
            groups = connected_components(links, "a", "b")
        met = leaders.select("bucket", F.col("leader.first_id").alias("leader"))
        members = members.join(met.withColumnRenamed("leader", "first_id"), ["bucket", "first_id"], "left_anti").select("bucket", "first_id", "role")
        if in_signature_buckets:
            first_leaders, in_signature_buckets = staged(met, "near-duplicate-leaders"), False
        slots *= GROWTH

    groups = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id"))
    return signed.join(groups, same_set, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _may_link(percent: int) -> Column:
    """Whether a member and a leader are in different groups, of like size, agree in enough signature bits and must meet in this bucket."""
    roles = F.col("role"), F.col("leader.role")
    due = ((roles[0] == LINKED) != (roles[1] == LINKED)) | ((roles[0] == NARROW) & (roles[1] == NARROW))
    sizes = F.col("n_shingles"), F.col("leader.n_shingles")
    differing = sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("leader.bits")[i])) for i in range(BIT_WORDS))
    return ((F.col("component") != F.col("leader.component")) & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & (differing <= banding(percent).differing) & due)


def _confirm_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough; texts are fetched for those with like signatures."""
    pairs = (pairs.join(texts.select(F.col("first_id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
             .join(texts.select(F.col("first_id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
             .select("a", "b", "sketch_a", "sketch_b").mapInArrow(_alike(banding(percent)), "a long, b long").distinct())
    return _with_texts(pairs, texts).mapInArrow(_confirmed(percent), "a long, b long")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return (pairs.join(texts.select(F.col("first_id").alias("a"), F.col("packed").alias("text_a")), "a")
            .join(texts.select(F.col("first_id").alias("b"), F.col("packed").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Keep one document of each group and one row of each id, with all columns; rows without an id all stay."""
    copies = group_near_duplicates(docs, percent).where("NOT kept").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionAll(docs.where("doc_id IS NULL"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table."""
    return group_near_duplicates(documents(spark, sf_dir))
