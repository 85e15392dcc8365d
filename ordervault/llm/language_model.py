"""A word-trigram language model in Elias-Fano tries, and the scores it gives texts.

Every word takes part in every n-gram, through one of about a million classes that
its hash picks; a word then goes by its own count within its class, so that words
commoner than a millionth have a class nearly to themselves. A class's probability
after two words mixes the count of the three with its probability after one, and
that one with its frequency (Dirichlet priors).

Scale: the model is never in one place. Each word's occurrence with the two before
it goes once to a shard, picked by its last two words. The shard counts those of the
training texts, builds its trie and scores all texts by it. Words and n-grams that
are more than a small share of the corpus are counted first and scored where the
text is, from tables whose size that share bounds; so no shard gets more than that
share of one n-gram. A shard sends back sums only for texts that it knows words of.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from tempfile import TemporaryFile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervault.llm.staging import documents, staged
from ordervault.llm.words import mix, split_words, text_slices

#: Words that are counted and scored where the text is.
COMMON_WORDS = 1 << 16
#: So are n-grams that make up at least one in so many of the corpus.
FREQUENT = 1 << 15
#: Weights of the shorter context's probability against the counts after one word and after two.
PRIOR_AFTER_ONE, PRIOR_AFTER_TWO = 2000.0, 5.0
#: Tokens that one shard holds.
SHARD_TOKENS = 2_000_000
#: Text bytes of one block of n-grams.
BLOCK_BYTES = 8_000_000

_BITS = 20
_CLASSES = 1 << _BITS
_END_CLASS, _START = _CLASSES - 2, _CLASSES - 1
_END = np.uint64(0x5EED)
_WORD_KEY = np.uint64(1) << np.uint64(63)
#: Stored logarithms are whole multiples of 1 / _STEPS.
_STEPS = 1024


class EliasFano(NamedTuple):
    """A monotone sequence in about 2 + log2(range / length) bits a value, read a stretch at a time."""

    length: int
    low_bits: int
    low: np.ndarray  #: packed low bits of each value
    high: np.ndarray  #: unary gaps of the high bits, packed
    marks: np.ndarray  #: place in ``high`` of every 4096th value

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        places = np.arange(low_bits)
        low = [np.packbits((values[at : at + 65536, None] >> places & 1).astype(np.uint8)) for at in range(0, n, 65536)]
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(ones[-1] + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.concatenate([np.zeros(0, np.uint8), *low]), np.packbits(high), ones[::4096])

    def values(self, first: int = 0, stop: int | None = None) -> np.ndarray:
        """The values numbered ``first`` to ``stop``; no others are unpacked but for up to 4095 on each side."""
        stop = self.length if stop is None else stop
        if first >= stop:
            return np.zeros(0, np.int64)
        mark, after = first >> 12, (stop + 4095) >> 12
        begin, end = int(self.marks[mark]), int(self.marks[after]) if after < len(self.marks) else 8 * len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[begin >> 3 : (end >> 3) + 1])[begin & 7 :]) + begin
        high = ones[first - (mark << 12) : stop - (mark << 12)] - np.arange(first, stop)
        bit = first * self.low_bits
        bits = np.unpackbits(self.low[bit >> 3 : (stop * self.low_bits + 7) >> 3])[bit & 7 :][: (stop - first) * self.low_bits]
        low = np.zeros(stop - first, np.int64)
        for place, column in enumerate(bits.reshape(stop - first, self.low_bits).T):
            low |= column.astype(np.int64) << place
        return (high << self.low_bits) + low


def _mapped(array: np.ndarray) -> np.ndarray:
    """The same array in an unnamed file that ends with it, read page by page."""
    if not array.size:
        return array
    with TemporaryFile() as file:
        file.write(np.ascontiguousarray(array).data)
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


class Level(NamedTuple):
    """Successors of each context, and what is stored with them."""

    pointers: EliasFano  #: where each context's successors begin
    successors: EliasFano  #: classes, raised by their context's number times all classes to be monotone
    codes: np.ndarray  #: quantised logarithms of each successor

    @classmethod
    def build(cls, contexts: int, successors: np.ndarray, *logs: np.ndarray) -> Level:
        pointers = EliasFano.build(np.searchsorted(successors, np.arange(contexts + 1) << _BITS))
        levels = [sequence._replace(low=_mapped(sequence.low), high=_mapped(sequence.high)) for sequence in (pointers, EliasFano.build(successors))]
        return cls(*levels, _mapped(np.stack([np.round(log * _STEPS).astype(np.int16) for log in logs], 1)))

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Number of each word among the successors of its context, -1 if it is none; contexts ascend."""
        if not len(context):
            return context
        first = int(self.pointers.values(int(context[0]), int(context[0]) + 1)[0])
        stop = int(self.pointers.values(int(context[-1]) + 1, int(context[-1]) + 2)[0])
        near, target = self.successors.values(first, stop), context << _BITS | word
        at = np.searchsorted(near, target)
        known = at < len(near)
        known[known] = near[at[known]] == target[known]
        return np.where(known, at + first, -1)


def _unknown(distinct: int) -> float:
    """Count that unknown words have in each class: in all, as many are expected as there are known ones."""
    return 0.1 * max(1, distinct) / _CLASSES


class Model(NamedTuple):
    """What every task knows: common words, the classes, and frequent n-grams. Its size does not depend on the corpus."""

    words: np.ndarray  #: hashes of common words, ascending
    counts: np.ndarray
    tokens: int
    distinct: int
    class_count: np.ndarray  #: tokens of each class
    class_mass: np.ndarray  #: the same, smoothed
    grams: np.ndarray  #: keys of frequent pairs and triples, ascending
    gram_counts: np.ndarray

    def total(self) -> float:
        """Smoothed count of all tokens."""
        return self.tokens + 0.1 * (self.distinct + 1)

    def base(self, count: np.ndarray) -> np.ndarray:
        return (count + 0.1) / self.total()

    def mass(self, word: np.ndarray) -> np.ndarray:
        """Smoothed count of classes."""
        return self.class_mass[word].astype(float)

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        """Counts of frequent n-grams, -1 for others."""
        if not len(self.grams):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.grams, keys), len(self.grams) - 1)
        return np.where(self.grams[at] == keys, self.gram_counts[at], -1)

    def after_one(self, pairs: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Probability of a pair's second class after its first."""
        before, word = pairs >> _BITS, pairs & _START
        chance = self.mass(word) / (self.tokens + 0.1 * self.distinct + 0.1 * max(1, self.distinct))
        times = self.class_count[np.where(before == _START, _END_CLASS, before)]  # texts start as often as they end
        return (count + PRIOR_AFTER_ONE * chance) / (times + PRIOR_AFTER_ONE)


def _pair_key(pairs: np.ndarray) -> np.ndarray:
    """Keys of pairs among those of triples."""
    return pairs | 1 << 61


def held_out(doc_id: int | None) -> bool:
    """Whether the model must not learn from a document; one without an id never teaches it."""
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of a block's tokens and the text of each, a slice of whole texts at a time."""
    for row, some in text_slices(texts):
        words = split_words(some, lower=True)
        yield np.insert(words.hash, words.first[1:], _END), np.repeat(np.arange(row, row + len(some)), np.diff(words.first) + 1)


def _classes(hashes: np.ndarray) -> np.ndarray:
    return np.where(hashes == _END, _END_CLASS, (hashes >> np.uint64(64 - _BITS)).astype(np.int64) % _END_CLASS)


def _triples(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Each token with the two before it: the one before, the token, the one two before, in that order of bits."""
    word = _classes(hashes)
    before, second = np.full(len(word), _START), np.full(len(word), _START)
    before[1:] = np.where(owner[1:] == owner[:-1], word[:-1], _START)
    second[2:] = np.where(owner[2:] == owner[:-2], word[:-2], _START)
    return before << 2 * _BITS | word << _BITS | second


def _training(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and triples of each block's training texts."""
    for row, texts in text_slices(batch.column("text"), BLOCK_BYTES):
        learn = ~np.array([held_out(i) for i in batch.column("doc_id").slice(row, len(texts)).to_pylist()])
        slices = [(hashes[learn[owner]], _triples(hashes, owner)[learn[owner]]) for hashes, owner in _tokens(texts)]
        yield np.concatenate([hashes for hashes, _ in slices]), np.concatenate([triples for _, triples in slices])


def _count(frequent: int):
    """Counts of words, and of the n-grams that are frequent in a block.

    Of an n-gram that makes up a share of the corpus, blocks where it makes up less than half of that share hold less than half.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, triples in _training(batch):
                for is_word, keys in ((True, hashes.view(np.int64)), (False, triples), (False, _pair_key(triples >> _BITS))):
                    known, counts = np.unique(keys, return_counts=True)
                    often = is_word | (counts * 2 * frequent >= len(keys))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(often.sum(), is_word)), pa.array(known[often]), pa.array(counts[often])], ["is_word", "key", "n"])

    return count


def _count_grams(grams: np.ndarray):
    """Exact counts of given n-grams in the training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(grams), np.int64)
        for batch in batches:
            for _, triples in _training(batch):
                triples.sort()
                for keys in (triples, _pair_key(triples >> _BITS)):
                    total += np.searchsorted(keys, grams, side="right") - np.searchsorted(keys, grams)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(grams[found]), pa.array(total[found])], ["key", "n"])

    return count


def _distinct(ascending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value begins, and the number of every entry's value."""
    fresh = np.ones(len(ascending), bool)
    fresh[1:] = ascending[1:] != ascending[:-1]
    return np.flatnonzero(fresh), np.cumsum(fresh) - 1


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, and the number of every entry's key among them."""
    order = np.argsort(keys, kind="stable").astype(np.uint32)  # quick where long stretches ascend
    first, place = _distinct(keys[order])
    number = np.empty(len(keys), np.uint32)
    number[order] = place
    return keys[order[first]], number


def _pack(array: np.ndarray) -> bytes:
    """Compress numbers, their highest bytes together."""
    return pa.compress(np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T.tobytes(), "zstd", asbytes=True) if len(array) else b""


def _unpack(packed: bytes, n: int, dtype: str) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    raw = pa.decompress(packed, n * width, "zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, n).T).view(dtype).reshape(-1)


_DEALT = "shard long, block long, n long, keys binary, owners binary, times binary, learn binary, ids binary, missing binary, known binary"


class _Dealt(NamedTuple):
    """N-grams and rare words of some texts: each once a text, with its shard."""

    keys: np.ndarray
    owners: np.ndarray
    times: np.ndarray
    shard: np.ndarray


def _deal(shared: Broadcast[Model], shards: int):
    """Each block's n-grams and rare words by shard, and with one of them what is known of its texts already.

    A block is worked on in slices, so that only what the shards get is held for all of it.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, block = shared.value, TaskContext.get().partitionId() << 32
        log_base, log_mass = np.append(np.log10(model.base(model.counts)), 0), np.log10(model.mass(np.arange(_CLASSES)))
        for batch in batches:
            for row, texts in text_slices(batch.column("text"), BLOCK_BYTES):
                ids = batch.column("doc_id").slice(row, len(texts)).to_pylist()
                known = np.zeros((4, len(ids)))
                known[3] -= np.log10(model.class_count[_END_CLASS] + PRIOR_AFTER_TWO)  # after the start
                slices = [_deal_slice(model, shards, log_base, log_mass, known, *tokens) for tokens in _tokens(texts)]
                yield _dealt_rows(slices, shards, block, ids, known)
                block += 1

    return deal


def _deal_slice(model: Model, shards: int, log_base: np.ndarray, log_mass: np.ndarray, known: np.ndarray, hashes: np.ndarray, owner: np.ndarray) -> _Dealt:
    """What the shards get of a slice; what is known of its texts is added to ``known``."""
    n = known.shape[1]
    at = np.minimum(np.searchsorted(model.words, hashes), max(0, len(model.words) - 1))
    common = model.words[at] == hashes if len(model.words) else np.zeros(len(hashes), bool)
    triples = _triples(hashes, owner)
    known += np.bincount(owner, minlength=n), np.bincount(owner, common, n), np.bincount(owner, np.where(common, log_base[at], 0), n), -np.bincount(owner, log_mass[triples >> _BITS & _START], n)
    keys = np.concatenate([triples.view(np.uint64), hashes[~common] | _WORD_KEY])
    owners = np.concatenate([owner, owner[~common]])
    order = np.argsort(keys, kind="stable")  # texts stay in order within a key
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])]))
    times = np.diff(np.append(first, len(keys)))
    keys, owners = keys[first], owners[first]

    grams = int(np.searchsorted(keys, _WORD_KEY))
    triples = keys[:grams].view(np.int64)
    count, pair_count = model.frequent(triples), model.frequent(_pair_key(triples >> _BITS))
    here = count >= 0  # its pair is frequent too
    known[3] += np.bincount(owners[:grams][here], times[:grams][here] * _log_score(model, triples[here], count[here], pair_count[here]), n)
    shard = np.concatenate([mix(np.where(pair_count >= 0, triples, triples >> _BITS).view(np.uint64)), mix(keys[grams:])]) % np.uint64(shards)
    away = np.append(~here, np.ones(len(keys) - grams, bool))
    return _Dealt(keys[away], owners[away].astype(np.uint32), times[away].astype(np.uint32), shard[away].astype(np.min_scalar_type(shards)))


def _dealt_rows(slices: list[_Dealt], shards: int, block: int, ids: list, known: np.ndarray) -> pa.RecordBatch:
    """A block's row for each shard that gets anything of it."""
    dealt = _Dealt(*map(np.concatenate, zip(*slices, strict=True)))
    slices.clear()
    order = np.argsort(dealt.keys, kind="stable")  # quick, as each slice's ascend
    order = order[np.argsort(dealt.shard[order], kind="stable")]
    bounds = np.append(0, np.cumsum(np.bincount(dealt.shard, minlength=shards)))
    learn = np.array([not held_out(i) for i in ids]).tobytes()
    about = np.array([i or 0 for i in ids], np.int64).tobytes(), np.array([i is None for i in ids]).tobytes(), known.tobytes()
    home = (block >> 32) % shards
    rows = []
    for k in range(shards):
        mine = order[bounds[k] : bounds[k + 1]]
        if len(mine) or k == home:
            rows.append((k, block, len(mine), _pack(np.diff(dealt.keys[mine], prepend=np.uint64(0))), _pack(dealt.owners[mine]),
                         _pack(dealt.times[mine]), learn, *(about if k == home else (None, None, None))))
    types = [pa.int64()] * 3 + [pa.binary()] * 7
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      [field.split()[0] for field in _DEALT.split(", ")])


def _log_score(model: Model, triples: np.ndarray, count: np.ndarray, pair_count: np.ndarray) -> np.ndarray:
    """What an occurrence adds to its text's score: its own numerator, and the denominator of the token after it."""
    chance = model.after_one(triples >> _BITS, pair_count)
    return np.log10(count + PRIOR_AFTER_TWO * chance) - _followed(triples) * np.log10(pair_count + PRIOR_AFTER_TWO)


def _followed(triples: np.ndarray) -> np.ndarray:
    return (triples >> _BITS & _START) != _END_CLASS


class Trie(NamedTuple):
    """Pairs of classes by their first one, and the classes seen before each pair."""

    pairs: Level  #: with the numerator of a triple that is not known, and the denominator after the pair
    triples: Level  #: with the numerator

    @classmethod
    def build(cls, model: Model, triples: np.ndarray, count: np.ndarray) -> Trie:
        """``triples`` ascend; ``count`` may be 0 where only the pair was seen."""
        first, place = _distinct(triples >> _BITS)
        pairs = triples[first] >> _BITS
        frequent = model.frequent(_pair_key(pairs))
        pair_count = np.where(frequent >= 0, frequent, np.add.reduceat(count, first) if len(first) else 0)
        seen = pair_count > 0
        chance = model.after_one(pairs, pair_count)
        number = np.cumsum(seen) - 1
        known = count > 0
        return cls(Level.build(_CLASSES, pairs[seen], np.log10(PRIOR_AFTER_TWO * chance[seen]), np.log10(pair_count[seen] + PRIOR_AFTER_TWO)),
                   Level.build(int(seen.sum()), number[place[known]] << _BITS | triples[known] & _START, np.log10(count[known] + PRIOR_AFTER_TWO * chance[place[known]])))

    def log_score(self, model: Model, triples: np.ndarray) -> np.ndarray:
        """As :func:`_log_score`, for ascending triples, from the levels."""
        out = np.empty(len(triples))
        for at in range(0, len(triples), 65536):
            some = triples[at : at + 65536]
            pairs = some >> _BITS
            number = self.pairs.find(pairs >> _BITS, pairs & _START)
            numerator = np.log10(PRIOR_AFTER_TWO * model.after_one(pairs, np.zeros(len(pairs))))
            denominator = np.full(len(some), np.log10(PRIOR_AFTER_TWO))
            seen = np.flatnonzero(number >= 0)
            numerator[seen], denominator[seen] = self.pairs.codes[number[seen]].T / _STEPS
            last = self.triples.find(number[seen], some[seen] & _START)
            numerator[seen[last >= 0]] = self.triples.codes[last[last >= 0], 0] / _STEPS
            out[at : at + 65536] = numerator - _followed(some) * denominator
        return out


def _score(shared: Broadcast[Model]):
    """Count a shard's n-grams and rare words in the training texts and score all texts by them."""
    def score(table: pa.Table) -> pa.Table:
        model, sizes = shared.value, table.column("n").to_numpy()
        stops = np.cumsum(sizes)
        places = [slice(stop - size, stop) for size, stop in zip(sizes.tolist(), stops.tolist(), strict=True)]
        keys, taught = np.empty(stops[-1], np.uint64), np.empty(stops[-1], np.uint32)
        for mine, packed, owners, times, learn in zip(places, *(table.column(x) for x in ("keys", "owners", "times", "learn")), strict=True):
            n = mine.stop - mine.start
            np.cumsum(_unpack(packed.as_py(), n, "<u8"), out=keys[mine])
            taught[mine] = _unpack(times.as_py(), n, "<u4") * np.frombuffer(learn.as_py(), bool)[_unpack(owners.as_py(), n, "<u4")]
        known, group = _numbered(keys)
        del keys
        count = np.bincount(group, taught, len(known)).astype(np.int64)
        del taught
        grams = int(np.searchsorted(known, _WORD_KEY))
        triples = known[:grams].view(np.int64)
        log_score, log_base, is_known = np.zeros(len(known)), np.zeros(len(known)), np.zeros(len(known), bool)
        log_score[:grams] = Trie.build(model, triples, count[:grams]).log_score(model, triples)
        log_base[grams:] = np.log10(model.base(count[grams:]))
        is_known[grams:] = count[grams:] > 0
        sums = []
        for mine, owners, times in zip(places, table.column("owners"), table.column("times"), strict=True):
            owner, often, entry = _unpack(owners.as_py(), mine.stop - mine.start, "<u4"), _unpack(times.as_py(), mine.stop - mine.start, "<u4"), group[mine]
            texts = np.flatnonzero(np.bincount(owner))
            sums.append(texts.astype(np.uint32).tobytes() + np.stack([np.bincount(owner, often * x[entry])[texts] for x in (is_known, log_base, log_score)]).tobytes())
        return table.select(["block", "ids", "missing", "known"]).append_column("sums", pa.array(sums, pa.binary()))

    return score


def _gather(train_tokens: int, total: float, unknown: float):
    """Add up what the shards found for the texts of a block."""
    def gather(table: pa.Table) -> pa.Table:
        ids, missing, known = next(r for r in zip(*(table.column(x).to_pylist() for x in ("ids", "missing", "known")), strict=True) if r[0] is not None)
        ids, missing = np.frombuffer(ids, np.int64), np.frombuffer(missing, bool)
        tokens, n_known, base, score = np.frombuffer(known, float).reshape(4, -1).copy()
        for sums in table.column("sums"):
            raw = sums.as_py()
            texts = np.frombuffer(raw, "<u4", len(raw) // 28)
            found = np.frombuffer(raw, np.uint8)[4 * len(texts) :].copy().view(float).reshape(3, -1)
            n_known[texts] += found[0]
            base[texts] += found[1]
            score[texts] += found[2]
        # A word's probability in its class has the numerator of its base probability, but for unknown ones.
        score += base + tokens * np.log10(total) + (tokens - n_known.round()) * np.log10(unknown / 0.1)
        held = [m or held_out(int(i)) for i, m in zip(ids, missing, strict=True)]
        return pa.table({"doc_id": pa.array(ids, mask=missing), "held_out": pa.array(held, pa.bool_()), "n_tokens": pa.array(tokens.astype(np.int64)),
                         "n_known": pa.array(n_known.round().astype(np.int64)), "train_tokens": pa.array(np.full(len(ids), train_tokens)),
                         "base_score": pa.array(base), "score": pa.array(score)})

    return gather


def _learn_model(docs: DataFrame, common_words: int, frequent: int) -> Model:
    counts = staged(docs.mapInArrow(_count(frequent), "is_word boolean, key long, n long").groupBy("is_word", "key").agg(F.sum("n").alias("n")), "word-counts")
    words = counts.where("is_word")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.orderBy(F.desc("n"), "key").limit(common_words).toArrow()
    hashes = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    number = F.when(F.col("key") == int(_END), _END_CLASS).otherwise(F.shiftrightunsigned("key", 64 - _BITS) % _END_CLASS)
    classes = words.groupBy(number.cast("int").alias("class")).agg(
        F.sum("n").cast("float").alias("n"), (F.sum("n") + 0.1 * F.count("*") + _unknown(distinct)).cast("float").alias("mass")).toArrow()
    class_count, class_mass = np.zeros(_CLASSES, np.float32), np.full(_CLASSES, _unknown(distinct), np.float32)
    number = classes["class"].to_numpy()
    class_count[number], class_mass[number] = classes["n"].to_numpy(), classes["mass"].to_numpy()

    found = counts.where(~F.col("is_word") & (F.col("n") * 2 * frequent >= tokens)).select("key").toArrow()  # at most 4 * frequent
    grams = np.sort(found["key"].to_numpy())
    exact = docs.mapInArrow(_count_grams(grams), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    gram_counts = np.zeros(len(grams), np.int64)
    gram_counts[np.searchsorted(grams, exact["key"].to_numpy())] = exact["n"].to_numpy()
    return Model(hashes[order], common["n"].to_numpy()[order], tokens, distinct, class_count, class_mass, grams, gram_counts)


def score_texts(docs: DataFrame, common_words: int = COMMON_WORDS, frequent: int = FREQUENT, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Train on nine tenths of the documents and score all of them.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id, held_out, n_tokens`` (words and an
    end), ``n_known`` (those that training texts hold), ``train_tokens``,
    ``base_score`` (log10 probability by word frequencies alone) and ``score``
    (by the model). Null and empty texts have only an end. Rows without an id
    are scored but never learnt from. An empty table gives an empty result.
    The other arguments only say where words and n-grams are counted.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = _learn_model(docs, common_words, frequent)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_deal(shared, model.tokens // shard_tokens + 1), _DEALT).groupBy("shard").applyInArrow(
        _score(shared), "block long, ids binary, missing binary, known binary, sums binary").groupBy("block").applyInArrow(
        _gather(model.tokens, model.total(), _unknown(model.distinct)), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of the whole document table."""
    return score_texts(documents(spark, sf_dir))
