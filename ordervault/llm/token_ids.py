"""Token ids of texts, with the ids of words that were met before kept in memory.

A byte-pair tokenizer first cuts a text at white space and works on each part
alone, so the parts can be encoded once and looked up from then on. Whole
slices of texts are cut, looked up by 64-bit hashes and put together with array
arithmetic; only parts that are new take a call each. New parts
of common letters are cut further, into runs of letters, digits and signs, for
which the tokenizer's merges alone are asked. This gives the same ids as
encoding whole texts, several times faster.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ordervault.llm.words import IS_SPACE, WITH_SPACES, hash_spans, split_words, text_bytes

#: Each Python worker keeps the ids of parts in a table of so many places (16 bytes each), and so many ids in all; beyond that it starts anew.
KNOWN_PARTS, KNOWN_IDS = 1 << 21, 12_000_000

# White space beyond ASCII as tokenizers see it, by the characters' first bytes.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_WIDE_SPACE_HEADS = sorted({c[0] for c in _WIDE_SPACES})
_WIDE_SPACE_CODES = np.array([int.from_bytes(c.ljust(3, b"\0")) for c in _WIDE_SPACES])

# Letters that no Unicode normal form changes. Parts made of these and of ASCII signs are cut into
# runs as the vocabularies' own patterns do; one keeps a space and whole numbers, the other neither.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_COMMON = re.compile(f" ?[!-~{_LETTERS}]+")
_SPACED_RUNS = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[^ 0-9{_LETTERS}]+")
_BARE_RUNS = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[0-9]|[^0-9{_LETTERS}]+")
# Byte-level vocabularies spell each byte as one printable character.
_SPELLED = {c: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(c))[0][0] for c in (32, *range(0xC0, 0x100))}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _spaces(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space of any kind."""
    space = IS_SPACE[data]
    heads = np.flatnonzero(np.logical_or.reduce([data == head for head in _WIDE_SPACE_HEADS]))
    if len(heads):
        wide = data[heads] >= 0xE0  # three bytes, else two
        code = data[heads].astype(np.int64) << 16 | data[heads + 1].astype(np.int64) << 8 | np.where(wide, data[np.minimum(heads + 2, len(data) - 1)], 0)
        found = np.isin(code, _WIDE_SPACE_CODES)
        space[heads[found]] = space[heads[found] + 1] = True
        space[heads[found & wide] + 2] = True
    return space


def _spaced_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of texts begin and end if a single space belongs to the word after it.

    Of other white space before a word, the last character is a part of its own.
    """
    space = _spaces(data)
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    after_space = np.flatnonzero(~space[1:] & space[:-1] & ~begins[1:-1]) + 1  # words with white space before them
    begins[1:-1] |= space[1:] & ~space[:-1]
    last = after_space - 1
    for _ in range(2):  # to the first byte of a character of up to three
        last -= data[last] & 0xC0 == 0x80
    begins[last] = True
    begins[after_space[data[last] != 32]] = True
    bounds = np.flatnonzero(begins)
    return bounds[:-1], bounds[1:]


class Encoder:
    """Encodes texts to little-endian unsigned ids of 2 or 4 bytes, without special tokens.

    Strings of special tokens within a text are ordinary text.
    """

    def __init__(self, path: str, dtype: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._merges = self._tokenizer.model
        self._id_bytes = [i.to_bytes(np.dtype(dtype).itemsize, "little") for i in range(self._tokenizer.get_vocab_size())]
        # A vocabulary that has an id for a space keeps it with the next word.
        self._spaced = bool(self._tokenizer.encode(" ", add_special_tokens=False).ids)
        self._runs = _SPACED_RUNS if self._spaced else _BARE_RUNS
        self._dtype = np.dtype(dtype)
        self._forget()

    def _forget(self) -> None:
        # A part's place follows from its hash; a newer one takes it over.
        self._hash = np.zeros(KNOWN_PARTS, np.uint64)
        self._first, self._count = np.zeros(KNOWN_PARTS, np.uint32), np.zeros(KNOWN_PARTS, np.uint32)
        self._ids, self._used = np.empty(KNOWN_IDS * 5 // 4, self._dtype), 0  # takes memory as it fills

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text of a slice from :func:`~ordervault.llm.words.text_slices`."""
        if self._used > KNOWN_IDS:
            self._forget()
        if self._spaced:
            data, offsets = text_bytes(texts)
            start, end = _spaced_parts(data, offsets) if len(data) else (offsets[:0], offsets[:0])
            hashes, part_of = hash_spans(data, start, end, WITH_SPACES), np.searchsorted(start, offsets)
        else:
            data, start, end, part_of, hashes = split_words(texts, lower=True)
        place = (hashes & np.uint64(KNOWN_PARTS - 1)).astype(np.int64)
        first, count = self._first[place].astype(np.int64), self._count[place].astype(np.int64)
        new = np.flatnonzero(self._hash[place] != hashes)
        if len(new):
            _, one, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            one = new[one]
            first[new], count[new] = (x[same] for x in self._learn([data[a:b].tobytes() for a, b in zip(start[one].tolist(), end[one].tolist(), strict=True)]))
            self._hash[place[one]], self._first[place[one]], self._count[place[one]] = hashes[one], first[one], count[one]
        before = np.append(0, np.cumsum(count))
        ids = self._ids[np.repeat(first - before[:-1], count) + np.arange(before[-1])]
        bounds = before[part_of].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]

    def _learn(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode new parts; returns where the ids of each begin and how many they are."""
        found = [self._part(part.decode()) for part in parts]
        count = np.fromiter(map(len, found), np.int64, len(found)) // self._dtype.itemsize
        first = self._used + np.cumsum(count) - count
        ids = np.frombuffer(b"".join(found), self._dtype)
        if self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], np.empty(len(ids), self._dtype)])
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return first, count

    def _part(self, part: str) -> bytes:
        text = part if self._spaced else part.lower()
        if _COMMON.fullmatch(text):
            return b"".join(map(self._run, self._runs.findall(text)))
        # Other letters may change under normal forms or lower-casing: the tokenizer sees them as they are.
        return b"".join(map(self._id_bytes.__getitem__, self._tokenizer.encode(part, add_special_tokens=False).ids))

    def _run(self, run: str) -> bytes:
        return b"".join([self._id_bytes[token.id] for token in self._merges.tokenize(run.translate(_SPELLED))])


@lru_cache(maxsize=4)
def encoder(path: str, dtype: str = "<u4") -> Encoder:
    """This process's encoder for a vocabulary file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path, dtype)
