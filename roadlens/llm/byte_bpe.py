"""Byte-level BPE encoding by merge replay, and decoding.

A batch of texts is split into words.  The distinct words that the worker has
not met yet form one small corpus over which the merges are replayed in rank
order: an index leads from token pairs, by rank, to the places where they
stand, so applying a merge touches those places and their neighbours only.
Merges in different words don't affect each other, so one step applies the
next merge of every word at once.  Texts are then put together from the
encoded words.

No rows are shuffled: every task reads the rank file's contents from a
broadcast (its size is that of the vocabulary, not of the data) and keeps a
bounded store of encoded words.

Defined results: a null or empty text has no ids; repeated rows are encoded
alike, row by row; columns of the input are never looked at except the text.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the texts are split into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands for the rank of a pair that no merge joins.
NO_MERGE = 2**31 - 1
#: Bytes from which on a word is replayed place by place.
LONG_WORD = 48
#: Encoded words that a worker keeps; beyond that it starts a new store.
KEPT_WORDS = 150_000
#: Longest word kept in the store.
KEPT_WORD_LENGTH = 64
#: Words handled at once, which bounds the memory that one long text needs.
WORDS_AT_ONCE = 100_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


class MergeReplay:
    """Encodes many words at once by applying the merges in rank order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        # (left id, right id) -> rank of the merged token, for every split of every token
        self.merged = {
            left << 32 | right: rank
            for token, rank in ranks.items() for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        self.pairs = np.array(sorted(self.merged))
        self.pair_ranks = np.array([self.merged[pair] for pair in self.pairs.tolist()])

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of each word.  A word that is itself a token is that token."""
        out = [b""] * len(words)
        short, long = [], []
        for k, word in enumerate(words):
            whole = self.ranks.get(word)
            if whole is not None:
                out[k] = whole.to_bytes(4, "little")
            elif word:
                (short if len(word) <= LONG_WORD else long).append(k)
        for places, replay in ((short, self._replay_words), (long, self._replay_long)):
            if places:
                token, ends = replay(*self._laid_out([words[k] for k in places]))
                left = token >= 0
                cuts = 4 * np.cumsum(left)[ends - 1]
                packed, start = token[left].astype("<u4").tobytes(), 0
                for place, end in zip(places, cuts.tolist(), strict=True):
                    out[place] = packed[start:end]
                    start = end
        return out

    def _laid_out(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The byte tokens of all words in one row, each word followed by a boundary, and where the words end."""
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        token = self.single[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
        token[ends - 1] = -1
        return token, ends

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or NO_MERGE."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_MERGE)

    def _replay_words(self, token: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Applies, in each step, the first merge of every word that has one left."""
        size = len(token)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        # the index: rank of the pair that begins at a place, then the place
        index = np.append(self._rank_of(token[:-1], token[1:]), NO_MERGE) << 32 | np.arange(size)
        starts = np.append(0, ends[:-1])
        while True:
            first = np.minimum.reduceat(index, starts)
            first = first[first >> 32 != NO_MERGE]
            if not len(first):
                return token, ends
            rank, at = first >> 32, first & 0xFFFFFFFF
            gone = after[at]
            then, back = after[gone], before[at]
            token[at], token[gone] = rank, -2
            after[at], before[then] = then, at
            index[gone] |= NO_MERGE << 32
            index[at] = self._rank_of(rank, token[then]) << 32 | at
            inside = back >= 0
            back = back[inside]
            index[back] = self._rank_of(token[back], rank[inside]) << 32 | back

    def _replay_long(self, token: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for long words, all places of a rank in turn, in time that hardly depends on a word's length."""
        merged = self.merged.get
        token = token.tolist()
        after = list(range(1, len(token) + 1))
        before = list(range(-1, len(token) - 1))
        index: dict[int, list[int]] = {}
        waiting: list[int] = []

        def enter(at: int, left: int, right: int) -> int:
            rank = merged(left << 32 | right, NO_MERGE) if left >= 0 and right >= 0 else NO_MERGE
            if rank != NO_MERGE:
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(at)
            return rank

        for at in range(len(token) - 1):
            enter(at, token[at], token[at + 1])
        while waiting:
            rank = heapq.heappop(waiting)
            found = sorted(index.pop(rank))
            for k, at in enumerate(found):
                gone = after[at]
                if token[at] < 0 or token[gone] < 0 or merged(token[at] << 32 | token[gone]) != rank:
                    continue  # an earlier merge has taken one of the two
                token[at], token[gone] = rank, -2
                then, back = after[gone], before[at]
                after[at], before[then] = then, at
                lowest = enter(at, rank, token[then])
                if back >= 0:
                    lowest = min(lowest, enter(back, token[back], rank))
                if lowest < rank and found[k + 1:]:  # that merge comes before the places left
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(waiting, rank)
                    index[rank] += found[k + 1:]
                    break
        return np.array(token), ends


class Encoder:
    """Texts to ids as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.replay = MergeReplay(ranks)
        self.split = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def _encode_words(self, texts: list[list[str]]) -> list[bytes]:
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        known = self.known
        words = list(chain.from_iterable(texts))
        coded = list(map(known.get, words))
        missing = [k for k, ids in enumerate(coded) if ids is None]
        new = list({words[k] for k in missing})
        known.update(zip(new, self.replay.encode([w.encode() for w in new]), strict=True))
        for k in missing:
            coded[k] = known[words[k]]
        for w in new:
            if len(w) > KEPT_WORD_LENGTH:
                del known[w]
        parts = iter(coded)
        return [b"".join(islice(parts, len(ws))) for ws in texts]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        out: list[bytes] = []
        held: list[list[str]] = []
        count = 0
        for text in texts:
            if text and len(text) > 4 * WORDS_AT_ONCE:
                out += self._encode_words(held) if held else []
                held, count = [], 0
                found = (m[0] for m in self.split.finditer(text))
                parts = []
                while part := list(islice(found, WORDS_AT_ONCE)):
                    parts += self._encode_words([part])
                out.append(b"".join(parts))
                continue
            held.append(self.split.findall(text) if text else [])
            count += len(held[-1])
            if count >= WORDS_AT_ONCE:
                out += self._encode_words(held)
                held, count = [], 0
        return out + (self._encode_words(held) if held else [])

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.replay.bytes_of.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


_ENCODERS: dict[int, Encoder] = {}


def _encoder(content) -> Encoder:
    """One encoder for each worker process and rank file."""
    key = hash(content.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(parse_ranks(content.value))
    return _ENCODERS[key]


def read_ranks(spark: SparkSession, path: str):
    """The rank file at ``path``, read by Spark and broadcast as it is."""
    rows = spark.read.format("binaryFile").load(path).select("content").head(1)
    return spark.sparkContext.broadcast(bytes(rows[0][0]))


def token_ids(text: Column, ranks) -> Column:
    """Ids of a text column, packed as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(_encoder(ranks).encode(text.as_py() for text in texts), pa.binary())

    # so marked, the optimizer doesn't copy it into every expression that uses the ids
    return encode.asNondeterministic()(text)


def decoded_bytes(ids: Column, ranks) -> Column:
    """UTF-8 bytes of packed ids."""

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        one = _encoder(ranks)
        return pa.array([one.decode(ids.as_py()) for ids in packed], pa.binary())

    return decode(ids)
