"""Byte-level BPE: token ids of texts, and the bytes of token ids.

Texts are split by a pattern and every piece is merged on its own.  Pieces of
similar length lie in one padded matrix of token ids, whose rows all merge
their leftmost pair of lowest rank in each round.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Splits a text into contractions, words, numbers, other signs and white space, each with the space before it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longest piece, in bytes, that is merged in a matrix; a row of n bytes costs n * n there.
WIDEST = 1024

#: Cells of one matrix, pieces split off before they are merged, and pieces whose ids a worker remembers.
_CELLS, _PIECES_AT_ONCE, _REMEMBERED = 1 << 18, 1 << 17, 1 << 17

#: Characters from which on a text's pieces are split off bit by bit.
_LONG_TEXT = 1 << 20

_PAD, _NONE = -1, np.iinfo(np.int64).max


class PairTable:
    """Open-addressing hash table from pairs of token ids to the id of their joined bytes."""

    def __init__(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> None:
        self.bits = max(4, (4 * len(left)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.joined = np.full(1 << self.bits, _NONE, np.int64)
        keys = left << 32 | right
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.joined[slots[placed]] = joined[placed]
            keys, joined, slots = keys[~placed], joined[~placed], self._after(slots[~placed])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return slots + 1 & (1 << self.bits) - 1

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the joined pairs, ``_NONE`` where a pair (or padding) joins to no token."""
        keys = (left << 32 | right).ravel()
        slots = self._slots(keys)
        seen = self.keys[slots]
        joined = np.where(seen == keys, self.joined[slots], _NONE)
        open_ = np.flatnonzero((seen != keys) & (seen != -1))
        while len(open_):
            slots[open_] = self._after(slots[open_])
            seen = self.keys[slots[open_]]
            hit = seen == keys[open_]
            joined[open_[hit]] = self.joined[slots[open_[hit]]]
            open_ = open_[~hit & (seen != -1)]
        return joined.reshape(left.shape)


class BytePairs:
    """Encoder and decoder for one vocabulary: tokens by rank, which is also their id.

    Without ``merges`` any two tokens merge whose joined bytes are a token,
    and a piece that is a token stands for itself, also where its own merges
    would end elsewhere.  With them, only the listed pairs merge.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT,
                 merges: list[tuple[bytes, bytes]] | None = None) -> None:
        self.split = regex.compile(split)
        self.tokens = {rank: token for token, rank in ranks.items()}
        pairs = merges if merges is not None else (
            (t[:i], t[i:]) for t in ranks for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.merges = np.array([(ranks[a], ranks[b], ranks[a + b]) for a, b in pairs], np.int64).reshape(-1, 3)
        self.pairs = PairTable(*self.merges.T)
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.whole: dict[bytes, bytes] = {}
        if merges is None:
            own = {token: np.int32(rank).tobytes() for token, rank in ranks.items()}
            self.whole = {token: own[token] for token, ids in zip(own, self.merged(list(own))) if ids != own[token]}
        self.known: dict[str, bytes] = {}

    @cached_property
    def _joined(self) -> dict[tuple[int, int], int]:
        return {(a, b): joined for a, b, joined in self.merges.tolist()}

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as the bytes of 32-bit integers."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        out = [b""] * len(pieces)
        for i in np.flatnonzero(lengths > WIDEST).tolist():
            out[i] = self._merged_alone(pieces[i])
        width, below = 4, 0
        while below < WIDEST:
            bucket = np.flatnonzero((lengths > below) & (lengths <= width))
            rows = max(1, _CELLS // width)
            for some in (bucket[i:i + rows] for i in range(0, len(bucket), rows)):
                for i, ids in zip(some.tolist(), self._merged_rows([pieces[i] for i in some.tolist()], width)):
                    out[i] = ids
            below, width = width, 2 * width
        for i, piece in enumerate(pieces) if self.whole else ():
            if piece in self.whole:
                out[i] = self.whole[piece]
        return out

    def _merged_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merge every row's leftmost pair of lowest rank per round, and close the gap it leaves."""
        lengths = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < lengths[:, None], self.first[raw], _PAD)
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        out = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NONE)
            done = lowest == _NONE
            found, wide = ids[done].astype(np.int32).tobytes(), 4 * ids.shape[1]
            for i, (row, length) in enumerate(zip(rows[done].tolist(), lengths[rows[done]].tolist())):
                out[row] = found[i * wide:i * wide + 4 * length]
            rows, ids, ranks, at, lowest = rows[~done], ids[~done], ranks[~done], at[~done], lowest[~done]
            if not len(rows):
                break
            lengths[rows] -= 1
            each = np.arange(len(rows))
            ids[each, at] = lowest
            ids, ranks = _without(ids, at + 1), _without(ranks, at)
            for shift in (-1, 0):  # the pairs that the new token forms with its neighbours
                near = np.flatnonzero((at + shift >= 0) & (at + shift < ranks.shape[1]))
                pair = at[near] + shift
                ranks[near, pair] = self.pairs.find(ids[near, pair], ids[near, pair + 1])
        return out

    def _merged_alone(self, piece: bytes) -> bytes:
        """The same merges for one very long piece, its pairs kept in a heap."""
        tokens: list[int | None] = self.first[np.frombuffer(piece, np.uint8)].tolist()
        size = len(tokens)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(self._joined[pair], i, *pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self._joined]
        heapq.heapify(heap)
        while heap:
            joined, i, *pair = heapq.heappop(heap)
            j = after[i]
            if j == size or [tokens[i], tokens[j]] != pair:  # one of the two has been merged since
                continue
            tokens[i], tokens[j], after[i] = joined, None, after[j]
            if after[i] < size:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                near = (tokens[left], tokens[right]) if left >= 0 and right < size else None
                if near in self._joined:
                    heapq.heappush(heap, (self._joined[near], left, *near))
        return np.array([t for t in tokens if t is not None], np.int32).tobytes()

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        ids, counts = [], []
        waiting: list[tuple[int, list[str]]] = []
        pieces = 0
        for number, text in enumerate(texts):
            counts.append(0)
            for block in self._pieces(text or ""):
                waiting.append((number, block))
                pieces += len(block)
                if pieces >= _PIECES_AT_ONCE:
                    ids += self._ids(waiting, counts)
                    waiting, pieces = [], 0
        ids += self._ids(waiting, counts)
        return np.frombuffer(b"".join(ids), np.int32), np.array(counts, np.int64)

    def _pieces(self, text: str) -> Iterator[list[str]]:
        if len(text) < _LONG_TEXT:
            yield self.split.findall(text)
        else:
            found = (match.group() for match in self.split.finditer(text))
            while block := list(islice(found, _PIECES_AT_ONCE)):
                yield block

    def _ids(self, waiting: list[tuple[int, list[str]]], counts: list[int]) -> Iterator[bytes]:
        """The ids of blocks of pieces, each new piece merged once; adds their number to the text's count."""
        if len(self.known) > _REMEMBERED:
            self.known = {}
        new = [piece for piece in set(chain.from_iterable(block for _, block in waiting)) if piece not in self.known]
        self.known.update(zip(new, self.merged([piece.encode() for piece in new])))
        for number, block in waiting:
            ids = b"".join(map(self.known.__getitem__, block))
            counts[number] += len(ids) // 4
            yield ids

    def decode(self, ids: list[int]) -> bytes | None:
        """The joined bytes of the tokens; None if an id isn't in the vocabulary."""
        try:
            return b"".join(map(self.tokens.__getitem__, ids))
        except KeyError:
            return None


def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The matrix with one cell of each row taken out."""
    keep = np.ones(matrix.shape, bool)
    keep[np.arange(len(matrix)), column] = False
    return matrix[keep].reshape(len(matrix), -1)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and ranks from the lines of a rank file: base64 token, space, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@lru_cache(maxsize=2)
def _codec(content: bytes, split: str) -> BytePairs:
    return BytePairs(read_ranks(content), split)


class Tokenizer:
    """Column functions for one rank file.

    ``path`` is read where the job is started and its content sent to the
    executors once (a vocabulary, so its size doesn't depend on the data).
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike, split: str = SPLIT) -> None:
        with open(path, "rb") as file:
            content = spark.sparkContext.broadcast(file.read())

        def lists(codec: BytePairs, texts: pa.Array) -> pa.ListArray:
            ids, counts = codec.encode(text.as_py() for text in texts)
            ends = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            return pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32()), mask=texts.is_null())

        def decoded(codec: BytePairs, rows: pa.ListArray) -> pa.Array:
            return pa.array((codec.decode(row.values.to_numpy(zero_copy_only=False).tolist()) if row.is_valid else None
                             for row in rows), pa.binary())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return lists(_codec(content.value, split), texts)

        @F.arrow_udf("binary")
        def decode(rows: pa.Array) -> pa.Array:
            return decoded(_codec(content.value, split), rows)

        @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
        def round_trip(texts: pa.Array) -> pa.Array:
            codec = _codec(content.value, split)
            ids = lists(codec, texts)
            return pa.StructArray.from_arrays([ids, decoded(codec, ids)], ["ids", "decoded"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        """Token ids of a text: none for an empty text, null for null.  Special tokens' names are plain text."""
        return self._encode(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """Bytes of token ids; null for null and for ids outside the vocabulary."""
        return self._decode(ids.cast("array<int>"))

    def round_trip(self, text: Column) -> Column:
        """Struct of a text's token ids and the bytes that these decode to, from one pass through Python."""
        return self._round_trip(text.cast("string"))
