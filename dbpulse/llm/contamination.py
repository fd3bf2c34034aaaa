"""Passages of evaluation items inside documents, found through an embedding of edit distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

#: Items that are searched for in one pass; more items take more passes.
ITEMS_AT_ONCE = 10_000

#: Independent random walks over the same windows, and the sampled steps that must agree in one of them.
#: With these, nine in ten passages at the similarity limit are found, and nearly all closer ones.
WALKS, SAMPLED = 14, 3

#: Texts that are searched together.
TEXTS_AT_ONCE = 500

_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())

MATCH = "array<struct<item_id: long, word: int, words: int, distance: int>>"


def words_of(text: str | None) -> list[bytes]:
    """Words without ASCII case and punctuation."""
    return (text or "").encode("utf-8", "replace").lower().translate(None, _PUNCTUATION).split()


def word_places(pattern: list[int]) -> dict[int, int]:
    """For each word of ``pattern``, the places where it stands, as bits."""
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        places[word] |= 1 << i
    return dict(places)


def edit_distance(places: dict[int, int], size: int, text: list[int]) -> tuple[int, int]:
    """Fewest edits between a whole pattern and a beginning of ``text``, and that beginning's length.

    ``places`` and ``size`` describe the pattern.  Bit-parallel: one step
    updates a whole column of the edit table, kept as differences between
    neighbouring cells.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = full, 0, size
    best = (size, 0)
    for at, word in enumerate(text, 1):
        match = places.get(word, 0)
        across = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | ~(across | plus), plus & across
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) | 1, down << 1
        match |= minus
        plus, minus = (down | ~(match | up)) & full, up & match & full
        if score < best[0]:
            best = (score, at)
    return best


#: Shift that leaves the 16 top bits of a key.
_TOP = np.uint64(48)


def _mix(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    keys = (keys + words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(29))


class _SizeClass:
    """Items of nearly one size, indexed by what random walks over them meet at sampled steps.

    At each step a walk stays on its word or moves on to the next, as a
    random bit for that step and word says.  Walks over two near copies fall
    back into step soon after an edit, so few edits leave most steps equal.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]], allowed: int, vocabulary: int, seed: int) -> None:
        self.items = [(item, len(codes), word_places(codes.tolist())) for item, codes in items]
        self.least = min(len(codes) for _, codes in items)
        self.needed = self.least - allowed
        random = np.random.default_rng([seed, self.least])
        length = max(1, 3 * self.least // 2)
        # The first sample comes early: it ends most walks, and an edit before it is met by a later start.
        early = max(1, min(4, length // SAMPLED))
        cuts = np.append(0, np.linspace(early, length, min(SAMPLED, length)).astype(int))
        self.steps = [[int(random.integers(a, b)) for a, b in zip(cuts, cuts[1:])] for _ in range(WALKS)]
        self.moves = random.integers(0, 2, (WALKS, length, vocabulary + 1), np.uint8)
        offsets = np.cumsum([0] + [len(codes) + 1 for _, codes in items])
        joined = np.concatenate([np.append(codes, 0) for _, codes in items])
        self.met: list[list[np.ndarray]] = []
        self.index: list[dict[int, list[int]]] = []
        for walk in range(WALKS):
            keys = [k for _, k in self._walk(joined, offsets[:-1], walk)]
            self.met.append([np.bincount((k >> _TOP).astype(int), minlength=1 << 16) > 0 for k in keys])
            buckets: dict[int, list[int]] = defaultdict(list)
            for i, key in enumerate(keys[-1].tolist()):
                buckets[key].append(i)
            self.index.append(dict(buckets))

    def _walk(self, codes: np.ndarray, starts: np.ndarray, walk: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """After each sampled step, places in ``starts`` that go on and their keys; send a mask to drop some."""
        at, which, keys = starts.copy(), np.arange(len(starts)), np.zeros(len(starts), np.uint64)
        end, step = len(codes) - 1, 0
        for sampled in self.steps[walk]:
            while step < sampled:
                at += self.moves[walk, step][codes[at]]
                np.minimum(at, end, out=at)
                step += 1
            keys = _mix(keys, codes[at])
            keep = yield which, keys
            if keep is not None:
                at, which, keys = at[keep], which[keep], keys[keep]
                yield which, keys

    def candidates(self, codes: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """Starts and items that agree at all sampled steps of any walk."""
        found: set[tuple[int, int]] = set()
        for walk in range(WALKS):
            steps = self._walk(codes, starts, walk)
            for met, (_, keys) in zip(self.met[walk], steps):
                which, keys = steps.send(met[(keys >> _TOP).astype(np.int64)])
                if not len(which):
                    break
            for place, key in zip(which.tolist(), keys.tolist()):
                found.update((int(starts[place]), i) for i in self.index[walk].get(key, ()))
        return found


class Finder:
    """Searches texts for near copies of items: at most (1 - similarity) of an item's words edited."""

    def __init__(self, items: Iterable[tuple[int, str]], similarity: float, seed: int = 0) -> None:
        self.codes: dict[bytes, int] = {}
        self.similarity = similarity
        coded = []
        for item, text in items:
            codes = np.array([self.codes.setdefault(w, len(self.codes) + 1) for w in words_of(text)], np.int64)
            if len(codes):
                coded.append((item, codes))
        classes: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        for item, codes in coded:
            classes[int(np.log(len(codes)) / np.log(1.25))].append((item, codes))
        self.classes = [_SizeClass(group, self.allowed(max(len(codes) for _, codes in group)), len(self.codes), seed)
                        for _, group in sorted(classes.items())]

    def allowed(self, words: int) -> int:
        return int((1 - self.similarity) * words + 1e-9)

    def search(self, texts: Iterable[str | None]) -> list[list[dict[str, int]]]:
        """For every text, the best match of each item that it holds."""
        split = [words_of(text) for text in texts]
        sizes = np.array([len(words) for words in split], np.int64)
        ends = np.cumsum(sizes)
        best: list[dict[int, tuple[int, int, int]]] = [{} for _ in split]
        codes = np.zeros(int(sizes.sum()) + 1, np.int32)
        for words, end in zip(split, ends.tolist()):
            codes[end - len(words):end] = np.fromiter(map(self.codes.get, words, repeat(0)), np.int32, len(words))
        known = np.concatenate([[0], np.cumsum(codes > 0)])
        for group in self.classes:
            # The first words of a near copy, as many as the shortest item has, hold all but the allowed edits of them.
            windows = known[np.minimum(np.arange(len(codes)) + group.least, len(codes))] - known[:-1]
            starts = np.flatnonzero(windows >= max(1, group.needed))
            for start, i in sorted(group.candidates(codes, starts)):
                item, size, places = group.items[i]
                most = self.allowed(size)
                doc = int(np.searchsorted(ends, start, "right"))
                if doc == len(split) or best[doc].get(item, (1,))[0] == 0:
                    continue
                end = int(ends[doc])
                window = codes[start:min(end, start + size + most)].tolist()
                if sum(map(places.__contains__, window)) < size - most:
                    continue
                distance, taken = edit_distance(places, size, window)
                if distance < best[doc].get(item, (most + 1,))[0]:
                    best[doc][item] = (distance, start - end + int(sizes[doc]), taken)
        return [[{"item_id": item, "word": start, "words": size, "distance": distance}
                 for item, (distance, start, size) in sorted(found.items())] for found in best]


def _column_search(finder: Broadcast[Finder]) -> Callable[[Column], Column]:
    @pandas_udf(MATCH)
    def matches(texts: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            found += finder.value.search(texts.iloc[start:start + TEXTS_AT_ONCE])
        return pd.Series(found, dtype=object)

    return matches


def item_finders(items: DataFrame, similarity: float = 0.8) -> list[Callable[[Column], Column]]:
    """Functions from a text column to its matches, one for every ``ITEMS_AT_ONCE`` items or fewer.

    ``items`` has item_id and text.  Items without words match nothing;
    null ids are given as null.  An item of fewer than 5 words must occur
    word for word at the default similarity.
    """
    rows = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    passes = -(-rows.count() // ITEMS_AT_ONCE)
    found = []
    for part in range(passes):
        block = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).orderBy("item_id", "text")
        finder = Finder([(r["item_id"], r["text"]) for r in block.collect()], similarity)
        found.append(_column_search(items.sparkSession.sparkContext.broadcast(finder)))
    return found


def passages(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id, item_id, word, words and distance: the best near copy of each item in each document.

    word is the place of the copy's first word in the document, words its
    length, distance the words edited.  Rows of ``docs`` with a null or empty
    text have none.
    """
    found = [docs.select("doc_id", F.inline(matches(F.col("text").cast("string"))))
             for matches in item_finders(items, similarity)]
    if not found:
        return docs.select("doc_id", F.inline(F.array().cast(MATCH)))
    return reduce(DataFrame.unionByName, found)


def without_passages(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` less those that hold a near copy of any item."""
    for matches in item_finders(items, similarity):
        docs = docs.where(F.size(matches(F.col("text").cast("string"))) == 0)
    return docs
