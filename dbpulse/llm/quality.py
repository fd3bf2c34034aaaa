"""Document quality by votes of the nearest labelled documents in a latent-semantic space."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

#: Most labelled documents that vote; the model grows no larger however many labels there are.
MAX_LABELLED = 4096

#: Latent dimensions kept.
DIMENSIONS = 48

#: Labelled neighbours that vote on a document.
NEIGHBOURS = 15

#: Least score of a document that is accepted.
ACCEPTED = 0.3

#: Bytes looked at together, which bounds the memory that a very long text takes.
_BYTES_AT_ONCE = 1 << 20


def _byte_classes() -> np.ndarray:
    """Kind of every byte: what a reader sees without reading the word itself."""
    kinds = np.full(256, 11, np.uint16)
    for kind, members in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                    b" ", b"\t\n\v\f\r", b".", b",;:", b"!?", b"|<>{}[]\\_=", b"'\"()-/"]):
        kinds[np.frombuffer(members, np.uint8)] = kind
    kinds[128:] = 10
    return kinds


_CLASSES = _byte_classes()
_TRIPLES = 12 ** 3

#: Slots that words are hashed to, and their weight: being rare, words would otherwise drown the shape of a text.
_WORDS, _WORD_WEIGHT = 2048, 0.3

#: Terms: triples of byte kinds, then the bytes in words that repeat the one before, occurred earlier, or are new,
#: then the words themselves.
TERMS = _TRIPLES + 3 + _WORDS

#: A-Z as a-z and ASCII punctuation as blanks, so that a word is the same one wherever it stands.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_counts(text: str | None) -> np.ndarray:
    """Counts of all terms in the whole text; zeros for a null or empty one."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.zeros(TERMS)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        kinds = _CLASSES[np.frombuffer(data[start:start + _BYTES_AT_ONCE + 2], np.uint8)]
        if len(kinds) > 2:
            counts[:_TRIPLES] += np.bincount(kinds[:-2] * 144 + kinds[1:-1] * 12 + kinds[2:], minlength=_TRIPLES)
    words = data.split()
    if words:
        again = sum(map(bytes.__eq__, words, words[1:]))
        new = len(set(words))
        counts[_TRIPLES:_TRIPLES + 3] = again, max(0, len(words) - new - again), new
        counts[_TRIPLES:_TRIPLES + 3] *= len(data) / len(words)
    plain = data.translate(_PLAIN).split()
    if plain:
        slots = np.fromiter(map(crc32, plain), np.uint32, len(plain)) % _WORDS
        counts[_TRIPLES + 3:] = np.bincount(slots, minlength=_WORDS) * (_WORD_WEIGHT * len(data) / len(plain))
    return counts


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Term frequencies, damped by a square root and weighted by rarity, as rows of length one."""
    rows = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * rarity
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Neighbours:
    """Labelled documents in latent space, with what maps a text there."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        rows = _weighted(counts, self.rarity) @ self.axes
        return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)).astype(np.float32)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by cosine similarity."""
        cosines = self.latent(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, near, 1), 0).astype(float)
        total = weight.sum(1)
        votes = (weight * self.labels[near]).sum(1)
        return np.where(total > 0, votes / np.maximum(total, 1e-12), self.labels.mean())


def _leading_axes(rows: np.ndarray) -> np.ndarray:
    """The directions in which ``rows`` extend furthest, by subspace iteration from a fixed start."""
    axes = np.random.default_rng(0).normal(size=(rows.shape[1], DIMENSIONS + 16)).astype(rows.dtype)
    for _ in range(10):
        axes = np.linalg.qr(rows.T @ (rows @ axes))[0]
    return axes @ np.linalg.svd(rows @ axes, full_matrices=False)[2][:DIMENSIONS].T


def fit(counts: np.ndarray, labels: np.ndarray) -> Neighbours:
    """Latent axes from the labelled documents' own terms."""
    rarity = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    axes = _leading_axes(_weighted(counts, rarity))
    model = Neighbours(rarity, axes, np.zeros((0, DIMENSIONS), np.float32), labels.astype(float))
    model.vectors = model.latent(counts)
    return model


def labelled_terms(docs: DataFrame, labels: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Term counts and labels of at most ``most`` documents, picked by a hash of their ids."""
    picked = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [term_counts(t) for t in batch["text"]]
            yield pd.DataFrame({"quality": batch["quality"],
                                "terms": [np.flatnonzero(f).astype(np.int32) for f in found],
                                "counts": [f[f > 0].astype(np.float32) for f in found]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"])
            .select("text", F.col("quality").cast("int"))
            .mapInPandas(count, "quality int, terms array<int>, counts array<float>").toPandas())
    counts = np.zeros((len(rows), TERMS), np.float32)
    for i, (terms, values) in enumerate(zip(rows["terms"], rows["counts"])):
        counts[i, np.asarray(terms, int)] = values
    return counts, rows["quality"].to_numpy(float)


def quality_scorer(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Callable[[Column], Column]:
    """Learn from labelled documents; returns a function from a text column to its score, 0 to 1.

    ``labels`` has doc_id and quality (0 or 1); a repeated id takes its
    higher label, rows with nulls are left out.  Only the text of a document
    decides its score.  Texts without any term, empty and null ones among
    them, get the share of label 1 among the labelled; without any labels
    every score is 1, so that nothing is rejected unheard.
    """
    counts, known = labelled_terms(docs, labels, most)
    if not len(known):
        return lambda text: F.lit(1.0)
    model = docs.sparkSession.sparkContext.broadcast(fit(counts, known))

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.value.scores(np.stack([term_counts(t) for t in texts.iloc[i:i + 256]]))
                 for i in range(0, len(texts), 256)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score
