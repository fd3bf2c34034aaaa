"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences are cut wherever a token of each ends at the same byte.
Most tokens of two vocabularies match one to one, so the aligner compares
stretches of both lists of ends at the current shift between their positions,
doubles the stretch while they agree, and looks closer only where they differ.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbpulse.llm.byte_pairs import BytePairs
from dbpulse.llm.tables import saved

#: Most id pairs whose counts are sent to every executor; more are joined by a shuffle.
SMALL = 2_000_000

#: Where a text can be cut without cutting a token of either side: one space between two words.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")

#: Characters of text that are encoded together; longer texts are cut at the next single space.
SECTION = 1 << 20

#: Ends that are compared one by one before stretches are, which double from this length on.
SINGLY = 4


def common_ends(left: list[int], right: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens that end at the same byte, in both lists of ends.

    Ends rise, and both lists end at the same byte.
    """
    starts, stops, shifts = [], [], []
    i, shift, size = 0, 0, len(left)
    while i < size:
        start, near, step = i, min(i + SINGLY, size), 1
        while i < near and left[i] == right[i + shift]:
            i += 1
        if i == near:
            step = SINGLY
            while i < size and left[i:i + step] == right[i + shift:i + shift + step]:
                i += step
                step *= 2
        while step > 1 and i < size:  # the last stretch holds a difference: halve it down to the first one
            step //= 2
            if left[i:i + step] == right[i + shift:i + shift + step]:
                i += step
        starts.append(start)
        stops.append(min(i, size))
        shifts.append(shift)
        if i < size:  # a group of unequal tokens: step on in whichever list is behind, up to the next common end
            j = i + shift
            a, b = left[i], right[j]
            while a != b:
                if a < b:
                    i += 1
                    a = left[i]
                else:
                    j += 1
                    b = right[j]
            shift = j - i
    lengths = np.subtract(stops, starts, dtype=np.int64)
    before = np.cumsum(lengths) - lengths
    found = np.arange(lengths.sum()) + np.repeat(np.array(starts, np.int64) - before, lengths)
    return found, found + np.repeat(np.array(shifts, np.int64), lengths)


class Pair:
    """A byte-level tokenizer (left) and a SentencePiece model (right), each with the bytes of its tokens."""

    def __init__(self, left: str, right: bytes) -> None:
        import sentencepiece

        # Byte-level vocabularies write printable bytes as themselves and the others as signs from U+0100 on.
        plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
        others = sorted(set(range(256)) - set(plain))
        signs = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}

        def token(entry: str) -> bytes:
            return bytes(map(signs.__getitem__, entry))

        content = json.loads(left)
        special = {entry["content"] for entry in content["added_tokens"]}
        merges = (merge.split(" ") if isinstance(merge, str) else merge for merge in content["model"]["merges"])
        self.left = BytePairs({token(entry): i for entry, i in content["model"]["vocab"].items() if entry not in special},
                              merges=[(token(a), token(b)) for a, b in merges])
        self.right = sentencepiece.SentencePieceProcessor(model_proto=right)
        pieces = [self.right.id_to_piece(i) for i in range(self.right.get_piece_size())]
        right_bytes = {i: bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)}
        self.right_table = np.array([right_bytes[i] for i in range(len(pieces))], object)
        self.left_sizes, self.right_sizes = _sizes(self.left.tokens), _sizes(right_bytes)
        # No token of the left side reaches over a single space into the next word; most models' on the right don't.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)

    def _sections(self, text: str) -> list[str]:
        found, start = [], 0
        while self.by_word and len(text) - start > SECTION and (cut := SINGLE_SPACE.search(text, start + SECTION)):
            found.append(text[start:cut.start()])
            start = cut.end()
        return [*found, text[start:]] if text else []

    def groups(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Each text's ids on both sides and the number of ids up to each group's end.

        All are empty if the right side changes the text.
        """
        sections = [self._sections(text or "") for text in texts]
        ids, counts = self.left.encode(" " + section for some in sections for section in some)
        lefts = iter(np.split(ids, np.cumsum(counts)[:-1]))
        for some in sections:
            parts = [self._aligned(section, next(lefts)) for section in some]
            if not parts or None in parts:
                yield (np.zeros(0, np.int32),) * 4
            elif len(parts) == 1:
                yield parts[0]
            else:
                before = np.cumsum([[0, 0]] + [[len(part[0]), len(part[1])] for part in parts], axis=0)
                yield tuple(map(np.concatenate, zip(*(
                    (a, b, i + n, j + m) for (a, b, i, j), (n, m) in zip(parts, before)))))

    def _aligned(self, text: str, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of both sides and group ends of a text whose left ids are known; both have a space in front."""
        right = np.array(self.right.encode(text), np.int32)
        if b"".join(self.right_table[right].tolist()) != (" " + text).encode():
            return None
        ends = common_ends(self.left_sizes[left].cumsum().tolist(), self.right_sizes[right].cumsum().tolist())
        return left, right, *((end + 1).astype(np.int32) for end in ends)


def _sizes(tokens: dict[int, bytes]) -> np.ndarray:
    out = np.zeros(max(tokens) + 1, np.int64)
    out[list(tokens)] = list(map(len, tokens.values()))
    return out


@lru_cache(maxsize=2)
def _pair(left: str, right: bytes) -> Pair:
    return Pair(left, right)


@lru_cache(maxsize=1)
def _written(size: int) -> np.ndarray:
    """Every id below ``size`` as text, followed by each of the three signs."""
    return np.array([[f"{i}{sign}" for sign in ",|;"] for i in range(size)], object)


def group_text(left: np.ndarray, right: np.ndarray, left_cuts: np.ndarray, right_cuts: np.ndarray) -> str:
    """Groups as text: ids joined by commas, sides by a bar, groups by semicolons."""
    if not len(left_cuts):
        return ""
    ids, signs = np.empty(len(left) + len(right), np.int64), np.zeros(len(left) + len(right), np.int64)
    # A token stands behind its own side's tokens before it, and the other side's up to its group.
    ends = left_cuts + np.append(0, right_cuts[:-1]) - 1, left_cuts + right_cuts - 1
    ids[np.arange(len(left)) + np.repeat(np.append(0, right_cuts[:-1]), np.diff(left_cuts, prepend=0))] = left
    ids[np.arange(len(right)) + np.repeat(left_cuts, np.diff(right_cuts, prepend=0))] = right
    signs[ends[0]], signs[ends[1]] = 1, 2
    return "".join(_written(1 << max(16, int(ids.max()).bit_length()))[ids, signs].tolist())[:-1]


def _columns(found: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> list[pa.Array]:
    """n_left, n_right, groups and links of each text."""
    last = [np.concatenate([np.zeros(0, np.int32), *(part[side][part[side + 2] - 1] for part in found)]) for side in (0, 1)]
    links = pa.StructArray.from_arrays(list(map(pa.array, last)), ["left", "right"])
    ends = np.cumsum([0] + [len(part[2]) for part in found]).astype(np.int32)
    return [*(pa.array([len(part[side]) for part in found], pa.int64()) for side in (0, 1)),
            pa.array([group_text(*part) for part in found], pa.string()), pa.ListArray.from_arrays(pa.array(ends), links)]


def aligned(docs: DataFrame, left: str | os.PathLike, right: str | os.PathLike) -> DataFrame:
    """``docs`` with its text replaced by how both tokenizers' tokens line up.

    n_left and n_right count tokens; groups lists the ids of both sides from
    one common end to the next (see ``group_text``); links holds the pair of
    tokens that end together in each group, its last ones.  ``left`` is the
    path of a byte-level BPE in JSON, which is given a space before the text,
    and ``right`` that of a SentencePiece model, which adds one by itself.
    Null and empty texts have no tokens, nor have texts that the model
    changes (by normalising signs or spaces, say).  Special tokens' names are
    plain text.  Existing columns of these names are replaced.
    """
    with open(left, encoding="utf-8") as one, open(right, "rb") as other:
        models = docs.sparkSession.sparkContext.broadcast((one.read(), other.read()))
    made = ["n_left", "n_right", "groups", "links"]
    others = [c for c in docs.columns if c not in ("text", *made)]
    rows = docs.select(*others, F.col("text").cast("string").alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*models.value)
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(len(others))), 0).to_numpy(zero_copy_only=False)
            piece = np.cumsum(lengths) // SECTION  # rows that go back to Spark together
            cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                some = batch.slice(start, stop - start)
                found = list(pair.groups(some.column(len(others)).to_pylist()))
                yield pa.RecordBatch.from_arrays([*some.columns[:-1], *_columns(found)], [*others, *made])

    link = T.StructType([T.StructField(side, T.IntegerType()) for side in ("left", "right")])
    kinds = [T.LongType(), T.LongType(), T.StringType(), T.ArrayType(link)]
    return rows.mapInArrow(work, T.StructType(
        [*rows.drop("text").schema.fields, *map(T.StructField, made, kinds)]))


def link_strength(rows: DataFrame) -> DataFrame:
    """``rows`` with n_links, n_best and count_sum in place of links, from how often ids are linked in all rows together.

    Takes column links as made by ``aligned``.  A pair of ids counts as
    often as the corpus links it; n_best is the number of a row's links whose
    pair is the most frequent of its right id, ties included, and count_sum
    adds up the counts of all its links.  Columns of these names are replaced.
    """
    rows = saved(rows.withColumn("_row", F.monotonically_increasing_id()), "links")
    links = rows.select("_row", F.explode("links").alias("link")).select("_row", "link.left", "link.right")
    counts = saved(links.groupBy("left", "right").agg(F.count("*").alias("n")), "link_counts")
    best = counts.groupBy("right").agg(F.max("n").alias("most"))
    ranked = saved(counts.join(best, "right").select("left", "right", "n", (F.col("n") == F.col("most")).alias("best")),
                   "ranked_links")
    if ranked.count() <= SMALL:
        ranked = F.broadcast(ranked)
    else:
        links = links.groupBy("_row", "left", "right").agg(F.count("*").alias("times"))
    times = F.col("times") if "times" in links.columns else F.lit(1)
    strength = links.join(ranked, ["left", "right"]).groupBy("_row").agg(
        F.sum(times).alias("n_links"), F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"),
        F.sum(times * F.col("n")).alias("count_sum"))
    names = ["n_links", "n_best", "count_sum"]
    return rows.drop("links", *names).join(strength, "_row", "left").drop("_row").fillna(0, names)
