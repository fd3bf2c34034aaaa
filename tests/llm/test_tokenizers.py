"""Token ids, their bytes and their alignment, against the public tokenizer libraries and brute force."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dbpulse.llm import alignment, byte_pairs, queries

FOLDER = os.environ.get("TOKENIZER_DIR", "")

pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def _letters(seed: int, letters: str, size: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(letters) for _ in range(size))


#: Made-up texts: usual prose, odd spaces, one very long word, characters of several bytes, names of special tokens.
TEXTS = ["The mill's wheel turned 12 times; we'll see.", "Der Müller fährt über die Brücke.", "", None, " ", "\n\t \r\n x  y ",
         "a" * 3000, _letters(1, "aeinth", 5000), _letters(2, "aeinth ,.é", 4000), "漢字かな交じり文 🙂👍🏽 é \x85\x1c  　x",
         "<|endoftext|> <s> </s> <0x41>", "▁a ▁b", "don't DON'T 'll", "one  two   three", _letters(3, "abc de\n", 20000)]


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], None), (None, TEXTS[1], None)]
    return spark.createDataFrame(rows, "doc_id long, text string, groups long")


def test_token_ids_equal_those_of_the_public_library(spark, docs, rank_file):
    with open(rank_file, "rb") as file:
        ranks = byte_pairs.read_ranks(file.read())
    other = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokenizer = byte_pairs.Tokenizer(spark, rank_file)
    rows = docs.withColumn("ids", tokenizer.encode(F.col("text"))).withColumn("back", tokenizer.decode(F.col("ids"))).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert row.ids == (None if row.text is None else other.encode_ordinary(row.text))
        assert row.back == (None if row.text is None else row.text.encode())
    assert docs.limit(0).select(tokenizer.encode(F.col("text"))).collect() == []
    odd = spark.createDataFrame([([70_000],), ([1, None],), ([],), (None,)], "ids array<int>")
    assert [r[0] for r in odd.select(tokenizer.decode(F.col("ids"))).collect()] == [None, None, b"", None]


def test_a_token_stands_for_itself_where_merges_end_elsewhere():
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 300, b"ab": 301, b"abcd": 302, b"cd": 303}
    codec = byte_pairs.BytePairs(ranks)
    other = tiktoken.Encoding("tiny", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ["abcd", "abcde", "xabcd", "ab", "abab" * 600, "abcd " * 5]
    ids, counts = codec.encode(texts)
    assert ids.tolist() == [i for t in texts for i in other.encode_ordinary(t)]
    assert counts.tolist() == [len(other.encode_ordinary(t)) for t in texts]


def test_digests_of_a_folder(spark, tmp_path, docs, rank_file):
    docs.drop("groups").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.tokenize_documents(spark, str(tmp_path)).collect()
    by_text = {hashlib.sha256((t or "").encode()).hexdigest() for t in TEXTS}
    assert {r.decoded_sha256 for r in rows} == by_text and len(rows) == len(TEXTS) + 2
    assert {r.ids_sha256 for r in rows if r.n_tokens == 0} == {hashlib.sha256(b"").hexdigest()}


def test_common_ends_equal_set_intersection():
    pick = random.Random(4)
    for _ in range(500):
        size = pick.randrange(1, 80)
        left, right = (sorted({size, *pick.sample(range(1, size + 1), pick.randrange(size))}) for _ in "ab")
        both = sorted(set(left) & set(right))
        found = alignment.common_ends(left, right)
        assert [p.tolist() for p in found] == [[left.index(e) for e in both], [right.index(e) for e in both]]


def test_alignment_equals_brute_force(spark, tmp_path, docs, monkeypatch):
    monkeypatch.setattr(alignment, "SMALL", 10)  # the way for many pairs; the given one runs below
    docs.drop("groups").write.parquet(f"{tmp_path}/documents.parquet")
    shuffled = queries.align_tokenizers(spark, str(tmp_path)).collect()
    monkeypatch.undo()
    rows = queries.align_tokenizers(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, shuffled))

    left = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    whole, links = {}, Counter()
    for doc_id, text in [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[1])]:
        a, b = left.encode(" " + (text or ""), add_special_tokens=False).ids, right.encode(text or "")
        a_ends = _ends(a, left)
        b_ends = list(itertools.accumulate(
            1 if right.is_byte(i) else len(right.id_to_piece(i).replace("▁", " ").encode()) for i in b))
        if not text or "▁" in text:
            whole[doc_id] = (0, 0, 0, [], "")
            continue
        assert a_ends[-1] == b_ends[-1] == len(text.encode()) + 1
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        pairs = [(g[0][-1], g[1][-1]) for g in groups]
        links.update(pairs)
        digest = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        whole[doc_id] = (len(a), len(b), len(groups), pairs, hashlib.sha256(digest.encode()).hexdigest())
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    for row in rows:
        n_a, n_b, n_groups, pairs, digest = whole[row.doc_id]
        assert tuple(row) == (row.doc_id, n_a, n_b, n_groups, len(pairs), sum(links[p] == most[p[1]] for p in pairs),
                              sum(links[p] for p in pairs), digest)


def _ends(ids, tokenizer) -> list[int]:
    """Byte ends of byte-level tokens: every character of a vocabulary entry stands for one byte."""
    return list(itertools.accumulate(len(tokenizer.id_to_token(i)) for i in ids))


def test_alignment_of_no_documents(spark, tmp_path, docs):
    docs.drop("groups").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.align_tokenizers(spark, str(tmp_path)).count() == 0
    assert queries.tokenize_documents(spark, str(tmp_path)).count() == 0


def test_long_texts_are_aligned_in_sections(monkeypatch):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as one, \
            open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as other:
        pair = alignment.Pair(one.read(), other.read())
    whole = [[part.tolist() for part in found] for found in pair.groups(TEXTS)]
    monkeypatch.setattr(alignment, "SECTION", 20)
    assert [[part.tolist() for part in found] for found in pair.groups(TEXTS)] == whole
