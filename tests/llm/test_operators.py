"""Each corpus operator against a plain in-memory version, on small rows with odd ones among them."""

from __future__ import annotations

import random
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dbpulse.llm import (contamination, licenses, line_dedup, main_text, mixing, quality, sharding, simhash, url_rules,
                         vector_search)

# Columns that the operators use for themselves, here with values of the caller's own.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, fingerprint string, copies string, "
          "row string, range string, bucket string, size string, shard string, component string")


def _prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("abcdefgh") + pick.choice("aeiou") + str(pick.randrange(60)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: prose, copies, near copies, a repeated row, nulls, an empty and a very long text."""
    rows = [(i, _prose(i, 40 + i), f"s{i % 3}") for i in range(30)]
    rows += [(100 + i, _prose(1, 41), "s0") for i in range(4)]
    rows += [(110 + i, _prose(2, 42) + f" tail{i}", None) for i in range(4)]
    rows += [(200, None, "s1"), (201, "", "s1"), (202, " \n\t", None), (203, "Word", "s2"), (203, "Word", "s2"),
             (204, _prose(9, 60_000), "s2"), (None, _prose(10, 30), "s0"), (None, None, None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, s, None, *["x"] * 8) for i, t, s in texts], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _reference_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_equal_brute_force(docs, none, texts):
    got = simhash.near_duplicate_groups(docs, words=3, max_bits=3).collect()
    prints = [(i, _reference_fingerprint(t)) for i, t, _ in texts]
    assert Counter((r.doc_id, r.fingerprint % (1 << 64)) for r in got) == Counter(prints)
    group = {p: {p} for _, p in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[a]:
                    group[member] = group[a]
    for r in got:
        ids = [i for i, p in prints if p in group[r.fingerprint % (1 << 64)] and i is not None]
        assert r.component_id == min(ids, default=None)
    assert simhash.near_duplicate_groups(none).count() == 0
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (1, 100, 101, 102, 103)").count() == 1
    assert kept.where("doc_id = 203").count() == 1
    assert [r.doc_id for r in kept.where("doc_id in (200, 201, 202) or text is null").collect()] == [200]


def test_one_of_each_group_is_kept_under_shared_and_missing_ids(spark):
    rows = [(1, _prose(1, 50)), (1, _prose(2, 50)), (1, _prose(2, 50)), (2, _prose(1, 50)), (None, _prose(2, 50)),
            (None, _prose(3, 50)), (None, _prose(3, 50)), (5, _prose(4, 50))]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[1], rows[5], rows[7]])


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    pick = random.Random(5)
    start = pick.getrandbits(63)
    prints = {start} | {start ^ (1 << pick.randrange(62)) ^ (1 << pick.randrange(62)) for _ in range(40)}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    linked = [(r.a, r.b) for r in simhash.close_pairs(df, 3).collect()]
    reached, todo = {start}, [start]
    while todo:
        at = todo.pop()
        for a, b in linked:
            assert (a ^ b).bit_count() <= 3
            for other in {a, b} - reached if at in (a, b) else ():
                reached.add(other)
                todo.append(other)
    assert reached == prints


def test_mix_reaches_targets(docs, none, texts):
    rows = mixing.copy_numbers(docs, weights=(5, 2, 1), most=3.0).collect()
    assert sum(r.repeats for r in rows) == len(texts)
    sizes, taken, target, largest = Counter(), Counter(), {}, Counter()
    for r in rows:
        assert 0 <= r.copies <= 3
        sizes[r.source] += r["size"] * r.repeats
        taken[r.source] += r["size"] * r.copies * r.repeats
        largest[r.source] = max(largest[r.source], r["size"] * r.repeats)
        target[r.source] = r.target
    assert sizes == Counter({s: sum(len((t or "").split()) for _, t, x in texts if x == s) for s in sizes})
    assert abs(sum(target.values()) - min(sum(sizes.values()), 3 * sum(sizes.values()))) < 1e-3
    for source, words in taken.items():
        assert target[source] <= 3 * sizes[source] + 1e-6 and abs(words - target[source]) <= largest[source]
    again = mixing.copy_numbers(docs, weights=(5, 2, 1), most=3.0).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies * r.repeats for r in rows)
    assert mixing.copy_numbers(none).count() == 0 and mixing.mixed(none).count() == 0


def test_pivot_keeps_chances_and_words():
    sizes = np.array([9.0, 7, 5, 4, 3, 2, 1, 1])
    totals = np.zeros(8)
    for seed in range(3000):
        chances = np.full(8, 0.3)
        rest = mixing.pivot(sizes, chances, np.random.default_rng(seed).random(8))
        assert abs((sizes * chances).sum() - 0.3 * sizes.sum()) < 1e-9
        assert all(c in (0, 1) for i, c in enumerate(chances) if i != rest)
        totals += chances
    assert np.abs(totals / 3000 - 0.3).max() < 0.04


def test_shards_are_contiguous_and_even(docs, none, texts):
    rows = sharding.shard_rows(docs, shards=5).collect()
    expected = Counter((i, len((t or "").encode()) + 16, None if t is None else zlib.crc32(t.encode()))
                       for i, t, _ in texts)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == expected
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append((r.slot, -1 if r.doc_id is None else r.doc_id))
    last = -2
    for shard in sorted(slots):
        assert [s for s, _ in sorted(slots[shard])] == list(range(len(slots[shard])))
        ids = [i for _, i in sorted(slots[shard])]
        assert ids == sorted(ids) and ids[0] >= last
        last = ids[-1]
    placed = sharding.sharded(docs, shards=5)
    assert placed.columns == docs.columns and placed.count() == len(texts)
    assert sharding.shard_rows(none).count() == 0 and sharding.sharded(none).count() == 0


def test_benchmark_passages_survive_edits(spark, none):
    items = [(i, _prose(1000 + i, 20 + i)) for i in range(25)]
    pick = random.Random(3)
    rows = []
    for i, text in items:
        words = text.split()
        for _ in range(len(words) // 10):
            place = pick.randrange(len(words))
            words[place:place + pick.randrange(2)] = [f"new{pick.randrange(99)}"]
        rows.append((i, _prose(i, 50) + "\n" + " ".join(words).upper() + ". " + _prose(i + 50, 50)))
    rows += [(900, None), (901, ""), (902, _prose(77, 5000)), (903, " ".join(items[20][1].split()[:15]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([*items, (98, ""), (99, None)], "item_id long, text string")
    found = contamination.passages(docs, known, similarity=0.8).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in items}
    assert sorted(r.doc_id for r in contamination.without_passages(docs, known).collect()) == [900, 901, 902, 903]
    assert contamination.passages(none, known).count() == 0
    assert contamination.passages(docs, known.limit(0)).count() == 0


def _edits(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distances_equal_the_table():
    pick = random.Random(1)
    for _ in range(1500):
        a = "".join(pick.choice("abc") for _ in range(pick.randrange(3, 12)))
        b = "".join(pick.choice("abc") if pick.random() < 0.2 else c for c in a if pick.random() > 0.1) or "a"
        for most in (1, 2, 3):
            close = _edits(a, b) <= most
            assert line_dedup.within_edits(a, b, most) == close
            assert not close or min(len(a), len(b)) <= most or (
                line_dedup.segment_keys(a, most) & line_dedup.segment_keys(b, most))
        places = contamination.word_places([ord(c) for c in a])
        best, _ = contamination.edit_distance(places, len(a), [ord(c) for c in b])
        assert best == min(_edits(a, b[:end]) for end in range(len(b) + 1))


def test_repeated_lines_equal_brute_force(spark, none):
    pick = random.Random(4)
    base = ["".join(pick.choice("abcdefghij ") for _ in range(30)) for _ in range(12)]
    rows = []

    def near() -> str:
        """One of a few lines of 9 to 21 characters, at times edited: around each length that allows one edit more."""
        line = list(("p%dqrstuvw" % pick.randrange(3) + "klmnopqrstuv")[:pick.choice((9, 10, 11, 18, 19, 20, 21))])
        for _ in range(pick.randrange(3)):
            line[pick.randrange(3, len(line))] = pick.choice("XYZ")
        return "".join(line)

    for i in range(40):
        lines = []
        for _ in range(3):
            line = list(pick.choice(base))
            for _ in range(pick.randrange(4)):
                line[pick.randrange(len(line))] = pick.choice("xyz")
            lines.append("".join(line))
        rows.append((i, "\n".join([*lines, near(), "short", f"short{i % 30}", " \t", ""])))
    rows += [(90, None), (91, ""), (92, rows[0][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, dropped string")
    lines = [(i, n, line) for i, t in rows for n, line in enumerate((t or "").split("\n")) if line.strip()]
    label = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            one, other = lines[a][2], lines[b][2]
            if label[a] != label[b] and (one == other or _edits(one, other) <= min(2, min(len(one), len(other)) // 10)):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    expected = {(i, n, *lines[label[at]][:2]) for at, (i, n, _) in enumerate(lines) if label[at] != at}
    assert {tuple(r) for r in line_dedup.repeated_lines(docs, max_edits=2).collect()} == expected
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert left[90] is None and left[91] == "" and left[92] == " \t\n"
    assert left[0].endswith("\nshort\nshort0\n \t\n") and left[35].endswith(" \t\n") and "short" not in left[35]
    assert line_dedup.repeated_lines(none).count() == 0


def test_url_rules(spark):
    rules = [url_rules.host_rule("net/", "block"), url_rules.host_rule("example.net/en/", "allow"),
             url_rules.host_rule("org/fr/", "allow"), url_rules.word_rule("free-bets", "block")]
    cases = {"http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
             "http://notexample.org": ("notexample.org", "", None, "allow"),
             "http://x.net": ("x.net", "", None, "allow"), "http://m.free-bets.com/": ("m.free-bets.com", "/",
                                                                                      "free-bets", "block"),
             "https://a.org/fr/?net/": ("a.org", "/fr/", "org/fr/", "allow"), "a.net/b": ("", "", None, "allow"),
             "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i % 7, url, "x") for i, url in enumerate([*cases, *cases])],
                                  "page_id long, url string, rule string")
    got = Counter(tuple(r)[1:] for r in url_rules.judged(pages, rules).collect())
    assert got == Counter([*cases.values(), *cases.values()])
    with pytest.raises(ValueError):
        url_rules.judged(pages, [url_rules.word_rule("--", "block")])


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 100)
    random_ = np.random.default_rng(2)
    rows = [(i, [float(x) for x in random_.normal(size=8)]) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(60)]
    rows += [(900, None), (920, [1.0, None]), (940, [float("nan")] * 8), (960, [float("inf")] * 8), (None, rows[1][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.grid_vector(F.col("embedding")).alias("vector"))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score)
           for r in vector_search.nearest(df.where("vec_id % 20 = 0"), df, k=7).collect()}
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows[:360]}
    expected = {}
    for q in range(0, 360, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == expected


def test_nearest_vectors_when_blocks_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 50)
    whole = np.random.default_rng(3).integers(-40, 40, size=(400, 6))
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(whole)], "vec_id long, vector array<double>")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = vector_search.nearest(df.where("vec_id % 10 = 0"), df, k=5).collect()
    finally:
        spark.conf.set(setting, before)
    expected = {(q, n, i, -s) for q in range(0, 400, 10) for n, (s, i) in enumerate(
        sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5], 1)}
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_scores_of_large_components_are_exact(monkeypatch):
    monkeypatch.setattr(vector_search, "_CANDIDATES_AT_ONCE", 50)
    random_ = np.random.default_rng(4)
    whole = random_.integers(-2**29, 2**29, size=(400, 8))
    whole[100:200] = whole[100] + random_.integers(0, 2, size=(100, 8))  # scores that differ in their last digits
    ids = np.arange(400)
    for q, near, scores in vector_search.block_search(ids[:120], whole[:120].astype(float), ids, whole.astype(float), 5):
        best = sorted((-sum(int(a) * int(b) for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)[:5]
        assert sorted(zip((-scores).tolist(), near.tolist())) == best


def test_main_text_of_an_unseen_page(spark):
    # A made-up page with an unclosed list and paragraph.
    page = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body>
    <header><a href="/">Home</a></header><nav><ul><li><a>News</a><li><a>Sport</a></ul></nav>
    <div class="cookie-notice"><p>We use cookies.</p></div>
    <article><h1>A &amp; B</h1><p>First   line<br>goes on.<p>Second&nbsp;one.</article>
    <section id="comments"><h2>Comments</h2><div class="comment"><p>Nice!</p></div></section>
    <footer><p>&copy; Someone</p></footer></body></html>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<![bad <p"), (5, "<p>" * 3000)]
    extract = main_text.main_text_extractor(spark)
    got = dict(spark.createDataFrame(rows, "page_id long, html string").select("page_id", extract(F.col("html"))).collect())
    assert got[1] == "A & B\n\nFirst line goes on.\n\nSecond one." and got[2] == got[3] == got[5] == ""
    nothing = spark.createDataFrame([(1, None)], "page_id long, html string").select(extract(F.col("html"))).first()
    assert nothing[0] == ""


def test_main_text_of_huge_and_deep_pages_takes_little():
    # Made-up pages: very many paragraphs, elements open at great depth, and end tags that close nothing.
    labeller = main_text.trained_labeller()
    many = main_text.blocks("<article>" + "<p>Some words of text." * 50_000)
    tracemalloc.start()
    assert labeller.chances([labeller.drives(many)])[0].shape == (50_000,)
    assert tracemalloc.get_traced_memory()[1] < 120e6
    tracemalloc.stop()
    start = time.process_time()
    assert len(main_text.blocks("<div>x" * 16_000)) == 16_000
    assert len(main_text.blocks("<b><div>" + "<i>" * 30_000 + "</b></u></p>" * 30_000 + "x<p>y" * 9)) == 10
    assert time.process_time() - start < 5


def test_quality_on_held_out_texts(spark, none):
    pick = random.Random(8)
    rows, labels = [], []
    for i in range(400):
        good = pick.random() < 0.7
        words = _prose(i, 50).split()
        rows.append((i, ". ".join(" ".join(words[k:k + 8]).capitalize() for k in range(0, 50, 8)) if good
                     else " ".join(w.upper() + "!!" for w in words)))
        labels.append((i, int(good)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame([*labels[:200], (None, 1), (3, None)], "doc_id long, quality int")
    score = quality.quality_scorer(docs, known)
    got = dict(docs.select("doc_id", score(F.col("text"))).collect())
    assert all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == bool(y) for i, y in labels[200:]]) > 0.97
    unheard = quality.quality_scorer(docs, known.limit(0))
    assert docs.where(unheard(F.col("text")) < 1).count() == 0
    assert none.select(score(F.col("text"))).count() == 0


def test_quality_that_shows_only_in_the_wording():
    # Made-up words of one length and made-up labels: texts differ in nothing but which words they use.
    pick = random.Random(6)
    lists = [["".join(pick.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(150)] for _ in range(2)]
    labels = np.arange(400) % 2
    counts = np.stack([quality.term_counts(" ".join(pick.choice(lists[y]) for _ in range(50))) for y in labels])
    scores = quality.fit(counts[:200], labels[:200]).scores(counts[200:])
    assert np.mean((scores >= 0.5) == labels[200:]) > 0.95


def test_license_notices(spark, none):
    rows = [(1, "Prose.\nReleased under the MIT License.\nMore."), (2, "Your driver license has expired"), (3, None),
            (4, ""), (5, "This file is licensed under the GNU General Public License, version 3."),
            (6, "Licensed under CC BY-NC 4.0."), (None, "Released under the MIT License.")]
    got = licenses.notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in got} == {
        (1, 1, "MIT"), (5, 0, "GPL"), (6, 0, "CC BY-NC"), (None, 0, "MIT")}
    assert licenses.notices(none).count() == 0
    # Made-up notices, and sentences close to notices, without the word licence.
    rows = ["Published under CC BY 4.0", "Prose.\nAvailable under the MPL 2.0.", "The owls were released into the wild.",
            "A life dedicated to the public service", "Runs on version 2 or later"]
    got = licenses.notices(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in got} == {(0, 0, "CC BY"), (1, 1, "MPL")}
    model = licenses.notice_classifier()
    assert all(model.classify(text)[0] == family for family, found in licenses.TEMPLATES.items() for text in found)
    assert not any(map(model.classify, licenses.OTHERS))
