"""The corpus pipeline on a small folder of tables that the test builds."""

from __future__ import annotations

import random

import corpus_pipeline


def _text(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return ". ".join(" ".join(pick.choice("abcdefgh") + pick.choice("aeiou") + str(pick.randrange(60))
                              for _ in range(8)).capitalize() for _ in range(words // 8))


def _write(spark, folder: str, docs: list[tuple]) -> None:
    junk = {i for i, text, *_ in docs if text and "!!" in text}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i not in junk), 0) for i, *_ in docs if i is not None],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, _text(5000, 32))], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")


def test_stages_take_effect(spark, tmp_path):
    # Made-up documents: clean ones, shouted junk, a copy, one that holds a benchmark item, odd ones.
    docs = [(i, _text(i), "en", f"s{i % 4}", 1) for i in range(120)]
    docs += [(200 + i, " ".join(w.upper() + "!!" for w in _text(300 + i).split()), "en", "s0", 1) for i in range(40)]
    docs += [(300, _text(7), "en", "s1", 1), (301, _text(900) + "\n" + _text(5000, 32), "en", "s2", 1),
             (302, None, None, None, None), (303, "", "en", "s3", 0)]
    _write(spark, str(tmp_path), docs)
    table, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, table = table.columns, stage(spark, table, str(tmp_path))
        table.write.parquet(f"{tmp_path}/{name}")
        table = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = sorted(r.doc_id for r in table.select("doc_id").collect())
        assert set(before) <= set(table.columns)
    clean = set(range(120))
    assert not set(kept["quality classifier"]) & set(range(200, 240)) and clean < set(kept["quality classifier"])
    assert clean < set(kept["near-duplicate removal"]) and 300 not in kept["near-duplicate removal"]
    assert clean <= set(kept["benchmark decontamination"]) and 301 not in kept["benchmark decontamination"]
    assert set(kept["source mixing"]) < set(kept["benchmark decontamination"])
    assert kept["sharding"] == kept["source mixing"]


def test_no_documents(spark, tmp_path):
    _write(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
