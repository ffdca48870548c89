"""The stages of the corpus pipeline on rows with missing and repeated ids. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("amber birch cedar delta ember fjord grove heath".split()) + str(rng.randrange(99)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(k, text, lang, "web", len(text or "")) for k, text, lang in rows], SCHEMA)


def left(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_each_row_gets_its_own_decision(spark, tmp_path):
    passage, clean, other = prose(1, 30), prose(2), prose(3)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(None, passage, "aa"), (5, passage, "aa"), (5, clean, "aa"), (None, other, "aa")])
    assert left(corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))) == sorted([(5, clean), (None, other)], key=str)

    docs = documents(spark, [(9, clean, "aa"), (7, clean, "aa"), (7, clean, "aa"), (None, clean, "aa"), (7, other, "aa"), (None, None, "aa")])
    expected = sorted([(7, clean), (7, other), (None, None)], key=str)
    assert left(corpus_pipeline.without_near_duplicates(spark, docs, "")) == expected

    docs = documents(spark, [(None, "12 34", "aa"), (5, "12 34", "aa"), (5, clean, "aa")])
    assert left(corpus_pipeline.with_language(spark, docs, "")) == [(5, clean)]


def test_missing_languages_are_filled_and_texts_without_a_letter_go(spark):
    own = {"aa": "thing house water stone bread light", "bb": "zulo kepa mirro vanta polli sergu"}
    rows = [(k, " ".join(random.Random(k).choices(own[lang].split(), k=30)), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    docs = documents(spark, [*rows, (900, own["aa"], None), (901, own["bb"], None), (902, "12 34", None), (903, None, "aa")])
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.with_language(spark, docs, "").collect()}
    assert found == {k: lang for k, _, lang in rows} | {900: "aa", 901: "bb"}

    unnamed = documents(spark, [(1, own["aa"], None), (2, "12 34", None), (3, None, None)])
    assert left(corpus_pipeline.with_language(spark, unnamed, "")) == [(1, own["aa"])]


def test_the_whole_pipeline_packs_clean_documents_with_columns_of_any_name(spark, tmp_path):
    passage, clean = prose(1, 30), [prose(k) for k in range(10, 16)]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [*enumerate(clean), (90, clean[0]), (91, passage), (92, "12 34"), (93, None)]
    docs = documents(spark, [(k, text, "aa") for k, text in rows]).drop("n_chars").selectExpr("*", "'x' AS language", "1 AS id")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    placed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r["doc_id"] for r in placed.collect()) == list(range(6))
    docs.where("false").write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
