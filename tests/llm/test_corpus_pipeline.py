"""Stages of the corpus pipeline on small texts made up for the tests."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen"


def corpus(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def texts(df):
    return sorted((r.text for r in df.collect()), key=str)


def test_unlabelled_texts_stay(spark):
    texts = ["The river runs to the sea.", "今天天气很好。", "123 !?", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_texts_in_unknown_scripts_are_dropped(spark):
    texts = [("The river runs to the sea.", "en"), ("Der Fluss fließt in das Meer.", "de"), ("今天天气很好。", None)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_one_text_of_a_shared_id_is_dropped(spark):
    rows = [(1, "The river runs to the sea.", "en"), (1, "今天天气很好。", None), (None, "今天天气很好。", None), (None, "The sea.", "en")]
    assert texts(corpus_pipeline.keep_known_languages(spark, corpus(spark, *rows), "")) == ["The river runs to the sea.", "The sea."]


def test_repeated_lines_go_and_unique_ones_stay(spark):
    rows = [(1, f"{LONG}\nmine", "en"), (1, f"other\n{LONG}", "en"), (2, LONG, "en"), (3, None, "en"), (None, LONG, "en")]
    left = corpus_pipeline.drop_repeated_lines(spark, corpus(spark, *rows), "")
    got = texts(left)
    assert left.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert sum(LONG in (t or "") for t in got) == 2  # the first one, and that of the row without an id
    assert sum("mine" in (t or "") for t in got) == sum("other" in (t or "") for t in got) == 1


def test_one_of_each_group_of_copies_stays(spark):
    other = "something else that has nothing in common with the rest of them"
    rows = [(1, LONG, "en"), (1, LONG, "en"), (1, LONG, "de"), (None, LONG, "en"), (None, LONG, "en"), (2, other, "en"), (2, "z " * 40, "en")]
    kept = texts(corpus_pipeline.keep_one_of_near_duplicates(spark, corpus(spark, *rows), ""))
    assert kept == sorted([LONG, other, "z " * 40])
    twice = texts(corpus_pipeline.keep_one_of_near_duplicates(spark, corpus(spark, (None, LONG, None), (None, LONG, None)), ""))
    assert twice == [LONG]


def write_benchmark(spark, folder):
    spark.createDataFrame([("q1", LONG)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_texts_with_benchmark_passages_go(spark, scratch_dir):
    write_benchmark(spark, scratch_dir)
    rows = [(1, f"so {LONG} then", "en"), (1, "clean", "en"), (None, LONG.upper(), "en"), (None, None, "en")]
    kept = corpus_pipeline.drop_benchmark_text(spark, corpus(spark, *rows), scratch_dir)
    assert {r.text for r in kept.collect()} == {"clean", None}


def test_whole_pipeline(spark, scratch_dir):
    write_benchmark(spark, scratch_dir)
    rows = [
        (1, "The river runs down to the sea.", "en"), (2, "The river runs down to the sea.", "en"), (3, LONG, "en"),
        (4, "今天天气很好。", None), (5, "A mill stands by the old stone bridge.", "en"),
    ]
    corpus(spark, *rows).write.parquet(f"{scratch_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(r.doc_id for r in packed) == [1, 5]
    assert {r.sequence_id for r in packed} == {packed[0].sequence_id}
