"""The stages in a row, on documents made for the purpose."""

import random

import corpus_pipeline


def test_each_stage_takes_out_its_own(spark, scratch_dir):
    rng = random.Random(11)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(400)] for lang, letters in (("en", "abcdefgh"), ("de", "rstuvwxyzü"))}
    text = lambda lang, n: "\n".join(" ".join(rng.choices(words[lang], k=20)) for _ in range(n // 20))
    rows = [(i, text(lang := rng.choice(["en", "de"]), 200), lang, "s") for i in range(60)]
    question = " ".join(rng.choices(words["en"], k=40))
    leak = text("en", 200) + "\n" + question
    copy = rows[3][1]
    rows += [(100, copy, "en", "s"), (101, leak, "en", "s"), (102, "Это дом у реки и лес " * 20, None, "s"), (103, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in packed.collect()} == set(range(60))


def test_stages_on_empty_tables(spark, scratch_dir):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    empty.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
