"""The corpus pipeline on a small table that the test builds; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest

from rankflow.llm import simhash


def test_near_duplicates_leave_one_row_each(spark):
    rows = [(5, "a b c d e", "x"), (5, "a b c d e", "x"), (9, "a b c d e", "y"), (None, "a b c d e", "z"), (None, "other words here now", "z"), (None, "other words here now", "w"), (7, None, None), (8, "", None), (4, "quite a different text", "v"), (4, "same id but other words", "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = simhash.one_of_each_group(docs)
    assert got.columns == docs.columns
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in got.collect()) == [
        ("4", "quite a different text"), ("4", "same id but other words"), ("5", "a b c d e"), ("7", "None"), ("None", "other words here now"),
    ]


def test_each_stage_decides(spark, scratch_dir):
    pytest.importorskip("corpus_pipeline")
    import corpus_pipeline

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(3)
    say = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(80))
    good = [say() for _ in range(60)]
    bad = [" ".join(f"{w.upper()}!!" for w in say().split()) for _ in range(60)]
    item = say()
    texts = good + bad + [good[0], good[1] + " " + item, good[2].replace(" ", " q@mail.example ", 1) + say(), None]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    result = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(range(60)) | {122} == set(result) - {123}
    assert "<email>" in result[122] and "@" not in result[122]
    assert all(result[i] == good[i] for i in range(60))
