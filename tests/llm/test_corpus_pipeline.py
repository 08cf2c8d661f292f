"""The whole corpus pipeline on a few made-up documents, one for each reason to go."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, folder, texts, item):
    rows = [(i, t, "en" if t else None, None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghilmnoprstuvw", k=rng.randint(3, 8))) for _ in range(2000)]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n))
    item, footer = sentence(20), sentence(12)
    texts = {i: sentence(120) for i in range(40)}
    clean = dict(texts)
    for i in range(20, 40):
        texts[i] = f"{texts[i]}\n{footer}"
    texts |= {100: texts[3], 101: f"{texts[5]} {sentence(2)}", 102: f"{sentence(60)} {item} {sentence(60)}", 103: None, 104: "", 105: "12 34 !"}
    _write(spark, tmp_path, texts, item)
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == sorted(clean)
    for i in range(20):
        assert got[i].text == clean[i] and got[i].ids
    assert sum(footer in got[i].text for i in range(20, 40)) <= 1


def test_an_empty_table_gives_an_empty_corpus(spark, tmp_path):
    _write(spark, tmp_path, {}, "a benchmark item of more than five words")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
