"""Samples and rejections of the language identification."""

from pyspark.sql import functions as F

from kpiforge.llm import language_id


def test_texts_in_a_language_without_samples_are_rejected(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    samples = language_id.language_samples(documents.filter(~language_id.is_held_out(F.col("doc_id"))))
    texts = documents.filter(language_id.is_held_out(F.col("doc_id")) & (F.length("text") > 100))

    def accepted(lang, known):
        found = language_id.identify(texts.filter(F.col("lang") == lang), known)
        return found.agg(F.avg(F.col("accepted").cast("int"))).first()[0]

    for lang in ("de", "fr"):
        assert accepted(lang, samples) > 0.98
        assert accepted(lang, [s for s in samples if s[0] != lang]) < 0.35


def test_samples_hold_whole_texts_and_long_ones_last(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_CHARACTERS", 80)
    rows = [(i, f"word{'abcdefghij'[i]} end", "x") for i in range(10)] + [(20, "long " * 40 + "tail", "x"), (21, "alone " * 50 + "tail", "y"), (22, None, "y"), (None, "q", None)]
    samples = dict(language_id.language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert samples["x"].count(b"end") == 9 and b"long" not in samples["x"]
    assert samples["y"].endswith(b"tail")
    assert language_id.language_samples(spark.createDataFrame([], "doc_id long, text string, lang string")) == []


def test_copies_of_one_text_do_not_fill_the_sample(spark):
    copies = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same").alias("text"), F.lit("x").alias("lang"))
    others = spark.range(3000, 6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("own "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"), F.lit("x").alias("lang"))
    [(_, sample)] = language_id.language_samples(copies.unionByName(others))
    assert sample.count(b"own") > 80 and sample.count(b"the same") == 1
