"""Language identification by accuracy on documents it has not learnt from."""

from pyspark.sql import functions as F

from cartwheel.llm.languages import identify_languages, learn_languages
from cartwheel.llm.tables import read_table


def test_held_out_accuracy(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents").where("lang is not null")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = learn_languages(docs.where(~held_out), docs_per_language=60)
    found = identify_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) > 150 and sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    texts = [None, "", "123 ²!", "the cat and the dog", "LE CHAT ET LE CHIEN", "a", "the " * 100_000, "the cat😀"[:7]]
    docs = spark.createDataFrame([(i, t, 5, None) for i, t in enumerate(texts)] + [(3, texts[3], 1, "x")],
                                 "doc_id long, text string, score int, lang_pred string")
    known = spark.createDataFrame([(1, "the dog and the cat", "en"), (2, "le chien et le chat", "fr"), (3, None, "de"), (4, "x", None)],
                                  "doc_id long, text string, lang string")
    model = learn_languages(known)
    assert model.languages == ["en", "fr"]
    got = sorted(map(tuple, identify_languages(docs, model).collect()))
    assert [r[1] for r in got[:3]] == ["und"] * 3 and [r[1] for r in got[3:6]] == ["en", "en", "fr"] and len(got) == 9
    nothing = learn_languages(known.limit(0))
    assert {(r.lang_pred, r.score) for r in identify_languages(docs, nothing).collect()} == {("und", 0.0)}
    assert identify_languages(docs.limit(0), model).count() == 0
