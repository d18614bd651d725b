"""Stages of the corpus pipeline on small made-up documents with null and repeated ids."""

import os
import random

import pytest

import corpus_pipeline
from cartwheel.llm.tables import stored


@pytest.fixture(params=["stored", "derived"])
def run_stage(request, spark):
    def run(stage, docs, lang="en"):
        frame = spark.createDataFrame([(i, "web", lang, t, 7, "mine", None) for i, t in docs],
                                      "doc_id long, source string, lang string, text string, copies int, row_key string, Size string")
        frame = stored(frame, "documents") if request.param == "stored" else frame
        out = stage(spark, frame, "")
        assert out.columns == frame.columns
        assert out.where("copies <> 7 or row_key <> 'mine' or Size is not null").isEmpty()
        return sorted(((r.doc_id, r.text) for r in out.collect()), key=repr)

    return run


@pytest.mark.parametrize("lang", ["en", None])
def test_only_texts_without_letters_go(run_stage, lang):
    docs = [(1, "some words"), (1, "123"), (None, "more words"), (None, "?"), (2, None)]
    assert run_stage(corpus_pipeline.keep_known_languages, docs, lang) == [(1, "some words"), (None, "more words")]


def test_texts_in_no_known_language_go(spark):
    """Whole sentences in another script have letters, but the model does not know them; rows without a language get one."""
    words = {"en": "the house of my old friend stands near a river and has green doors", "fr": "la maison de mon vieil ami est près de la rivière avec des portes vertes"}
    draw = random.Random(3)
    text = lambda lang, n: " ".join(draw.choice(words[lang].split()) for _ in range(n))
    docs = [(i, lang, text(lang, 300)) for i in range(60) for lang in words]
    odd = [(900, None, "Дом моего старого друга стоит у реки, и двери у него зелёные. " * 5), (901, None, text("fr", 40)), (902, None, "x" * 100_000 + text("en", 90_000))]
    out = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(docs + odd, "doc_id long, lang string, text string"), "")
    found = {r.doc_id: r.lang for r in out.where("doc_id >= 900").collect()}
    assert out.count() == 122 and found == {901: "fr", 902: "en"}


def test_stages_without_documents(run_stage):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert run_stage(stage, []) == []


def test_whole_pipeline(spark, sf_small):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    packed = corpus_pipeline.run(spark, sf_small)
    full = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert full and all(n <= 4096 for _, n in full)


@pytest.mark.parametrize("stage, kept_id", [(corpus_pipeline.drop_exact_copies, 7), (corpus_pipeline.drop_near_copies, 3)])
def test_one_row_of_each_text_stays(run_stage, stage, kept_id):
    docs = [(3, "the same text"), (3, "the same text"), (7, "the same text"), (7, "the same text"), (None, "the same text"),
            (3, "a second one"), (7, "some third words"), (None, "alone here"), (None, "twice without id"), (None, "twice without id")]
    assert run_stage(stage, docs) == sorted([
        (kept_id, "the same text"), (3, "a second one"), (7, "some third words"), (None, "alone here"), (None, "twice without id")], key=repr)


def test_one_source_is_taken_once(run_stage):
    docs = [(None, "a b c"), (None, "d e"), (5, "f g"), (5, "f g"), (5, "h")]
    assert run_stage(corpus_pipeline.repeat_by_weight, docs) == sorted(docs, key=repr)
