"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, tables_dir) and works on all that the
one before it kept. All but the last return the columns of `docs`; the last
returns the place of each piece of a document in the training sequences. Rows
are told apart by their place in storage, so a doc_id may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.exact_copies import spare_copies
from cartwheel.llm.jobs import tokenizer_file
from cartwheel.llm.languages import UNKNOWN, identify_languages, learn_languages
from cartwheel.llm.mixing import mix_sources
from cartwheel.llm.near_fingerprints import spare_near_copies
from cartwheel.llm.packing import pack
from cartwheel.llm.tables import read_table, stored, unused_name, with_row_keys

LEAST_FIT = -1.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are in, and label those that lack a language.

    A text goes if it has no letter or if its average n-gram is rarer in its
    likeliest language than by chance, by more than a factor of e. Where no
    document says its language, all texts with a letter stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    keyed, key = _keyed(docs)
    found = stored(identify_languages(keyed, model, key), "languages")
    kept = _without(keyed, key, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("fit") < LEAST_FIT)), docs.columns + [key])
    lang = unused_name(keyed, "lang_pred")
    new = found.join(keyed.where("lang is null").select(key), key).select(key, F.col("lang_pred").alias(lang))
    return kept.join(stored(new, "new-languages"), key, "left").withColumn("lang", F.coalesce("lang", lang)).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    keyed, key = _keyed(docs)
    return _without(keyed, key, spare_copies(keyed, key), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    keyed, key = _keyed(docs)
    return _without(keyed, key, spare_near_copies(keyed, key), docs.columns)


def repeat_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat documents until the sources have their weights.

    The numbers of copies grow with the documents, so they are never broadcast.
    Draws depend on id and text, so documents without an id are drawn one by one.
    """
    keyed, key = _keyed(docs)
    drawn = mix_sources(keyed.select(key, "source", "text", F.xxhash64("doc_id", "text").alias("doc_id")), key=key)
    times = unused_name(keyed, "times")
    copies = stored(drawn.where("copies > 0").select(key, F.col("copies").alias(times)), "copies")
    return keyed.join(copies.hint("merge"), key).withColumn(
        times, F.explode(F.sequence(F.lit(1).cast("long"), times))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", repeat_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a key that differs between all rows, and the name of its column."""
    name = unused_name(docs, "row_key")
    return with_row_keys(docs, name), name


def _without(keyed: DataFrame, key: str, dropped: DataFrame, columns: list[str]) -> DataFrame:
    """`columns` of the rows of `keyed` whose keys are not in `dropped`."""
    return keyed.join(stored(dropped.select(key), "dropped"), key, "left_anti").select(columns)
