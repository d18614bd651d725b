"""Jobs over the corpus tables: functions of (spark, tables_dir) with production settings.

Each returns one row per row of its table, or per piece of it, and reads the
table as a whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.exact_copies import exact_copies
from cartwheel.llm.languages import identify_languages, learn_languages
from cartwheel.llm.licences import find_licences
from cartwheel.llm.main_text import extract_main_text
from cartwheel.llm.mixing import mix_sources
from cartwheel.llm.near_fingerprints import near_duplicate_groups
from cartwheel.llm.near_vectors import near_vectors
from cartwheel.llm.nearest import nearest_vectors
from cartwheel.llm.packing import pack
from cartwheel.llm.repeated_bytes import remove_repeated_bytes
from cartwheel.llm.repeated_words import remove_repeated_words
from cartwheel.llm.resampling import resample
from cartwheel.llm.tables import read_table


def strip_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    return remove_repeated_bytes(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of each document, by SimHash of runs of 4 words."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def mix_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix of sources by weight takes."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are the text of a known licence."""
    return find_licences(read_table(spark, tables_dir, "documents"))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; one in four is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return identify_languages(docs, learn_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    return exact_copies(read_table(spark, tables_dir, "documents"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def group_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def strip_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    return remove_repeated_words(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def tokenizer_file() -> str:
    """The default tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document in training sequences of 4096 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_file())


def resample_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble the benchmark's."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th embedding among all others."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
