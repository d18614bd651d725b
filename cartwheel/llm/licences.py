"""Find documents that are the text of a known licence, by canonical digests."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that licences use for the same word.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "organisation": "organization",
             "favour": "favor", "non infringement": "noninfringement", "copyright owner": "copyright holder", "https": "http"}

# A first line that only names the licence, such as "The MIT License (MIT)".
TITLE = r"\A\s*+[^\v]{0,40}licen[cs]e( \([^\v()]{1,20}\))?[ \t]*+(?=\v)"
COPYRIGHT_LINE = r"(?m)^[^\w\v]*(copyright\h*(\(c\)|[©\d\[{<])|\(c\)\h*(copyright|\d)|©|all rights reserved)[^\v]*"
# Where a licence forbids advertising with the owner's name, which differs from copy to copy.
OWNER = r"(?<=neither the name of )([^ ]+ ){1,15}?(?=nor )"
LAST_TERM = "END OF TERMS AND CONDITIONS"


def known_licences() -> dict[str, str]:
    """The texts in the folder licence_texts by SPDX name."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8")
            for f in files("cartwheel.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")}


def canonical(text: Column) -> Column:
    """The words of `text` in lower case and common spelling, without title and
    copyright lines. Words of one character are left out, as they mostly number
    the terms, which some copies do with bullets."""
    out = F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), TITLE, "")
    out = F.regexp_replace(out, COPYRIGHT_LINE, " ")
    out = F.concat(F.lit(" "), F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    out = F.regexp_replace(out, r"(?<= )[\p{L}\p{N}] ", "")
    for spelling, common in SPELLINGS.items():
        out = F.replace(out, F.lit(f" {spelling} "), F.lit(f" {common} "))
    return F.btrim(F.regexp_replace(out, OWNER, "the copyright holder "))


def find_licences(docs: DataFrame, known: dict[str, str] | None = None) -> DataFrame:
    """Per row of `docs`: doc_id, digest of its canonical text and licence, the
    name of the known licence that its whole text is, or null.

    `known` has texts by name, by default those of known_licences. LAST_TERM and
    what follows it, such as advice on how to apply the licence, may be missing. Null and empty texts are no licence. Other columns are ignored.
    """
    names = docs.sparkSession.createDataFrame(
        list((known_licences() if known is None else known).items()), "licence string, text string")
    terms = F.substring_index("text", LAST_TERM, 1)
    names = names.select("licence", F.explode(F.array("text", terms, F.concat(terms, F.lit(LAST_TERM)))).alias("text"))
    digest = F.sha2(canonical(F.col("text")), 256).alias("digest")
    names = names.where(canonical(F.col("text")) != "").groupBy(digest).agg(F.min("licence").alias("licence"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest).join(names, "digest", "left").select(
        "doc_id", "digest", "licence")
