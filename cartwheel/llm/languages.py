"""Tell the language of texts by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 15
DOCS_PER_LANGUAGE = 1000
UNKNOWN = "und"
BATCH_NGRAMS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of each hashed n-gram (rows) in each language (columns)."""

    languages: list[str]
    log_probabilities: np.ndarray


def ngram_counts(text: str) -> np.ndarray:
    """How often each of FEATURES buckets is hit by runs of 1, 2 and 3 characters, in lower case."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    hashed = codes * np.uint32(0x9E3779B1)
    counts = np.bincount(hashed >> np.uint32(17), minlength=FEATURES)
    for shift in (1, 2):
        hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[shift:] * np.uint32(0xC2B2AE35)
        counts += np.bincount(hashed >> np.uint32(17), minlength=FEATURES)
    return counts


def learn_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit on the columns text and lang, with rows drawn by the hash of doc_id and text.

    About `docs_per_language` rows of each language are read in full; this
    bounds the work of a language's task. Rows without text or lang are left
    out. Every language counts as equally likely beforehand.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    drawn = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30))

    def count(key, table):
        counts = sum((ngram_counts(x.as_py()) for x in table["text"]), np.zeros(FEATURES, np.int64))
        return pa.table({"lang": [key[0].as_py()], "counts": [counts.tobytes()]})

    found = sorted(drawn.groupBy("lang").applyInArrow(count, "lang string, counts binary").collect())
    counts = np.array([np.frombuffer(r.counts, np.int64) for r in found], float).reshape(-1, FEATURES).T + 0.5
    return LanguageModel([r.lang for r in found], np.log(counts / counts.sum(axis=0)).astype(np.float32))


def score_texts(model: LanguageModel, texts: Iterable[str | None]) -> Iterator[tuple[str, float, float | None]]:
    """For each text its language, that language's probability and its fit.

    The n-grams that occur in a batch of texts are scored together: their counts
    times their rows of the matrix, added up text by text.
    """
    waiting: list[tuple[np.ndarray, np.ndarray] | None] = []

    def scored() -> Iterator[tuple[str, float, float | None]]:
        counted = [x for x in waiting if x]
        if counted:
            present, counts = (np.concatenate(x) for x in zip(*counted))
            starts = np.cumsum([0] + [len(x) for x, _ in counted[:-1]])
            logs = iter(np.add.reduceat(counts[:, None] * model.log_probabilities[present].astype(float), starts))
            totals = iter(np.add.reduceat(counts, starts))
        for x in waiting:
            if x is None:
                yield UNKNOWN, 0.0, None
            else:
                row = next(logs)
                best = int(np.argmax(row))
                yield model.languages[best], float(1 / np.exp(row - row[best]).sum()), float(row[best] / next(totals) + np.log(FEATURES))
        waiting.clear()

    size = 0
    for text in texts:
        if not model.languages or not text or not any(map(str.isalpha, text)):
            waiting.append(None)
            continue
        counts = ngram_counts(text)
        present = np.flatnonzero(counts)
        waiting.append((present, counts[present]))
        size += len(present)
        if size > BATCH_NGRAMS:
            yield from scored()
            size = 0
    yield from scored()


def identify_languages(docs: DataFrame, model: LanguageModel, key: str | None = None) -> DataFrame:
    """Per row of `docs`: doc_id, lang_pred, score, the probability of that
    language among those learnt, and fit.

    fit is how much likelier an average n-gram of the text is in that language
    than by chance, as a logarithm. It is well above 0 for texts like those
    learnt from, and falls below it the more text was learnt and the fewer of
    its n-grams this one has, as where it is in none of the languages.

    A null text or one without a letter is UNKNOWN with score 0 and no fit, as
    is every text where no language was learnt. Whole texts are read. Rows may
    lack or share a doc_id. The string column `key` is returned too; others are
    ignored.
    """
    keys = [key] if key else []
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            found = list(score_texts(shared.value, (x.as_py() for x in t["text"])))
            yield pa.RecordBatch.from_arrays([
                t["doc_id"], pa.array([x[0] for x in found], pa.string()), *(pa.array([x[i] for x in found], pa.float64()) for i in (1, 2)),
                *(t[k] for k in keys)], ["doc_id", "lang_pred", "score", "fit", *keys])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text", *keys).mapInArrow(
        batches, ", ".join(["doc_id long, lang_pred string, score double, fit double", *(f"{k} string" for k in keys)]))
