"""The jobs over the corpus tables, with their production settings, against plain loops over the sample tables."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import jobs
from cartwheel.llm.tables import read_table
from tests.oracle import compare

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def documents(spark, sf_small):
    return sorted(read_table(spark, sf_small, "documents").collect(), key=lambda r: r.doc_id)


def uncovered(documents, items, length):
    """Per document its items and which of them stay: none in a run of `length` that also starts in an earlier document."""
    first = {}
    cut = [(r.doc_id, items(r.text or "")) for r in documents]
    for doc_id, x in cut:
        for i in range(len(x) - length + 1):
            first.setdefault(x[i:i + length], doc_id)
    for doc_id, x in cut:
        stays = np.ones(len(x), bool)
        for i in range(len(x) - length + 1):
            if first[x[i:i + length]] < doc_id:
                stays[i:i + length] = False
        yield doc_id, x, stays


def test_strip_repeated_bytes(spark, sf_small, documents):
    want = []
    for doc_id, data, stays in uncovered(documents, str.encode, 50):
        spans = int(np.count_nonzero(np.diff(np.concatenate([[False], ~stays]).astype(int)) == 1))
        kept = bytes(np.frombuffer(data, np.uint8)[stays])
        want.append((doc_id, len(data), int((~stays).sum()), spans, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, jobs.strip_repeated_bytes(spark, sf_small).collect())) == want


def test_strip_repeated_words(spark, sf_small, documents):
    want = [(doc_id, len(words), int((~stays).sum()), hashlib.sha256(" ".join(w for w, s in zip(words, stays) if s).encode()).hexdigest())
            for doc_id, words, stays in uncovered(documents, lambda text: tuple(WORD.findall(text)), 50)]
    assert sorted(map(tuple, jobs.strip_repeated_words(spark, sf_small).collect())) == want


def test_find_exact_copies(spark, sf_small):
    compare(jobs.find_exact_copies(spark, sf_small), jobs.EXACT_COPIES_SQL, sf_small)


def test_group_near_duplicates(spark, sf_small, documents):
    got = {r.doc_id: r for r in jobs.group_near_duplicates(spark, sf_small).collect()}
    prints = np.array([int(got[r.doc_id].fingerprint, 16) for r in documents], np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints) <= 4
    root = np.array([r.doc_id for r in documents])
    while True:
        lower = np.array([root[row].min() for row in linked])
        if (lower == root).all():
            break
        root = lower
    assert [got[r.doc_id].component_id for r in documents] == root.tolist()


def test_predict_languages(spark, sf_mid):
    lang = {r.doc_id: r.lang for r in read_table(spark, sf_mid, "documents").collect()}
    got = jobs.predict_languages(spark, sf_mid).collect()
    assert len(got) == len(lang) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    asked = [r for r in got if r.held_out and lang[r.doc_id]]
    assert sum(r.lang_pred == lang[r.doc_id] for r in asked) > 0.95 * len(asked) > 0


def test_held_out_languages_are_not_learnt(spark, tmp_path):
    """Made-up documents whose only Latin text is held out: the model must not know that language."""
    held_out = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 4 == 2)
    rows = [(held_out, "arma virumque cano", "la")] + [(i, "the cat and the dog", "en") for i in range(200, 240)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.lang_pred for r in jobs.predict_languages(spark, str(tmp_path)).collect()} == {"en"}


def test_mix_by_source(spark, sf_small, documents):
    size, source, taken, target = {r.doc_id: len(WORD.findall(r.text or "")) for r in documents}, {r.doc_id: r.source for r in documents}, defaultdict(int), {}
    for r in jobs.mix_by_source(spark, sf_small).collect():
        assert r.size == size[r.doc_id] and r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in target)


def test_extract_articles(spark, sf_small):
    got = jobs.extract_articles(spark, sf_small).collect()
    assert len(got) == read_table(spark, sf_small, "pages").count()
    assert all(r.n_chars == len(r.text) for r in got) and any(r.n_chars for r in got)


def test_scan_licences(spark, tmp_path):
    folder = os.path.join(os.path.dirname(jobs.__file__), "licence_texts")
    texts = {name.removesuffix(".txt"): open(os.path.join(folder, name), encoding="utf-8").read() for name in sorted(os.listdir(folder))}
    rows = [(i, text.upper().replace(" ", "  ")) for i, text in enumerate(texts.values())] + [(900, "A poem about a licence."), (901, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.licence for r in jobs.scan_licences(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(texts)) | {900: None, 901: None}


def test_group_near_vectors(spark, sf_small):
    got = jobs.group_near_vectors(spark, sf_small)
    assert got.count() == read_table(spark, sf_small, "embeddings").count() and got.where("kept <> (vec_id = component_id)").isEmpty()


def test_find_nearest_vectors(spark, sf_small):
    rows = read_table(spark, sf_small, "embeddings").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = defaultdict(set)
    for r in jobs.find_nearest_vectors(spark, sf_small).collect():
        found[r.query_id].add(r.vec_id)
    right = []
    for i in np.flatnonzero(ids % 20 == 0):
        score = np.where(ids == ids[i], -np.inf, vectors @ vectors[i])
        right.append(len(found[ids[i]] & set(ids[np.argsort(-score)[:20]].tolist())) / 20)
    assert len(found) == len(right) and np.mean(right) >= 0.9


def test_resample_like_benchmark(spark, sf_small, documents):
    got = jobs.resample_like_benchmark(spark, sf_small)
    eligible = sum(len(re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (r.text or "").lower())) >= 20 for r in documents)
    assert got.count() == len(documents) and got.agg(F.max("rank")).first()[0] == got.where("rank > 0").count() == 25 * eligible // 100


def test_pack_documents(spark, sf_small, documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    used = defaultdict(list)
    for r in jobs.pack_documents(spark, sf_small).collect():
        used[r.sequence_id].append((r.offset, r.length))
    for pieces in used.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 4096
