"""Repeated passages against a brute-force search over small texts made up for the test."""

import random

import pytest

from cartwheel.llm import holders
from cartwheel.llm.repeated_bytes import remove_repeated_bytes
from cartwheel.llm.repeated_words import remove_repeated_words


def made_up_docs(seed, n=60):
    rng = random.Random(seed)
    word = lambda: rng.choice(["ab", "é", "cd", "a", "xyz", "lorem", "ß"])
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(5)]
    docs = [(0, None), (1, ""), (2, " \t\n"), (3, "short")]
    for i in range(4, n):
        parts = [rng.choice([rng.choice(passages), " ".join(word() for _ in range(rng.randint(1, 30)))])
                 for _ in range(rng.randint(1, 6))]
        docs.append((i * 7 % 101, rng.choice([" ", "\n", "  "]).join(parts)))
    docs += [(500, docs[9][1]), (501, docs[9][1]), (501, docs[10][1]), (501, docs[10][1]), (-3, docs[11][1])]
    docs += [(502, "z" * 700), (503, "z" * 300), (None, docs[12][1]), (None, docs[12][1])]
    return docs


def brute_force(docs, units, length):
    """For each document which of its units go."""
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, text in docs:
        u = units(text)
        for k in range(len(u) - length + 1):
            w = u[k:k + length]
            w = w if isinstance(w, bytes) else tuple(w)
            first[w] = min(first.get(w, order(i)), order(i))
    out = []
    for i, text in docs:
        u = units(text)
        gone = [False] * len(u)
        for k in range(len(u) - length + 1):
            w = u[k:k + length]
            if first[w if isinstance(w, bytes) else tuple(w)] < order(i):
                gone[k:k + length] = [True] * length
        out.append((i, u, gone))
    return out


@pytest.fixture(params=[1, 2])
def docs(request, monkeypatch):
    monkeypatch.setattr(holders.Blocks.__init__, "__defaults__", (1500,))
    return made_up_docs(request.param)


def frame(spark, docs):
    rows = [(i, t, "x", "y") for i, t in docs]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, bucket string")


@pytest.mark.parametrize("length", [8, 20])
def test_words(spark, docs, length):
    got = remove_repeated_words(frame(spark, docs), length).collect()
    want = brute_force(docs, lambda t: (t or "").encode().split(), length)
    want = [(i, len(u), sum(g), b" ".join(w for w, x in zip(u, g) if not x).decode()) for i, u, g in want]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)[:4]) for r in got)
    for r in got:
        assert sum(b - a for a, b in r.removed) == r.n_removed


@pytest.mark.parametrize("length", [12, 50])
def test_bytes(spark, docs, length):
    got = remove_repeated_bytes(frame(spark, docs), length).collect()
    want = []
    for i, u, g in brute_force(docs, lambda t: (t or "").encode(), length):
        runs = sum(x and not before for x, before in zip(g, [False, *g]))
        want.append((i, len(u), sum(g), runs, bytes(c for c, x in zip(u, g) if not x)))
    assert sorted(map(repr, want)) == sorted(repr((*tuple(r)[:4], bytes(r.kept))) for r in got)


def test_all_in_one_block(spark):
    passage = " ".join(map(str, range(100, 170)))
    small = frame(spark, [(1, passage), (2, "x " + passage), (3, "other")])
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeated_words(small).collect()) == [(1, 0), (2, 70), (3, 0)]
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeated_bytes(small).collect()) == [(1, 0), (2, 279), (3, 0)]


def test_short_neighbours(spark):
    passage = " ".join(map(str, range(100, 113)))[:50]
    got = remove_repeated_bytes(frame(spark, [(1, passage), (2, passage + "x")])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (2, 50)]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_equal_ids_fall_into_many_blocks(spark, doc_id):
    rows = holders.Blocks(frame(spark, [(doc_id, f"text {i}") for i in range(100)]), 100).rows
    assert rows.select("block").distinct().count() > 3


def test_no_documents(spark):
    empty = frame(spark, [])
    assert remove_repeated_words(empty).count() == remove_repeated_bytes(empty).count() == 0
