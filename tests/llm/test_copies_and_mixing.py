"""Exact copies and source mixing against plain loops over small made-up inputs."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import exact_copies as naming
from cartwheel.llm import mixing


@pytest.mark.parametrize("weak_marks", [False, True])
def test_exact_copies(spark, monkeypatch, weak_marks):
    if weak_marks:
        good = naming.mark
        monkeypatch.setattr(naming, "mark", lambda b, n: good(b, n) if n > 1 else F.struct(F.octet_length(b).alias("h0")))
    rng = random.Random(1)
    texts = ["", None, "é", "e", "a" * 7, "a" * 8, "a" * 9, "ab" * 40, "ab" * 40 + "c", "x" * 33]
    texts += ["".join(rng.choice("ab") for _ in range(rng.randint(1, 40))) for _ in range(40)]
    docs = [(i * 31 % 211, rng.choice(texts)) for i in range(150)] + [(3000, "é"), (3000, "é"), (None, "é"), (None, "alone")]
    got = naming.exact_copies(spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, row string, name int"),
                              block_bytes=8).collect()
    groups = defaultdict(list)
    for i, t in docs:
        groups[t or ""].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = [(i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""], hashlib.sha256((t or "").encode()).hexdigest())
            for i, t in docs]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert naming.exact_copies(empty).count() == mixing.mix_sources(empty).count() == 0


def plain_targets(sizes, weights, most):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        target = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if target[s] > most * sizes[s]]
        if not over:
            return target | full
        full |= {s: most * sizes[s] for s in over}
        left = sum(sizes.values()) - sum(full.values())


def test_mixing(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 5)
    rng = random.Random(2)
    sources = ["b", "a", "é", "Z", None, "", "tiny", "none"]
    docs = [(i, rng.choice(sources[:6]), " ".join("w" * rng.randint(1, 80)), "x") for i in range(700)]
    docs += [(900, "tiny", "one\x0btwo", "x"), (901, "none", None, "x"), (902, "none", " ", "x"), (903, "a", "r s", "x"), (903, "a", "r s", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string, size string")
    got = mixing.mix_sources(frame).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(frame.repartition(3)).collect()))
    source = {i: s for i, s, _, _ in docs}
    size = {i: len((t or "").split()) for i, _, t, _ in docs}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for i, s, _, _ in docs:
        sizes[s] += size[i]
    want = plain_targets(sizes, (5, 2, 1), 3)
    assert len(got) == len(docs)
    for r in got:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[s]) and r.target == pytest.approx(want[s])
        assert r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
        taken[s] += r.taken
    for s in sizes:
        assert abs(taken[s] - want[s]) <= max(size[i] for i in source if source[i] == s) / 2 + 1e-6


def test_copies_are_due_to_all_alike(spark):
    """With one source's due at half a copy, long and short documents are taken equally often."""
    docs = spark.range(6000).selectExpr(
        "id doc_id", "if(id < 3000, 'a', 'b') source", "repeat('w ', int(1 + id % 20)) text")
    got = mixing.mix_sources(docs, weights=(3, 1)).where("doc_id >= 3000").groupBy(F.expr("size > 10").alias("long")).agg(
        F.avg(F.col("taken") / F.col("size")).alias("copies")).collect()
    assert [r.copies for r in got] == [pytest.approx(0.5, abs=0.04)] * 2


def test_rows_without_ids_are_dealt_apart(spark, monkeypatch):
    groups = []
    settle = mixing._settle
    monkeypatch.setattr(mixing, "_settle", lambda *args: groups.append(settle(*args)) or groups[-1])
    docs = spark.range(3000).selectExpr("cast(null as long) doc_id", "if(id < 1500, 'a', 'b') source", "concat('w ', id) text")
    assert mixing.mix_sources(docs, weights=(3, 1)).count() == 3000
    assert groups[0].agg(F.max(F.size("settled"))).first()[0] < 3 * mixing.GROUP
