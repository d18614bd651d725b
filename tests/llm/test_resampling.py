"""Importance resampling against a plain loop over made-up rows."""

import hashlib
import math
import re
import zlib

from cartwheel.llm import resampling


def runs(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [zlib.crc32(x.encode()) for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(docs, target, percent=25):
    n, counts = resampling.BUCKETS, []
    for texts in ([d[1] for d in docs], target):
        counts.append([0] * n)
        for text in texts:
            for h in runs(text)[1]:
                counts[-1][h % n] += 1
    (s, t), (all_s, all_t) = counts, map(sum, counts)
    gains = [math.floor(1000 * math.log((b + 1) * (all_s + n) / ((a + 1) * (all_t + n)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text, *_ in docs:
        words, hashes = runs(text)
        weight = math.floor(sum(gains[h % n] for h in hashes) / len(hashes)) if hashes else 0
        draw = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        rows.append([doc_id, len(hashes), weight, score, None, len(words) >= 20])
    eligible = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(eligible[:percent * len(eligible) // 100], 1):
        row[4] = rank
    return sorted(map(str, (r[:5] for r in rows)))


def test_matches_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 50)
    words = "shop cart Żółw ÀB price42 user's e-mail\x7fx the THE a\x00b".split(" ")
    docs = [(i, " ".join(words[(i * j) % len(words)] for j in range(i % 60)), 9, "x") for i in range(300)]
    docs += [(1000, None, 1, None), (1001, "", 1, ""), (1002, "?! .", 1, ""), (None, "a b " * 30, 1, ""), (5, "the cart " * 20, 1, ""),
             (1003, "w" * 5000 + " " + "long text " * 3000, 1, "")]
    target = ["the user's cart", None, "price42 " * 50]
    got = resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string, score int, rank string").repartition(5),
        spark.createDataFrame([(x,) for x in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(str(list(r)) for r in got.collect()) == expected(docs, target)


def test_nothing_to_draw(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
    few = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_features, r.rank) for r in resampling.resample(few, empty).collect()) == [(1, 3, None), (2, 0, None)]


def test_rows_that_look_alike_are_ranked_apart(spark):
    rows = spark.range(5000).selectExpr("id % 2 x").repartition(7)
    assert sorted((r.x, r["rank"]) for r in resampling.ranked(rows, ["x"]).collect()) == [(i >= 2500, i + 1) for i in range(5000)]
