"""Fingerprints and their groups against plain loops over small made-up inputs."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from cartwheel.functions.graphs import components
from cartwheel.llm import near_fingerprints
from cartwheel.llm.fingerprints import fingerprint
from cartwheel.llm.near_fingerprints import near_duplicate_groups, near_pairs, spare_near_copies


def plain_fingerprint(text, shingle):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    runs = [words[i:i + shingle] for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprint():
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "É É", "a b c", "a\x85b c d e F g", "x " * 5000]
    texts += [" ".join(rng.choice("ab Cd é \t ef".split(" ")) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    for text in texts:
        for shingle in (1, 4):
            assert fingerprint(text, shingle) == plain_fingerprint(text, shingle)


@pytest.mark.parametrize("max_bits,key_segments", [(1, None), (3, None), (4, None), (4, 2), (4, 3), (3, 3), (1, 2)])
def test_every_near_pair_once(spark, max_bits, key_segments):
    rng = random.Random(max_bits)
    prints = {0, 2**64 - 1, 1 << 63}
    for _ in range(60):
        x = rng.getrandbits(64)
        prints |= {x} | {x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(4)}
    signed = [x - (x >> 63 << 64) for x in prints]
    got = near_pairs(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), max_bits, key_segments).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}
    assert sorted(map(tuple, got)) == sorted(want)


def test_probes_are_not_broadcast(spark):
    pairs = near_pairs(spark.createDataFrame([(1,), (3,)], "fingerprint long"), 4)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_components_and_memberships_are_not_broadcast(spark, monkeypatch):
    plans, store = {}, near_fingerprints.stored

    def noted(rows, purpose):
        plans[purpose] = rows._jdf.queryExecution().executedPlan().toString()
        return store(rows, purpose)

    monkeypatch.setattr(near_fingerprints, "stored", noted)
    docs = spark.createDataFrame([(1, "a", "one two"), (2, "b", "one two"), (3, "c", "three")], "doc_id long, key string, text string")
    spare = spare_near_copies(docs, "key")
    assert [r.key for r in spare.collect()] == ["b"]
    noted(spare, "result")
    assert "Broadcast" not in plans["memberships"] + plans["result"]


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = plain_roots({x for link in links for x in link} - {5}, links[:-1])
    assert got.keys() == want.keys()
    assert len({(got[n], want[n]) for n in got}) == len(set(want.values())) == len(set(got.values()))
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups(spark):
    rng = random.Random(5)
    base = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(400)] for _ in range(4)]
    docs = [(9, None), (8, " "), (70, "One word"), (71, "one WORD"), (None, "one word")]
    for i in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(400)] = "new"
        docs.append((100 + i * 13 % 60, " ".join(words)))
    got = near_duplicate_groups(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, root string"))
    prints = {t: plain_fingerprint(t, 4) for _, t in docs}
    rows = range(len(docs))
    near = [(i, j) for i in rows for j in rows if i < j and (prints[docs[i][1]] ^ prints[docs[j][1]]).bit_count() <= 4]
    root = plain_roots(rows, near)
    least = lambda k: min(d for j, (d, _) in enumerate(docs) if root[j] == root[k] and d is not None)
    want = [(docs[i][0], f"{prints[docs[i][1]]:016x}", least(i)) for i in rows]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got.collect())
    assert len({w[2] for w in want}) > 4
