"""Token pieces and their places against plain encoding and plain best fit."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm import tokens
from cartwheel.llm.packing import best_fit, pack
from cartwheel.llm.tables import read_table


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_packing(got, docs, path, capacity):
    encoder, own, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in got:
        own[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    want = defaultdict(list)
    for i, text in docs:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want[i] += [(k, a, len(ids[a:a + capacity]), zlib.crc32(ids[a:a + capacity].tobytes()))
                    for k, a in enumerate(range(0, len(ids), capacity))]
    assert {i: sorted(x) for i, x in own.items()} == {i: sorted(x) for i, x in want.items()}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    lengths = [x[2] for parts in want.values() for x in parts]
    assert len(sequences) == len(plain_best_fit(lengths, capacity))


def plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting, default=capacity)
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return rooms


def test_plan_equals_plain_best_fit():
    rng = random.Random(4)
    for capacity in (1, 7, 30, 100):
        for _ in range(30):
            lengths = [rng.choice([capacity, rng.randint(1, capacity), 1 + capacity // 3]) for _ in range(rng.randint(0, 150))]
            plan = best_fit({x: lengths.count(x) for x in lengths}, capacity)
            assert sum(end - first for _, first, end, *_ in plan) == len(lengths)
            used = defaultdict(int)
            for length, first, end, in_each, sequence, _ in plan:
                for slot in range(end - first):
                    used[sequence + slot // in_each] += length
            assert sorted(capacity - x for x in used.values()) == sorted(plain_best_fit(lengths, capacity))


def test_odd_texts(spark, tokenizer_path, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_PIECES", 60)
    texts = [None, "", " ", "a", "It's 12.5, isn't IT? foo.bar,baz!!..", "<|endoftext|> x<|ENDOFTEXT|>y", "é É. ́a", "ÀB c\x85d",
             "&&&., a.̸b '. 3.'s", "x " * 500, "日本語 テスト。ok. ", "İSTANBUL ΣΑΣ ſ K", "\x1c\x1da\x1f\x00b", "I.B.M's"]
    rng = random.Random(6)
    texts += ["".join(rng.choice("ab'sT .,!é́\n1&") for _ in range(rng.randint(1, 300))) for _ in range(80)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(4, "again"), (None, "no id")]
    got = pack(spark.createDataFrame([(*d, 5, "x") for d in docs], "doc_id long, text string, length int, rank string"), tokenizer_path, 64)
    check_packing(got.collect(), docs, tokenizer_path, 64)
    assert pack(got.selectExpr("doc_id", "'' text").limit(0), tokenizer_path).count() == 0


def test_corpus(spark, odd_dir, tokenizer_path):
    docs = read_table(spark, odd_dir, "documents")
    check_packing(pack(docs, tokenizer_path).collect(), [(r.doc_id, r.text) for r in docs.collect()], tokenizer_path, 4096)
