"""Source mixes against plain arithmetic over many small sources, and texts that are one long run of blanks."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerolith.llm import mixing, packing
from aerolith.llm.common import tokenizer_file

SCHEMA = "doc_id long, text string, source string"


def plain_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    """Shares by weight; what a full source cannot take is shared again until all fit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_sources, target = share * sum(sizes.values()), set(names), {}
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] >= most * sizes[s]}
        for s in full or open_sources:
            target[s] = most * sizes[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        open_sources -= full or open_sources
    return target


def assert_mixed(spark, sizes):
    rows, size, taken, target = [], Counter(), Counter(), {}
    for source, documents in sizes.items():
        rows += [(len(rows) + i, " ".join("w" * n), source) for i, n in enumerate(documents)]
    for r in mixing.mix_plan(spark.createDataFrame(rows, SCHEMA)).collect():
        assert 0 <= r.taken <= 2 * r["size"]
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    want = plain_targets(size)
    for source in size:
        assert target[source] == pytest.approx(want[source]), source
        assert abs(taken[source] - want[source]) <= 1, source
    return taken


def test_target_just_under_a_whole_source(spark):
    assert assert_mixed(spark, {"a": [1001], "b": [751]})["b"] == 751


def test_many_small_sources(spark):
    rng = random.Random(8)
    for n in (3, 40):
        assert_mixed(spark, {f"s{i}" if i else None: [rng.randint(0, 60) for _ in range(rng.randint(1, 6))] for i in range(n)})


def test_long_runs_of_blanks_are_packed(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array(own.encode(text, add_special_tokens=False).ids + [0], dtype="<u4")
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert sum(p.length for p in mine) == len(ids) == mine[0].doc_tokens
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in mine)
