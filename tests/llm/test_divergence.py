"""Source comparison against a plain word count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from aerolith.llm import divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def plain_divergence(rows, min_documents, top):
    found, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang or "", source or ""))
        found[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [w for w, n in documents[lang].items() if n >= min_documents]
        whole = sum((found[g] for g in groups if g[0] == lang), Counter())

        def shares(counts):
            total = sum(counts[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (counts[w] + 2) // total for w in kept}

        of = {g[1]: shares(found[g]) for g in groups if g[0] == lang}
        q = shares(whole)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for source, p in of.items():
            pairs = [(other, sum(f(p[w], r[w]) for w in kept)) for other, r in of.items() if other != source]
            terms = [(w, f(p[w], q[w])) for w in kept if found[lang, source][w] and p[w] > q[w]]
            for part, items in ("pair", pairs), ("term", terms):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))
                out |= {(lang, source, part, *item, i) for i, item in enumerate(ranked[: top if part == "term" else None], 1)}
    return out


@pytest.mark.parametrize("block_words,bundle,held", [(100_000, 8, 500_000), (7, 2, 10)])
def test_equals_plain_counts(spark, monkeypatch, block_words, bundle, held):
    monkeypatch.setattr(divergence, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(divergence, "BUNDLE", bundle)
    rng = random.Random(4)
    words = ["The", "the", "été", "É", "x1y", "naïve", "don't", *("".join(rng.choices("abcd", k=3)) for _ in range(40))]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "fr"]), rng.choice(["a", "b", "c", "d", None, ""]))
            for i in range(300)]
    rows += [(1, None, "en", "silent"), (1, "", None, None), (2, "rare words only", "de", "a"), (3, " ", "de", "b"), rows[0], rows[0]]
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), min_documents=5, top=4).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_divergence(rows, 5, 4)


def test_counts_hand_on_words_in_parts(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(divergence, "_HELD_WORDS", 3)
    monkeypatch.setattr(divergence, "_STRETCH", 5)
    batch = pd.DataFrame({"lang": ["en", "en"], "source": ["a", "b"], "text": ["one two one three", "Two\x00two four"]})
    total = Counter()
    for part in divergence._count_words(iter([batch, batch])):
        for r in part.itertuples(index=False):
            total[r.source, r.word] += r.n
            total[r.source, r.word, "documents"] += r.documents
    assert total["a", b"one"] == 4 and total["a", b"one", "documents"] == 2 and total["b", b"two"] == 4


def test_large_counts_stay_exact(spark):
    from pyspark.sql import functions as F

    n, total = 123_456_789_012_345, 987_654_321_098_765
    got = spark.range(1).select(divergence.share(F.lit(n), F.lit(total))).first()[0]
    assert got == 1 + 10**9 * (n + 2) // total


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
