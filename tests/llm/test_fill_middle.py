"""Rearranged documents: cuts lie between tokens, and every text can be restored."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from aerolith.llm import fill_middle

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_form(doc_id, text):
    """The definition, token by token."""
    ends = [m.end() for m in TOKEN.finditer(text)]
    h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(ends), "plain", None, None, text
    a, b = sorted(([0] + ends)[x % (len(ends) + 1)] for x in h[:2])
    parts = {"<P>": text[:a], "<M>": text[a:b], "<S>": text[b:]}
    form, order = ("spm", "SPM") if h[3] % 100 < 80 else ("psm", "PSM")
    return len(ends), form, a, b - a, "".join(f"<{c}>" + parts[f"<{c}>"] for c in order)


@pytest.mark.parametrize("kept", [500_000, 3])
def test_token_ends(monkeypatch, kept):
    monkeypatch.setattr(fill_middle, "_TOKENS", fill_middle.regex.compile(fill_middle._TOKENS.pattern.replace("500000", str(kept))))
    rng = random.Random(0)
    for _ in range(500):
        text = "".join(rng.choices("ab \n\t\x0b\x1f\x85é\u3000😀", k=rng.randint(0, 20)))
        assert list(fill_middle.token_ends(text)) == [m.end() for m in TOKEN.finditer(text)]


def test_very_long_texts():
    for text in "a " * 1_200_000, "a" * 5_000_000, " " * 5_000_000:
        assert len(fill_middle.token_ends(text)) == len(TOKEN.findall(text))


def test_forms_and_restored_texts(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(["one", "zwei", " ", "\n", "  ", "<", "P>", "S>", "é", "😀", "$1", "\\"], k=rng.randint(0, 40))) for _ in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(7, None, ""), (8, " ", ""), (None, "no id here", ""), (5, texts[5], "")]
    made = fill_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3))
    back = fill_middle.restored(F.col("output"), F.col("form"))
    got = made.withColumn("back", back).collect()
    want = [(i, *plain_form("" if i is None else i, t or ""), t or "") for i, t, _ in rows]
    order = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_marks_that_overlap_are_refused(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.fill_in_middle(docs).count() == 0
    for marks in ("<<", "a", "b"), ("ab", "bc", "d"), ("a", "a", "b"), ("", "a", "b"):
        with pytest.raises(ValueError):
            fill_middle.fill_in_middle(docs, marks=marks)
