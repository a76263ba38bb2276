"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix at two random places between tokens (a word with the blanks before it), and
the parts are stored with marks, the middle last.  One match of the token pattern keeps the end of every repetition, so it
gives the number of tokens and both places at once.

Choices depend on the document's id and a seed alone, so reruns agree.

Rows: a NULL text is an empty one and stays plain, as do texts that contain a mark; a NULL id counts as an empty text in the
random choices.  Repeated rows are treated alike.  Other columns are left out.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator, Sequence

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.common import BLANK, send_small_batches

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Tokens that one match keeps (about 270 bytes each); longer texts take several.
_KEPT = 500_000
_TOKENS = regex.compile(rf"([{BLANK}]*+[^{BLANK}]++|[{BLANK}]++){{0,{_KEPT}}}+")
FIELDS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def token_ends(text: str) -> Sequence[int]:
    """Where each token of a text ends."""
    ends = array("q")
    while (at := ends[-1] if ends else 0) < len(text):
        ends.extend(_TOKENS.match(text, at).ends(1))
    return ends


def rearrange(doc_id: int | None, text: str, seed: int, share: int, suffix_first: int, marks: Sequence[str]) -> tuple:
    """(tokens, form, characters of the prefix, of the middle, output) of one document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    ends = token_ends(text)
    if not text or chosen % 100 >= share or any(mark in text for mark in marks):
        return len(ends), "plain", None, None, text
    low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    start, end = (ends[i - 1] if i else 0 for i in (low, high))
    before, after, between = marks
    prefix, middle, suffix = before + text[:start], between + text[start:end], after + text[end:]
    if order % 100 < suffix_first:
        return len(ends), "spm", start, end - start, suffix + prefix + middle
    return len(ends), "psm", start, end - start, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80, marks: Sequence[str] = MARKS) -> DataFrame:
    """``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    ``share`` percent of the documents are rearranged, ``suffix_first`` percent of them with the suffix before the prefix (form
    ``spm``, else ``psm``); the others are ``plain``.  No mark may lie in another one or begin as one ends, or texts
    could not be restored.
    """
    pairs = [(a, b, i == j) for i, a in enumerate(marks) for j, b in enumerate(marks)]
    if any((a in b and not same) or any(b.endswith(a[:n]) for n in range(1, len(a))) for a, b, same in pairs):
        raise ValueError("marks overlap")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            made = [(i, *rearrange(i, text or "", seed, share, suffix_first, marks)) for i, text in zip(ids, batch["text"])]
            frame = pd.DataFrame(made, columns=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
            yield frame.astype({c: "Int64" for c in ("doc_id", "prefix_chars", "middle_chars")})

    return send_small_batches(docs).select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(rows, FIELDS)


def restored(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The original text of an output."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))
