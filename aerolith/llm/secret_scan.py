"""Find secrets in texts: known formats, and strings too random to be words.

The base formats are assignments to a secret's usual names, access key ids and long
hexadecimal strings.  Beyond them, every long unbroken string is a candidate.  A window
slides over it and keeps the Shannon entropy of the characters inside from their counts,
changed by one character in and one out per step.  Each character class has its own
threshold, as ten digits can never look as random as sixty-four letters.  Runs of letters and digits
inside a candidate are judged by their own class too.  Candidates on the allow list (dates, UUIDs, placeholders) are not
reported, nor are runs in one case whose letters follow each other as in words.

Rows: a NULL or empty text has no secrets.  Spans count code points, ends excluded.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.common import send_small_batches

KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Strings that look random but are no secrets.
_ALLOWED = re.compile(
    r"[0-9_/=-]+"  # dates and numbers
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|.*(?i:example|placeholder|changeme|your[_-]).*", re.ASCII)
#: Words, paths and rules of lines, which only a long run inside can make random.
_WORDS = re.compile(r"[a-z_/=-]+|[A-Z_/=-]+|[A-Z]?[a-z]+(?:[_/-][A-Z]?[a-z]+)*")
_ONE_CASE = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
#: Letters that often follow each letter in English, German, French and Spanish words: 4 in 10 of all pairs.
_FOLLOWERS = {
    "a": "bcdfgilmnprstuvy", "b": "aeilorsu", "c": "aehikloqrtu", "d": "aeiorsu", "e": "abcdfgilmnprstuvwx", "f": "aefiloru",
    "g": "aehilnru", "h": "aeilort", "i": "abcdefglmnoprstvz", "j": "aeou", "k": "aeiorst", "l": "adeilostuy", "m": "abeimopu",
    "n": "acdefgiknostuz", "o": "bcdfgilmnoprstuvw", "p": "aehiloprtu", "q": "u", "r": "abcdegiklmnorstuvy", "s": "acehiklmopstu",
    "t": "aehilorstuwyz", "u": "abcdefgilmnprstx", "v": "aeio", "w": "aehior", "x": "aeipt", "y": "aeos", "z": "aeiotu"}
WINDOW = 20
_RUN = re.compile(rf"[A-Za-z0-9]{{{WINDOW},}}")
#: Class, its characters, and the bits per character from which a full window counts as random.
#: Of random windows of one case, 99 in 100 reach theirs.
CLASSES = (("hex", re.compile(r"[0-9a-fA-F]+"), 3.0), ("letters", re.compile(r"[A-Z]?[a-z]+|[A-Z]+"), 3.2),
           ("one case", re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+"), 3.3), ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8))
#: c * log2(c) for each count within a window.
_TERMS = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def peak_entropy(string: str, window: int = WINDOW) -> float:
    """Highest entropy, in bits per character, of any window of a string at least that long."""
    counts: dict[str, int] = {}
    total = lowest = 0.0  # sum of c * log2(c) over the window's characters
    for i, char in enumerate(string):
        if i >= window:
            old = string[i - window]
            c = counts[old]
            counts[old] = c - 1
            total += _TERMS[c - 1] - _TERMS[c]
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += _TERMS[c + 1] - _TERMS[c]
        if i == window - 1 or i >= window and total < lowest:
            lowest = total
    return math.log2(window) - lowest / window


def like_words(run: str) -> bool:
    """Whether three quarters of the pairs of letters in a run of one case, ten pairs at least, are common in words."""
    if not _ONE_CASE.fullmatch(run) or CLASSES[0][1].fullmatch(run):
        return False
    run = run.lower()
    pairs = [b in _FOLLOWERS[a] for a, b in zip(run, run[1:]) if a.isalpha() and b.isalpha()]
    return len(pairs) >= 10 and 4 * sum(pairs) >= 3 * len(pairs)


def _reaches_threshold(string: str) -> bool:
    threshold = next(t for _, chars, t in CLASSES if chars.fullmatch(string))
    return peak_entropy(string) >= threshold


def looks_random(string: str) -> bool:
    """Whether a window of the string, or of a run of letters and digits in it, reaches the threshold of its character class."""
    if _ALLOWED.fullmatch(string):
        return False
    runs = _RUN.findall(string)
    if runs != [string] and not _WORDS.fullmatch(string) and _reaches_threshold(string):
        return True
    return any(not run.isdigit() and not like_words(run) and _reaches_threshold(run) for run in runs)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found += [(m.start(), 3, m.end()) for m in _CANDIDATE.finditer(text) if looks_random(m[0])]
    return [(KINDS[k], start, end) for start, k, end in sorted(found)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: the spans of the secrets in ``text``."""

    @F.pandas_udf(SPANS)
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t)] for t in batch], dtype=object)

    return send_small_batches(docs).withColumn("secrets", found("text"))


def masked(text: str | None, mask: str = "[SECRET]") -> str | None:
    """The text with every secret, overlaps joined, replaced by a mark.

    Of an assignment, the name stays and the value goes.
    """
    if not text:
        return text
    parts, done = [], 0
    for kind, start, end in secret_spans(text):
        if kind == "assign":
            start = _ASSIGN.match(text, start).start(1)
        if end <= done:
            continue
        if start >= done:
            parts += [text[done:start], mask]
        done = end
    return "".join(parts) + text[done:]


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked."""

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([masked(t) for t in batch], dtype=object)

    return send_small_batches(docs).withColumn("text", clean("text"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
