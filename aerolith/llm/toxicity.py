"""Toxic passages by maximum-scoring segment search.

Labelled documents give each word a log-odds weight: how much more often toxic documents
hold it than clean ones, smoothed by a Dirichlet prior that follows the word's overall
frequency.  Word beginnings get weights in the same way, so that inflected and compound forms
too rare to be learned alone count by what they begin with.  Words and beginnings whose weight
stands out from chance form the lexicon; all other words share one small negative weight.  A text's
passages are its maximal scoring segments, all found in one pass.

The best segment of a clean text grows with the logarithm of its length and follows an
extreme-value distribution, which is fitted on clean labelled documents.  It tells which
passages are significant, and puts texts of all lengths on one scale; a logistic curve
fitted on the labelled documents turns that scale into a probability.

Rows: a NULL, empty or wordless text has no passages and gets the score of a text without
evidence; labels other than 0 and 1, and NULL ids, are not learned from.  Without documents of both labels there
is nothing to learn, and every text scores 0.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.common import send_small_batches, written

#: ASCII characters other than letters and digits separate words.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_SPACED = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
#: Bytes of a word's beginnings, longest first.
BEGINNINGS = (8, 7, 6, 5, 4)
PASSAGES = "array<struct<first_word:int,last_word:int,score:double>>"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_SPACED).split()


def word_terms(word: bytes) -> list[bytes]:
    """The word and its beginnings, each marked by a star, longest first."""
    return [word, *(word[:n] + b"*" for n in BEGINNINGS if n <= len(word))]


@dataclass
class ToxicityModel:
    """Weights of words and beginnings, the extreme-value fit and the logistic curve."""

    weights: dict[bytes, float] = field(default_factory=dict)
    other: float = 0.0  # weight of every word outside the lexicon
    location: float = 0.0
    scale: float = 1.0
    slope: float = 0.0
    intercept: float = -math.inf
    significance: float = 0.01

    @cached_property
    def heads(self) -> set[bytes]:
        """The first bytes of all terms: words that begin otherwise need no further look."""
        return {t[: BEGINNINGS[-1]] for t in self.weights}

    def hits(self, words: list[bytes]) -> list[tuple[int, float]]:
        """Places and weights of the words in the lexicon; a word counts by its longest known term."""
        weights, heads, head = self.weights, self.heads, BEGINNINGS[-1]
        near = [(i, next((t for t in word_terms(w) if t in weights), None)) for i, w in enumerate(words) if w[:head] in heads]
        return [(i, weights[t]) for i, t in near if t is not None]

    def segments(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """All maximal scoring segments: first word, last word, score."""
        found: list[tuple[float, float, int, int, int]] = []  # sums before and after, first, last, next lower start
        total, at = 0.0, 0
        for i, weight in self.hits(words):
            before = total + self.other * (i - at)
            total, at = before + weight, i + 1
            low, first = before, i
            while True:
                j = len(found) - 1
                while j >= 0 and found[j][0] >= low:
                    j = found[j][4]
                if j < 0 or found[j][1] >= total:
                    found.append((low, total, first, i, j))
                    break
                low, first = found[j][0], found[j][2]
                del found[j:]
        return [(first, last, after - before) for before, after, first, last, _ in found]

    def surprise(self, score: float, n_words: int) -> float:
        """A segment's score on the scale of the best segment of a clean text of that length."""
        return (score - math.log(max(n_words, 1)) - self.location) / self.scale

    def judge(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that a text is toxic, and its significant passages."""
        words = split_words(text)
        segments = self.segments(words)
        least = -math.log(-math.log1p(-self.significance))
        passages = [s for s in segments if self.surprise(s[2], len(words)) >= least]
        return self.probability(self.evidence(segments, passages, len(words))), passages

    def evidence(self, segments, passages, n_words: int) -> float:
        """Surprise of the significant passages together, or of the best segment if there are none."""
        return self.surprise(sum(s[2] for s in passages) if passages else max((s[2] for s in segments), default=0.0), n_words)

    def probability(self, evidence: float) -> float:
        return 0.0 if self.intercept == -math.inf else 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * evidence + self.intercept))))


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"]):
            (toxic if label else clean).update({t for w in set(split_words(text)) for t in word_terms(w)})
        terms = [*(toxic.keys() | clean.keys())]
        if terms:
            yield pd.DataFrame({"term": terms, "toxic_docs": [toxic[t] for t in terms], "clean_docs": [clean[t] for t in terms]})


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, lightly pulled to zero so that separable data have a solution."""
    rows, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -50, 50)))
        gradient = rows.T @ (weight * (y - p)) - 0.1 * beta
        step = np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, prior: float = 10.0, z: float = 4.0,
                   lexicon: int = 5_000) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs``.

    At most ``sample`` documents of each label are read, those with the smallest hashed ids.  ``prior``
    is the weight of the Dirichlet prior in documents.  A term enters the lexicon if a likelihood-ratio test finds its
    counts ``z`` standard deviations from chance and its odds are at least doubled; the ``lexicon`` clearest are kept.
    Texts that repeat count once per label.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in usable.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    chosen = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    picked = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most twice the sample, of two numbers a row
    texts = written(send_small_batches(docs).select("doc_id", "text").join(picked, "doc_id").select("text", "toxic").distinct(), "toxicity-sample")
    read = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(read) < 2:
        return ToxicityModel()
    n_toxic, n_clean = read[1], read[0]
    counts = (texts.mapInPandas(_document_counts, "term binary, toxic_docs long, clean_docs long")
              .groupBy("term").agg(F.sum("toxic_docs").alias("t"), F.sum("clean_docs").alias("c")).where("t > 1"))
    pseudo = (F.col("t") + F.col("c")) / (n_toxic + n_clean) * prior
    odds = lambda k, n: F.log((F.col(k) + pseudo) / (F.lit(n + prior) - F.col(k) - pseudo))
    expected = lambda n: (F.col("t") + F.col("c")) * (n / (n_toxic + n_clean))
    surplus = lambda k, n: F.when(F.col(k) > 0, F.col(k) * F.log(F.col(k) / expected(n))).otherwise(0.0)
    weighted = (counts.withColumn("weight", odds("t", n_toxic) - odds("c", n_clean))
                .withColumn("z", F.sqrt(2 * (surplus("t", n_toxic) + surplus("c", n_clean))))
                .where((F.col("z") >= z) & (F.col("weight") >= math.log(2))))
    best = weighted.orderBy(F.desc("z"), "term").limit(lexicon).collect()
    model = ToxicityModel({bytes(r["term"]): r["weight"] for r in best})

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [split_words(t) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "n": [len(w) for w in words],
                                "hits": [len(model.hits(w)) for w in words]})

    rates = {r["toxic"]: (r["hits"] + 1) / (r["n"] + 2) for r in texts.mapInPandas(hits, "toxic int, n long, hits long")
             .groupBy("toxic").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).collect()}
    model.other = min(math.log((1 - rates[1]) / (1 - rates[0])), -1e-4)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [split_words(t) for t in batch["text"]]
            found = [[s[2] for s in model.segments(w)] for w in words]
            yield pd.DataFrame({"toxic": batch["toxic"], "n": [len(w) for w in words], "scores": found})

    scored = texts.mapInPandas(segments, "toxic int, n long, scores array<double>").toPandas()  # at most twice the sample
    best_clean = np.array([max(s, default=0.0) - math.log(max(n, 1)) for s, n in
                           zip(scored["scores"][scored["toxic"] == 0], scored["n"][scored["toxic"] == 0])])
    model.scale = max(float(best_clean.std()) * math.sqrt(6) / math.pi, 1e-3)
    model.location = float(best_clean.mean()) - 0.5772156649 * model.scale  # the mean of an extreme-value law less Euler's constant
    least = -math.log(-math.log1p(-model.significance))
    evidence = []
    for found, n in zip(scored["scores"], scored["n"]):
        all_segments = [(0, 0, s) for s in found]
        evidence.append(model.evidence(all_segments, [s for s in all_segments if model.surprise(s[2], n) >= least], n))
    y = scored["toxic"].to_numpy(dtype=float)
    weight = np.where(y == 1, sizes[1] / n_toxic, sizes[0] / n_clean)  # as if all labelled documents had been read
    model.slope, model.intercept = _logistic(np.array(evidence), y, weight / weight.mean())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (struct of ``score`` from 0 to 1 and the significant ``passages``)."""

    @F.pandas_udf(f"struct<score:double,passages:{PASSAGES}>")
    def judged(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [model.judge(t) for t in batch]
            yield pd.DataFrame({"score": [score for score, _ in found], "passages": [
                [{"first_word": a, "last_word": b, "score": s} for a, b, s in passages] for _, passages in found]})

    return send_small_batches(docs).withColumn("toxicity", judged("text"))
