"""Which sources of a language write differently, and by which words.

Sources are compared by their word frequencies: each word's share of a source, smoothed so that absent words have one too.
Two sources differ by the sum of ``(p - q)^2 / (p + q)`` over the words of their language.  All shares are
whole billionths and all sums whole numbers, so results do not depend on how the work is split.

A source's words are a sparse sorted array of (word id, share), cut into blocks of ids.  Sources are taken in bundles; one
task gets two bundles' arrays of a block and merges them pair by pair: ids of the shorter array are searched in the longer
one, each search going on from the last, and words that only one source has are priced against the other's share of an
absent word.  Words that neither has all give the same value, so they are only counted.

Rows: a NULL text, language or source is an empty one; a source without words is compared by its equal shares; a language
without common words gives differences of 0.  Rows that repeat an id each count.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.common import send_small_batches, written

#: Shares are counted in billionths.
UNIT = 1_000_000_000
#: Words of a language under one block number, about.
BLOCK_WORDS = 100_000
#: Sources whose arrays a task holds on each side.
BUNDLE = 8
#: Different words that a task counts before it hands them on.
_HELD_WORDS = 500_000
#: Bytes of a text that are split into words at once.
_STRETCH = 1 << 22
#: ASCII letters as small letters, bytes of all other characters as they are, the rest as blanks.
_LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each word occurs in a language's source, and in how many documents."""
    found, documents = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pd.DataFrame]:
        for (lang, source), words in found.items():
            yield pd.DataFrame({"lang": lang, "source": source, "word": list(words), "n": list(words.values()),
                                "documents": list(map(documents[lang, source].__getitem__, words))})
        found.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            letters, start, distinct = text.encode().translate(_LETTERS), 0, set()
            while start < len(letters):
                end = letters.find(b" ", start + _STRETCH)
                words = letters[start : end if end >= 0 else len(letters)].split()
                found[lang, source].update(words)
                distinct.update(words)
                start = end if end >= 0 else len(letters)
            documents[lang, source].update(distinct)
        if sum(map(len, found.values())) > _HELD_WORDS:
            yield from counted()
    yield from counted()


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``word``, ``n`` (occurrences) and ``documents`` (that have it) of each source's words."""
    counted = send_small_batches(docs).select("lang", "source", "text").mapInPandas(
        _count_words, "lang string, source string, word binary, n long, documents long")
    return counted.groupBy("lang", "source", F.col("word").cast("string").alias("word")).agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column | int, total: Column) -> Column:
    """Smoothed share of a word with ``n`` occurrences, in whole billionths; ``total`` includes the smoothing."""
    count = (n if isinstance(n, Column) else F.lit(n)).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", (count + 2) * F.lit(UNIT), total.cast("decimal(20,0)"))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _differences(p: np.ndarray, q: np.ndarray) -> int:
    return int(((p - q) ** 2 // (p + q)).sum())


def _merge(a: tuple, b: tuple) -> tuple[int, int]:
    """Summed differences over the words that either of two sources has, and how many words these are."""
    if len(a[0]) > len(b[0]):
        a, b = b, a
    (ids, p, absent), (other_ids, q, other_absent) = a, b
    at = np.searchsorted(other_ids, ids)
    both = np.zeros(len(ids), dtype=bool)
    inside = at < len(other_ids)
    both[inside] = other_ids[at[inside]] == ids[inside]
    only = np.ones(len(other_ids), dtype=bool)
    only[at[both]] = False
    total = _differences(p[both], q[at[both]]) + _differences(p[~both], other_absent) + _differences(q[only], absent)
    return total, len(ids) + int(only.sum())


def _merge_bundles(left: pa.Table, right: pa.Table) -> pa.Table:
    def arrays(side: pa.Table) -> list[tuple]:
        columns = [side[c].to_pylist() for c in ("source", "absent")]
        words = [[row.values.to_numpy().astype(np.int64) for row in side[c]] for c in ("ids", "shares")]
        return list(zip(*columns, *words))

    rows = []
    for a, a_absent, a_ids, a_shares in arrays(left):
        for b, b_absent, b_ids, b_shares in arrays(right):
            if a < b:
                rows.append((a, b, *_merge((a_ids, a_shares, np.int64(a_absent)), (b_ids, b_shares, np.int64(b_absent)))))
    lang = (left if left.num_rows else right)["lang"][0].as_py()
    a, b, value, words = zip(*rows) if rows else ((), (), (), ())
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": pa.array(a, pa.string()), "b": pa.array(b, pa.string()),
                     "value": pa.array(value, pa.int64()), "words": pa.array(words, pa.int64())})


def _pair_differences(groups: DataFrame, shares: DataFrame, blocks: int) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value`` for every two sources of a language, both ways."""
    arrays = shares.groupBy("lang", "source", "block").agg(
        F.sort_array(F.collect_list(F.struct(F.col("id").cast("int").alias("id"), F.col("p").cast("int").alias("p")))).alias("w"))
    every_block = groups.select("lang", "source", "bundle", "bundles", "absent", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    none = F.array().cast("array<int>")
    sides = written(every_block.join(arrays, ["lang", "source", "block"], "left").select(
        "lang", "source", "bundle", "bundles", "absent", "block", F.coalesce("w.id", none).alias("ids"),
        F.coalesce("w.p", none).alias("shares")), "source-arrays")
    others = F.sequence(F.col("bundle"), F.col("bundles") - 1)
    left = sides.select("*", F.col("bundle").alias("i"), F.explode(others).alias("j"))
    right = sides.select("*", F.explode(F.sequence(F.lit(0), F.col("bundle"))).alias("i"), F.col("bundle").alias("j"))
    key = ["lang", "block", "i", "j"]
    # within a bundle either order of two names occurs once; across bundles the names are in order
    merged = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        _merge_bundles, "lang string, a string, b string, value long, words long")
    summed = merged.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("words").alias("words"))
    of = lambda name: groups.select("lang", F.col("source").alias(name), F.col("absent").alias(f"{name}_absent"), "vocabulary")
    absent = (F.col("vocabulary") - F.col("words")) * _difference(F.col("a_absent"), F.col("b_absent"))
    pairs = summed.join(of("a"), ["lang", "a"]).join(of("b").drop("vocabulary"), ["lang", "b"]).withColumn(
        "value", F.when(F.col("vocabulary") > 0, F.col("value") + absent).otherwise(F.lit(0)).cast("long"))
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    return pairs.select("lang", F.inline(both), "value")


def source_divergence(docs: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """How much each language's sources differ, and which words set a source apart.

    Words count if at least ``min_documents`` documents of the language have them.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``: part ``pair`` has every other source of the language, the most different first; part
    ``term`` the ``top`` words that the source has more often than the language as a whole.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = written(word_counts(docs), "word-counts")
    common = written(counts.groupBy("lang", "word").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
                     .where(F.col("documents") >= min_documents), "common-words")
    blocks = max(1, -(-common.count() // BLOCK_WORDS))
    number = F.row_number().over(Window.partitionBy("lang", "block").orderBy("word"))
    common = common.withColumn("block", F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int")).withColumn("id", number)
    used = written(counts.join(common, ["lang", "word"]).select("lang", "source", "word", "block", "id", "n", "lang_n"), "used-words")

    langs = common.groupBy("lang").agg(F.count("*").alias("vocabulary"), (F.sum("lang_n") + 2 * F.count("*")).alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("occurrences"))
    by_name = Window.partitionBy("lang").orderBy("source")
    total = F.coalesce("occurrences", F.lit(0)) + 2 * F.col("vocabulary")
    groups = written(
        docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .withColumn("vocabulary", F.coalesce("vocabulary", F.lit(0))).withColumn("total", total)
        .withColumn("absent", F.when(F.col("total") > 0, share(0, F.col("total"))).otherwise(F.lit(1)).cast("long"))
        .withColumn("bundle", F.floor((F.row_number().over(by_name) - 1) / BUNDLE).cast("int"))
        .withColumn("bundles", F.max("bundle").over(Window.partitionBy("lang")) + 1), "sources")

    shares = (used.join(groups.select("lang", "source", "total", "lang_total"), ["lang", "source"])
              .withColumn("p", share(F.col("n"), F.col("total"))).withColumn("q", share(F.col("lang_n"), F.col("lang_total"))))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("p > q").select("lang", "source", F.col("word").alias("item"), _difference(F.col("p"), F.col("q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    pairs = _pair_differences(groups, shares, blocks).withColumn("rank", F.row_number().over(order))
    result = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return result(pairs, "pair").unionByName(result(terms, "term"))
