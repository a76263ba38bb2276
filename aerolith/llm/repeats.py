"""Remove long strings that occur anywhere else in the corpus, by suffix arrays over shards.

A string of ``length`` bytes is a window.  Within each window one short gram, the one with the smallest hash, is its
anchor; equal windows have equal anchors.  The windows of a text that share an anchor form a fragment of a few hundred bytes.  Only
fragments whose anchor occurs elsewhere can hold repeated windows, and they need to be compared only with fragments
of the same anchor.  So fragments are dealt to shards by anchor.  Each shard builds the suffix array of its
fragments, and a window is repeated if its suffix shares ``length`` bytes with a neighbour.  Equal fragments go as one, with their
number.

An anchor with very many different fragments would overfill its shard.  Its windows are merged across shards instead: each window is
looked up by its hash among the windows of all shards.

Rows: a NULL text is an empty text, from which nothing is removed.  Rows that repeat a whole document are repeats like any
others: both lose their windows.  Matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.common import send_small_batches, written
from aerolith.llm.suffix_array import common_prefixes, suffix_array

GRAM = 32
#: Windows examined at once.
BLOCK = 1 << 16
#: Bytes of fragments in one shard, about.
SHARD_BYTES = 3_000_000
#: Different fragments of one anchor that still share a shard.
SHARD_FRAGMENTS = 8_000
_BASE = 0x9E3779B97F4A7C15 | 1
_FRAGMENTS = "anchor long, fragment long, doc long, first long, windows int, gram_at int"


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any substring follows, and the factors that make it independent of place."""
    up, down = _powers(1 << 17)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums, down


def fragments(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of fragments of one text: anchor hash, fragment hash, first window, number of windows, anchor's place."""
    for at in range(0, len(data) - length + 1, BLOCK):
        part = data[at : at + BLOCK + length - 1]
        sums, down = _hashes(part)
        grams = len(part) - GRAM + 1
        anchors = _mixed((sums[GRAM:] - sums[:-GRAM]) * down[:grams])
        place = np.uint64((1 << 17) - 1)
        # the last bits hold the place, so that of equal grams the last one wins
        least = anchors & ~place | place - np.arange(grams, dtype=np.uint64)
        reach, span = 1, length - GRAM + 1
        while reach < span:
            step = min(reach, span - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        chosen = (place - (least & place)).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        windows = np.diff(first, append=len(chosen))
        gram_at = chosen[first] - first
        end = first + windows - 1 + length
        whole = _mixed((sums[end] - sums[first]) * down[first] + (windows * 1000 + gram_at).astype(np.uint64))
        yield anchors[chosen[first]].view(np.int64), whole.view(np.int64), first + at, windows, gram_at


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), dtype=np.uint8)


def _all_fragments(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc, *block) for doc, text in zip(batch["doc"], batch["text"]) for block in fragments(_bytes(text), length)]
            if found:
                columns = [np.concatenate([f[i] for f in found]) for i in range(1, 6)]
                yield pd.DataFrame({"anchor": columns[0], "fragment": columns[1],
                                    "doc": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                                    "first": columns[2], "windows": columns[3], "gram_at": columns[4]})

    return docs.mapInPandas(cut, _FRAGMENTS)


def _runs(repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _search_shard(length: int):
    """For one shard: the runs of repeated windows of each of its fragments."""

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        texts = shard["bytes"].tolist()
        lengths = np.array([len(t) + 1 for t in texts])
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8)
        order = suffix_array(text)
        shared = common_prefixes(text, order, starts, lengths, length)
        full = np.zeros(len(text), dtype=bool)  # suffixes that hold a whole window of their own fragment
        at = np.repeat(starts + lengths - 1 - length, lengths)
        full[np.arange(len(text)) <= at] = True
        same = (shared[order[1:]] >= length) & full[order[1:]] & full[order[:-1]]
        repeated = np.zeros(len(text), dtype=bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        repeated |= np.repeat(shard["copies"].to_numpy() > 1, lengths) & full
        begin, end = _runs(repeated)
        row = np.searchsorted(starts, begin, side="right") - 1
        return pd.DataFrame({"anchor": shard["anchor"].to_numpy()[row], "fragment": shard["fragment"].to_numpy()[row],
                             "begin": begin - starts[row], "end": end - starts[row]})

    return search


def _window_hashes(length: int):
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                sums, down = _hashes(np.frombuffer(r.bytes, dtype=np.uint8))
                n = len(r.bytes) - length + 1
                yield pd.DataFrame({"anchor": r.anchor, "fragment": r.fragment, "copies": r.copies, "at": np.arange(n),
                                    "window": _mixed((sums[length:] - sums[:-length]) * down[:n]).view(np.int64)})

    return hashed


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows (``doc``, ``begin``, ``end``; window starts) in ``docs`` (``doc``, ``text``)."""
    every = written(_all_fragments(docs, length), "fragments")
    seen = every.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("fragment") == F.max("fragment")).alias("alike")).where("n > 1")
    found = written(every.join(written(seen.drop("n"), "repeated-anchors"), "anchor"), "repeated-fragments")
    differing = written(found.where("not alike").groupBy("anchor", "fragment").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "first", "windows")).alias("one")), "differing-fragments")
    sources = differing.groupBy("one.doc").agg(F.collect_list(F.struct("anchor", "fragment", "copies", "one.first", "one.windows")).alias("cuts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, cuts in zip(batch["text"], batch["cuts"]):
                data = (text or "").encode()
                rows += [(c["anchor"], c["fragment"], c["copies"], data[c["first"] : c["first"] + c["windows"] - 1 + length]) for c in cuts]
            yield pd.DataFrame(rows, columns=["anchor", "fragment", "copies", "bytes"])

    texts = written(docs.join(sources, "doc").select("text", "cuts")
                    .mapInPandas(cut, "anchor long, fragment long, copies long, bytes binary"), "fragment-texts")
    crowded = written(differing.groupBy("anchor").count().where(F.col("count") > SHARD_FRAGMENTS).select("anchor"), "crowded-anchors")
    size = texts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    shards = F.pmod(F.xxhash64("anchor"), F.lit(size // SHARD_BYTES + 1))
    spans = "anchor long, fragment long, begin int, end int"
    runs = texts.join(crowded, "anchor", "left_anti").groupBy(shards.alias("shard")).applyInPandas(_search_shard(length), spans)
    windows = texts.join(crowded, "anchor", "left_semi").mapInPandas(
        _window_hashes(length), "anchor long, fragment long, copies long, at int, window long")
    shared = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor", "window")
    merged = windows.join(shared, ["anchor", "window"]).select("anchor", "fragment", F.col("at").alias("begin"), (F.col("at") + 1).alias("end"))
    runs = written(runs.unionByName(merged), "repeated-runs")
    whole = found.where("alike").select("doc", F.col("first").alias("begin"), (F.col("first") + F.col("windows")).alias("end"))
    parts = found.where("not alike").join(runs, ["anchor", "fragment"]).select(
        "doc", (F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("end")).alias("end"))
    return whole.unionByName(parts)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` without ``text``, with ``kept`` (binary: the bytes that stay) and ``removed`` (spans of bytes taken out).

    Removes each byte inside a string of ``length`` bytes that also starts anywhere else in the corpus.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    keyed = send_small_batches(docs).select(others, "text", F.xxhash64("doc_id", "text").alias("doc"))
    runs = repeated_windows(keyed.select("doc", "text"), length)
    spans = written(runs.groupBy("doc").agg(F.collect_set(F.struct("begin", "end")).alias("runs")), "document-runs")

    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            kept, removed = [], []
            for text, runs in zip(texts, found):
                data, gone = (text or "").encode(), []
                for begin, end in sorted((r["begin"], r["end"] + length - 1) for r in (runs if runs is not None else ())):
                    if gone and begin <= gone[-1][1]:
                        gone[-1][1] = max(end, gone[-1][1])
                    else:
                        gone.append([begin, end])
                edges = [0, *(e for span in gone for e in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in gone])
            yield pd.DataFrame({"kept": kept, "removed": removed})

    cleaned = F.pandas_udf(clean, "struct<kept:binary,removed:array<struct<start:int,end:int>>>")
    return (keyed.join(spans, "doc", "left").withColumn("clean", cleaned("text", "runs"))
            .select("others.*", "clean.kept", "clean.removed"))


def total_removed(removed: Column) -> Column:
    """Bytes in all spans."""
    return F.aggregate(removed, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
