"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint bit is set if more than half of a text's shingle hashes have it set.
Fingerprints at most two bits apart are linked, and linked documents form groups.

Candidates: a 64-bit fingerprint is cut into segments of 22, 21 and 21 bits.  Two wrong bits
leave at least one segment intact, and the next segment at most two bits apart, for
which the Golay code gives a common key.  So each fingerprint gets a few keys (intact
segment, near codeword); fingerprints that share a key are joined and their distance is checked.

Equal fingerprints are one node however many documents share them.  A key shared by
many different fingerprints is not joined with itself: two fingerprints are within
two bits exactly if some 64-bit word is within one bit of both, so each member
is linked to the smallest member at each such word.  That finds the same groups with a
fixed number of rows per fingerprint.

Rows: a NULL text is an empty text; texts without words have fingerprint zero and are
linked like any others; rows with a NULL id get a fingerprint and NULL as their group
unless linked to a row with an id.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm import golay
from aerolith.llm.common import send_small_batches, written
from aerolith.llm.components import components

SEED = 42
#: Different fingerprints under one key that are still joined pair by pair.
JOINED_SIZE = 32
#: Shingles whose bits are counted at once.
_BLOCK = 16_384


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the XXH64 hashes of word shingles; A-Z count as a-z, repeats count each time."""
    words = (text or "").encode().lower().split()  # bytes: ASCII case and blanks only
    if not words:
        return 0
    if len(words) < shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in parts), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _BLOCK):
        block = hashes[i : i + _BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, others: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``others`` and ``fingerprint`` (long) of every document."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return send_small_batches(docs).select("doc_id", *others, of("text").alias("fingerprint"))


def _segment_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        value = batch["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)
        segments = [(value >> np.uint64(s) & np.uint64((1 << n) - 1)).astype(np.int64) for s, n in ((42, 22), (21, 21), (0, 21))]
        for i in range(3):
            near = golay.keys(segments[(i + 1) % 3])
            near.sort(axis=1)
            first = np.ones(near.shape, dtype=bool)
            first[:, 1:] = near[:, 1:] != near[:, :-1]
            row, column = np.nonzero(first)
            yield pd.DataFrame({"key": (i << 34 | segments[i][row] << 12 | near[row, column]) if i else
                                (segments[0][row] << 12 | near[row, column]),
                                "fingerprint": batch["fingerprint"].to_numpy()[row]})


def near_links(values: DataFrame) -> DataFrame:
    """Links between the different fingerprints of ``values`` (``fingerprint``): pairs ``a``, ``b`` within two bits.

    The links join exactly the fingerprints that chains of steps of at most two bits join.
    """
    keyed = written(values.select("fingerprint").mapInPandas(_segment_keys, "key long, fingerprint long"), "segment-keys")
    shared = written(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    candidates = written(keyed.join(shared, "key"), "candidates")
    few = candidates.where(F.col("n") <= JOINED_SIZE).select("key", "fingerprint")
    pairs = (few.withColumnRenamed("fingerprint", "a").join(few.withColumnRenamed("fingerprint", "b"), "key")
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)).select("a", "b"))
    many = candidates.where(F.col("n") > JOINED_SIZE).select("fingerprint").distinct()
    one_bit = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)])
    between = many.select("fingerprint", F.explode(F.transform(one_bit, lambda bit: bit.bitwiseXOR(F.col("fingerprint")))).alias("word"))
    smallest = between.groupBy("word").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"),
                                           F.collect_list("fingerprint").alias("members")).where("a <> b")
    hubs = smallest.select("a", F.explode("members").alias("b")).where("a <> b")
    return pairs.unionByName(hubs).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, others: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``others``, ``fingerprint`` and ``component_id`` (smallest id of its group) of every document.

    With ``others``, also ``component``: where rows repeat an id, it can be the smallest of several groups, and this tells them apart.
    """
    own = ["component"] if others else []
    if max_distance != 2:
        raise ValueError("the keys are made for a distance of two bits")
    marked = written(fingerprints(docs, shingle, others), "fingerprints")
    nodes = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-nodes")
    groups = components(near_links(nodes))
    named = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    named = written(named, "fingerprint-groups")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = written(named.join(smallest, "component").select("fingerprint", "component_id", *own), "group-ids")
    return marked.join(ids, "fingerprint").select("doc_id", *others, "fingerprint", "component_id", *own)


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Of rows that repeat that id, one stays, by the hash of its text; rows without an id stay, for nothing tells which document they are.
    """
    hashed = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    row = ["doc_id", "text_hash"]
    groups = near_duplicates(hashed.select("text", *row), shingle, max_distance, ("text_hash",)).where("doc_id IS NOT NULL")
    texts = written(groups.groupBy(*row, "component_id", "component").agg(F.count("*").alias("n")), "grouped-texts")
    smallest = texts.where("doc_id = component_id")
    chosen = smallest.groupBy("component").agg(F.min("text_hash").alias("chosen"))
    others = texts.where("doc_id <> component_id").select(*row).unionByName(
        smallest.join(chosen, "component").where("text_hash <> chosen").select(*row))
    hashed = hashed.drop("text")
    kept = hashed.join(written(others, "near-duplicates"), row, "left_anti")
    copied = written(smallest.where("n > 1").select(*row), "copied-texts")
    if not copied.isEmpty():
        kept = kept.join(copied, row, "left_anti").unionByName(kept.join(copied, row, "left_semi").dropDuplicates(row))
    return kept.select("document.*")
