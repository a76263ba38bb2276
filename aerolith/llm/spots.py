"""Document fingerprints from spot signatures, in DataFrame functions only.

A common word (article, preposition, form of "to be") anchors a signature: the chain of the next two content
words.  Running text is full of anchors, menus and boilerplate are not, so the signatures follow what a page says.  A
fingerprint is the set of a text's signatures, and two texts are as alike as their sets (Jaccard).

Rows: a NULL text is an empty text with an empty fingerprint, alike only to other empty ones.  A text without anchors has a signature at every
content word; one without content words has a single signature of the whole text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.common import written

#: Common words of English, German, French and Spanish; all other words are content words.
COMMON = tuple(
    "the a an of and to in is are was be that this it he for on with by from as at or than "
    "der die das den dem des ein eine einer und ist war von zu mit auf für als auch sich im nicht "
    "le la les un une du et est que qui dans pour par sur au avec ne pas "
    "el los las de en y se con una por es su lo como más".split())
#: Text in one range of ids, about.
RANGE_BYTES = 64_000_000


def _next(array: Column, by: int = 1) -> Column:
    return F.slice(array, by + 1, F.greatest(F.size(array) - by, F.lit(0)))


def with_signatures(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the sorted signature set (array of int) of a text column.

    Each step is a column of its own, so that Spark computes it once per row.
    """
    value, w, h, c = F.coalesce(text, F.lit("")), f"{name}_words", f"{name}_hashes", f"{name}_content"
    df = df.withColumn(w, F.array_remove(F.split(F.lower(value), r"[^\p{L}\p{N}]+"), ""))
    df = df.withColumn(h, F.transform(w, lambda x: F.when(~x.isin(*COMMON), F.xxhash64(x))))  # NULL: a common word
    before = F.concat(F.array(F.lit(0).cast("long")), F.col(h))
    even = lambda x: x.bitwiseAND(F.lit(-2).cast("long"))
    # the lowest bit of a content word's hash tells whether an anchor stands before the word
    marked = F.zip_with(F.col(h), F.slice(before, F.lit(1), F.size(h)), lambda x, b: even(x).bitwiseOR(b.isNull().cast("long")))
    df = df.withColumn(c, F.filter(marked, lambda x: x.isNotNull()))
    anchored = F.exists(F.col(c), lambda x: x.bitwiseAND(1) == 1)
    df = df.withColumn(f"{name}_any", anchored)
    chains = F.zip_with(F.col(c), _next(F.col(c)), lambda x, y: F.when(
        (x.bitwiseAND(1) == 1) | ~F.col(f"{name}_any"), F.hash(even(x), F.coalesce(even(y), F.lit(0).cast("long")))))
    found = F.sort_array(F.array_distinct(F.filter(chains, lambda x: x.isNotNull())))
    whole = F.when(value == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(value)))
    return df.withColumn(name, F.when(F.size(c) > 0, found).otherwise(whole)).drop(w, h, c, f"{name}_any")


def fingerprint(signatures: Column) -> Column:
    """A signature set as text: its numbers in order."""
    return F.array_join(signatures.cast("array<string>"), " ")


def likeness(a: Column, b: Column, floor: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 1 for two empty ones.

    Sets whose sizes alone keep the similarity under ``floor`` get 0 without being compared.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when((small == 0) | (small < floor * large), 0.0)
            .otherwise(common / (F.size(a) + F.size(b) - common)))


def with_next_document(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with ``next_<column>`` from the document with the next larger ``doc_id``; the first follows the last.

    Documents are dealt out by ranges of ids, each with about ``RANGE_BYTES`` of text, so there are more ranges in a larger table, not larger
    ones.  The first document of each range also goes to the range before it, so every neighbour is found within a range.
    Only the first id of each range passes through the driver.

    Rows that repeat an id follow each other; rows without an id come before all others.  Columns of ``docs`` that are
    already called ``next_<column>`` are replaced.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // RANGE_BYTES + 1)
    ids = docs.select(F.col("doc_id").cast("long").alias("id")).where("id IS NOT NULL").repartitionByRange(ranges, "id")
    firsts = sorted(r["first"] for r in ids.groupBy(F.spark_partition_id()).agg(F.min("id").alias("first")).collect())
    last = max(len(firsts) - 1, 0)
    # folded into one constant, however many ranges there are
    starts = F.split(F.lit(",".join(map(str, firsts or [0]))), ",").cast("array<long>")
    own = F.col("document.doc_id").cast("long")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(last.bit_length()))]).cast("array<int>")
    # binary search for the last range that starts at or before the id
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when((at + step <= last) & (F.get(starts, at + step) <= own), at + step).otherwise(at))
    place = lambda where, guest: F.struct(where.alias("range"), F.lit(guest).alias("guest"))
    before = F.when(F.col("range") == 0, F.lit(last)).otherwise(F.col("range") - 1)
    places = F.when(F.get(starts, F.col("range")) == own, F.array(place(F.col("range"), False), place(before, True))).otherwise(
        F.array(place(F.col("range"), False)))
    dealt = (docs.select(F.struct(*docs.columns).alias("document")).withColumn("range", found)
             .select("document", F.explode(places).alias("place")).select("document", "place.range", "place.guest").repartition(ranges, "range"))
    order = Window.partitionBy("range").orderBy("guest", "document.doc_id", *[f"document.{c}" for c in columns[:1]])
    following = [F.lead(f"document.{c}").over(order).alias(f"next_{c}") for c in columns]
    given = [f"document.{c}" for c in docs.columns if c not in {f"next_{c}" for c in columns}]
    return dealt.select("document", "guest", *following).where(~F.col("guest")).select(*given, *[f"next_{c}" for c in columns])


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Pairs of different fingerprints at least ``threshold`` alike, and which documents have each fingerprint.

    Returns links (``a``, ``b``, ``likeness``; smallest ids with each fingerprint) and members (``doc_id``, ``class_id``).
    Sets are partitioned by length: only those in the same or the next length class can be alike enough.  Of each set only its rarest signatures
    are looked up: sets that are alike share at least one of them.
    """
    marked = written(with_signatures(docs.select("doc_id", "text"), "text", "signatures").select("doc_id", "signatures"), "signatures")
    classes = written(marked.groupBy("signatures").agg(F.min("doc_id").alias("class_id")), "signature-classes")
    each = classes.select("class_id", F.size("signatures").alias("n"), F.explode("signatures").alias("signature"))
    rare = each.join(each.groupBy("signature").agg(F.count("*").alias("sets")).where("sets > 1"), "signature")
    unshared = F.col("n") - F.count("*").over(Window.partitionBy("class_id"))  # the rarest of all: they link to nothing
    rank = F.row_number().over(Window.partitionBy("class_id").orderBy("sets", "signature")) + unshared
    looked_up = (rare.withColumn("rank", rank).where(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * threshold) + 1)
                 .withColumn("length_class", F.floor(F.log("n") / -math.log(threshold))).select("class_id", "signature", "length_class"))
    near = looked_up.withColumn("length_class", F.explode(F.array("length_class", F.col("length_class") + 1)))
    pairs = (near.withColumnRenamed("class_id", "a").join(looked_up.withColumnRenamed("class_id", "b"), ["signature", "length_class"])
             .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    side = lambda k: classes.select(F.col("class_id").alias(k), F.col("signatures").alias(f"{k}_signatures"))
    links = (pairs.join(side("a"), "a").join(side("b"), "b")
             .select("a", "b", likeness(F.col("a_signatures"), F.col("b_signatures"), threshold).alias("likeness"))
             .where(F.col("likeness") >= threshold))
    return links, marked.join(classes, "signatures").select("doc_id", "class_id")
