"""Mix sources to target weights.

Documents get a hash-random order within their source.  Word counts summed over
ranges of that order locate the range in which the source's budget ends; only
that range is sorted row by row, and the source is cut at the exact word.  Budgets
above a source's size repeat it in whole epochs first.

A source is cut by one stored row (how many epochs, where the last one ends), so
applying the mix to the documents moves no text between executors.

Rows: NULL sources form a source of their own, last in order; a NULL or empty text
has size 0 and takes 0 words; rows that repeat an id are taken together and share
the remaining words at the cut in proportion to their sizes.  An empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.common import BLANK, words, written

#: Ranges of the random order within one source; each holds 1/4096 of the source's documents.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights=(5, 2, 1), share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source (``source``, ``source_size``).  The weights
    repeat over the sources by code point, NULL last.  Together the sources get
    ``share`` times all words; none gets more than ``max_epochs`` times its own, and
    what it cannot take goes to the others by weight.  Such a division gives each
    source ``least(its limit, level * its weight)`` for one common level, found from
    running sums over the sources in the order in which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = sizes.select("source", "source_size", weight.alias("w"), (F.col("source_size") * max_epochs).alias("most"))
    order = Window.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
    total = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(total) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("w").over(onward))
    levels = limited.withColumn("level", level)
    common = F.max(F.when(F.col("level") <= F.col("most") / F.col("w"), F.col("level"))).over(total)
    return levels.select("source", "source_size",
                         F.coalesce(F.least("most", common * F.col("w")), F.col("most")).alias("target"))


def _order(doc_id: Column) -> Column:
    """Position in the random order: 63 hash bits."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 1)


def _range(order: Column) -> Column:
    return F.shiftright(order, 63 - RANGE_BITS)


def source_cuts(sized: DataFrame, **shares) -> DataFrame:
    """One row per source: its target, its whole epochs, and where the last, partial epoch ends.

    ``sized`` has ``doc_id``, ``source`` and ``size``.  Documents ordered before
    (``cut_order``, ``cut_id``) are taken once more, and the document there gives
    the share ``cut_share`` of its words.
    """
    keyed = sized.select("doc_id", "source", "size", _order(F.col("doc_id")).alias("order"))
    ranges = written(keyed.groupBy("source", _range(F.col("order")).alias("range")).agg(F.sum("size").alias("words")),
                     "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), **shares)
    wanted = F.round("target").cast("long")  # rounded first: a target just under whole epochs takes them whole
    targets = written(targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide(wanted, F.col("source_size"))), F.lit(0)))
                      .withColumn("rest", wanted - F.col("epochs") * F.col("source_size"))
                      .withColumnRenamed("source", "of"), "mix-targets")
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ends = (ranges.withColumn("upto", F.sum("words").over(running))
            .join(targets, F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("upto") - F.col("words") <= F.col("rest")) & (F.col("rest") < F.col("upto")))
            .select(F.col("source").alias("of"), F.col("range").alias("in_range"), "rest",
                    (F.col("upto") - F.col("words")).alias("before")))
    docs = (keyed.join(written(ends, "mix-ends"), F.col("source").eqNullSafe(F.col("of")) & (_range(F.col("order")) == F.col("in_range")))
            .groupBy("source", "rest", "before", "order", "doc_id").agg(F.sum("size").alias("size")))
    within = Window.partitionBy("source").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("before") + F.sum("size").over(within) - F.col("size")
    cuts = (docs.withColumn("start", start)
            .where((F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("size")))
            .select(F.col("source").alias("cut_of"), F.col("order").alias("cut_order"), F.col("doc_id").alias("cut_id"),
                    ((F.col("rest") - F.col("start")) / F.col("size")).alias("cut_share")))
    return written(targets.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of"), "mix-cuts")


def with_shares(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """``sized`` rows with ``epochs`` (times taken whole) and ``part_words`` (words of one more, partial copy)."""
    order, doc_id = _order(F.col("doc_id")), F.col("doc_id")
    earlier = (order < F.col("cut_order")) | ((order == F.col("cut_order")) & (doc_id < F.col("cut_id")))
    return (sized.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("epochs", F.col("epochs") + F.when(earlier, 1).otherwise(0))
            .withColumn("part_words", F.when(doc_id.eqNullSafe(F.col("cut_id")) & (order == F.col("cut_order")),
                                             F.round(F.col("size") * F.col("cut_share"))).otherwise(0).cast("long")))


def mix_plan(docs: DataFrame, **shares) -> DataFrame:
    """How many words the mix takes of every document.

    Returns doc_id, source, size, source_size, target (of the source), taken.
    """
    sized = written(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "mix-sizes")
    return with_shares(sized, source_cuts(sized, **shares)).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.col("part_words")).alias("taken"))


def mix_documents(docs: DataFrame, **shares) -> DataFrame:
    """The mixed corpus: every document as often as its source's budget takes it, with the columns of ``docs``.

    The document at a source's cut appears once more with its first words only.
    A text without words takes part in the whole epochs of its source.
    """
    size = F.size(words(F.col("text"))).cast("long")
    sized = written(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    cuts = source_cuts(sized, **shares)
    own = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", size.alias("size"))
    shared = with_shares(own, cuts)
    pieces = F.split(F.col("doc.text"), f"(?<=[^{BLANK}])(?=[{BLANK}])")
    part = F.array_join(F.slice(pieces, F.lit(1), F.col("part_words").cast("int")), "")
    copies = F.concat(F.array_repeat(F.col("doc.text"), F.col("epochs").cast("int")),
                      F.when(F.col("part_words") > 0, F.array(part)).otherwise(F.array().cast("array<string>")))
    taken = shared.select("doc", F.explode(copies).alias("mixed_text"))
    columns = {c: F.col("doc")[c] for c in docs.columns} | {"text": F.col("mixed_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("mixed_text").cast(docs.schema["n_chars"].dataType)
    return taken.select(*[v.alias(c) for c, v in columns.items()])
