"""Quality rules for documents and their hosts, in DataFrame functions only.

Rules mark single documents.  How often a host's documents fail says something about its other documents too, but little
when the host has few.  So each host's failure rate is shrunk to the rate of all hosts: the
rates of all hosts are taken as draws from a beta distribution, fitted by its mean and variance, and a host's own
counts update it.  Documents of hosts that mostly fail are rejected with them.

Rows: a NULL or empty text has no words and fails; documents without a host form a host of their own.  An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.common import BLANK, words, written

MIN_WORDS = 10
#: Share of words in repeated windows, in percent, above which a document fails.
MAX_REPEATED = 20
WINDOW = 5


def _next(array: Column, by: int = 1) -> Column:
    return F.slice(array, by + 1, F.greatest(F.size(array) - by, F.lit(0)))


def text_rules(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed; ``text`` goes.

    Windows of five words are compared by their 64-bit hashes, made by joining hashes of parts.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    df = (docs.withColumn("_words", words(F.col("text"))).withColumn("_lines", lines)
          .withColumn("n_words", F.size("_words").cast("long"))
          .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
          .withColumn("n_symbols", F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", "")).cast("long"))
          .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
          .withColumn("_1", F.transform("_words", lambda w: F.xxhash64(w))).drop("text", "_words", "_lines"))
    join = lambda a, b: F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))
    df = df.withColumn("_2", join(F.col("_1"), _next(F.col("_1"))))
    df = df.withColumn("_4", join(F.col("_2"), _next(F.col("_2"), 2)))
    df = df.withColumn("_5", F.slice(join(F.col("_4"), _next(F.col("_1"), 4)), F.lit(1),
                                     F.greatest(F.size("_1") - (WINDOW - 1), F.lit(0)))).drop("_1", "_2", "_4")
    placed = F.sort_array(F.transform("_5", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_placed", F.when(F.size(F.array_distinct("_5")) < F.size("_5"), placed)).drop("_5")
    same = F.zip_with(F.col("_placed"), _next(F.col("_placed")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(same, lambda p: p.isNotNull()))))
    df = df.withColumn("_starts", starts).drop("_placed")
    covered = F.zip_with(F.col("_starts"), _next(F.col("_starts")), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    df = df.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return df.withColumn("base_failed", failed).drop("_starts")


def host_rates(checked: DataFrame, host: str) -> DataFrame:
    """Documents, failures and shrunk failure rate of each host (``of_host``, ``documents``, ``failures``, ``rate``)."""
    hosts = written(checked.groupBy(F.col(host).alias("of_host")).agg(
        F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")), "hosts")
    own = F.col("failures") / F.col("documents")
    fit = hosts.agg((F.sum("failures") / F.sum("documents")).alias("mean"), F.var_samp(own).alias("spread"),
                    F.avg(1 / F.col("documents")).alias("noise")).first()
    mean = fit["mean"] or 0.0
    # what hosts differ by beyond the chance that so many documents give
    spread = (fit["spread"] or 0.0) - mean * (1 - mean) * (fit["noise"] or 0.0)
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    return hosts.withColumn("rate", (F.col("failures") + mean * weight) / (F.col("documents") + weight))


def judge_documents(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Every document's rules, its host's shrunk failure rate (``host_rate``), and ``kept``.

    A document is kept if it fails no rule and its host's rate is at most ``max_rate``.
    """
    checked = written(text_rules(docs.select("doc_id", host, "text")), "text-rules")
    rates = written(host_rates(checked, host).select("of_host", F.col("rate").alias("host_rate")), "host-rates")
    return (checked.join(rates, F.col(host).eqNullSafe(F.col("of_host"))).drop("of_host")
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_rate)))
