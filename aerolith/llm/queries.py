"""Ready-made jobs over the ``documents`` and ``pages`` tables of a tables folder: each applies one operator to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm import (
    divergence, fill_middle, host_rules, mixing, packing, repeats, secret_scan, simhash, spots, token_counts, toxicity, url_rules,
)
from aerolith.llm.common import tokenizer_file
from aerolith.sources.tables import read_table

#: Kinds of secrets with a known format.
KNOWN_KINDS = ("assign", "access", "hex")
#: Which pages a crawl may use: verdict, host and start of the path.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document, with source weights 5, 2, 1."""
    return mixing.mix_plan(read_table(spark, base, "documents"), weights=(5, 2, 1), share=1.5, max_epochs=2.0)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of each document."""
    groups = simhash.near_duplicates(read_table(spark, base, "documents"), shingle=3, max_distance=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels; ``held_out`` marks the documents of the others."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train_toxicity(docs, read_table(spark, base, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"), F.col("toxicity.passages").alias("passages"))


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    spans = F.col("secrets")
    found = secret_scan.find_secrets(read_table(spark, base, "documents").select("doc_id", "text"))
    known = F.filter(spans, lambda s: s["kind"] != "entropy")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KNOWN_KINDS]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
                        secret_scan.span_list(spans).alias("spans"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), length=1024)


def text_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, whose second half comes from the next document.

    ``near_edited`` and ``near_next`` compare the document's fingerprint with those of the copy and of the next document.
    """
    docs = read_table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = spots.with_next_document(spots.with_signatures(docs, "text", "signatures"), "text", "signatures")
    length, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    marked = spots.with_signatures(marked.withColumn("edited", edited), "edited", "edited_signatures")
    own = F.col("signatures")
    return marked.select(
        "doc_id", length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        spots.fingerprint(own).alias("fingerprint"), spots.fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        spots.likeness(own, F.col("edited_signatures")).alias("near_edited"),
        spots.likeness(own, F.col("next_signatures")).alias("near_next"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality rules of each document and whether it is kept, with its source as its host."""
    return host_rules.judge_documents(read_table(spark, base, "documents"), host="source")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Size of each document in bytes and tokens, whether it is over a context of 4,096 tokens, and how many characters fit into one."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), budget=4096)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > 4096).alias("over_limit"), "fitting_chars")


def without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes or more that occur elsewhere in the corpus."""
    clean = repeats.remove_repeats(read_table(spark, base, "documents").select("doc_id", "text"), length=200)
    n_removed = repeats.total_removed(F.col("removed"))
    return clean.select("doc_id", (F.length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How much the sources of each language differ from each other, and their ten most unusual words."""
    return divergence.source_divergence(read_table(spark, base, "documents"), min_documents=10, top=10)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host and path of every page, and whether the URL rules allow it."""
    return url_rules.judge_urls(read_table(spark, base, "pages"), url_rules.rule_table(spark, URL_RULES))


def filled_middles(spark: SparkSession, base: str) -> DataFrame:
    """Form, cuts and checksums of every document rearranged for filling in the middle; the second checksum is of the text restored."""
    made = fill_middle.fill_in_middle(read_table(spark, base, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
