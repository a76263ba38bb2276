"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents are tokenized where they are stored and cut into pieces of the sequence length; the rest of each is a
shorter piece.  Which lengths share a sequence is decided on the histogram of piece lengths, which
has one entry per length however large the corpus is: lengths are placed from the longest down, each into the
open packs with the most room, or else as many as fit into each new pack, and packs with equal contents are counted, not listed.  Each
piece then finds its sequence by its rank among the pieces of its length.

Rows: a NULL or empty text is a piece of the end-of-document id alone; documents that repeat an id are packed one
by one.  An empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolith.llm.common import send_small_batches, written

#: How the vocabulary's texts are split before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters on whose classes all regular-expression engines agree.
_USUAL = re.compile(r"[\t\n\r\x20-\x7e\xa1-ɏ‐-‧‰-⁞]*")
PIECES = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long, task int, nth long"


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary file (.json), several times faster than the file's own library.

    The ids are the same.  Texts with unusual characters or very long runs of blanks go through the file's own library.
    """

    def __init__(self, file: bytes):
        self._own = Tokenizer.from_buffer(file)
        spec = json.loads(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]  # shown as they are
        shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(shown[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        if _USUAL.fullmatch(text):
            try:
                return self._fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # its pattern gives up on runs of about a million blanks
                pass
        return np.array(self._own.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def byte_tokenizer(file: bytes) -> ByteTokenizer:
    return ByteTokenizer(file)


def cut_documents(docs: DataFrame, tokenizer: bytes, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``length`` ids, numbered per task and length (``task``, ``nth``)."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one vocabulary file

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task = byte_tokenizer(sent.value).ids, TaskContext.get().partitionId()
        numbered = np.zeros(length + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, numbered[len(piece)]))
                    numbered[len(piece)] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"])
            yield out.astype({"doc_id": "Int64"})

    return send_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, PIECES)


def pack_histogram(counts: dict[int, int], length: int = 1024) -> list[tuple[int, list[int]]]:
    """Packing patterns for ``counts`` pieces of each length: (number of sequences, lengths in each)."""
    room: dict[int, list[tuple[int, list[int]]]] = {}  # open packs by free space
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            free = max(room, default=0)
            if free < size:
                each = length // size
                for n, held in ((left // each, each), (1, left % each)):
                    if n and held:
                        room.setdefault(length - held * size, []).append((n, [size] * held))
                break
            n, pattern = room[free].pop()
            used = min(n, left)
            if used < n:
                room[free].append((n - used, pattern))
            elif not room[free]:
                del room[free]
            room.setdefault(free - size, []).append((used, pattern + [size]))
            left -= used
    return [pack for packs in room.values() for pack in packs]


def _places(patterns: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """For each length, which runs of ranks go to which sequences at which offset."""
    rows, sequence, ranked = [], 0, {}
    for n, pattern in patterns:
        offset = 0
        for size in pattern:
            rank = ranked.get(size, 0)
            rows.append((size, rank, sequence, offset))
            ranked[size] = rank + n
            offset += size
        sequence += n
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype="int64").sort_values(["length", "rank"])


def pack_documents(docs: DataFrame, tokenizer: bytes, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Where every piece of every document lies.

    Returns doc_id, start (ids of its document before it), length, ids_crc32 (of the ids as little-endian unsigned
    32-bit numbers), doc_tokens (end id included), sequence_id and offset.
    """
    pieces = written(cut_documents(docs, tokenizer, length, end_id), "pieces")
    counted = written(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    lengths = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(pack_histogram(lengths, length))
    keys = (places["length"].to_numpy() << 48) + places["rank"].to_numpy()
    ranks, sequences, offsets = (places[c].to_numpy() for c in ("rank", "sequence", "offset"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counted.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch["base"].to_numpy() + batch["nth"].to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy(dtype=np.int64) << 48) + rank, side="right") - 1
            yield batch[["doc_id", "start", "length", "ids_crc32", "doc_tokens"]].assign(
                sequence_id=sequences[at] + rank - ranks[at], offset=offsets[at])

    return pieces.join(bases, ["length", "task"]).mapInPandas(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
