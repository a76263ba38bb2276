"""Exact token counts at every prefix of a text, by dynamic programming over its parts.

The vocabulary is a SentencePiece BPE model.  None of its pieces holds a blank after another character, or a line break, so no
merge ever crosses these places, and the tokens of a text up to such a place are final.  The count at a prefix is
therefore the count at the last such place before it plus that of the part begun since.  Parts are short
and repeat; each is encoded once, and counts at all places of a text are running sums.

Inside a part, the counts of all prefixes come from dynamic programming: the tokens of a prefix are those of a shorter one
and one more piece, and that piece is the only one that the model leaves standing beside the last token before it.

With the table of a text at hand, its count, the count of any prefix, and the longest prefix within a budget need no encoding
of the text.  Models whose pieces do cross these places are counted with the whole text as one part.

Rows: a NULL text is an empty text, with 0 tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.common import send_small_batches

#: How the vocabulary writes a blank.
_BLANK = "▁"
_PARTS = re.compile(r" +[^ \n]*|\n|[^ \n]+")
#: Parts kept with their counts; beyond that the memory starts anew.  Longer parts hardly repeat and are not kept.
_KEPT, _KEPT_LENGTH = 500_000, 64


class PrefixCounter:
    """Counts tokens of texts and their prefixes for one SentencePiece model file."""

    def __init__(self, file: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self._divides = not any(re.search(f"[^{_BLANK}]{_BLANK}|\n", p) for p in pieces)
        self._known: dict[str, int] = {}
        self._pieces = {p: i for i, p in enumerate(pieces) if not (self._model.is_control(i) or self._model.is_byte(i) or self._model.is_unknown(i))}
        self._longest = max(map(len, self._pieces))
        self._beside: dict[tuple[str, str], bool] = {}

    def _encode(self, parts: set[str]) -> dict[str, int]:
        """Count parts not seen before.

        The model puts a blank before each text.  It stands for a part's own first blank; parts without one follow a
        line break, and the blank and the break are two more tokens.
        """
        order = [*parts]
        encoded = self._model.encode([p[1:] if p[0] == " " else "\n" + p for p in order], num_threads=1)
        counts = {p: len(ids) - (0 if p[0] == " " else 2) for p, ids in zip(order, encoded)}
        if " " in counts:
            counts[" "] = 1  # a lone blank: the model gives an empty text no token
        self._known.update((p, n) for p, n in counts.items() if len(p) <= _KEPT_LENGTH)
        return counts

    def tokens(self, parts: list[str]) -> list[int]:
        """Tokens of each part."""
        if len(self._known) > _KEPT:
            self._known.clear()
        found = [*map(self._known.get, parts)]
        if None in found:
            new = self._encode({p for p, n in zip(parts, found) if n is None})
            found = [new[p] if n is None else n for p, n in zip(parts, found)]
        return found

    def _stand(self, left: str, right: str) -> bool:
        """Whether the model leaves two pieces as they are when one follows the other."""
        if len(self._beside) > _KEPT:
            self._beside.clear()
        pair = left, right
        if pair not in self._beside:
            ids = self._model.encode("\n" + (left + right).replace(_BLANK, " "))[2:]
            self._beside[pair] = ids == [i for p in pair for i in self._ids(p)]
        return self._beside[pair]

    def _ids(self, piece: str) -> list[int]:
        """A piece's id, or those of its bytes if the vocabulary lacks the character."""
        return [self._pieces[piece]] if piece in self._pieces else [self._model.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]

    def prefix_counts(self, part: str) -> list[int]:
        """Tokens of the first 0, 1, 2, ... characters of a part."""
        part = part.replace(" ", _BLANK)
        counts, last = [0], [""]
        for end in range(1, len(part) + 1):
            for start in range(max(0, end - self._longest), end):
                piece = part[start:end]
                if (piece in self._pieces or start == end - 1) and (start == 0 or self._stand(last[start], piece)):
                    break
            counts.append(counts[start] + len(self._ids(piece)))
            last.append(piece)
        return counts

    def table(self, text: str | None) -> PrefixTable:
        """The running counts of a text."""
        text = (text or "").replace(_BLANK, " ")
        if not text:
            parts = []
        elif self._divides:
            parts = _PARTS.findall(" " + text)
        else:
            parts = [" " + text]
        return PrefixTable(self, parts, np.cumsum(np.array(self.tokens(parts), dtype=np.int64)))


class PrefixTable:
    """Answers for one text; ``parts`` begin with the blank that the model puts before it."""

    def __init__(self, counter: PrefixCounter, parts: list[str], upto: np.ndarray):
        self._counter, self._parts, self._upto = counter, parts, upto

    @property
    def total(self) -> int:
        """Tokens of the whole text."""
        return int(self._upto[-1]) if self._parts else 0

    def count(self, chars: int) -> int:
        """Tokens of the first ``chars`` characters."""
        if chars <= 0 or not self._parts:
            return 0
        ends = np.cumsum([len(p) for p in self._parts])
        at = int(np.searchsorted(ends, chars + 1, side="right"))  # parts that lie in the prefix whole
        before = int(self._upto[at - 1]) if at else 0
        begun = chars + 1 - (int(ends[at - 1]) if at else 0)
        return before + (self._counter.prefix_counts(self._parts[at][:begun])[-1] if at < len(ends) and begun else 0)

    def longest_prefix(self, budget: int) -> int:
        """The most characters that take at most ``budget`` tokens."""
        at = int(np.searchsorted(self._upto, budget, side="right"))
        chars = sum(len(p) for p in self._parts[:at]) - 1
        if at < len(self._parts):
            part, left = self._parts[at], budget - (int(self._upto[at - 1]) if at else 0)
            chars += max(i for i, n in enumerate(self._counter.prefix_counts(part)) if n <= left)
        return max(chars, 0)


@lru_cache(maxsize=2)
def prefix_counter(file: bytes) -> PrefixCounter:
    return PrefixCounter(file)


def count_tokens(docs: DataFrame, model: bytes, budget: int | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``: tokens of ``text`` without begin and end tokens.

    With a ``budget`` also ``fitting_chars``: the most characters from the text's start that take at most so many tokens.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # one vocabulary file

    @F.pandas_udf("struct<n_tokens:long,fitting_chars:long>")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(sent.value)
        for batch in texts:
            tables = [counter.table(t) for t in batch]
            fitting = [None if budget is None else len(t or "") if p.total <= budget else p.longest_prefix(budget) for t, p in zip(batch, tables)]
            yield pd.DataFrame({"n_tokens": [p.total for p in tables], "fitting_chars": pd.array(fitting, dtype="Int64")})

    given = [F.col(f"document.{c}") for c in docs.columns if c not in ("n_tokens", "fitting_chars")]
    answers = ["counted.n_tokens"] if budget is None else ["counted.n_tokens", "counted.fitting_chars"]
    return send_small_batches(docs).select(F.struct(*docs.columns).alias("document"), counted("text").alias("counted")).select(*given, *answers)
