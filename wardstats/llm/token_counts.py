"""Counting tokens per document without encoding the same word twice.

SentencePiece merges never cross from a character to a following space, so a
text splits into pre-tokens (spaces and the characters up to the next one)
whose token counts add up.  Counts of the pre-tokens most frequent in the
corpus are broadcast; others are encoded on first sight and cached per worker.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats.llm.texts import raw

FREQUENT = 50_000
CACHED = 300_000
LONGEST_CACHED = 64

_META = "\N{LOWER ONE EIGHTH BLOCK}".encode()
_RUN = re.compile(rb" +[^ ]*")


def pre_tokens(text: bytes) -> list[bytes]:
    """The pre-tokens of a text, each without its first space (the text gets one in front)."""
    if not text:
        return []
    if _META in text:  # the library's own sign for a space
        text = text.replace(_META, b" ")
    if b"  " in text or text[:1] == b" " or text[-1:] == b" ":
        return [run[1:] for run in _RUN.findall(b" " + text)]
    return text.split(b" ")


class TokenLengths(dict):
    """Pre-token to token count: a fixed frequent tier and a bounded cache behind it."""

    def __init__(self, model: bytes, frequent: dict[bytes, int]):
        super().__init__(frequent)
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cache: dict[bytes, int] = {}

    def __missing__(self, piece: bytes) -> int:
        n = self.cache.get(piece)
        if n is None:
            # A lone space encodes to itself, but the library gives nothing for an empty text.
            n = len(self.encoder.encode(piece.decode("utf-8", "replace"))) if piece else 1
            if len(piece) <= LONGEST_CACHED:
                if len(self.cache) >= CACHED:
                    self.cache.clear()
                self.cache[piece] = n
        return n

    def count(self, text: bytes | None) -> int:
        return sum(map(self.__getitem__, pre_tokens(text or b"")))


def frequent_pre_tokens(docs: DataFrame, text_col: str, limit: int = FREQUENT) -> list[bytes]:
    """The pre-tokens most frequent over all documents.

    Each task reports its own most frequent ones, so what is merged is bounded
    by the number of tasks.  Missing one costs time, never a wrong count.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen.update(pre_tokens(text or b""))
                if len(seen) > 4 * limit:
                    seen = Counter(dict(seen.most_common(2 * limit)))
        top = [(p, n) for p, n in seen.most_common(limit // 4) if len(p) <= LONGEST_CACHED]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.binary()),
                                          pa.array([n for _, n in top], pa.int64())], ["piece", "times"])

    top = (docs.select(raw(text_col).alias("text")).mapInArrow(tally, "piece binary, times long")
           .groupBy("piece").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "piece").limit(limit))
    return top.toArrow()["piece"].to_pylist()


_LENGTHS: dict[int, TokenLengths] = {}


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``n_bytes`` and ``n_tokens`` of the whole text.

    ``model_path`` names a SentencePiece BPE model, read here once and sent to
    the workers.  Begin and end tokens are not counted.  A null text counts as
    empty, with no tokens; repeated documents each get their row.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    counter = TokenLengths(model, {})
    frequent = {p: counter[p] for p in frequent_pre_tokens(docs, text_col)}
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent))
    key = id(shared)

    @F.arrow_udf(T.LongType())
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = _LENGTHS.get(key)
        if lengths is None:
            _LENGTHS.clear()
            lengths = _LENGTHS[key] = TokenLengths(*shared.value)
        for texts in batches:
            yield pa.array([lengths.count(t) for t in texts.to_pylist()], pa.int64())

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(*keep, F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(raw(text)).alias("n_tokens"))
