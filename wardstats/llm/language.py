"""Language identification by compression: a text's language is the one whose model codes it shortest.

Each language has a tree of symbol contexts up to two symbols deep, filled from
all its training texts and then frozen (prediction by partial matching).  A
symbol not seen in a context is coded as an escape to the shorter one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats.llm.texts import SYMBOL_BITS, fold, raw, symbol_windows

UNKNOWN = "und"
DEPTH = 2
CODES = 1 << SYMBOL_BITS * (DEPTH + 1)
_CHUNK = 1 << 20
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace"))))


def _windows(text: bytes) -> Iterator[np.ndarray]:
    """Codes of each symbol with the two before it; a text begins after white space."""
    text = b" " * DEPTH + text
    for start in range(0, len(text) - DEPTH, _CHUNK):
        yield symbol_windows(text[start:start + _CHUNK + DEPTH], DEPTH + 1)


def context_counts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``(lang, code, n)``: how often each symbol follows each context, over all texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                total = totals.setdefault(lang, np.zeros(CODES, np.int64))
                for codes in _windows(text or b""):
                    if len(codes) < CODES // 16:
                        np.add.at(total, codes, 1)
                    else:
                        total += np.bincount(codes, minlength=CODES)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                                             ["lang", "code", "n"])

    rows = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"), raw(text_col).alias("text"))
    return (rows.mapInArrow(count, "lang string, code long, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")))


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each symbol after each context, from the counts of all full-depth contexts.

    Per context, a symbol seen ``c`` times among ``n`` of ``q`` kinds has
    probability ``c / (n + q)`` and an escape ``q / (n + q)``.
    """
    size = 1 << SYMBOL_BITS
    shorter = np.full(size, 1 / size)
    for depth in range(DEPTH + 1):
        seen = counts.reshape(-1, size ** depth, size).sum(0)
        total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        base = np.broadcast_to(shorter, (size, *shorter.shape)).reshape(-1, size) if depth else shorter[None]
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        shorter = np.where(seen > 0, seen / np.maximum(total + kinds, 1), escape * base)
    return -np.log2(shorter).ravel()


def identify_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                      held_out_fold: int = 0) -> DataFrame:
    """``(id, held_out, lang_pred, score)`` for every row of ``docs``.

    Models are learnt from the texts with a known language whose id falls in
    another fold than ``held_out_fold``; predictions use the text alone.
    ``score`` is the probability of the predicted language, all being equally
    likely beforehand.  Texts that are null or hold no letter are ``und`` with
    score 0, as is everything when no text has a language.  Ties go to the
    language first in the alphabet.
    """
    rows = context_counts(docs.where(fold(id_col) != held_out_fold), text_col, lang_col).toArrow()
    langs = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((len(langs), CODES))
    counts[np.searchsorted(langs, rows["lang"].to_pylist()).astype(int), rows["code"].to_numpy()] = rows["n"].to_numpy()
    bits = np.array([code_lengths(c) for c in counts], np.float32).reshape(-1, CODES).T.copy()
    model = docs.sparkSession.sparkContext.broadcast((langs, bits))

    @F.arrow_udf(T.StructType().add("lang_pred", "string").add("score", "double"))
    def predict(texts: pa.Array) -> pa.Array:
        names, table = model.value
        found, scores = [], []
        for text in texts.to_pylist():
            if not names or not has_letter(text):
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = sum(table[codes].sum(0, dtype=np.float64) for codes in _windows(text))
            best = int(np.argmin(total))
            found.append(names[best])
            scores.append(float(1 / np.exp2(np.maximum(total[best] - total, -1000)).sum()))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return (docs.select(F.col(id_col), (fold(id_col) == held_out_fold).alias("held_out"), predict(raw(text_col)).alias("p"))
            .select(id_col, "held_out", "p.*"))
