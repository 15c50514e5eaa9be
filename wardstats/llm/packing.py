"""Packing tokenised documents into as few fixed-length sequences as possible.

How documents share sequences depends only on how many pieces there are of each
length.  That histogram has at most ``capacity`` entries however large the
corpus is, so the configuration linear program over it (which combinations of
lengths fill a sequence, and how often to use each) is solved on its own; the
pieces then look up their place in the plan.
"""

from __future__ import annotations

import re
import struct
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from wardstats.llm.texts import kept, raw

CAPACITY = 2048
END_ID = 0
CACHED = 1_000_000

# What words are cut into: contractions, letters, single digits and other signs.
_PARTS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)|[a-z\x80-\xff]+|[0-9]|[^a-z0-9\x80-\xff]+")
# Byte-level models spell bytes that have no printable Latin-1 character with the characters from 256 on.
_UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_SPELLING = "".join(chr(256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b) for b in range(256))
_PROBE = "it's 12 \u00fcber-caf\u00e9s, (o'clock).".encode()


def _settled(part: bytes) -> bool:
    """Whether a part is all letters, or all ASCII, and normalising leaves it as it is."""
    if part.isascii():
        return True
    text = part.decode("utf-8", "replace")
    return text.isalpha() and max(text) < "\U00010000" and text == text.lower() and unicodedata.is_normalized("NFC", text)


class WordIds(dict):
    """Token ids of white-space separated words as little-endian bytes, cached per worker.

    The tokenizer treats each word on its own, so a text's ids are those of its
    words in turn.  Most new words go straight to the tokenizer's merges, part by
    part; a word that must be normalised first takes the whole way, and so does
    every word of a tokenizer that cuts them otherwise.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.merges = self.tokenizer.model
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cuts_alike = [i for word in _PROBE.split() for part in _PARTS.findall(word) for i in self._merged(part)] == self._encode(_PROBE)

    def _encode(self, text: bytes) -> list[int]:
        return self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids

    def _merged(self, part: bytes) -> list[int]:
        text = part.decode("latin-1")
        return [token.id for token in self.merges.tokenize(text if part.isalpha() else text.translate(_SPELLING))]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > CACHED:
            self.clear()
        parts = [word] if word.isalpha() else _PARTS.findall(word)
        if not self.cuts_alike or not (word.isascii() or all(map(_settled, parts))):
            found = self._encode(word)
        elif len(parts) > 1:
            ids = self[word] = b"".join(map(self.__getitem__, parts))
            return ids
        else:
            found = self._merged(word)
        ids = self[word] = struct.pack(f"<{len(found)}I", *found)
        return ids

    def ids(self, text: bytes) -> bytes:
        lowered = text.lower()
        if any(s in lowered for s in self.special):  # their case counts
            return np.array(self._encode(text), "<u4").tobytes()
        return b"".join(map(self.__getitem__, lowered.split()))


_WORD_IDS: dict[int, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens.

    ``part`` and ``nth`` number the pieces of equal length: the task, and the
    piece's place among those of its length in that task.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    key, end = id(definition), np.array([END_ID], "<u4").tobytes()
    names = ["piece", "start", "length", "ids_crc32", "nth"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _WORD_IDS:
            _WORD_IDS.clear()
            _WORD_IDS[key] = WordIds(definition.value)
        encode, seen = _WORD_IDS[key].ids, Counter()
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows, owner = [], []
            for at, text in enumerate(batch["text"].to_pylist()):
                ids = encode(text or b"") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((piece, start // 4, length, zlib.crc32(own), seen[length]))
                    owner.append(at)
                    seen[length] += 1
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 5
            ids = batch["id"].take(pa.array(owner, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *columns, pa.array([part] * len(rows), pa.int64())], ["id", *names, "part"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *(T.StructField(n, T.LongType()) for n in [*names, "part"])])
    return docs.select(F.col(id_col).alias("id"), raw(text_col).alias("text")).mapInArrow(pieces, schema)


def _fills(value: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack by dynamic programming: for each capacity, the length to take first in its most
    valuable filling, or 0 to leave one place empty.  ``value[l]`` is the worth of length ``l``."""
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = best[:room][::-1] + value[1:room + 1]
        k = int(np.argmax(worth))
        best[room], first[room] = (worth[k], k + 1) if worth[k] > best[room - 1] else (best[room - 1], 0)
    return first


def solve_configurations(counts: np.ndarray, rate: float = 1 / 64, share: float = 0.25, seeds: int = 64) -> dict[tuple, float]:
    """Fractional solution of the configuration program by multiplicative weights.

    A length is priced at its size times a weight that falls exponentially as
    the chosen configurations cover it.  Each round a knapsack finds the most
    valuable filling around each of the least covered lengths, and those
    configurations are used for another ``share`` of the pieces of that length.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    covered, used = np.zeros(capacity + 1), Counter()
    while (open_ := lengths[covered[lengths] < 1]).size:
        value = np.full(capacity + 1, -np.inf)
        value[open_] = open_ * np.exp(-rate * covered[open_])
        first = _fills(value, capacity)
        for seed in open_[np.argsort(covered[open_], kind="stable")][:seeds]:
            config, room = [int(seed)], capacity - int(seed)
            while room:
                config += [int(first[room])] * bool(first[room])
                room -= max(1, int(first[room]))
            times = share * counts[seed]
            used[tuple(sorted(config, reverse=True))] += times
            for length in config:
                covered[length] += times / counts[length]
    return dict(used)


def plan_sequences(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """``(copies, {length: pieces})`` configurations that hold every piece exactly once.

    Of the fractional solution, the configurations without a gap are rounded up
    while pieces remain; what is left is packed best fit first, again by whole
    configurations.
    """
    left, plan = counts.copy(), []

    def take(config: dict[int, int], most: int) -> None:
        copies = min(most, *(int(left[n]) // k for n, k in config.items()))
        if copies > 0:
            plan.append((copies, config))
            for n, k in config.items():
                left[n] -= copies * k

    fractional = solve_configurations(counts)
    for config, times in sorted(fractional.items(), reverse=True):  # long pieces first, as they fit in the fewest places
        if sum(config) == len(counts) - 1:
            take(dict(Counter(config)), int(np.ceil(times)))
    while (rest := np.flatnonzero(left)).size:
        config, room = Counter(), len(counts) - 1
        while (fit := rest[:np.searchsorted(rest, room, "right")]).size:
            length = int(fit[-1])
            config[length] = min(room // length, int(left[length]))
            room -= config[length] * length
            rest = rest[rest < length]
        take(dict(config), int(left.sum()))
    return plan


def _placement(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first piece, pieces per sequence, first sequence, offset), sorted."""
    rows, used, sequence = [], Counter(), 0
    for copies, config in plan:
        offset = 0
        for length, times in config.items():
            rows.append((length, used[length], times, sequence, offset))
            used[length] += copies * times
            offset += length * times
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Documents packed into sequences of at most ``capacity`` tokens, one row per piece.

    A document is its token ids and an end id (0).  Only longer ones are cut, into pieces
    of ``capacity`` tokens and a rest.  Returns the id column, ``piece`` (from
    0), ``start`` (ids of the document before it), ``length``, ``ids_crc32`` of
    its little-endian ids, ``sequence_id`` and ``offset`` there.

    A null or empty text is a piece of one end id.  Repeated documents are packed each.
    """
    pieces = kept(token_pieces(docs, tokenizer_path, capacity, id_col, text_col), "token_pieces")
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    parts = kept(parts.withColumn("before", before), "piece_counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    table = docs.sparkSession.sparkContext.broadcast(_placement(plan_sequences(counts)))

    @F.arrow_udf(T.StructType().add("sequence_id", "long").add("offset", "long"))
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(), numbers.to_numpy()
        rows = table.value
        wide = np.int64(1) << np.int64(44)
        row = rows[np.searchsorted(rows[:, 0] * wide + rows[:, 1], length * wide + number, "right") - 1].reshape(-1, 5)
        copy, slot = np.divmod(number - row[:, 1], row[:, 2])
        return pa.StructArray.from_arrays([pa.array(row[:, 3] + copy), pa.array(row[:, 4] + slot * length)], ["sequence_id", "offset"])

    numbered = pieces.join(parts.drop("n"), ["length", "part"])
    return (numbered.withColumn("place", place("length", F.col("nth") + F.col("before")))
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "place.*"))
