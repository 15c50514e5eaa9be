"""Every operator gives each odd row its result: nulls, empty and long texts, repeats, no rows at all."""

import os

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, labels
from wardstats.llm import (
    decontamination, language, line_dedup, near_duplicates, nearest_vectors, packing, quality, sequence_model, token_counts, toxicity,
)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark(spark):
    return spark.createDataFrame([(1, "a b"), (2, None), (None, "x"), (3, "")], "item_id long, text string")


OPERATORS = {
    "lines": lambda s, d: line_dedup.drop_repeated_lines(d),
    "benchmark": lambda s, d: decontamination.benchmark_hits(d, benchmark(s)),
    "near duplicates": lambda s, d: near_duplicates.group_near_duplicates(d),
    "token counts": lambda s, d: token_counts.count_tokens(d, tokenizer("piece_bpe_32k.model")),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, labels(s, 15)),
    "language": lambda s, d: language.identify_language(d),
    "quality": lambda s, d: quality.score_quality(d, labels(s, 15)),
    "sequence model": lambda s, d: sequence_model.score_sequences(d, states=2, rounds=1),
    "packing": lambda s, d: packing.pack_documents(d, tokenizer("word_bpe_49k.json")).where("piece = 0"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_each_row_has_a_result(spark, name):
    ids = [None, *range(1, len(ODD_TEXTS) - 1), 1]
    result = OPERATORS[name](spark, documents(spark, ODD_TEXTS, ids)).select("doc_id").collect()
    assert sorted(str(r[0]) for r in result) == sorted(map(str, ids))
    assert OPERATORS[name](spark, documents(spark, ODD_TEXTS).where("false")).count() == 0


def test_vectors_without_a_direction_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [1.0]), (6, [3.0, 0.0]), (7, [1.0, 0.0]),
            (8, [1.0, 0.0]), (None, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_neighbours(vectors, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 7, 0.0), (0, 2, 8, 0.0), (0, 3, 6, 2.0)]
    assert nearest_vectors.nearest_neighbours(vectors.where("false"), F.lit(True)).count() == 0
