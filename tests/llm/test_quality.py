"""Sites and sections are judged by how much they differ from each other."""

import numpy as np
from pyspark.sql import functions as F

from wardstats.llm.quality import ALIKE, prior_strength, section


def _groups(spark, values, parents):
    """One row per group of made-up scores, each with its sums and those of its parent."""
    above = {p: np.concatenate([v for v, q in zip(values, parents, strict=True) if q == p]) for p in set(parents)}
    return spark.createDataFrame([(len(v), float(v.sum()), float((v ** 2).sum()), float(above[p].sum()), len(above[p]))
                                  for v, p in zip(values, parents, strict=True)],
                                 "n long, good double, squares double, parent_good double, parent_n long")


def test_prior_strength_recovers_how_groups_were_made(spark):
    """Group means vary by 0.1 around those of 20 parents, documents by 0.3 around them: a strength of 9."""
    rng = np.random.default_rng(5)
    parents = [k % 20 for k in range(2000)]
    centres = rng.normal(0.5, 0.2, 20)
    made = [rng.normal(centres[p] + rng.normal(0, 0.1), 0.3, rng.integers(1, 60)) for p in parents]
    assert abs(prior_strength(_groups(spark, made, parents)) - 9) < 1
    alike = [rng.normal(0.5, 0.3, 5) for _ in parents]
    assert prior_strength(_groups(spark, alike, [0] * len(alike))) > 200
    assert prior_strength(_groups(spark, made[:1], [0])) == ALIKE
    assert prior_strength(_groups(spark, made, parents).limit(0)) == ALIKE


def test_sections_of_addresses(spark):
    urls = {"https://example.org/News//local/page-1?x=/a#b": "news/local", "http://m.example.org:80/page": "", "https://example.org": "",
            "//example.org/a/b/": "a", "no address": "", None: None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", section(F.col("url")).alias("section")).collect()
    assert {r.url: r.section for r in rows} == urls
