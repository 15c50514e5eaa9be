"""Document quality from a text classifier and the record of the site it comes from.

A classifier of text features gives each document its evidence.  Averaged over
all documents of a site, and of each section of a site, the evidence gives the
share of good documents to expect there: large sites speak for themselves, small
ones are drawn towards the level above.  Both are combined by Bayes' rule.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats.llm.texts import kept, labelled_sample, logistic_fit, raw, words

FEATURES = 8
ALIKE = 1e9  # prior strength where groups do not differ
_SIGNS = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-()?")
_DIGITS = b"0123456789"
_CAPITALS, _SMALL = bytes(range(65, 91)), bytes(range(97, 123))


def features(text: bytes | None) -> list[float]:
    """Shares that tell prose from junk: repeated words and lines, capitals, signs, digits and length."""
    text = text or b""
    found = words(text)
    n, size = len(found), len(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    signs = size - len(text.translate(None, _SIGNS))
    digits = size - len(text.translate(None, _DIGITS))
    upper, lower = (size - len(text.translate(None, letters)) for letters in (_CAPITALS, _SMALL))
    distinct = len(set(found))
    pairs = len(set(zip(found, found[1:], strict=False)))
    return [
        1 - pairs / max(1, n - 1) if n > 1 else 0.0,
        math.log1p(n) - math.log1p(distinct),
        1 - len(set(lines)) / len(lines) if lines else 0.0,
        upper / max(1, upper + lower),
        math.log1p(100 * signs / max(1, size)),
        math.log1p(100 * digits / max(1, size)),
        math.log1p(n) / 5,
        abs(sum(map(len, found)) / max(1, n) - 5) / 5,
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def _shrunk(total: str, n: str, prior: Column, strength: float) -> Column:
    """Posterior mean share of good documents under a prior worth ``strength`` documents."""
    return (F.col(total) + strength * prior) / (F.col(n) + strength)


def prior_strength(groups: DataFrame) -> float:
    """How many documents of its own outweigh what a group's parent says, from how much groups differ.

    ``groups`` has the count ``n``, sum ``good`` and sum of squares ``squares`` of each group, and ``parent_good``
    and ``parent_n`` of what it belongs to.  The strength is the variance within groups over that between groups
    of one parent, both free of bias.  Groups that differ no more than chance allows are all drawn to their parent."""
    own, above = F.col("good") / F.col("n"), F.col("parent_good") / F.col("parent_n")
    row = groups.agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") / F.col("parent_n")).alias("parents"),
        F.sum(F.greatest(F.col("squares") - F.col("good") * own, F.lit(0.0))).alias("within"),
        F.sum(F.col("n") * (own - above) ** 2).alias("between"),
        F.sum(F.col("n") * F.col("n") / F.col("parent_n")).alias("overlap")).first()
    if not row.n or row.n <= row.groups or row.n - row.overlap < 0.5:
        return ALIKE  # nothing to compare
    within = row.within / (row.n - row.groups)
    between = (row.between - (row.groups - row.parents) * within) / (row.n - row.overlap)
    return min(ALIKE, within / between) if between > 0 else ALIKE


def section(url: Column) -> Column:
    """The folders that lead to a page, in lower case: ``news/local`` for ``https://example.org/News//local/page-1?x#y``."""
    path = F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.\-]*:)?//[^/?#]*/+([^?#]*)", 1)
    folders = F.filter(F.split(path, "/"), lambda part: part != "")
    return F.array_join(F.slice(folders, 1, F.greatest(F.size(folders) - 1, F.lit(0))), "/")


def score_quality(docs: DataFrame, labels: DataFrame, urls: DataFrame | None = None, text_col: str = "text", id_col: str = "doc_id",
                  site_col: str = "source", url_col: str = "url", label_col: str = "quality", per_class: int = 5000,
                  held_out_fold: int = 0) -> DataFrame:
    """``(id, evidence, expected, score, good)`` for every row of ``docs``.

    ``evidence`` is the probability of good quality from the text alone,
    ``expected`` the share of good documents in its section of its site, and
    ``score`` their combination; documents are ``good`` from 0.5.

    The classifier is learnt from about ``per_class`` labelled documents of
    each class outside ``held_out_fold``; sites and sections are judged over all
    documents.  How far a small section is drawn to its site, and a small site to
    the whole corpus, follows from how much sections and sites differ in the data.

    ``urls`` says where documents were found, by id; the folders of an address
    are the section.  Documents without an address share a section of their site,
    and null is a site of its own.  Null and empty texts are judged as texts
    without words.  If either class has no example, every document is good with
    an evidence of 0.5.
    """
    sample = labelled_sample(labels, id_col, label_col, per_class, held_out_fold)
    rows = docs.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"), text_features(raw(text_col)).alias("x"))
    if urls is None:
        rows = rows.withColumn("section", F.lit(None).cast("string"))
    else:
        found = urls.groupBy(F.col(id_col).alias("id")).agg(F.min(url_col).alias("url"))
        rows = rows.join(found, "id", "left").withColumn("section", section(F.col("url"))).drop("url")
    rows = kept(rows, "text_features")
    known = rows.join(F.broadcast(sample), "id").select("x", "label").toArrow()
    marks = known["label"].to_numpy()
    weights = np.zeros(FEATURES + 1)
    if len(set(marks.tolist())) == 2:
        weights = logistic_fit(np.array(known["x"].to_pylist()), marks, 0.1)
    total = F.lit(float(weights[-1]))
    for k, w in enumerate(weights[:-1]):
        total = total + F.col("x")[k] * float(w)
    evidence = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), 1 / (1 + F.exp(-total))))
    judged = rows.select("id", "site", "section", evidence.alias("evidence"))

    sections = kept(judged.groupBy("site", "section").agg(F.sum("evidence").alias("good"), F.sum(F.col("evidence") ** 2).alias("squares"),
                                                          F.count(F.lit(1)).alias("n")), "section_quality")
    sites = sections.groupBy("site").agg(*(F.sum(c).alias(c) for c in ("good", "squares", "n")))
    overall = sections.agg(F.sum("good"), F.sum("n")).first()
    good, n = overall[0] or 0.5, overall[1] or 1
    everywhere = min(max(good / n, 1e-3), 1 - 1e-3)
    site_strength = prior_strength(sites.withColumns({"parent_good": F.lit(good), "parent_n": F.lit(n)}))
    parents = sites.select(F.col("site").alias("of"), F.col("good").alias("parent_good"), F.col("n").alias("parent_n"),
                           _shrunk("good", "n", F.lit(everywhere), site_strength).alias("site_share"))
    within_sites = sections.join(parents, F.col("site").eqNullSafe(F.col("of")))
    expected = within_sites.select(F.col("site").alias("at"), F.col("section").alias("part"),
                                   _shrunk("good", "n", F.col("site_share"), prior_strength(within_sites)).alias("expected"))
    combined = _logit(F.col("evidence")) + _logit(F.col("expected")) - F.lit(math.log(everywhere / (1 - everywhere)))
    return (judged.join(expected, F.col("site").eqNullSafe(F.col("at")) & F.col("section").eqNullSafe(F.col("part")))
            .select(F.col("id").alias(id_col), "evidence", "expected", (1 / (1 + F.exp(-combined))).alias("score"))
            .withColumn("good", F.col("score") >= 0.5))
