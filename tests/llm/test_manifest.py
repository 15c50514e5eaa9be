"""Manifests against hash trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, sentence
from wardstats.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    values = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def proofs(digests):
    """The top of a tree, and for every leaf the runs it climbs through: siblings before and after."""
    paths, level = [[] for _ in digests], digests
    under = [[i] for i in range(len(digests))]
    while len(level) > 1:
        runs = range(0, len(level), manifest.ARITY)
        for i, leaves in enumerate(under):
            first = i // manifest.ARITY * manifest.ARITY
            for n in leaves:
                paths[n].append(("".join(level[first:i]), "".join(level[i + 1:first + manifest.ARITY])))
        under = [sum(under[r:r + manifest.ARITY], []) for r in runs]
        level = [sha("".join(level[r:r + manifest.ARITY])) for r in runs]
    return level[0], paths


@pytest.mark.parametrize("per_copy", [1 << 12, 3])
def test_every_row_is_proven_or_named(spark, monkeypatch, per_copy):
    monkeypatch.setattr(manifest, "LEAVES_PER_COPY", per_copy)
    # Source "a" has 300 documents, the others one or two, and some have none.
    sources = ["a"] * 300 + [None, "", "é", "B", "B", *map(str, range(20))]
    docs = documents(spark, [sentence(i, i % 7) for i in range(len(sources))]).drop("source", "n")
    names = spark.createDataFrame(list(enumerate(sources)), "n long, source string")
    docs = docs.join(names, docs["doc_id"] == names["n"]).drop("n")
    stored = manifest.build_manifest(docs)
    today = docs.where("doc_id <> 7").withColumn("text", F.when(F.col("doc_id").isin(5, 301), "changed").otherwise(F.col("text")))
    found = {r.id: r for r in manifest.verify_documents(stored, today).collect()}

    rows, tops, paths = {}, [], {}
    for row in docs.orderBy("doc_id").collect():
        rows.setdefault(row.source, []).append(row)
    order = sorted(rows, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        top, own = proofs([leaf(r) for r in rows[source]])
        tops.append(top)
        paths |= {r.doc_id: (r, top, path) for r, path in zip(rows[source], own, strict=True)}
    root, upper = proofs(tops)
    assert stored.root == root and found.keys() == paths.keys()
    now = {r.doc_id: leaf(r) for r in today.collect()}
    for i, (row, top, path) in paths.items():
        path = path + upper[order.index(row.source)]
        folded = now.get(i)
        for before, after in path if folded else []:
            folded = sha(before + folded + after)
        assert (found[i].leaf, found[i].subroot, found[i].siblings) == (leaf(row), top, "".join(a + b for a, b in path))
        assert (found[i].folded_root, found[i].verified) == (folded, i not in (5, 7, 301))


def test_odd_rows_have_proofs(spark):
    docs = documents(spark, ODD_TEXTS, [None, None, *range(2, len(ODD_TEXTS) - 1), 3])
    checked = manifest.verify_documents(manifest.build_manifest(docs), docs)
    assert checked.count() == len(ODD_TEXTS) and checked.where("NOT verified").count() == 0
    empty = manifest.build_manifest(docs.where("false"))
    assert empty.root == sha("") and manifest.verify_documents(empty, docs).count() == 0
    one = docs.where("doc_id = 4")
    only = manifest.verify_documents(manifest.build_manifest(one), one).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.siblings == "" and only.verified
