"""Results against plain versions of the same rules, the tokenizer libraries, or held-out labels."""

import itertools
import math
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents, sentence
from wardstats.llm import (
    decontamination, jobs, line_dedup, near_duplicates, nearest_vectors, packing, sequence_model, token_counts,
)
from wardstats.llm.texts import words
from wardstats.session import shared_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_lines_stay_with_their_first_document(spark):
    texts = ["one shared line\nshort\nown line of 3", "  ONE shared line \nshort", "one shared line\none shared line\n", "short"]
    rows = line_dedup.drop_repeated_lines(documents(spark, texts, [5, 9, 3, 4])).select("doc_id", "kept_lines.*").collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == {
        5: ("short\nown line of 3", 3, 1), 9: ("short", 2, 1), 3: (texts[2], 3, 0), 4: ("short", 1, 0)}


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    index = line_dedup.PerfectHash.build(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))


def test_benchmark_windows_like_a_plain_search(spark):
    items = [sentence(3, 20), "Falcon, ribbon", sentence(3, 14), "..."]
    texts = [f"before {sentence(3, 16)} after", sentence(3, 12), f"the FALCON ribbon {sentence(9, 30)}", None, sentence(3, 20) * 2]
    found = decontamination.benchmark_hits(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    for row in found.collect():
        own, hit, held = words((texts[row.doc_id] or "").encode()), set(), set()
        for item, text in enumerate(items):
            w = words(text.encode())
            for i, j in itertools.product(range(max(1, len(w) - 12) if w else 0), range(len(own))):
                if own[j:j + min(13, len(w))] == w[i:i + 13]:
                    hit.update(range(j, j + min(13, len(w))))
                    held.add(str(item))
        assert (row.n_words, row.n_hit, row.item_ids) == (len(own), len(hit), sorted(held))


def test_signatures_estimate_weighted_similarity():
    rng, gaps = np.random.default_rng(2), []
    for _ in range(150):
        shingles = rng.integers(1, 2**63, 50).astype(np.uint64)
        a, b = rng.integers(0, 7, (2, 50))
        b = np.where(rng.random(50) < 0.6, a, b)
        agree = near_duplicates.signature(shingles[a > 0], a[a > 0]) == near_duplicates.signature(shingles[b > 0], b[b > 0])
        gaps.append(agree.mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(gaps)) < 0.015


def test_near_duplicates_like_all_pairs(spark):
    base = [sentence(k, 120).split() for k in range(6)]
    texts = [" ".join(b[:cut] + [f"new{cut}"] + b[cut:]) for b in base for cut in (3, 40, 60, 61, 90)] + ["", None, "few words", "Few words!"]
    bags = [Counter(zip(*(w[i:] for i in range(min(5, len(w)))), strict=False)) if (w := words((t or "").encode())) else Counter() for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            union = sum((bags[i] | bags[j]).values())
            if not union or sum((bags[i] & bags[j]).values()) >= 0.8 * union:
                group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.group_near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(group))


def test_tokens_as_the_libraries_give_them(spark):
    docs, model, definition = documents(spark, ODD_TEXTS), f"{TOKENIZERS}/piece_bpe_32k.model", f"{TOKENIZERS}/word_bpe_49k.json"
    pieces, chunks = sentencepiece.SentencePieceProcessor(model_file=model), Tokenizer.from_file(definition)
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, model).collect()}
    assert counted == {i: len(pieces.encode(t or "")) for i, t in enumerate(ODD_TEXTS)}
    placed = packing.pack_documents(docs, definition, capacity=512).collect()
    lengths = Counter()
    for r in placed:
        lengths[r.doc_id] += r.length
    assert lengths == {i: len(chunks.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(ODD_TEXTS)}
    for _, rows in itertools.groupby(sorted(placed, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in rows:
            assert r.offset == end
            end += r.length
        assert end <= 512


def test_words_get_the_ids_of_whole_texts():
    """Words made up to meet every way of cutting, spelling and normalising them."""
    definition = Path(f"{TOKENIZERS}/word_bpe_49k.json").read_text(encoding="utf-8")
    ids, whole = packing.WordIds(definition), Tokenizer.from_str(definition)
    assert ids.cuts_alike
    signs = ["it's", "''t", "'LL", "a,", "x1²½٣", "é", "e\u0301", "É", "ß", "ΣΑΣ", "中文", "ﬁ", "😀", "—,", "\x00", "\x1c", "\x7f", "\u00a0", "<|ENDOFTEXT|>", "<|endoftext|>"]
    for text in [*ODD_TEXTS, *(a + gap + b for a in signs for b in signs for gap in ("", " "))]:
        assert np.frombuffer(ids.ids((text or "").encode()), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize(("lengths", "excess"), [("documents", 0.002), ("uniform", 0.05)])
def test_plan_holds_everything_near_the_volume_bound(lengths, excess):
    rng, capacity = np.random.default_rng(3), 2048 if lengths == "documents" else 256
    sizes = np.exp(rng.normal(6.3, 1.1, 20_000)) + 1 if lengths == "documents" else rng.integers(1, 257, 20_000)
    counts = np.bincount(np.minimum(sizes.astype(int), capacity), minlength=capacity + 1)
    plan, used = packing.plan_sequences(counts), np.zeros(capacity + 1, np.int64)
    for copies, config in plan:
        assert sum(n * k for n, k in config.items()) <= capacity
        for n, k in config.items():
            used[n] += copies * k
    assert (used == counts).all()
    assert sum(copies for copies, _ in plan) <= (1 + excess) * (counts * np.arange(capacity + 1)).sum() / capacity + 1


def test_forward_recursion_and_counts_sum_over_all_paths(monkeypatch):
    rng = np.random.default_rng(4)
    share = lambda x, axis: x / x.sum(axis, keepdims=True)
    model = sequence_model.HiddenMarkov(share(rng.random(3), 0), share(rng.random((3, 3)), 1), share(rng.random((5, 3)), 0))
    texts = [np.array(t, np.uint16) for t in ([1], [4, 0, 2, 2, 1], [3, 3])]
    expected = [np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))]
    for text, got in zip(texts, model.log10_likelihood(texts), strict=True):
        total, counts = 0.0, [np.zeros_like(x) for x in expected]
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.start[path[0]]
            for t, state in enumerate(path):
                p *= (model.moves[path[t - 1], state] if t else 1) * model.emits[text[t], state]
            total += p
            counts[0][path[0]] += p
            for t, state in enumerate(path):
                counts[2][text[t], state] += p
                if t:
                    counts[1][path[t - 1], state] += p
        assert math.isclose(got, math.log10(total))
        expected = [x + y / total for x, y in zip(expected, counts, strict=True)]
    for cells in (1 << 20, 4):
        monkeypatch.setattr(sequence_model, "CELLS", cells)
        for mine, plain in zip(model.expected_counts(texts), expected, strict=True):
            assert np.allclose(mine, plain)


def test_base_score_like_plain_counting(spark):
    texts = ["the Harbour, the", None, "harbour lantern", "the sea", "sea sea lantern", "unseen words here"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in sequence_model.score_sequences(docs, states=2, rounds=1).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"] for i, t in enumerate(texts)}
    counts = Counter(t for i, found in tokens.items() if not rows[i].held_out for t in found)
    total, kinds = sum(counts.values()), len(counts)
    for i, found in tokens.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(found), sum(counts[t] > 0 for t in found), total)
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in found), rel_tol=1e-9)


def test_every_word_has_its_own_emissions(spark, monkeypatch):
    docs = documents(spark, [sentence(k, 30 + k) for k in range(40)] + ["never seen before"])
    monkeypatch.setattr(sequence_model, "TILTED", 6, raising=False)
    scores = lambda states: {r.doc_id: (r.score, r.base_score) for r in sequence_model.score_sequences(docs, states=states, rounds=3).collect()}
    broadcast = scores(3)
    monkeypatch.setattr(sequence_model, "LOOKED_UP", 6)
    assert scores(3) == {i: pytest.approx(s, rel=1e-4) for i, s in broadcast.items()}
    assert all(math.isclose(*s, rel_tol=1e-5) for s in scores(1).values())


def test_disk_use_does_not_grow_with_rounds(spark):
    folder = Path(shared_dir(spark).removeprefix("file:")) / "wardstats/expected_counts"
    before = set(folder.glob("*"))
    sequence_model.score_sequences(documents(spark, [sentence(k, 20) for k in range(10)]), states=2, rounds=5)
    assert len(set(folder.glob("*")) - before) <= 2


def test_neighbours_like_a_full_search(spark, sf001):
    rows = jobs.table(spark, sf001, "embeddings").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found = nearest_vectors.nearest_neighbours(jobs.table(spark, sf001, "embeddings"), F.col("vec_id") % 100 == 0).collect()
    exact = set()
    for q in ids[ids % 100 == 0]:
        distance = np.sqrt(((vectors - vectors[ids == q]) ** 2).sum(1))
        exact |= {(int(q), int(ids[i])) for i in [i for i in np.lexsort((ids, distance)) if ids[i] != q][:10]}
    assert len({(r.query_id, r.vec_id) for r in found} & exact) >= 0.9 * len(exact)


def test_models_on_held_out_documents(spark, sf001):
    location = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs, marks = jobs.table(spark, location, "documents"), jobs.table(spark, location, "labels")
    lang = jobs.document_languages(spark, location).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL")
    assert lang.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    good = jobs.document_quality(spark, location).join(marks, "doc_id").where(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0)
    assert good.agg(F.avg((F.col("good").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.97
    toxic = jobs.document_toxicity(spark, location).join(marks, "doc_id").where("held_out")
    rates = {r[0]: r[1] for r in toxic.groupBy("toxic").agg(F.avg("predicted")).collect()}
    assert rates[0] < 0.03 and rates[1] > 0.85
    other = toxic.join(docs.select("doc_id", "lang"), "doc_id").where("toxic = 1 AND lang <> 'en'")
    assert other.agg(F.avg("predicted")).first()[0] > 0.75
