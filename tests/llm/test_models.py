import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import plain
from faresight.llm import language_model
from faresight.llm.language_model import STEPS, WEIGHTS, CountFilter, language_scores, pairs_of, tokens_of
from faresight.llm.quality_classifier import quality_scores
from faresight.llm.vector_search import top_inner_products
from faresight.sources.tables import read_table

order = lambda rows: sorted(map(tuple, rows), key=lambda r: [(x is None, x) for x in r])


def best(vectors, queries, k):
    """[(id, vector)] to (query, rank, id, score), by comparing all."""
    whole = {(i, tuple(math.floor(256 * x) for x in v)) for i, v in vectors if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, q in whole:
        if i in queries:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i)
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return out


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_top_k_matches_all_scores(spark, scale):
    random = np.random.default_rng(1)
    rows = [(i, [float(x) for x in scale * random.integers(-9, 9, 6) / 16]) for i in range(300)]
    rows += [(300, rows[4][1]), (301, rows[4][1]), (302, None), (303, [1.0, None] * 3), (304, [math.nan] * 6), (305, [math.inf] * 6), (None, rows[1][1]), rows[7]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5)
    assert order(found.collect()) == order(best(rows, set(range(0, 306, 50)), 5))


def test_top_k_with_few_vectors(spark):
    rows = [(0, [0.5, -1.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.25])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert order(top_inner_products(vectors, vectors, 5).collect()) == order(best(rows, {0, 1, 2}, 5))
    assert top_inner_products(vectors.limit(0), vectors.limit(0), 5).isEmpty()


def test_scores_follow_the_counts_of_the_filter(small_docs):
    """Scores equal those from the pair counts that one filter of all pairs gives."""
    texts = {r.doc_id: r.text or "" for r in small_docs.collect()}
    tokens = {i: [*plain.WORD.findall(plain.lower(t)), "\n"] for i, t in texts.items()}
    hashes = {i: pairs_of(tokens_of([t.encode()])[0]) for i, t in texts.items()}
    words = Counter(x for i, t in tokens.items() if i % 10 for x in t)
    every, place = np.unique(np.concatenate(list(hashes.values())), return_inverse=True)
    counts = np.bincount(place, weights=np.concatenate([np.full(len(h), i % 10 > 0) for i, h in hashes.items()]))
    known = CountFilter(every, counts)
    n, v = sum(words.values()), len(words)

    def score(i):
        share = [(words[x] + 0.1) / (n + 0.1 * (v + 1)) for x in tokens[i]]
        seen = [[0, *STEPS][level] for level in known.levels(hashes[i])]
        after = [min(c / max(words[a], 1), 1) for c, a in zip(seen, ["\n", *tokens[i]])]
        sums = [sum(math.log10(w * p + (1 - w) * s) for p, s in zip(after, share)) for w in WEIGHTS]
        return max(sums) + math.log10(sum(10 ** (x - max(sums)) for x in sums) / len(sums))

    found = {r.doc_id: r.score for r in language_scores(small_docs, F.col("doc_id") % 10 != 0).collect()}
    assert found == pytest.approx({i: score(i) for i in tokens})


def test_scores_do_not_depend_on_the_size_of_chunks(monkeypatch, small_docs):
    found = []
    for chunk, part in ((1 << 30, 1 << 30), (20_000, 50_000), (30_000, 10_000), (100_000, 50)):
        monkeypatch.setattr(language_model, "CHUNK_BYTES", chunk)
        monkeypatch.setattr(language_model, "RANGE_BYTES", part)
        found.append(order(language_scores(small_docs, F.col("doc_id") % 10 != 0).collect()))
    assert found[0] == found[1] == found[2] == found[3]


def test_chunks_send_no_empty_ranges():
    chunk = pa.table({"text": [b"one two one two", None], "training": [True, False], "chunk": [7, 7]})
    for ranges in (1, 3, 1_000_000):
        sent = language_model._count(ranges)(chunk)
        size = lambda name: sum(len(x) for x in sent.column(name).to_pylist()) // 8
        assert size("words") == 3 and size("pairs") == 5 and sent.num_rows <= min(ranges, 8)


def test_count_filter_errs_rarely_and_upwards():
    random = np.random.default_rng(2)
    keys = np.unique(random.integers(0, 2**64, 60_000, np.uint64))
    counts = np.where(np.arange(len(keys)) % 2, random.zipf(1.5, len(keys)).clip(max=2**31), 0)
    expected = np.searchsorted(STEPS, counts, side="right")
    found = CountFilter(keys, counts).levels(keys)
    assert (found >= expected).all() and (found != expected).mean() < 0.02
    assert len(CountFilter(keys[:0], counts[:0]).levels(keys[:0])) == 0


@pytest.mark.parametrize("table", ["small_docs", "odd_docs"])
def test_language_scores(request, table):
    docs = request.getfixturevalue(table)
    rows = language_scores(docs, F.col("doc_id") % 10 != 0).collect()
    texts = {(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()}
    tokens = lambda text: [*plain.WORD.findall(plain.lower(text or "")), "\n"]
    counts = Counter(t for r in docs.select("doc_id", "text").collect() if r.doc_id is not None and r.doc_id % 10 for t in tokens(r.text))
    n, v = sum(counts.values()), len(counts)
    expected = {(i, len(tokens(t)), sum(x in counts for x in tokens(t)), round(sum(math.log10((counts[x] + 0.1) / (n + 0.1 * (v + 1))) for x in tokens(t)), 4)) for i, t in texts}
    assert {(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows} == expected
    assert all(r.train_tokens == n and r.score <= 0 and r.score > r.base_score - 1 for r in rows)
    held = [r for r in rows if not r.training]
    if table == "small_docs":
        assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_classifier_agrees_with_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    scores = quality_scores(read_table(spark, tables, "documents")).select("doc.doc_id", "kept")
    rows = scores.join(read_table(spark, tables, "labels"), "doc_id").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.99 and np.mean(bad) < 0.4


def test_classifier_on_odd_rows(odd_docs):
    rows = quality_scores(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.kept is False for r in rows if not (r.doc.text or "").strip())
    assert quality_scores(odd_docs.limit(0)).isEmpty()
    renamed = odd_docs.withColumnRenamed("words", "my col, `x`: y")
    assert quality_scores(renamed).select("doc.*").columns == renamed.columns


@pytest.mark.parametrize("table", ["small_docs", "odd_docs", "empty"])
def test_stages_keep_the_columns_of_documents(request, spark, table):
    docs = request.getfixturevalue("odd_docs" if table == "empty" else table)
    docs = docs.limit(0) if table == "empty" else docs
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == columns
        assert docs.isEmpty() == (table == "empty"), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.isEmpty() == (table == "empty")
