import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import plain
from faresight.llm import hashing
from faresight.llm.line_dedup import keep_lines, line_bitmaps
from faresight.llm.mixing import mixed_copies, mixed_documents
from faresight.llm.ngram_join import _apart, fine_sketch, near_duplicates, sketch_distance
from faresight.llm.quality_rules import common_words, quality_verdicts
from faresight.llm.sharding import shuffled_shards
from faresight.sources.tables import read_table

order = lambda rows: sorted(map(tuple, rows), key=lambda r: [(x is None, x) for x in r])


@pytest.fixture(params=["small_docs", "odd_docs", "no_docs"])
def docs(request, spark):
    if request.param == "no_docs":
        return request.getfixturevalue("odd_docs").limit(0)
    return request.getfixturevalue(request.param)


def pairs(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def test_word_hashes_tell_words_apart(monkeypatch):
    texts = ["The cat\tsat", None, "", "  the CAT", "é x " + "long" * 50 + " cat the"]
    for size in (1 << 20, 7):  # short slices cut texts at white space
        monkeypatch.setattr(hashing, "SLICE", size)
        hashes, counts = hashing.word_hashes([t and t.encode() for t in texts])
        words = [w for t in texts for w in plain.WORD.findall(plain.lower(t or ""))]
        assert counts.tolist() == [3, 0, 0, 2, 4]
        assert len({(w, h) for w, h in zip(words, hashes.tolist())}) == len(set(words)) == len(set(hashes.tolist()))


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, words, percent):
    found = near_duplicates(docs, words=words, percent=percent)
    assert order(found.collect()) == order(plain.near_duplicate_groups(pairs(docs), words, percent))


def test_near_duplicates_find_chains(spark):
    """Each text differs a little from the next, so the ends only meet through the others."""
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[i * 12 : i * 12 + 200])) for i in range(16)] + [(99, " ".join(words[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert order(near_duplicates(docs).collect()) == order(plain.near_duplicate_groups(rows, 5, 80))


def test_near_duplicates_among_long_texts(spark):
    """Long texts around powers of two in size share passages, but not all are near copies."""
    words = [f"w{i}" for i in range(9000)]
    shared = words[:300]
    rows = []
    for i, size in enumerate((500, 520, 1000, 1030, 2040, 2060, 5000)):
        text = shared + words[300 + i * 200 : i * 200 + size]
        changed = [w + "x" * (k % 60 == 7) for k, w in enumerate(text)]
        rows += [(i * 10, " ".join(text)), (i * 10 + 1, " ".join(text[:-15])), (i * 10 + 2, " ".join(changed))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    assert order(near_duplicates(docs).collect()) == order(plain.near_duplicate_groups(rows, 5, 80))


def test_fine_sketches_measure_distance(spark):
    random = np.random.default_rng(4)
    sets = [np.unique(random.integers(0, 2**64, n, np.uint64)) for n in (300, 600, 1000, 1030, 1100, 9000)]
    near = lambda a, b: max(len(a), len(b)) < 2 * min(len(a), len(b))
    pairs = [(a, b) for a in sets for b in sets if near(a, b)]
    long = lambda x: None if (fine := fine_sketch(x)) is None else fine.tolist()
    df = spark.createDataFrame([(i, long(a), long(b)) for i, (a, b) in enumerate(pairs)], "i int, a array<long>, b array<long>")
    for r in df.select("i", _apart(F.col("a"), F.col("b")).alias("apart")).collect():
        a, b = (fine_sketch(x) for x in pairs[r.i])
        assert r.apart == (None if a is None or b is None else sketch_distance(a.tobytes(), b.tobytes()))


def test_text_statistics(docs):
    found = quality_verdicts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    expected = []
    for i, text in pairs(docs):
        s = plain.text_statistics(text)
        expected.append((i, *s, s[0] < 50 or 100 * s[4] > 50 * s[0]))
    assert order(found.collect()) == order(expected)


def test_quality_rules_drop_odd_distributions(spark, small_docs):
    strange = [(-1, "QXZ! " * 3 + " ".join(f"Z{i}##Q!!" for i in range(300)), "en")]
    added = spark.createDataFrame(strange, "doc_id long, text string, lang string")
    verdicts = quality_verdicts(small_docs.select("doc_id", "text", "lang").unionByName(added))
    assert verdicts.where("doc_id = -1").first().kept is False


def test_quality_rules_against_labels(spark, data_root):
    """Rules drop nearly all bad texts that are long enough, and no good ones."""
    tables = os.path.join(data_root, "sf0.01")
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    judged = quality_verdicts(docs).where("n_words >= 100 and not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] == 1 and kept[0] < 0.2


def test_common_words_are_in_most_documents(spark):
    """One text repeats its own word; languages with few documents have no list."""
    rows = [("aa", ["and", f"x{i}", "or"] if i % 3 else ["and", f"x{i}"]) for i in range(9)] + [("aa", ["rare"] * 99), ("bb", ["and"]), (None, ["and"])]
    texts = spark.createDataFrame(rows, "language string, words array<string>")
    texts = texts.select("language", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    expected = spark.range(1).select(F.array(F.xxhash64(F.lit("and")), F.xxhash64(F.lit("or")))).first()[0]
    assert [tuple(r) for r in common_words(texts, 2, 1).collect()] == [("aa", expected)]
    assert common_words(texts.limit(0), 2, 1).count() == 0


@pytest.mark.parametrize("min_docs", [2, 10])
def test_shared_lines_are_lost(docs, min_docs):
    kept = keep_lines(docs, line_bitmaps(docs, min_docs=min_docs))
    kept = kept.select(
        "doc.doc_id",
        F.size(F.split(F.coalesce("doc.text", F.lit("")), "\n", -1)),
        "n_dropped",
        F.sha2(F.coalesce("kept_text", F.lit("")).cast("binary"), 256),
    )
    assert order(kept.collect()) == order(plain.without_shared_lines(pairs(docs), min_docs))


def test_first_shared_line_can_stay(spark):
    rows = [(i, f"own line {i}\nShared \n shared") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = [r.kept_text for r in keep_lines(docs, line_bitmaps(docs, keep_first=True)).collect()]
    assert sum(t.lower().count("shared") for t in texts) == 1
    assert all("own line" in t for t in texts)


def test_long_lines_are_lost_from_two_documents_on(spark):
    passage = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared = f"{passage('Long', 51)}\n{passage('short', 50)}\n"
    rows = [(i, shared + passage(f"own{i}x", 90), 0) for i in range(2)]
    # A near copy of the first document goes as a whole.
    rows.append((2, rows[0][1] + " end", 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, "").cache()
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == {0, 1}
    assert [sum(x in t for t in left.values()) for x in ("Long50", "short49", "x89")] == [1, 2, 2]


def test_documents_that_lose_all_words_go(spark):
    rows = [(i, "One line\nand another", 0) for i in range(12)] + [(12, " \n", 0), (13, None, 0), (14, "One line\nof my own", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_shared_lines(spark, docs, "").collect()}
    assert len(left) in (3, 4) and left[12] == " \n" and left[13] is None and "of my own" in left[14]
    assert sum((text or "").count("One line") for text in left.values()) == 1


def test_mix_keeps_targets_and_limits(docs):
    rows = mixed_copies(docs).collect()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    targets = plain.source_targets(sizes, (5, 2, 1), 3)
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert all(r.target == pytest.approx(targets[source]) and 0 <= r.copies <= 3 for r in own)
        largest = max(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - targets[source]) <= 2 * largest
    assert order(rows) == order(mixed_copies(docs.repartition(5)).collect())
    taken = mixed_documents(docs)
    assert taken.columns == docs.columns
    assert taken.count() == sum(r.copies for r in rows)


def test_mix_takes_repeated_rows_as_often_as_wanted(spark):
    rows = [(1, "one two three", "a")] * 40 + [(1, "one two three", "b")] * 30 + [(i, "four five", "c") for i in range(2, 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    wanted = {r.source: r.n for r in mixed_copies(docs).groupBy("source").agg(F.sum("copies").alias("n")).collect()}
    assert 40 < wanted["a"] < 120 and wanted["a"] % 40 and 0 < wanted["b"] % 30
    assert {r.source: r["count"] for r in mixed_documents(docs).groupBy("source").count().collect()} == wanted


@pytest.mark.parametrize("bucket_bytes", [10_000, 1 << 24])
def test_shards_hold_every_row_once(docs, bucket_bytes):
    found = shuffled_shards(docs, 24, bucket_bytes=bucket_bytes)
    rows = found.select("doc.*", "shard", "slot").collect()
    assert order((r.doc_id, r.text) for r in rows) == order(pairs(docs))
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(24)]
    assert all(x == list(range(len(x))) for x in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    again = shuffled_shards(docs.repartition(5), 24, bucket_bytes=bucket_bytes)
    assert order((r.doc_id, r.shard, r.slot) for r in rows) == order(again.select("doc.doc_id", "shard", "slot").collect())
