import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import plain
from faresight.llm import encoding
from faresight.llm.encoding import TextEncoder
from faresight.llm.packing import packed, patterns
from faresight.llm.storage import shared_path
from faresight.llm.token_files import read_token_files, with_checksums, write_token_files

order = lambda rows: sorted(map(tuple, rows), key=lambda r: [(x is not None, x) for x in r])
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD = ["a  b", "a\n\nb c", "x \n y", " lead", "trail ", "it's don 't", "a\x1cb \x1c c", "é ́x", "", " ", None, "a<|endoftext|> b", "\ta b\x0b c", "a b \n", "Éa, ÀÇ.\nÑo\n\nx\n y,\n", "\nfirst", "ßß ªa µ x× ÿ!", "a.\r\nb", "don't stop, it's", "12\n34 5a,b"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(name, texts, special_as_text=True):
    tokenizer = Tokenizer.from_file(path(name))
    tokenizer.encode_special_tokens = special_as_text
    return [e.ids + [2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("special_as_text", [True, False])
@pytest.mark.parametrize("name", FILES)
def test_ids_are_those_of_the_whole_text(small_docs, name, special_as_text):
    texts = ODD + [r.text for r in small_docs.select("text").collect()]
    encode = TextEncoder(path(name), 2, special_as_text)
    assert [encode(t).tolist() for t in texts] == whole(name, texts, special_as_text)


@pytest.mark.parametrize("name", FILES)
def test_ids_of_random_texts(name):
    random = np.random.default_rng(7)
    parts = np.array(["a", "B", "é", "É", "ǅ", "́", " ", " ", "\n", "\t", ".", ",", "'", "s", "1", "-", "ß", "中"])
    texts = ["".join(random.choice(parts, random.integers(1, 30))) for _ in range(3000)]
    encode = TextEncoder(path(name), 2)
    assert [encode(t).tolist() for t in texts] == whole(name, texts)


@pytest.mark.parametrize("name", FILES)
def test_words_are_encoded_once_with_and_without_marks(name):
    encode = TextEncoder(path(name), 2)
    encode("the old river")
    known = set(encode.pieces)
    text = "the river, old river. The river!?) river&&& river"
    assert [encode(text).tolist()] == whole(name, [text])
    assert not [piece for piece in set(encode.pieces) - known if "river" in piece]


def test_a_full_memory_keeps_ids_right(monkeypatch, small_docs):
    monkeypatch.setattr(encoding, "KEPT_PIECES", 50)
    texts = [r.text for r in small_docs.select("text").limit(20).collect()]
    encode = TextEncoder(path(FILES[0]), 2)
    assert [encode(t).tolist() for t in texts] == whole(FILES[0], texts)
    assert len(encode.pieces) + len(encode.pieces.older) <= 50


@pytest.mark.parametrize("table", ["small_docs", "odd_docs"])
def test_token_files_round_trip(request, spark, table):
    docs = request.getfixturevalue(table)
    target = shared_path(spark, "test")
    write_token_files(docs, target, path(FILES[0]), 2)
    rows = order((r.doc_id, r.text) for r in docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect())
    expected, start = [], 0
    for (i, _), ids in zip(rows, whole(FILES[0], [t for _, t in rows])):
        expected.append((i, start, len(ids), plain.checksum(ids)))
        start += len(ids)
    found = with_checksums(read_token_files(spark, target)).collect()
    assert {(r[0], r[2], r[3]) for r in found} == {(r[0], r[2], r[3]) for r in expected}
    ends = sorted((r.start, r.n_tokens) for r in found)
    assert [a for a, _ in ends] == [sum(n for _, n in ends[:i]) for i in range(len(ends))]
    if table == "small_docs":
        assert order(found) == order(expected)


@pytest.mark.parametrize("table, length", [("small_docs", 4096), ("odd_docs", 4096), ("small_docs", 100)])
def test_packing_places_each_id_once(request, table, length):
    docs = request.getfixturevalue(table)
    rows = packed(docs, path(FILES[1]), 2, length).collect()
    texts = [r.text for r in docs.select("text").collect()]
    assert sum(r.length for r in rows) == sum(map(len, whole(FILES[1], texts)))
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == plain.checksum(r.ids)
        by_doc.setdefault(r.doc_id, []).append((r.start, r.ids))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    if table == "small_docs":
        ids = {r.doc_id: r.text for r in docs.collect()}
        for (i, text), expected in zip(ids.items(), whole(FILES[1], list(ids.values()))):
            assert [t for _, x in sorted(by_doc[i]) for t in x] == expected
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for places in by_sequence.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= length
    # Rounding lengths up and the last sequences cost a few per cent here.
    assert len(by_sequence) <= 1.03 * sum(r.length for r in rows) / length + 2


def test_no_documents(spark, odd_docs):
    assert packed(odd_docs.limit(0), path(FILES[1]), 2).isEmpty()
    target = shared_path(spark, "test")
    write_token_files(odd_docs.limit(0), target, path(FILES[0]), 2)
    assert read_token_files(spark, target).isEmpty()


def test_patterns_meet_demand_near_the_bound():
    # 3 + 3 + 5 + 5 and 7 + 3 + 3 + 3 fill 500 and 300 sequences without a gap.
    demand = {3: 1900, 5: 1000, 7: 300}
    found = patterns(demand, 16)
    for width, n in demand.items():
        assert sum(p.get(width, 0) * times for p, times in found) == n
    assert all(sum(w * n for w, n in p.items()) <= 16 for p, _ in found)
    assert sum(n for _, n in found) <= 800 + len(demand)
