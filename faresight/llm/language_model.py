"""Language-model scores from the counts of words and word pairs.

A word's probability mixes its share after the word before with its share in
the corpus. Several mixtures score each text, and their mean counts, so a text
of familiar phrases gains from the pairs and any other text loses next to
nothing.

Words are counted exactly. The counts of pairs are kept in log-frequency Bloom
filters: a pair is entered once for each step of a scale that its count
reaches, and looked up step by step until it is missed. The filters grow with
the number of different pairs and are far too large to send to every task, so
they are split by the hash of the pair, and each part is asked where it is made.

Texts are dealt into chunks that fit in memory. Each chunk sends its different
words and pairs with their counts, packed into arrays, to the task of their
range of hashes, and gets back the totals of its words and one byte for each
pair. No task holds the counts of the whole corpus, so they can grow with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from faresight.llm.hashing import mixed, word_hashes
from faresight.llm.storage import stored

# Text whose words one task looks at, and text for each range of hashes.
CHUNK_BYTES = 12 << 20
RANGE_BYTES = 24 << 20
# Counts that pairs are rounded down to, two to each doubling.
STEPS = np.array([1] + [x << i for i in range(30) for x in (2, 3)], np.int64)
# The filter is built in blocks by the first bits of a pair's hash. They are the
# same however the texts are dealt, and so are all scores.
BLOCK_BITS = 20
BITS_PER_ENTRY = 10
PROBES = 6
# Weights of the pairs in the mixtures.
WEIGHTS = (0.0, 0.05, 0.2, 0.5, 0.8, 0.95)
END = np.uint64(0x5EED)


def tokens_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by an end, and their numbers."""
    hashes, counts = word_hashes(texts)
    return np.insert(hashes, np.cumsum(counts), END), counts + 1


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before; the first follows an end."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    return mixed(mixed(before) + tokens)


class CountFilter:
    """A Bloom filter of the rounded logarithms of counts, for sorted keys."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.first = int(keys[0] >> np.uint64(64 - BLOCK_BITS)) if len(keys) else 0
        levels = np.searchsorted(STEPS, counts, side="right")
        sizes = np.bincount(self._blocks(keys), weights=levels, minlength=1).astype(np.int64) * BITS_PER_ENTRY + 64
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.bits = np.zeros(int(sizes.sum()), bool)
        for step in range(1, int(levels.max(initial=0)) + 1):
            keys = keys[levels >= step]
            levels = levels[levels >= step]
            for places in self._places(keys, step):
                self.bits[places] = True

    def _blocks(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - BLOCK_BITS)).astype(np.int64) - self.first

    def _places(self, keys: np.ndarray, step: int):
        blocks = self._blocks(keys)
        starts, sizes = self.starts[blocks], self.sizes[blocks]
        hashes = mixed(keys + np.uint64(step))
        at, stride = (hashes >> np.uint64(33)).astype(np.int64), (hashes & np.uint64(0x7FFFFFFF)).astype(np.int64) | 1
        for i in range(PROBES):
            yield starts + (at + i * stride) % sizes

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The step that each key's count reaches, 0 for a key without a count.
        One in a hundred is a step too high."""
        out, alive = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        for step in range(1, len(STEPS) + 1):
            found = np.ones(len(alive), bool)
            for places in self._places(keys[alive], step):
                found &= self.bits[places]
            alive = alive[found]
            if not len(alive):
                break
            out[alive] = step
        return out


def _homes(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The range, of equal ranges of the hashes, that each key is in."""
    edges = (np.arange(1, ranges, dtype=np.uint64) << np.uint64(BLOCK_BITS)) // np.uint64(ranges)
    return np.searchsorted(edges << np.uint64(64 - BLOCK_BITS), keys, side="right")


COUNTED = "chunk long, range long, words binary, word_counts binary, pairs binary, pair_counts binary"
MERGED = "chunk long, range long, words binary, totals binary, pair_levels binary, tokens long, distinct long"


def _count(ranges: int):
    def count(table: pa.Table) -> pa.Table:
        tokens, sizes = tokens_of(table.column("text").to_pylist())
        training = np.repeat(table.column("training").to_numpy(zero_copy_only=False), sizes)
        words, place = np.unique(tokens, return_inverse=True)
        found = np.bincount(place, weights=training, minlength=len(words))
        pairs, place = np.unique(pairs_of(tokens), return_inverse=True)
        times = np.bincount(place, weights=training, minlength=len(pairs))
        # Ranges without a key of this chunk get no row, so there are never more rows than keys.
        of_words, of_pairs = _homes(words, ranges), _homes(pairs, ranges)
        used = np.union1d(of_words, of_pairs)
        cut = lambda values, homes: [part.tobytes() for part in np.split(values, np.searchsorted(homes, used[1:]))]
        counts = cut(found.astype(np.uint32), of_words), cut(times.astype(np.uint32), of_pairs)
        columns = [cut(words, of_words), counts[0], cut(pairs, of_pairs), counts[1]]
        chunk = table.column("chunk")[0].as_py()
        schema = pa.schema([("chunk", pa.int64()), ("range", pa.int64()), *[(n, pa.binary()) for n in ("words", "word_counts", "pairs", "pair_counts")]])
        return pa.table([[chunk] * len(used), used, *columns], schema=schema)

    return count


def _totals(keys: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys, their totals, and the place of each listed key among them."""
    every, place = np.unique(np.frombuffer(b"".join(keys), np.uint64), return_inverse=True)
    totals = np.bincount(place, weights=np.frombuffer(b"".join(counts), np.uint32), minlength=len(every))
    return every, totals.astype(np.int64), place


def _dealt(values: np.ndarray, keys: list[bytes]) -> list[bytes]:
    """Values of all listed keys, cut into those of each list."""
    return [own.tobytes() for own in np.split(values, np.cumsum([len(own) // 8 for own in keys])[:-1])]


def _merge(table: pa.Table) -> pa.Table:
    words, pairs = table.column("words").to_pylist(), table.column("pairs").to_pylist()
    _, totals, place = _totals(words, table.column("word_counts").to_pylist())
    of_words = _dealt(totals[place], words)
    every, counts, place = _totals(pairs, table.column("pair_counts").to_pylist())
    of_pairs = _dealt(CountFilter(every, counts).levels(every)[place], pairs)
    first = lambda x: pa.array([x, *[None] * (table.num_rows - 1)], pa.int64())
    columns = [table.column("chunk"), table.column("range"), table.column("words"), pa.array(of_words), pa.array(of_pairs)]
    names = ["chunk", "range", "words", "totals", "pair_levels", "tokens", "distinct"]
    return pa.table([*columns, first(int(totals.sum())), first(int((totals > 0).sum()))], names=names)


def language_scores(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the ``training`` rows.

    Tokens are the words of a text, A to Z in lower case, and one end; a null
    text has only the end. The result has the id, ``training``, ``n_tokens``,
    ``n_known`` (tokens that occur in training texts), ``train_tokens`` (all of
    those texts), ``base_score`` (from the words' own counts, plus 0.1 each)
    and ``score`` (with the pairs). A null ``training`` counts as false.
    """
    total = docs.agg(F.sum(F.octet_length(text_column).cast("long"))).first()[0] or 0
    chunks, ranges = max(1, -(-total // CHUNK_BYTES)), max(1, -(-total // RANGE_BYTES))
    texts = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).cast("binary").alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.pmod(F.xxhash64(id_column, text_column), F.lit(chunks)).cast("long").alias("chunk"),
    )
    counted = texts.groupBy("chunk").applyInArrow(_count(ranges), COUNTED)
    merged = stored(counted.groupBy("range").applyInArrow(_merge, MERGED), "word-counts")
    n, distinct = (x or 0 for x in merged.agg(F.sum("tokens"), F.sum("distinct")).first())

    def judge(table: pa.Table, own: pa.Table) -> pa.Table:
        tokens, sizes = tokens_of(table.column("text").to_pylist())
        own = own.sort_by("range")
        words = np.frombuffer(b"".join(own.column("words").to_pylist()), np.uint64)
        totals = np.frombuffer(b"".join(own.column("totals").to_pylist()), np.int64)
        count = totals[np.searchsorted(words, tokens)]
        share = (count + 0.1) / (n + 0.1 * (distinct + 1))
        # The levels of the chunk's pairs are in order of the pairs' hashes.
        _, place = np.unique(pairs_of(tokens), return_inverse=True)
        levels = np.frombuffer(b"".join(own.column("pair_levels").to_pylist()), np.uint8)
        seen = np.concatenate([[0], STEPS])[levels][place]
        before = np.concatenate([[totals[np.searchsorted(words, END)]], count[:-1]])
        after = np.minimum(seen / np.maximum(before, 1), 1)
        starts = np.cumsum(sizes) - sizes
        total = lambda x: np.add.reduceat(x, starts)
        mixtures = np.stack([total(np.log10(w * after + (1 - w) * share)) for w in WEIGHTS])
        best = mixtures.max(axis=0)
        scores = best + np.log10((10 ** (mixtures - best)).mean(axis=0))
        columns = [sizes, total((count > 0).astype(np.int64)), np.full(len(sizes), n, np.int64), total(np.log10(share)), scores]
        names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table([table.column("id"), table.column("training"), *map(pa.array, columns)], names=["id", "training", *names])

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    own = merged.select("chunk", "range", "words", "totals", "pair_levels")
    return texts.groupBy("chunk").cogroup(own.groupBy("chunk")).applyInArrow(judge, schema).withColumnRenamed("id", id_column)
