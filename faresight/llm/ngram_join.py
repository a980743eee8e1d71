"""Near-duplicate documents: an exact Jaccard join on word shingles.

Every document is the set of its distinct shingles (runs of ``words`` words;
a shorter text is one shingle). Two documents link when at least
``percent`` % of their joint shingles are common. The join uses parity
sketches:

1. A sketch is a long row of bits, one flipped by each shingle, kept as one
   XOR word for each segment of the row. Two sets that differ in d shingles
   have sketches that differ in d segments at most.
2. A link allows only a small d, which follows from the size of a set. By the
   pigeonhole principle, linked sets then agree in one of any d + 1 segments
   that both choose by the same order. Each set publishes its first d + 1
   segments. Sets are compared within bands of sizes, as the number of
   segments depends on the size. Segments that hold nothing but very common
   shingles, such as a licence line, come last in that order, so they don't
   bring unrelated documents together.
3. Sets that share a published segment are candidates. Candidates whose short
   bit sketches are further apart than a link allows are dropped; the rest
   are verified on the shingles themselves.

Copies with the same set are one node throughout, so a large group of exact
copies costs no more than one document. A group of near copies is first
compared with single members (hubs), and only what stays apart is compared
pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from faresight.llm.components import connected_components
from faresight.llm.hashing import mixed, text_groups, windows, word_hashes
from faresight.llm.storage import stored, temporary

# Shingles in the broadcast list of common ones: 8 bytes each.
COMMON_SHINGLES = 1 << 17
# Bits of the sketch that is compared first while sets are paired. Sets of more
# shingles need more bits to tell them apart, half as many as shingles.
SHORT_BITS = 256
MOST_FINE_BITS = 4096
# Sets compared with a hub before the remaining pairs are compared.
HUB_ROUNDS = 2
# Published segments are shuffled in so many parts, one after the other. Most of
# them have one set only and are dropped, so the disk never holds them all.
TOKEN_PARTS = 2


def shingle_sets(texts: list[bytes | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    hashes, counts = word_hashes(texts)
    for part in np.split(hashes, np.cumsum(counts)[:-1]) if len(counts) else ():
        yield np.unique(windows(part, words))


def most_different(size: int, percent: int) -> int:
    """Most shingles in which a linked set can differ from one of ``size``."""
    return size * (100 - percent) // percent


def bands(size: int, percent: int) -> list[int]:
    """Bands in which a set is compared: its own, whose sizes have the same
    number of binary digits, and the next if linked sets can lie there."""
    own = size.bit_length()
    return [own, own + 1] if size * 100 // percent >= 1 << own else [own]


def segments(shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the segments that hold shingles, and a hash of each segment.

    The top bits of a shingle choose its segment, so the sorted shingles are
    already in order. A full band has about three shingles a segment.
    """
    count = np.uint64(max(16, (1 << band) // 3))
    where = ((shingles >> np.uint64(32)) * count) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(where, prepend=np.uint64(2**63)))
    parity = np.bitwise_xor.reduceat(shingles, starts)
    return starts, mixed(parity ^ mixed(where[starts] * np.uint64(64) + np.uint64(band)))


def published(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Hashes of the segments by which a set looks for linked sets."""
    out = []
    rare = ~np.isin(shingles, common, assume_unique=True) if len(common) else np.ones(len(shingles), bool)
    for band in bands(len(shingles), percent):
        starts, tokens = segments(shingles, band)
        need = most_different(len(shingles), percent) + 1
        order = np.lexsort((tokens, ~np.logical_or.reduceat(rare, starts)))
        out.append(tokens[order[:need]])
        if need > len(tokens):  # empty segments agree too
            out.append(mixed(np.array([band], np.uint64)))
    return np.unique(np.concatenate(out))


def bit_sketch(shingles: np.ndarray, bits: int | None = None) -> bytes:
    """Parity of the shingles that fall on each bit; n to 2n bits for n shingles."""
    bits = bits or 1 << max(6, len(shingles).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def sketch_distance(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ, the longer one folded to the shorter.

    Folding XORs the halves, which gives the sketch of fewer bits.
    """
    if len(a) < len(b):
        a, b = b, a
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    return int(np.bitwise_count(np.bitwise_xor.reduce(x.reshape(-1, len(y)), axis=0) ^ y).sum())


def fine_sketch(shingles: np.ndarray) -> np.ndarray | None:
    """The sketch of a set that is too large for the short one."""
    bits = min(MOST_FINE_BITS, 1 << len(shingles).bit_length() - 1)
    return np.frombuffer(bit_sketch(shingles, bits), np.int64) if bits > SHORT_BITS else None


def _apart(a: Column, b: Column) -> Column:
    """Bits in which two fine sketches differ; null if a set has none. The
    longer one is folded: sets of similar size differ by a factor of two at most."""
    n = F.least(F.size(a), F.size(b))
    fold = lambda x: F.when(F.size(x) == n, x).otherwise(F.transform(F.slice(x, F.lit(1), n), lambda y, i: y.bitwiseXOR(x[i + n])))
    bits = F.zip_with(fold(a), fold(b), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, x: total + x)


def _common(docs: DataFrame, words: int) -> np.ndarray:
    """The shingles found in most documents, from lists that each task makes
    of what repeats among its own documents. Only an order depends on them."""

    def repeated(batches):
        for batch in batches:
            for _, texts in text_groups(batch, "text"):
                sets = list(shingle_sets(texts, words))
                shingles, count = np.unique(np.concatenate(sets), return_counts=True)
                often = count >= max(5, len(texts) // 100)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[often].view(np.int64)), pa.array(count[often])], ["shingle", "found"]
                )

    found = docs.select("text").mapInArrow(repeated, "shingle long, found long")
    top = found.groupBy("shingle").agg(F.sum("found").alias("found"))
    top = top.orderBy(F.desc("found"), "shingle").limit(COMMON_SHINGLES)
    return np.sort(top.select("shingle").toArrow()["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each document the size and id of its set; for the first document
    of a set in its task, also the published segments and the bit sketch."""
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(_common(docs, words))

    def sign(batches):
        seen: set[int] = set()
        for batch in batches:
            for rows, texts in text_groups(batch, "text"):
                out = []
                for shingles in shingle_sets(texts, words):
                    if not len(shingles):
                        out.append((0, None, None, None, None, None))
                        continue
                    set_id = int(mixed(np.array([mixed(shingles).sum() ^ np.uint64(len(shingles))])).view(np.int64)[0])
                    new = set_id not in seen
                    seen.add(set_id)
                    out.append(
                        (len(shingles), set_id, *(
                            (
                                published(shingles, percent, common.value).view(np.int64),
                                bit_sketch(shingles),
                                np.frombuffer(bit_sketch(shingles, SHORT_BITS), np.int64),
                                fine_sketch(shingles),
                            ) if new else (None, None, None, None)
                        ))
                    )
                sizes, ids, tokens, sketches, short, fine = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("row"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                     pa.array(tokens, pa.list_(pa.int64())), pa.array(sketches, pa.binary()), pa.array(short, pa.list_(pa.int64())),
                     pa.array(fine, pa.list_(pa.int64()))],
                    ["id", "row", "size", "set_id", "tokens", "sketch", "short", "fine"],
                )

    id_type = docs.schema["id"].dataType.simpleString()
    sketched = "tokens array<long>, sketch binary, short array<long>, fine array<long>"
    return docs.mapInArrow(sign, f"id {id_type}, row long, size long, set_id long, {sketched}")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct pairs (a, b) that are links."""
    both = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    shared = both.select("a", "b", (F.size("x") + F.size("y")).alias("total"), F.size(F.array_intersect("x", "y")).alias("shared"))
    return shared.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b")


def _groups(docs: DataFrame, id_column: str, text_column: str, words: int, percent: int) -> DataFrame:
    """``id``, ``row`` (a hash of id and text), ``size`` of the set and ``root``,
    which is equal for all documents of a group and null without shingles."""
    # Ids can be null or repeated, so a hash of id and text names a row.
    source = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(id_column, text_column).alias("row"),
        F.col(text_column).cast("binary").alias("text"),
    )
    with ExitStack() as tables:
        grouped = _grouped(source, words, percent, lambda df, name: tables.enter_context(temporary(df, name)))
        return stored(grouped, "groups")


def _grouped(source: DataFrame, words: int, percent: int, kept: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``_groups`` of ``source``; ``kept`` stores the tables that the result is made from."""
    with temporary(_signatures(source, words, percent), "signatures") as signed:
        by_token = Window.partitionBy("token")
        shared = None
        for part in range(TOKEN_PARTS):
            tokens = signed.where("tokens is not null").select(F.explode("tokens").alias("token"), "set_id")
            # Where two tasks saw a set, either row serves; its tokens are the same.
            tokens = tokens.where(F.pmod("token", F.lit(TOKEN_PARTS)) == part).repartition("token").dropDuplicates(["token", "set_id"])
            found = tokens.select("token", "set_id", F.count("*").over(by_token).alias("members")).where("members > 1")
            found = kept(found, "shared-segments")
            shared = found if shared is None else shared.unionByName(found)
        # The more sets share its segments, the nearer a set is to the middle of its group.
        central = kept(shared.groupBy("set_id").agg(F.sum("members").alias("central")), "central")
        wanted = central.select("set_id")
        chosen = signed.where("tokens is not null").join(wanted, "set_id", "left_semi")
        chosen = chosen.groupBy("set_id").agg(F.min_by(F.struct("row", "size", "sketch", "short", "fine"), "row").alias("s")).select("set_id", "s.*")
        sketches = kept(chosen, "sketches")
        rows = kept(signed.select("id", "row", "size", "set_id"), "sizes")
    sets = kept(_sets_of(source, sketches, words), "sets")

    links, compared = None, None
    labels = wanted.select(F.col("set_id").alias("node"), F.col("set_id").alias("root"))
    for step in range(HUB_ROUNDS + 1):
        members = shared.join(labels, shared.set_id == labels.node).select("token", "set_id", "root")
        members = members if step else members.join(central, "set_id")
        if step < HUB_ROUNDS:
            # First the middle of a group, which most of it resembles, then
            # another hub for each segment.
            choice = F.xxhash64("set_id", "token") if step else -F.col("central")
            hub = F.min(F.struct(choice, "set_id", "root")).over(by_token)
            apart = members.withColumn("hub", hub).where("root != hub.root")
            pairs = apart.select(F.col("set_id").alias("x"), F.col("hub.set_id").alias("y"))
        else:
            split = members.withColumn("low", F.min("root").over(by_token)).withColumn("high", F.max("root").over(by_token))
            split = split.where("low != high").select("token", "set_id", "root")
            split = split.join(sketches.select("set_id", "size", "short", "fine"), "set_id")
            other = split.select("token", *[F.col(c).alias(f"other_{c}") for c in ("set_id", "root", "size", "short", "fine")])
            similar = F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent
            most = (F.col("size") + F.col("other_size")) * (100 - percent)
            apart = sum(F.bit_count(F.col("short")[i].bitwiseXOR(F.col("other_short")[i])) for i in range(SHORT_BITS // 64))
            finer = _apart(F.col("fine"), F.col("other_fine"))
            near = similar & (apart * (100 + percent) <= most) & F.coalesce(finer * (100 + percent) <= most, F.lit(True))
            pairs = split.join(other, "token").where((F.col("root") < F.col("other_root")) & near)
            pairs = pairs.select(F.col("set_id").alias("x"), F.col("other_set_id").alias("y"))
        pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = kept(_close(pairs, sketches, percent), "pairs")
        compared = pairs if compared is None else compared.unionByName(pairs)
        found = _verified(pairs, sets, percent)
        links = kept(found if links is None else links.unionByName(found), "verified")
        joined = connected_components(links)
        labels = wanted.join(joined, wanted.set_id == joined.node, "left").select(
            F.col("set_id").alias("node"), F.coalesce("root", "set_id").alias("root")
        )
        labels = kept(labels, "labels")

    grouped = rows.join(labels, F.col("set_id") == F.col("node"), "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_id"))
    return grouped.select("id", "row", "size", "root")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """The group of near duplicates of every document.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (the size of
    its set) and ``component_id``, the smallest id that it reaches by links,
    its own included. A text that is null, empty or only white space has no
    shingles and links with nothing. Other columns of ``docs`` are ignored.
    Rows with a null id take part, but never name a group that has other ids.
    Rows that repeat an id each get their own row.
    """
    grouped = _groups(docs, id_column, text_column, words, percent)
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("id").alias("component"))
    return grouped.join(smallest, "root", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def without_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates.

    The one with the smallest id stays; a null id stays only in a group
    without others. Texts without words all stay, but rows that are equal in
    id and text stay once.
    """
    grouped = _groups(docs, id_column, text_column, words, percent)
    first = F.min_by("row", F.struct(F.col("id").isNull(), "id", "row")).alias("row")
    chosen = grouped.where("root is not null").groupBy("root").agg(first).select("row")
    chosen = chosen.unionByName(grouped.where("root is null").select("row"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(id_column, text_column).alias("row"))
    return rows.join(chosen, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def _close(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes and bit sketches allow a link."""
    distance = F.udf(lambda a, b: sketch_distance(bytes(a), bytes(b)), "int")
    side = lambda name: sketches.select(
        F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}")
    )
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
    most = (F.col("size_a") + F.col("size_b")) * (100 - percent)
    return both.where(distance("sketch_a", "sketch_b") * (100 + percent) <= most).select("a", "b")


def _sets_of(source: DataFrame, sketches: DataFrame, words: int) -> DataFrame:
    """The shingles of each set that has candidates, from one of its documents."""

    def cut(batches):
        for batch in batches:
            for rows, texts in text_groups(batch, "text"):
                sets = [s.view(np.int64) for s in shingle_sets(texts, words)]
                yield pa.RecordBatch.from_arrays([rows.column("set_id"), pa.array(sets, pa.list_(pa.int64()))], ["set_id", "shingles"])

    # One row stands for each set; only its repeats share the hash. They meet in
    # the join already, so the longer shingles need no shuffle of their own.
    chosen = source.join(sketches.select("row", "set_id"), "row").dropDuplicates(["row"]).select("set_id", "text")
    return chosen.mapInArrow(cut, "set_id long, shingles array<long>")
