"""Lines that many documents share, as one keep bitmap for each document.

Lines are compared by their hash alone. The hashes are dealt out by range,
ordered by document and position, so each task streams over its lines and
counts the documents of each hash without holding more than a batch. A very
common line spans several tasks, whose counts are added up. The result is a
compressed bitmap of the lines that stay, which is far smaller than the text;
``keep_lines`` applies it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from faresight.llm.storage import stored

# Space and \t to \r, which are cut from both ends of a line.
WHITE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _row(id_column: str, text_column: str):
    """Names a row even where ids are null or repeated."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def pack_bits(lost: list[int]) -> bytes:
    """Compressed bitmap of the lines up to the last lost one, in whole bytes: 0 for lost lines, else 1."""
    keep = np.ones((max(lost) // 8 + 1) * 8, np.uint8)
    keep[lost] = 0
    return zlib.compress(np.packbits(keep).tobytes())


def without_lost(text: str, bitmap: bytes) -> str:
    """``text`` without the lines that the bitmap marks as lost."""
    lines = text.split("\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    lost = set(np.flatnonzero(keep[: len(lines)] == 0).tolist())
    return "\n".join(line for i, line in enumerate(lines) if i not in lost)


def _count_documents(batches):
    """From lines in order of hash, document and position: for each hash its
    documents in this task and its first line here."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        hash_a, hash_b, row, line = (batch.column(c).to_numpy() for c in ("hash_a", "hash_b", "row", "line"))
        new_hash = np.ones(len(row), bool)
        new_hash[1:] = (hash_a[1:] != hash_a[:-1]) | (hash_b[1:] != hash_b[:-1])
        new_doc = new_hash.copy()
        new_doc[1:] |= row[1:] != row[:-1]
        if last == (hash_a[0], hash_b[0], row[0]):
            new_doc[0] = False
        last = (hash_a[-1], hash_b[-1], row[-1])
        starts = np.flatnonzero(new_hash)
        found = np.add.reduceat(new_doc.astype(np.int64), starts)
        names = ["hash_a", "hash_b", "found", "first_row", "first_line"]
        columns = [hash_a[starts], hash_b[starts], found, row[starts], line[starts]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def line_bitmaps(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    min_words: int = 0,
) -> DataFrame:
    """Keep bitmaps of the documents that lose lines.

    A line's key is the line without white space at its ends, A to Z in lower
    case. Keys of at least ``min_chars`` characters and ``min_words`` words that
    ``min_docs`` documents or more hold lose all their lines, or with
    ``keep_first`` all but the first line of one document. The result has ``row`` (a hash of id and text),
    ``n_dropped`` and ``keep``; documents that lose nothing have no row. Equal
    rows count as one document. Null texts have no lines to lose.
    """
    texts = docs.select(_row(id_column, text_column).alias("row"), F.col(text_column).alias("text"))
    lines = texts.select("row", F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
    key = F.translate(F.btrim("text", F.lit(WHITE)), CAPITALS, CAPITALS.lower())
    lines = lines.select("row", "line", key.alias("key")).where(F.length("key") >= min_chars)
    if min_words:
        # The length of so many words with white space between them is quicker to test.
        lines = lines.where(F.length("key") >= 2 * min_words - 1)
        lines = lines.where(F.regexp_count("key", F.lit(r"[^\x20\x09-\x0D]+")) >= min_words)
    hashes = [F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b")]
    lines = stored(lines.select(*hashes, "row", "line"), "lines")

    order = ["hash_a", "hash_b", "row"]
    counted = (
        lines.repartitionByRange(*order)
        .sortWithinPartitions(*order, "line")
        .mapInArrow(_count_documents, "hash_a long, hash_b long, found long, first_row long, first_line int")
    )
    common = (
        counted.groupBy("hash_a", "hash_b")
        .agg(F.sum("found").alias("found"), F.min(F.struct("first_row", "first_line")).alias("first"))
        .where(F.col("found") >= min_docs)
    )
    lost = lines.join(common, ["hash_a", "hash_b"])
    if keep_first:
        lost = lost.where("row != first.first_row or line != first.first_line")
    lost = lost.groupBy("row").agg(F.collect_set("line").alias("lost"))
    pack = F.udf(pack_bits, "binary")
    return lost.select("row", F.size("lost").cast("long").alias("n_dropped"), pack("lost").alias("keep"))


def keep_lines(docs: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The columns of ``docs`` as the struct ``doc``, the text without its lost
    lines as ``kept_text``, and ``n_dropped``. Null texts stay null."""

    kept = F.udf(lambda text, keep: text if text is None or keep is None else without_lost(text, keep), "string", useArrow=True)
    rows = docs.select(F.struct("*").alias("doc"), _row(id_column, text_column).alias("row"))
    joined = rows.join(bitmaps, "row", "left")
    return joined.select(
        "doc", kept(F.col("doc").getField(text_column), "keep").alias("kept_text"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped")
    )
