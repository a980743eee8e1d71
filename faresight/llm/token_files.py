"""Token ids of a corpus in ORC files, in the order of the document ids.

ORC stores integers in runs and keeps, for every stripe and every 10,000 rows,
the least and largest value and a Bloom filter of the ids. Readers take
stripes in parallel and skip those that cannot hold a wanted document.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from faresight.llm.encoding import encoder

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}
# Rows of one Arrow batch that go back to Spark.
ROWS = 500


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    """Arrow lists of token ids."""
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    values = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    special_as_text: bool = True,
) -> None:
    """Encode every text, end it with ``end_id`` and write ORC files to ``path``.

    A null text is empty and has only the end. Rows come in ascending order of
    the id, null first, and of the text where ids repeat. Each file holds
    ``id``, ``part`` (the place of its run of documents), ``start`` (the ids
    before the document in that run), ``n_tokens`` and ``ids``. See
    ``TextEncoder`` for ``special_as_text``.
    """

    def encode(batches):
        part, start = TaskContext.get().partitionId(), 0
        encoded = encoder(tokenizer, end_id, special_as_text)
        for batch in batches:
            for rows in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                ids = [encoded(text) for text in rows.column("text").to_pylist()]
                sizes = np.array([len(x) for x in ids], np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                columns = [rows.column("id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(sizes), id_lists(ids)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "part", "start", "n_tokens", "ids"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The bounds of the ranges are chosen on the driver, from samples without whole texts.
    ordered = texts.repartitionByRange("id", F.left("text", F.lit(32))).sortWithinPartitions("id", "text")
    id_type = texts.schema["id"].dataType.simpleString()
    encoded = ordered.mapInArrow(encode, f"id {id_type}, part int, start long, n_tokens long, ids array<int>")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """The documents of ``path``, with ``start`` counted over all files.

    With ``checksums``, ``ids_crc32`` takes the place of the list ``ids`` while
    the files are read, so the lists go no further."""
    rows = spark.read.orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    runs = runs.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rows = with_checksums(rows) if checksums else rows
    return rows.join(runs, "part").select("id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", rows.columns[-1])


def with_checksums(rows: DataFrame) -> DataFrame:
    """``rows`` with ``ids_crc32`` in place of the list ``ids``."""

    def replace(batches):
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            lists = batch.column(at)
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            sums = [checksum(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield batch.set_column(at, "ids_crc32", pa.array(sums, pa.int64()))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" if f.name != "ids" else "ids_crc32 long" for f in rows.schema]
    return rows.mapInArrow(replace, ", ".join(fields))
