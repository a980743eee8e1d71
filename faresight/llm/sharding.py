"""Documents in random order, dealt out to shards of equal size.

An external shuffle in two passes. The first scatters the records by a seeded
hash into buckets that fit in memory; the second shuffles each bucket in place
(Fisher-Yates) and writes it. The buckets one after another are one random
order of all records, which the shards cut into equal runs. Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from faresight.llm.storage import shared_path

# Text of a bucket, which one task holds in memory a few times.
BUCKET_BYTES = 16 << 20


def shuffled_shards(
    docs: DataFrame,
    shards: int,
    path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    seed: int = 17,
) -> DataFrame:
    """Write all records to ``path`` in folders ``shard=0`` and up, and read them back.

    The result has ``doc`` (a record with all its columns), ``slot`` (its place
    in the shard, from 0 without gaps) and ``shard``. Shards differ by one
    record at most; with fewer records than shards, some stay empty. Equal
    seeds and rows give equal shards. The seeded hash covers id and text, so
    copies and null ids spread over the buckets. ``path`` must not exist;
    without it, a new folder in the shared folder is used. Columns must be of
    types that can be ordered.
    """
    spark = docs.sparkSession
    path = path or shared_path(spark, "shards")
    place = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 8
    total = docs.agg(F.sum(size).alias("bytes"), F.count("*").alias("records")).first()
    buckets = max(1, -(-(total.bytes or 0) // bucket_bytes))
    bucket = F.pmod(place, F.lit(buckets)).cast("int")

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.select(bucket.alias("bucket")).groupBy("bucket").count()
    starts = starts.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))

    records = docs.select(bucket.alias("bucket"), F.struct(place.alias("place"), F.struct("*").alias("doc")).alias("record"))
    # One bucket for each partition, whose number seeds its shuffle.
    scattered = records.repartitionById(buckets, F.col("bucket"))
    shuffled = scattered.groupBy("bucket").agg(F.shuffle(F.sort_array(F.collect_list("record")), F.lit(seed)).alias("records"))
    # There is one start for each bucket_bytes of input.
    placed = shuffled.join(F.broadcast(starts), "bucket").select("start", F.posexplode("records").alias("at", "record"))
    placed = placed.select(F.col("record.doc").alias("doc"), (F.col("start") + F.col("at")).alias("position"))
    n = max(1, total.records)
    placed = placed.withColumn("shard", F.expr(f"int(position * {shards} div {n})"))
    placed = placed.withColumn("slot", F.expr(f"position - (bigint(shard) * {n} + {shards - 1}) div {shards}"))
    placed.select("doc", "slot", "shard").write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.select("doc", "slot", "shard").schema).parquet(path)
