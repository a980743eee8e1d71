"""The operators applied to the stored tables, one function each.

Each function takes the session and the folder of the tables, runs its
operator over the whole table and returns ids with sizes and checksums, so
that results can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from faresight.llm.language_model import language_scores
from faresight.llm.line_dedup import keep_lines, line_bitmaps
from faresight.llm.mixing import mixed_copies
from faresight.llm.ngram_join import near_duplicates
from faresight.llm.packing import packed
from faresight.llm.quality_classifier import quality_scores
from faresight.llm.quality_rules import quality_verdicts
from faresight.llm.secret_scan import SPELLED, found_secrets
from faresight.llm.sharding import shuffled_shards
from faresight.llm.storage import shared_path
from faresight.llm.token_files import read_token_files, write_token_files
from faresight.llm.vector_search import top_inner_products
from faresight.sources.tables import read_table

# Ends every document in token files and sequences.
END_ID = 2


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document: sets of four-word shingles
    that share at least 85 %."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, with
    sources weighted 5, 2, 1 in turn and repeated three times at most."""
    copies = mixed_copies(read_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return copies.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken)


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share: how
    many lines it had and lost, and a checksum of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = keep_lines(docs, line_bitmaps(docs))
    text = F.coalesce("doc.text", F.lit(""))
    return kept.select(
        "doc.doc_id",
        F.size(F.split(text, "\n", -1)).cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2(F.coalesce("kept_text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 24 shards of shuffled documents whose
    counts differ by one at most."""
    shards = shuffled_shards(read_table(spark, tables_dir, "documents"), 24)
    return shards.select(
        "doc.doc_id",
        (F.coalesce(F.octet_length("doc.text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("doc.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the token files of
    the corpus, as read back from them."""
    path = shared_path(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), END_ID, special_as_text=False)
    return read_token_files(spark, path, checksums=True).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4,096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packed(docs, tokenizer_file("word_bpe_49k.json"), END_ID, special_as_text=False).drop("ids")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of those found by spelling, and the
    places of all."""
    found = found_secrets(read_table(spark, tables_dir, "documents"))
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    spelled = F.filter("secrets", lambda x: x["kind"].isin(*SPELLED))
    counts = [F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in SPELLED]
    return found.select(
        "doc_id", *counts, F.sha2(listed(spelled).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is good text, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_scores(docs).select("doc.doc_id", "score", "kept")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, from a model of nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10
    scores = language_scores(docs, fold != 0)
    return scores.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")
