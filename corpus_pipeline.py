"""From stored documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and the
folder of the tables, and returns the documents it keeps, with the columns of
``documents``; the last returns sequences. ``run`` applies all stages and
writes the result of each to the shared folder, so that a stage reads what the
one before decided and a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from faresight.llm.line_dedup import keep_lines, line_bitmaps
from faresight.llm.mixing import mixed_documents
from faresight.llm.ngram_join import without_near_duplicates
from faresight.llm.packing import packed
from faresight.llm.quality_classifier import quality_scores
from faresight.llm.queries import END_ID, tokenizer_file
from faresight.llm.storage import stored
from faresight.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_scores(docs).where("kept").select("doc.*")


def _without_shared_lines(docs: DataFrame, **options) -> DataFrame:
    """Leave one copy of each line that ``line_bitmaps`` finds with these options.

    Documents that lose all their words go; the others stay, with ``n_chars``
    as the length of what is left.
    """
    kept = keep_lines(docs, line_bitmaps(docs, keep_first=True, **options))
    has_words = lambda text: F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = kept.where(has_words("kept_text") | ~has_words("doc.text"))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select(*[new.get(name, F.col("doc").getField(name)).alias(name) for name in docs.columns])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one copy of each line that ten or more documents share."""
    return _without_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one copy of each
    line of more than 50 words that the documents left still share.

    The long lines come second: a near duplicate that had lost them would no
    longer resemble its group, and the rest of it would stay.
    """
    left = stored(without_near_duplicates(docs), "different-documents")
    return _without_shared_lines(left, min_docs=2, min_words=51)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents as often as the weights of their sources ask for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 4,096 tokens."""
    return packed(docs, tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
