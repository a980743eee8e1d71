"""One spelling for each label.

Spellings that differ only in case, outer white space or the way accents are
composed are one label. The different spellings are few, so they are counted
first; only they go through Unicode normalisation, and a dictionary of them is
joined back to the rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from faresight.sources.tables import materialize

# Columns of one kind share their labels.
RIDES_LABELS = {
    "vehicle_type": "vehicle_type",
    "pickup_location": "location",
    "drop_location": "location",
    "payment_method": "payment_method",
    "booking_status": "booking_status",
}


@F.pandas_udf(StringType())
def prepared(texts: pd.Series) -> pd.Series:
    """Text without outer white space, its accents composed."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text.strip()), na_action="ignore")


@F.pandas_udf(StringType())
def label(texts: pd.Series) -> pd.Series:
    """Full upper case, the same in every locale."""
    return texts.map(str.upper, na_action="ignore")


def spelling_dictionary(df: DataFrame, kinds: dict[str, str], fixed: DataFrame | None = None) -> DataFrame:
    """``kind``, ``text``, ``spelling`` for every text in the columns of ``df``
    that ``kinds`` names.

    A label takes the spelling it has in ``fixed`` (``kind``, ``spelling``), or
    else the prepared one on most rows, ties to the lowest by code point."""
    texts = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("text")) for c, kind in kinds.items()]))
    counts = df.select(texts.alias("t")).select("t.*").where("text is not null").groupBy("kind", "text").count()
    known = counts.withColumn("prepared", prepared("text")).withColumn("label", label("prepared"))
    usual = known.groupBy("kind", "label", "prepared").agg(F.sum("count").alias("n"))
    usual = usual.groupBy("kind", "label").agg(F.min(F.struct((-F.col("n")).alias("n"), "prepared")).alias("best"))
    chosen, spelling = known.join(usual, ["kind", "label"]), F.col("best.prepared")
    if fixed is not None:
        own = fixed.where("spelling is not null").withColumn("label", label(prepared("spelling")))
        own = own.groupBy("kind", "label").agg(F.min("spelling").alias("own"))
        chosen, spelling = chosen.join(own, ["kind", "label"], "left"), F.coalesce("own", spelling)
    return chosen.select("kind", "text", spelling.alias("spelling"))


def conform(df: DataFrame, kinds: dict[str, str], fixed: DataFrame | None = None) -> DataFrame:
    """``df`` with one spelling for each label in the columns of ``kinds``.

    A missing label stays missing, and white space alone becomes the empty
    string. Applied to its own result, this changes nothing."""
    dictionary = materialize(spelling_dictionary(df, kinds, fixed), "spellings")
    out = df
    for column, kind in kinds.items():
        own = dictionary.where(F.col("kind") == kind).select(F.col("text").alias("_text"), F.col("spelling").alias("_spelling"))
        out = out.join(own, F.col(column) == F.col("_text"), "left").withColumn(column, F.col("_spelling")).drop("_text", "_spelling")
    return out.select(*df.columns)
