import os

import pytest

from faresight.sources.tables import read_table

WORDS = "the old river ran past seven quiet towns and into a wide grey sea where ships of many lands met".split()


def story(n: int, seed: int = 0) -> str:
    """Invented text of ``n`` words in lines of twelve."""
    words = [WORDS[(i * i + seed * 7 + i // 5) % len(WORDS)] + str((i * 31 + seed) % 97) * (i % 3 == 0) for i in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


@pytest.fixture(scope="session")
def small_docs(spark, data_root):
    """The smallest stored table of documents."""
    return read_table(spark, os.path.join(data_root, "sf0.001"), "documents").cache()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, repeated rows, odd white space, one long
    text, and extra columns named like those that operators use."""
    long = story(30_000, 3)
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n \x0b", "a"),
        (4, "One\x0btwo three   four", "b"),
        (5, story(300), "b"),
        (6, story(300), None),
        (6, story(300), None),
        (7, story(300).upper(), "b"),
        (8, story(300) + " end", "b"),
        (None, story(280, 5), "c"),
        (None, None, None),
        (9, long, "c"),
        (10, long + " and more", "c"),
        (11, "same line\n" * 40 + "\n", "d"),
        (12, "a a a a a a b", "d"),
        (13, "ÄÖÜ É # $ | <x> %&*", "d"),
    ]
    rows = [(*r, "en", 7, "x", 1.5, "y", 2) for r in rows]
    schema = "doc_id long, text string, source string, lang string, row int, doc string, size double, words string, bucket int"
    return spark.createDataFrame(rows, schema).repartition(3)
