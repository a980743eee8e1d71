"""Quality rules: how far a document's letters and words are from its language.

Each document gets two histograms: its characters by class, and its words by
the most common words of its language, which are those that most documents in
it have. Both are compared with the histogram of all documents in that language
by the Jensen-Shannon distance, which is 0 for equal and 1 for disjoint
distributions. Short texts have uneven histograms by chance, so they are not
judged by this. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from faresight.llm.storage import stored

WHITE = " \t\n\x0b\x0c\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"

# Character classes in the order in which they are counted; all other
# characters, such as accented letters, are the last class.
CLASSES = ["a-z", r"\x20\x09-\x0D", "A-Z", ".,;:", "0-9", r"!-/<-@\[-`{-~"]


# Up to so many repeated windows are looked up one by one.
FEW = 50


def _repeated_words(step: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``, the words in three-word windows found twice or more.

    ``hashes`` holds the hash of each word. Repeated windows are neighbours in
    sorted order. A text with few of them has its windows looked up among
    them; for other texts, windows are sorted together with their places. A
    word that lies in several repeated windows counts once.
    """
    tail = lambda x: F.slice(x, F.lit(2), F.greatest(F.size(x) - 1, F.lit(0)))
    head = lambda x: F.slice(x, F.lit(1), F.greatest(F.size(x) - 1, F.lit(0)))
    window = lambda word, i: F.xxhash64(word, F.get("hashes", i + 1), F.get("hashes", i + 2))
    windows = F.slice(F.transform("hashes", window), F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0)))
    step = step.withColumn("windows", windows)
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    step = step.withColumn("sorted", F.when(repeats, F.sort_array("windows")))
    twice = F.zip_with(head("sorted"), tail("sorted"), lambda a, b: F.when(a == b, a))
    step = step.withColumn("twice", F.array_distinct(F.array_compact(twice)))
    few = F.array_compact(F.transform("windows", lambda h, i: F.when(F.array_contains("twice", h), i)))
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.withColumn("placed", F.when(F.size("twice") > FEW, placed))
    pairs = F.zip_with(head("placed"), tail("placed"), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    many = F.array_sort(F.array_distinct(F.flatten(F.array_compact(pairs))))
    step = step.withColumn("places", F.when(F.size("twice") > FEW, many).when(F.size("twice") > 0, few))
    new = F.zip_with(head("places"), tail("places"), lambda a, b: F.least(b - a, F.lit(3)))
    total = F.aggregate(new, F.lit(3), lambda a, b: a + b)
    step = step.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))
    return step.drop("windows", "sorted", "twice", "placed", "places")


def common_words(texts: DataFrame, n_words: int, n_languages: int) -> DataFrame:
    """``language`` and ``list``, the hashes of the words that most of its
    documents have, for the languages with the most documents.

    ``texts`` has ``language`` and ``hashes``. A document counts once for each of
    its words, so long or repetitive documents don't decide what is common."""
    known = texts.where("language is not null")
    languages = known.groupBy("language").count().orderBy(F.desc("count"), "language").limit(n_languages)
    words = known.join(F.broadcast(languages.select("language")), "language", "left_semi")
    words = words.select("language", F.explode(F.array_distinct("hashes")).alias("word")).groupBy("language", "word").count()
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("count"), "word"))
    ranked = words.withColumn("place", place).where(F.col("place") <= n_words).groupBy("language")
    ranked = ranked.agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("ranked"))
    return ranked.select("language", F.col("ranked.word").alias("list"))


def _histograms(step: DataFrame, n_words: int) -> DataFrame:
    """Adds ``classes`` and ``common``, the counts of both histograms. ``list``
    has the hashes of the common words."""
    rest, counts = F.col("text"), []
    for i, name in enumerate(CLASSES):
        step = step.withColumn(f"rest{i}", F.regexp_replace(rest, f"[{name}]+", ""))
        counts.append(F.length(rest) - F.length(f"rest{i}"))
        rest = F.col(f"rest{i}")
    step = step.withColumn("classes", F.array(*counts, F.length(rest)).cast("array<double>"))
    # Words are counted by their hashes, which is faster than comparing text.
    size = F.size("hashes")
    found = [F.coalesce(size - F.size(F.array_remove("hashes", F.get("list", F.lit(i)))), F.lit(0)) for i in range(n_words)]
    step = step.withColumn("found", F.array(*found))
    known = F.aggregate("found", F.lit(0), lambda a, b: a + b)
    step = step.withColumn("common", F.concat("found", F.array(size - known)).cast("array<double>"))
    return step.drop("list", "found", *[f"rest{i}" for i in range(2, len(CLASSES))])


def _reference(features: DataFrame, name: str) -> DataFrame:
    """The histogram of all documents of each language."""
    cells = features.select("language", F.posexplode(name).alias("cell", "found")).groupBy("language", "cell").agg(F.sum("found").alias("found"))
    cells = cells.groupBy("language").agg(F.array_sort(F.collect_list(F.struct("cell", "found"))).alias("cells"))
    return cells.select("language", F.transform("cells", lambda cell: cell["found"]).alias(f"all_{name}"))


def jensen_shannon(a: str, b: str) -> Column:
    """Distance of two columns of counts, from 0 to 1; 0 if either is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, y: s + y)
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(a, b, lambda x, y: part(x / F.col(f"{a}_sum"), y / F.col(f"{b}_sum")) + part(y / F.col(f"{b}_sum"), x / F.col(f"{a}_sum")))
    return F.when((F.col(f"{a}_sum") > 0) & (F.col(f"{b}_sum") > 0), F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0)))).otherwise(0.0)


def quality_verdicts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    min_words: int = 50,
    max_class_distance: float = 0.3,
    max_word_distance: float = 0.85,
    guard_words: int = 100,
    n_common: int = 10,
    max_languages: int = 500,
) -> DataFrame:
    """Text statistics of every document and whether the rules keep it.

    Words are runs of characters other than space and ``\\t`` to ``\\r``. The
    result has the id, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier one), ``n_repeat_words`` (words in three-word windows found
    twice or more), ``base_failed`` (fewer than ``min_words`` words, or more
    than half of them repeated), ``class_distance``, ``word_distance`` and
    ``kept``. Documents with fewer than ``guard_words`` words are kept unless
    ``base_failed``; others must lie within both distances. ``max_word_distance``
    is a part of the distance that a text without any common word has. A null
    text has no words.

    The ``max_languages`` languages with the most documents have a list of
    ``n_common`` common words each. The documents of all others, and those
    without a language, form one group that is judged by character classes alone.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.btrim("text", F.lit(WHITE))
    step = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.nullif(F.col(language_column), F.lit("")).alias("language"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_RUN))
    step = step.withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))
    lists = stored(common_words(step, n_common, max_languages), "common-words")
    step = step.join(F.broadcast(lists), "language", "left")
    step = step.withColumn("language", F.when(F.col("list").isNotNull(), F.col("language")).otherwise(""))
    step = _histograms(_repeated_words(step), n_common)
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    # rest1 is the text without a to z and white space, where symbols remain.
    features = step.withColumn("lines", lines).select(
        "id",
        "language",
        F.size("hashes").cast("long").alias("n_words"),
        (F.length("text") - F.col("classes")[1]).cast("long").alias("word_chars"),
        (F.length("rest1") - F.length(F.regexp_replace("rest1", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        "classes",
        "common",
    )
    features = stored(features, "text-statistics")
    # One row for each word list, and one for the documents without a list.
    for name in ("classes", "common"):
        features = features.join(F.broadcast(_reference(features, name)), "language")
        for x in (name, f"all_{name}"):
            features = features.withColumn(f"{x}_sum", F.aggregate(x, F.lit(0.0), lambda s, y: s + y))
    last = F.size("common") - 1
    features = features.withColumn("none", F.transform("common", lambda _, i: F.when(i == last, 1.0).otherwise(0.0)))
    features = features.withColumn("none_sum", F.lit(1.0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = features.select(
        F.col("id").alias(id_column),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        jensen_shannon("classes", "all_classes").alias("class_distance"),
        F.coalesce(jensen_shannon("common", "all_common") / F.nullif(jensen_shannon("none", "all_common"), F.lit(0.0)), F.lit(0.0)).alias("word_distance"),
    )
    near = (F.col("class_distance") <= max_class_distance) & (F.col("word_distance") <= max_word_distance)
    return judged.withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < guard_words) | near))
