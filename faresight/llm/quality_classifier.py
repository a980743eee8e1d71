"""A quality classifier that learns from heuristics instead of labels.

Simple heuristics each vote that a text is good or bad, or abstain. They
overlap and err, so expectation maximisation estimates from all documents how
often each is right, and what their votes say about a text together. These
labels train a linear model on hashed words and word shapes, which also judges
texts on which the heuristics abstain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from faresight.llm.hashing import mixed, text_groups, word_hashes
from faresight.llm.storage import stored

FEATURES = 1 << 18
# Documents that the linear model is fitted on, taken by hash.
TRAINING_DOCS = 12_000
GOOD, BAD, ABSTAIN = 1, 0, -1

# For each measure the value at which it speaks for a good text and that from
# which it speaks for a bad one. A defect that is absent says nothing, so most
# heuristics only vote against a text.
NEVER = -1.0
HEURISTICS = {
    "capitals": (NEVER, 0.4),  # of the letters a to z
    "symbols": (NEVER, 0.3),  # for each word
    "exclamations": (NEVER, 0.3),  # for each word
    "digits": (NEVER, 0.3),  # of all characters
    "repeated_lines": (NEVER, 0.5),  # of all lines
    "repeated_pairs": (NEVER, 0.5),  # of two neighbouring words
    "short_words": (0.15, 0.05),  # of one to three letters, of all words
    "word_length": (NEVER, 14.0),  # mean
}
# Words from which the last three say something.
SOME_WORDS = 20

_UPPER, _LETTERS = bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)])
_SYMBOLS, _DIGITS = b"#*$%&|<>{}\\~^=_@", b"0123456789"


def measures(text: bytes) -> list[float]:
    """The value of each heuristic; NaN where a text is too short for it."""
    words = text.split()
    if not words:
        return [np.nan] * len(HEURISTICS)
    n, count = len(words), lambda characters: len(text) - len(text.translate(None, characters))
    lines = [line for line in text.split(b"\n") if line.strip()]
    out = [count(_UPPER) / max(1, count(_LETTERS)), count(_SYMBOLS) / n, text.count(b"!") / n, count(_DIGITS) / len(text)]
    out.append(1 - len(set(lines)) / len(lines))
    if n < SOME_WORDS:
        return out + [np.nan] * 3
    sizes = list(map(len, words))
    return out + [1 - len(set(zip(words, words[1:]))) / (n - 1), sum(len(word) <= 3 and word.isalpha() for word in words) / n, sum(sizes) / n]


def votes(values: np.ndarray) -> np.ndarray:
    """GOOD, BAD or ABSTAIN for each row of measures and heuristic."""
    good, bad = np.array(list(HEURISTICS.values())).T
    sign = np.where(good < bad, 1, -1)
    with np.errstate(invalid="ignore"):
        return np.select([values * sign <= good * sign, values * sign >= bad * sign], [GOOD, BAD], ABSTAIN)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that a text with each pattern of votes is good.

    Expectation maximisation: the chances say how often each heuristic is
    right when it votes, and these accuracies weigh the votes. Heuristics are
    taken to err independently and to be right more often than not, which
    tells good from bad. ``counts`` says how many documents have each pattern.
    """
    for_good, for_bad = patterns == GOOD, patterns == BAD
    voted = (counts[:, None] * (for_good | for_bad)).sum(axis=0)
    accuracy, share = np.full(patterns.shape[1], 0.8), 0.8
    for _ in range(rounds):
        weight = np.log(accuracy / (1 - accuracy))
        good = 1 / (1 + np.exp(-(np.log(share / (1 - share)) + for_good @ weight - for_bad @ weight)))
        right = (counts[:, None] * (for_good * good[:, None] + for_bad * (1 - good)[:, None])).sum(axis=0)
        # As many votes again, four in five of them right, steady rare voters.
        accuracy = np.clip((right + 0.8 * voted + 0.8) / (2 * voted + 1), 0.55, 0.99)
        share = np.clip((good @ counts + 1) / (counts.sum() + 2), 0.5, 0.8)
    return good


def features(texts: list[bytes | None], values: np.ndarray) -> list[np.ndarray]:
    """Indices of the features of each text: its words and its measures, in steps."""
    hashes, counts = word_hashes(texts, lower=False)
    words = (hashes % np.uint64(FEATURES)).astype(np.int64)
    steps = np.nan_to_num(np.floor(np.log2(np.maximum(values, 2**-8)) * 2) + 16, nan=99).astype(np.uint64)
    steps = mixed(steps * np.uint64(64) + np.arange(values.shape[1], dtype=np.uint64)) % np.uint64(FEATURES)
    parts = np.split(words, np.cumsum(counts)[:-1]) if len(texts) else []
    return [np.concatenate([np.unique(part), own.astype(np.int64)]) for part, own in zip(parts, steps)]


def score(weights: np.ndarray, found: np.ndarray, measured: int) -> float:
    """The chance that a text is good: its words count as much as its measures."""
    words, own = found[:-measured], found[-measured:]
    total = weights[-1] + weights[own].sum() + weights[words].sum() / np.sqrt(max(1, len(words)))
    return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit(found: list[np.ndarray], labels: np.ndarray, measured: int, rounds: int = 4) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by stochastic gradients.

    The last weight is the intercept.
    """
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-2)
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(found)).tolist():
            error = score(weights, found[i], measured) - labels[i]
            words, own = found[i][:-measured], np.append(found[i][-measured:], FEATURES)
            for at, step in ((own, error), (words, error / np.sqrt(max(1, len(words))))):
                squares[at] += step * step
                weights[at] -= 0.1 * step / np.sqrt(squares[at])
    return weights


def _measured(texts: list[bytes | None]) -> np.ndarray:
    return np.array([measures(text or b"") for text in texts]).reshape(-1, len(HEURISTICS))


def quality_scores(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", training_docs: int = TRAINING_DOCS, min_score: float = 0.4
) -> DataFrame:
    """Whether the classifier keeps each document.

    The result has ``doc`` (a row with all its columns), ``score`` (the chance
    that it is good) and ``kept``. The heuristics' accuracies come from all
    documents. The linear model is fitted on ``training_docs`` documents,
    chosen by a hash of id and text. Null texts and texts without words say
    nothing and are not kept. Repeated rows each get the same score, and ids
    may be null.
    """
    spark, measured = docs.sparkSession, len(HEURISTICS)
    source = docs.select(F.xxhash64(id_column, text_column).alias("row"), F.col(text_column).cast("binary").alias("text"))

    def vote(batches):
        for batch in batches:
            for rows, texts in text_groups(batch, "text"):
                codes = (votes(_measured(texts)) + 1) @ 3 ** np.arange(measured)
                yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(codes, pa.int64())], ["row", "code"])

    voted = stored(source.mapInArrow(vote, "row long, code long"), "votes")
    # At most 3 to the power of the number of heuristics rows.
    counted = voted.groupBy("code").count().orderBy("code").toArrow()
    codes = counted["code"].to_numpy()
    patterns = codes[:, None] // 3 ** np.arange(measured) % 3 - 1
    good = estimate(patterns, counted["count"].to_numpy().astype(float))
    known = dict(zip(codes.tolist(), good.tolist()))

    # Texts on which no heuristic speaks teach nothing.
    silent = int(3 ** np.arange(measured) @ np.full(measured, ABSTAIN + 1))
    sample = voted.where(F.col("code") != silent).orderBy("row").limit(training_docs)
    chosen = source.join(F.broadcast(sample.dropDuplicates(["row"])), "row").repartition(1).sortWithinPartitions("row")

    def train(batches):
        found, labels = [], []
        for batch in batches:
            for rows, texts in text_groups(batch, "text"):
                found += features(texts, _measured(texts))
                labels += [known[code] for code in rows.column("code").to_pylist()]
        weights = fit(found, np.array(labels), measured)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])

    fitted = chosen.mapInArrow(train, "weights binary").collect()
    weights = spark.sparkContext.broadcast(np.frombuffer(fitted[0].weights) if fitted else np.zeros(FEATURES + 1))

    def judge(batches):
        for batch in batches:
            for rows, texts in text_groups(batch, "text"):
                values = _measured(texts)
                scores = [0.0 if np.isnan(v[0]) else score(weights.value, x, measured) for x, v in zip(features(texts, values), values)]
                yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.array(scores, pa.float64())], ["doc", "score"])

    rows = docs.select(F.struct("*").alias("doc"), F.col(text_column).cast("binary").alias("text"))
    judged = rows.mapInArrow(judge, StructType([rows.schema["doc"], StructField("score", DoubleType())]))
    return judged.withColumn("kept", F.col("score") >= min_score)
