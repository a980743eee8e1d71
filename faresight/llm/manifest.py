"""A Merkle manifest of a dataset: one digest for all rows, and proofs for each.

Rows are the leaves of one tree for each source, and the sources' digests are
the leaves of a last tree. The digests travel by time-forward processing. A
node's label is its height, tree and place, and a node sends its digest to the
label of its parent. Spark's sorted shuffle is the queue, kept outside memory,
that hands each label its messages in order. Parents only ever wait for
messages from below, so one sweep up finds all digests. A second sweep in
reverse order hands down what a proof needs: each node sends its children the
siblings on the way from there to the root. Sixteen leaves share one such
message, so proofs are never shuffled leaf by leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from faresight.llm.storage import stored

FANOUT = 16


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place`` in the order of ids within their tree and
    its ``width``. Rows are sorted over all tasks, so a tree of any size is dealt out."""
    ordered = leaves.repartitionByRange("tree", "id", "digest").sortWithinPartitions("tree", "id", "digest")
    ordered = stored(ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "leaves")
    runs = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("tree").alias("run_tree"),
        F.col("part").alias("run_part"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("width"),
    )
    placed = ordered.join(runs, (F.col("part") == F.col("run_part")) & F.col("tree").eqNullSafe(F.col("run_tree")))
    return placed.select(*leaves.columns, (F.col("row") + F.col("shift")).alias("place"), "width")


def _sweep_up(leaves: DataFrame) -> list[DataFrame]:
    """The parents at each height, with their children; the last are the tops of the trees."""
    nodes, levels = _numbered(leaves), []
    while not levels or not levels[-1].where("width > 1").isEmpty():
        child = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "width", "children", "joined")])
        runs = nodes.groupBy("tree", "width", F.floor(F.col("place") / FANOUT).alias("place"))
        runs = runs.agg(F.sort_array(F.collect_list(child)).alias("children"))
        joined = digest(F.array_join(F.col("children.digest"), ""))
        nodes = runs.select(
            "tree",
            "place",
            F.ceil(F.col("width") / FANOUT).alias("width"),
            (F.col("width") > 1).alias("joined"),
            F.when(F.col("width") > 1, joined).otherwise(F.col("children")[0]["digest"]).alias("digest"),
            "children",
        )
        nodes = stored(nodes, "manifest-nodes")
        levels.append(nodes)
    return levels


def _sweep_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with what ``tops`` holds for their tree; ``proof`` grows by the
    siblings at each height."""
    known = tops.withColumn("at", F.lit(0).cast("long"))
    carried = [c for c in tops.columns if c not in ("top_tree", "proof")]
    for level in reversed(levels):
        runs = level.select("tree", "place", "joined", "children")
        met = runs.join(known, F.col("tree").eqNullSafe(F.col("top_tree")) & (F.col("place") == F.col("at")))
        met = met.select("tree", "joined", "proof", *carried, "children", F.posexplode("children").alias("i", "child"))
        digests = F.col("children.digest")
        siblings = F.struct(
            F.array_join(F.slice(digests, F.lit(1), F.col("i")), "").alias("left"),
            F.array_join(F.slice(digests, F.col("i") + 2, F.lit(FANOUT)), "").alias("right"),
        )
        proof = F.when(F.col("joined"), F.concat(F.array(siblings), "proof")).otherwise(F.col("proof"))
        known = met.select(F.col("tree").alias("top_tree"), F.col("child.place").alias("at"), proof.alias("proof"), *carried, "child")
        below = known.drop("child")
        known, leaves = below, known
    return leaves


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """Roots and proofs for ``leaves``, which have ``tree``, ``id`` and ``digest``.

    The leaves of a tree ascend by ``id``. While a tree has several nodes, each
    16 consecutive ones are joined into the digest of their digests; what
    remains is its ``subroot``. The subroots, ordered by ``tree``, are joined
    into ``root`` in the same way. Returns all columns of ``leaves`` with
    ``subroot``, ``root`` and ``proof``: the digests left and right of a leaf's
    own line at each height, from the leaf up, which ``folded`` turns back into
    the root.

    A null tree or id comes first. Leaves with equal ids are ordered by digest,
    and repeated rows are leaves of their own. A single leaf is its own root
    with an empty proof; an empty table has no rows. Other columns, whatever
    their names, are handed through.
    """
    extra = [c for c in leaves.columns if c not in ("tree", "id", "digest")]
    levels = _sweep_up(leaves.select("tree", "id", "digest", F.struct(F.lit(0).alias("_"), *extra).alias("row_extra")))
    subroots = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("id"), "digest")
    last = _sweep_up(subroots)
    root = last[-1].select(F.col("tree").alias("top_tree"), F.array().cast("array<struct<left:string,right:string>>").alias("proof"), F.col("digest").alias("root"))
    tops = _sweep_down(last, root).select(F.col("child.id").alias("top_tree"), "proof", F.col("child.digest").alias("subroot"), "root")
    found = _sweep_down(levels, tops)
    return found.select(
        F.col("top_tree").alias("tree"),
        "child.id",
        "child.digest",
        *[F.col("child.row_extra").getField(c).alias(c) for c in extra],
        "subroot",
        "root",
        "proof",
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(proof, leaf, lambda own, x: digest(F.concat(x["left"], own, x["right"])))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf up."""
    return digest(F.array_join(F.transform(proof, lambda x: F.concat(x["left"], x["right"])), ""))
