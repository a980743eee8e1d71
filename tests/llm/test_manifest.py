"""The manifest against a tree that is built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from faresight.llm.manifest import folded, merkle_manifest, row_digest

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(*values):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The top of a tree and the siblings (left, right) of each leaf by height."""
    proofs, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for leaf, at in enumerate(own):
            run, i = runs[at // 16], at % 16
            proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            own[leaf] = at // 16
        nodes = [H(*run) for run in runs]
    return nodes[0], proofs


def manifest(rows):
    """[(tree, id, digest)] to {(tree, id, digest): (subroot, root, proof)}."""
    key = lambda t: (t is not None, (t or "").encode())
    names = sorted({r[0] for r in rows}, key=key)
    parts = {n: sorted((r for r in rows if r[0] == n), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for n in names}
    built = {n: tree([r[2] for r in parts[n]]) for n in names}
    root, upper = tree([built[n][0] for n in names])
    return [(*r, built[n][0], root, proof + upper[i]) for i, n in enumerate(names) for r, proof in zip(parts[n], built[n][1])]


@pytest.mark.parametrize("trees", [1, 3, 40])
def test_manifest_matches_a_plain_tree(spark, trees):
    rows = [("ä" if i < 300 else None if i % trees == 1 else f"s{i % trees}", i, H(str(i))) for i in range(620)]
    rows += [("ä", 5, H("5")), ("ä", 5, H("other")), ("ä", None, H("x")), ("alone", 1, H("y"))]
    rows = [(*r, "kept", i % 7) for i, r in enumerate(rows)]
    leaves = spark.createDataFrame(rows, "tree string, id int, digest string, place string, proof_digest int").repartition(5)
    found = merkle_manifest(leaves)
    assert found.columns == [*leaves.columns, "subroot", "root", "proof"]
    found = found.withColumn("leads_to", folded(F.col("digest"), F.col("proof"))).collect()
    assert all(r.leads_to == r.root and r.place == "kept" for r in found)
    shown = sorted((str(r.tree), str(r.id), r.digest, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in found)
    assert shown == sorted((str(t), str(i), *rest) for t, i, *rest in manifest([r[:3] for r in rows]))


def test_single_leaf_and_no_leaves(spark):
    leaves = spark.createDataFrame([(None, 1, H("a"))], "tree string, id int, digest string")
    row = merkle_manifest(leaves).first()
    assert (row.subroot, row.root, row.proof) == (H("a"), H("a"), [])
    assert merkle_manifest(leaves.limit(0)).isEmpty()


def test_row_digest(spark):
    rows = [(1, "é:", None), (None, "", 1.5)]
    found = spark.createDataFrame(rows, "a int, b string, c double").select(row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()
    assert [r[0] for r in found] == [row_hash(*r) for r in rows]
