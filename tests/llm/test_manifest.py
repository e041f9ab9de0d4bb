"""Roots and proofs equal those of a tree built plainly in memory."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hopper.llm import manifest as mf


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(row):
    levels = [row]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, at):
    path = []
    for row in levels[:-1]:
        run = row[at // 3 * 3 : at // 3 * 3 + 3]
        path.append(("".join(run[: at % 3]), "".join(run[at % 3 + 1 :])))
        at //= 3
    return path


def plain_proofs(rows):
    """{(source, rank): (leaf, subroot, path)} and the root of rows (source, id, digest)."""
    names = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([d for _, d in sorted((i, d) for s, i, d in rows if s == name)]) for name in names]
    top = plain_tree([t[-1][0] for t in trees])
    proofs = {(n, at): (d, t[-1][0], siblings(t, at) + siblings(top, k)) for k, (n, t) in enumerate(zip(names, trees)) for at, d in enumerate(t[0])}
    return proofs, top[-1][0]


def some_rows():
    rng = random.Random(3)
    sizes = {None: 4, "": 1, "é": 2, "Z": 28, "hot": 300, **{f"s{i}": rng.randint(1, 12) for i in range(30)}}
    rows = [(s, i, sha(f"{s} {i}")) for s, n in sizes.items() for i in range(n)]
    return rows + rows[:3] + [("hot", 7, sha("other"))]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_equal_those_of_a_plain_tree(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(mf, "LEVELS", levels)
    monkeypatch.setattr(mf, "WIDTH", 3**levels)
    rows = some_rows()
    df = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("tree", F.lit("clash"))
    built = mf.build_manifest(df, scratch + "/m")
    proofs, root = plain_proofs(rows)
    assert built.root == root
    names = {r.tree: r.name for r in built.groups.collect()}
    found = {(names[r.tree], r.at): (r.digest, [tuple(s) for s in r.path]) for r in mf.prove(built).collect()}
    assert found == {k: (d, p) for k, (d, _, p) in proofs.items()}
    wanted = built.leaves.where("at % 50 = 1").select("tree", "at")
    some = {(names[r.tree], r.at): [tuple(s) for s in r.path] for r in mf.prove(built, wanted).collect()}
    assert some == {k: p for k, (_, _, p) in proofs.items() if k[1] % 50 == 1}


def test_changed_rows_fail(spark, scratch):
    rows = some_rows()
    df = spark.createDataFrame([(*r, None if r[1] == 2 else sha("x") if r[1] == 3 else r[2]) for r in rows], "source string, doc_id long, leaf string, received string")
    out = mf.verify(mf.build_manifest(df, scratch + "/m"), "received").collect()
    assert len(out) == len(rows)
    proofs, root = plain_proofs(rows)
    digests = {(d, sub): sha("".join(a + b for a, b in p)) for d, sub, p in proofs.values()}
    for r in out:
        assert r.verified == (r.row.received == r.leaf) and r.root == root
        assert (r.folded_root == root) == r.verified
        if rows.count((r.row.source, r.row.doc_id, r.leaf)) == 1:
            assert r.proof_sha256 == digests[r.leaf, r.subroot]


def test_small_and_empty_tables(spark, scratch):
    one = spark.createDataFrame([("a", 1, "d")], "source string, doc_id long, leaf string")
    built = mf.build_manifest(one, scratch + "/one")
    assert built.root == "d" and mf.prove(built).first().path == []
    none = mf.build_manifest(one.limit(0), scratch + "/none")
    assert none.root is None and mf.verify(none, "leaf").count() == 0


def test_row_digest(spark):
    long = "é" * 100_000
    rows = spark.createDataFrame([(1, None, ""), (2, "é\n", long)], "a long, b string, c string")
    assert [r[0] for r in rows.select(mf.row_digest("a", "b", "c")).collect()] == [sha("1:1-0:"), sha(f"1:23:é\n200000:{long}")]
