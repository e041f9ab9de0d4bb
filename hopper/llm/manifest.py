"""A Merkle manifest of a dataset: one root digest, and a short proof for every row.

Rows are leaves. Those of a group (a source) are ordered and hashed three at a
time until one digest is left; the groups' digests are hashed likewise into
the root. Records from a digest to its children are stored in pages of up to
six levels, each found by the digest at its top.

Proofs come from the top down. Requests for leaves start at the root; in each
page the digits of a leaf's rank choose the child to go on with, and the
children passed over are collected. The collected segments, reversed, lead
from the leaf to the root. Leaves below one node share their way to it, so a
page is read once however many of its leaves are asked for.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopper.operators import batches as B

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Children of a node, levels in a page, and leaves below a page.
FANOUT, LEVELS = 3, 6
WIDTH = FANOUT**LEVELS

PAGE_SCHEMA = "tree long, at long, levels int, digest string, records map<string,array<string>>"
STEP = "struct<left:string,right:string>"
#: A node on the way down: where it is, its digest, and the siblings passed by since the root.
NODE_SCHEMA = f"tree long, at long, digest string, path array<{STEP}>"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 (lower-case hex) of the values, each ``-`` if NULL, else its length in bytes, ``:`` and itself."""

    def framed(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def digest_of(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf's digest leads to by its path."""
    path = F.col(path) if isinstance(path, str) else path
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def proof_digest(path: str | Column) -> Column:
    """SHA-256 of all siblings on a leaf's way to the root, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


@dataclass(frozen=True)
class Manifest:
    #: (tree, at, digest, row): number of the group, rank in it from 0, the row's digest and columns.
    leaves: DataFrame
    #: (tree, name, size, levels, subroot) of each group.
    groups: DataFrame
    #: Pages of the groups' trees and of the tree above them, lowest storey first.
    pages: list[DataFrame]
    upper_pages: list[DataFrame]
    #: None for a dataset without rows.
    root: str | None


def build_manifest(rows: DataFrame, folder: str, group: str = "source", order: str = "doc_id", digest: str = "leaf") -> Manifest:
    """Hash ``rows``, whose column ``digest`` holds their own digests, into a manifest below ``folder``.

    Groups are in order of their value (NULL first, then by UTF-8 bytes), rows
    within a group in order of ``order``, then digest, so repeated rows give
    the same manifest in any order. All columns are kept with the leaves in
    the column ``row``. No rows give no root.
    """
    spark = rows.sparkSession
    packed = rows.select(F.col(group).alias("grp"), F.col(order).alias("ord"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    # Digests are worked out once; sorting by ranges reads its input twice.
    packed.write.parquet(f"{folder}/rows")
    ranked = _ranked(spark.read.parquet(f"{folder}/rows"), ["grp", "ord", "digest"], f"{folder}/leaves")
    groups = ranked.groupBy("grp").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    groups = _ranked(groups, ["grp"], f"{folder}/groups").withColumnRenamed("at", "tree").withColumn("levels", _levels(F.col("size")))
    own = groups.select(F.col("grp").alias("name"), "tree", "levels", "first")
    leaves = ranked.join(own, F.col("grp").eqNullSafe(F.col("name"))).select("tree", (F.col("at") - F.col("first")).alias("at"), "levels", "digest", "row")
    pages, tops = _stack(leaves.drop("row"), f"{folder}/pages")
    groups = groups.select("tree", F.col("grp").alias("name"), "size", "levels").join(tops.withColumnRenamed("digest", "subroot"), "tree")
    above = groups.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), _levels(F.lit(groups.count())).alias("levels"), F.col("subroot").alias("digest"))
    upper_pages, top = _stack(above, f"{folder}/upper_pages")
    root = top.first()
    return Manifest(leaves.drop("levels"), groups, pages, upper_pages, root["digest"] if root else None)


def verify(manifest: Manifest, received: str) -> DataFrame:
    """Each leaf's row and digest, what its proof says, and whether the digest in column ``received`` of the row passes it.

    ``folded_root`` is the root that the received digest leads to; only the
    manifest's own root verifies. NULL digests never do.
    """
    proven = manifest.leaves.select("tree", "at", "row").join(prove(manifest), ["tree", "at"]).join(manifest.groups.select("tree", "subroot"), "tree")
    root = F.lit(manifest.root).cast("string")
    out = proven.select("row", F.col("digest").alias("leaf"), "subroot", root.alias("root"), proof_digest("path").alias("proof_sha256"), folded(F.col("row")[received], "path").alias("folded_root"))
    return out.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def prove(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """The path (tree, at, digest, path) of each wanted leaf (tree, at), or of all leaves.

    ``path`` lists the leaf's siblings level by level up to the root, those to
    the left and to the right of it, each joined to one string.
    """
    spark = manifest.leaves.sparkSession
    wanted = wanted.select("tree", "at").distinct() if wanted is not None else None
    start = [(0, 0, manifest.root, [])] if manifest.root else []
    trees = wanted.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at")).distinct() if wanted is not None else None
    nodes = spark.createDataFrame(start, NODE_SCHEMA)
    for storey in range(len(manifest.upper_pages) - 1, -1, -1):
        nodes = _descend(nodes, manifest.upper_pages[storey], trees, storey)
    # What the upper tree leads to are the tops of the groups' trees.
    tops = nodes.select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "digest", "path").join(manifest.groups.select("tree", "levels"), "tree")
    nodes = None
    for storey in range(len(manifest.pages) - 1, -1, -1):
        entering = tops.where(F.ceil(F.col("levels") / LEVELS) == storey + 1).drop("levels")
        nodes = _descend(entering if nodes is None else nodes.unionByName(entering), manifest.pages[storey], wanted, storey)
    single = tops.where("levels = 0").drop("levels")
    found = single if nodes is None else nodes.unionByName(single)
    found = found if wanted is None else found.join(wanted, ["tree", "at"], "left_semi")
    return found.withColumn("path", F.reverse("path"))


def _levels(size: Column) -> Column:
    """Levels above the leaves of a tree."""
    return F.size(F.filter(F.array(*[F.lit(FANOUT**k) for k in range(40)]), lambda p: p < size)).cast("int")


def _ranked(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """The rows with their rank ``at`` in the whole order, from 0, NULLs first."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = B.stage_ranked(rows, [F.col(c).asc_nulls_first() for c in order], folder, partitions)
    return staged.withColumn("at", B.global_rank(B.partition_offsets(staged)[0])).drop(B.PID, B.POS)


def _stack(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Pages over the nodes (tree, at, levels, digest), storey by storey, and each tree's top (tree, digest)."""
    spark = nodes.sparkSession
    height = nodes.agg(F.max("levels")).first()[0] or 0
    tops, pages = nodes.where("levels = 0").select("tree", "digest"), []
    for storey in range(-(-height // LEVELS)):
        done = storey * LEVELS

        def page(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            tree, at = key
            row, levels, records = pdf.sort_values("at")["digest"].tolist(), int(pdf["levels"].iloc[0]), {}
            for _ in range(min(LEVELS, levels - done)):
                runs = [row[i : i + FANOUT] for i in range(0, len(row), FANOUT)]
                row = [digest_of(run) for run in runs]
                records.update(zip(row, runs))
            return pd.DataFrame({"tree": [tree], "at": [at], "levels": [levels], "digest": row, "records": [records]})

        open_nodes = nodes.where(F.col("levels") > done).withColumn("page", F.floor(F.col("at") / WIDTH))
        open_nodes.groupBy("tree", "page").applyInPandas(page, PAGE_SCHEMA).write.parquet(f"{folder}/{storey}")
        nodes = spark.read.parquet(f"{folder}/{storey}")
        pages.append(nodes.select("digest", "levels", "records"))
        tops = tops.unionByName(nodes.where(F.col("levels") <= done + LEVELS).select("tree", "digest"))
    return pages, tops


def _descend(nodes: DataFrame, pages: DataFrame, wanted: DataFrame | None, storey: int) -> DataFrame:
    """From the nodes at the top of pages to those below them that lead to wanted leaves."""
    if wanted is not None:
        needed = wanted.select("tree", F.floor(F.col("at") / WIDTH ** (storey + 1)).alias("at")).distinct()
        nodes = nodes.join(needed, ["tree", "at"], "left_semi")
    done = storey * LEVELS

    def down(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for tree, at, digest, path, levels, records in pdf[["tree", "at", "digest", "path", "levels", "records"]].itertuples(index=False):
                records = dict(records)
                row = [(at, digest, list(path))]
                for _ in range(min(LEVELS, levels - done)):
                    row = [
                        (number * FANOUT + digit, child, [*way, {"left": "".join(run[:digit]), "right": "".join(run[digit + 1 :])}])
                        for number, top, way in row
                        for run in [list(records[top])]
                        for digit, child in enumerate(run)
                    ]
                yield pd.DataFrame([(tree, *r) for r in row], columns=["tree", "at", "digest", "path"])

    # Equal contents have equal digests and records; one copy serves all of them.
    return nodes.join(pages.dropDuplicates(["digest"]), "digest").mapInPandas(down, NODE_SCHEMA)
