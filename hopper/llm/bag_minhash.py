"""Near-duplicate texts by BagMinHash signatures, banding and exact checks.

A text is the multiset of its runs of five words. For each distinct run of
weight w a Poisson process on (0, w] gives points in ascending order, each
assigned to one of the signature's registers; a register keeps its smallest
point. Two texts agree in a register with a probability equal to their
weighted Jaccard similarity. Weights are whole numbers, and the process is
split into the intervals (0, 1], (1, 2], (2, 4], (4, 8] ..., so that texts
share points as far as their weights overlap. Once a run's next point lies
above all registers it is done, which for most runs is after the first.

Texts that agree in a band of registers are compared by their sketches, one
byte for each register: first with the band's smallest text, then, where they
are unlike it, with the band's others. Texts whose sketches are far apart go no
further, so texts that share no more than a template stay apart. The others
form groups and are compared there by multiset overlap. Large groups are
compared with one central text first; only texts unlike it go on to be compared
with all others, block by block.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopper.llm import components
from hopper.llm.text import WORD, whole, words, works_with
from hopper.session import new_workspace, remove_own_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
#: With these bands a pair of similarity 0.8 is missed about twice in 10,000 times,
#: and one of 0.42 is a candidate once in ten.
REGISTERS, BANDS, ROWS = 128, 48, 7
#: Candidates whose sketches agree less are unlike. A pair of similarity 0.8 agrees less once in a hundred million times.
LIKE = 0.6
#: Words, in whole texts, that are hashed at once.
WORDS = 200_000
#: Texts, and sketches, compared with each other in one task.
BLOCK, SKETCHES = 256, 4096


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of five words; shorter texts are one run."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left = lengths[text] - place
    padded = np.concatenate([hashes, np.zeros(SHINGLE, np.uint64)])
    run = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE):
        run = mix(run + np.where(left > k, padded[k : k + len(hashes)], np.uint64(0)) + np.uint64(0x9E3779B97F4A7C15))
    starts = (left >= SHINGLE) | (place == 0)
    return text[starts], run[starts]


def bag_minhash(text: np.ndarray, run: np.ndarray, texts: int, registers: int = REGISTERS) -> np.ndarray:
    """The registers of each text; infinite for texts without words."""
    key = mix(run ^ mix(text.astype(np.uint64)))
    _, first, weight = np.unique(key, return_index=True, return_counts=True)
    text, run = text[first], run[first]
    low, high = 0, 1
    parts = []
    while len(text):
        parts.append((text, mix(run + np.uint64(high)), weight, np.full(len(text), low), np.full(len(text), high)))
        over = weight > high
        text, run, weight = text[over], run[over], weight[over]
        low, high = high, high * 2
    found = np.full((texts, registers), np.inf)
    if not parts:
        return found
    text, seed, weight, low, high = (np.concatenate(p) for p in zip(*parts))
    flat, at = found.reshape(-1), np.zeros(len(text))
    while len(text):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        width = high - low
        uniform = ((seed >> np.uint64(12)).astype(np.float64) + 0.5) / float(1 << 52)
        at = at - np.log(uniform) / (width * registers)
        second = mix(seed ^ np.uint64(0xD6E8FEB86659FD93))
        register = (second % np.uint64(registers)).astype(np.int64)
        # Where in (low, high] the point lies decides which weights reach it.
        inside = low + 1 + ((second >> np.uint64(32)) % width.astype(np.uint64)).astype(np.int64) <= weight
        np.minimum.at(flat, text[inside] * registers + register[inside], at[inside])
        going = at < found.max(axis=1)[text]
        text, seed, weight, low, high, at = (a[going] for a in (text, seed, weight, low, high, at))
    return found


def band_registers() -> np.ndarray:
    """The registers of each band: shuffled registers dealt out ROWS at a time, again and again."""
    rounds = -(-BANDS // (REGISTERS // ROWS))
    order = np.random.default_rng(7)
    dealt = [order.permutation(REGISTERS)[: REGISTERS // ROWS * ROWS].reshape(-1, ROWS) for _ in range(rounds)]
    return np.concatenate(dealt)[:BANDS]


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band."""
    bits = signature.view(np.uint64)[:, band_registers()]
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    for row in range(ROWS):
        key = mix(key * np.uint64(31) + bits[:, :, row])
    return key.view(np.int64)


def sketches(signature: np.ndarray) -> list[bytes]:
    """One byte for each register; unlike registers agree once in 256 times."""
    return [row.tobytes() for row in mix(signature.view(np.uint64)).astype(np.uint8)]


def _bands(batches):
    for pdf in batches:
        lengths = pdf["words"].map(len).to_numpy(np.int64)
        # Some texts at a time: each word takes about a hundred bytes on the way.
        part = np.cumsum(lengths) // WORDS
        for p in np.unique(part):
            rows = pdf[part == p]
            size = lengths[part == p]
            hashes = np.concatenate([*rows["words"], np.empty(0, np.int64)]).astype(np.int64).view(np.uint64)
            signature = bag_minhash(*shingles(hashes, size), len(rows))
            # Texts without words have no bands to share.
            bands = [k if n else k[:0] for k, n in zip(band_keys(signature), size)]
            yield pd.DataFrame({"digest": rows["digest"], "id": rows["id"], "bands": bands, "sketch": sketches(signature)})


def elements(text: str) -> np.ndarray:
    """The multiset of a text's runs as a set: each repeat of a run is an element of its own."""
    found = re.findall(WORD, text)
    hashes = np.fromiter(map(hash, found), np.int64, len(found)).view(np.uint64)
    _, run = shingles(hashes, np.array([len(found)]))
    run = np.sort(run)
    first = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]])) if len(run) else np.empty(0, np.int64)
    repeat = np.arange(len(run)) - np.repeat(first, np.diff(np.append(first, len(run))))
    return mix(run + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def similar_pairs(texts: list[str], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs whose weighted Jaccard similarity reaches the threshold."""
    sets = [elements(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        present = np.zeros((len(sets), 8192), np.float32)
        present[owner[a:b], column[a:b] - start] = 1
        overlap += present @ present.T
    union = sizes[:, None] + sizes[None, :] - overlap
    a, b = np.nonzero(np.triu(overlap >= threshold * union - 1e-6, 1) & (union > 0))
    return a, b


def spanning(a: np.ndarray, b: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Pairs that connect as much as all the given ones, fewer than ``size``."""
    parent = list(range(size))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (p := root(x)) != (q := root(y)):
            parent[p] = q
            kept.append((x, y))
    return kept


def signed_texts(documents: DataFrame, folder: str, id_column: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Each row's text digest, bands and sketch; and the distinct texts, each numbered as a node."""
    spark = documents.sparkSession
    digest = F.unhex(F.md5(whole(text).cast("binary")))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), digest.alias("digest"), F.transform(words(text), lambda w: F.xxhash64(w)).alias("words"))
    rows.mapInPandas(_bands, "digest binary, id long, bands array<long>, sketch binary").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    nodes = signed.groupBy("digest").agg(F.min("id").alias("first"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    nodes.withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/nodes")
    return signed, spark.read.parquet(f"{folder}/nodes")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """(doc_id, class_id, digest, leader) for each row: documents of a class are linked by similar texts.

    Similarity is the weighted Jaccard similarity of runs of five words (of
    all words, in shorter texts); ``class_id`` is the smallest id of the
    class. Equal texts always share a class, empty and NULL texts among them.
    ``leader`` marks one row's id and text per class: the smallest id, then
    the smallest digest; repeated rows are marked together. NULL ids come
    last; a class of them alone has a NULL id. Other columns are not used.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "near-duplicates")
    digest = F.unhex(F.md5(whole(text).cast("binary")))
    signed, nodes = signed_texts(documents, folder, id_column, text)

    work = f"{folder}/work"
    met = _meetings(nodes, f"{work}/met")
    _like_sketches(met).write.parquet(f"{work}/like")
    grouped = components.connected_components(spark.read.parquet(f"{work}/like"), f"{work}/candidates")
    degree = met.groupBy("node").agg(F.sum("shared").alias("degree"))
    sizes = grouped.join(degree, "node").groupBy("component").agg(F.count("*").alias("size"), F.max_by("node", "degree").alias("centre"))
    grouped = grouped.join(sizes, "component").join(nodes.select("node", "digest"), "node")
    texts = documents.select(digest.alias("digest"), whole(text).alias("text")).join(grouped, "digest")
    texts.groupBy("node").agg(*(F.first(c).alias(c) for c in ("component", "size", "centre", "text"))).write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")

    links = _links_to_centre(texts, threshold)
    links.write.parquet(f"{work}/central")
    central = spark.read.parquet(f"{work}/central")
    links = central.unionByName(_links_in_blocks(texts, central, threshold))
    classes = components.connected_components(links, f"{folder}/classes")
    remove_own_folder(spark, work)

    placed = nodes.join(classes, "node", "left").select("digest", "first", F.coalesce("component", "node").alias("class"))
    order = F.struct(F.coalesce("first", F.lit((1 << 63) - 1)), "digest")
    leaders = placed.groupBy("class").agg(F.min("first").alias("class_id"), F.min_by("digest", order).alias("chosen"))
    placed = placed.join(leaders, "class").select("digest", "first", "class_id", (F.col("digest") == F.col("chosen")).alias("chosen"))
    result = signed.select("id", "digest").join(placed, "digest")
    return result.select(F.col("id").alias(id_column), "class_id", "digest", (F.col("chosen") & F.col("id").eqNullSafe(F.col("first"))).alias("leader"))


@works_with("_id", "_chosen", "_digest")
def keep_one(documents: DataFrame, id_column: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One document of each class of near-duplicates, columns unchanged: the leader."""
    found = near_duplicates(documents, id_column, text, threshold).where("leader")
    chosen = found.select(F.col(id_column).alias("_id"), F.col("digest").alias("_chosen")).distinct()
    rows = documents.withColumn("_digest", F.unhex(F.md5(whole(text).cast("binary"))))
    rows = rows.join(chosen, (F.col("_digest") == F.col("_chosen")) & F.col(id_column).cast("long").eqNullSafe(F.col("_id")))
    return rows.dropDuplicates(["_digest"]).drop("_id", "_chosen", "_digest")


def _links_to_centre(texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) of texts to the central text of their component, where that is large."""
    large = texts.where(f"size > {BLOCK}")
    centres = large.where("node = centre").select("component", F.col("text").alias("other"))

    def verify(batches):
        last, other = None, None
        for pdf in batches:
            near = []
            for text, centre in zip(pdf["text"], pdf["other"]):
                if centre != last:
                    last, other = centre, elements(centre)
                own = elements(text)
                overlap = len(np.intersect1d(own, other, assume_unique=True))
                near.append(overlap >= threshold * (len(own) + len(other) - overlap) - 1e-6)
            yield pdf.loc[near, ["a", "b"]]

    pairs = large.where("node <> centre").join(centres, "component").select(F.col("node").alias("a"), F.col("centre").alias("b"), "text", "other")
    return pairs.mapInPandas(verify, "a long, b long")


def _links_in_blocks(texts: DataFrame, central: DataFrame, threshold: float) -> DataFrame:
    """Links among the texts that are not linked to a centre, and from them to all others."""
    linked = central.select(F.col("a").alias("node"), F.lit(True).alias("linked"))
    marked = texts.join(linked, "node", "left").withColumn("open", F.col("linked").isNull() & ~((F.col("size") > BLOCK) & (F.col("node") == F.col("centre"))))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        node = pdf["node"].to_numpy()
        found = spanning(*similar_pairs(pdf["text"].tolist(), threshold), len(node)) if len(node) > 1 else []
        return pd.DataFrame({"a": [node[x] for x, _ in found], "b": [node[y] for _, y in found]}, dtype="int64")

    pairs = _pairs_of_blocks(marked, "component", BLOCK).select("component", "i", "j", "node", "text")
    return pairs.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")


def _pairs_of_blocks(rows: DataFrame, group: str, size: int) -> DataFrame:
    """Deal each group's rows (node, open) into blocks and pair the blocks: columns i and j are added.

    A group's open rows fill blocks 0 to q-1, its others the p blocks after;
    a pair of blocks meets if one of them is open. Groups without open rows drop out.
    """
    count = rows.groupBy(group).agg(F.count_if("open").alias("o"), F.count_if(~F.col("open")).alias("l")).where("o > 0")
    count = count.select(group, F.ceil(F.col("o") / size).alias("q"), F.ceil(F.col("l") / size).alias("p"))
    deal = lambda n: F.pmod(F.xxhash64("node"), F.greatest(n, F.lit(1)))
    own = F.when(F.col("open"), deal(F.col("q"))).otherwise(F.col("q") + deal(F.col("p")))
    partner = F.explode(F.sequence(F.lit(0), F.when(F.col("open"), F.col("q") + F.col("p")).otherwise(F.col("q")) - 1))
    placed = rows.join(count, group).withColumn("own", own).withColumn("partner", partner)
    return placed.withColumn("i", F.least("own", "partner")).withColumn("j", F.greatest("own", "partner"))


def _meetings(nodes: DataFrame, folder: str) -> DataFrame:
    """Each node with the smallest node (hub) of every band that it shares.

    ``shared`` counts the bands, ``like`` tells whether the two sketches are alike.
    """
    bands = nodes.select("node", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = bands.join(hubs, "band").groupBy("node", "hub").agg(F.count("*").alias("shared"))
    sketch = nodes.select("node", "sketch")
    met = met.join(sketch, "node").join(sketch.select(F.col("node").alias("hub"), F.col("sketch").alias("other")), "hub")

    def judge(batches):
        for pdf in batches:
            agree = _bytes(pdf["sketch"]) == _bytes(pdf["other"])
            yield pdf.drop(columns="other").assign(like=agree.mean(axis=1) >= LIKE)

    met.mapInPandas(judge, "hub long, node long, shared long, sketch binary, like boolean").write.parquet(folder)
    return nodes.sparkSession.read.parquet(folder)


def _bytes(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), REGISTERS)


def _like_sketches(met: DataFrame) -> DataFrame:
    """Links (a, b) that connect all nodes which share a band and have like sketches.

    A node is linked to the smallest hub that it is like, and that hub to the
    node's other ones, which makes about one link for each node. Nodes unlike
    a hub are compared with all others that met it.
    """
    like = met.where("like")
    top = like.groupBy("node").agg(F.min("hub").alias("b"))
    between = like.join(top, "node").select(F.col("hub").alias("a"), "b")
    links = top.select(F.col("node").alias("a"), "b").unionByName(between).where("a <> b").distinct()

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        node, own, group = pdf["node"].to_numpy(), _bytes(pdf["sketch"]), np.arange(len(pdf))
        found = []
        for x in np.flatnonzero(pdf["open"]):
            near = np.flatnonzero((own == own[x]).mean(axis=1) >= LIKE)
            joined, first = np.unique(group[near], return_index=True)
            if len(joined) > 1:
                found += [(node[x], node[y]) for y in near[first] if group[y] != group[x]]
                group[np.isin(group, joined)] = joined[0]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    pairs = _pairs_of_blocks(met.withColumn("open", ~F.col("like")), "hub", SKETCHES).select("hub", "i", "j", "node", "open", "sketch")
    return links.unionByName(pairs.groupBy("hub", "i", "j").applyInPandas(compare, "a long, b long"))
