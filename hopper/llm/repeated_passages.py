"""Removal of passages that an earlier document already has, byte for byte.

A passage is any string of 50 bytes. Each is filed under one of the 20-byte
strings inside it, the one with the smallest hash, its anchor; equal passages
have equal anchors. Anchors found in one document only are dropped first.
What is left are short fragments around shared anchors.

The fragments of a range of anchors form a collection, aligned by anchor. Its
suffixes are sorted column by column from the right: each round puts one more
symbol before every fragment's suffix, re-sorts by that symbol alone (the
order so far decides ties, as when a symbol is inserted into a Burrows-Wheeler
transform) and updates the common prefixes of neighbours. Neighbours with 50
common symbols are equal passages.

Documents lie in blocks, a table bucketed by block that each step reads in
sequence, so texts are shuffled once. What steps exchange about a block is
packed into a few rows; a passage shared by many documents is one fragment
per block.
"""

from __future__ import annotations

import sys
import uuid

import numpy as np
import pandas as pd
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopper.llm.bag_minhash import mix
from hopper.llm.text import whole, works_with
from hopper.session import new_workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PASSAGE, ANCHOR = 50, 20
#: Anchors that one passage may have, and the columns of a fragment.
CHOICES = PASSAGE - ANCHOR + 1
COLUMNS = CHOICES - 1 + PASSAGE
#: Bytes of text in a block, and worked on at once; bytes of text per collection of anchors.
BLOCK_BYTES, STEP_BYTES, CELL_BYTES = 8_000_000, 1_000_000, 24_000_000
LAST = (1 << 63) - 1


def pack(**arrays: np.ndarray) -> bytes:
    """Arrays of numbers as one compressed value."""
    head = ",".join(f"{n}:{a.dtype.str}:{len(a)}" for n, a in arrays.items()).encode()
    return zstandard.compress(len(head).to_bytes(4, "little") + head + b"".join(np.ascontiguousarray(a).tobytes() for a in arrays.values()), 1)


def unpack(value: bytes) -> dict[str, np.ndarray]:
    data = zstandard.decompress(value)
    at = 4 + int.from_bytes(data[:4], "little")
    out = {}
    for part in data[4:at].decode().split(","):
        name, kind, size = part.split(":")
        out[name] = np.frombuffer(data, np.dtype(kind), int(size), at)
        at += out[name].nbytes
    return out


def runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of passages with one anchor: text number, first and last passage, anchor's place and hash."""
    n = len(data) - PASSAGE + 1
    hashed = mix(data.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    width, by_width = 1, {1: hashed}
    while width < 16:
        hashed = hashed[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashed[width:]
        width *= 2
        by_width[width] = hashed
    size = len(data) - ANCHOR + 1
    value = mix(by_width[16][:size] * np.uint64(0xBF58476D1CE4E5B9) + by_width[4][16 : 16 + size])
    # The smallest of 31 values, the first of equal ones, from windows of doubled width.
    best, place, width = value, np.arange(size), 1
    while width < 16:
        left = best[:-width] <= best[width:]
        place, best = np.where(left, place[:-width], place[width:]), np.where(left, best[:-width], best[width:])
        width *= 2
    shift = CHOICES - 16
    place = np.where(best[:n] <= best[shift : shift + n], place[:n], place[shift : shift + n])
    text = np.repeat(np.arange(len(lengths)), lengths)[:n]
    inside = np.arange(n) <= (starts + lengths - PASSAGE)[text]
    at = np.flatnonzero(inside)
    place, text = place[at], text[at]
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])])) if len(at) else at
    last = np.append(new[1:], len(at)) - 1
    return text[new], at[new], at[last], place[new], value[place[new]]


def block_runs(texts: list[bytes]):
    """Runs of each part of a block: first text's number, the part's bytes, text starts, and runs."""
    first = 0
    while first < len(texts):
        last, size = first + 1, len(texts[first])
        while last < len(texts) and size + len(texts[last]) <= STEP_BYTES:
            size += len(texts[last])
            last += 1
        lengths = np.array([len(t) for t in texts[first:last]])
        starts = np.cumsum(lengths) - lengths
        if size >= PASSAGE:
            data = np.frombuffer(b"".join(texts[first:last]), np.uint8)
            yield first, data, starts, runs(data, starts, lengths)
        first = last


def open_block(pdf: pd.DataFrame) -> tuple[pd.DataFrame, list[bytes]]:
    """A block's distinct texts in a fixed order, each with the smallest id that has it."""
    rows = pdf.sort_values(["digest", "id"]).drop_duplicates("digest").reset_index(drop=True)
    return rows, [zstandard.decompress(t) if t else b"" for t in rows["packed"]]


def anchors_of(pdf: pd.DataFrame, cells: int) -> pd.DataFrame:
    """A block's anchors by cell, each once, with whether several of its texts have it."""
    _, texts = open_block(pdf)
    found = [(value, first + text) for first, _, _, (text, _, _, _, value) in block_runs(texts)]
    if not found:
        return pd.DataFrame({"cell": [], "block": [], "packed": []})
    value, text = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((text, value))
    value, text = value[order], text[order]
    start = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
    several = text[start] != text[np.append(start[1:], len(text)) - 1]
    value = value[start]
    cell = (value % np.uint64(cells)).astype(np.int64)
    parts = [(c, np.flatnonzero(cell == c)) for c in np.unique(cell)]
    return pd.DataFrame({"cell": [c for c, _ in parts], "block": pdf["block"].iloc[0], "packed": [pack(a=value[i], s=several[i]) for _, i in parts]})


def shared_anchors(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each block, those of its anchors in this cell that more than one text has."""
    parts = [unpack(p) for p in pdf["packed"]]
    value, count = np.unique(np.concatenate([p["a"] for p in parts]), return_counts=True)
    many = value[count > 1]
    kept = [p["a"][p["s"] | np.isin(p["a"], many, assume_unique=True)] for p in parts]
    return pd.DataFrame([(b, pack(a=k)) for b, k in zip(pdf["block"], kept) if len(k)], columns=["block", "packed"])


def fragments_of(pdf: pd.DataFrame, shared: pd.DataFrame, cells: int) -> pd.DataFrame:
    """A block's fragments by cell, and (cell -1) where its texts have them."""
    if not len(pdf) or not len(shared):
        return pd.DataFrame({"cell": [], "block": [], "packed": []})
    rows, texts = open_block(pdf)
    ids, wanted = rows["id"].to_numpy(), np.sort(np.concatenate([unpack(p)["a"] for p in shared["packed"]]))
    pieces, places = [], []
    for first, data, starts, (text, a, b, place, value) in block_runs(texts):
        at = np.minimum(np.searchsorted(wanted, value), len(wanted) - 1)
        text, a, b, place, value = (x[wanted[at] == value] for x in (text, a, b, place, value))
        column = place[:, None] + np.arange(-(CHOICES - 1), PASSAGE)
        inside = (column >= a[:, None]) & (column < b[:, None] + PASSAGE)
        symbols = np.where(inside, data[np.clip(column, 0, len(data) - 1)], 0).astype(np.uint8)
        low, high = a - place + CHOICES - 1, b - place + CHOICES - 1
        pieces.append((np.column_stack([symbols, low, high]).astype(np.uint8), value))
        places.append((first + text, a - starts[text], low, high))
    symbols, value = (np.concatenate(x) for x in zip(*pieces))
    if not len(symbols):
        return pd.DataFrame({"cell": [], "block": [], "packed": []})
    text, start, low, high = (np.concatenate(x) for x in zip(*places))
    _, one, number = np.unique(symbols.view(f"V{symbols.shape[1]}").ravel(), return_index=True, return_inverse=True)
    owner = np.full(len(one), LAST)
    np.minimum.at(owner, number, ids[text])
    cell = (value[one] % np.uint64(cells)).astype(np.int64)
    out = [(-1, pack(text=text.astype(np.int32), start=start.astype(np.int32), low=low.astype(np.uint8), high=high.astype(np.uint8), number=number.astype(np.int32), owner=owner))]
    for c in np.unique(cell):
        i = np.flatnonzero(cell == c)
        out.append((c, pack(symbols=symbols[one[i]].ravel(), owner=owner[i], number=i.astype(np.int32))))
    return pd.DataFrame({"cell": [c for c, _ in out], "block": pdf["block"].iloc[0], "packed": [p for _, p in out]})


def insert_column(order: np.ndarray, common: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a symbol before each suffix: the new order and the neighbours' common prefixes.

    ``common[i]`` belongs to the suffixes at places i-1 and i of the order.
    """
    ahead = symbols[order]
    moved = np.argsort(ahead, kind="stable")
    longer = np.zeros(len(order), np.int64)
    edges = np.flatnonzero(np.diff(ahead[moved])) + 1
    for a, b in zip([0, *edges], [*edges, len(order)]):
        if b - a > 1:
            # Suffixes with one symbol keep their order; between two of them the smallest prefix counts.
            places = moved[a:b]
            longer[a + 1 : b] = np.minimum.reduceat(common[: places[-1] + 1], places[:-1] + 1) + 1
    return order[moved], longer


def compare_fragments(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each block's fragments, a bit per passage that a smaller id than the fragment's own has."""
    parts = [unpack(p) for p in pdf["packed"]]
    rows = np.concatenate([p["symbols"] for p in parts]).reshape(-1, COLUMNS + 2)
    owner = np.concatenate([p["owner"] for p in parts])
    columns, low, high = np.ascontiguousarray(rows[:, :COLUMNS].T), rows[:, COLUMNS], rows[:, COLUMNS + 1]
    earlier = np.zeros(len(rows), np.uint32)
    order, common = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for c in range(COLUMNS - 1, -1, -1):
        order, common = insert_column(order, common, columns[c])
        if c < CHOICES:
            counts = np.where((low <= c) & (c <= high), owner, LAST)[order]
            start = np.flatnonzero(common < PASSAGE)
            smallest = np.repeat(np.minimum.reduceat(counts, start), np.diff(np.append(start, len(order))))
            earlier[order[smallest < counts]] |= np.uint32(1 << c)
    earlier &= np.uint32((1 << CHOICES) - 1)
    out, at = [], 0
    for block, p in zip(pdf["block"], parts):
        bits = earlier[at : at + len(p["owner"])]
        at += len(bits)
        if bits.any():
            out.append((block, pack(number=p["number"][bits > 0], bits=bits[bits > 0])))
    return pd.DataFrame(out, columns=["block", "packed"])


def cut(text: bytes, starts: np.ndarray, ends: np.ndarray, whole_characters: bool = False) -> tuple[bytes, int, int]:
    """The text without the given byte ranges, the bytes removed and the runs they form.

    With ``whole_characters`` the ranges grow to take in all bytes of a
    UTF-8 character that they part.
    """
    if not len(starts):
        return text, 0, 0
    edge = np.bincount(starts, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1)
    gone = np.cumsum(edge)[: len(text)] > 0
    if whole_characters:
        character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
        gone = (np.bincount(character, weights=gone) > 0)[character]
    spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), spans


def remove_passages(pdf: pd.DataFrame, notes: pd.DataFrame, whole_characters: bool) -> pd.DataFrame:
    """A block's distinct texts without the passages that smaller ids have."""
    if not len(pdf):
        return pd.DataFrame({"digest": [], "first": [], "kept": [], "removed": [], "spans": []})
    rows, texts = open_block(pdf)
    ids = rows["id"].to_numpy()
    text = start = end = np.empty(0, np.int64)
    where = [unpack(p) for p in notes.loc[notes["cell"] == -1, "packed"]]
    if where:
        w = where[0]
        earlier = np.zeros(len(w["owner"]), np.uint32)
        for p in notes.loc[notes["cell"] != -1, "packed"]:
            found = unpack(p)
            earlier[found["number"]] = found["bits"]
        # Another text of this block has the whole fragment under a smaller id, or single passages are known.
        bits = np.where(ids[w["text"]] > w["owner"][w["number"]], np.uint32((1 << CHOICES) - 1), earlier[w["number"]])
        hit = np.flatnonzero(bits)
        low, high = w["low"].astype(np.int64), w["high"].astype(np.int64)
        some = [(hit[on], c) for c in range(CHOICES) if len(on := np.flatnonzero((bits[hit] >> np.uint32(c) & 1 > 0) & (low[hit] <= c) & (c <= high[hit])))]
        if some:
            text = np.concatenate([w["text"][i] for i, _ in some]).astype(np.int64)
            start = np.concatenate([w["start"][i] + c - low[i] for i, c in some])
            order = np.argsort(text, kind="stable")
            text, start = text[order], start[order]
            end = start + PASSAGE
    edges = np.searchsorted(text, np.arange(len(texts) + 1))
    done = [cut(t, start[a:b], end[a:b], whole_characters) for t, a, b in zip(texts, edges[:-1], edges[1:])]
    kept, removed, spans = zip(*done)
    return pd.DataFrame({"digest": rows["digest"], "first": ids, "kept": kept, "removed": removed, "spans": spans})


def _pack_texts(batches):
    """Distinct texts of each batch, compressed, with their smallest ids."""
    for pdf in batches:
        rows = pdf.sort_values("id").drop_duplicates("digest")
        packed = [zstandard.compress(t, 3) for t in rows["text"]]
        yield pd.DataFrame({"block": rows["block"], "digest": rows["digest"], "id": rows["id"], "packed": packed})


@works_with("_digest", "_size", "_short", "_known", "_first", "_kept", "_removed", "_spans")
def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text: str = "text", whole_characters: bool = False) -> DataFrame:
    """Remove each byte covered by a 50-byte string that a document with a smaller id has too.

    All columns stay; ``text`` becomes the remaining bytes as binary (a cut
    may part a character, unless ``whole_characters`` is set: then the rest of
    such a character goes too), and ``n_bytes``, ``n_removed`` and ``n_spans``
    (maximal removed runs) are added, replacing columns of those names.
    Strings are judged on the input. NULL texts count as empty. NULL ids come
    after all others; rows with equal ids don't remove anything from each
    other. Texts under 50 bytes stay whole.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "passages")
    digest = F.unhex(F.md5(whole(text).cast("binary")))
    place = F.coalesce(F.col(id_column).cast("long"), F.lit(LAST))
    size = documents.agg(F.sum(F.octet_length(whole(text)).cast("long"))).first()[0] or 0
    blocks, cells = 1 + size // BLOCK_BYTES, 1 + size // CELL_BYTES

    block = F.pmod(F.xxhash64(digest), F.lit(blocks)).cast("int").alias("block")
    rows = documents.where(F.octet_length(whole(text)) >= PASSAGE).select(block, digest.alias("digest"), place.alias("id"), whole(text).cast("binary").alias("text"))
    packed = rows.mapInPandas(_pack_texts, "block int, digest binary, id long, packed binary").repartition(blocks, "block")
    name = f"passages_{uuid.uuid4().hex}"
    packed.write.format("parquet").bucketBy(blocks, "block").option("path", f"{folder}/texts").option("compression", "none").saveAsTable(name)
    texts = spark.table(name).groupBy("block")

    exchanged = "cell int, block int, packed binary"
    anchors = texts.applyInPandas(lambda pdf: anchors_of(pdf, cells), exchanged)
    anchors.groupBy("cell").applyInPandas(shared_anchors, "block int, packed binary").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    fragments = texts.cogroup(shared.groupBy("block")).applyInPandas(lambda pdf, s: fragments_of(pdf, s, cells), exchanged)
    fragments.write.parquet(f"{folder}/fragments")
    fragments = spark.read.parquet(f"{folder}/fragments")
    found = fragments.where("cell >= 0").groupBy("cell").applyInPandas(compare_fragments, "block int, packed binary")
    notes = fragments.where("cell = -1").unionByName(found.withColumn("cell", F.lit(0)))
    cleaned = texts.cogroup(notes.groupBy("block")).applyInPandas(
        lambda pdf, n: remove_passages(pdf, n, whole_characters), "digest binary, first long, kept binary, removed long, spans long"
    )

    bytes_ = F.octet_length(whole(text)).cast("long")
    # A later copy of a whole text has nothing of its own.
    copy = place > F.col("_first")
    # Only texts too short for a passage travel to the join; the others come back from their blocks.
    added = {"_digest": digest, "_size": bytes_, "_short": F.when(bytes_ < PASSAGE, whole(text).cast("binary"))}
    out = documents.drop("n_bytes", "n_removed", "n_spans").withColumns(added).drop(text)
    cleaned = cleaned.select(F.col("digest").alias("_known"), F.col("first").alias("_first"), F.col("kept").alias("_kept"), F.col("removed").alias("_removed"), F.col("spans").alias("_spans"))
    out = out.join(cleaned, F.col("_digest") == F.col("_known"), "left").withColumns(
        {
            text: F.when(copy, F.lit(b"")).otherwise(F.coalesce("_kept", "_short")),
            "n_bytes": F.col("_size"),
            "n_removed": F.when(copy, F.col("_size")).otherwise(F.coalesce("_removed", F.lit(0))),
            "n_spans": F.when(copy, 1).otherwise(F.coalesce("_spans", F.lit(0))),
        }
    )
    kept = [c for c in documents.columns if c.lower() not in ("n_bytes", "n_removed", "n_spans")]
    return out.select(*kept, "n_bytes", "n_removed", "n_spans")
