"""Spelling variants: words one edit apart, grouped under their most frequent form.

Each word looks for words that differ by one inserted, deleted or replaced
character by scanning a sorted list. Rows of the edit matrix, kept to the band
that one edit can reach, are reused for the prefix that a listed word shares
with the one before it. Once every cell of a row exceeds one edit, all words
with that prefix are skipped.

The vocabulary is cut into many lists: one edit lies within one of a word's
four parts, so two words one edit apart share all before and after that part.
Words that share so much form a list, whose differing parts are sorted and
scanned. No task sees the whole vocabulary.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby, product

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopper.llm.text import whole

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Parts that a word is cut into to find its lists.
PARTS = 4
#: A word: a run of letters, those of Latin-1 included.
RUN = "[a-zÀ-ÿ]+"


def lower_runs(text: str | Column) -> Column:
    """The words of a text, A to Z in lower case; none for NULL."""
    lower = F.translate(whole(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(RUN), F.lit(0))


def _band_steps() -> dict[tuple, list[tuple]]:
    """The next row of the edit matrix for each row, by which of the word's three characters in the band match.

    A row holds the edits between a listed word's first d characters and the
    first d-1, d and d+1 of the other word; 2 stands for 2 and more.
    """
    def step(row: tuple, a: bool, b: bool, c: bool) -> tuple:
        first = min(row[0] + (not a), row[1] + 1)
        second = min(row[1] + (not b), row[2] + 1, first + 1)
        return min(first, 2), min(second, 2), min(row[2] + (not c), second + 1, 2)

    return {row: [step(row, *match) for match in product((False, True), repeat=3)] for row in product(range(3), repeat=3)}


STEPS = _band_steps()


def near_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """All pairs of ``words``, sorted and distinct, that are exactly one edit apart."""
    common, far = [0, *(_shared(a, b) for a, b in zip(words, words[1:])), 0], (2, 2, 2)
    for at, word in enumerate(words):
        size, padded = len(word), f"\0{word}\0\0"
        rows = [(2, 0, 1), *[(1, 0, 1)] * size]
        other, keep = at + 1, common[at + 1]
        while other < len(words):
            listed = words[other]
            del rows[keep + 1 :]
            row = rows[-1]
            for d in range(keep + 1, min(len(listed), size + 1) + 1):
                c = listed[d - 1]
                row = STEPS[row][4 * (padded[d - 1] == c) + 2 * (padded[d] == c) + (padded[d + 1] == c)]
                rows.append(row)
                if row == far:
                    break
            if row == far:
                # No word with this prefix can be near.
                other = bisect_right(words, listed[: len(rows) - 1] + "\U0010ffff", other + 1)
                keep = _shared(listed, words[other]) if other < len(words) else 0
                continue
            gap = size - len(listed)
            if -1 <= gap <= 1 and row[gap + 1] == 1:
                yield word, listed
            other += 1
            keep = min(common[other], len(rows) - 1)


def _shared(a: str, b: str) -> int:
    """Length of the common prefix."""
    for n, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return n
    return min(len(a), len(b))


def one_edit_apart(vocabulary: DataFrame) -> DataFrame:
    """All pairs (word, near), in both directions, of distinct words that are one edit apart."""
    length = F.length("word")

    def lists(size: Column) -> list[Column]:
        """The lists for pairs whose shorter word has ``size`` characters, one for each part that the edit can lie in."""
        cuts = [F.floor(size * k / PARTS).cast("int") for k in range(PARTS + 1)]
        return [
            F.struct(
                F.concat_ws(" ", size, F.lit(k), F.substring("word", F.lit(1), before)).alias("head"),
                F.substring("word", length - size + after + 1, size - after).alias("tail"),
                F.substring("word", before + 1, length - size + after - before).alias("part"),
            )
            for k, (before, after) in enumerate(zip(cuts, cuts[1:]))
        ]

    # A word can be the shorter one of a pair, or the longer one.
    dealt = vocabulary.where(length > 0).select(F.explode(F.array(*lists(length), *lists(length - 1))).alias("x")).select("x.*")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((r for pdf in batches for r in zip(pdf["head"], pdf["tail"], pdf["part"])))
        found = []
        for (head, tail), own in groupby(rows, key=lambda r: r[:2]):
            parts = [part for _, _, part in own]
            if len(parts) > 1:
                start = head.rpartition(" ")[2]
                found += [(start + a + tail, start + b + tail) for a, b in near_pairs(sorted(parts))]
            if len(found) > 50_000:
                yield _both_ways(found)
                found = []
        yield _both_ways(found)

    ordered = dealt.repartition("head", "tail").sortWithinPartitions("head", "tail")
    return ordered.mapInPandas(scan, "word string, near string").distinct()


def _both_ways(pairs: list[tuple[str, str]]) -> pd.DataFrame:
    return pd.DataFrame(pairs + [(b, a) for a, b in pairs], columns=["word", "near"], dtype="str")


def spelling_groups(words: DataFrame, folder: str, column: str = "word", min_length: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word that is long and frequent enough.

    ``words`` has a row for each occurrence. ``n`` counts them and ``n_near``
    the words one edit away. ``form`` is the most frequent of these, the first
    in character order among equals, if it occurs at least ``ratio`` times as
    often as the word, and ``form_n`` its count; otherwise both are NULL.
    ``root`` is where following the forms ends, the word itself if it has
    none. NULL words are left out. Tables of the run are written below ``folder``.
    """
    spark = words.sparkSession
    counted = words.where(F.length(column) >= min_length).groupBy(F.col(column).alias("word")).agg(F.count("*").alias("n"))
    counted.where(F.col("n") >= min_count).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    near = one_edit_apart(vocabulary).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The smallest of (-n, word) is the most frequent, then the first.
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    enough = -F.col("best.minus_n") >= ratio * F.col("n")
    placed = vocabulary.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, -F.col("best.minus_n")).alias("form_n")
    )
    placed.write.parquet(f"{folder}/forms")
    placed = spark.read.parquet(f"{folder}/forms")
    roots = _roots(placed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), folder)
    return placed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame, folder: str) -> DataFrame:
    """Where each word's chain of forms ends. Each pass doubles the steps taken; counts grow along a chain, so it ends."""
    spark, number, moved = steps.sparkSession, 0, True
    while moved:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        joined.write.parquet(f"{folder}/roots{number}")
        joined = spark.read.parquet(f"{folder}/roots{number}")
        moved, steps, number = bool(joined.where("moved").limit(1).count()), joined.drop("moved"), number + 1
    return steps
