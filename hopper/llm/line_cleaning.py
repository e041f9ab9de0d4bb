"""Line-first text cleaning and base text statistics, in SQL functions only.

Rules judge each line by itself: lines without sentence punctuation,
navigation bars, symbol runs, shouting and stock phrases are removed. A
document is rejected when the removed lines held too much of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopper.llm.text import WORD, let, whole, words, works_with

SYMBOLS = "[#*$%&|<>]"
#: The end of a sentence (marks of Latin, Chinese, Indic, Arabic, Armenian and Ethiopic scripts), at the line's end or before white space.
SENTENCE_END = r"[.!?…。！？।॥؟۔։።][\"'”’»)\]]*(\s|$)"
#: Marks that divide the entries of a navigation bar.
DIVIDERS = r"(^|\s)[|>»›•·/]+(?=\s|$)"
#: Any character of a divider or symbol.
MARKS = "[|>»›•·/#*$%&<]"
#: Stock phrases of web pages, in lower case.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)"
    r"|enable javascript|javascript is disabled|sign in to|log in to|subscribe to our newsletter"
    r"|skip to (main )?content|click here to|lorem ipsum)\b"
)


def _matches(text: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def line_fails(line: Column) -> Column:
    """True for lines to remove. Empty lines and lines of white space stay.

    Cheap conditions come first, so that most lines are spared the costly searches.
    """

    def shouts(capitals: Column) -> Column:
        letters = F.length(F.regexp_replace(line, r"\P{L}+", ""))
        # Seven tenths of over 20 letters are over 14.
        return (capitals > 14) & (letters > 20) & (capitals * 10 > letters * 7)

    def judge(n: Column) -> Column:
        marks = (_matches(line, DIVIDERS) * 4 >= F.greatest(n, F.lit(8))) | (_matches(line, SYMBOLS + "{2,}") * 5 > n)
        return (n > 0) & (
            ~line.rlike(SENTENCE_END)
            | (line.rlike(MARKS) & marks)
            | (F.contains(line, F.lit("!!")) & (_matches(line, r"!!+") * 4 > n))
            | let(F.length(F.regexp_replace(line, r"\P{Lu}+", "")), shouts)
            | ((n <= 20) & line.rlike(BOILERPLATE))
        )

    return let(_matches(line, WORD), judge)


def repeated_window_words(found: Column, width: int = 5) -> Column:
    """How many of the words lie in a run of ``width`` words found at least twice."""

    def count(windows: Column) -> Column:
        # Equal windows are neighbours once sorted by hash; only texts with any get that far.
        order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, i, step: F.coalesce(F.get(s, i + step)["h"] == F.get(s, i)["h"], F.lit(False))
        # The step before the first element would count from the end.
        twice = lambda s: F.filter(s, lambda e, i: same(s, i, 1) | ((i > 0) & same(s, i, -1)))
        cover = lambda s: F.flatten(F.transform(twice(s), lambda e: F.sequence(e["i"], e["i"] + (width - 1))))
        repeated = F.size(F.array_distinct(let(order, cover)))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), repeated).otherwise(0)

    def windows(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (width - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, width))))

    hashes = F.transform(found, lambda w: F.xxhash64(w))
    return let(hashes, lambda h: let(windows(h), count))


def text_statistics(text: str) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    body = whole(text)

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"),
        )

    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    dup_lines = let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    symbols = F.octet_length(body) - F.octet_length(F.regexp_replace(body, SYMBOLS + "+", ""))
    return F.struct(let(words(text), of_words).alias("w"), symbols.cast("long").alias("n_symbols"), dup_lines.cast("long").alias("n_dup_lines"))


@works_with("_stats", "_lines", "_removed")
def clean_documents(documents: DataFrame, text: str = "text", most_lost: float = 0.5) -> DataFrame:
    """Add base statistics, ``clean_text``, ``lost`` and the verdict ``kept``.

    ``clean_text`` is the text without the lines that fail, ``lost`` the share
    of its characters (without white space) that they held. ``base_failed``
    marks texts of under ten words or with over a fifth of their words in
    repeated runs; ``kept`` is false for those and where ``lost`` exceeds
    ``most_lost``. A NULL or empty text has zero statistics, loses nothing
    and fails the base rules. Each row is judged by itself, so repeated rows
    and NULL ids don't matter; columns with the added names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "lost", "base_failed", "kept"]
    rows = documents.drop(*({a for a in added} - {text})).withColumns(
        {
            "_stats": text_statistics(text),
            "_lines": F.transform(F.split(whole(text), "\n"), lambda line: F.struct(line.alias("line"), line_fails(line).alias("fails"))),
        }
    )
    joined = lambda fails: F.array_join(F.transform(F.filter("_lines", lambda x: x["fails"] == fails), lambda x: x["line"]), "\n")
    removed = F.length(F.regexp_replace(joined(True), r"[\x20\x09-\x0D]+", ""))
    rows = rows.withColumns(
        {
            "n_words": F.col("_stats.w.n_words"),
            "word_chars": F.col("_stats.w.word_chars"),
            "n_symbols": F.col("_stats.n_symbols"),
            "n_dup_lines": F.col("_stats.n_dup_lines"),
            "n_repeat_words": F.col("_stats.w.n_repeat_words"),
            "clean_text": joined(False),
            "_removed": removed,
        }
    ).drop("_stats", "_lines")
    rows = rows.withColumn("lost", F.when(F.col("word_chars") > 0, F.col("_removed") / F.col("word_chars")).otherwise(0.0)).drop("_removed")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("lost") <= most_lost))
