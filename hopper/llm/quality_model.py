"""A text quality classifier: a generalised additive model with pairwise interactions.

Each feature is cut into bins. Boosting goes through the features in turn and
adds a shallow tree over one feature's bins to that feature's lookup table;
then the same over pairs of features that explain what is left. A text's score
is the sum of the table entries of its bins.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopper.llm.text import let, whole, words, works_with

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS, PAIR_BINS = 64, 12
FEATURES = [
    "log_words", "word_length", "variety", "distinct", "symbols", "exclamations", "capitals", "digits", "sentence_ends", "commas", "lines",
]


def text_features(text: str) -> dict[str, Column]:
    """Numbers that describe a text's form; the same formulas for any language."""
    body = whole(text)
    dropped = lambda pattern: F.length(body) - F.length(F.regexp_replace(body, pattern, ""))

    def of_words(w: Column) -> Column:
        n = F.greatest(F.size(w), F.lit(1))
        lengths = F.length(F.array_join(w, ""))
        return F.struct(
            F.size(w).alias("n"),
            (lengths / n).alias("word_length"),
            (F.size(F.array_distinct(w)) / F.sqrt(n)).alias("variety"),
            (F.size(F.array_distinct(w)) / n).alias("distinct"),
        )

    found = F.col("_words")
    per_word = lambda c: c / F.greatest(found["n"], F.lit(1))
    return {
        "_words": let(words(text), of_words),
        "log_words": F.log1p(found["n"].cast("double")),
        "word_length": found["word_length"],
        "variety": found["variety"],
        "distinct": found["distinct"],
        "symbols": per_word(dropped(r"[#*$%&|<>]+")),
        "exclamations": per_word(dropped("[!?]+")),
        "capitals": per_word(dropped("[A-ZÀ-ÖØ-Þ]+")),
        "digits": per_word(dropped("[0-9]+")),
        "sentence_ends": per_word(dropped("[.。]+")),
        "commas": per_word(dropped("[,;:]+")),
        "lines": per_word(dropped("\n+")),
    }


@dataclass
class AdditiveModel:
    """Lookup tables of single features and of pairs, on a log-odds scale."""

    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for j, (cuts, table) in enumerate(zip(self.cuts, self.tables)):
            total += table[np.searchsorted(cuts, x[:, j], side="right")]
        if self.pairs:
            coarse = [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(self.pair_cuts)]
            for (a, b), table in self.pairs.items():
                total += table[coarse[a], coarse[b]]
        return total


def _cuts(x: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.empty(0)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Newton steps of the leaves of the best tree over one row of bins."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        at = int(np.argmax(gains)) + 1
        if gains[at - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and Newton steps of the best cut of a grid of bins into four."""
    sums = [np.cumsum(np.cumsum(m, 0), 1) for m in (g, h)]
    parts = []
    for s in sums:
        a = s[:-1, :-1]
        b, c = s[:-1, -1:] - a, s[-1:, :-1] - a
        parts.append((a, b, c, s[-1, -1] - a - b - c))
    gains = sum(_gain(pg, ph) for pg, ph in zip(*parts))
    if not gains.size:
        return 0.0, np.zeros_like(g)
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    step = np.empty_like(g)
    for rows, cols, k in ((slice(i + 1), slice(j + 1), 0), (slice(i + 1), slice(j + 1, None), 1), (slice(i + 1, None), slice(j + 1), 2), (slice(i + 1, None), slice(j + 1, None), 3)):
        step[rows, cols] = parts[0][k][i, j] / (parts[1][k][i, j] + 1.0)
    return float(gains[i, j] - _gain(g.sum(), h.sum())), step


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 120, pair_rounds: int = 40, pairs: int = 5, rate: float = 0.15) -> AdditiveModel:
    """Fit the model to 0/1 labels. Without both classes it gives the same score to all."""
    share = (y.sum() + 1.0) / (len(y) + 2.0)
    cuts = [_cuts(x[:, j], BINS) for j in range(x.shape[1])]
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts, [np.zeros(len(c) + 1) for c in cuts])
    if len(np.unique(y)) < 2:
        return model
    total = np.full(len(y), model.base)
    bins = [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(cuts)]

    def residual():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, b in enumerate(bins):
            g, h = residual()
            size = len(model.tables[j])
            step = rate * _tree(np.bincount(b, g, size), np.bincount(b, h, size))
            model.tables[j] += step
            total += step[b]

    model.pair_cuts = [_cuts(x[:, j], PAIR_BINS) for j in range(x.shape[1])]
    coarse = [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(model.pair_cuts)]

    def grid(a: int, b: int):
        shape = (len(model.pair_cuts[a]) + 1, len(model.pair_cuts[b]) + 1)
        at = coarse[a] * shape[1] + coarse[b]
        return _quadrants(*(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in residual()))

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -grid(*p)[0])[:pairs]
    for a, b in ranked:
        model.pairs[a, b] = np.zeros((len(model.pair_cuts[a]) + 1, len(model.pair_cuts[b]) + 1))
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            step = rate * grid(a, b)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


@works_with("_words")
def with_features(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns FEATURES, replacing those of the same names.

    A NULL text has the features of an empty one, all zero. Rows are judged
    one by one, so repeated rows get equal features.
    """
    columns = text_features(text)
    first = documents.drop(*(set(FEATURES) - {text})).withColumn("_words", columns.pop("_words"))
    return first.withColumns(columns).drop("_words")


def training_rows(features: DataFrame, labels: DataFrame, label: str, most_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of at most ``most_rows`` labelled documents, picked by hash.

    Documents whose labels are NULL or contradict each other are left out.
    """
    agreed = labels.groupBy("doc_id").agg(F.min(label).alias("_y"), F.max(label).alias("_z")).where("_y = _z")
    rows = features.select("doc_id", *FEATURES).join(agreed, "doc_id").orderBy(F.xxhash64("doc_id"), *FEATURES).limit(most_rows)
    found = rows.select(*FEATURES, "_y").toPandas()
    return found[FEATURES].to_numpy(np.float64), found["_y"].to_numpy(np.float64)


def score(features: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """Add the probability of label 1, from the model's lookup tables; an empty table gives an empty one."""

    @F.pandas_udf("double")
    def probability(x: pd.DataFrame) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-model.log_odds(x[FEATURES].to_numpy(np.float64)))))

    return features.withColumn(column, probability(F.struct(*FEATURES)))
