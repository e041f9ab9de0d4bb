"""Mixing sources to target weights with Pareto order sampling.

Each source gets a target number of words. A document's expected number of
copies is its source's target over the source's words, more or less by the
document's own weight; the whole part is certain, the rest is its inclusion
probability p. Documents are ranked by
random odds u/(1-u) over inclusion odds p/(1-p), u a hash of the document,
and taken in that order until the source's remaining words are used up.
A document too long for what is left is passed over, and the ranking is gone
through again for the gap it leaves.

A running total over a whole source would put the source into one task.
Instead ranks fall into ranges whose totals are added up first; only the
range in which a source's words run out is looked at document by document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopper.llm.text import words, works_with
from hopper.session import new_workspace

#: How often the ranking is gone through; each time the gap to the target shrinks.
PASSES = 3


@dataclass
class Mix:
    """A worked-out mix. ``sizes`` has a row per document, ``rules`` one per source."""

    sizes: DataFrame
    rules: DataFrame


def source_targets(sources: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size, ...)``, one row per source.

    Sources in code point order (NULL last) take ``weights`` in turn and share
    ``share`` times all words; none gets over ``most`` times its own words,
    and the excess goes to the others by weight. The level at which that
    settles comes from running totals over sources in the order in which they
    reach their limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sources.withColumn("_w", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    weighed = weighed.withColumn("_limit", most * F.col("source_size"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / (
        F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    )
    levels = weighed.withColumn("_level", level).withColumn("_full", F.col("_level") * F.col("_w") >= F.col("_limit"))
    settled = F.min(F.when(~F.col("_full"), F.struct(F.col("_limit") / F.col("_w"), "_level"))).over(everything)["_level"]
    return levels.withColumn("target", F.when(F.col("_full"), F.col("_limit")).otherwise(settled * F.col("_w"))).drop(
        "_w", "_limit", "_level", "_full"
    )


def draw(id_column: str, text: str, seed: int) -> Column:
    """A number in (0, 1) fixed by the document's id, text and the seed."""
    key = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text))
    return (F.shiftrightunsigned(key, 12).cast("double") + 0.5) / float(1 << 52)


def _weight(weight: str | None) -> Column:
    """The document's weight; NULL, NaN and negative ones count as 0, and without a column all are 1."""
    if weight is None:
        return F.lit(1.0)
    return F.greatest(F.nanvl(F.coalesce(F.col(weight).cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(0.0))


def expected_copies(weight: Column, rule: Callable[[str], Column]) -> Column:
    """How many copies of a document the mix takes on average.

    ``rule`` gives the source's columns: ``ratio`` (target over words), the
    mean weight of its words, and ``spread``, which brings weights as near to
    the mean as it takes for no document to exceed ``most`` copies. The words
    expected of a source add up to its target, whatever the weights.
    """
    return F.least(rule("ratio") * (1 + rule("spread") * (weight / rule("mean") - 1)), rule("most"))


def _rank(u: Column, p: Column) -> Column:
    """Pareto rank q = (u/(1-u)) / (p/(1-p)), mapped to q/(1+q) so that it lies in [0, 1]."""
    a, b = u * (1 - p), (1 - u) * p
    return a / (a + b)


def _taken(size: Column, rank: Column, rules: Column) -> Column:
    """True when one of the source's rules (rank up to ``upto``, size up to ``fits``) takes the document."""
    return F.exists(rules, lambda r: (rank <= r["upto"]) & (size <= r["fits"]))


def _cut(open_docs: DataFrame, need: DataFrame, ranges: int) -> DataFrame:
    """For each source the greatest rank at which the documents up to it still fit.

    ``open_docs`` (source, size, rank) hold what may be taken, ``need``
    (source, left) the words wanted. Gives (source, upto, used).
    """
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    cell = F.floor(F.col("rank") * ranges)
    totals = open_docs.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("words"), F.max("rank").alias("last"))
    upto = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    running = totals.withColumn("end", F.sum("words").over(upto)).alias("t")
    running = running.join(need.alias("n"), F.expr("t.source <=> n.source")).select("t.*", "left")
    whole_cells = running.where("end <= left").groupBy("source").agg(F.max("last").alias("upto"), F.max("end").alias("used"))
    border = running.where("end > left").groupBy("source").agg(F.min(F.struct("cell", (F.col("end") - F.col("words")).alias("start"), "left")).alias("b"))
    border = border.select(F.col("source").alias("_s"), "b.*")
    inside = open_docs.withColumn("_cell", cell).join(border, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_cell") == F.col("cell")))
    # Equal ranks are taken or left together: the default frame ends with the last equal row.
    inside = inside.withColumn("end", F.col("start") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    single = inside.where("end <= left").groupBy("source").agg(F.max("rank").alias("upto"), F.max("end").alias("used"))
    return whole_cells.unionByName(single).groupBy("source").agg(F.max("upto").alias("upto"), F.max("used").alias("used"))


def plan_mix(
    documents: DataFrame,
    weights: list[int],
    share: float,
    most: float = 2.0,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 20240229,
    weight: str | None = None,
) -> Mix:
    """Decide how many copies of each document a mix of all sources takes.

    ``sizes``: id, source, size (words; NULL text: 0), source_size, target and
    ``copies`` for each document, repeated rows included. ``rules``: per
    source, what gives the certain copies and the ranks taken once more, for
    :func:`apply_mix`. The column ``weight`` makes documents of one source
    likelier than others, in proportion unless that would take more than
    ``most`` copies. Documents with equal id, text and weight share one fate.
    A NULL source is a source of its own. An empty table gives empty results.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "mix")
    sized = documents.select(
        F.col(id_column).alias("id"),
        F.col(source).alias("source"),
        F.size(words(text)).cast("long").alias("size"),
        draw(id_column, text, seed).alias("u"),
        _weight(weight).alias("weight"),
    )
    sized.write.parquet(f"{folder}/sized")
    sized = spark.read.parquet(f"{folder}/sized")
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count("*").alias("documents"),
        F.sum(F.col("size") * F.col("weight")).alias("_weighed"),
        F.max("weight").alias("_peak"),
    )
    ratio = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    # Without any weight on its words, a source's documents are all alike.
    mean = F.when(F.col("_weighed") > 0, F.col("_weighed") / F.col("source_size"))
    room = (most / F.col("ratio") - 1) / (F.col("_peak") / F.col("mean") - 1)
    spread = F.when(F.col("mean").isNotNull() & (F.col("_peak") > F.col("mean")) & (F.col("ratio") > 0), F.least(F.lit(1.0), room)).otherwise(0.0)
    rules = source_targets(sources, weights, share, most).withColumn("ratio", ratio).withColumn("mean", mean).withColumn("spread", spread)
    rules = rules.select("source", "source_size", "documents", "target", "ratio", "spread", F.coalesce("mean", F.lit(1.0)).alias("mean"), F.lit(float(most)).alias("most"))
    rules.write.parquet(f"{folder}/targets")
    rules = spark.read.parquet(f"{folder}/targets")

    # About as many ranges as documents in a range, so that neither grows with the whole table.
    largest = rules.agg(F.max("documents")).first()[0] or 0
    ranges = max(16, int(largest**0.5))
    certain = _with_rank(sized, rules).groupBy("source", "target").agg(F.sum(F.col("certain") * F.col("size")).alias("certain"))
    cuts = certain.select("source", (F.col("target") - F.col("certain")).alias("left")).withColumn(
        "rules", F.array().cast("array<struct<upto:double,fits:double>>")
    )
    cuts.write.parquet(f"{folder}/open")
    cuts = spark.read.parquet(f"{folder}/open")
    for step in range(PASSES):
        now = cuts.withColumnRenamed("source", "_s")
        pool = _with_rank(sized, rules).join(now, F.col("source").eqNullSafe(F.col("_s")))
        pool = pool.where((F.col("chance") > 0) & (F.col("size") <= F.col("left")) & ~_taken(F.col("size"), F.col("rank"), F.col("rules")))
        found = _cut(pool.select("source", "size", "rank"), cuts.select("source", "left"), ranges).withColumnRenamed("source", "_f")
        rule = F.array(F.struct(F.col("upto"), F.col("left").cast("double").alias("fits")))
        cuts = cuts.join(found, F.col("source").eqNullSafe(F.col("_f")), "left").select(
            "source",
            (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"),
            F.when(F.col("upto").isNull(), F.col("rules")).otherwise(F.concat("rules", rule)).alias("rules"),
        )
        cuts.write.parquet(f"{folder}/cuts{step}")
        cuts = spark.read.parquet(f"{folder}/cuts{step}")
    cuts = cuts.select(F.col("source").alias("_s"), "rules")
    rules = rules.join(cuts, F.col("source").eqNullSafe(F.col("_s"))).drop("_s", "documents")
    ranked = _with_rank(sized, rules)
    return Mix(ranked.withColumn("copies", _copies()).select("id", "source", "size", "source_size", "target", "copies"), rules)


def _with_rank(sized: DataFrame, rules: DataFrame) -> DataFrame:
    per_source = rules.withColumnRenamed("source", "_r")
    joined = sized.join(per_source, F.col("source").eqNullSafe(F.col("_r"))).drop("_r")
    joined = joined.withColumn("_expected", expected_copies(F.col("weight"), F.col)).withColumn("certain", F.floor("_expected"))
    joined = joined.withColumn("chance", F.col("_expected") - F.col("certain")).drop("_expected")
    return joined.withColumn("rank", _rank(F.col("u"), F.col("chance")))


def _copies() -> Column:
    extra = (F.col("chance") > 0) & _taken(F.col("size"), F.col("rank"), F.col("rules"))
    return (F.col("certain") + extra.cast("long")).cast("long")


@works_with("_mix", "_expected", "_copy")
def apply_mix(
    documents: DataFrame,
    mix: Mix,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 20240229,
    weight: str | None = None,
) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, columns unchanged.

    Names, seed and weight are those given to :func:`plan_mix`. Only the
    per-source rules are joined, so no text is shuffled.
    """
    rules = mix.rules.select(F.struct("source", "ratio", "spread", "mean", "most", "rules").alias("_mix"))
    rows = documents.join(rules, F.col(source).eqNullSafe(F.col("_mix.source")))
    rows = rows.withColumn("_expected", expected_copies(_weight(weight), lambda c: F.col(f"_mix.{c}")))
    chance = F.col("_expected") - F.floor("_expected")
    extra = (chance > 0) & _taken(F.size(words(text)).cast("long"), _rank(draw(id_column, text, seed), chance), F.col("_mix.rules"))
    copies = (F.floor("_expected") + extra.cast("long")).cast("int")
    return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).select(*(F.col(f"`{c}`") for c in documents.columns))
