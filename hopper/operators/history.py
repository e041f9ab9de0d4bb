"""The history of a table's rows: each known version with the period in which it was valid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(rows: DataFrame, keys: list[str], changed: str, tracked: list[str], prefer: list[str]) -> DataFrame:
    """Keys, tracked columns, ``valid_from``, ``valid_to`` and ``is_current`` of each version.

    Of several rows with one key and change date, the one with the greatest
    ``prefer`` columns counts (NULL lowest). Successive versions with equal
    tracked values are one, NULL equal to NULL. The last version has no
    ``valid_to``. Rows with a NULL key or change date are left out, and
    repeated rows change nothing.
    """
    dated = rows.dropna(subset=[*keys, changed])
    # A partial aggregate: repeated rows of a key never travel.
    chosen = dated.groupBy(*keys, F.col(changed).alias("valid_from")).agg(
        F.max(F.struct(F.struct(*prefer).alias("order"), F.struct(*tracked).alias("values"))).alias("best")
    )
    versions = chosen.select(*keys, "valid_from", F.col("best.values").alias("values"))
    order = Window.partitionBy(*keys).orderBy("valid_from")
    before = versions.withColumn("previous", F.lag("values").over(order))
    same = reduce(lambda a, b: a & b, [F.col(f"values.{c}").eqNullSafe(F.col(f"previous.{c}")) for c in tracked])
    starts = before.where(F.col("previous").isNull() | ~same)
    return starts.withColumn("valid_to", F.lead("valid_from").over(order)).select(
        *keys, "values.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )
