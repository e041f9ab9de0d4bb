"""Exact batch numbers in a global order without a single-partition window.

``ntile(n) OVER (ORDER BY ...)`` with no partition key moves every row to
one task. Instead rows are range-partitioned and sorted on the order key,
each row gets its position inside its partition, the tiny table of
per-partition counts gives each partition's offset, and the global rank
``r`` follows. With ``q = n div b`` and ``m = n mod b`` the first ``m``
batches take ``q + 1`` rows and the rest ``q``.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PID, POS, RANK = "_range_pid", "_range_pos", "_rank"

#: Rows that one task sorts at a time.
ROWS_PER_RANGE = 1_000_000


def order_columns(change_column: str, keys: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in [change_column, *keys]]


def stage_ranked(df: DataFrame, order: list[Column], path: str, partitions: int, protect=None) -> DataFrame:
    """Write ``df`` range-partitioned and sorted on ``order``, with positions.

    Returns the staged table read back. Range bounds come from sampling, so
    the numbering is fixed once by materializing it here. ``protect``
    (DataFrame -> DataFrame, row by row) tokenizes or encrypts the sorted rows
    before they are stored: they are sorted by their plain values, and the long
    tokens and ciphertext are not shuffled.
    """
    ordered = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    ordered = ordered if protect is None else protect(ordered)
    pid = F.spark_partition_id()
    numbered = ordered.withColumn(PID, pid).withColumn(
        POS, F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    )
    # Read again only to write the target; zstd halves hexadecimal text, which snappy leaves long.
    numbered.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def range_count(df: DataFrame) -> int:
    """Range partitions for sorting ``df``: one per million rows, at least as many as a shuffle has."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_RANGE))


def partition_offsets(staged: DataFrame) -> tuple[list[int], int]:
    """Row offset of each range partition and the total row count.

    Collects one count per partition: bounded by the partition count, not
    by the data.
    """
    counts = dict(staged.groupBy(PID).count().collect())
    size = (max(counts) + 1) if counts else 0
    per = [counts.get(i, 0) for i in range(size)]
    offsets = [0, *accumulate(per)][:-1] if per else []
    return offsets, sum(per)


def global_rank(offsets: list[int]) -> Column:
    if not offsets:
        return F.col(POS)
    table = F.array(*[F.lit(o).cast("long") for o in offsets])
    return F.element_at(table, F.col(PID) + 1) + F.col(POS)


def batch_of(rank: Column, rows: int, batches: int) -> Column:
    """1-based batch of a 0-based rank; earlier batches take the remainder."""
    q, m = divmod(rows, batches)
    head = m * (q + 1)
    if q == 0:
        return (rank + 1).cast("int")
    return F.when(rank < head, F.floor(rank / (q + 1)) + 1).otherwise(
        F.floor((rank - head) / q) + m + 1
    ).cast("int")


def assign_batches(
    df: DataFrame,
    order: list[Column],
    staging_path: str,
    batches: int = 10,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Rows of ``df`` with ``batchno`` and the row count.

    The data is staged once (``staging_path``); the result reads from it.
    """
    if partitions is None:
        partitions = range_count(df)
    staged = stage_ranked(df, order, staging_path, partitions)
    offsets, rows = partition_offsets(staged)
    rank = global_rank(offsets)
    out = staged.withColumn("batchno", batch_of(rank, rows, batches)).drop(PID, POS)
    return out, rows


def partitions_for(offsets: list[int], rows: int, start: int, end: int) -> tuple[int, int]:
    """First and last range partition holding ranks ``[start, end)``.

    Each staged file comes from one partition, so a filter on the partition
    id lets Parquet statistics skip the files of other batches.
    """
    bounds = [*offsets, rows]
    first = max(i for i in range(len(offsets)) if bounds[i] <= start) if offsets else 0
    last = max(i for i in range(len(offsets)) if bounds[i] < end) if offsets else 0
    return first, last


def batch_rank_bounds(rows: int, batches: int) -> list[tuple[int, int, int]]:
    """``(batchno, first_rank, end_rank)`` for every non-empty batch."""
    q, m = divmod(rows, batches)
    out, start = [], 0
    for b in range(1, batches + 1):
        size = q + 1 if b <= m else q
        if size == 0:
            break
        out.append((b, start, start + size))
        start += size
    return out
