"""Relational sources and the extracts a Raw load makes from them.

Two source kinds share one interface:

* :class:`JdbcSource` reads a remote table or aliased subquery over JDBC.
  Counts and bounds are computed remotely as aggregate subqueries; filters
  are placed inside the remote query so the database applies them; split
  reads use Spark's ``partitionColumn`` ranges or one predicate per slice.
* :class:`TableSource` reads a Parquet folder or catalog table. Filters are
  pushed into the Parquet scan by Catalyst; parallelism comes from file
  splits, so split options are accepted and have no effect on the result.

The extract functions only talk to this interface.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType

from hopper.operators import batches, versions
from hopper.operators.marks import RECURRENCE_MONTHS, slice_number
from hopper.session import new_workspace, remove_own_folder

_SIMPLE_NAME = re.compile(r"^[A-Za-z_][\w$#]*(\.[A-Za-z_][\w$#]*)*$")


_ALIAS = re.compile(r"\s*((AS\s+)?[A-Za-z_][\w$#]*)?\s*", re.I)


def _ts_text(value: dt.datetime) -> str:
    return value.strftime("%Y-%m-%d %H:%M:%S.%f")


def _inner_query(text: str) -> str:
    """The SELECT inside ``(SELECT ...)`` or ``(SELECT ...) alias``; other queries as they are."""
    depth, quoted = 0, False
    for at, char in enumerate(text if text.startswith("(") else ""):
        quoted ^= char == "'"
        depth += 0 if quoted else (char == "(") - (char == ")")
        if depth == 0:
            return text[1:at] if _ALIAS.fullmatch(text[at + 1 :]) else text
    return text


@dataclass(frozen=True)
class JdbcSource:
    """A remote relation: a table name or a ``SELECT`` (aliased automatically)."""

    url: str
    table: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    fetchsize: int | None = None
    options: dict = field(default_factory=dict)

    def relation(self, where: str | None = None, alias: str = "src_rel") -> str:
        """What follows FROM: the table's name, or a subquery under one alias."""
        base = self.table.strip()
        if _SIMPLE_NAME.match(base):
            return base if where is None else f"(SELECT * FROM {base} WHERE {where}) {alias}"
        inner = _inner_query(base)
        if where is not None:
            inner = f"SELECT * FROM ({inner}) src_q WHERE {where}"
        return f"({inner}) {alias}"

    def _props(self) -> dict:
        # Database timestamps have no zone; without this Spark would shift them by the session's.
        props = {"preferTimestampNTZ": "true", **self.options}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        if self.fetchsize is not None:
            props["fetchsize"] = str(self.fetchsize)
        return props

    def reader(self, spark: SparkSession):
        r = spark.read.format("jdbc").option("url", self.url)
        for k, v in self._props().items():
            r = r.option(k, v)
        return r

    def read(self, spark: SparkSession, where: str | None = None) -> DataFrame:
        return self.reader(spark).option("dbtable", self.relation(where)).load()

    def literal(self, value) -> str:
        if isinstance(value, dt.datetime):
            return f"TIMESTAMP '{_ts_text(value)}'"
        if isinstance(value, dt.date):
            return f"DATE '{value.isoformat()}'"
        if isinstance(value, str):
            return "'" + value.replace("'", "''") + "'"
        return str(value)

    def count_query(self, where: str | None = None) -> str:
        """Remote row count, as an aliased subquery."""
        return f"(SELECT COUNT(*) AS ROW_COUNT FROM {self.relation(where, 'cnt_q')}) cnt_rel"

    def bounds_query(self, column: str) -> str:
        """Remote minimum and maximum of ``column``, as an aliased subquery."""
        return f"(SELECT MIN({column}) AS LO, MAX({column}) AS HI FROM {self.relation(alias='b_q')}) b_rel"

    def quantile_query(self, column: str, parts: int, where: str | None = None) -> str:
        """Remote ``NTILE`` buckets of ``column``; each bucket's minimum is a cut."""
        return (
            f"(SELECT MIN({column}) AS CUT FROM (SELECT {column}, NTILE({int(parts)}) OVER (ORDER BY {column}) "
            f"AS BUCKET FROM {self.relation(where, 'q_src')} WHERE {column} IS NOT NULL) q_b GROUP BY BUCKET) q_rel"
        )

    def count(self, spark: SparkSession, where: str | None = None) -> int:
        return int(self.reader(spark).option("dbtable", self.count_query(where)).load().first()[0])

    def tally_query(self, conditions: list[str]) -> str:
        """Remote counts of the rows that meet each condition, as an aliased subquery."""
        sums = ", ".join(f"SUM(CASE WHEN {c} THEN 1 ELSE 0 END) AS N{i}" for i, c in enumerate(conditions))
        return f"(SELECT {sums} FROM {self.relation(alias='t_q')}) t_rel"

    def tally(self, spark: SparkSession, conditions: list[str]) -> list[int]:
        row = self.reader(spark).option("dbtable", self.tally_query(conditions)).load().first()
        return [int(n or 0) for n in row]

    def bounds(self, spark: SparkSession, column: str):
        row = self.reader(spark).option("dbtable", self.bounds_query(column)).load().first()
        return row[0], row[1]

    def quantiles(self, spark: SparkSession, column: str, parts: int, where: str | None = None) -> list:
        """``parts - 1`` cut points computed by the database (``NTILE``),
        over the rows meeting ``where`` when given."""
        rel = self.quantile_query(column, parts, where)
        cuts = sorted(r[0] for r in self.reader(spark).option("dbtable", rel).load().collect())
        return cuts[1:]

    def key_cut_query(self, columns: list[str], positions: list[int], where: str | None = None) -> str:
        """The keys at 0-based ``positions`` in key order (NULL first), as an aliased subquery."""
        order = ", ".join(f"CASE WHEN {c} IS NULL THEN 0 ELSE 1 END, {c}" for c in columns)
        names, at = ", ".join(columns), ", ".join(str(p + 1) for p in positions)
        return (
            f"(SELECT {names} FROM (SELECT {names}, ROW_NUMBER() OVER (ORDER BY {order}) AS KEY_POS "
            f"FROM {self.relation(where, 'k_src')}) k_b WHERE KEY_POS IN ({at})) k_rel"
        )

    def keys_at(self, spark: SparkSession, columns: list[str], parts: int, where: str | None = None) -> list[tuple]:
        """The keys that begin the second to the last of ``parts`` equal shares of the rows."""
        positions = share_starts(self.count(spark, where), parts)
        if not positions:
            return []
        return [tuple(r) for r in self.reader(spark).option("dbtable", self.key_cut_query(columns, positions, where)).load().collect()]

    def read_numbered(self, spark: SparkSession, predicates: list[str], column: str, where: str | None = None) -> DataFrame:
        """One connection per predicate; ``column`` holds the predicate's number."""
        within = lambda p: p if where is None else f"({where}) AND ({p})"
        return reduce(DataFrame.unionAll, [self.read(spark, within(p)).withColumn(column, F.lit(i)) for i, p in enumerate(predicates)])

    def column_is_numeric(self, spark: SparkSession, column: str) -> bool:
        schema = self.reader(spark).option("dbtable", self.relation()).load().schema
        return column in schema.names and isinstance(schema[column].dataType, NumericType)

    def read_ranges(self, spark, column, lower, upper, partitions) -> DataFrame:
        """Spark's range split: bounds only set the stride; no row is filtered."""
        return (
            self.reader(spark)
            .option("dbtable", self.relation())
            .option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
            .load()
        )

    def read_predicates(self, spark: SparkSession, predicates: list[str], where: str | None = None) -> DataFrame:
        """One partition (and one connection) per predicate, within ``where``."""
        return spark.read.jdbc(self.url, self.relation(where), predicates=predicates, properties=self._props())


@dataclass(frozen=True)
class TableSource:
    """A table's folder (``path``) or catalog table (``table``) as a source."""

    path: str | None = None
    table: str | None = None

    def read(self, spark: SparkSession, where: str | None = None) -> DataFrame:
        df = versions.read(spark, self.path) if self.path else spark.read.table(self.table)
        return df if where is None else df.where(F.expr(where))

    def literal(self, value) -> str:
        if isinstance(value, dt.datetime):
            return f"TIMESTAMP_NTZ '{_ts_text(value)}'"
        if isinstance(value, dt.date):
            return f"DATE '{value.isoformat()}'"
        if isinstance(value, str):
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        return str(value)

    def count(self, spark: SparkSession, where: str | None = None) -> int:
        return self.read(spark, where).count()

    def tally(self, spark: SparkSession, conditions: list[str]) -> list[int]:
        """How many rows meet each condition, from one pass."""
        return list(self.read(spark).agg(*[F.count_if(F.expr(c)) for c in conditions]).first())

    def bounds(self, spark: SparkSession, column: str):
        row = self.read(spark).agg(F.min(column), F.max(column)).first()
        return row[0], row[1]

    def quantiles(self, spark: SparkSession, column: str, parts: int, where: str | None = None) -> list:
        """``parts - 1`` approximate cut points (rank error at most n/10000)."""
        if not isinstance(self.read(spark).schema[column].dataType, (NumericType, DatetimeType)):
            return []  # Parquet is read by file splits; text needs no cuts
        probs = [k / parts for k in range(1, parts)]
        row = self.read(spark, where).where(F.col(column).isNotNull()).agg(
            F.percentile_approx(column, probs, 10000).alias("cuts")
        ).first()
        return list(row[0] or [])

    def keys_at(self, spark: SparkSession, columns: list[str], parts: int, where: str | None = None) -> list[tuple]:
        """As for a remote source; the keys alone are sorted, in ranges, and one row per cut is collected."""
        keys, folder = self.read(spark, where).select(*columns), new_workspace(spark, "key-cuts")
        staged = batches.stage_ranked(keys, [F.col(c).asc_nulls_first() for c in columns], folder, batches.range_count(keys))
        offsets, rows = batches.partition_offsets(staged)
        positions = share_starts(rows, parts)
        found = staged.where(batches.global_rank(offsets).isin(positions)).select(*columns).collect() if positions else []
        remove_own_folder(spark, folder)
        return [tuple(r) for r in found]

    def read_numbered(self, spark: SparkSession, predicates: list[str], column: str, where: str | None = None) -> DataFrame:
        """One pass over the files; ``column`` holds the number of the predicate that a row meets."""
        return self.read(spark, where).withColumn(column, F.coalesce(*(F.when(F.expr(p), i) for i, p in enumerate(predicates))))

    def column_is_numeric(self, spark: SparkSession, column: str) -> bool:
        schema = self.read(spark).schema
        return column in schema.names and isinstance(schema[column].dataType, NumericType)

    def read_ranges(self, spark, column, lower, upper, partitions) -> DataFrame:
        return self.read(spark)

    def read_predicates(self, spark: SparkSession, predicates: list[str], where: str | None = None) -> DataFrame:
        return self.read(spark, where)


def jdbc_scan(spark: SparkSession, source) -> DataFrame:
    """All rows of the source on one connection."""
    return source.read(spark)


def partitioned_scan(spark: SparkSession, source, column: str, lower, upper, partitions: int = 16) -> DataFrame:
    """Parallel read split on ranges of a numeric column; never filters rows."""
    return source.read_ranges(spark, column, lower, upper, partitions)


def predicate_scan(spark: SparkSession, source, conditions: list[str]) -> DataFrame:
    """Every row once with ``predicate_no``, one parallel read per caller-given condition.

    The source first counts the rows that meet no condition or several of
    them (a comparison with NULL is not met); any such row raises, since the
    reads would lose or repeat it.
    """
    if not conditions:
        raise ValueError("no conditions given")
    met = " + ".join(f"CASE WHEN {c} THEN 1 ELSE 0 END" for c in conditions)
    lost, repeated = source.tally(spark, [f"{met} = 0", f"{met} > 1"])
    if lost or repeated:
        raise ValueError(f"{lost} rows meet no condition and {repeated} rows meet more than one")
    parts = [source.read(spark, c).withColumn("predicate_no", F.lit(i)) for i, c in enumerate(conditions)]
    return reduce(DataFrame.unionAll, parts)


def full_refresh_extract(
    spark: SparkSession,
    source,
    split_column: str | None = None,
    parallelism: int = 3,
    balanced: bool = False,
) -> tuple[DataFrame, int]:
    """Every source row once, read in ``parallelism`` ranges of a real column.

    The row count is taken at the source. Ranges are equal-width strides of
    the column, or with ``balanced`` near-equal row counts from quantiles
    computed at the source (for skewed columns). Without a usable numeric
    split column the read uses one connection. No helper column is added.
    """
    rows = source.count(spark)
    if split_column and parallelism > 1 and balanced:
        return balanced_extract(spark, source, split_column, parallelism), rows
    if split_column and parallelism > 1 and source.column_is_numeric(spark, split_column):
        lo, hi = source.bounds(spark, split_column)
        if lo is not None and hi is not None and hi > lo:
            return source.read_ranges(spark, split_column, lo, hi, parallelism), rows
    return source.read(spark), rows


def range_predicates(source, column: str, cuts: list) -> list[str]:
    """Predicates for the ranges between sorted cut points, open at both ends;
    the first range also takes NULLs. Together they hold every row once."""
    cuts = sorted(set(c for c in cuts if c is not None))
    if not cuts:
        return ["1 = 1"]
    preds = [f"({column} < {source.literal(cuts[0])} OR {column} IS NULL)"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"{column} >= {source.literal(lo)} AND {column} < {source.literal(hi)}")
    preds.append(f"{column} >= {source.literal(cuts[-1])}")
    return preds


def balanced_extract(spark: SparkSession, source, column: str, parts: int = 10) -> DataFrame:
    """Every row once, read in ``parts`` ranges of near-equal size.

    Cut points are quantiles of ``column`` computed at the source, so a
    skewed column (one hot value holding a large share of rows) still gives
    ranges of similar size, unlike Spark's fixed-stride ``partitionColumn``
    split. A value can't be split, so its rows stay in one range.
    """
    cuts = source.quantiles(spark, column, parts)
    return source.read_predicates(spark, range_predicates(source, column, cuts))


def share_starts(rows: int, parts: int) -> list[int]:
    """0-based positions at which the second to the last of ``parts`` near-equal shares begin."""
    return sorted({k * rows // parts for k in range(1, parts)} - {0})


def _from_key(source, columns: list[str], key: tuple) -> str:
    """True for rows whose columns are at or after ``key``, compared left to right, NULL first."""
    (column, *more), (value, *rest) = columns, key
    if value is None:
        return f"({column} IS NOT NULL OR {_from_key(source, more, rest)})" if more else "1 = 1"
    value = source.literal(value)
    # The first comparison alone lets the source use an index or file statistics.
    return f"({column} >= {value} AND ({column} > {value} OR {_from_key(source, more, rest)}))" if more else f"{column} >= {value}"


def _before_key(source, columns: list[str], key: tuple) -> str:
    """The opposite of :func:`_from_key`, also for NULLs."""
    (column, *more), (value, *rest) = columns, key
    if value is None:
        return f"({column} IS NULL AND {_before_key(source, more, rest)})" if more else "1 = 0"
    value = source.literal(value)
    if not more:
        return f"({column} < {value} OR {column} IS NULL)"
    return f"(({column} <= {value} OR {column} IS NULL) AND ({column} < {value} OR {column} IS NULL OR {_before_key(source, more, rest)}))"


def key_range_predicates(source, columns: list[str], keys: list[tuple]) -> list[str]:
    """Predicates for the ranges that begin at each of the keys, and for what comes before them.

    Together they hold every row once. ``keys`` may come in any order and repeat.
    """
    order = lambda key: [(v is not None, v) if v is not None else (False,) for v in key]
    keys = sorted(set(keys), key=order)
    if not keys:
        return ["1 = 1"]
    between = [f"{_from_key(source, columns, a)} AND {_before_key(source, columns, b)}" for a, b in zip(keys, keys[1:])]
    return [_before_key(source, columns, keys[0]), *between, _from_key(source, columns, keys[-1])]


def even_extract(spark: SparkSession, source, columns: list[str], parts: int = 16, where: str | None = None) -> DataFrame:
    """Every row once with ``range_no``, read in ``parts`` ranges of near-equal size over several columns.

    Ranges are cut in the order of ``columns`` (NULL first), so rows that
    share one value of the first column are divided by the next one: a
    customer with a tenth of all rows spans several ranges. Only rows equal
    in all columns stay together; ranges that they fill alone leave fewer
    than ``parts``. Text is compared as the source compares it. With
    ``where`` only rows meeting it are read. An empty source gives no rows.
    """
    keys = source.keys_at(spark, columns, parts, where)
    return source.read_numbered(spark, key_range_predicates(source, columns, keys), "range_no", where)


def fill_condition(template: str, source, mark) -> str:
    """Put the mark into every ``{}`` of a change-condition template."""
    return template.replace("{}", source.literal(mark))


def change_filter(source, template: str | None, mark, column: str | None = None) -> str | None:
    """The source's own condition for rows changed since the mark; None for all rows when the mark is None."""
    if mark is None:
        return None
    if not template:
        if not column:
            raise ValueError("an incremental extract needs a condition template or a change column")
        template = f"{column} >= {{}}"
    return fill_condition(template, source, mark)


def incremental_extract(
    spark: SparkSession,
    source,
    template: str | None,
    mark,
    column: str | None = None,
    split_column: str | None = None,
    parts: int = 1,
) -> DataFrame:
    """Rows meeting the change condition at ``mark``; all rows when mark is None.

    The template (``COL >= {}``; default on ``column``) is evaluated by the
    source: inside the remote query for JDBC, pushed into the scan for
    Parquet. With ``split_column`` and ``parts > 1`` a large increment is
    read in ranges of near-equal size, cut at quantiles of the changed rows.
    """
    where = change_filter(source, template, mark, column)
    if split_column and parts > 1:
        cuts = source.quantiles(spark, split_column, parts, where)
        return source.read_predicates(spark, range_predicates(source, split_column, cuts), where)
    return source.read(spark, where=where)


def slice_predicates(source, column: str, slices: list[tuple[int, object, object]]) -> list[str]:
    """One predicate per slice ``(slice_no, lower, upper)``; slice 0 also takes NULLs."""
    preds = []
    for slice_no, lower, upper in slices:
        parts = [f"{column} >= {source.literal(lower)}"]
        if upper is not None:
            parts.append(f"{column} < {source.literal(upper)}")
        pred = " AND ".join(parts)
        if slice_no == 0:
            pred = f"({pred}) OR {column} IS NULL"
        preds.append(pred)
    return preds


def time_slice_extract(
    spark: SparkSession, source, column: str, recurrence: str
) -> tuple[DataFrame, list[tuple[int, object, object]]]:
    """All rows with ``slice_no``, read with one parallel predicate per slice.

    Returns the rows and the slice list ``(slice_no, lower, upper)``. An empty
    (or all-NULL) split column gives a single read where every row is slice 0.
    """
    from hopper.operators.marks import slice_plan

    lo, hi = source.bounds(spark, column)
    if lo is None:
        df = source.read(spark)
        return df.withColumn("slice_no", F.lit(0)), []
    if recurrence not in RECURRENCE_MONTHS:
        raise ValueError(f"unknown recurrence {recurrence!r}")
    bounds = spark.createDataFrame([(lo, hi)], "lo timestamp_ntz, hi timestamp_ntz")
    slices = [tuple(r) for r in slice_plan(bounds, recurrence).select("slice_no", "lower_bound", "upper_bound").collect()]
    df = source.read_predicates(spark, slice_predicates(source, column, slices))
    return df.withColumn("slice_no", slice_number(F.col(column), lo, hi, recurrence)), slices
