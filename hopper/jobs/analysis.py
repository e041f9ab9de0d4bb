"""Jobs that measure tables before or after a load: marks, slices, batches,
duplicates, reconciliation and schema checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopper.operators import batches as B
from hopper.operators import compare, marks
from hopper.operators import merge as M
from hopper.jobs.common import SERIAL_COLUMNS, SERIAL_KEYS, SERIAL_ORDER, table, warehouse

LOOKBACKS = [7, 0, 2]
MISSED_LOOKBACKS = [0, 2, 7, 30]


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw serials' change-date mark for lookbacks of 7, 0 and 2 days, in its three forms."""
    raw = table(spark, tables_dir, "raw_serials")
    parts = [marks.high_water_mark(raw, "LAST_UPD_DT", L) for L in LOOKBACKS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def time_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly, quarterly and yearly backfill slices of the serials' ship date."""
    serials = table(spark, tables_dir, "serials")
    bounds = marks.column_bounds(serials, "SHIP_DT").cache()
    parts = [marks.slice_plan(bounds, r) for r in ("monthly", "quarterly", "yearly")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def balanced_split_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine change-date cut points splitting serials into ten ranges of near-equal size."""
    return marks.balanced_split_bounds(table(spark, tables_dir, "serials"), "LAST_UPD_DT", 10)


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten ordered batches of serials by change date and key, as a batched overwrite numbers them."""
    wh = warehouse(spark, "assign-batches")
    serials = table(spark, tables_dir, "serials")
    out, _ = B.assign_batches(
        serials, B.order_columns("LAST_UPD_DT", SERIAL_KEYS), wh.staging("ranked"), batches=10
    )
    return out.select("SERIAL_NO", "PRODUCT_NO", "LAST_UPD_DT", "batchno")


def merge_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row a serials merge would apply, with how many Raw rows it updates, or insert."""
    source = table(spark, tables_dir, "serials")
    target = table(spark, tables_dir, "raw_serials")
    out = M.merge_changes(source, target, SERIAL_KEYS, SERIAL_ORDER)
    return out.select("SERIAL_NO", "PRODUCT_NO", "LAST_UPD_DT", "matched_rows", "action")


def source_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial business keys on more than one source row, with their row and version counts."""
    return compare.source_key_duplicates(table(spark, tables_dir, "serials"), SERIAL_KEYS)


def reconcile_source_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial keys only in the source, only in the Raw copy, equal in both, or different."""
    return compare.reconcile(
        table(spark, tables_dir, "serials"), table(spark, tables_dir, "raw_serials"), SERIAL_KEYS, SERIAL_COLUMNS
    )


def missed_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows an incremental extract would miss, for lookbacks of 0, 2, 7 and 30 days."""
    return compare.missed_late_rows(
        table(spark, tables_dir, "serials"),
        table(spark, tables_dir, "raw_serials"),
        SERIAL_KEYS,
        "LAST_UPD_DT",
        "IA_INSERT_DT",
        MISSED_LOOKBACKS,
    )


def schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column comparison of the serials extract with its Raw target before a write."""
    return compare.schema_check(spark, table(spark, tables_dir, "serials"), table(spark, tables_dir, "raw_serials"))


# Result SQL (DuckDB dialect) for the jobs above.

HIGH_WATER_MARK_SQL = """
WITH m AS (SELECT max(LAST_UPD_DT) AS top FROM raw_serials)
SELECT CAST(v.L AS INTEGER) AS lookback_days,
       top - to_days(v.L) AS mark,
       CAST(date_trunc('day', top - to_days(v.L)) AS TIMESTAMP) AS mark_midnight,
       upper(strftime(top - to_days(v.L), '%d-%b-%y')) AS mark_text
FROM m, (VALUES (7), (0), (2)) AS v(L)
"""

TIME_SLICES_SQL = """
WITH b AS (SELECT min(SHIP_DT) AS lo, max(SHIP_DT) AS hi FROM serials),
r AS (SELECT * FROM (VALUES ('monthly', 1), ('quarterly', 3), ('yearly', 12)) AS t(recurrence, step)),
k AS (
  SELECT r.recurrence, r.step, b.lo,
    greatest(1, CASE WHEN r.step = 12 THEN year(b.hi) - year(b.lo)
                     ELSE ((year(b.hi) - year(b.lo)) * 12 + month(b.hi) - month(b.lo)) // r.step END) AS k
  FROM b, r WHERE b.lo IS NOT NULL
),
s AS (SELECT recurrence, step, lo, k, unnest(range(k)) AS i FROM k)
SELECT recurrence, CAST(i AS INTEGER) AS slice_no,
       lo + to_months(CAST(i * step AS INTEGER)) AS lower_bound,
       CASE WHEN i < k - 1 THEN lo + to_months(CAST((i + 1) * step AS INTEGER)) END AS upper_bound
FROM s
"""

ASSIGN_BATCHES_SQL = """
SELECT SERIAL_NO, PRODUCT_NO, LAST_UPD_DT,
  CAST(ntile(10) OVER (ORDER BY LAST_UPD_DT ASC NULLS FIRST, SERIAL_NO ASC NULLS FIRST,
                             PRODUCT_NO ASC NULLS FIRST) AS INTEGER) AS batchno
FROM serials
"""

MERGE_CHANGES_SQL = """
WITH src AS (SELECT DISTINCT * FROM serials),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY SERIAL_NO, PRODUCT_NO
    ORDER BY LAST_UPD_DT DESC NULLS LAST, QTY DESC NULLS LAST, STATUS_CD DESC NULLS LAST) AS rn
  FROM src WHERE SERIAL_NO IS NOT NULL AND PRODUCT_NO IS NOT NULL
),
kept AS (
  SELECT SERIAL_NO, PRODUCT_NO, LAST_UPD_DT FROM ranked WHERE rn = 1
  UNION ALL
  SELECT SERIAL_NO, PRODUCT_NO, LAST_UPD_DT FROM src WHERE SERIAL_NO IS NULL OR PRODUCT_NO IS NULL
),
tc AS (
  SELECT SERIAL_NO, PRODUCT_NO, count(*) AS n FROM raw_serials
  WHERE SERIAL_NO IS NOT NULL AND PRODUCT_NO IS NOT NULL GROUP BY ALL
)
SELECT k.SERIAL_NO, k.PRODUCT_NO, k.LAST_UPD_DT, coalesce(tc.n, 0) AS matched_rows,
       CASE WHEN coalesce(tc.n, 0) > 0 THEN 'update' ELSE 'insert' END AS action
FROM kept k LEFT JOIN tc ON k.SERIAL_NO = tc.SERIAL_NO AND k.PRODUCT_NO = tc.PRODUCT_NO
"""

SOURCE_KEY_DUPLICATES_SQL = """
SELECT SERIAL_NO, PRODUCT_NO, sum(n) AS rows, count(*) AS versions FROM (
  SELECT *, count(*) AS n FROM serials
  WHERE SERIAL_NO IS NOT NULL AND PRODUCT_NO IS NOT NULL GROUP BY ALL
) GROUP BY SERIAL_NO, PRODUCT_NO HAVING sum(n) > 1
"""

_TWELVE = (
    "SERIAL_NO, PRODUCT_NO, CUST_ID, SHIP_DT, IA_INSERT_DT, LAST_UPD_DT, QTY, UNIT_PRICE, "
    "STATUS_CD, SHIP_TO_EMAIL, SHIP_TO_PHONE, REMARKS"
)

RECONCILE_SOURCE_TARGET_SQL = f"""
WITH u AS (
  SELECT DISTINCT {_TWELVE}, 1 AS side FROM serials
  UNION ALL
  SELECT DISTINCT {_TWELVE}, 2 AS side FROM raw_serials
),
r AS (
  SELECT {_TWELVE}, bit_or(side) AS sides FROM u
  WHERE SERIAL_NO IS NOT NULL AND PRODUCT_NO IS NOT NULL GROUP BY ALL
),
k AS (SELECT SERIAL_NO, PRODUCT_NO, bit_or(sides) AS anys, bool_and(sides = 3) AS allb FROM r GROUP BY 1, 2),
nk AS (
  SELECT count(*) AS n FROM (
    SELECT SERIAL_NO, PRODUCT_NO FROM serials UNION ALL SELECT SERIAL_NO, PRODUCT_NO FROM raw_serials
  ) WHERE SERIAL_NO IS NULL OR PRODUCT_NO IS NULL
)
SELECT CASE WHEN anys = 1 THEN 'only_source' WHEN anys = 2 THEN 'only_target'
            WHEN allb THEN 'same' ELSE 'different' END AS category, count(*) AS keys
FROM k GROUP BY 1
UNION ALL
SELECT 'null_key', n FROM nk WHERE n > 0
"""

MISSED_LATE_ROWS_SQL = """
WITH m AS (SELECT max(LAST_UPD_DT) AS top FROM raw_serials),
lb AS (SELECT v.L, CAST(date_trunc('day', m.top - to_days(v.L)) AS TIMESTAMP) AS mark
       FROM m, (VALUES (0), (2), (7), (30)) AS v(L)),
a AS (
  SELECT s.* FROM serials s
  WHERE s.SERIAL_NO IS NOT NULL AND s.PRODUCT_NO IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM raw_serials r WHERE r.SERIAL_NO = s.SERIAL_NO AND r.PRODUCT_NO = s.PRODUCT_NO)
)
SELECT CAST(lb.L AS INTEGER) AS lookback_days, count(a.SERIAL_NO) AS missed_rows,
       count(DISTINCT CASE WHEN a.SERIAL_NO IS NOT NULL THEN a.SERIAL_NO || chr(0) || a.PRODUCT_NO END) AS missed_keys
FROM lb LEFT JOIN a
  ON lb.mark IS NOT NULL
 AND NOT (coalesce(a.LAST_UPD_DT >= lb.mark, false) OR coalesce(a.IA_INSERT_DT >= lb.mark, false))
GROUP BY lb.L
"""
