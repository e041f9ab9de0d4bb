"""Upkeep and use of Raw tables: source deletions, bucketed merges, shipment figures, device history, exposed contacts, erasure."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopper.functions.columns import month_code_of
from hopper.jobs.common import SERIAL_KEYS, SERIAL_ORDER, seeded, table, warehouse
from hopper.jobs.loads import MERGE_SERIALS_SQL
from hopper.operators import erasure, history, merge, sinks
from hopper.plans.exposure import unprotected_contacts

#: What makes one Raw row of a device newer than another, first to last.
VERSION_ORDER = ["LAST_UPD_DT", "Delta_Insert_Timestamp", "QTY", "UNIT_PRICE", "SHIP_DT", "CUST_ID"]

#: What makes a version of a device.
DEVICE_VALUES = ["CUST_ID", "QTY", "UNIT_PRICE", "STATUS_CD"]

#: Buckets of the example's Raw table; at scale, as many as give files of some hundred MB.
BUCKETS = 16


def source_delete_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Raw serials without those deleted at the source, which are kept in a table of their own."""
    wh = warehouse(spark, "delete-sync")
    path = wh.path("raw.serials")
    sinks.remove_deleted(
        table(spark, tables_dir, "serials"), path, SERIAL_KEYS, wh, wh.path("raw.serials_deleted"),
        current=table(spark, tables_dir, "raw_serials"),
    )
    return sinks.read_target(spark, path)


def merge_into_bucketed_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All serials merged into a bucketed Raw table, which is read in place and never shuffled."""
    wh = warehouse(spark, "bucketed-merge")
    name = f"raw_serials_{uuid.uuid4().hex}"
    rows = table(spark, tables_dir, "raw_serials").repartition(BUCKETS, *SERIAL_KEYS)
    rows.write.bucketBy(BUCKETS, *SERIAL_KEYS).option("path", wh.path("raw.serials")).saveAsTable(name)
    sinks.write_merge_bucketed(
        table(spark, tables_dir, "serials"), name, SERIAL_KEYS, wh, SERIAL_ORDER, dt.datetime(2025, 1, 1), wh.load_log, log_name="raw.serials"
    )
    return spark.table(name)


def current_versions(rows: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """The newest row of each key; rows with a NULL key column all stay."""
    newest = merge.winners(rows, keys, order_by).select(*rows.columns)
    return newest.unionByName(rows.where(~merge.key_present(keys)))


def shipments_by_country(devices: DataFrame, customers: DataFrame) -> DataFrame:
    """Devices, units and revenue per ship month and customer country.

    Rows are added up per customer first, so a customer with very many
    devices reaches the join as one row per month.
    """
    per_customer = devices.groupBy(month_code_of(F.col("SHIP_DT")).alias("ship_month"), "CUST_ID").agg(
        F.count("*").alias("devices"),
        F.sum("QTY").alias("units"),
        F.sum(F.col("QTY") * F.col("UNIT_PRICE")).alias("revenue"),
    )
    return (
        per_customer.join(customers.select("CUST_ID", "COUNTRY_CD"), "CUST_ID", "left")
        .groupBy("ship_month", "COUNTRY_CD")
        .agg(F.sum("devices").alias("devices"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )


def monthly_shipment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current devices in a Silver table, monthly units and revenue by country in a Gold one."""
    wh = warehouse(spark, "shipment-report")
    silver, gold = wh.path("silver.devices"), wh.path("gold.monthly_shipments")
    current_versions(table(spark, tables_dir, "raw_serials"), SERIAL_KEYS, VERSION_ORDER).write.parquet(silver)
    shipments_by_country(spark.read.parquet(silver), table(spark, tables_dir, "cust_accounts")).write.parquet(gold)
    return spark.read.parquet(gold)


def device_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known version of each shipped device, in a Silver table; the source's word counts before the Raw copy's."""
    path = warehouse(spark, "device-history").path("silver.device_history")
    columns = [*SERIAL_KEYS, "LAST_UPD_DT", *DEVICE_VALUES]
    rows = table(spark, tables_dir, "serials").select(*columns, F.lit(1).alias("from_source")).unionByName(
        table(spark, tables_dir, "raw_serials").select(*columns, F.lit(0).alias("from_source"))
    )
    prefer = ["from_source", "QTY", "UNIT_PRICE", "STATUS_CD", "CUST_ID"]
    sinks.table_snapshot(history.version_history(rows, SERIAL_KEYS, "LAST_UPD_DT", DEVICE_VALUES, prefer), path)
    return sinks.read_target(spark, path)


def unprotected_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses and phone numbers of customers and serials that loads leave unencrypted."""
    sources = {"SCOWN.CUST_ACCOUNTS": table(spark, tables_dir, "cust_accounts"), "SCOWN.SERIALS": table(spark, tables_dir, "serials")}
    return unprotected_contacts(table(spark, tables_dir, "entities"), sources)


def erase_customer_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Raw serials after the contact data of all inactive customers were erased, there and in the customer table."""
    wh = warehouse(spark, "erasure")
    serials = seeded(spark, wh, "raw.serials", tables_dir, "raw_serials")
    customers = seeded(spark, wh, "raw.cust_accounts", tables_dir, "cust_accounts")
    requests = table(spark, tables_dir, "cust_accounts").where("ACTIVE_FLAG = 'N'")
    contacts = {
        "raw.serials": (serials, ["SHIP_TO_EMAIL", "SHIP_TO_PHONE", "REMARKS"]),
        "raw.cust_accounts": (customers, ["CUST_NAME", "CUST_HIER5_NAME", "PHONE_NO"]),
    }
    erasure.erase_all(spark, requests, "CUST_ID", contacts, wh.path("audit.erasures"))
    return sinks.read_target(spark, serials)


SOURCE_DELETE_SYNC_SQL = """
SELECT * FROM raw_serials t
WHERE SERIAL_NO IS NULL OR PRODUCT_NO IS NULL
   OR EXISTS (SELECT 1 FROM serials s WHERE s.SERIAL_NO = t.SERIAL_NO AND s.PRODUCT_NO = t.PRODUCT_NO)
"""

MERGE_INTO_BUCKETED_TARGET_SQL = MERGE_SERIALS_SQL.format(t="TIMESTAMP '2025-01-01 00:00:00'")

MONTHLY_SHIPMENT_REPORT_SQL = """
WITH silver AS (
  SELECT * FROM raw_serials
  QUALIFY SERIAL_NO IS NULL OR PRODUCT_NO IS NULL OR row_number() OVER (
    PARTITION BY SERIAL_NO, PRODUCT_NO
    ORDER BY LAST_UPD_DT DESC NULLS LAST, Delta_Insert_Timestamp DESC NULLS LAST, QTY DESC NULLS LAST,
             UNIT_PRICE DESC NULLS LAST, SHIP_DT DESC NULLS LAST, CUST_ID DESC NULLS LAST) = 1
)
SELECT strftime(s.SHIP_DT, '%Y%m') AS ship_month, c.COUNTRY_CD, count(*) AS devices, sum(s.QTY) AS units,
       CAST(sum(CAST(s.QTY AS DECIMAL(10, 0)) * s.UNIT_PRICE) AS DECIMAL(38, 2)) AS revenue
FROM silver s LEFT JOIN cust_accounts c ON s.CUST_ID = c.CUST_ID
GROUP BY ALL
"""

ERASE_CUSTOMER_DATA_SQL = """
WITH asked AS (SELECT DISTINCT CUST_ID AS id FROM cust_accounts WHERE ACTIVE_FLAG = 'N')
SELECT r.* REPLACE (
  CASE WHEN id IS NULL THEN SHIP_TO_EMAIL END AS SHIP_TO_EMAIL,
  CASE WHEN id IS NULL THEN SHIP_TO_PHONE END AS SHIP_TO_PHONE,
  CASE WHEN id IS NULL THEN REMARKS END AS REMARKS)
FROM raw_serials r LEFT JOIN asked ON r.CUST_ID = id
"""

DEVICE_HISTORY_SQL = """
WITH known AS (
  SELECT SERIAL_NO, PRODUCT_NO, LAST_UPD_DT, CUST_ID, QTY, UNIT_PRICE, STATUS_CD, 1 AS src FROM serials
  UNION ALL SELECT SERIAL_NO, PRODUCT_NO, LAST_UPD_DT, CUST_ID, QTY, UNIT_PRICE, STATUS_CD, 0 FROM raw_serials
), one AS (
  SELECT * FROM known WHERE SERIAL_NO IS NOT NULL AND PRODUCT_NO IS NOT NULL AND LAST_UPD_DT IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SERIAL_NO, PRODUCT_NO, LAST_UPD_DT ORDER BY src DESC, QTY DESC NULLS LAST,
    UNIT_PRICE DESC NULLS LAST, STATUS_CD DESC NULLS LAST, CUST_ID DESC NULLS LAST) = 1
), starts AS (
  SELECT * FROM one WINDOW k AS (PARTITION BY SERIAL_NO, PRODUCT_NO ORDER BY LAST_UPD_DT)
  QUALIFY row_number() OVER k = 1 OR lag(CUST_ID) OVER k IS DISTINCT FROM CUST_ID OR lag(QTY) OVER k IS DISTINCT FROM QTY
    OR lag(UNIT_PRICE) OVER k IS DISTINCT FROM UNIT_PRICE OR lag(STATUS_CD) OVER k IS DISTINCT FROM STATUS_CD
)
SELECT SERIAL_NO, PRODUCT_NO, CUST_ID, QTY, UNIT_PRICE, STATUS_CD, LAST_UPD_DT AS valid_from,
       lead(LAST_UPD_DT) OVER k AS valid_to, lead(LAST_UPD_DT) OVER k IS NULL AS is_current
FROM starts WINDOW k AS (PARTITION BY SERIAL_NO, PRODUCT_NO ORDER BY LAST_UPD_DT)
"""

UNPROTECTED_DATA_REPORT_SQL = r"""
WITH v AS (
  SELECT 'SCOWN.CUST_ACCOUNTS' AS src, * FROM (
    UNPIVOT (SELECT CUST_NAME, CUST_HIER5_NAME, COUNTRY_CD, SEGMENT, PHONE_NO, ACTIVE_FLAG FROM cust_accounts)
    ON * INTO NAME column_name VALUE val)
  UNION ALL
  SELECT 'SCOWN.SERIALS', * FROM (
    UNPIVOT (SELECT SERIAL_NO, PRODUCT_NO, STATUS_CD, SHIP_TO_EMAIL, SHIP_TO_PHONE, REMARKS FROM serials)
    ON * INTO NAME column_name VALUE val)
), f AS (
  SELECT src, column_name, count(*) FILTER (regexp_matches(val, '[^\s@]@[^\s@]')) AS email_values,
         count(*) FILTER (regexp_full_match(val, '[0-9 +\-.()x]*') AND length(regexp_replace(val, '[^0-9]', '', 'g')) >= 7) AS phone_values
  FROM v GROUP BY ALL
)
SELECT e.JobId, e.targetTablename, f.column_name,
       coalesce(e.DetokenizationToeknizationFlag = 'Y' AND list_contains(map_keys(e.Tokenizationdetails), f.column_name), false) AS tokenized,
       f.email_values, f.phone_values
FROM entities e JOIN f ON e.SourceTableName = f.src
WHERE (f.email_values > 0 OR f.phone_values > 0)
  AND NOT coalesce(e.native_encryption_flag = 'Y'
    AND list_contains(list_transform(string_split(e.native_encryption_columns, ','), lambda c: trim(c)), f.column_name), false)
"""
