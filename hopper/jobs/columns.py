"""Jobs for the column functions: normalization, stamps, domains, protection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopper.functions import columns as C
from hopper.functions import protect as P
from hopper.functions import transforms as T
from hopper.jobs.common import LOAD_TIME, table
from hopper.session import new_workspace

CUSTOMER_CLASSES = {"CUST_HIER5_NAME": "EMAIL", "PHONE_NO": "PHONE"}
CUSTOMER_ENCRYPTED = "CUST_NAME, CREDIT_LIMIT"


def normalize_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer extract with every string column recast to plain string."""
    return C.normalize_strings(table(spark, tables_dir, "cust_accounts"))


def add_load_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serials rows stamped with the load time."""
    return C.add_load_timestamp(table(spark, tables_dir, "serials"), LOAD_TIME)


def email_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain of each customer's contact e-mail."""
    df = table(spark, tables_dir, "cust_accounts")
    return C.email_domain(df, "CUST_HIER5_NAME").select("CUST_ID", "CUST_HIER5_NAME", "Domain")


def year_month_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month code of each serial's insert date."""
    df = C.year_month_code(table(spark, tables_dir, "serials"))
    return df.select("SERIAL_NO", "PRODUCT_NO", "IA_INSERT_DT", C.MONTH_CODE_COLUMN)


def apply_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows through the transform configured for raw.cust_accounts."""
    entities = table(spark, tables_dir, "entities")
    row = entities.where(F.col("targetTablename") == "raw.cust_accounts").select("AdditionalConfiguration").first()
    name = None if row is None else row[0]
    return T.apply_transform(table(spark, tables_dir, "cust_accounts"), name)


def tokenize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer contact and phone with their tokens."""
    df = table(spark, tables_dir, "cust_accounts").select("CUST_ID", "CUST_HIER5_NAME", "PHONE_NO")
    return P.tokenize_columns(df, CUSTOMER_CLASSES, P.process_secrets())


def token_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token map of the serials' ship-to e-mail."""
    return P.token_map(table(spark, tables_dir, "serials"), "SHIP_TO_EMAIL", "EMAIL", P.process_secrets())


def token_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serials with e-mail tokens attached from the token map."""
    serials = table(spark, tables_dir, "serials")
    # Kept as a table first: then a value that many rows have is split in the join.
    folder = new_workspace(spark, "token-map")
    P.token_map(serials, "SHIP_TO_EMAIL", "EMAIL", P.process_secrets()).write.parquet(folder)
    mapping = spark.read.parquet(folder)
    rows = serials.select("SERIAL_NO", "PRODUCT_NO", "SHIP_TO_EMAIL")
    return P.token_lookup(rows, "SHIP_TO_EMAIL", mapping)


def encrypt_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows with name and credit limit encrypted in place."""
    return P.encrypt_columns(table(spark, tables_dir, "cust_accounts"), CUSTOMER_ENCRYPTED, P.process_secrets())


# Result SQL (DuckDB dialect, tables as views under their names) for the
# jobs above whose result does not depend on a secret.

NORMALIZE_STRINGS_SQL = "SELECT * FROM cust_accounts"

ADD_LOAD_TIMESTAMP_SQL = """
SELECT *, TIMESTAMP '2025-01-02 03:04:05' AS Delta_Insert_Timestamp FROM serials
"""

EMAIL_DOMAIN_SQL = """
SELECT CUST_ID, CUST_HIER5_NAME, regexp_extract(CUST_HIER5_NAME, '[^@]*$') AS Domain
FROM cust_accounts
"""

YEAR_MONTH_CODE_SQL = """
SELECT SERIAL_NO, PRODUCT_NO, IA_INSERT_DT, strftime(IA_INSERT_DT, '%Y%m') AS year_month_code
FROM serials
"""

APPLY_TRANSFORM_SQL = """
SELECT *, regexp_extract(CUST_HIER5_NAME, '[^@]*$') AS Domain FROM cust_accounts
"""
