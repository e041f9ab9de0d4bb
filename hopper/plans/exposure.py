"""Contact data that load settings leave readable in their targets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def is_email(value: Column) -> Column:
    """An ``@`` directly between two characters that are neither white space nor ``@``."""
    return value.rlike(r"[^\s@]@[^\s@]")


def is_phone(value: Column) -> Column:
    """At least seven digits, and otherwise only blanks and ``+ - . ( ) x``."""
    return value.rlike(r"\A[0-9 +\-.()x]+\z") & (F.length(F.regexp_replace(value, "[^0-9]", "")) >= 7)


def contact_values(rows: DataFrame) -> DataFrame:
    """(column_name, email_values, phone_values) of each text column, from one pass over all rows."""
    texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, StringType)]
    counted = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(is_email(F.col(f"`{c}`"))).alias("email_values"), F.count_if(is_phone(F.col(f"`{c}`"))).alias("phone_values"))
        for c in texts
    ]
    return rows.agg(F.array(*counted).alias("found")).select(F.inline("found"))


def unprotected_contacts(entities: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """A row for each entity and source column that brings contact data to the target unencrypted.

    ``sources`` maps source table names to their rows; entities of other
    sources are left out, inactive ones are not. ``tokenized`` columns are
    listed, since the original stays beside its token.
    """
    found = reduce(DataFrame.unionAll, [contact_values(rows).withColumn("SourceTableName", F.lit(name)) for name, rows in sources.items()])
    found = found.where("email_values > 0 OR phone_values > 0")
    encrypted = F.transform(F.split("native_encryption_columns", ","), lambda c: F.trim(c))
    hidden = (F.col("native_encryption_flag") == "Y") & F.array_contains(encrypted, F.col("column_name"))
    tokenized = (F.col("DetokenizationToeknizationFlag") == "Y") & F.array_contains(F.map_keys("Tokenizationdetails"), F.col("column_name"))
    return entities.join(found, "SourceTableName").where(~F.coalesce(hidden, F.lit(False))).select(
        "JobId", "targetTablename", "column_name", F.coalesce(tokenized, F.lit(False)).alias("tokenized"), "email_values", "phone_values"
    )
