"""Plain column functions applied to every extract on its way to the Raw layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import CharType, StringType, VarcharType

LOAD_TIME_COLUMN = "Delta_Insert_Timestamp"
MONTH_CODE_COLUMN = "year_month_code"
TOKEN_SUFFIX = "_tokenized"


def parse_list(text: str | None) -> list[str]:
    """Split a comma list from a control table; items trimmed, blanks dropped."""
    if text is None:
        return []
    return [item.strip() for item in text.split(",") if item.strip()]


def normalize_strings(df: DataFrame) -> DataFrame:
    """Recast string-like columns (and ``*_tokenized``) to plain string.

    Values are unchanged; only source metadata such as ``VARCHAR(n)`` is
    dropped, so targets get one stable string type.
    """
    cols = []
    for field in df.schema.fields:
        stringy = isinstance(field.dataType, (StringType, CharType, VarcharType))
        if stringy or field.name.endswith(TOKEN_SUFFIX):
            cols.append(F.col(field.name).cast("string").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def ntz_literal(value: dt.datetime | None) -> Column:
    """A zone-less timestamp literal with exactly this wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def load_time_literal(load_time: dt.datetime | None) -> Column:
    """The load time as a zone-less timestamp; the session clock when None."""
    if load_time is None:
        return F.localtimestamp()
    return ntz_literal(load_time)


def add_load_timestamp(
    df: DataFrame, load_time: dt.datetime | None = None, column: str = LOAD_TIME_COLUMN
) -> DataFrame:
    """Stamp every row with the load time, as the last column."""
    return df.withColumn(column, load_time_literal(load_time))


def domain_of(value: Column) -> Column:
    """Text after the last '@'; the whole value without '@'; NULL stays NULL."""
    return F.substring_index(value, "@", -1)


def email_domain(df: DataFrame, column: str, out: str = "Domain") -> DataFrame:
    """Add the e-mail domain of ``column``; case and blanks are kept."""
    return df.withColumn(out, domain_of(F.col(column)))


def month_code_of(ts: Column) -> Column:
    """``yyyyMM`` of a timestamp in its own wall-clock time; NULL stays NULL."""
    return F.when(ts.isNotNull(), F.format_string("%04d%02d", F.year(ts), F.month(ts)))


def year_month_code(
    df: DataFrame, column: str = "IA_INSERT_DT", out: str = MONTH_CODE_COLUMN
) -> DataFrame:
    """Add the month code of the source insert date."""
    return df.withColumn(out, month_code_of(F.col(column)))
