"""Column protection: deterministic tokens and randomized encryption.

Tokens are HMAC-SHA256 (RFC 2104) of ``class || 0x00 || value`` under a
token secret, computed with Spark's ``sha2`` and binary ``concat`` so the
work stays in generated JVM code. Encryption is AES-GCM via
``aes_encrypt``; ciphertext is stored as upper-case hex text.

Secret material never appears as a literal in a plan: it is held in a
one-row DataFrame and referenced through a scalar subquery, so plan text
and logs only show a column reference.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopper.functions.columns import TOKEN_SUFFIX, parse_list

_BLOCK = 64  # SHA-256 block size in bytes


@dataclass(frozen=True)
class Secrets:
    """Token secret and encryption key (16, 24 or 32 bytes)."""

    token_secret: bytes = field(repr=False)
    encryption_key: bytes = field(repr=False)

    def __post_init__(self):
        if len(self.encryption_key) not in (16, 24, 32):
            raise ValueError("encryption key must be 16, 24 or 32 bytes")
        if not self.token_secret:
            raise ValueError("token secret must not be empty")

    @classmethod
    def generate(cls) -> "Secrets":
        return cls(os.urandom(32), os.urandom(32))

    def _pads(self) -> tuple[bytes, bytes]:
        key = self.token_secret
        if len(key) > _BLOCK:
            import hashlib

            key = hashlib.sha256(key).digest()
        key = key.ljust(_BLOCK, b"\0")
        inner = bytes(b ^ 0x36 for b in key)
        outer = bytes(b ^ 0x5C for b in key)
        return inner, outer


_PROCESS_SECRETS: Secrets | None = None


def process_secrets() -> Secrets:
    """Secrets generated once per process, for jobs run without given keys."""
    global _PROCESS_SECRETS
    if _PROCESS_SECRETS is None:
        _PROCESS_SECRETS = Secrets.generate()
    return _PROCESS_SECRETS


class _SecretColumns:
    """Scalar-subquery columns over a one-row DataFrame holding the secrets."""

    def __init__(self, spark: SparkSession, secrets: Secrets):
        inner, outer = secrets._pads()
        frame = spark.createDataFrame(
            [(bytearray(inner), bytearray(outer), bytearray(secrets.encryption_key))],
            "hmac_inner binary, hmac_outer binary, aes_key binary",
        )
        self.inner = frame.select("hmac_inner").scalar()
        self.outer = frame.select("hmac_outer").scalar()
        self.key = frame.select("aes_key").scalar()


def _token(value: Column, data_class: str, pads: _SecretColumns) -> Column:
    message = F.concat(
        F.encode(F.lit(data_class), "UTF-8"),
        F.unhex(F.lit("00")),
        F.encode(value.cast("string"), "UTF-8"),
    )
    inner = F.unhex(F.sha2(F.concat(pads.inner, message), 256))
    token = F.sha2(F.concat(pads.outer, inner), 256)
    return F.when(value.isNotNull(), token.cast("string"))


def _check_columns(df: DataFrame, names) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not in the data: {missing}")


def tokenize_columns(
    df: DataFrame,
    classes: dict[str, str] | None,
    secrets: Secrets,
    drop_original: bool = False,
) -> DataFrame:
    """Add ``<col>_tokenized`` for each ``{column: data class}``.

    Equal (class, value) pairs get equal tokens under the same secret, in
    every row, partition and run; NULL gives NULL. The column exists even for
    empty input. The original column stays unless ``drop_original``.
    """
    classes = dict(classes or {})
    _check_columns(df, classes)
    if not classes:
        return df
    pads = _SecretColumns(df.sparkSession, secrets)
    out = df
    for column, data_class in classes.items():
        out = out.withColumn(column + TOKEN_SUFFIX, _token(F.col(column), data_class, pads))
    if drop_original:
        out = out.drop(*classes)
    return out


def token_map(df: DataFrame, column: str, data_class: str, secrets: Secrets) -> DataFrame:
    """Each distinct non-null value of ``column`` once, with its token.

    Built by a distributed ``distinct``; it is never gathered on one machine.
    """
    _check_columns(df, [column])
    pads = _SecretColumns(df.sparkSession, secrets)
    values = df.select(F.col(column).alias("original")).where(F.col("original").isNotNull()).distinct()
    return values.select("original", _token(F.col("original"), data_class, pads).alias("token"))


def token_lookup(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Attach ``<column>_tokenized`` from a token map ``(original, token)``.

    A left join that keeps every data row once, provided each original is in
    the map once. NULL values skip the join entirely, so a column that is
    mostly NULL does not pile up in one shuffle partition.
    """
    out_col = column + TOKEN_SUFFIX
    tokens = mapping.select(F.col("original").alias("__original"), F.col("token").alias(out_col))
    present = df.where(F.col(column).isNotNull())
    absent = df.where(F.col(column).isNull()).withColumn(out_col, F.lit(None).cast("string"))
    joined = present.join(tokens, present[column] == tokens["__original"], "left").drop("__original")
    return joined.unionByName(absent)


def encrypt_columns(df: DataFrame, columns: str | list[str] | None, secrets: Secrets) -> DataFrame:
    """Replace listed columns, in place, with string ciphertext of their text form.

    ``columns`` is a comma list (names trimmed) or a list; ``'NA'``, blank or
    None means none. A missing column raises before anything is computed.
    NULL stays NULL.
    """
    names = parse_list(columns) if isinstance(columns, str) or columns is None else list(columns)
    if names == ["NA"] or not names:
        return df
    _check_columns(df, names)
    keys = _SecretColumns(df.sparkSession, secrets)
    listed = set(names)
    cols = []
    for name in df.columns:
        if name in listed:
            plain = F.encode(F.col(name).cast("string"), "UTF-8")
            cipher = F.hex(F.aes_encrypt(plain, keys.key, F.lit("GCM"), F.lit("DEFAULT")))
            cols.append(cipher.alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def reencrypt_columns(df: DataFrame, columns: str | list[str], old: Secrets, new: Secrets) -> DataFrame:
    """Listed columns under the key of ``new`` in place of that of ``old``.

    NULL stays NULL. A value that the old key does not decrypt fails the job.
    """
    names = parse_list(columns) if isinstance(columns, str) else list(columns)
    _check_columns(df, names)
    for name in names:
        # Text that is no ciphertext at all would otherwise turn into NULL.
        not_hex = F.col(name).isNotNull() & F.unhex(F.col(name)).isNull()
        df = df.withColumn(name, F.when(not_hex, F.raise_error(F.lit(f"{name} holds a value that is not encrypted"))).otherwise(F.col(name)))
    return encrypt_columns(decrypt_columns(df, names, old), names, new)


def decrypt_columns(df: DataFrame, columns: str | list[str], secrets: Secrets) -> DataFrame:
    """Inverse of :func:`encrypt_columns`: listed columns back to plain text."""
    names = parse_list(columns) if isinstance(columns, str) else list(columns)
    if names == ["NA"] or not names:
        return df
    _check_columns(df, names)
    keys = _SecretColumns(df.sparkSession, secrets)
    listed = set(names)
    cols = []
    for name in df.columns:
        if name in listed:
            plain = F.aes_decrypt(F.unhex(F.col(name)), keys.key, F.lit("GCM"), F.lit("DEFAULT"))
            cols.append(plain.cast("string").alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
