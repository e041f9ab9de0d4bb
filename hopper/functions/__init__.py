"""Column functions: normalization, stamps, domains, month codes, protection."""

from hopper.functions.columns import (
    add_load_timestamp,
    email_domain,
    normalize_strings,
    parse_list,
    year_month_code,
)
from hopper.functions.protect import (
    Secrets,
    decrypt_columns,
    encrypt_columns,
    token_lookup,
    token_map,
    tokenize_columns,
)

__all__ = [
    "Secrets",
    "add_load_timestamp",
    "decrypt_columns",
    "email_domain",
    "encrypt_columns",
    "normalize_strings",
    "parse_list",
    "token_lookup",
    "token_map",
    "tokenize_columns",
    "year_month_code",
]
