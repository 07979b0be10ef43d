"""Text normalization and hashing for record matching. Warehouse keys always use exact matching."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    trim,
    unhex,
)


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def normalize_email(email: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters. An empty result becomes null."""
    return null_if_empty(translate(trim(email), ascii_uppercase, ascii_lowercase))


def fingerprint(columns: list[str]) -> Column:
    """Return the 32-byte SHA-256 hash of the column values, for use as a hash key."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def key_digest(columns: list[str]) -> Column:
    """Hash the columns to a 16-byte join key (truncated SHA-256); null if any column is null."""
    return _digest([col(column).cast("string") for column in columns])


def row_digest(columns: list[str]) -> Column:
    """Return a null-safe variant of ``key_digest`` for detecting duplicates."""
    prefixed = (concat(lit("="), col(column).cast("string")) for column in columns)
    return _digest([coalesce(text, lit("")) for text in prefixed])


def _digest(parts: list[Column]) -> Column:
    payload = concat(
        *(concat(octet_length(p).cast("string"), lit(":"), p) for p in parts)
    )
    return unhex(substring(sha2(payload, 256), 1, 32))
