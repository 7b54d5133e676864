"""String hashing, normalisation and truncation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    replace,
    substr,
    substring,
    trim,
    when,
)

_MAX_UTF8_CONTINUATION_BYTES = 3


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 128-bit hash of `columns` to shuffle and compare instead of wide rows.

    The hash is order-sensitive and distinguishes nulls from empty strings.
    """
    # xxhash64 skips nulls, so prefix each value with a null flag.
    hash_args = ", ".join(f"isnull(`{name}`), `{name}`" for name in columns)
    hash_exprs = (
        f"lpad(hex(xxhash64({seed}, {hash_args})), 16, '0')" for seed in (1, 2)
    )
    return expr(f"unhex({' || '.join(hash_exprs)})")


def fold_case(text: Column) -> Column:
    """Trim surrounding spaces and convert to lowercase (Unicode-aware)."""
    return lower(trim(text))


def name_key(name: Column) -> Column:
    """Build a match key by lowercasing and removing spaces and hyphens. Accents are preserved."""
    return replace(replace(lower(name), lit(" ")), lit("-"))


def truncate_to_bytes(text: Column, max_bytes: int) -> Column:
    """Truncate `text` to at most `max_bytes` UTF-8 bytes without splitting a code point."""
    encoded = text.cast("binary")

    def is_boundary(length: int) -> Column:
        return ~substring(encoded, length + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

    candidate_lengths = range(
        max_bytes, max_bytes - _MAX_UTF8_CONTINUATION_BYTES - 1, -1
    )
    length = coalesce(
        *(when(is_boundary(length), length) for length in candidate_lengths)
    )
    return substr(encoded, lit(1), length).cast("string")
