"""Deterministic hashing that is reproducible on any system with MD5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring


def portable_hash(key: Column, salt: str) -> Column:
    """Return the first eight hex digits of the MD5 of ``<salt>:<key>`` as an unsigned integer."""
    digest = md5(concat(lit(f"{salt}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long")
