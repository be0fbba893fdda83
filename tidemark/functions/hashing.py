"""Keyed hashes that pick rows independently of layout and order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_unit(key: Column, seed: int | str) -> Column:
    """First eight hex digits of MD5(``seed:key``) as an unsigned number.

    The key is rendered as text (decimal for integers); a null key gives null.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_hex_digit(key: Column, salt: str) -> Column:
    """First hex digit of MD5(``salt + key``), for keyed splits."""
    return F.substring(F.md5(F.concat(F.lit(salt), key.cast("string"))), 1, 1)
