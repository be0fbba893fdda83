"""Split free-text places such as ``Leeds, Yorkshire, England``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Places written without a region piece whose region is nonetheless known.
REGION_OVERRIDES = {"New York City": "NY"}


def place_piece(place: Column, index: int, *, trim: bool = True) -> Column:
    """The ``index``-th comma-separated piece (0-based), null when absent.

    The comma is literal; every piece is kept, empty ones included, and with
    ``trim`` the piece loses its leading and trailing spaces.
    """
    piece = F.get(F.split(place, ",", -1), index)
    return F.trim(piece) if trim else piece


def city(place: Column, *, trim: bool = True) -> Column:
    return place_piece(place, 0, trim=trim)


def region(place: Column, *, trim: bool = True) -> Column:
    """The second piece, which is the region whether or not a country follows."""
    return place_piece(place, 1, trim=trim)


def region_with_overrides(
    place: Column, overrides: Mapping[str, str] = REGION_OVERRIDES, *, trim: bool = True
) -> Column:
    """The region, patched for places that are exactly a key of ``overrides``."""
    result = region(place, trim=trim)
    for name, value in overrides.items():
        result = F.when(place == F.lit(name), F.lit(value)).otherwise(result)
    return result
