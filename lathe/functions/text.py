"""Word splitting and blank detection for free-text messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(col: Column | str) -> Column:
    """Array of words: split on U+0020 only, empty pieces dropped, case and other characters kept.

    A null value gives an empty array.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.coalesce(F.split(c, " ", -1), F.array().cast("array<string>")), lambda w: w != "")


def is_not_blank(col: Column | str) -> Column:
    """True when the text is non-null and holds a character above U+0020.

    Tabs, newlines and other control characters count as blank; U+3000 and U+00A0 do not.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(r"[^\x00-\x20]"), F.lit(False))
