"""Parsing of league score strings such as ``<team><score>-<score><team>``.

The two halves around the first ASCII '-' each carry a team name (the first run of CJK unified
ideographs) and a score (the first run of ASCII digits).  Aliases are rewritten before parsing so
that a name starting with digits cannot run into the neighbouring score.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Team aliases rewritten before parsing: alias -> canonical name.
DEFAULT_ALIASES: dict[str, str] = {"76人": "七六人"}

# First run of CJK unified ideographs (U+4E00..U+9FFF).
NAME_PATTERN = r"[\x{4E00}-\x{9FFF}]+"
# First run of ASCII digits.
SCORE_PATTERN = r"[0-9]+"

# Result letters as stored in the games table: win, loss, tie.
WIN, LOSS, TIE = "胜", "负", "平"
# Home/away letters as stored in the games table.
HOME, AWAY = "主", "客"


def normalize_aliases(col: Column | str, aliases: Mapping[str, str] | None = None) -> Column:
    """Replace every occurrence of each alias by its canonical name (literal, case-sensitive)."""
    c = F.col(col) if isinstance(col, str) else col
    for alias, canonical in (aliases or DEFAULT_ALIASES).items():
        c = F.replace(c, F.lit(alias), F.lit(canonical))
    return c


def parse_game(col: Column | str, aliases: Mapping[str, str] | None = None) -> Column:
    """Struct ``(one, score1, two, score2, ok)`` parsed from a score string.

    ``ok`` is false for null text, text without an ASCII '-', or a half lacking name or score.
    """
    g = normalize_aliases(col, aliases)
    parts = F.split(g, "-", -1)
    first, second = F.get(parts, 0), F.get(parts, 1)
    one = F.regexp_extract(first, NAME_PATTERN, 0)
    two = F.regexp_extract(second, NAME_PATTERN, 0)
    s1 = F.regexp_extract(first, SCORE_PATTERN, 0)
    s2 = F.regexp_extract(second, SCORE_PATTERN, 0)
    score1, score2 = s1.try_cast("long"), s2.try_cast("long")
    ok = (
        g.isNotNull()
        & (F.instr(g, "-") > 0)
        & (one != "")
        & (two != "")
        & score1.isNotNull()
        & score2.isNotNull()
    )
    return F.struct(
        one.alias("one"),
        score1.alias("score1"),
        two.alias("two"),
        score2.alias("score2"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def season_label(ts: Column | str, start_month: int = 7) -> Column:
    """League season of a wall-clock time, as ``'Y-yy'``: months from ``start_month`` belong to Y."""
    t = F.col(ts) if isinstance(ts, str) else ts
    y = F.when(F.month(t) >= start_month, F.year(t)).otherwise(F.year(t) - 1)
    return F.concat(y.cast("string"), F.lit("-"), F.lpad(((y + 1) % 100).cast("string"), 2, "0"))
