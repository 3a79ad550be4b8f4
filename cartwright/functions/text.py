"""Text helpers: usernames from emails, blank detection, character lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_username(email: Column | str) -> Column:
    """Text before the first '@', case and spaces kept; null without an '@' or for null.

    ``substring_index`` alone would return the whole text when there is no '@', hence the guard.
    """
    email = _col(email)
    return F.when(F.instr(email, "@") > 0, F.substring_index(email, "@", 1))


def is_blank(text: Column | str) -> Column:
    """True for text that is empty or holds only spaces, tabs and line breaks."""
    return F.regexp_like(_col(text), F.lit(r"^[ \t\r\n]*$"))


def char_length(text: Column | str) -> Column:
    """Length in Unicode characters (code points)."""
    return F.char_length(_col(text))
