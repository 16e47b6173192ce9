"""Membership-number and member-profile expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by base-10 digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def member_number(text: Column | str) -> Column:
    """Membership number text to BIGINT, NULL when the text is unusable.

    Surrounding blanks are removed and leading zeros ignored (``' 0043 '`` is
    43).  Anything but an optional sign and digits (``'N/A'``, ``'10001.0'``,
    ``'12O45'``, empty) and values beyond 64 bits give NULL.
    """
    trimmed = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))


def is_non_employee(flag: Column | str) -> Column:
    """True when the employee flag, trimmed, is ``N`` in any case; NULL fails."""
    col = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(F.upper(F.trim(col)) == F.lit("N"), F.lit(False))


def normalised_level(level: Column | str) -> Column:
    """Loyalty level trimmed and upper-cased, so ``'gold '`` and ``'GOLD'`` agree."""
    col = F.col(level) if isinstance(level, str) else level
    return F.upper(F.trim(col))
