"""Pseudonyms for personal values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(c) -> Column:
    """First 16 lower-case hex digits of SHA-256 of the UTF-8 value; NULL stays NULL.

    An unsalted digest of a guessable value can be matched by guessing, so this is
    pseudonymisation, not anonymisation.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(F.sha2(c.cast("string"), 256), 1, 16)
