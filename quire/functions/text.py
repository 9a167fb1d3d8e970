"""Text, price, rating and timestamp expressions for raw crawl records."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The 29 characters Python's str.strip() treats as white space: tab, line feed, vertical tab,
# form feed, carriage return, the four information separators, space, next line, no-break space,
# ogham space mark, en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
PYTHON_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal numeral: ASCII digits, optionally a point and more digits.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"

# An ISO 8601 local date-time, with or without fractional seconds.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"

# Rating words of the catalogue's star-rating class, mapped to stars.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}

GBP_TO_EUR = 1.17


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove surrounding Unicode white space (Python's definition), keeping inner spaces."""
    return F.btrim(_col(c), F.lit(PYTHON_WHITESPACE))


def _fold(values):
    return values.map(str.casefold, na_action="ignore")


def compared_form(c) -> Column:
    """Text for comparison without regard to case and spacing: stripped, white-space runs as one space.

    ASCII texts are folded by Spark. Only other texts go through a vectorised Python function, since
    Spark's own case functions do not fold characters like the sharp s or ligatures.
    """
    from quire.session import ship_package

    ship_package(SparkSession.active())
    spaced = F.btrim(F.regexp_replace(_col(c), f"[{PYTHON_WHITESPACE}]+", " "))
    other = F.when(spaced.rlike(r"[^\x00-\x7F]"), spaced)
    return F.coalesce(F.pandas_udf(_fold, "string")(other), F.lower(spaced))


def strip_currency(c) -> Column:
    """Remove every pound sign, then strip surrounding white space."""
    return strip_text(F.replace(_col(c), F.lit("£"), F.lit("")))


def is_plain_decimal(c) -> Column:
    """True when the stripped text is a plain decimal numeral; NULL stays NULL."""
    return strip_text(c).rlike(PLAIN_DECIMAL)


def parse_price(c) -> Column:
    """Stripped text read as a plain decimal numeral into decimal(10,2); anything else is NULL."""
    s = strip_text(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("decimal(10,2)"))


def convert_currency(c, rate: float = GBP_TO_EUR) -> Column:
    """GBP text to EUR: price x rate x 100 in doubles, rounded half to even, / 100, as decimal(10,2).

    Matches floating-point rounding of the amount as computed in binary arithmetic, which
    decimal ``round`` or ``bround`` do not reproduce.
    """
    s = strip_text(c)
    amount = s.try_cast("double")
    eur = F.rint(amount * F.lit(float(rate)) * F.lit(100.0)) / F.lit(100.0)
    return F.when(s.rlike(PLAIN_DECIMAL), eur.try_cast("decimal(10,2)"))


def is_iso_timestamp(c) -> Column:
    """True when the text is an ISO 8601 date-time that parses; NULL stays NULL."""
    c = _col(c)
    return c.rlike(ISO_DATETIME) & c.try_cast("timestamp_ntz").isNotNull()


def parse_iso_timestamp(c) -> Column:
    """ISO 8601 text, with or without fractional seconds, to timestamp_ntz; NULL if it does not parse."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz"))


def rating_from_class(c) -> Column:
    """Star rating from a ``star-rating <Word>`` class: One..Five give 1..5, anything else 0."""
    word = F.replace(_col(c), F.lit("star-rating "), F.lit(""))
    lookup = F.create_map(*[x for k, v in RATING_WORDS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, word), F.lit(0)).cast("int")


def join_tags(c) -> Column:
    """Tags joined by a comma and a space; an empty or NULL list gives ''."""
    return F.coalesce(F.array_join(_col(c), ", "), F.lit(""))
