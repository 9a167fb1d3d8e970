"""Column expressions used across the library; each applies to a whole column on the JVM side."""

from quire.functions.text import (
    PYTHON_WHITESPACE,
    strip_text,
    strip_currency,
    is_plain_decimal,
    parse_price,
    convert_currency,
    parse_iso_timestamp,
    is_iso_timestamp,
    rating_from_class,
    join_tags,
)
from quire.functions.numbers import mean_half_up, round_half_up
from quire.functions.geo import geocode_query, haversine_km
from quire.functions.privacy import pseudonym

__all__ = [
    "PYTHON_WHITESPACE", "strip_text", "strip_currency", "is_plain_decimal", "parse_price",
    "convert_currency", "parse_iso_timestamp", "is_iso_timestamp", "rating_from_class", "join_tags",
    "mean_half_up", "round_half_up", "geocode_query", "haversine_km", "pseudonym",
    
]
