"""Parse numbers and lot ids from dirty text. Malformed input returns null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, \s matches exactly ASCII whitespace, and \z, unlike $, does not match before a trailing newline.
_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_URL_ORIGIN_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*+://[^/]*+"
_TRAILING_DIGITS_PATTERN = r"(?<![0-9])([0-9]++)\z"
_LAST_NUMBER_PATTERN = r"(?<![0-9])([0-9]++)(?=[^0-9]*+\z)"
_LOT_PARAMETER_PATTERN = r"(?s)\A[^?]*+\?(?:.*?&)??lot=([0-9]++)(?:&|\z)"


def has_text(text: Column | str) -> Column:
    """Check whether the text contains anything other than ASCII whitespace. Null input returns null."""
    return F.regexp_like(text, F.lit(r"\S"))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits as a bigint, allowing a sign and surrounding whitespace. ``'1200.00'`` returns null."""
    # Validating first also keeps malformed rows cheap: a failed cast throws and catches a JVM exception.
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a number in decimal notation as ``data_type``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))


def strip_query_string(url: Column | str) -> Column:
    """Return the part of the URL before the first ``?``."""
    return F.substring_index(url, "?", 1)


def url_lot_id(url: Column | str, pattern: str | None = None) -> Column:
    """Extract a tracked page's lot id: the path's trailing digits, or group 1 of a house's ``pattern`` if given."""
    if pattern:
        return parse_integer(F.regexp_extract(url, pattern, 1))
    # Searching only the last path segment more than halves the runtime on the largest table.
    return _extract_first_match(
        _extract_last_segment(strip_query_string(url)), _TRAILING_DIGITS_PATTERN
    ).try_cast("bigint")


def listing_lot_id(url: Column | str, pattern: str | None = None) -> Column:
    """Extract a catalogue URL's lot id: the entire last segment, or group 1 of a house's ``pattern`` if given."""
    return (
        url_lot_id(url, pattern)
        if pattern
        else parse_integer(_extract_last_segment(url))
    )


def parse_generic_lot_id(url: Column | str) -> Column:
    """Extract the lot id from any house's URL: the path's last number, falling back to the ``lot`` query parameter."""
    page_url = F.substring_index(url, "#", 1)
    path = F.regexp_replace(strip_query_string(page_url), _URL_ORIGIN_PATTERN, "")
    return F.coalesce(
        _extract_first_match(path, _LAST_NUMBER_PATTERN),
        _extract_first_match(page_url, _LOT_PARAMETER_PATTERN),
    ).try_cast("bigint")


def to_url_template(url: Column | str) -> Column:
    """Strip the URL's query string and replace each number with ``{n}``."""
    return F.regexp_replace(strip_query_string(url), "[0-9]+", "{n}")


def _extract_first_match(text: Column, pattern: str) -> Column:
    """Return group 1 of the first match, or null. ``regexp_substr`` would run twice when a filter uses the result."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)


def _extract_last_segment(url: Column | str) -> Column:
    return F.substring_index(url, "/", -1)
