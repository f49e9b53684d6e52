"""Text forms used to compare names, postcodes and addresses loosely.

White space means Unicode white space (``(?U)\\s`` in Java regular expressions),
so no-break and other wide spaces count as spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"(?U)\s"


def strip_ws(c: Column) -> Column:
    """Removes leading and trailing white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def no_ws(c: Column) -> Column:
    """Removes all white space."""
    return F.regexp_replace(c, _WS + "+", "")


def collapse_ws(c: Column) -> Column:
    """Trims and collapses inner runs of white space to one space."""
    return F.regexp_replace(strip_ws(c), _WS + "+", " ")


def postcode_form(c: Column) -> Column:
    """Postcode upper-cased with all white space removed."""
    return no_ws(F.upper(c))


def postcode_district(c: Column) -> Column:
    """Outward code: the form without its last three characters, when the form
    has at least five characters; else null."""
    form = postcode_form(c)
    return F.when(F.length(form) >= 5, form.substr(F.lit(1), F.length(form) - 3))


def match_form(c: Column) -> Column:
    """Trimmed, upper-cased, without white space: the form duplicate detection compares."""
    return no_ws(F.upper(strip_ws(c)))


def name_form(c: Column) -> Column:
    """Business name trimmed, inner white space collapsed, lower-cased."""
    return F.lower(collapse_ws(c))


def folded(c: Column) -> Column:
    """Trimmed and lower-cased, for case-insensitive comparison."""
    return F.lower(strip_ws(c))
