"""Null and text helpers shared by the operators.

Feeds mark a missing value either as NULL or as an empty string.  "Present"
means neither, which is the meaning the original scraping code gave to a
truthy string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(c: Column) -> Column:
    """True when ``c`` is neither NULL nor the empty string."""
    return F.coalesce(c != F.lit(""), F.lit(False))


def text_or_null(c: Column) -> Column:
    """``c`` with the empty string turned into NULL."""
    return F.nullif(c, F.lit(""))


def first_present(*cols: Column) -> Column:
    """The first argument that is present, else NULL."""
    return F.coalesce(*[text_or_null(c) for c in cols])


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
