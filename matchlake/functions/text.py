"""Native column expressions for dirty text: trimming, sentinels, safe numbers and dates.

All of these compile to Catalyst expressions (no Python UDF), so they stay inside
whole-stage codegen and are safe under ANSI mode: malformed input yields NULL, never an
exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that the raw extract uses to mean "missing" (compared after trimming white space,
# case-sensitive): empty, N/A, NA, null, NULL.
SENTINELS = ("", "N/A", "NA", "null", "NULL")

# White space as Python's str.strip() sees it: ASCII tab to carriage return, the separators
# 0x1c-0x1f, space, NEL, no-break space and the Unicode space characters.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Month/day/year text: 1-2 digits, slash, 1-2 digits, slash, 4 digits, nothing else.
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

_INT_RE = r"^[+-]?[0-9]+\z"
_LENIENT_INT_RE = r"^[+-]?[0-9]+(\.0)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(_col(c))


def strip_whitespace(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind (as Python's ``str.strip``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_sentinel(c: str | Column) -> Column:
    """True when the text, stripped of white space, is one of ``SENTINELS``; NULL stays NULL.

    A set lookup on the stripped text: no regular expression per row."""
    return strip_whitespace(c).isin(*SENTINELS)


def is_int_text(c: str | Column) -> Column:
    """True when space-trimmed text is an optional sign followed by digits."""
    return trim_spaces(c).rlike(_INT_RE)


def int_text(c: str | Column) -> Column:
    """Parse space-trimmed text made of an optional sign and digits into an int.

    Anything else (decimals, words, blanks, values beyond the int range) gives NULL.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(_INT_RE), t.try_cast("int"))


def lenient_int_text(c: str | Column) -> Column:
    """True when text, stripped of white space, is an integer with an optional ``.0``."""
    return strip_whitespace(c).rlike(_LENIENT_INT_RE)


def parse_mdy_date(c: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text (after trimming spaces) into a date.

    Other shapes, sentinel texts and impossible dates such as 5/45/1990 give NULL.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(DATE_SHAPE), F.try_to_date(t, "M/d/yyyy"))


def date_key(d: str | Column) -> Column:
    """A date as its ``yyyyMMdd`` integer; NULL stays NULL. Pure arithmetic, no formatting."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
