"""String expressions with the semantics of the application's Python code.

The application strips with Python's ``str.strip()``, parses numbers with
``int()`` and splits course lists on ``;``.  Spark's ``trim`` only removes
spaces and its casts accept other forms, so these helpers state the exact
rules once, as built-in column expressions (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip() removes by default: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators
# U+001C..U+001F, space, next line U+0085, no-break space U+00A0, ogham space
# mark U+1680, the spaces U+2000..U+200A, line and paragraph separators
# U+2028 and U+2029, narrow no-break space U+202F, medium mathematical space
# U+205F and ideographic space U+3000.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(cp) for cp in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

BOM = "\ufeff"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Python's ``str.strip()``: remove leading and trailing white space."""
    return F.btrim(col_(c), F.lit(PY_WHITESPACE))


def strip_or_empty(c: Column | str) -> Column:
    """Stripped text, with NULL read as the empty string."""
    return F.coalesce(strip(c), F.lit(""))


def nonempty(c: Column | str) -> Column:
    """The text, or NULL when it is NULL or empty (not stripped)."""
    return F.nullif(col_(c), F.lit(""))


def is_integer_text(c: Column | str) -> Column:
    """Text that Python's ``int()`` reads as a base-10 integer, after strip."""
    return F.coalesce(strip(c).rlike(r"^[+-]?[0-9]+$"), F.lit(False))


def integer_value(c: Column | str) -> Column:
    """The integer value of such text, NULL when it does not fit a BIGINT."""
    return strip(c).try_cast("bigint")


def lstrip_bom(c: Column | str) -> Column:
    """Drop one leading byte-order mark, as a UTF-8-with-BOM reader does."""
    c = col_(c)
    return F.when(c.startswith(BOM), F.substring(c, 2, 1 << 30)).otherwise(c)


def split_codes(c: Column | str) -> Column:
    """Split a ``;``-separated list, strip each item and drop blank items."""
    parts = F.transform(F.split(F.coalesce(col_(c), F.lit("")), ";"), strip)
    return F.filter(parts, lambda x: x != F.lit(""))


def strip_items(c: Column | str) -> Column:
    """Strip each item of an array of strings and drop blank or NULL items."""
    parts = F.transform(F.coalesce(col_(c), F.array().cast("array<string>")), strip)
    return F.filter(parts, lambda x: x.isNotNull() & (x != F.lit("")))


def py_str(c: Column | str) -> Column:
    """Python's ``str()`` of a nullable value: NULL becomes ``None``."""
    return F.coalesce(col_(c).cast("string"), F.lit("None"))
