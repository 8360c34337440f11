"""Column expressions shared by every layer.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the blank rule defines it: the Unicode White_Space property plus
# the four separator controls U+001C to U+001F (what Python's str.strip removes).
_WHITE = r"[\s\x1c-\x1f]"
_BLANK_RE = r"(?U)\A" + _WHITE + r"*\z"
_TRIM_RE = r"(?U)\A" + _WHITE + r"+|" + _WHITE + r"+\z"

# Exact shape of a published date-time: yyyy-MM-ddTHH:mm:ssZ, ASCII digits only.
_DATE_SHAPE_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
# Parser for that shape; the trailing X reads 'Z' as UTC, so no session zone applies.
_DATE_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
_DATE_WRITE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def string_blank(c) -> Column:
    """True for null or a string made only of white space."""
    c = _col(c)
    return c.isNull() | c.rlike(_BLANK_RE)


def list_blank(c) -> Column:
    """True for a null or empty list; [""] and lists holding nulls are values."""
    c = _col(c)
    return c.isNull() | (F.size(c) == 0)


def trim_white(c) -> Column:
    """Remove outer white space (same class as the blank rule); inner text is kept."""
    return F.regexp_replace(_col(c), _TRIM_RE, "")


def valid_date(c="published") -> Column:
    """True only for a real date-time written exactly as yyyy-MM-ddTHH:mm:ssZ.

    The shape check rejects unpadded, lower-case, fractional, offset and padded
    forms; the strict parser rejects impossible calendar values; year 0 is refused.
    Never null.
    """
    c = _col(c)
    ok = (
        c.rlike(_DATE_SHAPE_RE)
        & (F.substring(c, 1, 4) != F.lit("0000"))
        & F.try_to_timestamp(c, F.lit(_DATE_PARSE_FORMAT)).isNotNull()
    )
    return F.coalesce(ok, F.lit(False))


def parse_instant(c="published") -> Column:
    """The UTC instant a valid published text names, else null (never an error)."""
    c = _col(c)
    return F.when(valid_date(c), F.try_to_timestamp(c, F.lit(_DATE_PARSE_FORMAT)))


def year_month(published="published") -> Column:
    """yyyy-MM of the UTC instant of a valid published text, else null.

    For a valid text the UTC month is its first seven characters, which keeps the
    result independent of the session time zone.
    """
    p = _col(published)
    return F.when(valid_date(p), F.substring(p, 1, 7))


def format_instant(ts) -> Column:
    """An instant as yyyy-MM-ddTHH:mm:ssZ (sessions run in UTC)."""
    return F.date_format(_col(ts), _DATE_WRITE_FORMAT)


def extract_id(c="id") -> Column:
    """Text after the first '/abs/' to the end, less one final line break.

    '' when there is no '/abs/' followed by a character; null for a null id.
    """
    c = _col(c)
    tail = F.regexp_extract(c, r"(?s)/abs/(.+)", 1)
    return F.when(c.isNotNull(), F.regexp_replace(tail, r"(\r\n|\n|\r)\z", ""))


def strip_version(versioned) -> Column:
    """The paper key: the versioned key less one trailing v<digits>."""
    return F.regexp_replace(_col(versioned), r"v[0-9]+\z", "")


def paper_version(versioned) -> Column:
    """The trailing version number of a versioned key, null when there is none."""
    digits = F.regexp_extract(_col(versioned), r"v([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("int"))


def join_list(c) -> Column:
    """Items joined with ', ': null items skipped, '' kept, null list gives ''."""
    return F.concat_ws(", ", _col(c))


def matches_phrase(phrase: Column | str, fields=("title", "summary"), lists=("authors", "categories")) -> Column:
    """True when the lower-cased phrase occurs in a text field or any list item."""
    p = F.lower(phrase) if isinstance(phrase, Column) else F.lit(phrase.lower())
    hits = [F.coalesce(F.lower(F.col(f)).contains(p), F.lit(False)) for f in fields]
    hits += [
        F.coalesce(F.exists(F.col(a), lambda item: F.coalesce(F.lower(item).contains(p), F.lit(False))), F.lit(False))
        for a in lists
    ]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def normalize_phrase(c) -> Column:
    """Phrases that differ only in case or outer white space name one search."""
    return F.lower(trim_white(c))
