"""Cleaning loosely typed numbers into 64-bit integers.

Ward bed returns carry the same count as text, as a decimal and as a double. The rules
per source type:

* double: round half to even (2.5 -> 2, 3.5 -> 4); NaN, infinities and values outside
  the 64-bit range give NULL.
* decimal: truncate toward zero (-2.7 -> -2).
* text: delete ASCII commas, ignore surrounding white space, accept any Unicode decimal
  digits and single underscores between digits, read the rest as a double (sign,
  digits with optional point and fraction, optional exponent) and truncate toward zero.
  Anything else (empty, 'n/a', '%85', 'nan', 'inf', '1d', '1.2.3') and results outside
  the 64-bit range give NULL.

All of it is built from Spark expressions (translate, regexp, try_cast), so cleaning a
column costs a projection, not a Python round trip.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unicode_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII digit, for ``translate``."""
    source, target = [], []
    for code in range(128, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


def _whitespace_class() -> str:
    """A regex character class of every character Python treats as white space."""
    chars = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


_DIGITS_FROM, _DIGITS_TO = _unicode_digit_table()
_WS = _whitespace_class()
_DIGIT_RUN = "[0-9](?:_?[0-9])*"
NUMBER_PATTERN = (
    f"^[+-]?(?:{_DIGIT_RUN}(?:\\.(?:{_DIGIT_RUN})?)?|\\.{_DIGIT_RUN})"
    f"(?:[eE][+-]?{_DIGIT_RUN})?$"
)


# 2**63 as a double. A double d fits a signed 64-bit integer after truncation exactly
# when -2**63 <= d < 2**63; Spark's cast would saturate 2**63 itself to the maximum.
_TWO_POW_63 = 9.223372036854775808e18


def _to_long_in_range(x: Column) -> Column:
    """Truncate a double toward zero; NULL for NaN, infinities and out-of-range values."""
    fits = (x >= F.lit(-_TWO_POW_63)) & (x < F.lit(_TWO_POW_63))
    return F.when(fits, x.try_cast("long"))


def zero_if_null(c: Column | str) -> Column:
    """NULL becomes 0."""
    return F.coalesce(_col(c), F.lit(0).cast("long"))


def coerce_double_to_long(c: Column | str) -> Column:
    """Round half to even; NULL for NaN, infinities and out-of-range values."""
    x = _col(c).cast("double")
    return _to_long_in_range(F.bround(x, 0))


def coerce_decimal_to_long(c: Column | str) -> Column:
    """Truncate toward zero; NULL when outside the 64-bit range."""
    return _col(c).try_cast("long")


def coerce_text_to_long(c: Column | str) -> Column:
    """Read a loosely written number and truncate it toward zero; NULL if unreadable."""
    text = F.translate(F.translate(_col(c), ",", ""), _DIGITS_FROM, _DIGITS_TO)
    trimmed = F.regexp_replace(text, f"^{_WS}+|{_WS}+$", "")
    readable = trimmed.rlike(NUMBER_PATTERN)
    as_double = F.regexp_replace(trimmed, "_", "").try_cast("double")
    return F.when(readable, _to_long_in_range(as_double))


def alternating_share(
    values: Column | str,
    start: int = 0,
    end: int = 11,
    even: bool = True,
    total: Column | None = None,
) -> Column:
    """Share of the elements at even (or odd) 0-based positions within [start, end].

    The part is the sum of the selected elements, NULL elements counting 0. The total
    is the sum of all elements, or ``total`` when given (a figure the counts are a
    share of, such as the working beds). The result is '%' followed by
    (part / total) x 100 in double precision rounded half to even; NULL when the array
    is NULL or empty or the total is 0 or NULL.
    """
    arr = _col(values)
    parity = 0 if even else 1
    zero = F.lit(0).cast("long")
    selected = F.filter(
        arr, lambda x, i: (i >= start) & (i <= end) & (F.pmod(i, F.lit(2)) == parity)
    )
    part = F.aggregate(selected, zero, lambda acc, x: acc + F.coalesce(x, zero))
    if total is None:
        total = F.aggregate(arr, zero, lambda acc, x: acc + F.coalesce(x, zero))
    pct = F.bround(part.cast("double") / total.cast("double") * F.lit(100.0), 0).cast("long")
    return F.when(
        arr.isNotNull() & (F.size(arr) > 0) & F.coalesce(total != 0, F.lit(False)),
        F.concat(F.lit("%"), pct.cast("string")),
    )


def coerce_column_to_long(df_type, c: Column | str) -> Column:
    """Clean one column into BIGINT by the rule of its Spark type (see the module)."""
    from pyspark.sql import types as T

    column = _col(c)
    if isinstance(df_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return column.cast("long")
    if isinstance(df_type, (T.FloatType, T.DoubleType)):
        return coerce_double_to_long(column)
    if isinstance(df_type, T.DecimalType):
        return coerce_decimal_to_long(column)
    if isinstance(df_type, T.StringType):
        return coerce_text_to_long(column)
    raise TypeError(f"cannot clean a column of type {df_type.simpleString()} into integers")


def coerce_integers(df, columns: list[str], or_zero: bool = False):
    """Replace the named columns of ``df`` by their cleaned BIGINT values.

    Each column is cleaned by the rule of its type; unreadable values become NULL, or 0
    with ``or_zero``. Other columns are untouched.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cleaned = {}
    for name in columns:
        value = coerce_column_to_long(types[name], name)
        cleaned[name] = zero_if_null(value) if or_zero else value
    return df.withColumns(cleaned)
