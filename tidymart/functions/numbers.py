"""Number expressions: integer casts, counts written as digits or words, and money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymart.functions._util import as_column, check_column_arg, fail_or_null

# Optional sign and ASCII digits, with surrounding white space allowed.
INTEGER_TEXT = r"\A\s*([+-]?[0-9]+)\s*\z"


def cast_int(col: str | Column, on_error: str = "raise") -> Column:
    """Cast integer text to a 32-bit int. Surrounding white space is allowed and leading zeros
    are ignored; anything else ('', '42.0', 'N/A') or a value outside the 32-bit range is an
    error, or NULL with ``on_error="null"``."""
    c = as_column(col)
    digits = F.regexp_extract(c, INTEGER_TEXT, 1)
    value = digits.try_cast("int")
    return fail_or_null(c.isNotNull() & value.isNull(), value,
                        F.concat(F.lit("not a 32-bit integer: "), c), on_error)


# Number words the count columns use, with their values.
COUNT_WORDS = {"fifty": 50, "hundred": 100}


def parse_count(col: str | Column, words: dict[str, int] | None = None,
                on_error: str = "raise") -> Column:
    """Turn count text into an int: ASCII digits give their value (overflow is an error), the
    exact words in ``words`` give theirs, anything else gives NULL ('Fifty', '-5', '12.0', ' 40')."""
    c = as_column(col)
    words = COUNT_WORDS if words is None else words
    value = c.try_cast("int")
    digits = c.rlike(r"\A[0-9]+\z")
    result = F.when(digits, value)
    for word, number in words.items():
        result = result.when(c == F.lit(word), F.lit(number))
    return fail_or_null(digits & value.isNull(), result,
                        F.concat(F.lit("count out of int range: "), c), on_error)


def strip_money_text(col: str | Column) -> Column:
    """Apply the first money rule that fits: containing '$' drops the first character; containing
    'USD' keeps the trimmed text before it; containing lower-case 'k' keeps the text before it and
    appends '000' as text; otherwise the value is kept."""
    c = as_column(col)
    return (F.when(c.contains("$"), F.substring(c, 2, 1 << 30))
            .when(c.contains("USD"), F.trim(F.substring_index(c, "USD", 1)))
            .when(c.contains("k"), F.concat(F.substring_index(c, "k", 1), F.lit("000")))
            .otherwise(c))


def parse_amount(col: str | Column, dtype: str = "decimal(12,2)", on_error: str = "raise") -> Column:
    """Strip money text by ``strip_money_text`` and cast it to ``dtype``, rounding half away from
    zero. Text that does not cast, or does not fit, is an error (or NULL). No currency is
    converted, and '1.5k' gives 1.50 because the zeros are appended as text."""
    check_column_arg(col)
    stripped = strip_money_text(col)
    value = stripped.try_cast(dtype)
    return fail_or_null(stripped.isNotNull() & value.isNull(), value,
                        F.concat(F.lit("not an amount: "), as_column(col)), on_error)


_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
# A plain number, optionally with a '$' prefix, or a 'USD' (spaces allowed before it) or 'k' suffix.
_AMOUNT_TEXT = rf"\A(?:\$?{_NUMBER}|{_NUMBER} *USD|{_NUMBER}k)\z"


def parse_amount_thousands(col: str | Column, dtype: str = "decimal(12,2)") -> Column:
    """Lenient money parsing with 'k' read as thousands: '1.5k' gives 1500.00, '$12' 12.00 and
    '12 USD' 12.00. Anything else, or an amount that does not fit ``dtype``, gives NULL."""
    t = F.trim(as_column(col))
    number = F.regexp_extract(t, _NUMBER, 0).try_cast("decimal(28,16)")
    scale = F.when(t.endswith("k"), F.lit(1000)).otherwise(F.lit(1)).cast("decimal(4,0)")
    return F.when(t.rlike(_AMOUNT_TEXT), (number * scale).try_cast(dtype))
