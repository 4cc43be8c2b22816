"""Column expressions that parse, validate and repair dirty text values.

Every function here takes a column (name or ``Column``) and returns a ``Column`` built only from
Spark's built-in functions, so the work stays inside the JVM and whole-stage code generation.
NULL in always gives NULL out. Functions that can meet bad input take ``on_error``:
``"raise"`` fails the Spark job on the first bad value, ``"null"`` turns it into NULL.
"""

from tidymart.functions.categories import nearest_category, repair_category
from tidymart.functions.dates import date_shape, parse_mixed_date
from tidymart.functions.numbers import (
    cast_int,
    parse_amount,
    parse_amount_thousands,
    parse_count,
)
from tidymart.functions.text import canonical_uuid, is_uuid, lower_text, normalize_customer_name, title_case

__all__ = [
    "canonical_uuid", "is_uuid", "lower_text", "title_case", "normalize_customer_name",
    "parse_mixed_date", "date_shape", "parse_count", "parse_amount", "parse_amount_thousands",
    "cast_int", "repair_category", "nearest_category",
]
