"""Text expressions: UUID canonical form, title case and customer-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymart.functions._util import as_column, check_on_error

_HEX32 = r"[0-9A-Fa-f]{32}"
_HEX_HYPHENATED = r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"
# A UUID: 32 hex digits, bare or hyphenated 8-4-4-4-12, any case, optionally inside one pair of braces.
UUID_PATTERN = rf"\A(?:\{{(?:{_HEX32}|{_HEX_HYPHENATED})\}}|{_HEX32}|{_HEX_HYPHENATED})\z"
# The canonical spelling: lower-case hex, hyphenated 8-4-4-4-12.
CANONICAL_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

# What the other accepted spellings add or lack: braces and hyphens, and where hyphens belong.
UUID_MARKS = r"[{}\-]"
UUID_GROUPS = r"\A(.{8})(.{4})(.{4})(.{4})(.{12})\z"


def is_uuid(col: str | Column) -> Column:
    """True when the text is a UUID in one of the accepted spellings; NULL for NULL."""
    return as_column(col).rlike(UUID_PATTERN)


def canonical_uuid(col: str | Column, on_error: str = "raise") -> Column:
    """Rewrite a UUID as lower-case hyphenated 8-4-4-4-12 text.

    Braces, missing hyphens and upper case are accepted, so two spellings of one UUID give the
    same text. Anything else is an error (``on_error="raise"``) or NULL (``on_error="null"``).
    """
    c = as_column(col)
    digits = F.lower(F.regexp_replace(c, UUID_MARKS, ""))
    rebuilt = F.regexp_replace(
        digits, UUID_GROUPS, "$1-$2-$3-$4-$5")
    return _uuid_case(c, rebuilt, on_error)


def validated_uuid(col: str | Column, on_error: str = "raise") -> Column:
    """The text unchanged when it is a UUID in an accepted spelling; otherwise an error (or NULL)."""
    c = as_column(col)
    return _uuid_case(c, c, on_error)


def _uuid_case(c: Column, accepted: Column, on_error: str) -> Column:
    """``c`` when already canonical (one pattern match, the common case), ``accepted`` for another
    accepted spelling, else an error or NULL."""
    check_on_error(on_error)
    if on_error == "report":
        return F.when(c.isNotNull() & ~is_uuid(c), F.concat(F.lit("invalid UUID: "), c))
    result = F.when(c.rlike(CANONICAL_UUID_PATTERN), c).when(is_uuid(c), accepted)
    if on_error == "raise":
        result = result.when(c.isNotNull(), F.raise_error(F.concat(F.lit("invalid UUID: "), c)))
    return result


WORD = r"[\p{L}\p{Nd}]"
WORDS_AND_GAPS = rf"{WORD}+|[^\p{{L}}\p{{Nd}}]+"


def lower_text(col: str | Column) -> Column:
    """Lower-case text one character to one character. The only character whose full lower-case
    mapping has two characters, capital I with dot above, takes its single-character mapping, and
    a capital sigma becomes the plain small one at the end of a word too."""
    return F.lower(F.translate(as_column(col), "\u0130\u03a3", "i\u03c3"))


def _upper_char(ch: Column) -> Column:
    """Upper-case one character, keeping it when its upper case would be several characters
    (such as sharp s), as a one-to-one mapping does."""
    up = F.upper(ch)
    return F.when(F.length(up) == 1, up).otherwise(ch)


def _capitalize(token: Column) -> Column:
    return F.concat(_upper_char(F.substring(token, 1, 1)), lower_text(F.substring(token, 2, 1 << 30)))


def title_case(col: str | Column) -> Column:
    """Title-case text: in each maximal run of letters and digits, upper-case the first
    character and lower-case the rest; every other character ends a run and is kept.

    ``ux/ui`` gives ``Ux/Ui``, ``DESIGN`` gives ``Design`` and ``de5ign`` gives ``De5ign``.
    Nothing is trimmed. A single run (the common case) takes a short path without splitting.
    """
    c = as_column(col)
    pieces = F.regexp_extract_all(c, F.lit(WORDS_AND_GAPS), 0)
    fixed = F.transform(pieces, lambda t: F.when(t.rlike(rf"\A{WORD}"), _capitalize(t)).otherwise(t))
    return F.when(c.rlike(rf"\A{WORD}*\z"), _capitalize(c)).otherwise(F.array_join(fixed, ""))


def normalize_customer_name(col: str | Column) -> Column:
    """Rewrite a (lower-cased) customer name as ``customer_`` plus its first run of digits.

    With an underscore, the digits are sought between the first and second underscore; without
    one, between the first and second occurrence of ``customer``. Leading zeros are kept. No
    digits there gives NULL, so ``custmer305`` and ``customer__305`` are lost.
    """
    s = as_column(col)
    field = F.when(F.instr(s, "_") > 0, F.split_part(s, F.lit("_"), F.lit(2))) \
        .otherwise(F.split_part(s, F.lit("customer"), F.lit(2)))
    digits = F.regexp_substr(field, F.lit("[0-9]+"))
    return F.when(s.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat(F.lit("customer_"), digits))
