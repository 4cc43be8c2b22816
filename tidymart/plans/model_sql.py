"""The staged and cleaned models as SQL text, the form in which the catalog stores views.

The column rules are those of ``plans.engagement`` with bad values failing the query; patterns,
number words, date shapes and vocabularies are taken from the same definitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from tidymart import schemas as S
from tidymart.functions import dates, numbers, text


def literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _or_fail(value: str, column: str, message: str) -> str:
    """``value``, or an error where it is NULL though ``column`` is set."""
    return f"coalesce({value}, if({column} IS NULL, NULL, raise_error({literal(message)} || {column})))"


def _uuid(c: str, accepted: str) -> str:
    return (f"CASE WHEN {c} RLIKE {literal(text.CANONICAL_UUID_PATTERN)} THEN {c} "
            f"WHEN {c} RLIKE {literal(text.UUID_PATTERN)} THEN {accepted} "
            f"WHEN {c} IS NOT NULL THEN raise_error('invalid UUID: ' || {c}) END")


def canonical_uuid(c: str) -> str:
    digits = f"lower(regexp_replace({c}, {literal(text.UUID_MARKS)}, ''))"
    return _uuid(c, f"regexp_replace({digits}, {literal(text.UUID_GROUPS)}, '$1-$2-$3-$4-$5')")


def lower_text(c: str) -> str:
    return f"lower(translate({c}, 'İΣ', 'iσ'))"


def title_case(c: str) -> str:
    def capitalized(t: str) -> str:
        first = f"left({t}, 1)"
        return f"if(length(upper({first})) = 1, upper({first}), {first}) || {lower_text(f'substring({t}, 2)')}"

    whole_word = literal(rf"\A{text.WORD}*\z")
    pieces = f"regexp_extract_all({c}, {literal(text.WORDS_AND_GAPS)}, 0)"
    word = literal(rf"\A{text.WORD}")
    return (f"CASE WHEN {c} RLIKE {whole_word} THEN {capitalized(c)} "
            f"ELSE array_join(transform({pieces}, t -> if(t RLIKE {word}, {capitalized('t')}, t)), '') END")


def customer_name(c: str) -> str:
    field = f"if(instr({c}, '_') > 0, split_part({c}, '_', 2), split_part({c}, 'customer', 2))"
    return f"'customer_' || regexp_substr({field}, '[0-9]+')"


def integer(c: str) -> str:
    return _or_fail(f"try_cast(regexp_extract({c}, {literal(numbers.INTEGER_TEXT)}, 1) AS INT)", c, "not a 32-bit integer: ")


def count(c: str) -> str:
    words = " ".join(f"WHEN {c} = {literal(word)} THEN {number}" for word, number in numbers.COUNT_WORDS.items())
    return rf"CASE WHEN {c} RLIKE '\\A[0-9]+\\z' THEN {_or_fail(f'try_cast({c} AS INT)', c, 'count out of int range: ')} {words} END"


def amount(c: str) -> str:
    stripped = (f"CASE WHEN contains({c}, '$') THEN substring({c}, 2) "
                f"WHEN contains({c}, 'USD') THEN trim(substring_index({c}, 'USD', 1)) "
                f"WHEN contains({c}, 'k') THEN substring_index({c}, 'k', 1) || '000' ELSE {c} END")
    return _or_fail(f"try_cast({stripped} AS DECIMAL(12,2))", c, "not an amount: ")


def date(c: str) -> str:
    full_year = f"left({c}, 6) || if(substring({c}, 7, 2) < '{dates.CENTURY_PIVOT}', '20', '19') || substring({c}, 7, 2)"
    shapes = [(shape, c, pattern) for _, shape, pattern in dates.DATE_SHAPES] + [(dates.SHORT_YEAR_SHAPE[1], full_year, "MM/dd/yyyy")]
    known = " ".join(f"WHEN {c} RLIKE {literal(shape)} THEN {_or_fail(f'try_to_date({value}, {literal(pattern)})', c, 'impossible date: ')}"
                     for shape, value, pattern in shapes)
    return f"CASE {known} END"


def category(c: str, categories: Sequence[str]) -> str:
    near = " ".join(f"WHEN levenshtein({c}, {literal(name)}, 1) >= 0 THEN {literal(name)}" for name in categories)
    return f"CASE {near} ELSE {c} END" if near else c


def staged(landing: str, latest_by: Sequence[str] = ()) -> str:
    """The staged model over the relation ``landing``, a table name or other FROM item.

    Of the rows of one key, the one with the greatest ``latest_by`` columns survives, then the one
    that sorts first on the source columns as received.
    """
    received = {c: canonical_uuid(c) for c in S.KEY} | {"project_ref": _uuid("project_ref", "project_ref")}
    finished = {"customer_name": lower_text("customer_name"), "service": title_case("service"),
                "project_ref": canonical_uuid("project_ref")}
    select = lambda rules: ", ".join(f"{rules[c]} AS {c}" if c in rules else c for c in S.SOURCE_COLUMNS)
    order = ", ".join([f"{c} DESC NULLS LAST" for c in latest_by]
                      + [f"{c} ASC NULLS LAST" for c in S.SOURCE_COLUMNS if c not in S.KEY])
    keyed = f"SELECT {', '.join([select(received), *latest_by])} FROM {landing}"
    ranked = f"SELECT *, row_number() OVER (PARTITION BY {', '.join(S.KEY)} ORDER BY {order}) AS rank_in_key FROM ({keyed})"
    return f"SELECT {select(finished)} FROM ({ranked}) WHERE rank_in_key = 1"


def cleaned(staged_relation: str, vocabularies: Mapping[str, Sequence[str]] | None = None) -> str:
    """The cleaned model over the staged relation."""
    rules = {"customer_id": integer("customer_id"), "customer_name": customer_name("customer_name"),
             "engagement_date": date("engagement_date"), "employee_count": count("employee_count")}
    rules |= {c: amount(c) for c in S.MONEY_COLUMNS}
    rules |= {c: category(c, names) for c, names in S.column_vocabularies(vocabularies).items()}
    columns = ["project_id", "engagement_id", "customer_id", "comments", "project_ref", "engagement_reference", "customer_name",
               "engagement_date", "employee_count", *S.MONEY_COLUMNS, *S.CATEGORY_COLUMNS]
    return f"SELECT {', '.join(f'{rules[c]} AS {c}' if c in rules else c for c in columns)} FROM {staged_relation}"
