"""The cleaning rules written as DuckDB SQL, to state the expected results of jobs in a second
engine. The job modules compose these fragments into one reference query per job (constants
named ``<JOB>_SQL``); tests run them in DuckDB over the same Parquet tables, registered as views
under their table names, and compare with the Spark jobs.
"""

from __future__ import annotations

from tidymart import schemas as S

_HEX32 = "[0-9A-Fa-f]{32}"
_HEXH = "[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"
_UUID = rf"\{{({_HEX32}|{_HEXH})\}}|{_HEX32}|{_HEXH}"


def _fail(strict: bool, message: str, x: str) -> str:
    return f"error('{message}: ' || {x})" if strict else "NULL"


def uuid(x: str, strict: bool = True) -> str:
    digits = f"lower(regexp_replace({x}, '[{{}}-]', '', 'g'))"
    canonical = rf"regexp_replace({digits}, '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})$', '\1-\2-\3-\4-\5')"
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN regexp_full_match({x}, '{_UUID}') THEN {canonical} "
            f"ELSE {_fail(strict, 'invalid UUID', x)} END)")


def title(x: str) -> str:
    word = r"[\p{L}\p{Nd}]"
    pieces = rf"regexp_extract_all({x}, '{word}+|[^\p{{L}}\p{{Nd}}]+')"
    fix = rf"lambda t: CASE WHEN regexp_matches(t, '^{word}') THEN upper(t[1]) || lower(t[2:]) ELSE t END"
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform({pieces}, {fix}), '') END)"


def customer_name(lowered: str) -> str:
    field = f"(CASE WHEN contains({lowered}, '_') THEN split_part({lowered}, '_', 2) ELSE split_part({lowered}, 'customer', 2) END)"
    return f"(CASE WHEN {lowered} IS NULL THEN NULL ELSE 'customer_' || nullif(regexp_extract({field}, '[0-9]+'), '') END)"


_DATE_SHAPES = [
    (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"), (r"[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
    (r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", "%d.%m.%Y"), (r"[0-9]{4}\.[0-9]{2}\.[0-9]{2}", "%Y.%m.%d"),
]
_SHORT = r"[0-9]{2}/[0-9]{2}/[0-9]{2}"


def date(x: str, strict: bool = True) -> str:
    parse = "strptime" if strict else "try_strptime"
    whens = " ".join(f"WHEN regexp_full_match({x}, '{shape}') THEN {parse}({x}, '{fmt}')::DATE"
                     for shape, fmt in _DATE_SHAPES)
    full = f"substr({x}, 1, 6) || CASE WHEN substr({x}, 7, 2) < '70' THEN '20' ELSE '19' END || substr({x}, 7, 2)"
    return f"(CASE {whens} WHEN regexp_full_match({x}, '{_SHORT}') THEN {parse}({full}, '%m/%d/%Y')::DATE END)"


def date_known(x: str) -> str:
    shapes = [s for s, _ in _DATE_SHAPES] + [_SHORT]
    return "(" + " OR ".join(f"regexp_full_match({x}, '{s}')" for s in shapes) + ")"


def count(x: str, strict: bool = True) -> str:
    cast = "CAST" if strict else "TRY_CAST"
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN {cast}({x} AS INTEGER) "
            f"WHEN {x} = 'fifty' THEN 50 WHEN {x} = 'hundred' THEN 100 END)")


def money(x: str, strict: bool = True) -> str:
    cast = "CAST" if strict else "TRY_CAST"
    stripped = (f"(CASE WHEN contains({x}, '$') THEN substr({x}, 2) "
                f"WHEN contains({x}, 'USD') THEN trim(split_part({x}, 'USD', 1)) "
                f"WHEN contains({x}, 'k') THEN split_part({x}, 'k', 1) || '000' ELSE {x} END)")
    return f"{cast}({stripped} AS DECIMAL(12,2))"


def integer(x: str, strict: bool = True) -> str:
    digits = rf"regexp_extract({x}, '^\s*([+-]?[0-9]+)\s*$', 1)"
    if strict:
        return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN TRY_CAST({digits} AS INTEGER) IS NULL "
                f"THEN {_fail(True, 'not a 32-bit integer', x)} ELSE CAST({digits} AS INTEGER) END)")
    return f"TRY_CAST({digits} AS INTEGER)"


def repair(x: str, categories: list[str], bound: int = 2) -> str:
    if bound < 1:
        return x
    whens = " ".join(f"WHEN levenshtein({x}, '{c}') < {bound} THEN '{c}'" for c in categories)
    return f"(CASE {whens} ELSE {x} END)"


def repair_from_table(x: str, vocabulary: str, bound: str = "2") -> str:
    """Repair against the category_vocabulary view, first close category in position order."""
    return (f"coalesce((SELECT v.category FROM category_vocabulary v WHERE v.vocabulary = '{vocabulary}' "
            f"AND levenshtein({x}, v.category) < {bound} ORDER BY v.position LIMIT 1), {x})")


def in_vocabulary(x: str, vocabulary: str) -> str:
    return f"({x} IN (SELECT category FROM category_vocabulary WHERE vocabulary = '{vocabulary}'))"


def cols(names: list[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in names)


def standardized(source: str = "engagement_metrics", strict: bool = True, extra: tuple[str, ...] = ()) -> str:
    """SELECT of the staging projection (no deduplication)."""
    exprs = []
    for c in S.SOURCE_COLUMNS:
        if c in S.UUID_COLUMNS:
            exprs.append(f"{uuid(c, strict)} AS {c}")
        elif c == "customer_name":
            exprs.append("lower(customer_name) AS customer_name")
        elif c == "service":
            exprs.append(f"{title('service')} AS service")
        else:
            exprs.append(c)
    return f"SELECT {', '.join(exprs + list(extra))} FROM {source}"


def _order(columns: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in columns)


def first_per_key(relation: str, columns: list[str], lead: str | None = None) -> str:
    """One row per (project_id, engagement_id) of ``relation``: the first by ``lead`` (an ORDER
    BY term) and then ``columns`` ascending with NULL last."""
    order = ((lead + ", ") if lead else "") + _order(columns)
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY project_id, engagement_id "
            f"ORDER BY {order}) AS rn FROM {relation}) WHERE rn = 1")


NON_KEY = [c for c in S.SOURCE_COLUMNS if c not in S.KEY]


def keyed(source: str = "engagement_metrics", strict: bool = True, extra: tuple[str, ...] = ()) -> str:
    """SELECT of canonical keys, validated project_ref and the other source columns raw."""
    ref = (f"(CASE WHEN project_ref IS NULL OR regexp_full_match(project_ref, '{_UUID}') THEN project_ref "
           f"ELSE {_fail(strict, 'invalid UUID', 'project_ref')} END)")
    exprs = [f"{uuid(c, strict)} AS {c}" if c in S.KEY else (f"{ref} AS {c}" if c == "project_ref" else c)
             for c in S.SOURCE_COLUMNS]
    return f"SELECT {', '.join(exprs + list(extra))} FROM {source}"


def finish(relation: str, strict: bool = True, extra: tuple[str, ...] = ()) -> str:
    """SELECT of the rest of the staging projection over ``keyed`` rows."""
    fixes = {"customer_name": "lower(customer_name)", "service": title("service"),
             "project_ref": uuid("project_ref", strict)}
    exprs = [f"{fixes[c]} AS {c}" if c in fixes else c for c in S.SOURCE_COLUMNS]
    return f"SELECT {', '.join(exprs + list(extra))} FROM {relation}"


def staged(source: str = "engagement_metrics", strict: bool = True) -> str:
    return finish(f"({first_per_key(f'({keyed(source, strict)})', NON_KEY)})", strict)


def cleaned_select(relation: str, strict: bool = True, extra: tuple[str, ...] = ()) -> str:
    vocab = S.column_vocabularies()
    parts = [
        "project_id", "engagement_id", f"{integer('customer_id', strict)} AS customer_id", "comments",
        "project_ref", "engagement_reference", f"{customer_name('customer_name')} AS customer_name",
        f"{date('engagement_date', strict)} AS engagement_date",
        f"{count('employee_count', strict)} AS employee_count",
        *[f"{money(c, strict)} AS {c}" for c in S.MONEY_COLUMNS],
        *[f"{repair(c, vocab[c])} AS {c}" for c in S.CATEGORY_COLUMNS],
        *extra,
    ]
    return f"SELECT {', '.join(parts)} FROM {relation}"


def cleaned(source: str = "engagement_metrics") -> str:
    return cleaned_select(f"({staged(source)})")


def latest_facts(source: str = "engagement_metrics", extra: tuple[str, ...] = ()) -> str:
    """Cleaned facts from the most recently synced row of each key, with _synced_at."""
    carried = ("_synced_at",) + extra
    latest = first_per_key(f"({keyed(source, True, carried)})", NON_KEY + list(extra), "_synced_at DESC NULLS LAST")
    return cleaned_select(f"({finish(f'({latest})', True, carried)})", True, carried)


_RENAMES = {"id": "dim_project_id", "customer_id": "dim_customer_id", "service": "dim_service",
            "sub_service": "dim_sub_service"}


def mart(facts: str) -> str:
    fact_cols = set(S.CLEANED_COLUMNS)
    select = []
    for c in S.MART_COLUMNS:
        if c in fact_cols:
            select.append(f"f.{c}")
        else:
            source = {v: k for k, v in _RENAMES.items()}.get(c, c)
            select.append(f"d.{source} AS {c}")
    return f"SELECT {', '.join(select)} FROM ({facts}) f LEFT JOIN dim_project d ON f.project_id = d.project_id"


def check_rows(relation: str, model_checks: list[tuple[str, str, int | None, int]]) -> str:
    """UNION ALL of (check_name, failures, status) for (name, failure count SQL, warn, error)."""
    parts = []
    for name, failures, warn, error in model_checks:
        status = f"CASE WHEN n > {error} THEN 'error'"
        if warn is not None:
            status += f" WHEN n > {warn} THEN 'warn'"
        status += " ELSE 'pass' END"
        parts.append(f"SELECT '{name}' AS check_name, CAST(n AS BIGINT) AS failures, {status} AS status "
                     f"FROM (SELECT ({failures}) AS n)")
    return " UNION ALL ".join(parts)


def _unique(relation: str) -> str:
    return (f"SELECT count(*) FROM (SELECT project_id, engagement_id FROM {relation} "
            f"WHERE project_id IS NOT NULL OR engagement_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)")


def staging_checks(relation: str) -> list[tuple[str, str, int | None, int]]:
    return [("has_columns", "0", None, 0), ("unique_key", _unique(relation), None, 0),
            ("not_null:project_id", f"SELECT count(*) FROM {relation} WHERE project_id IS NULL", None, 0),
            ("not_null:engagement_id", f"SELECT count(*) FROM {relation} WHERE engagement_id IS NULL", None, 0),
            ("not_null:customer_id", f"SELECT count(*) FROM {relation} WHERE customer_id IS NULL", 1000, 5000)]


def typed_checks(relation: str) -> list[tuple[str, str, int | None, int]]:
    vocab = S.column_vocabularies()
    out = staging_checks(relation)[:4]
    for c in ("service", "service_type", "sub_service", "detailed_sub_service", "engagement_type"):
        values = ", ".join(f"'{v}'" for v in vocab[c])
        out.append((f"in_set:{c}", f"SELECT count(*) FROM {relation} WHERE {c} IS NOT NULL AND {c} NOT IN ({values})",
                    None, 0))
    return out


def landing_columns() -> str:
    return cols(S.SOURCE_COLUMNS + [S.SYNC_STAMP])


# --- CSV extract lines -------------------------------------------------------------------------

_FIELD_AT_START = r'^("(?:[^"]|"")*"|[^,"]*)'


def csv_lines(table: str = "engagement_csv") -> str:
    """Data lines of the extracts split into fields by a recursive tokenizer: (file_name,
    line_number, line, reason, vals), vals holding the unquoted fields (NULL for unquoted empty)."""
    tokens = (
        f"tok AS (SELECT file_name, line_number, line, line AS rest, []::VARCHAR[] AS fields, 0 AS state "
        f"FROM {table} WHERE line_number > 1 UNION ALL "
        "SELECT file_name, line_number, line, substr(rest, length(f) + 2), list_append(fields, f), "
        "CASE WHEN substr(rest, length(f) + 1, 1) = ',' THEN 0 WHEN length(rest) = length(f) THEN 1 ELSE 2 END "
        f"FROM (SELECT *, regexp_extract(rest, '{_FIELD_AT_START}', 1) AS f FROM tok WHERE state = 0))")
    unquote = ("lambda f: CASE WHEN starts_with(f, '\"') THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') "
               "WHEN f = '' THEN NULL ELSE f END")
    parsed = (
        "SELECT file_name, line_number, line, CASE WHEN state = 2 THEN 'bad_quoting' "
        "WHEN len(fields) < 17 THEN 'too_few_fields' WHEN len(fields) > 17 THEN 'too_many_fields' END AS reason, "
        f"list_transform(fields, {unquote}) AS vals FROM tok WHERE state <> 0")
    return tokens, parsed


def csv_rows(table: str = "engagement_csv") -> str:
    """WITH RECURSIVE prefix defining ``parsed`` (all data lines) and ``ok_rows`` (good lines as
    file_name, line_number and the 17 source columns)."""
    tokens, parsed = csv_lines(table)
    fields = ", ".join(f"vals[{i + 1}] AS {c}" for i, c in enumerate(S.SOURCE_COLUMNS))
    return (f"WITH RECURSIVE {tokens}, parsed AS ({parsed}), "
            f"ok_rows AS (SELECT file_name, line_number, {fields} FROM parsed WHERE reason IS NULL) ")


def amount_thousands(x: str) -> str:
    t = f"trim({x})"
    number = r"-?[0-9]+(\.[0-9]+)?"
    valid = rf"regexp_full_match({t}, '\$?{number}|{number} *USD|{number}k')"
    value = f"TRY_CAST(regexp_extract({t}, '{number}', 0) AS DECIMAL(28,16))"
    scale = f"CASE WHEN ends_with({t}, 'k') THEN 1000 ELSE 1 END"
    return f"(CASE WHEN {valid} THEN TRY_CAST({value} * {scale} AS DECIMAL(12,2)) END)"
