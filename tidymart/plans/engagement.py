"""The engagement models: staged, cleaned, fact and mart, and the checks of each.

Each model is a lazy DataFrame built from the previous one, so Catalyst sees one plan from the
landing scan to the mart: the cleaning is a single projection fused with the scan, the only
shuffles are the deduplication by key and the join to the project dimension.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart import schemas as S
from tidymart.functions.categories import repair_category
from tidymart.functions.dates import parse_mixed_date
from tidymart.functions.numbers import cast_int, parse_amount, parse_count
from tidymart.functions.text import canonical_uuid, lower_text, normalize_customer_name, title_case, validated_uuid
from tidymart.operators import checks as C
from tidymart.operators.dedupe import dedupe_by_key, first_row_per_key, latest_row_per_key, latest_where_repeated
from tidymart.operators.relational import enrich


def standardize(raw: DataFrame, on_error: str = "raise", keep: Sequence[str] = ()) -> DataFrame:
    """The staging projection without deduplication: canonical UUIDs in project_id,
    engagement_id and project_ref, lower-cased customer_name, title-cased service; the other
    source columns unchanged. ``keep`` names extra columns to carry after the 17."""
    exprs = []
    for c in S.SOURCE_COLUMNS:
        if c in S.UUID_COLUMNS:
            e = canonical_uuid(c, on_error)
        elif c == "customer_name":
            e = lower_text(c)
        elif c == "service":
            e = title_case(c)
        else:
            e = F.col(c)
        exprs.append(e.alias(c))
    return raw.select(*exprs, *keep)


def keyed(raw: DataFrame, on_error: str = "raise", keep: Sequence[str] = ()) -> DataFrame:
    """The part of the staging projection that deduplication needs: canonical project_id and
    engagement_id, and project_ref validated (so a bad value in any row is caught); the other
    source columns raw. ``keep`` names extra columns to carry after the 17."""
    exprs = []
    for c in S.SOURCE_COLUMNS:
        if c in S.KEY:
            e = canonical_uuid(c, on_error)
        elif c == "project_ref":
            e = validated_uuid(c, on_error)
        else:
            e = F.col(c)
        exprs.append(e.alias(c))
    return raw.select(*exprs, *keep)


def finish_staging(df: DataFrame, on_error: str = "raise") -> DataFrame:
    """The rest of the staging projection on ``keyed`` rows: lower-cased customer_name,
    title-cased service and canonical project_ref; other columns pass through."""
    fixes = {"customer_name": lower_text("customer_name"), "service": title_case("service"),
             "project_ref": canonical_uuid("project_ref", on_error)}
    return df.select(*[fixes[c].alias(c) if c in fixes else F.col(c) for c in df.columns])


def stage(raw: DataFrame, on_error: str = "raise") -> DataFrame:
    """Staged engagements: one whole row per (project_id, engagement_id), with canonical UUIDs in
    project_id, engagement_id and project_ref, lower-cased customer_name and title-cased service.

    Keys are canonicalised before deduplicating, so spellings of one UUID meet. Among rows of one
    key the survivor is the one that sorts first on the other source columns as received, which
    makes the result repeatable for any input order. Only the keys are computed before the
    shuffle; the rest of the projection runs on the surviving rows.
    """
    return finish_staging(dedupe_by_key(keyed(raw, on_error), S.KEY), on_error)


def clean(staged: DataFrame, vocabularies: Mapping[str, Sequence[str]] | None = None,
          max_distance: int = 2, on_error: str = "raise", keep: Sequence[str] = ()) -> DataFrame:
    """Type and repair staged rows in one projection, one output row per input row.

    customer_id becomes an int, customer_name ``customer_<digits>``, engagement_date a date,
    employee_count an int, the three money columns decimal(12,2), and the five category columns
    are snapped to their vocabularies. ``on_error="raise"`` fails the job on the first bad value;
    ``"null"`` turns bad values into NULL. ``keep`` names extra columns to carry at the end.
    """
    vocab = S.column_vocabularies(vocabularies)
    return staged.select(
        "project_id", "engagement_id",
        cast_int("customer_id", on_error).alias("customer_id"),
        "comments", "project_ref", "engagement_reference",
        normalize_customer_name("customer_name").alias("customer_name"),
        parse_mixed_date("engagement_date", on_error).alias("engagement_date"),
        parse_count("employee_count", on_error=on_error).alias("employee_count"),
        *[parse_amount(c, on_error=on_error).alias(c) for c in S.MONEY_COLUMNS],
        *[repair_category(c, vocab[c], max_distance).alias(c) for c in S.CATEGORY_COLUMNS],
        *keep,
    )


def row_problem(vocabularies: Mapping[str, Sequence[str]] | None = None) -> Column:
    """Why the models would fail on a source row or its checks would count it: a missing key or
    customer, a value that cannot be read, or a category outside its vocabulary after repair.
    NULL for a good row."""
    vocab = S.column_vocabularies(vocabularies)

    def unknown(c: str) -> Column:
        repaired = repair_category(title_case(c) if c == "service" else F.col(c), vocab[c])
        return F.when(~repaired.isin(vocab[c]), F.concat(F.lit(f"unknown {c}: "), F.col(c)))

    return F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in (*S.KEY, "customer_id")],
        *[canonical_uuid(c, "report") for c in S.UUID_COLUMNS],
        cast_int("customer_id", "report"), parse_mixed_date("engagement_date", "report"),
        parse_count("employee_count", on_error="report"), *[parse_amount(c, on_error="report") for c in S.MONEY_COLUMNS],
        *[unknown(c) for c in S.CATEGORY_COLUMNS])


def project_mart(facts: DataFrame, projects: DataFrame) -> DataFrame:
    """The wide mart: every fact left-joined to the project dimension on project_id, with the
    dimension's id, customer_id, service and sub_service renamed, in mart column order."""
    return enrich(facts, projects, "project_id", S.DIM_RENAMES, S.MART_COLUMNS)


def latest_facts(raw: DataFrame, vocabularies: Mapping[str, Sequence[str]] | None = None,
                 on_error: str = "raise", keep: Sequence[str] = (), few_repeats: bool = False) -> DataFrame:
    """Facts from the most recently synced row of each key, cleaned as the models are, with
    ``_synced_at`` and the ``keep`` columns at the end. The key is canonicalised before
    choosing, so the choice is made among every spelling of one engagement. Ties on the stamp go
    to the row that sorts first on the source columns as received, then on the ``keep`` columns.
    ``few_repeats`` spares most rows the shuffle, for tables that are stored as a whole."""
    extra = [S.SYNC_STAMP, *keep]
    latest = (latest_where_repeated if few_repeats else latest_row_per_key)(keyed(raw, on_error, keep=extra), S.KEY, S.SYNC_STAMP, [*S.SOURCE_COLUMNS, *keep])
    return clean(finish_staging(latest, on_error), vocabularies, on_error=on_error, keep=extra)


def first_arrivals(raw: DataFrame, on_error: str = "raise") -> DataFrame:
    """Staged rows keeping the first-synced copy of each key, with ``_synced_at``."""
    first = first_row_per_key(keyed(raw, on_error, keep=[S.SYNC_STAMP]), S.KEY, S.SYNC_STAMP, S.SOURCE_COLUMNS)
    return finish_staging(first, on_error)


# --- Checks of each model -------------------------------------------------------------------

CUSTOMER_ID_WARN_ABOVE = 1000
CUSTOMER_ID_ERROR_ABOVE = 5000


def staging_checks() -> list[C.Check]:
    return [
        C.has_columns(S.KEY),
        C.unique_key(S.KEY),
        C.not_null("project_id"),
        C.not_null("engagement_id"),
        C.not_null("customer_id", warn_above=CUSTOMER_ID_WARN_ABOVE, error_above=CUSTOMER_ID_ERROR_ABOVE),
    ]


def typed_checks(vocabularies: Mapping[str, Sequence[str]] | None = None) -> list[C.Check]:
    """The nine checks shared by the cleaned, fact and mart models."""
    vocab = S.column_vocabularies(vocabularies)
    return [
        C.has_columns(S.KEY),
        C.unique_key(S.KEY),
        C.not_null("project_id"),
        C.not_null("engagement_id"),
        *[C.in_set(c, vocab[c]) for c in ("service", "service_type", "sub_service",
                                          "detailed_sub_service", "engagement_type")],
    ]
