"""Landing syncs: copy a source table into the landing table by full refresh or by cursor.

A full refresh writes the complete source as a new version and swaps it in, so readers see the
old table until the new one is complete, a stopped run leaves only an unpublished side table,
and repeating the refresh gives the same table. Schema drift (columns added or removed at the
source) is either carried into the target or held back to the target's columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidymart.sources import publish as P


@dataclass(frozen=True)
class Drift:
    """Columns the source has that the target lacks, and the reverse (names in lower case)."""
    added: tuple[str, ...]
    dropped: tuple[str, ...]


def schema_drift(target: T.StructType, source: T.StructType) -> Drift:
    old = [f.name.lower() for f in target.fields]
    new = [f.name.lower() for f in source.fields]
    return Drift(tuple(c for c in new if c not in old), tuple(c for c in old if c not in new))


def _conform(source: DataFrame, target: T.StructType) -> DataFrame:
    """The source with exactly the target's columns, in target order; missing ones are NULL."""
    present = {c.lower(): c for c in source.columns}
    return source.select(*[
        (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in target.fields])


def full_refresh(spark: SparkSession, source: DataFrame, schema: str, name: str,
                 propagate_drift: bool = False) -> Drift:
    """Replace ``schema.name`` with the current source contents, exactly, as a multiset.

    With ``propagate_drift`` the target takes the source's columns in source order; otherwise it
    keeps its own columns (new source columns are not carried, removed ones become NULL).
    Returns the drift found between the target's and the source's columns.
    """
    if P.table_exists(spark, schema, name):
        current = spark.table(P.quote(schema, name)).schema
        drift = schema_drift(current, source.schema)
        data = source if propagate_drift else _conform(source, current)
    else:
        drift = Drift((), ())
        data = source
    P.swap_in(spark, P.write_side_table(spark, data, schema, name))
    return drift


CURSOR_SUFFIX = "__cursor"
CURSOR_STATE = "cursor timestamp, bound timestamp, held bigint"


def _sync_state(spark: SparkSession, schema: str, name: str) -> tuple[datetime | None, datetime | None, int | None]:
    """The saved cursor and, if the last sync was stopped, its upper bound and the rows that the target held in its range."""
    if not P.table_exists(spark, schema, name + CURSOR_SUFFIX):
        return None, None, None
    state = spark.table(P.quote(schema, name + CURSOR_SUFFIX)).first()
    return state["cursor"], state["bound"], state["held"]


def stored_cursor(spark: SparkSession, schema: str, name: str) -> datetime | None:
    """The cursor saved by the last incremental sync of ``schema.name``, if any."""
    return _sync_state(spark, schema, name)[0]


def incremental_append(spark: SparkSession, source: DataFrame, schema: str, name: str,
                       cursor_column: str, default_cursor: datetime) -> tuple[DataFrame, datetime]:
    """Append every source row later than the saved cursor to ``schema.name``, whatever the target holds.

    The upper bound is fixed first, so rows that reach a live source while the sync runs wait for
    the next one: it copies ``cursor < cursor_column <= bound``, then saves the bound as the new
    cursor. Before it copies, it notes the bound and how many rows of that range the target has. A sync
    that finds such a note first finishes the stopped one: it copies its rows only if the target still has
    as many as before. Returns the appended rows and the new cursor (the old one when nothing is new)."""
    cursor, bound, held = _sync_state(spark, schema, name)
    start = cursor or default_cursor
    stamp, target = F.col(cursor_column), P.quote(schema, name)

    def save(*state: object) -> None:
        P.swap_in(spark, P.write_side_table(spark, spark.createDataFrame([state], CURSOR_STATE), schema, name + CURSOR_SUFFIX))

    def in_range(rows: DataFrame) -> DataFrame:
        return rows.where((stamp > F.lit(start)) & (stamp <= F.lit(bound)))

    stopped = bound is not None
    first = start
    if not stopped:
        bound = source.where(stamp > F.lit(start)).agg(F.max(cursor_column)).first()[0] or start
    exists = P.table_exists(spark, schema, name)
    now = in_range(spark.table(target)).count() if exists else 0
    if not stopped:
        held = now
        save(start, bound, held)
    if now == held:
        if exists:
            in_range(source).write.insertInto(target)
        else:
            P.swap_in(spark, P.write_side_table(spark, in_range(source), schema, name))
    rows = in_range(source)
    save(bound, None, None)
    if stopped:  # what has reached the source since
        _, bound = incremental_append(spark, source, schema, name, cursor_column, default_cursor)
        start = first
        rows = in_range(source)
    return rows, bound
