"""Stored tables that are changed by key.

A keyed table is partitioned by a hash of its key (the column ``key_part``). A merge finds the keys that
differ, and rewrites only the partitions that hold one of them, by Spark's dynamic partition overwrite: the
new partitions are written completely before they take the place of the old ones. Merging the same rows
again changes nothing, so a merge that was stopped is finished by running it again.

The keys that changed are sent to the tasks that read the table (``operators.key_lists``), so its rows are not
shuffled when a part of them changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.operators.key_lists import KEY_HASHES, list_keys, rows_listed, with_hashes
from tidymart.sources import publish as P

PART = "key_part"
PARTS = 16  # of a new table; size it so that a partition holds a few hundred MB


def key_part(keys: Sequence[str], parts: int) -> Column:
    """The partition of a key. Types are left out of the hash, so an int and a bigint key agree."""
    return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in keys]), F.lit(parts)).cast("int")


def same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equal keys, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def store_by_key(spark: SparkSession, df: DataFrame, schema: str, name: str, keys: Sequence[str], parts: int = PARTS,
                 gather: bool = True) -> str:
    """Store ``df`` as the keyed table ``schema.name``, replacing any earlier version by a swap.

    Rows are gathered by partition first. Without ``gather`` each task writes to all partitions, which spares
    a large table one shuffle of all its rows and gives it more files."""
    rows = df.withColumn(PART, key_part(keys, parts))
    side = P.write_side_table(spark, rows.hint("rebalance", PART) if gather else rows, schema, name, [PART])
    target = P.swap_in(spark, side)
    spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('{PART}s' = '{parts}')")
    return target


def read_by_key(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """The rows of a keyed table, without its partition column."""
    spark.catalog.refreshTable(P.quote(schema, name))  # another session, such as a stream's, may have merged since
    return spark.table(P.quote(schema, name)).drop(PART)


def _parts(spark: SparkSession, target: str) -> int | None:
    """How many partitions a keyed table's keys are dealt over; None for any other table."""
    found = [r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {target}").collect() if r["key"] == f"{PART}s"]
    return int(found[0]) if found else None


@contextmanager
def _only_written_partitions(spark: SparkSession) -> Iterator[None]:
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def merge_by_key(spark: SparkSession, source: DataFrame, schema: str, name: str, keys: Sequence[str],
                 delete_missing: bool = True) -> list[int]:
    """Merge ``source`` (one row per key) into ``schema.name`` and return the partitions rewritten.

    Keys in both take the source row, new keys are inserted, and with ``delete_missing`` keys absent
    from the source are deleted. Columns the source adds are added to the table (NULL for rows the source
    does not touch); a missing table is created. A table that is not keyed yet is stored anew once.
    """
    target = P.quote(schema, name)
    if not P.table_exists(spark, schema, name):
        store_by_key(spark, source, schema, name, keys)
        return list(range(PARTS))
    if _parts(spark, target) is None:
        store_by_key(spark, spark.table(target), schema, name, keys)
    parts = _parts(spark, target)
    stored = read_by_key(spark, schema, name)
    added = [f for f in source.schema.fields if f.name not in stored.columns]
    if added:
        spark.sql(f"ALTER TABLE {target} ADD COLUMNS ({', '.join(f'{P.quote(f.name)} {f.dataType.simpleString()}' for f in added)})")
        spark.catalog.refreshTable(target)
    held = spark.table(target)
    columns = [c for c in held.columns if c != PART]
    new = source.select(*[(F.col(c) if c in source.columns else F.lit(None)).cast(held.schema[c].dataType).alias(c) for c in columns],
                        key_part(keys, parts).alias(PART))

    # Partitions with a key that is new, gone or changed. There are few partitions, whatever the number of rows.
    if delete_missing:
        touched = _differing(new, held)
        if touched:
            _rewrite(spark, new.where(F.col(PART).isin(touched)), target, touched)
        return touched
    changes = list_keys(_changes(new, held, keys), "changes")
    replaced = {r[PART]: r["replaces"] for r in changes.groupBy(PART).agg(F.bool_or("replaces").alias("replaces")).collect()}
    rewritten, added_to = ([part for part, replaces in sorted(replaced.items()) if replaces == wanted] for wanted in (True, False))
    rows = rows_listed(new, keys, changes).select(*held.columns)
    if rewritten:
        _write_partitions(spark, _in_place_of(rows, held, keys, rewritten, changes), target)
    if added_to:  # nothing there gives way, so its files stay
        _write_partitions(spark, rows.where(F.col(PART).isin(added_to)), target, overwrite=False)
    return sorted(replaced)


def _fingerprint(columns: Sequence[str]) -> Column:
    return F.xxhash64(*[c for name in columns for c in (F.col(name).isNull(), F.col(name))])


def _changes(new: DataFrame, held: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The partition and hashes of each key of ``new`` that is not held, or held with other values, which it ``replaces``.

    Only hashes are shuffled."""
    prints = lambda rows, is_new: with_hashes(rows, keys).select(PART, *KEY_HASHES, _fingerprint(new.columns).alias("row"), F.lit(is_new).alias("is_new"))
    by_key = prints(new, True).unionByName(prints(held, False)).groupBy(PART, *KEY_HASHES).agg(
        F.bool_or("is_new").alias("is_new"), (~F.bool_and("is_new")).alias("replaces"), (F.min("row") != F.max("row")).alias("differs"))
    return by_key.where("is_new AND (NOT replaces OR differs)").select(PART, *KEY_HASHES, "replaces")


def _in_place_of(rows: DataFrame, held: DataFrame, keys: Sequence[str], touched: Sequence[int], affected: DataFrame) -> DataFrame:
    """The ``touched`` partitions with ``rows`` in the place of all held rows that have their keys or ``affected`` ones.

    ``affected`` has the keys, or their hashes as a list of ``list_keys``. Held rows stay in the tasks that read them."""
    if KEY_HASHES[0] not in affected.columns:
        affected = list_keys(with_hashes(affected.select(*keys).unionByName(rows.select(*keys)), keys).select(*KEY_HASHES).distinct(), "affected")
    kept = rows_listed(held.where(F.col(PART).isin(list(touched))), keys, affected, "left_anti")
    return kept.unionByName(rows.where(F.col(PART).isin(list(touched))))


def _differing(new: DataFrame, held: DataFrame) -> list[int]:
    """The partitions whose rows are not the same on both sides."""
    both = _checksums(held, "held").join(_checksums(new, "new"), PART, "full")
    return sorted(r[PART] for r in both.where(~F.col("held").eqNullSafe(F.col("new"))).select(PART).collect())


def _checksums(rows: DataFrame, label: str) -> DataFrame:
    """``key_part``, and a checksum of its rows that does not depend on their order and in which repeated rows count."""
    columns = [c for c in rows.columns if c != PART]
    content = [c for name in sorted(columns) for c in (F.col(name).isNull(), F.col(name))]
    return rows.groupBy(PART).agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*content).cast("decimal(38,0)")).alias("total"),
        F.bit_xor(F.xxhash64(F.lit(1), *content)).alias("mixed")).alias(label))


def copy_differences(spark: SparkSession, source: DataFrame, schema: str, name: str, keys: Sequence[str]) -> list[int]:
    """Make the keyed table equal to ``source`` as a multiset, copying only partitions that differ; returns these.

    Keys may repeat. Both sides are read once to add up checksums, which shuffles a row for each partition
    and task, and only the rows of differing partitions are copied. A table that is missing, not keyed or of
    other columns is stored anew.
    """
    target = P.quote(schema, name)
    parts = _parts(spark, target) if P.table_exists(spark, schema, name) else None
    if parts is None or read_by_key(spark, schema, name).dtypes != source.dtypes:
        store_by_key(spark, source, schema, name, keys, parts or PARTS)
        return list(range(parts or PARTS))
    new = source.withColumn(PART, key_part(keys, parts))
    touched = _differing(new, spark.table(target))
    if touched:
        _rewrite(spark, new.where(F.col(PART).isin(touched)), target, touched)
    return touched


def replace_keys(spark: SparkSession, rows: DataFrame, affected: DataFrame, schema: str, name: str, keys: Sequence[str]) -> list[int]:
    """Put ``rows`` in the place of all rows that the keyed table has for the ``affected`` keys; return the partitions rewritten.

    Unlike a merge, a key may have any number of rows, also none. ``affected`` is a list of ``list_keys`` with
    the keys of all ``rows``.
    """
    target = P.quote(schema, name)
    held, rows = spark.table(target), rows.withColumn(PART, key_part(keys, _parts(spark, target)))
    leaving = rows_listed(held, keys, affected)
    touched = sorted(r[PART] for r in leaving.select(PART).unionByName(rows.select(PART)).distinct().collect())
    if touched:
        merged = _in_place_of(rows.select(*held.columns), held, keys, touched, affected)
        left = {r[PART] for r in merged.select(PART).distinct().collect()}
        _write_partitions(spark, merged, target)
        _drop_partitions(spark, target, set(touched) - left)
    return touched


def _rewrite(spark: SparkSession, rows: DataFrame, target: str, touched: Sequence[int]) -> None:
    """Make ``rows`` the contents of the ``touched`` partitions."""
    left = {r[PART] for r in rows.select(PART).distinct().collect()}
    _write_partitions(spark, rows.hint("rebalance", PART), target)
    _drop_partitions(spark, target, set(touched) - left)


def _write_partitions(spark: SparkSession, rows: DataFrame, target: str, overwrite: bool = True) -> None:
    with _only_written_partitions(spark):
        rows.select(*spark.table(target).columns).write.insertInto(target, overwrite=overwrite)
    spark.catalog.refreshTable(target)


def _drop_partitions(spark: SparkSession, target: str, parts: Iterable[int]) -> None:
    for part in sorted(parts):
        spark.sql(f"ALTER TABLE {target} DROP IF EXISTS PARTITION ({PART} = {part})")
    spark.catalog.refreshTable(target)
