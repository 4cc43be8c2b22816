"""Pick rows by a list of keys without shuffling the rows.

Keys are listed by two hashes of 64 bits. Such a list is small beside whole rows, so it is sent to the tasks
that read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.operators.materialize import materialize

KEY_HASHES = ["__key_a", "__key_b"]
MOST_SENT = 3_000_000  # keys, about 60 bytes each in every executor; with more, rows are shuffled to the list


def with_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the two hashes of their key. NULL equals NULL, and an int key a bigint one."""
    texts = [c for k in keys for c in (F.col(k).isNull(), F.col(k).cast("string"))]
    return rows.withColumns({name: F.xxhash64(F.lit(name), *texts) for name in KEY_HASHES})


def list_keys(hashed: DataFrame, label: str) -> DataFrame:
    """Store ``hashed`` (key hashes, each pair once, and what belongs to them) as a list for ``rows_listed``."""
    listed = materialize(hashed, label)
    return F.broadcast(listed) if listed.count() <= MOST_SENT else listed


def rows_listed(rows: DataFrame, keys: Sequence[str], listed: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose key is in the list, or with ``how="left_anti"`` all others."""
    return with_hashes(rows, keys).join(listed, KEY_HASHES, how).select(*rows.columns)
