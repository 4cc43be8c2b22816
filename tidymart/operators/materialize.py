"""Compute a DataFrame once when several parts of a job read it.

The rows are written to a fresh folder under the session's checkpoint directory (the shared,
durable folder the cluster names) and read back, which also cuts the plan's lineage, so a lost
executor costs a re-read rather than a recomputation. A session without such a folder is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidymart.session import checkpoint_dir


def checkpoint_folder(df: DataFrame, label: str) -> str:
    """A fresh folder under the checkpoint directory."""
    return f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "materialized") -> DataFrame:
    """``df`` written once as Parquet under the checkpoint directory and read back."""
    folder = checkpoint_folder(df, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
