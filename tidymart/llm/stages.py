"""Store the result of one step of a long job before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidymart.operators.materialize import materialize

# Spark removes a finished query's shuffle files at once under this setting, not when the driver collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the checkpoint folder and read back, with its shuffle files gone.

    A job of several steps then needs disk for its largest step, not for all of them together.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(CLEANUP, before)
