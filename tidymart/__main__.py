"""Run a tidymart job from the command line.

    python -m tidymart <job> <data_dir> [--output PATH] [--show N]

``job`` is any job of ``tidymart.jobs`` taking (spark, data_dir), such as
``project_engagement_mart`` or ``engagement_end_to_end``. With ``--output`` the result is written
as Parquet to PATH (replacing it); otherwise the first ``--show`` rows are printed. The Spark
session comes from the environment (``spark-submit`` settings or spark-defaults).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidymart.jobs import approximate, columns, extracts, models, profiling, publishing, quality, reports

_MODULES = (models, columns, profiling, reports, approximate, extracts, quality, publishing)


def available_jobs() -> dict:
    """Job name to function, for every job taking (spark, data_dir)."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tidymart", description="Run a tidymart job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidymart-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
