"""Run a job from the command line: ``python -m sparkprep <job> <tables folder> [rows]``.

Jobs are the functions of ``sparkprep.jobs`` modules taking (spark, tables folder);
the result is shown (``rows`` lines, default 20).
"""

from __future__ import annotations

import importlib
import sys

MODULES = ("purchases", "customers", "predictions", "splits", "exports", "modelling")


def find_job(name: str):
    for mod in MODULES:
        module = importlib.import_module(f"sparkprep.jobs.{mod}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str]) -> None:
    if len(argv) < 2:
        raise SystemExit(__doc__)
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"sparkprep {argv[0]}").getOrCreate()
    rows = int(argv[2]) if len(argv) > 2 else 20
    find_job(argv[0])(spark, argv[1]).show(rows, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
